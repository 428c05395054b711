"""Tests for HTML block parsing, labeller gradients and accuracy on held-out pages. All pages are synthetic."""

import html
import re

import numpy as np
import pytest

from postroom.llm import plans
from postroom.llm.html_blocks import parse_blocks
from postroom.llm.html_extraction import (
    extract_main_text,
    fit_labeller,
    predict_main_texts,
)
from postroom.llm.lstm import BiLstm
from tests.rows import assert_same_rows, read_table

TITLE = "Rivers rise after a week of rain"
PROSE = [
    "The river passed its highest mark of the decade on Monday, and the lower town was closed to all traffic.",
    "Crews worked through the night to raise the dykes, while volunteers filled sandbags at the old station.",
    "Nobody was hurt.",
    "Forecasters expect the water to fall slowly from Thursday on, unless another front arrives from the west.",
]
PARAGRAPHS = [f"<p>{text}</p>" for text in PROSE]
LINKS = "<ul><li><a href='/'>Home</a><li><a href='/w'>World</a><li><a href='/s'>Sport and games</a></ul>"
READER_COMMENT = "<p>I have lived here for forty years and never saw the water this high, so thank you for the report.</p>"
LAYOUTS = {
    "semantic": f"<header><h1>The Daily</h1>{LINKS}</header><main><article><h1>{TITLE}</h1>{''.join(PARAGRAPHS[:2])}"
    f"<div class='ad-slot'>Buy boots now.</div>{''.join(PARAGRAPHS[2:])}<section id='comments'>{READER_COMMENT * 3}</section>"
    f"</article><aside><h3>More</h3>{READER_COMMENT}</aside></main><form><label>Your name</label></form>"
    "<footer>Imprint</footer>",
    "named": f"<div class='cookieBanner'>We use cookies.</div><div id='topMenu'>{LINKS}</div><div class='has-sidebar'>"
    f"<div class='post-body'><h1>{TITLE}</h1>{''.join(PARAGRAPHS)}</div><div class='sidebar'>{READER_COMMENT}</div></div>"
    f"<div class='comment-list'>{READER_COMMENT * 2}</div><div class='site-footer'>All rights reserved.</div>",
    "wrapped": f"<form><nav>{LINKS}</nav><article><h1>{TITLE}</h1>{''.join(PARAGRAPHS)}</article><button>Go</form>",
    "bare": f"<div>{LINKS}</div><div><h1>{TITLE}</h1>{''.join(PARAGRAPHS)}</div><div>{LINKS}</div><div>Imprint</div>",
}


def extract_article_text(page):
    blocks = re.split(
        "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.S).group(1)
    )
    texts = (
        " ".join(html.unescape(block.replace("<b>", "")).split()) for block in blocks
    )
    return "\n".join(filter(None, texts))


@pytest.fixture(scope="module")
def labeller(spark, data_root):
    return fit_labeller(spark.read.parquet(f"{data_root}/sf0.001/pages.parquet"))


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>a<b>b</b>  &amp;\n&#233;&nbsp;c<br>d<p>e</i>f", ["ab & é c", "d", "ef"]),
        (
            "<title>t</title><script>'</p>x'</script><style>y</style><!-- z --><p hidden>h</p>seen",
            ["seen"],
        ),
        ("<![odd]>a &#" + "9" * 5000 + ";", ["a �"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
    ],
    ids=["inline", "unseen", "broken", "deep"],
)
def test_parse_blocks_returns_visible_text(page, texts):
    assert [block.text for block in parse_blocks(page)] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLstm(
        *(
            weights.astype(float)
            for weights in vars(BiLstm.untrained(3, 4, rng)).values()
        )
    )
    features = rng.normal(size=(9, 3))
    lengths = np.array([2, 0, 6, 1])
    labels = rng.integers(2, size=9)

    def compute_loss():
        return -np.log(
            np.abs(model.probabilities(features, lengths) + labels - 1)
        ).mean()

    for weights, gradient in zip(
        vars(model).values(), vars(model.gradients(features, lengths, labels)).values()
    ):
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(labeller, layout):
    assert predict_main_texts(labeller, [LAYOUTS[layout]]) == [
        "\n".join([TITLE, *PROSE])
    ]


def test_extracts_article_from_held_out_pages(labeller, data_root):
    pages = [row.html for row in read_table(f"{data_root}/sf0.1", "pages")]
    assert predict_main_texts(labeller, pages) == [
        extract_article_text(page) for page in pages
    ]


def test_extract_main_text_handles_edge_case_pages(spark, labeller):
    long_case = (
        f"<nav>{LINKS}</nav><article>{PARAGRAPHS[0] * 5000}</article>",
        "\n".join(PROSE[:1] * 5000),
    )
    cases = [
        (None, ""),
        ("", ""),
        ("<p> </p>", ""),
        (f"<nav>{LINKS}</nav>", ""),
        long_case,
        long_case,
    ]
    pages_df = spark.createDataFrame(
        [(page, "other", 1) for page, _ in cases], "html string, text string, row int"
    )
    extracted_df = extract_main_text(pages_df, labeller).drop("html")
    assert_same_rows(extracted_df, [(1, text, len(text)) for _, text in cases])


def test_fit_on_empty_input_returns_usable_labeller(spark):
    empty_df = spark.createDataFrame([], "html string")
    labeller = fit_labeller(empty_df)
    assert extract_main_text(empty_df, labeller).count() == 0
    assert predict_main_texts(labeller, [LAYOUTS["semantic"]]) == [
        "\n".join([TITLE, *PROSE])
    ]


def test_page_texts_plan_extracts_articles_from_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected = [
        (row.page_id, row.url, extract_article_text(row.html))
        for row in read_table(data_dir, "pages")
    ]
    assert_same_rows(
        plans.page_texts(spark, data_dir), [(*row, len(row[-1])) for row in expected]
    )
