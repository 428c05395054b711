"""Extract the main text of web pages by labelling their sequences of leaf blocks with a bidirectional LSTM.

Based on Leonhardt, Anand and Khosla, "Boilerplate removal using a neural sequence labeling model".
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, octet_length, xxhash64

from postroom.llm.arrays import to_struct_array
from postroom.llm.frames import add_fields, batched_text_udf, broadcast_model
from postroom.llm.html_blocks import (
    NUM_FEATURES,
    WORD_COLUMNS,
    Block,
    parse_blocks,
    vectorise_blocks,
)
from postroom.llm.html_layouts import SyntheticPageGenerator, infer_labels
from postroom.llm.lstm import BiLstm

HIDDEN_SIZE = 24
TRAINING_STEPS = 600
PAGES_PER_STEP = 16
WORD_DROPOUT = 0.5
SAMPLE_PAGE_BYTES = 2**18


def _generate_batches(
    examples: list[tuple[list[Block], np.ndarray]], rng: np.random.Generator
) -> Iterator[tuple]:
    """Yield training batches indefinitely. Word dropout keeps a site's vocabulary from outweighing page structure."""
    vectorised_examples = [
        (vectorise_blocks(blocks), labels.astype(np.float32))
        for blocks, labels in examples
        if blocks
    ]
    while True:
        page_features, labels = zip(
            *(
                vectorised_examples[i]
                for i in rng.integers(len(vectorised_examples), size=PAGES_PER_STEP)
            )
        )
        features = np.concatenate(page_features)
        features[rng.random(len(features)) < WORD_DROPOUT, WORD_COLUMNS] = 0
        yield features, np.array([len(page) for page in page_features]), np.concatenate(
            labels
        )


def fit_labeller(
    pages: DataFrame, max_pages: int = 200, num_layouts: int = 1500, seed: int = 0
) -> BiLstm:
    """Train the block labeller on at most ``max_pages`` pages of up to ``SAMPLE_PAGE_BYTES``, sampled by hash.

    Pages with article markup are labelled from that markup. Text from all sampled pages also fills ``num_layouts``
    synthetic pages with known labels. If the sample has no text, the layouts contain only placeholder words.
    """
    html = make_valid_utf8("html").alias("html")
    eligible_pages = pages.filter(octet_length("html") <= SAMPLE_PAGE_BYTES).select(
        html, xxhash64("html").alias("hash")
    )
    hashes = [
        row.hash
        for row in eligible_pages.select("hash")
        .distinct()
        .orderBy("hash")
        .limit(max_pages)
        .collect()
    ]
    sampled_pages = (
        eligible_pages.filter(col("hash").isin(hashes))
        .distinct()
        .toArrow()
        .sort_by("hash")["html"]
        .to_pylist()
    )

    parsed_pages = [parse_blocks(page) for page in sampled_pages]
    examples = [
        (blocks, labels)
        for blocks in parsed_pages
        if (labels := infer_labels(blocks)) is not None
    ]
    texts = [
        block.text
        for blocks in parsed_pages
        for block in blocks
        if block.link_share < 0.5
    ]
    page_generator = SyntheticPageGenerator(
        texts + ["word " * count + "end." for count in (5, 15, 40, 100)], seed
    )
    examples += [page_generator.page() for _ in range(num_layouts)]

    rng = np.random.default_rng(seed)
    labeller = BiLstm.untrained(NUM_FEATURES, HIDDEN_SIZE, rng)
    labeller.train(
        _generate_batches(examples, rng), np.linspace(0.02, 0.0005, TRAINING_STEPS)
    )
    return labeller


def predict_main_texts(labeller: BiLstm, pages: list[str | None]) -> list[str]:
    parsed_pages = [parse_blocks(page) for page in pages]
    features = vectorise_blocks([block for blocks in parsed_pages for block in blocks])
    is_main = iter(
        labeller.probabilities(
            features, np.array([len(blocks) for blocks in parsed_pages])
        )
        > 0.5
    )
    return [
        "\n".join([block.text for block in blocks if next(is_main)])
        for blocks in parsed_pages
    ]


def extract_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Add ``text``, the main content blocks of ``html`` joined by newlines, and its length as ``n_chars``.

    The labeller processes all blocks of a page in both directions, without truncation. Null or empty pages and
    pages without main content yield an empty string. Rows are processed independently, including duplicates,
    with no shuffle.
    """
    get_labeller = broadcast_model(pages.sparkSession, labeller)

    def extract(html: pa.Array) -> pa.StructArray:
        texts = predict_main_texts(get_labeller(), html.to_pylist())
        return to_struct_array(text=pa.array(texts), n_chars=pa.array(map(len, texts)))

    return add_fields(
        pages,
        batched_text_udf(extract, "text string, n_chars bigint")(
            make_valid_utf8("html")
        ),
    )
