"""Training data for the block labeller: labels inferred from markup, and synthetic pages with random layouts.

Crawled pages are unlabelled and may cover few layouts. Rendering their text in new layouts, with and without
semantic markup, produces pages with known main blocks and forces the model to learn position and context.
"""

import random
from html import escape

import numpy as np

from postroom.llm.html_blocks import PATH_BITS, CATEGORY_KEYWORDS, Block, parse_blocks

_CONTENT_MASK = PATH_BITS["article"] | PATH_BITS["main"]
_TAGS_BY_CATEGORY = {
    "navigation": ["nav"],
    "frame": ["header", "footer"],
    "side": ["aside"],
    "notice": ["dialog"],
}
_BOILERPLATE_MASK = sum(
    PATH_BITS[name]
    for name in [
        "form",
        *sum(_TAGS_BY_CATEGORY.values(), []),
        *CATEGORY_KEYWORDS.keys() - {"content"},
    ]
)
# Unicode private-use character that tags main text so it can be identified after parsing.
_MAIN_TEXT_MARKER = "\ue000"


def infer_labels(blocks: list[Block]) -> np.ndarray | None:
    """Return a mask of the non-boilerplate blocks inside ``<article>`` or ``<main>``, or None if there are none."""
    labels = np.array(
        [
            bool(block.path & _CONTENT_MASK) and not block.path & _BOILERPLATE_MASK
            for block in blocks
        ]
    )
    return labels if labels.any() else None


class SyntheticPageGenerator:
    """Generates labelled synthetic pages from sample texts."""

    def __init__(self, texts: list[str], seed: int):
        self._texts = [text.replace(_MAIN_TEXT_MARKER, "?") for text in texts]
        self._random = random.Random(seed)
        self._tagged = self._named = 0.0

    def page(self) -> tuple[list[Block], np.ndarray]:
        self._tagged, self._named = self._random.choice(
            [(1, 1), (1, 1), (1, 0.7), (0, 1), (0.5, 0.8), (0, 0)]
        )
        before_article = self._some(
            0.5, "frame", "navigation", "navigation", "notice", "advert", "side"
        )
        after_article = self._some(
            0.5, "comments", "side", "advert", "appeal", "notice"
        )
        article = self._box("content", self._article(), ["article", "article", "main"])
        if self._random.random() < 0.3:
            article = self._box("content", article + after_article, ["main"])
            after_article = self._some(0.3, "side")
        body = before_article + article + after_article + self._some(0.8, "frame")
        blocks = parse_blocks(
            self._box("content", body, []) if self._random.random() < 0.15 else body
        )
        labels = np.array([_MAIN_TEXT_MARKER in block.text for block in blocks])
        return [
            block._replace(text=block.text.replace(_MAIN_TEXT_MARKER, ""))
            for block in blocks
        ], labels

    def _text(self, max_words: int = 500, link_probability: float = 0) -> str:
        words = self._random.choice(self._texts).split()[
            : self._random.randint(1, max_words)
        ]
        return (
            "<a>{}</a>" if self._random.random() < link_probability else "{}"
        ).format(escape(" ".join(words)))

    def _several(
        self,
        max_count: int,
        tag: str,
        max_words: int = 500,
        link_probability: float = 0,
        mark: str = "",
    ) -> str:
        count = self._random.randint(1, max_count)
        return "".join(
            f"<{tag}>{mark}{self._text(max_words, link_probability)}</{tag}>"
            for _ in range(count)
        )

    def _box(
        self, category: str, inner_html: str, tags: list[str], marked: bool = False
    ) -> str:
        use_semantic_tag = tags and self._random.random() < self._tagged
        tag = self._random.choice(
            tags if use_semantic_tag else ["div", "div", "div", "section", "table"]
        )
        use_class_name = self._random.random() < (
            0.3 if use_semantic_tag else max(self._named, marked)
        )
        return f"<{tag} class='{self._random.choice(CATEGORY_KEYWORDS[category].split()) * use_class_name}'>{inner_html}</{tag}>"

    def _some(self, probability: float, *categories: str, marked: bool = False) -> str:
        selected = [
            category
            for category in self._random.sample(categories, len(categories))
            if self._random.random() < probability
        ]
        containers = (
            self._box(
                category,
                self._filling(category),
                _TAGS_BY_CATEGORY.get(category, []),
                marked,
            )
            for category in selected
        )
        return "".join(containers)

    def _filling(self, category: str) -> str:
        choice = self._random.choice
        heading = choice(
            [
                "",
                self._several(
                    1,
                    choice(["h1", "h2"] if category == "frame" else ["h2", "h3", "h4"]),
                    5,
                ),
            ]
        )
        links = choice(
            [f"<ul>{self._several(7, 'li', 6, 1)}</ul>", self._several(7, "span", 3, 1)]
        )
        if category == "navigation":
            return links
        if category == "comments":
            tag = choice(["div", "li", "article", "blockquote"])
            count = self._random.randint(1, 5)
            byline = choice(["", self._several(1, "div", 3, 0.5)])
            return heading + "".join(
                f"<{tag}>{byline}{self._several(2, 'p', 90)}</{tag}>"
                for _ in range(count)
            )
        return heading + choice(
            [links, self._text(25, 0.2), self._several(3, "p", 70), self._form()]
        )

    def _form(self) -> str:
        fields = "".join(
            self._several(1, tag, 12)
            for tag in self._random.sample(["p", "label", "button"], 2)
        )
        return f"<form>{fields}</form>"

    def _article(self) -> str:
        choice = self._random.choice
        title = self._several(
            1, choice(["h1", "h1", "h1", "h2"]), 16, 0.1, _MAIN_TEXT_MARKER
        )
        paragraph_template = choice(
            ["<p>{}</p>"] * 5 + ["<p>{}", "<p><b>{}<br>", "<div>{}</div>", "{}<br>"]
        )
        extras = [
            lambda: self._several(
                1, choice(["h2", "h3", "h4"]), 10, mark=_MAIN_TEXT_MARKER
            ),
            lambda: f"<ul>{self._several(5, 'li', 30, 0.05, _MAIN_TEXT_MARKER)}</ul>",
            lambda: f"<table><tr>{self._several(5, 'td', 8, mark=_MAIN_TEXT_MARKER)}</tr></table>",
            lambda: "<{0}>{1}</{0}>".format(
                choice(["section", "blockquote"]),
                self._several(3, "p", mark=_MAIN_TEXT_MARKER),
            ),
            lambda: self._several(
                1, choice(["blockquote", "pre", "figure"]), 60, mark=_MAIN_TEXT_MARKER
            ),
            lambda: f"<p>{_MAIN_TEXT_MARKER}{self._text(40)} {self._text(6, 1)} {self._text(20)}</p>",
            lambda: self._some(
                1,
                choice(["advert", "advert", "side", "appeal", "notice", "navigation"]),
                marked=True,
            ),
        ]
        parts = [choice([title, title, title, f"<header>{title}</header>", ""])]
        for _ in range(choice([0, 1, 1, 2, 3, 5, 8, 13, 25])):
            parts += [
                paragraph_template.format(_MAIN_TEXT_MARKER + self._text()),
                choice(extras)() if self._random.random() < 0.3 else "",
            ]
        parts += [
            self._some(0.12, "appeal", "frame", "comments", marked=True),
            choice([""] * 9 + [self._form()]),
        ]
        return "".join(parts)
