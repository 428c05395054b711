"""Split an HTML page into leaf text blocks and extract features from each block's tag path and words."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from postroom.llm.words import ALPHANUMERIC, TokenizedTexts

# HTML inline elements, void elements (no end tag), and elements whose content is not rendered as text.
INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = set(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
# Elements that are implicitly closed by the next start tag of the same type.
OPTIONAL_END_TAGS = set("dd dt li p td th tr".split())

# A tag path encodes these tags, plus the categories matched by keywords in the class, id and role attributes.
PATH_TAGS = (
    "article main nav aside header footer form dialog button label section blockquote pre figure table li "
    "p h1 h2 h3 h4".split()
)
CATEGORY_KEYWORDS = {
    "content": "article body content entry main post story text",
    "navigation": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip toolbar topbar",
    "frame": "banner contentinfo copyright foot footer head header legal masthead",
    "side": "aside complementary popular rail recommended related side sidebar tags trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "advert": "ad ads advert adverts advertisement promo sponsor sponsored",
    "appeal": "byline login newsletter search share sharing signup social subscribe",
    "comments": "comment comments discussion feedback replies reply respond responses",
}
PATH_BITS = {
    name: 1 << bit for bit, name in enumerate([*PATH_TAGS, *CATEGORY_KEYWORDS])
}
WORD_BUCKETS = 32
WORD_COLUMNS = slice(len(PATH_BITS), len(PATH_BITS) + WORD_BUCKETS)
NUM_FEATURES = WORD_COLUMNS.stop + 4

_KEYWORD_BITS = {
    word: PATH_BITS[category]
    for category, keywords in CATEGORY_KEYWORDS.items()
    for word in keywords.split()
}
_NAME_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER = re.compile(r"\b(?:has|no|with)-\S*")
# Eight digits already exceed the Unicode range, and Python refuses to parse integers with thousands of digits.
_NUMERIC_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    """A leaf text block.

    ``path`` is the ``PATH_BITS`` bitmask of all enclosing elements. ``closed`` is the number of block-level
    elements closed since the previous block.
    """

    text: str
    path: int
    link_share: float
    closed: int


class _Element(NamedTuple):
    tag: str
    path: int = 0
    is_link: bool = False
    is_hidden: bool = False
    block_depth: int = 0


class _BlockParser(HTMLParser):
    """Parses HTML into text blocks, tolerating missing or unmatched end tags."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("")]
        self._open_tags = Counter()
        self._parts = []
        self._path = -1
        self._letters = 0
        self._linked = 0
        self._closed = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag not in INLINE_TAGS and tag not in HIDDEN_TAGS
        if is_block and not self._open[-1].is_hidden:
            self.end_block()
        if tag in VOID_TAGS:
            return
        for end_tag in ("p", tag):
            if (
                is_block
                and end_tag in OPTIONAL_END_TAGS
                and self._open[self._open[-1].block_depth].tag == end_tag
            ):
                self.handle_endtag(end_tag)
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        path = parent.path | (PATH_BITS[tag] if tag in PATH_TAGS else 0)
        if tag in ("main", "article"):
            # Some frameworks wrap the whole page in a form.
            path &= ~PATH_BITS["form"]
        if attributes and tag not in ("html", "body"):
            attribute_text = _MODIFIER.sub(
                "",
                " ".join(attributes.get(name, "") for name in ("class", "id", "role")),
            )
            for word in _NAME_PARTS.findall(attribute_text):
                path |= _KEYWORD_BITS.get(word.lower(), 0)
        is_hidden = (
            tag in HIDDEN_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        depth = len(self._open) if is_block else parent.block_depth
        self._open.append(
            _Element(
                tag,
                path,
                parent.is_link or tag == "a",
                parent.is_hidden or is_hidden,
                depth,
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.block_depth == len(self._open) and not element.is_hidden:
                self.end_block()
                self._closed += 1

    def handle_data(self, data: str) -> None:
        parent = self._open[-1]
        if not parent.is_hidden:
            self._parts.append(data)
            if num_chars := len(data.strip()):
                self._path &= parent.path
                self._letters += num_chars
                self._linked += num_chars * parent.is_link

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse marked sections as comments, as browsers do. The base class may raise on them."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if self._letters:
            text = " ".join("".join(self._parts).split())
            self.blocks.append(
                Block(text, self._path, self._linked / self._letters, self._closed)
            )
            self._path, self._letters, self._linked, self._closed = -1, 0, 0, 0
        self._parts.clear()


def parse_blocks(html: str | None) -> list[Block]:
    """Return visible blocks in page order, with entities decoded and whitespace collapsed. ``<br>`` ends a block."""
    parser = _BlockParser()
    parser.feed(_NUMERIC_REFERENCE.sub(r"&#\1", html or ""))
    parser.close()
    parser.end_block()
    return parser.blocks


def vectorise_blocks(blocks: list[Block]) -> np.ndarray:
    """Build a feature matrix with one row per block.

    The features are the tag path, hashed word frequencies, word count, link density, terminal punctuation and
    the number of elements closed since the previous block.
    """
    words = TokenizedTexts(
        pa.array([block.text for block in blocks], pa.string()),
        ALPHANUMERIC,
        lower=True,
    )
    buckets = words.owners * WORD_BUCKETS + (
        words.hashes % np.uint64(WORD_BUCKETS)
    ).view(np.int64)
    counts = np.bincount(buckets, minlength=len(blocks) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    columns = [
        np.array([block.path for block in blocks], np.int64)[:, None]
        >> np.arange(len(PATH_BITS))
        & 1,
        counts / (words.counts[:, None] + 4),
        np.minimum(np.log1p(words.counts) / 4, 1.5),
        [block.link_share for block in blocks],
        [block.text[-1] in ".!?" for block in blocks],
        [min(block.closed, 4) / 2 for block in blocks],
    ]
    return np.column_stack(columns).astype(np.float32)
