"""Regex detection of direct identifiers (PII): email addresses, IP addresses, card numbers and phone numbers."""

from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A text span in code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


# A match that fails after a run of characters would also fail from later in that run, so (*SKIP) skips the run.
PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
KINDS = list(PATTERNS)
# Every match of the patterns above contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"


def normalise_identifier(kind: str, match: str) -> str:
    """Return the canonical form of an identifier: digits only for cards and phones, lowercase otherwise."""
    return (
        regex.sub("[^0-9]", "", match) if kind in ("card", "phone") else match.lower()
    )


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(
            len(octet) < 3 or len(octet) == 3 and octet <= "255"
            for octet in regex.split(r"(?:^|\.)0*", value)
        )
    if kind == "card":
        return 12 <= len(value) <= 19 and _passes_luhn(value)
    return kind == "email" or 9 <= len(value) <= 15


def find_identifiers(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches that are valid, sorted by start, then ``KINDS`` order."""
    spans = (
        Span(kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in pattern.finditer(text)
        if _is_valid(kind, normalise_identifier(kind, match.group()))
    )
    return sorted(spans, key=lambda span: span.start)
