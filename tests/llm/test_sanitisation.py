"""Tests for detecting and redacting PII and quasi-identifiers. All names, addresses and numbers are synthetic."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postroom.llm import plans
from postroom.llm.identifiers import find_identifiers
from postroom.llm.sanitisation import BROADCAST_TERMS, sanitise
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    digest,
    create_documents_df,
    assign_doc_ids,
    load_sample_documents,
    words,
)
from tests.rows import assert_same_rows, to_tuples

FRAGMENTS = [*"a_é@+-(. 0", "1.", "25", "256", "1.2.3", "a@b.c", "+1 555", "4242 4242"]
PLAIN_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def brute_force_identifiers(text):
    spans = []
    for kind, pattern in PLAIN_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match.group())][::-1]
            luhn_sum = sum(digits[::2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[1::2]
            )
            is_valid = {
                "email": True,
                "ip": all(
                    int(octet) <= 255 for octet in re.findall("[0-9]+", match.group())
                ),
                "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }
            spans += [(kind, *match.span())] * is_valid[kind]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25))
def test_find_identifiers_matches_brute_force(fragments):
    assert find_identifiers("".join(fragments)) == brute_force_identifiers(
        "".join(fragments)
    )


def test_long_character_runs_are_scanned_in_linear_time():
    text = (
        "a" * 300_000
        + "@ "
        + "1" * 300_000
        + ". +1"
        + "(" * 300_000
        + " "
        + "0" * 5000
        + "1.2.3.4"
    )
    assert [span.kind for span in find_identifiers(text)] == ["ip"]


@pytest.mark.parametrize("broadcast_terms", [BROADCAST_TERMS, 0])
def test_redacts_identifiers_and_quasi_identifiers(spark, broadcast_terms):
    rng = random.Random(8)

    def make_padded_pair(original, redacted):
        prefix, suffix = (" ".join(words(rng, 30, vocabulary=40)) for _ in range(2))
        return f"{prefix} {original} {suffix}", f"{prefix} {redacted} {suffix}"

    pairs = [make_padded_pair("the", "the") for _ in range(400)]
    pairs += [
        make_padded_pair("the Zoë, zq@mail.test", "the , [email]") for _ in range(4)
    ]
    pairs += [
        make_padded_pair(
            f"Bakery +44 20{separator}7946 0000", "[phone context] [phone]"
        )
        for separator in " - - -"
    ]
    pairs += [
        make_padded_pair("bakery", "[phone context]"),
        make_padded_pair("10.0.0.1 (unique)", "[ip] ()"),
        make_padded_pair("seldom", "seldom"),
    ]
    pairs += [make_padded_pair("seldom 4242-4242-4242-4242", "seldom [card]")] * 5 + [
        (text, text or "") for text in EDGE_CASE_TEXTS
    ]
    rows = [*assign_doc_ids(pairs), (400, pairs[400]), (None, pairs[401])]
    docs_df = create_documents_df(spark, [(doc_id, text) for doc_id, (text, _) in rows])
    actual = to_tuples(
        sanitise(docs_df, broadcast_terms=broadcast_terms).select(
            "doc_id", "sanitised", "text", "spans"
        )
    )
    assert_same_rows(
        [row[:2] for row in actual],
        [(doc_id, redacted) for doc_id, (_, redacted) in rows],
    )
    redactions = {
        (span["kind"], text[span["start"] : span["end"]])
        for *_, text, spans in actual
        for span in spans
    }
    assert {
        ("removed", "Zoë"),
        ("generalised", "bakery"),
        ("email", "zq@mail.test"),
    } <= redactions


def test_redacts_distant_term_cooccurring_with_identifier_in_distinct_texts(spark):
    rng = random.Random(9)

    def make_distant_pair(term, identifier, redacted_term, redacted_identifier):
        filler = " ".join(words(rng, 30, vocabulary=40))
        return (
            f"{term} {filler} {identifier}",
            f"{redacted_term} {filler} {redacted_identifier}",
        )

    pairs = [make_distant_pair("the", "end", "the", "end") for _ in range(400)]
    pairs += [make_distant_pair("Zoë", "zq@mail.test", "", "[email]") for _ in range(3)]
    pairs += [pairs[-1]] * 4
    pairs += [
        make_distant_pair("Bakery", "10.0.0.1", "[ip context]", "[ip]")
        for _ in range(5)
    ]
    pairs += [
        ("bakery 10.0.0.1", "[ip context] [ip]"),
        make_distant_pair("bakery", "end", "[ip context]", "end"),
    ]
    pairs += [make_distant_pair("copied", "10.0.0.2", "copied", "[ip]")] * 5
    pairs += [make_distant_pair("twice", "10.0.0.3", "twice", "[ip]") for _ in range(2)]
    texts, redacted = zip(*pairs)
    assert_same_rows(
        sanitise(create_documents_df(spark, assign_doc_ids(texts))).select(
            "doc_id", "sanitised"
        ),
        assign_doc_ids(redacted),
    )


def test_sanitise_handles_empty_input(spark):
    assert sanitise(create_documents_df(spark, [])).count() == 0


def test_personal_data_spans_plan_matches_brute_force_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    actual_by_doc_id = {
        doc_id: values
        for doc_id, *values in to_tuples(plans.personal_data_spans(spark, data_dir))
    }
    for doc_id, text in load_sample_documents(data_dir):
        expected_spans = [
            ":".join(map(str, span)) for span in brute_force_identifiers(text)
        ]
        expected_counts = [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in PLAIN_PATTERNS
        ]
        *actual_summary, actual_spans = actual_by_doc_id.pop(doc_id)
        assert actual_summary == [*expected_counts, digest(",".join(expected_spans))]
        assert set(expected_spans) <= set(actual_spans.split(",")) and bool(
            actual_spans
        ) == bool(expected_spans)
    assert not actual_by_doc_id
