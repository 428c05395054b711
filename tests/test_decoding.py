"""Tests for parsing envelopes, file names, base64 and timestamps. All malformed inputs are synthetic."""

import base64
import json
import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_size, col, map_keys

from postroom.functions.files import strip_non_base64, from_base64, safe_name, to_base64
from postroom.functions.ids import stable_uuid
from postroom.operators.envelopes import decode
from postroom.operators.log_lines import iso_instant, parse_lines
from tests import made_up
from tests.brute_force.messages import KEYS, validate_envelope, clean
from tests.rows import HOUR, SECOND, START, assert_same_rows, to_tuples

few_large_examples = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def evaluate_expression(spark, values, expression, dtype="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
    return dict(to_tuples(df.select("value", expression(col("value")).alias("result"))))


def messages(spark, texts):
    return decode(
        spark.createDataFrame(
            [("message", text) for text in texts], "kind string, raw string"
        )
    )


@pytest.mark.parametrize(
    "texts, error",
    [
        (made_up.INVALID_JSON, "invalid_json"),
        (made_up.NON_OBJECT_JSON, "not_object"),
        (made_up.BAD_TYPES, "bad_type"),
        (made_up.EDGE_CASE_MESSAGES, None),
    ],
)
def test_decode_sets_error_code_for_malformed_messages(spark, texts, error):
    assert_same_rows(
        messages(spark, texts).select("raw", "error"), [(text, error) for text in texts]
    )


def test_decode_matches_strict_parser_on_single_character_mutations(spark):
    originals = ['{"sender": "ann"}', '{"id":"m1","string":"a]\\n","n":[1,{"k":-0.5}]}']
    texts = {
        text[:position] + inserted + text[position + num_deleted :]
        for text in originals
        for position in range(len(text) + 1)
        for inserted in ["", *'{}[]",:\\ \n0/e']
        for num_deleted in (0, 1)
    }
    assert_same_rows(
        messages(spark, texts).select("raw", "error"),
        [(text, validate_envelope(text)[1]) for text in texts],
    )


@few_large_examples
@given(
    st.lists(
        st.dictionaries(st.sampled_from(KEYS), st.text(max_size=8)),
        min_size=30,
        max_size=40,
    ),
    st.booleans(),
)
def test_envelopes_round_trip(spark, envelopes, ensure_ascii):
    decoded_df = messages(
        spark,
        [json.dumps(envelope, ensure_ascii=ensure_ascii) for envelope in envelopes],
    )
    fields_df = decoded_df.select(
        "sender", "recipient", "id", "text", "file", "filename"
    )
    assert_same_rows(
        fields_df, [tuple(map(envelope.get, KEYS)) for envelope in envelopes]
    )


def test_long_text_is_decoded_without_truncation(spark):
    text = "é\n" * 500_000
    assert messages(spark, [json.dumps({"string": text})]).first().text == text


def test_exceeding_parser_limits_does_not_mark_message_malformed(spark):
    nested_json = '[{"k":' * 20_000 + '"]"' + "}]" * 20_000
    extra_field_cases = {
        f'"deep": {nested_json}': None,
        f'"number": -{"7" * 5000}.5': None,
        f'"{"k" * 60_000}": null': None,
        f'"deep": {nested_json}, "file": 1': "bad_type",
        f'"deep": {nested_json}, "deep": 1': "invalid_json",
        f'"deep": {nested_json[:-1]}': "invalid_json",
        f'"deep": [{nested_json}, NaN]': "invalid_json",
        f'"deep": [{nested_json}, "\\ud800"]': "invalid_json",
        f'"deep": {nested_json}}} {{': "invalid_json",
    }
    expected_errors = {
        f'{{"sender": "\\u00e9", "string": null, {fields}}}': error
        for fields, error in extra_field_cases.items()
    }
    expected_errors[nested_json] = "not_object"
    key_count = array_size(map_keys("key_types"))
    decoded_df = messages(spark, expected_errors).select(
        "raw", "error", "sender", "is_parcel", key_count
    )
    assert_same_rows(
        decoded_df,
        [
            (*row, *((None, False, None) if row[1] else ("é", True, 3)))
            for row in expected_errors.items()
        ],
    )


def test_parses_log_lines_exceeding_parser_limits(spark):
    frame = ("r0", 5, START, "c1", None, "message", "{}")
    lines = [
        (made_up.make_log_line(frame, big=10**2000, **overrides),)
        for overrides in ({}, {"seq": 5.0}, {"seq": "5"})
    ]
    parsed_df = parse_lines(spark.createDataFrame(lines, "line string")).drop("line")
    assert_same_rows(parsed_df, [(*frame, None), *[(*[None] * 7, "bad_seq")] * 2])


def test_unpaired_surrogate_is_invalid_json(spark):
    senders = {
        r"\ud83d\uDE00": "😀",
        r"\\ud800": r"\ud800",
        r"\ud800": None,
        r"\\\uDC00": None,
        r"\\ud83d\ude00": None,
    }
    decoded_df = messages(
        spark, [f'{{"sender": "{escaped}"}}' for escaped in senders]
    ).select("sender", "error")
    assert_same_rows(
        decoded_df,
        [(sender, None if sender else "invalid_json") for sender in senders.values()],
    )


def test_safe_name_sanitises_paths(spark):
    expected_names = {
        "a.txt": "a.txt",
        "../../etc/passwd": "passwd",
        "/x/.profile": "profile",
        "dir/sub/": "sub",
        "a.tar.gz.": "a.tar.gz",
        "a/..": "a",
        "..\\w\\x.txt": "\\w\\x.txt",
        " .a ": " .a ",
        "...": "",
        "": "",
        None: None,
    }
    assert evaluate_expression(spark, expected_names, safe_name) == expected_names


@few_large_examples
@given(st.lists(st.text("./a\\é ", max_size=8), min_size=50, max_size=60))
def test_safe_name_is_idempotent(spark, paths):
    assert evaluate_expression(
        spark, paths, lambda path: safe_name(safe_name(path))
    ) == {path: clean(path) for path in paths}


def test_base64_round_trips_without_line_breaks(spark):
    encoded = {
        bytes(range(size)): base64.b64encode(bytes(range(size))).decode()
        for size in (0, 1, 2, 57, 58, 256)
    }
    assert evaluate_expression(spark, encoded, to_base64, "binary") == encoded
    assert evaluate_expression(spark, encoded.values(), from_base64) == {
        text: content for content, text in encoded.items()
    }


def test_base64_ignores_invalid_characters_but_rejects_bad_padding(spark):
    expected_bytes = {
        "aG\r\nk=": b"hi",
        " a-G_k= ": b"hi",
        "!!": b"",
        "aGk": None,
        "a===": None,
        "aGk=aGk=": None,
    }
    assert (
        evaluate_expression(
            spark, expected_bytes, lambda text: from_base64(strip_non_base64(text))
        )
        == expected_bytes
    )


def test_iso_instant_requires_valid_timestamp_with_timezone(spark):
    expected_timestamps = {
        "2025-03-10T00:00:00Z": START,
        "2025-03-10T05:30:00.25+05:30": START + SECOND // 4,
        "2025-03-10T00:00:00.123456789Z": START + 123456,
        "20250309T230000,5-0100": START + SECOND // 2,
        "2025-03-09T23:00:00-0100": None,
        "2025-0310T12:0000Z": None,
        "20250310T12:00:00Z": None,
        "2025-03-10T03:00+02": START + HOUR,
        "20250310T010000Z": START + HOUR,
        "2025-03-10T00:00:00": None,
        "2025-03-10": None,
        "2025-02-29T00:00:00Z": None,
        "2025-03-10T25:00:00Z": None,
        "2025-03-10T00:00:00+99:00": None,
        "2025-03-10T00:00:00Z\n": None,
    }
    assert (
        evaluate_expression(spark, expected_timestamps, iso_instant)
        == expected_timestamps
    )


def test_stable_uuid_is_deterministic_and_unique(spark):
    ids = evaluate_expression(spark, "abc", stable_uuid)
    assert ids == evaluate_expression(spark, "cba", stable_uuid)
    assert [uuid.UUID(text).version for text in set(ids.values())] == [8] * 3
