"""Test byte-, word- and line-level deduplication against brute-force reference implementations."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from postroom.llm import plans
from postroom.llm.frames import WorkingTables, document_key
from postroom.llm.line_dedup import remove_repeated_lines
from postroom.llm.substring_dedup import _parse_windows, remove_repeated_words
from postroom.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from postroom.llm.suffix_dedup import _find_duplicate_spans, remove_repeated_bytes
from postroom.llm.words import TokenizedTexts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    digest,
    create_documents_df,
    assign_doc_ids,
    load_sample_documents,
    words,
)
from tests.rows import assert_same_rows, to_tuples


def sort_unique_documents(rows):
    return sorted(set(rows), key=lambda row: (row[0] is None, row[0]))


def brute_force_byte_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[pos : pos + length])
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if counts[hash(text[pos : pos + length])] > 1:
                removal_mask[pos : pos + length] = b"\1" * length
        deduped = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), sum(
            is_removed for is_removed, _ in groupby(removal_mask)
        ), deduped


def brute_force_word_dedup(rows, window):
    seen, results = set(), {}
    for doc_id, text in sort_unique_documents(rows):
        tokens, removed = (text or "").encode().split(), set()
        for pos in range(len(tokens) - window + 1):
            if (ngram := tuple(tokens[pos : pos + window])) in seen:
                removed.update(range(pos, pos + window))
            seen.add(ngram)
        deduped = b" ".join(
            token for pos, token in enumerate(tokens) if pos not in removed
        )
        results[doc_id, text] = doc_id, len(tokens), len(removed), deduped
    return [results[row] for row in rows]


def brute_force_line_dedup(rows, min_lines, min_chars):
    trie, results = {}, {}
    for doc_id, text in sort_unique_documents(rows):
        lines, removed, span_ends = (
            [] if text is None else text.split("\n"),
            set(),
            set(),
        )
        nonblank_lines = [
            (pos, line.strip(" \t\r\v\f"))
            for pos, line in enumerate(lines)
            if line.strip(" \t\r\v\f")
        ]
        for start in range(len(nonblank_lines)):
            node, matched_lines = trie, []
            for pos, line in nonblank_lines[start:]:
                matched_lines += [(pos, line)] if line in node else []
                node = node.setdefault(line, {})
            if (
                len(matched_lines) >= min_lines
                and sum(len(line) for _, line in matched_lines) >= min_chars
            ):
                removed.update(range(matched_lines[0][0], matched_lines[-1][0] + 1))
                span_ends.add(matched_lines[-1][0])
        deduped = (
            None
            if text is None
            else "\n".join(line for pos, line in enumerate(lines) if pos not in removed)
        )
        results[doc_id, text] = (
            doc_id,
            len(lines),
            len(removed),
            len(span_ends),
            deduped,
        )
    return [results[row] for row in rows]


def make_corpus_with_duplicates():
    rng = random.Random(1)
    passage, texts = words(rng, 70), []
    for _ in range(60):
        start = rng.randrange(50)
        excerpt = passage[start : start + rng.randrange(5, 70)]
        texts.append(
            rng.choice([" ", " ", "\n", " \t"]).join(
                words(rng, rng.randrange(40)) + excerpt + words(rng, 5)
            )
        )
    texts += [" ".join(words(rng, 400, vocab_size)) for vocab_size in (1, 2, 2, 3)]
    texts += [
        "ab " * 6000,
        "one two three " * 50,
        " ".join(words(rng, 40_000) + passage),
        *texts[:3] * 4,
    ]
    rows = assign_doc_ids(texts + EDGE_CASE_TEXTS)
    return [*rows, rows[20], (None, texts[21]), (-5, texts[22])]


def make_corpus_with_duplicate_lines():
    rng = random.Random(2)
    line_pool = [" ".join(words(rng, rng.choice([1, 1, 2, 9]))) for _ in range(90)]
    texts = [
        "\n".join(rng.choices(line_pool[:size] + ["", " "], k=40))
        for size in (1, 2, 2, 3, 3, 10)
    ]
    for _ in range(40):
        start = rng.randrange(60)
        excerpt = line_pool[start : start + rng.randrange(1, 80)]
        texts.append(
            rng.choice(["\n", "\r\n", "\n\n"]).join(
                words(rng, 2) + excerpt + rng.choices(line_pool, k=3)
            )
        )
    rows = assign_doc_ids(
        [
            *texts,
            "\n".join(line_pool),
            "\n".join(line_pool),
            "}\n" * 300,
            *EDGE_CASE_TEXTS,
        ]
    )
    return [*rows, rows[10], (None, texts[11]), (-5, texts[12])]


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.tuples(st.binary(min_size=1, max_size=5), st.integers(1, 150)),
        min_size=1,
        max_size=4,
    )
)
def test_sorted_buckets_concatenate_to_suffix_array(parts):
    text = b"".join(part * repeats for part, repeats in parts * 2) + b"\1"
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8)).sorted_buckets(
            np.arange(len(text)), size=100
        )
    )
    assert max(map(len, buckets)) <= 100
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda pos: text[pos:]
    )


@pytest.mark.parametrize("length, shard_bytes", [(200, 2**20), (37, 500)])
def test_byte_dedup_handles_skewed_anchors(spark, length, shard_bytes):
    rows = make_corpus_with_duplicates()
    deduped_df = remove_repeated_bytes(
        create_documents_df(spark, rows), length, shard_bytes
    )
    actual_df = deduped_df.select("doc_id", "n_bytes", F.size("removed"), "kept")
    assert_same_rows(actual_df, list(brute_force_byte_dedup(rows, length)))


@pytest.mark.parametrize("window, letters", [(4, "ab"), (8, "abc"), (20, "ab")])
def test_windows_parse_identically_iff_contents_match(window, letters):
    tokens = random.Random(0).choices(letters, k=100_000)
    starts, *parsed = (
        column.tolist()
        for column in _parse_windows(
            TokenizedTexts(pa.array([" ".join(tokens)])), window
        )
    )
    contents = ["".join(tokens[start : start + window]) for start in starts]
    assert (
        len(set(contents)) == len(set(zip(contents, *parsed))) == len(set(parsed[-1]))
    )


@pytest.mark.parametrize("window", [20, 3])
def test_word_dedup_removes_later_occurrences(spark, window):
    rows = make_corpus_with_duplicates()
    deduped_df = remove_repeated_words(create_documents_df(spark, rows), window).select(
        "doc_id", "n_words", "n_removed", "kept"
    )
    actual = [
        (*counts, b" ".join(deduped.encode().split()))
        for *counts, deduped in to_tuples(deduped_df)
    ]
    assert_same_rows(actual, brute_force_word_dedup(rows, window))


def test_word_dedup_keeps_one_copy_with_original_whitespace_for_duplicate_ids(spark):
    deduped_df = remove_repeated_words(
        create_documents_df(spark, [(1, "a\tb c\nx"), (1, "a\tb c\ny")]), window=3
    )
    assert sorted(to_tuples(deduped_df.select("kept"))) in (
        [("a\tb c\nx",), ("y",)],
        [("a\tb c\ny",), ("x",)],
    )


@pytest.mark.parametrize("min_lines, min_chars", [(1, 1), (1, 50), (7, 0)])
def test_line_dedup_removes_later_occurrences(spark, min_lines, min_chars):
    rows = make_corpus_with_duplicate_lines()
    deduped_df = remove_repeated_lines(
        create_documents_df(spark, rows), min_lines, min_chars
    )
    actual_df = deduped_df.select(
        "doc_id", "n_lines", "n_removed", F.size("removed"), "kept"
    )
    assert_same_rows(actual_df, brute_force_line_dedup(rows, min_lines, min_chars))


@pytest.mark.parametrize(
    "remove", [remove_repeated_bytes, remove_repeated_words, remove_repeated_lines]
)
def test_empty_input_preserves_passthrough_columns(spark, remove):
    deduped_df = remove(create_documents_df(spark, []))
    assert deduped_df.count() == 0
    assert {"id", "row", "spans", "a.b", "kept"} <= set(
        deduped_df.columns
    ) and "KEPT" not in deduped_df.columns


def test_byte_dedup_matches_brute_force_on_sample(spark, data_root):
    folder = f"{data_root}/sf0.001"
    expected = brute_force_byte_dedup(load_sample_documents(folder), 200)
    expected = [
        (doc_id, size, size - len(deduped), n_spans, digest(deduped))
        for doc_id, size, n_spans, deduped in expected
    ]
    assert_same_rows(plans.repeated_byte_removal(spark, folder), expected)


def test_word_dedup_matches_brute_force_on_sample(spark, data_root):
    folder = f"{data_root}/sf0.01"
    expected = [
        (*counts, digest(deduped))
        for *counts, deduped in brute_force_word_dedup(
            load_sample_documents(folder), 20
        )
    ]
    assert_same_rows(plans.repeated_word_removal(spark, folder), expected)


def test_line_dedup_matches_brute_force_on_sample(spark, data_root):
    folder = f"{data_root}/sf0.01"
    assert_same_rows(
        plans.repeated_line_removal(spark, folder),
        brute_force_line_dedup(load_sample_documents(folder), 1, 1),
    )


def test_skewed_anchors_do_not_produce_extra_spans(spark):
    passage = words(random.Random(5), 80)
    docs_df = spark.createDataFrame(
        [(doc_id, passage) for doc_id in range(30)], "doc_id bigint, text string"
    )
    texts_df = docs_df.select(*document_key(), "text", lit(1).alias("copies"))
    with WorkingTables(spark) as tables:
        baseline, skewed = (
            to_tuples(_find_duplicate_spans(tables, texts_df, 40, [20, 40], size))
            for size in (2**20, 45)
        )
    assert_same_rows(skewed, baseline)
    assert {row[0] for row in skewed} == set(range(30))
