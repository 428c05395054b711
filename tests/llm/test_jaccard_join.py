"""Tests for Jaccard similarity components against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from postroom.llm import plans
from postroom.llm.components import find_component_roots
from postroom.llm.divide_skip import merge_skip
from postroom.llm.frames import WorkingTables
from postroom.llm.jaccard_join import (
    SET_OVERHEAD,
    TILE_SHINGLES,
    drop_near_duplicates,
    find_similar_pairs,
    similarity_components,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_doc_ids,
    load_sample_documents,
    words,
)
from tests.rows import assert_same_rows


def get_shingles(text, shingle_size):
    tokens = tuple((text or "").encode().lower().split())
    return {
        tokens[start : start + shingle_size]
        for start in range(max(len(tokens) - shingle_size, 0) + 1)
    } - {()}


def brute_force_components(rows, shingle_size, threshold_pct):
    shingle_sets = [get_shingles(text, shingle_size) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted([len(shingle_sets[a]), len(shingle_sets[b])])
        if (
            min_size
            and 100 * min_size >= threshold_pct * max_size
            and components[a] is not components[b]
        ):
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                components[a] |= components[b]
                for member in components[b]:
                    components[member] = components[a]
    member_ids = [
        [rows[member][0] for member in component if rows[member][0] is not None]
        for component in components
    ]
    return [
        (row[0], len(shingles), min(ids, default=None))
        for row, shingles, ids in zip(rows, shingle_sets, member_ids)
    ]


def make_corpus_with_near_duplicates():
    rng = random.Random(3)

    def apply_random_edits(original, num_edits):
        edited = list(original)
        for _ in range(num_edits):
            position = rng.randrange(len(edited))
            edited[position : position + rng.randrange(2)] = words(
                rng, rng.randrange(2)
            )
        return edited

    word_lists = []
    for length, num_copies in [
        (11, 8),
        (20, 10),
        (33, 20),
        (66, 30),
        (130, 150),
        (250, 20),
        (5000, 3),
    ]:
        original = words(rng, length)
        word_lists += [
            apply_random_edits(original, rng.randrange(length // 25 + 2))
            for _ in range(num_copies)
        ]
        word_lists += [
            original[: length - num_dropped]
            for num_dropped in (1, length // 10, length // 5)
        ]
    revision = words(rng, 100)
    word_lists += [revision := apply_random_edits(revision, 1) for _ in range(60)]
    word_lists += [revision[:40] + words(rng, 30) for _ in range(30)]
    texts = [" ".join(tokens) for tokens in word_lists] + [
        "Two words",
        "two\nWORDS",
        "Ä b",
        "ä b",
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    rows = assign_doc_ids(texts)
    return [
        *rows,
        rows[0],
        (None, texts[1]),
        (None, "like no other"),
        (2, "nor is this one"),
    ]


@given(st.lists(st.sets(st.integers(0, 30)), max_size=12), st.integers(1, 8))
def test_merge_skip_returns_members_meeting_min_count(sets, min_count):
    counts = Counter(member for members in sets for member in members)
    expected = sorted(
        (member, count) for member, count in counts.items() if count >= min_count
    )
    assert (
        list(merge_skip([sorted(members) for members in sets], min_count)) == expected
    )


def test_long_shuffled_chain_forms_one_component(spark):
    chain = random.Random(4).sample(range(60), 60)
    edges_df = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in zip(chain, chain[1:])], ["node", "lower"]
    )
    with WorkingTables(spark) as tables:
        assert_same_rows(
            find_component_roots(tables, edges_df), [(node, 0) for node in range(1, 60)]
        )


@pytest.mark.parametrize(
    "size, percent, tile_shingles", [(3, 90, 20 * SET_OVERHEAD), (5, 80, TILE_SHINGLES)]
)
def test_similarity_components_match_brute_force(spark, size, percent, tile_shingles):
    rows = make_corpus_with_near_duplicates()
    components_df = similarity_components(
        create_documents_df(spark, rows), size, percent / 100, tile_shingles
    )
    expected = brute_force_components(rows, size, percent)
    assert_same_rows(
        components_df.select("doc_id", "n_shingles", "component_id"), expected
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = assign_doc_ids([text for _, text in make_corpus_with_near_duplicates()])
    first_ids = {
        text: doc_id for doc_id, text in reversed(rows) if get_shingles(text, 2)
    }
    shingle_sets = sorted(
        ((doc_id, get_shingles(text, 2)) for text, doc_id in first_ids.items()),
        reverse=True,
    )
    expected = [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if x & y
    ]
    expected += [
        (doc_id, first_ids[text], 1.0)
        for doc_id, text in rows
        if first_ids.get(text, doc_id) != doc_id
    ]
    pairs_df = find_similar_pairs(
        create_documents_df(spark, [*rows, rows[5], (None, rows[6][1])]),
        2,
        0.875,
        40 * SET_OVERHEAD,
    )
    assert_same_rows(pairs_df, [pair for pair in expected if pair[2] >= 0.875])


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rows = [
        (2, "a b c"),
        (2, "a b c"),
        (3, "A b c"),
        (None, "a b c"),
        (None, "alone"),
        (4, None),
        (5, ""),
        (6, ""),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [rows[0], *rows[4:]])


def test_duplicate_texts_do_not_cause_partition_skew(spark):
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, assign_doc_ids([" "] * 300 + ["a b c"] * 300))
    )
    partition_sizes = [
        row["count"]
        for row in deduplicated_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 301 and max(partition_sizes) < 150


def test_empty_input_has_no_components_or_pairs(spark):
    assert (
        similarity_components(create_documents_df(spark, [])).count()
        == find_similar_pairs(create_documents_df(spark, [])).count()
        == 0
    )


def test_components_plan_matches_brute_force_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected = brute_force_components(load_sample_documents(data_dir), 3, 90)
    assert_same_rows(plans.similar_document_components(spark, data_dir), expected)
