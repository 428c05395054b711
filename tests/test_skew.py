"""Test that skew handling distributes hot keys evenly without changing results."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import coalesce, col, lit, when

from postroom.operators import ordered
from postroom.operators.skew import (
    SLICE,
    TASK_ROWS_SETTING,
    UNSLICED,
    broadcast_or_salted_join,
    has_hot_key,
    slice_hot_keys,
)
from postroom.scratch import materialize
from tests.rows import assert_same_rows, to_tuples


@pytest.fixture(scope="module")
def thousand_rows_per_task(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "1000")
    return session


def make_skewed_df(session):
    row_id = col("id")
    key = when(row_id % 3 == 0, "hot").otherwise((row_id % 500).cast("string"))
    return materialize(
        session.range(60_000).select(
            key.alias("key"), (row_id * row_id * row_id).alias("at")
        )
    )


def test_hot_key_is_split_into_balanced_contiguous_slices(thousand_rows_per_task):
    df = make_skewed_df(thousand_rows_per_task)
    sliced = sorted(
        to_tuples(slice_hot_keys(df, ["key"], ["at"]).select("key", "at", SLICE))
    )
    hot_key_slices = [slice_no for key, _, slice_no in sliced if key == "hot"]
    assert has_hot_key(df, ["key"])
    assert hot_key_slices == sorted(hot_key_slices)
    assert max(Counter(hot_key_slices).values()) < 2000
    assert {slice_no for key, _, slice_no in sliced if key != "hot"} == {UNSLICED}


def test_uniformly_distributed_keys_are_not_sliced(thousand_rows_per_task):
    df = make_skewed_df(thousand_rows_per_task).filter(col("key") != "hot")
    assert not has_hot_key(df, ["key"])
    assert slice_hot_keys(df, ["key"], ["at"]) is None


def test_running_aggregates_scale_to_thousands_of_slices(crowded):
    df = crowded.range(100_000).withColumn("key", lit(0))
    result_df = ordered.add_running_aggregates(
        df, ["key"], ["id"], {"place": ordered.total(lit(1))}
    )
    assert result_df.filter(col("place") == col("id") + 1).count() == 100_000


def test_running_count_numbers_tied_rows_consecutively(crowded):
    df = crowded.range(500).select(lit("key").alias("key"), lit(7).alias("at"))
    result_df = ordered.add_running_aggregates(
        df, ["key"], ["at"], {"place": ordered.total(lit(1))}
    )
    assert sorted(row.place for row in result_df.collect()) == list(range(1, 501))


@pytest.mark.parametrize("session", ["spark", "crowded"])
def test_running_aggregates_match_brute_force(session, request):
    rng = random.Random(0)
    rows = [
        (
            rng.choice("aaabbc" + "xyz"[seq % 3] * (seq < 30)),
            seq,
            rng.choice([None] * 30 + [-4, 1, 9]),
        )
        for seq in range(400)
    ]
    df = request.getfixturevalue(session).createDataFrame(
        rows, "key string, at int, value int"
    )
    amount = coalesce("value", lit(0))
    aggregates = (
        ordered.previous,
        ordered.following,
        ordered.greatest_before,
        ordered.least_after,
    )
    columns = {aggregate.__name__: aggregate("value") for aggregate in aggregates}
    result_df = ordered.add_running_aggregates(
        df,
        ["key"],
        ["at"],
        columns,
        {"to": ordered.total(amount), "on": ordered.suffix_sum(amount)},
    )

    expected = []
    for key, seq, value in rows:
        non_null = [(i, v) for k, i, v in rows if k == key and v is not None]
        before = [v for i, v in non_null if i < seq]
        after = [v for i, v in non_null if i > seq]
        nearest = (before[-1] if before else None, after[0] if after else None)
        extremes = (max(before, default=None), min(after, default=None))
        expected.append(
            (
                key,
                seq,
                value,
                *nearest,
                *extremes,
                sum(before, value or 0),
                sum(after, value or 0),
            )
        )
    assert_same_rows(result_df.select(*df.columns, *columns, "to", "on"), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(crowded, how):
    keys = ["hot"] * 200 + ["unknown"] * 100 + [None] * 100 + ["cold", "other"]
    df = crowded.createDataFrame(
        list(zip(keys, range(len(keys)))), "key string, number int"
    )
    lookup_df = crowded.createDataFrame(
        [("hot", 1), ("cold", 2), ("unused", 3)], "key string, fact int"
    )
    assert_same_rows(
        broadcast_or_salted_join(df, lookup_df, ["key"], how),
        to_tuples(df.join(lookup_df, "key", how)),
    )
