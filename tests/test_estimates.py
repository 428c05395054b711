"""Test that each approximate result is within its stated error bound of the exact result."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import pytest

from postroom.jobs.traffic import sketch_active_users
from postroom.plans import reports
from tests.brute_force.messages import frames, group_rows, parcels
from tests.rows import timestamp_to_date, to_tuples


@pytest.fixture(params=["odd rows", "sample"])
def folder(request, odd_tables, data_root):
    return odd_tables if request.param == "odd rows" else f"{data_root}/sf0.01"


def test_active_user_estimates_are_within_tolerance_after_rerun(
    spark, folder, tmp_path
):
    activity = {
        (frame.relay_id, timestamp_to_date(frame.ts), frame.sender)
        for frame in frames(folder)
        if frame.sender
    }
    for _ in range(2):
        rows = to_tuples(
            sketch_active_users(spark, f"{folder}/frames.parquet", str(tmp_path))
        )
    assert sorted(row[:2] for row in rows) == sorted({entry[:2] for entry in activity})
    for relay, day, *estimates in rows:
        exact = [
            len(
                {
                    user
                    for relay_id, event_date, user in activity
                    if (relay_id, event_date) == (relay, day)
                }
            ),
            len(
                {
                    user
                    for relay_id, event_date, user in activity
                    if relay_id == relay and event_date <= day
                }
            ),
            len({user for _, event_date, user in activity if event_date == day}),
        ]
        assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_parcel_size_percentiles_are_within_rank_error(spark, folder):
    groups = group_rows(
        parcels(folder),
        lambda parcel: (parcel.relay_id, "file" if "file" in parcel.body else "text"),
    )
    rows = to_tuples(reports.approx_parcel_sizes(spark, folder))
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for relay, payload_type, count, max_size, *estimates in rows:
        sizes = sorted(
            len(parcel.raw.encode()) for parcel in groups[relay, payload_type]
        )
        assert (count, max_size, estimates) == (
            len(sizes),
            sizes[-1],
            sorted(estimates),
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(sizes, estimate) + 1, bisect_right(sizes, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_hot_recipient_counts_are_within_tolerance(spark, folder):
    counts = Counter(
        parcel.recipient for parcel in parcels(folder) if parcel.recipient is not None
    )
    total = counts.total()
    rows = to_tuples(reports.approx_hot_recipients(spark, folder))
    assert {name for name, count in counts.items() if count >= 0.002 * total} <= {
        row[0] for row in rows
    }
    for name, estimate, reported_total in rows:
        assert reported_total == total
        assert abs(estimate - counts[name]) <= 0.001 * total <= counts[name]


def test_relay_overlap_approximates_jaccard_similarity(spark, folder):
    ids = {
        relay: {p.id for p in group} - {None}
        for relay, group in group_rows(parcels(folder), "relay_id").items()
    }
    exact = {
        (a, b): len(ids[a] & ids[b]) / len(ids[a] | ids[b])
        for a, b in combinations(sorted(ids), 2)
    }
    estimates = {
        row[:2]: row[2]
        for row in to_tuples(reports.approx_relay_overlap(spark, folder))
    }
    assert estimates and {
        pair for pair, overlap in exact.items() if overlap >= 0.1
    } <= set(estimates)
    for pair, estimate in estimates.items():
        assert exact[pair] >= 0.02 and estimate == pytest.approx(exact[pair], abs=0.04)
