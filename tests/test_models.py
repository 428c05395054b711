"""Evaluate the models on held-out data. The users and messages generated here are synthetic."""

import json
import random
from collections import Counter

import numpy as np
import pytest

from postroom.models.placement import plan_placement
from postroom.plans import models
from postroom.sources.inputs import FRAMES, RELAYS
from tests.brute_force import network, relays
from tests.brute_force.messages import count, count_distinct, frames, group_rows
from tests.rows import (
    DAY,
    HOUR,
    MINUTE,
    START,
    assert_same_rows,
    to_records,
    to_tuples,
    write_tables,
)

FORECAST_START = START + 2 * DAY


def compute_auc(positive_scores, negative_scores):
    return (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2


def test_collection_forecast_scores_collected_parcels_higher(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = to_tuples(models.collection_forecast(spark, data_dir))
    queued = (
        p
        for p in relays.run(data_dir, relays.UNLIMITED).queued
        if p.recipient is not None
    )
    holdout = [p for p in queued if 0 <= p.ts - FORECAST_START < 23 * HOUR]
    assert_same_rows(
        [row[:3] for row in rows],
        [(*p.key, bool(p.end) and p.end.ts - p.ts <= HOUR) for p in holdout],
    )
    assert all(0 <= row[3] <= 1 for row in rows)
    assert (
        compute_auc(
            *([row[3] for row in rows if row[2] is label] for label in (True, False))
        )
        >= 0.65
    )


def test_collection_forecast_does_not_leak_future_frames(spark, odd_rows, tmp_path):
    cutoff = FORECAST_START + 12 * HOUR
    log = [
        (frame[0], seq, *frame[2:])
        for seq, frame in enumerate(sorted(odd_rows["frames"], key=lambda row: row[2]))
    ]
    full_scores, early_scores = (
        {
            row[:2]: row[3]
            for row in to_tuples(
                models.collection_forecast(
                    spark, write_tables(tmp_path / name, frames=rows)
                )
            )
        }
        for name, rows in [
            ("whole", log),
            ("early", [frame for frame in log if frame[2] < cutoff]),
        ]
    )
    assert early_scores and early_scores == pytest.approx(
        {key: full_scores[key] for key in early_scores}, abs=1e-6
    )


def test_load_forecast_outperforms_hourly_mean_baseline(spark, data_root):
    rows = to_records(models.relay_load_forecast(spark, f"{data_root}/sf0.1"))
    squared_error = sum((row.predicted_opens - row.actual_opens) ** 2 for row in rows)
    assert squared_error <= 0.7 * sum(
        (row.baseline_opens - row.actual_opens) ** 2 for row in rows
    )


def test_load_forecast_has_correct_counts_and_no_data_leakage(
    spark, odd_rows, odd_tables, tmp_path
):
    opens = Counter(
        (frame.relay_id, (frame.ts - START) // HOUR)
        for frame in frames(odd_tables)
        if frame.kind == "open"
    )
    means = {
        relay: sum(opens[relay, hour] for hour in range(48)) / 48
        for relay, _ in list(opens)
    }
    rows = to_tuples(models.relay_load_forecast(spark, odd_tables))
    expected = [
        (relay, START + hour * HOUR, opens[relay, hour], means[relay])
        for relay in means
        for hour in range(48, 72)
    ]
    assert_same_rows([row[:4] for row in rows], expected)

    history_dir = write_tables(
        tmp_path,
        frames=[frame for frame in odd_rows["frames"] if frame[2] < FORECAST_START],
    )
    forecast_df = models.relay_load_forecast(spark, history_dir).select(
        "relay_id", "hour_start", "predicted_opens"
    )
    assert_same_rows(forecast_df, [(*row[:2], row[4]) for row in rows])


def test_clusters_are_compact_and_users_are_assigned_to_nearest_centroid(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.01"
    rows = to_tuples(models.user_behaviour_clusters(spark, data_dir))
    expected = []
    for user, sent in group_rows(
        (frame for frame in frames(data_dir) if frame.sender), "sender"
    ).items():
        parcels = [frame for frame in sent if frame.is_parcel]
        file_count = count(parcels, lambda parcel: parcel.file is not None)
        expected.append(
            (
                user,
                len(parcels),
                file_count,
                len(sent) - len(parcels),
                count_distinct(parcels, "recipient"),
            )
        )
    assert_same_rows([row[:5] for row in rows], expected)

    points = np.log1p([row[1:5] for row in rows])
    clusters = np.array([row[5] for row in rows])
    distances = np.array(
        [
            ((points - points[clusters == cluster_id].mean(0)) ** 2).sum(1)
            for cluster_id in range(5)
        ]
    )
    assigned_distances = distances[clusters, range(len(rows))]
    assert (assigned_distances <= distances.min(0)).mean() >= 0.95
    assert assigned_distances.sum() <= 0.4 * ((points - points.mean(0)) ** 2).sum()


def test_injected_impersonators_score_above_legitimate_users(spark, tmp_path):
    rng, log = random.Random(0), []

    def add_connection(conn, relay, hour, *envelopes):
        ts = (
            START
            + rng.randrange(3) * DAY
            + hour % 24 * HOUR
            + rng.randrange(60) * MINUTE
        )
        for raw in [None, *map(json.dumps, envelopes)]:
            log.append(
                (
                    f"r{relay % 6}",
                    len(log),
                    ts,
                    conn,
                    conn,
                    "message" if raw else "open",
                    raw,
                    ts,
                )
            )

    for user in range(24):
        identify = {"sender": f"user{user}"}
        for conn_no in range(12):
            add_connection(
                f"owner{user}-{conn_no}",
                user,
                user + rng.randrange(3),
                identify,
                identify,
            )
        if user % 3 == 0:
            add_connection(
                f"sender{user}",
                user + 3,
                0,
                {"sender": "", "recipient": f"user{user}", "string": "hi"},
            )
            add_connection(f"stranger{user}", user + 3, user + 12, identify)
    add_connection(
        "stranger-switching", 1, 1, {"sender": "somebody"}, {"sender": "user1"}
    )

    rows = to_records(
        models.impersonation_scoring(spark, write_tables(tmp_path, frames=log))
    )
    impersonators = [
        row
        for row in rows
        if row.conn_id.startswith("stranger") and row.user_name != "somebody"
    ]
    assert min(row.score for row in impersonators) > max(
        row.score for row in rows if row not in impersonators
    )
    assert sorted((row.switched, row.parcels_received) for row in impersonators) == [
        (False, 1)
    ] * 8 + [(True, 0)]


def validate_placement_and_get_loads(placement_df, data_dir):
    rows = to_records(placement_df)
    user_relays = {
        user: {row.relay_id for row in group}
        for user, group in group_rows(rows, "user_name").items()
    }
    assert set(user_relays) == network.users(data_dir)
    assert (
        sum(map(len, user_relays.values())) == len(rows)
        and max(map(len, user_relays.values())) <= 3
    )

    flows = {
        pair: weight
        for pair, weight in network.weights(data_dir).items()
        if pair[1] in user_relays
    }
    colocated = sum(
        weight
        for (sender, recipient), weight in flows.items()
        if user_relays[sender] & user_relays[recipient]
    )
    loads = [
        sum(row.messages for row in group)
        for group in group_rows(rows, "relay_id").values()
    ]
    assert sum(loads) == 2 * colocated
    assert colocated >= 0.9 * sum(flows.values())
    return loads


def test_placement_colocates_senders_with_recipients_and_balances_load(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.01"
    frames_df = FRAMES.load(spark, data_dir)
    relays_df = RELAYS.load(spark, data_dir)
    active_count = frames_df.select("relay_id").distinct().count()
    loads = validate_placement_and_get_loads(
        plan_placement(frames_df, relays_df, relay_count=active_count), data_dir
    )
    assert max(loads) <= 2 * np.mean(loads)

    unconstrained_loads = validate_placement_and_get_loads(
        models.relay_placement_plan(spark, data_dir), data_dir
    )
    assert len(unconstrained_loads) > active_count and max(unconstrained_loads) <= max(
        loads
    )


def test_placement_uses_only_reachable_relays(spark, odd_tables):
    rows = to_records(models.relay_placement_plan(spark, odd_tables))
    assert {row.user_name for row in rows} == network.users(odd_tables)
    assert {row.relay_id for row in rows} <= {"r0", "r1", "r/2"}
