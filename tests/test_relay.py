"""Test relay delivery rules against hand-computed scenarios. All names and messages are synthetic.

In a script, ``+A`` opens connection A, ``-A`` closes it, ``A=bob`` identifies it as bob, and
``A:m1>bob`` sends the parcel m1 from alice to bob.
"""

import json
import random
import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import timestamp_seconds

from postroom.operators.buffer import simulate_shared_buffer
from postroom.operators.relay import RelayLog
from postroom.operators.timing import find_first_frame_after_timeout
from postroom.reports.delivery import compute_outcomes_with_failures
from postroom.sources.inputs import FAILURES, FRAMES
from tests.rows import START, assert_same_rows, write_rows

# Each entry is (script, expected output per connection, buffered parcel statuses) for a buffer capacity of 2.
SCENARIOS = {
    "live": ("+B B=bob +A A:m1>bob", {"A": "{}", "B": "{} m1 {}"}, ""),
    "offline": ("+A A:m1>bob A:m2>bob +B B=bob", {"B": "m1 m2 {}"}, "drained drained"),
    "two connections": (
        "+B B=bob +C C=bob +A A:m1>bob",
        {"B": "{} m1 {}", "C": "{} m1 {}"},
        "",
    ),
    "drains once": (
        "+A A:m1>bob +B B=bob +C C=bob",
        {"B": "m1 {}", "C": "{}"},
        "drained",
    ),
    "closed": ("+B B=bob -B +A A:m1>bob", {"B": "{}"}, "pending"),
    "missing open": ("B=bob A:m1>bob", {"B": "{} m1 {}"}, ""),
    "renamed": (
        "+B B=bob B=carol +A A:m1>bob A:m2>carol",
        {"B": "{} {} m2 {}"},
        "pending",
    ),
    "letter case": ("+B B=Bob +A A:m1>bob", {"B": "{}"}, "pending"),
    "to oneself, unnamed": ("+A A:m1>alice", {"A": "m1 {}"}, "drained"),
    "to oneself, named": ("+A A=alice A:m1>alice", {"A": "{} m1 {} {}"}, ""),
    "no recipient": ("+B B=bob +A A:m1 B=bob", {"B": "{} {}"}, "pending"),
    "empty recipient": ("+X +A A:m1>", {"X": "m1 {}", "A": "m1 {} {}"}, ""),
    "same id twice": (
        "+A A:m1>bob A:m1>bob +B B=bob",
        {"B": "m1 m1 {}"},
        "drained drained",
    ),
    "a drain frees a slot": (
        "+A A:m1>bob A:m2>carol +C C=carol A:m3>dave",
        {"C": "m2 {}"},
        "pending drained pending",
    ),
    "eviction is final": (
        "+A A:m1>bob A:m2>carol A:m3>carol +C C=carol +B B=bob",
        {"B": "{}", "C": "m2 m3 {}"},
        "evicted drained drained",
    ),
    "to oneself evicts": (
        "+A A:m1>bob A:m2>bob -A +C C:m3>alice",
        {"C": "m3 {}"},
        "evicted pending drained",
    ),
    "live before drained": (
        "+C C:m0>bob +B B=carol B:m1>carol B=bob",
        {"B": "{} m1 {} {} m0 {}"},
        "drained",
    ),
}


def build_frames_from_script(relay: str, script: str) -> list[tuple]:
    rows = []
    for seq, step in enumerate(script.split()):
        sign, conn, name, message, recipient = re.fullmatch(
            r"([+-]?)(\w)(?:=(\w+)|:(\w+)(?:>(\w*))?)?", step
        ).groups()
        envelope = {
            "sender": name or "alice",
            "string": message,
            "id": message,
            "recipient": recipient,
        }
        raw = (
            None
            if sign
            else json.dumps(
                {key: value for key, value in envelope.items() if value is not None}
            )
        )
        rows.append(
            (
                relay,
                seq,
                START,
                conn,
                conn,
                {"+": "open", "-": "close", "": "message"}[sign],
                raw,
                START,
            )
        )
    return rows


@pytest.fixture(scope="module")
def played(spark, tmp_path_factory):
    rows = [
        row
        for name, (script, *_) in SCENARIOS.items()
        for row in build_frames_from_script(name, script)
    ]
    frames_df = FRAMES.read(
        spark, write_rows(tmp_path_factory.mktemp("scenarios") / "log", "frames", rows)
    )
    log = RelayLog.of(frames_df, capacity=2).stored()
    sent_df, _ = log.sent_and_buffered(log.deliveries)
    return (
        sent_df.orderBy("seq", "ord").collect(),
        log.outcomes.orderBy("parcel_seq").collect(),
    )


@pytest.mark.parametrize("name", SCENARIOS)
def test_scenario_produces_expected_deliveries_and_statuses(name, played):
    sent, outcomes = ([row for row in rows if row.relay_id == name] for rows in played)
    _, received, statuses = SCENARIOS[name]
    assert {
        conn: " ".join(row.id or row.raw for row in sent if row.conn_id == conn)
        for conn in received
    } == received
    assert [row.status for row in outcomes] == statuses.split()


def test_failed_write_is_retried_on_next_identify(spark, tmp_path):
    rows = build_frames_from_script(
        "live", "+B B=bob +A A:m1>bob B=bob"
    ) + build_frames_from_script("drain", "+A A:m1>bob +B B=bob B=bob")
    log = RelayLog.of(FRAMES.read(spark, write_rows(tmp_path / "log", "frames", rows)))
    failures_df = spark.createDataFrame(
        [("live", 3, "B"), ("drain", 3, "B"), ("drain", 4, "Z")], FAILURES.schema
    )
    expected = [("live", 3, "drained", 4, 0, 1), ("drain", 1, "drained", 4, 0, 0)]
    assert_same_rows(compute_outcomes_with_failures(log, failures_df), expected)


@pytest.mark.parametrize("capacity", [1, 3, 25, 150])
def test_sliced_buffer_simulation_matches_sequential_simulation(crowded, capacity):
    rng = random.Random(capacity)
    queued = []
    expected = []
    for relay, max_wait in [("brisk", 10), ("mixed", 400), ("slow", 5000)]:
        waits = [
            rng.choice([None, 0, *(2 * rng.randrange(max_wait) + 1 for _ in range(6))])
            for _ in range(500)
        ]
        drain_seqs = {
            2 * i: None if wait is None else 2 * i + wait
            for i, wait in enumerate(waits)
        }
        buffer, evicted = [], {}
        for seq in drain_seqs:
            buffer = [
                entry
                for entry in buffer
                if drain_seqs[entry] is None or drain_seqs[entry] >= seq
            ] + [seq]
            if len(buffer) > capacity:
                evicted[buffer.pop(0)] = seq
        queued += [(relay, seq, drain_seq) for seq, drain_seq in drain_seqs.items()]
        expected += [
            (relay, seq, evicted.get(seq, drain_seq))
            for seq, drain_seq in drain_seqs.items()
        ]
    queued_df = crowded.createDataFrame(
        queued, "relay_id string, parcel_seq bigint, drain_seq bigint"
    )
    assert_same_rows(
        simulate_shared_buffer(queued_df, capacity).select(
            "relay_id", "parcel_seq", "end_seq"
        ),
        expected,
    )


def test_buffer_rejects_zero_capacity(spark):
    with pytest.raises(ValueError, match="at least one slot"):
        simulate_shared_buffer(spark.range(1), capacity=0)


@pytest.mark.parametrize("skewed", [False, True])
def test_timeout_detection_handles_out_of_order_timestamps(crowded, skewed):
    rng = random.Random(3)
    times = [rng.randrange(40) + seq // 4 for seq in range(200)]
    frames_df = crowded.createDataFrame(
        [("r0", *event) for event in enumerate(times)],
        "relay_id string, seq bigint, at bigint",
    )
    frames_df = frames_df.withColumn("ts", timestamp_seconds("at"))
    alerts_df = find_first_frame_after_timeout(
        frames_df.withColumnRenamed("seq", "parcel_seq"),
        frames_df,
        timedelta(seconds=10),
        skewed,
    )
    after_timeout = {
        seq: [i for i in range(seq, len(times)) if times[i] > ts + 10]
        for seq, ts in enumerate(times)
    }
    assert_same_rows(
        alerts_df.select("parcel_seq", "alert_seq"),
        [(seq, seqs[0]) for seq, seqs in after_timeout.items() if seqs],
    )
