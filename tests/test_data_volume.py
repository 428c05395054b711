"""Tests for the data volume jobs move per frame, measured from the Spark event log. Users and messages are synthetic."""

import json
import random
import uuid
from contextlib import contextmanager

import pytest

from postroom.jobs.repair import repair_statuses, status_table
from postroom.plans.catalog import PLANS
from postroom.sources.inputs import FRAMES
from tests.rows import SECOND, START, write_rows


def generate_high_volume_log() -> list[tuple]:
    rng, rows = random.Random(0), []
    users = [f"{rng.randbytes(6).hex()}@post.example" for _ in range(150)]

    def generate_uuid() -> str:
        return str(uuid.UUID(int=rng.getrandbits(128)))

    for session in range(1500):
        relay, conn, user = f"r{session % 3}", generate_uuid(), rng.choice(users)
        parcel = {
            "sender": user,
            "recipient": rng.choice(users),
            "id": generate_uuid(),
            "string": rng.randbytes(50).hex(),
        }
        messages = [
            ("message", json.dumps(envelope))
            for envelope in [parcel, *[{"sender": user}] * 3]
        ]
        for step, (kind, raw) in enumerate(
            [("open", None), *messages, ("close", None)]
        ):
            seq = 6 * session + 25 * step
            rows.append(
                (
                    relay,
                    seq,
                    START + seq * SECOND,
                    conn,
                    f"c{session}",
                    kind,
                    raw,
                    START + seq * SECOND,
                )
            )
    return sorted(rows, key=lambda row: row[1])


def run_late_frame_repair(spark, folder):
    statuses_df = spark.createDataFrame(
        [], "relay_id string, parcel_seq bigint, status string, end_seq bigint"
    )
    status_table(spark, f"{folder}/statuses").replace(statuses_df)
    late_frames_path = write_rows(
        f"{folder}/late", "frames", generate_high_volume_log()[:30]
    )
    return repair_statuses(
        spark,
        f"{folder}/statuses",
        FRAMES.path_in(folder),
        late_frames_path,
        f"{folder}/repaired",
    )


@contextmanager
def event_log(spark, folder):
    """Capture Spark listener events in the `with` block. The yielded list is populated on exit."""
    jvm = spark._jvm
    context = spark._jsc.sc()
    events = []
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield events
        context.listenerBus().waitUntilEmpty(120_000)
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    with open(folder / "events") as log_file:
        events += (
            json.loads(line)
            for line in log_file
            if line.startswith('{"Event":"SparkListener')
        )


def test_relay_placement_does_not_broadcast_user_tables(spark, odd_tables, tmp_path):
    with event_log(spark, tmp_path) as events:
        PLANS["relay_placement_plan"](spark, odd_tables).collect()
    job_properties = (
        event["Properties"]
        for event in events
        if event["Event"] == "SparkListenerJobStart"
    )
    # The two allowed broadcasts have one row per relay: relay traffic and relay indices.
    assert (
        0
        < sum(
            "broadcast exchange" in properties.get("spark.job.tags", "")
            for properties in job_properties
        )
        <= 2
    )
