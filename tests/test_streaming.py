"""Tests for streaming jobs with uneven batches, cross-batch duplicates, restarts and crashes."""

import json
import random
import threading
import time
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from postroom.jobs.downloads import DownloadFolders
from postroom.sources.tables import Table
from postroom.streaming import monitoring, receiving
from tests.brute_force import clients, messages, relays
from tests.rows import (
    HOUR,
    MINUTE,
    SECOND,
    START,
    assert_same_rows,
    to_tuples,
    write_rows,
)


def check_inboxes(rows, data_dir):
    deliveries = relays.deliveries(data_dir)
    assert_same_rows([row[:2] for row in rows], list(deliveries))
    for row in rows:
        assert row[2:] in {
            (write.parcel.relay_id, write.parcel.seq, write.parcel.string)
            for write in deliveries[row[:2]]
        }


def check_recent_dedup(rows, data_dir):
    copies = clients.group_by_message(messages.receipts(data_dir))
    assert_same_rows([row[:2] for row in rows], list(copies))
    for client_id, message_id, passed_count in rows:
        timestamps = {copy.ts for copy in copies[client_id, message_id]}
        assert (
            1
            <= passed_count
            <= (
                1
                if max(timestamps) - min(timestamps) < 10 * MINUTE
                else len(timestamps)
            )
        )


def test_dedup_state_survives_restarts_then_expires(spark, tmp_path):
    source, output, state = (
        str(tmp_path / name) for name in ("source", "output", "state")
    )
    for event_no, (minute, message_id) in enumerate(
        [(0, "m1"), (9, "m1"), (60, "m2"), (61, "m1")]
    ):
        receipt = (
            "k0",
            event_no,
            START + minute * MINUTE,
            "r0",
            1,
            "message",
            json.dumps({"id": message_id}),
        )
        write_rows(f"{source}/{event_no}", "receipts", [receipt])
        receiving.run_recent_dedup(spark, source, output, state)
    assert_same_rows(
        Table(spark, f"{output}/passed").read().select("event_no"), [(0,), (2,), (3,)]
    )


def make_keep_alive_frame(seq, user, ts, logged_at):
    return "r0", seq, ts, "c0", None, "message", json.dumps({"sender": user}), logged_at


def count_appended_rows(job, output_dir):
    """Run the job and count rows appended under the directory, asserting that no existing Parquet file is removed."""
    existing_files = set(Path(output_dir).rglob("*.parquet"))
    job()
    assert all(file.exists() for file in existing_files)
    return sum(
        pq.read_metadata(file).num_rows
        for file in set(Path(output_dir).rglob("*.parquet")) - existing_files
    )


def test_incremental_batch_writes_only_affected_sessions(spark, tmp_path):
    source, output, state = (
        str(tmp_path / name) for name in ("source", "output", "state")
    )
    history = [
        make_keep_alive_frame(seq, f"u{seq % 100}", START + seq * MINUTE, START)
        for seq in range(1000)
    ]
    for batch_name, rows, expected_count in [
        ("history", history, 1000),
        ("new", [make_keep_alive_frame(-1, "u0", START + SECOND, START)], 2),
    ]:
        write_rows(f"{source}/{batch_name}", "frames", rows)
        job = partial(monitoring.run_heartbeat_sessions, spark, source, output, state)
        assert count_appended_rows(job, f"{output}/sessions") == expected_count
    assert_same_rows(
        monitoring.get_session_table(spark, output)
        .read()
        .groupBy("identifies")
        .count(),
        [(1, 999), (2, 1)],
    )


def test_incremental_batch_writes_only_affected_downloads_and_keeps_no_state_for_polling_clients(
    spark, odd_tables, tmp_path
):
    def make_receipt(client_id, event_no, filename, encoded_content):
        raw = json.dumps(
            {"id": str(event_no), "filename": filename, "file": encoded_content}
        )
        return client_id, event_no, START, "r0", 1, "message", raw

    source, output, state = (
        str(tmp_path / name) for name in ("source", "output", "state")
    )
    history = [
        make_receipt(client_id, event_no, f"f{event_no}", "")
        for event_no in range(500)
        for client_id in ("k0", "k1")
    ]
    job = partial(
        receiving.run_download_folders,
        spark,
        source,
        f"{odd_tables}/client_runs.parquet",
        output,
        state,
    )
    for batch_name, rows, expected_count in [
        ("history", history, 500),
        ("new", [make_receipt("k0", 500, "f7", "aGk=")], 1),
    ]:
        write_rows(f"{source}/{batch_name}", "receipts", rows)
        assert count_appended_rows(job, f"{output}/folders") == expected_count
    listing = DownloadFolders(spark, f"{output}/folders").listing()
    assert_same_rows(
        listing.groupBy("content", "writes").count(), [(b"", 1, 499), (b"hi", 2, 1)]
    )
    assert spark.read.format("statestore").load(f"{state}/first_copies").count() == 501


def test_late_and_out_of_order_frames_are_quarantined_unchanged(spark, tmp_path):
    source, output, state = (
        str(tmp_path / name) for name in ("source", "output", "state")
    )
    now = START + 9 * HOUR
    on_time = make_keep_alive_frame(1, "a", now, now)
    delayed = make_keep_alive_frame(2, "b", START, now)
    out_of_order = make_keep_alive_frame(3, "c", START, START)
    for batch_name, rows in [
        ("first", [on_time, delayed]),
        ("second", [on_time, out_of_order]),
    ]:
        write_rows(f"{source}/{batch_name}", "frames", rows)
        monitoring.run_traffic_windows(spark, source, output, state)
    assert_same_rows(
        Table(spark, f"{output}/windows").read().select("window_start", "messages"),
        [(now, 1)],
    )
    assert_same_rows(Table(spark, f"{output}/too_late").read(), [delayed])
    assert_same_rows(Table(spark, f"{output}/out_of_order").read(), [out_of_order])


def run_with_corrupt_lines(job, tmp_path, rows):
    """For each row, write a JSON Lines file with injected corrupt lines and run the job. Return the corrupt lines."""
    source, corrupt_lines = tmp_path / "source.jsonl", []
    source.mkdir()
    for index, row in enumerate(rows):
        line = json.dumps(
            {"relay_id": "r0", "ts": "2025-03-10T00:00:00Z", "kind": "message", **row}
        )
        corrupt_lines += [line[:-2], json.dumps({"keyless": index})]
        (source / str(index)).write_text(
            "\n".join([corrupt_lines[-2], line, "", corrupt_lines[-1]])
        )
        job(str(source), str(tmp_path / "output"), str(tmp_path / "state"))
    return [(line,) for line in corrupt_lines]


def test_corrupt_lines_bypass_streaming_state(spark, tmp_path):
    receipts = [
        {"client_id": "k0", "event_no": event_no, "raw": json.dumps({"id": "m1"})}
        for event_no in (1, 2)
    ]
    corrupt_lines = run_with_corrupt_lines(
        partial(receiving.run_recent_dedup, spark), tmp_path, receipts
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/output/torn_receipts"), corrupt_lines
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/output/passed").select("event_no", "id"),
        [(1, "m1")],
    )
