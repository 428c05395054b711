"""Test the side outputs and rerun behaviour of the batch jobs."""

import base64
import hashlib
import json
import random
import re
import uuid
from datetime import date
from unittest.mock import Mock

import pytest

from postroom.__main__ import parse
from postroom.jobs import (
    archive,
    daily,
    downloads,
    exchange,
    receiving,
    relaying,
    repair,
    sending,
    traffic,
)
from postroom.operators.relay import RelayLog
from postroom.reports import delivery, quality
from postroom.sources.folders import list_files
from postroom.sources.inputs import FRAMES
from postroom.sources.tables import Table
from tests.brute_force import EXPECTED, clients, messages, relays, senders
from tests.rows import DAY, START, assert_same_rows, to_tuples, write_rows


@pytest.fixture
def run(spark, odd_tables, tmp_path):
    def run_job(job, *inputs, **options):
        return job(
            spark,
            *(f"{odd_tables}/{name}.parquet" for name in inputs),
            output=str(tmp_path),
            **options,
        )

    return run_job


@pytest.fixture
def written(spark, tmp_path):
    return (
        lambda name, *columns: Table(spark, str(tmp_path / name))
        .read()
        .select(*columns or "*")
    )


def get_unreadable_requests(data_dir):
    return [
        (r.request_id, "unreadable_file")
        for r in senders.requests(data_dir)
        if r.path and r.content is None
    ]


def test_send_requests_is_idempotent_with_stable_ids(
    run, written, odd_tables, tmp_path
):
    results = [
        to_tuples(run(sending.send_requests, "requests", "relays")) for _ in range(2)
    ]
    assert_same_rows(*results)

    files = tmp_path.glob("envelopes/relay=*/*.json")
    records = [
        (file.parent.name, json.loads(line))
        for file in files
        for line in file.read_bytes().splitlines()
    ]
    assert {(partition, record["relay_id"]) for partition, record in records} == {
        ("relay=r0", "r0"),
        ("relay=r1", "r1"),
        ("relay=r%2F2", "r/2"),
    }
    ids = {
        record["request_id"]: record["envelope"]["id"]
        for _, record in records
        if "id" in record["envelope"]
    }
    assert len({uuid.UUID(message_id) for message_id in ids.values()}) == len(ids)

    expected = []
    for copy in senders.copies(odd_tables):
        values = copy.values | {
            "id": copy.values["id"] and ids[copy.request.request_id]
        }
        envelope = {key: value for key, value in values.items() if value is not None}
        expected.append(
            {
                "request_id": copy.request.request_id,
                "url_no": copy.url_no,
                "relay_id": copy.relay_id,
                "envelope": envelope,
            }
        )
    assert (
        sorted(
            (record for _, record in records),
            key=lambda r: (r["request_id"], r["url_no"]),
        )
        == expected
    )
    assert_same_rows(
        results[0],
        [
            (*list(record.values())[:3], *map(record["envelope"].get, messages.KEYS))
            for record in expected
        ],
    )
    assert_same_rows(
        written("rejected_requests", "request_id", "reason"),
        get_unreadable_requests(odd_tables),
    )


def test_send_folder_preserves_file_contents(spark, tmp_path):
    files = {
        **dict.fromkeys(
            [".hidden", "_under", "x", ".x.crc", "at 12:00", "in/side/y"], b"1"
        ),
        "empty": b"",
        "a b%é.gz": bytes(range(256)) * 999,
    }
    for name, content in files.items():
        (tmp_path / "files" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "files" / name).write_bytes(content)
    sent = sending.send_folder(
        spark, str(tmp_path / "files"), "ann", "bob", str(tmp_path / "out")
    ).collect()
    assert {
        row.filename: base64.b64decode(row.file, validate=True) for row in sent
    } == {messages.clean(name): content for name, content in files.items()}
    assert sorted(row.byte_count for row in sent) == sorted(map(len, files.values()))
    assert {(row.sender, row.recipient) for row in sent} == {("ann", "bob")}
    assert len({uuid.UUID(row.id) for row in sent}) == len(files)
    listing_df = list_files(spark, f"file:{tmp_path}/files/", page_size=3)
    assert_same_rows(
        listing_df, [(name, len(content)) for name, content in files.items()]
    )


def test_list_files_recurses_without_per_file_jvm_calls(spark, tmp_path, monkeypatch):
    subfolders = ["a", "a/_b", "a/_b/.c d%é", "at 12:00/e"]
    names = ["x", ".x.crc", *map(str, range(500))]
    sizes = {
        f"{subfolder}/{name}": size
        for subfolder in subfolders
        for size, name in enumerate(names)
    }
    (tmp_path / "empty").mkdir()
    for path, size in sizes.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(bytes(size))
    client = spark.sparkContext._gateway._gateway_client
    monkeypatch.setattr(
        client, "send_command", send_command_spy := Mock(wraps=client.send_command)
    )
    listing_df = list_files(spark, str(tmp_path), page_size=300)
    assert send_command_spy.call_count < len(sizes)
    assert_same_rows(listing_df, list(sizes.items()))


def test_large_file_content_is_preserved_across_jobs(spark, written, tmp_path):
    content = random.Random(0).randbytes(20 * 10**6)
    output = str(tmp_path)
    (tmp_path / "outbox").mkdir()
    (tmp_path / "outbox/large").write_bytes(content)
    sent = (
        sending.send_folder(spark, f"{output}/outbox", "ann", "ann", output)
        .drop("byte_count", "text")
        .first()
    )
    raw = json.dumps(sent.asDict())
    frames_path = write_rows(
        tmp_path / "frames",
        "frames",
        [("r0", 1, START, "c0", "k0", "message", raw, START)],
    )
    receipts_path = write_rows(
        tmp_path / "receipts", "receipts", [("k0", 1, START, "r0", 1, "message", raw)]
    )
    runs_path = write_rows(
        tmp_path / "runs", "client_runs", [("k0", "listen", "ann", "", START)]
    )

    def checksum_matches(df, column, expected_bytes):
        return to_tuples(df.selectExpr(f"md5({column})")) == [
            (messages.md5(expected_bytes),)
        ]

    assert checksum_matches(
        archive.decode_log(spark, frames_path, output), "unbase64(file)", content
    )
    assert checksum_matches(
        relaying.replay(spark, frames_path, output).filter("via = 'drain'"),
        "raw",
        raw.encode(),
    )
    archive.extract_files(spark, frames_path, output)
    assert checksum_matches(written("files"), "content", content)
    receiving.listen(spark, receipts_path, runs_path, output)
    assert checksum_matches(written("files", "event_no", "content"), "content", content)


def test_replay_overwrites_previous_output(spark, run, written, odd_tables, tmp_path):
    run(relaying.replay, "frames")
    run(relaying.replay, "frames", capacity=3)
    reference = relays.run(odd_tables, 3)
    assert spark.read.json(f"{tmp_path}/sent").count() == len(reference.sent)
    buffered = [
        (*parcel.key, parcel.raw)
        for parcel in reference.queued
        if parcel.status == "pending"
    ]
    assert_same_rows(
        written("still_buffered", "relay_id", "parcel_seq", "raw"), buffered
    )
    assert_same_rows(written("malformed"), EXPECTED["quarantine_frames"](odd_tables))


def test_daily_relay_resumes_and_skips_processed_dates(run, odd_tables):
    first_day = to_tuples(
        run(daily.relay_one_date, "frames", load_date=date(2025, 3, 10))
    )
    assert {row[-1] for row in first_day} == {date(2025, 3, 10)}
    expected = EXPECTED["relay_daily_increment_job"](odd_tables)
    assert_same_rows(run(daily.relay_daily, "frames"), expected)
    assert_same_rows(
        run(daily.relay_one_date, "frames", load_date=date(2025, 3, 11)), expected
    )
    with pytest.raises(ValueError, match="applied already"):
        run(daily.relay_one_date, "frames", load_date=date(2025, 3, 9))


def test_load_date_filter_is_pushed_down_as_range_predicate(spark, odd_tables, capsys):
    frames_df = FRAMES.load(spark, odd_tables)
    day = date(2025, 3, 11)
    filtered_df = daily.filter_by_load_date(frames_df, day)
    assert_same_rows(
        filtered_df,
        [
            row[:-1]
            for row in to_tuples(daily.with_load_date(frames_df))
            if row[-1] == day
        ],
    )
    filtered_df.explain("formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(seq", capsys.readouterr().out
    )


def test_extract_files_preserves_content_and_quarantines_invalid_files(
    run, written, odd_tables
):
    run(archive.extract_files, "frames")
    parcels = messages.parcels(odd_tables)
    key_columns = ("relay_id", "parcel_seq")
    valid_files = [
        (p.relay_id, p.seq, p.safe_name, p.content)
        for p in parcels
        if p.content is not None
    ]
    assert_same_rows(
        written("files", *key_columns, "safe_name", "content"), valid_files
    )
    invalid_files = [
        (p.relay_id, p.seq, p.file_error, p.file) for p in parcels if p.file_error
    ]
    assert_same_rows(written("bad_files", *key_columns, "error", "file"), invalid_files)


def test_inboxes_contain_texts_and_files_after_write_failures(run, written, odd_tables):
    run(
        relaying.deliver_to_inboxes, "frames", failures=f"{odd_tables}/failures.parquet"
    )
    sent = relays.simulate_relays(
        messages.frames(odd_tables), failures=relays.failed(odd_tables)
    ).sent
    accepted = [
        (w.to.client_id, w.parcel)
        for w in relays.accepted_writes(sent, lambda frame: frame.ts)
    ]
    for table, column in [("texts", "line"), ("files", "content")]:
        expected = [
            (client, p.id, getattr(p, column))
            for client, p in accepted
            if getattr(p, column) is not None
        ]
        assert_same_rows(written(table, "client_id", "id", column), expected)


@pytest.mark.parametrize(
    "job, inputs, table",
    [
        (downloads.keep_versions, ["saved_files"], "file_versions"),
        (receiving.recover_files, [], "recovered_files"),
        (receiving.recover_unheard, [], "files"),
    ],
)
def test_stored_files_match_reported_checksums(job, inputs, table, run, written):
    checksums = to_tuples(
        run(job, *inputs, "receipts", "client_runs")
        .select("client_id", "content_md5")
        .dropna()
    )
    stored = to_tuples(written(table, "client_id", "content"))
    assert checksums
    assert_same_rows(
        [(client, messages.md5(content)) for client, content in stored], checksums
    )


def test_log_compaction_preserves_message_outcomes(spark, run, odd_tables, tmp_path):
    assert run(repair.compact_log, "frames", "failures").count() < len(
        messages.frames(odd_tables)
    )
    outcomes_df = RelayLog.of(FRAMES.read(spark, f"{tmp_path}/archive")).fates
    expected = [(*p.key, p.status, p.end_seq) for p in relays.run(odd_tables).fates]
    assert_same_rows(
        outcomes_df.select("relay_id", "parcel_seq", "status", "end_seq"), expected
    )


def test_repair_is_idempotent_and_rewrites_only_relays_with_late_frames(
    spark, odd_rows, odd_tables, tmp_path
):
    late_rows = {
        row for row in odd_rows["frames"] if row[0] == "r/2" and row[1] % 4 == 0
    }
    applied_path = write_rows(
        tmp_path / "applied", "frames", list(set(odd_rows["frames"]) - late_rows)
    )
    inputs = (
        str(tmp_path / "statuses"),
        applied_path,
        write_rows(tmp_path / "late", "frames", list(late_rows)),
    )
    outcomes_df = RelayLog.of(FRAMES.read(spark, applied_path)).fates.select(
        "relay_id", "parcel_seq", "status", "end_seq"
    )
    statuses = repair.status_table(spark, inputs[0]).replace(outcomes_df)
    first_run, second_run = (
        to_tuples(repair.repair_statuses(spark, *inputs, str(tmp_path)))
        for _ in range(2)
    )
    assert {row[3] for row in first_run} == {"inserted", "updated"}
    assert_same_rows(second_run, first_run)
    assert_same_rows(
        statuses.read(),
        [(*p.key, p.status, p.end_seq) for p in relays.run(odd_tables).fates],
    )
    assert [partition.name for partition in tmp_path.glob("statuses/_retired/*")] == [
        "relay=r%2F2"
    ]


@pytest.mark.parametrize("job", [receiving.poll, receiving.listen])
def test_clients_write_texts_and_files_and_quarantine_invalid_records(
    job, run, written, odd_tables
):
    run(job, "receipts", "client_runs")
    accepted = clients.accepted(odd_tables, [job.__name__])
    key_columns = ("client_id", "event_no")
    for table, column, field, rows in [
        ("texts", "line", "line", accepted),
        ("files", "content", "content", accepted),
        ("bad_files", "error", "file_error", accepted),
        (
            "malformed",
            "error",
            "error",
            clients.get_receipts_by_mode(odd_tables, job.__name__),
        ),
    ]:
        expected = [
            (r.client_id, r.event_no, getattr(r, field))
            for r in rows
            if getattr(r, field) is not None
        ]
        assert_same_rows(written(table, *key_columns, column), expected)


def test_update_folders_ignores_already_applied_receipts(
    spark, run, odd_rows, odd_tables, tmp_path
):
    early_path = write_rows(
        tmp_path / "early",
        "receipts",
        [row for row in odd_rows["receipts"] if row[1] < 30],
    )
    saved_files_path = f"{odd_tables}/saved_files.parquet"
    runs_path = f"{odd_tables}/client_runs.parquet"
    downloads.update_folders(
        spark, saved_files_path, early_path, runs_path, str(tmp_path)
    )
    for _ in range(2):
        listing_df = run(
            downloads.update_folders, "saved_files", "receipts", "client_runs"
        )
        actual_df = listing_df.select(
            "client_id",
            "file_name",
            "action",
            "writes",
            "id",
            "byte_count",
            "content_md5",
        )
        assert_same_rows(actual_df, EXPECTED["download_folder_upsert"](odd_tables))


def test_exchange_preserves_file_contents_end_to_end(run, written, odd_tables):
    inbox_df = run(exchange.run_exchange, "requests", "relays")
    contents = {
        request.request_id: request.content for request in senders.requests(odd_tables)
    }
    received = to_tuples(
        written("files")
        .join(inbox_df, ["reader_id", "id"])
        .select("source_id", "content")
    )
    assert received and all(contents[source] == content for source, content in received)
    assert (
        0
        < max(
            row["count"]
            for row in written("still_buffered").groupBy("relay_id").count().collect()
        )
        <= 100
    )
    assert_same_rows(
        written("rejected_requests", "request_id", "reason"),
        get_unreadable_requests(odd_tables),
    )


def test_log_ingestion_is_idempotent(run, written, odd_tables):
    lines = EXPECTED["log_ingest_job"](odd_tables)
    archived = [
        (frame.relay_id, frame.seq, frame.raw) for frame in messages.frames(odd_tables)
    ]
    archived += [
        (line[2], line[3], line[-1]) for line in lines if line[1] == "inserted"
    ]
    run(archive.ingest_lines, "log_lines", "frames")
    rerun_df = run(archive.ingest_lines, "log_lines", "frames")
    assert {row.status for row in rerun_df.collect()} == {"known", "rejected"}
    assert_same_rows(written("archive", "relay_id", "seq", "raw"), archived)
    assert_same_rows(
        written("rejected_lines", "line_id"),
        [line[:1] for line in lines if line[1] == "rejected"],
    )
    assert {"blank", "invalid_json", "not_object", "bad_seq", "bad_ts"} < {
        row.reason for row in written("rejected_lines").collect()
    }


def test_reports_on_decoded_table_prune_raw_and_payload_columns(
    run, odd_tables, capsys
):
    decoded_df = run(archive.decode_log, "frames")
    assert_same_rows(
        delivery.message_fates(RelayLog.of(decoded_df)),
        EXPECTED["message_fates"](odd_tables),
    )
    assert_same_rows(
        quality.detect_schema_drift(decoded_df),
        EXPECTED["envelope_key_drift"](odd_tables),
    )

    RelayLog.of(decoded_df).frames.explain("formatted")
    plan = capsys.readouterr().out
    columns_read = set(re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan)[1]))
    assert "sender" in columns_read and not columns_read & {"raw", "text", "file"}


def test_deduplicated_content_store_restores_every_file(run, written, odd_tables):
    run(archive.store_files_once, "frames")
    restored_df = written("content_index").join(written("contents"), "content_sha256")
    valid = [
        parcel for parcel in messages.parcels(odd_tables) if parcel.content is not None
    ]
    assert_same_rows(
        restored_df,
        [
            (hashlib.sha256(p.content).hexdigest(), p.relay_id, p.seq, p.content)
            for p in valid
        ],
    )


def test_hourly_traffic_upsert_is_incremental_and_idempotent(
    spark, run, odd_rows, odd_tables, tmp_path
):
    early_path = write_rows(
        tmp_path / "early",
        "frames",
        [row for row in odd_rows["frames"] if row[-1] < START + 2 * DAY],
    )
    traffic.update_hourly_traffic(spark, early_path, str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            run(traffic.update_hourly_traffic, "frames"),
            EXPECTED["hourly_traffic_upsert"](odd_tables),
        )


def test_cli_runs_jobs_and_reports(spark, written, odd_tables, tmp_path):
    parse(
        [
            "quarantine-malformed",
            "--frames",
            f"{odd_tables}/frames.parquet",
            "--output",
            str(tmp_path),
        ]
    )(spark)
    path_args = ["--data-dir", odd_tables, "--output", str(tmp_path)]
    parse(["report", "relay_outages", *path_args])(spark)
    parse(["report", "connection_registry", *path_args, "--at", "2025-03-01T12:00"])(
        spark
    )
    assert_same_rows(written("malformed"), EXPECTED["quarantine_frames"](odd_tables))
    assert_same_rows(written("relay_outages"), EXPECTED["relay_outages"](odd_tables))
    assert_same_rows(written("connection_registry"), [])
