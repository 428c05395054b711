"""Entry points for the batch jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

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
from postroom.operators.attachments import FILE_METADATA_COLUMNS
from postroom.operators.envelopes import ENVELOPE_COLUMNS
from postroom.scratch import new_scratch_path
from postroom.sources.inputs import (
    CLIENT_RUNS,
    FAILURES,
    FRAMES,
    LOG_LINES,
    RECEIPTS,
    RELAYS,
    REQUESTS,
    SAVED_FILES,
    Input,
)


def _run_job(
    job: Callable[..., DataFrame], spark: SparkSession, data_dir: str, *inputs: Input
) -> DataFrame:
    return job(
        spark,
        *(table.path_in(data_dir) for table in inputs),
        new_scratch_path(spark, job.__name__)
    )


def send_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the envelope written for each queued request and each reachable relay it lists."""
    envelopes = _run_job(sending.send_requests, spark, data_dir, REQUESTS, RELAYS)
    return envelopes.select(
        "request_id",
        "url_no",
        "relay_id",
        "sender",
        "recipient",
        "text",
        "file",
        "filename",
        "id",
    )


def relay_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the relay logs and return all outbound messages: live deliveries, drained parcels and sentinels."""
    return _run_job(relaying.replay, spark, data_dir, FRAMES)


def poll_client_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text messages and files that one-shot clients read before stopping at a sentinel."""
    inbox = _run_job(receiving.poll, spark, data_dir, RECEIPTS, CLIENT_RUNS)
    return inbox.select(
        "client_id", "id", "event_no", "relay_id", "line", *FILE_METADATA_COLUMNS
    )


def listener_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text messages and files that listeners output, with the number of copies received of each."""
    inbox = _run_job(receiving.listen, spark, data_dir, RECEIPTS, CLIENT_RUNS)
    return inbox.select(
        "client_id",
        "id",
        "event_no",
        "relay_id",
        "copies",
        "line",
        *FILE_METADATA_COLUMNS
    )


def relay_to_inbox_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each client's inbox from the relay logs."""
    inbox = _run_job(relaying.deliver_to_inboxes, spark, data_dir, FRAMES)
    delivery_columns = ("ts", "relay_id", "seq", "parcel_seq", "via")
    return inbox.select(
        "client_id", "id", *delivery_columns, "sender", "text", "has_file", "copies"
    )


def failed_write_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages actually sent given the recorded write failures, and how clients processed them."""
    deliveries = _run_job(relaying.trace_deliveries, spark, data_dir, FRAMES, FAILURES)
    write_columns = ("relay_id", "seq", "conn_id", "ord", "via", "parcel_seq", "id")
    return deliveries.select(
        *write_columns,
        "client_id",
        "accepted",
        "line",
        "safe_name",
        "content_md5",
        "error"
    )


def deaf_listener_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the messages that listeners missed after an unhandled error, and identify the message that caused it."""
    recovered = _run_job(
        receiving.recover_unheard, spark, data_dir, RECEIPTS, CLIENT_RUNS
    )
    missed_message_columns = (
        "client_id",
        "id",
        "event_no",
        "relay_id",
        "deaf_event_no",
        "cause",
    )
    return recovered.select(
        *missed_message_columns, "line", "safe_name", "content_md5", "error"
    )


def log_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the relay logs by removing keep-alives that had no effect."""
    return _run_job(repair.compact_log, spark, data_dir, FRAMES, FAILURES)


def resend_lost_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages evicted by every relay, each with a relay to retry on or the reason none is available."""
    return _run_job(relaying.resend_lost, spark, data_dir, FRAMES, RELAYS)


def end_to_end_exchange_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate sending the whole queue and map each request's parcel to the requests whose clients receive it."""
    inbox = _run_job(exchange.run_exchange, spark, data_dir, REQUESTS, RELAYS)
    return inbox.select(
        "reader_id", "source_id", "relay_id", "via", "line", "safe_name", "content_md5"
    )


def log_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a batch of log lines into the archive and return the outcome for each line."""
    return _run_job(archive.ingest_lines, spark, data_dir, LOG_LINES, FRAMES)


def relay_daily_increment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the relay logs in daily increments and return each parcel's final status."""
    return _run_job(daily.relay_daily, spark, data_dir, FRAMES)


def download_folder_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all received files into the clients' download folders and return the resulting listing."""
    listing = _run_job(
        downloads.update_folders, spark, data_dir, SAVED_FILES, RECEIPTS, CLIENT_RUNS
    )
    return listing.select(
        "client_id", "file_name", "action", "writes", "id", "byte_count", "content_md5"
    )


def decode_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the relay logs into typed envelope columns and flags."""
    decoded = _run_job(archive.decode_log, spark, data_dir, FRAMES)
    flag_columns = ("is_parcel", "is_identify", "is_sentinel")
    return decoded.select(
        "relay_id",
        "seq",
        "kind",
        *ENVELOPE_COLUMNS.values(),
        "key_names",
        *flag_columns,
        "error"
    )


def quarantine_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed messages and return each with its error reason."""
    return _run_job(archive.quarantine_malformed, spark, data_dir, FRAMES)


def extract_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every file sent through the relays and report whether it can be saved."""
    return _run_job(archive.extract_files, spark, data_dir, FRAMES)


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return relay activity as a table of audit events."""
    return _run_job(archive.write_audit_trail, spark, data_dir, FRAMES)


def recover_shadowed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover valid copies of files that clients lost because the first copy was corrupt."""
    return _run_job(
        receiving.recover_files, spark, data_dir, RECEIPTS, CLIENT_RUNS
    ).drop("content")


def file_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full version history of each downloaded file."""
    return _run_job(
        downloads.keep_versions, spark, data_dir, SAVED_FILES, RECEIPTS, CLIENT_RUNS
    ).drop("content")


def attachment_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate attachments by content and return each distinct file with the bytes saved."""
    return _run_job(archive.store_files_once, spark, data_dir, FRAMES)


def hourly_traffic_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each relay's hourly traffic from daily loads."""
    return _run_job(traffic.update_hourly_traffic, spark, data_dir, FRAMES)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct user counts."""
    return _run_job(traffic.sketch_active_users, spark, data_dir, FRAMES)
