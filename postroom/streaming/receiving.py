"""Streaming jobs that process listener receipts."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from postroom.functions.times import to_interval_string
from postroom.jobs.downloads import DownloadFolders
from postroom.operators.attachments import bad_files
from postroom.operators.client_output import opened, texts_and_files, without_files
from postroom.operators.envelopes import decode_messages, is_sentinel
from postroom.operators.inbox import (
    ARRIVAL_KEY,
    CLIENT_MESSAGE_KEY,
    decode_listener_messages,
)
from postroom.scratch import materialize
from postroom.session import run_concurrently
from postroom.sources.inputs import CLIENT_RUNS, RECEIPTS
from postroom.sources.tables import Table, TableStore
from postroom.streaming.first_copies import FirstCopies
from postroom.streaming.runner import CATCH_UP, Feed, Pace

DEDUP_TTL = timedelta(minutes=10)

# Deduplicate well-formed messages by id and malformed messages by event number.
_DEDUP_KEY = [*CLIENT_MESSAGE_KEY, "malformed_no"]
_COPY_SCHEMA = (
    "client_id string, id string, malformed_no bigint, event_no bigint, relay_id string, ts timestamp, "
    "text string, file string, filename string, error string, raw string"
)


def _consume_listener_messages(
    receipts_feed: Feed, runs: str, handler: Callable
) -> None:
    """Deduplicate messages per listener and call ``handler`` with decoded parcels, malformed messages and the batch label.

    Messages for non-listener clients are filtered out before parsing and are never stored in state.
    """
    spark = receipts_feed.spark
    is_malformed = isnotnull("error")
    deduplicator = FirstCopies(
        spark, receipts_feed.state, _COPY_SCHEMA, _DEDUP_KEY, ["event_no"]
    )

    def stage_batch(batch_df: DataFrame, batch_label: str) -> None:
        messages_df = decode_listener_messages(
            batch_df, CLIENT_RUNS.read(spark, runs)
        ).filter(is_malformed | isnotnull("id"))
        malformed_cols = {
            "malformed_no": when(is_malformed, col("event_no")),
            "raw": col("malformed_raw"),
        }
        deduplicator.offer(messages_df.withColumns(malformed_cols), batch_label)

    def process_new_messages(new_df: DataFrame, batch_label: str) -> None:
        malformed_df = new_df.filter(is_malformed).select(
            *ARRIVAL_KEY, "ts", "error", "raw"
        )
        handler(
            opened(new_df.filter(~is_malformed).drop("raw", "malformed_no")),
            malformed_df,
            batch_label,
        )

    deduplicator.follow(
        receipts_feed.pace,
        lambda: receipts_feed.start(stage_batch),
        process_new_messages,
    )


def run_listeners(
    spark: SparkSession,
    source: str,
    runs: str,
    output: str,
    state: str,
    pace: Pace = CATCH_UP,
) -> None:
    """Write the first copy of each message id per listener, deduplicating across relays, reconnects and restarts.

    Each client's receipts must arrive in ``event_no`` order. ``runs`` is reloaded for each batch
    and must list a client before its receipts arrive. Output tables: ``inbox``, ``texts``, ``files``,
    ``bad_files`` and ``malformed``.
    """
    tables = TableStore(spark, output)

    def process_batch(
        inbox_df: DataFrame, malformed_df: DataFrame, batch_label: str
    ) -> None:
        tables.append(
            batch_label,
            inbox=without_files(inbox_df),
            malformed=malformed_df,
            **texts_and_files(inbox_df, ARRIVAL_KEY),
        )

    _consume_listener_messages(
        Feed(spark, RECEIPTS, source, output, state, pace), runs, process_batch
    )


def run_download_folders(
    spark: SparkSession,
    source: str,
    runs: str,
    output: str,
    state: str,
    pace: Pace = CATCH_UP,
) -> None:
    """Upsert received files, keeping the latest version per listener and file name.

    Each client's receipts must arrive in ``event_no`` order. Output tables: ``folders`` (merge-on-read)
    and ``bad_files``.
    """
    download_folders = DownloadFolders(spark, f"{output}/folders")
    quarantine_table = Table(spark, f"{output}/bad_files")

    def process_batch(inbox_df: DataFrame, _: DataFrame, batch_label: str) -> None:
        files_df = materialize(inbox_df.dropna(subset="safe_name").drop("line"))
        run_concurrently(
            spark,
            lambda: download_folders.apply(files_df, CLIENT_RUNS.read(spark, runs)),
            lambda: quarantine_table.append(
                bad_files(files_df, ARRIVAL_KEY), batch_label
            ),
        )

    _consume_listener_messages(
        Feed(spark, RECEIPTS, source, output, state, pace), runs, process_batch
    )


def run_recent_dedup(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    within: timedelta = DEDUP_TTL,
    pace: Pace = CATCH_UP,
) -> None:
    """Deduplicate messages by client and id, expiring ids after ``within`` to limit state size.

    Receipts must arrive in ``ts`` order. Output table: ``passed``.
    """

    def deduplicate_within_watermark(receipts_df: DataFrame) -> DataFrame:
        messages_df = decode_messages(receipts_df.filter(~is_sentinel()))
        copies_df = messages_df.dropna(subset="id").select(
            *ARRIVAL_KEY, "id", "ts", "raw"
        )
        return copies_df.withWatermark(
            "ts", to_interval_string(within)
        ).dropDuplicatesWithinWatermark(CLIENT_MESSAGE_KEY)

    Feed(spark, RECEIPTS, source, output, state, pace).follow(
        Table(spark, f"{output}/passed").append, deduplicate_within_watermark
    )
