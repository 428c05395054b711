"""Streaming jobs that monitor relay traffic by event time."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, struct, unix_seconds, when

from postroom.functions.times import HOUR, period_start, add_duration, utc_date
from postroom.operators.buffer import PARCEL_KEY
from postroom.operators.envelopes import (
    FRAME_KEY,
    decode,
    decode_messages,
    identifies,
    message_bytes,
)
from postroom.operators.ordered import sessionize_intervals
from postroom.operators.presence import KEEP_ALIVE_TIMEOUT
from postroom.operators.skew import broadcast_or_salted_join
from postroom.operators.timing import flag_nearby_replicas
from postroom.scratch import materialize
from postroom.session import run_concurrently
from postroom.sources.inputs import FRAMES
from postroom.sources.ledgers import MergeOnReadTable
from postroom.sources.tables import Table, TableStore
from postroom.streaming.runner import CATCH_UP, Feed, Handler, Pace

WINDOW = timedelta(minutes=5)
ALLOWED_DELAY = timedelta(minutes=10)
REPLICATION_TIMEOUT = timedelta(seconds=60)

USER_KEY = ["relay_id", "user_name"]


def _consume_deduplicated_frames(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    pace: Pace,
    transform: Callable,
    handler: Handler,
) -> None:
    """Apply ``transform`` to each micro-batch of frames, deduplicate the result and pass it to ``handler``.

    Frames must arrive in ``logged_at`` (collector time) order. The state retains keys for the latest two
    hourly partitions. Older frames cannot be checked for duplicates, so they are written to
    ``out_of_order``, whereas a watermark would drop them silently.
    """
    hour = floor(unix_seconds("logged_at") / HOUR.total_seconds())
    seen_table = Table(spark, f"{state}/seen", ("hour", hour))
    out_of_order_table = Table(spark, f"{output}/out_of_order")

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        if seen_table.has(batch_label):
            return
        batch_hours = seen_table.parts_of(batch_df)
        stored_hours = seen_table.parts()
        is_stale = (
            hour < max(map(int, stored_hours)) - 1 if stored_hours else lit(False)
        )
        new_df = transform(batch_df.filter(~is_stale)).distinct()
        new_df = materialize(
            (
                new_df.join(seen_table.read(batch_hours), FRAME_KEY, "left_anti")
                if stored_hours
                else new_df
            ),
            spark,
        )
        min_retained_hour = max(map(int, batch_hours | stored_hours), default=0) - 1
        stale_df = batch_df.filter(is_stale)
        seen_table.replace_after(
            lambda: run_concurrently(
                spark,
                lambda: handler(new_df, batch_label),
                lambda: out_of_order_table.append(stale_df, batch_label),
            ),
            new_df.filter(hour >= min_retained_hour).select(*FRAME_KEY, "logged_at"),
            batch_label,
            [
                partition
                for partition in stored_hours
                if int(partition) < min_retained_hour
            ],
        )

    Feed(spark, FRAMES, source, output, state, pace).follow(process_batch)


def get_session_table(spark: SparkSession, output: str) -> MergeOnReadTable:
    """Return the ``sessions`` table written by ``run_heartbeat_sessions``."""
    return MergeOnReadTable(
        TableStore(spark, output).by_date("sessions", "last_seen"),
        [*USER_KEY, "session_start", "last_seen"],
    )


def _merge_session_segments(intervals_df: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize intervals into one segment per session and connection, with the whole session's start and end."""
    session_key = [*USER_KEY, "period_start"]
    agg_exprs = (F.max("to_ts").alias("to_ts"), F.sum("identifies").alias("identifies"))
    segments_df = materialize(
        sessionize_intervals(intervals_df, USER_KEY, gap)
        .groupBy(*session_key, "conn_id")
        .agg(*agg_exprs)
    )
    with_session_end_df = broadcast_or_salted_join(
        segments_df.drop("to_ts"),
        segments_df.groupBy(*session_key).agg(agg_exprs[0]),
        session_key,
    )
    return materialize(with_session_end_df.withColumnRenamed("period_start", "from_ts"))


def _aggregate_sessions(segments_df: DataFrame) -> DataFrame:
    bounds = col("from_ts").alias("session_start"), col("to_ts").alias("last_seen")
    return segments_df.groupBy(*USER_KEY, *bounds).agg(
        F.sum("identifies").alias("identifies"), count("*").alias("connections")
    )


def _find_segments_within_gap(
    segments_table: MergeOnReadTable, heartbeats_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the stored segments within ``gap`` of the time range covered by the same user's heartbeats."""
    bounds = add_duration(F.min("ts"), -gap).alias("low"), add_duration(
        F.max("ts"), gap
    ).alias("high")
    bounds_df = materialize(heartbeats_df.groupBy(*USER_KEY).agg(*bounds))
    min_date = bounds_df.agg(utc_date(F.min("low")).cast("string")).first()[0]
    changelog_df = segments_table.table.read(
        {date for date in segments_table.table.parts() if min_date and date >= min_date}
    )
    overlapping_df = broadcast_or_salted_join(changelog_df, bounds_df, USER_KEY).filter(
        (col("to_ts") >= col("low")) & (col("from_ts") <= col("high"))
    )
    return materialize(segments_table.current(overlapping_df.drop("low", "high")))


def run_heartbeat_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    gap: timedelta = KEEP_ALIVE_TIMEOUT,
    pace: Pace = CATCH_UP,
) -> None:
    """Sessionize identify messages per user and relay, splitting on inactivity longer than ``gap``.

    Frames must arrive in ``logged_at`` order. A late identify message may extend or merge sessions of any
    age, which rules out a session window with a watermark. Instead, each batch is merged with the stored
    sessions it could affect, and only changed sessions are written. Output tables: ``sessions``
    (merge-on-read, including active sessions) and ``out_of_order``.
    """
    sessions_table = get_session_table(spark, output)
    segments_table = MergeOnReadTable(
        TableStore(spark, state).by_date("shares", "to_ts"),
        [*USER_KEY, "conn_id", "from_ts", "to_ts"],
    )

    def extract_heartbeats(frames_df: DataFrame) -> DataFrame:
        return identifies(frames_df).select(
            *FRAME_KEY, "logged_at", col("sender").alias("user_name"), "ts", "conn_id"
        )

    def process_batch(heartbeats_df: DataFrame, batch_label: str) -> None:
        if segments_table.table.has(batch_label):
            return
        intervals_df = heartbeats_df.select(
            *USER_KEY, "conn_id", "ts", "ts", lit(1).cast("bigint")
        )
        intervals_df = intervals_df.toDF(
            *USER_KEY, "conn_id", "from_ts", "to_ts", "identifies"
        )
        existing_df = (
            _find_segments_within_gap(segments_table, heartbeats_df, gap)
            if segments_table.table.exists()
            else None
        )
        merged_df = _merge_session_segments(
            (
                intervals_df
                if existing_df is None
                else intervals_df.unionByName(existing_df)
            ),
            gap,
        )
        sessions_table.change(
            None if existing_df is None else _aggregate_sessions(existing_df),
            _aggregate_sessions(merged_df),
            batch_label,
        )
        segments_table.change(existing_df, merged_df, batch_label)

    _consume_deduplicated_frames(
        spark, source, output, state, pace, extract_heartbeats, process_batch
    )


def run_traffic_windows(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    window: timedelta = WINDOW,
    allowed_delay: timedelta = ALLOWED_DELAY,
    pace: Pace = CATCH_UP,
) -> None:
    """Incrementally aggregate each relay's traffic in tumbling event-time windows.

    Frames must arrive in ``logged_at`` order. Lateness depends only on a frame's own delay, not on batch
    boundaries. Output tables: ``windows`` (including open windows), ``too_late`` and ``out_of_order``.
    """
    tables = TableStore(spark, output)
    windows_table = tables.by_date("windows", "window_start")
    late_table = tables["too_late"]
    window_key = ["relay_id", "window_start"]
    kind = col("kind")
    metrics = {
        "opens": kind == "open",
        "closes": kind == "close",
        "messages": kind == "message",
        "parcels": col("is_parcel"),
        "malformed": col("error").isNotNull(),
        "raw_bytes": message_bytes(),
    }

    def upsert_counts(counts_df: DataFrame, batch_label: str) -> None:
        partitions = windows_table.parts_of(counts_df)
        combined_df = (
            counts_df.unionByName(windows_table.read(partitions))
            if windows_table.exists()
            else counts_df
        )
        windows_table.replace_parts(
            partitions,
            combined_df.groupBy(*window_key).agg(
                *(F.sum(name).alias(name) for name in metrics)
            ),
            batch_label,
        )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        if windows_table.exists() and late_table.exists() and batch_df.isEmpty():
            return
        run_concurrently(
            spark,
            lambda: late_table.append(
                batch_df.dropna(subset="late").select("late.*"), batch_label
            ),
            lambda: upsert_counts(
                batch_df.filter(col("late").isNull()).select(*window_key, *metrics),
                batch_label,
            ),
        )

    def compute_frame_metrics(frames_df: DataFrame) -> DataFrame:
        return decode(frames_df).select(
            *FRAME_KEY,
            "logged_at",
            period_start("ts", window).alias("window_start"),
            *(expr.cast("bigint").alias(name) for name, expr in metrics.items()),
            when(
                col("logged_at") > add_duration("ts", allowed_delay),
                struct(*frames_df.columns),
            ).alias("late"),
        )

    _consume_deduplicated_frames(
        spark, source, output, state, pace, compute_frame_metrics, process_batch
    )


def run_replication_check(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    within: timedelta = REPLICATION_TIMEOUT,
    pace: Pace = CATCH_UP,
) -> None:
    """Report parcels whose id was not received by another relay up to ``within`` earlier or later.

    Frames must arrive in ``ts`` order. A parcel is finalized and evicted from state once another parcel
    arrives with a timestamp more than ``within`` later. Output table: ``unreplicated``.
    """
    unreplicated_table = Table(spark, f"{output}/unreplicated")
    pending_table = Table(spark, f"{state}/recent")

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        if pending_table.has(batch_label):
            return
        parcels_df = batch_df.withColumn("was_matched", lit(False))
        if pending_table.exists():
            parcels_df = parcels_df.unionByName(pending_table.read())
        deduped_df = parcels_df.groupBy(*batch_df.columns).agg(
            F.max("was_matched").alias("was_matched")
        )
        was_matched = (col("was_matched") | col("has_replica")).alias("was_matched")
        flagged_df = materialize(
            flag_nearby_replicas(deduped_df, within).select(
                *batch_df.columns, was_matched
            )
        )
        is_final = add_duration("ts", within) < parcels_df.agg(F.max("ts")).scalar()
        unreplicated_df = _filter_unmatched(flagged_df.filter(is_final))
        pending_table.replace_after(
            lambda: unreplicated_table.append(unreplicated_df, batch_label),
            flagged_df.filter(~is_final),
            batch_label,
        )

    def extract_parcels(frames_df: DataFrame) -> DataFrame:
        messages_df = decode_messages(frames_df).withColumnRenamed("seq", "parcel_seq")
        return (
            messages_df.filter("is_parcel")
            .dropna(subset="id")
            .select(*PARCEL_KEY, "id", "ts", "sender")
        )

    Feed(spark, FRAMES, source, output, state, pace).follow(
        process_batch, extract_parcels
    )


def finish_replication_check(spark: SparkSession, output: str, state: str) -> DataFrame:
    """Finalize pending parcels and return ``unreplicated``. Call only after the stream has permanently ended."""
    unreplicated_df = _filter_unmatched(Table(spark, f"{state}/recent").read())
    return (
        Table(spark, f"{output}/unreplicated")
        .append(unreplicated_df, label="end")
        .read()
    )


def _filter_unmatched(parcels_df: DataFrame) -> DataFrame:
    return parcels_df.filter(~col("was_matched")).drop("was_matched")
