"""Reports on connection sessions and user presence."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from postroom.functions.times import to_micros, micros_between, utc_date
from postroom.operators.envelopes import decode, deduplicate_frames, message_bytes
from postroom.operators.ordered import (
    sessionize_intervals,
    previous,
    add_running_aggregates,
    total,
)
from postroom.operators.presence import (
    CONNECTION_KEY,
    KEEP_ALIVE_TIMEOUT,
    to_binding_events,
    get_name_changes,
    get_open_connections,
)
from postroom.operators.relay import RelayLog
from postroom.operators.routing import join_live_deliveries
from postroom.operators.timing import get_frames_as_of
from postroom.scratch import materialize


def get_presence_intervals(log: RelayLog) -> DataFrame:
    """Return the maximal intervals during which each connection was bound to one user name, including the empty name."""
    intervals = get_name_changes(log.frames, log.skewed).dropna(subset="user_name")
    return intervals.select(
        "relay_id",
        "from_seq",
        "conn_id",
        "user_name",
        "to_seq",
        "from_ts",
        "to_ts",
        "identifies",
    )


def get_connections_as_of(frames: DataFrame, as_of: datetime) -> DataFrame:
    """Return the connections open at ``as_of``, each with its user and latest name-binding frame."""
    connections = get_open_connections(decode(get_frames_as_of(frames, as_of)))
    return connections.withColumnsRenamed({"seq": "last_seq", "ts": "last_ts"})


def summarize_connections(frames: DataFrame) -> DataFrame:
    """Summarize each connection's open and close times, traffic sent and last user."""
    kind = col("kind")
    is_identify = col("is_identify")
    columns = (
        "conn_id",
        "ts",
        "kind",
        "sender",
        "is_parcel",
        "is_identify",
        "error",
        message_bytes().alias("bytes"),
    )
    opened_at = min_by("ts", when(kind == "open", col("seq")))
    closed_at = max_by("ts", when(kind == "close", col("seq")))
    return (
        deduplicate_frames(frames, *columns)
        .groupBy(*CONNECTION_KEY)
        .agg(
            opened_at.alias("opened_at"),
            closed_at.alias("closed_at"),
            micros_between(opened_at, closed_at).alias("duration_us"),
            count_if(kind == "message").alias("messages"),
            count_if("is_parcel").alias("parcels"),
            count_if(is_identify & ~col("is_parcel")).alias("bare_identifies"),
            count("error").alias("malformed"),
            F.sum("bytes").alias("raw_bytes"),
            max_by("sender", when(is_identify, col("seq"))).alias("last_user"),
        )
    )


def compute_online_time(log: RelayLog) -> DataFrame:
    """Compute how long each user was online on at least one relay.

    A connection with no close event is treated as ending at its last frame.
    """
    log = log.stored()
    intervals = materialize(
        get_presence_intervals(log)
        .filter(col("user_name") != "")
        .select(*CONNECTION_KEY, "user_name", "from_ts", "to_ts")
    )
    last_activity = log.frames.groupBy(*CONNECTION_KEY).agg(F.max("ts").alias("to_ts"))
    imputed_intervals = (
        intervals.filter(isnull("to_ts"))
        .drop("to_ts")
        .join(last_activity, CONNECTION_KEY)
    )
    bounded_intervals = (
        intervals.dropna(subset="to_ts")
        .unionByName(imputed_intervals)
        .drop(*CONNECTION_KEY)
    )
    sessionized = sessionize_intervals(
        bounded_intervals.filter(col("to_ts") > col("from_ts")), ["user_name"]
    )
    sessions = sessionized.groupBy("user_name", col("period_start").alias("start")).agg(
        F.max("to_ts").alias("end")
    )
    return sessions.groupBy("user_name").agg(
        count("*").alias("periods"),
        F.sum(micros_between("start", "end")).alias("online_us"),
        F.max(micros_between("start", "end")).alias("longest_us"),
        F.min("start").alias("first_online"),
        F.max("end").alias("last_online"),
    )


def compute_daily_peaks(log: RelayLog) -> DataFrame:
    """Compute daily peak concurrent connections and distinct online users per relay."""
    log, delta = log.stored(), col("step")
    binding_events = to_binding_events(get_name_changes(log.frames, log.skewed))
    binding_delta = when(col("change") == "bind", 1).otherwise(-1)
    deltas = binding_events.select(
        "relay_id", "user_name", "seq", binding_delta.alias("step")
    )
    user_connection_counts = add_running_aggregates(
        deltas,
        ["relay_id", "user_name"],
        ["seq"],
        {"held": total("step")},
        skewed=log.skewed,
    )
    is_presence_change = (col("user_name") != "") & (
        col("held") == greatest(delta, lit(0))
    )
    changes = user_connection_counts.select(
        "relay_id",
        "seq",
        "step",
        when(is_presence_change, delta).otherwise(0).alias("user_step"),
    )

    # Each frame row sorts after its change rows, so its running totals include that frame's changes.
    frames = log.frames.select("relay_id", "seq", utc_date("ts").alias("log_date"))
    concurrency = add_running_aggregates(
        changes.unionByName(frames, allowMissingColumns=True).fillna(0),
        ["relay_id"],
        ["seq", "log_date"],
        {"open": total("step"), "users": total("user_step")},
        skewed=log.skewed,
    ).dropna(subset="log_date")
    return concurrency.groupBy("relay_id", "log_date").agg(
        F.max("open").alias("peak_open"),
        F.min(struct(-col("open"), "seq"))["seq"].alias("peak_seq"),
        F.max("users").alias("peak_users"),
    )


def find_keep_alive_stalls(
    log: RelayLog, gap_threshold: timedelta = KEEP_ALIVE_TIMEOUT
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` after which a connection resumed its keep-alives.

    These gaps show how long a relay must wait before it can safely close an idle connection.
    """
    binding_frames = log.frames.filter(col("is_identify") | (col("kind") != "message"))
    aggregates = {"before": previous(struct("seq", "ts", "sender"))}
    with_previous = add_running_aggregates(
        binding_frames,
        CONNECTION_KEY,
        ["seq"],
        aggregates,
        skewed=log.skewed,
        stored=True,
    )
    gap_us = micros_between("before.ts", "ts")
    return with_previous.filter(
        (col("sender") == col("before.sender")) & (gap_us > to_micros(gap_threshold))
    ).select(
        "relay_id",
        col("before.seq").alias("from_seq"),
        "conn_id",
        col("sender").alias("user_name"),
        col("seq").alias("to_seq"),
        gap_us.alias("silence_us"),
    )


def find_name_takeovers(log: RelayLog) -> DataFrame:
    """Find connections that switched from one user name to another and count the parcels received per switch."""
    log = log.stored()
    takeover_key = ["relay_id", "from_seq"]
    takeovers = materialize(
        get_name_changes(log.frames, log.skewed).filter(
            (col("old_name") != "") & (col("user_name") != "")
        )
    )
    drain_counts = (
        log.outcomes.filter(col("status") == "drained")
        .groupBy("relay_id", "end_seq")
        .count()
    )
    live_parcels = log.routed.filter("is_live").select(
        "relay_id", "parcel_seq", "recipient"
    )
    live_deliveries = join_live_deliveries(live_parcels, takeovers, log.skewed)
    return (
        takeovers.select(
            *takeover_key, "conn_id", "old_name", col("user_name").alias("new_name")
        )
        .join(drain_counts.toDF(*takeover_key, "drained"), takeover_key, "left")
        .join(
            live_deliveries.groupBy(*takeover_key)
            .count()
            .toDF(*takeover_key, "received_live"),
            takeover_key,
            "left",
        )
        .fillna(0)
        .withColumnRenamed("from_seq", "seq")
    )
