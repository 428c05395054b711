"""Jobs that maintain aggregate tables of relay traffic."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
    unix_seconds,
)

from postroom.functions.times import DAY, HOUR, utc_midnight, period_start, utc_date
from postroom.operators.envelopes import deduplicate_frames, identifies, message_bytes
from postroom.scratch import new_scratch_path, workspace
from postroom.sources.inputs import FRAMES
from postroom.sources.tables import Table, TableStore

RELAY_HOUR_KEY = ["relay_id", "hour_start"]
RELAY_DAY_KEY = ["relay_id", "log_date"]
HOURLY_SCHEMA = (
    "relay_id string, hour_start timestamp, frame_count bigint, parcels bigint, malformed bigint, "
    "connections bigint, users bigint, raw_bytes bigint"
)

# 2**14 registers give a standard error of 0.8 percent in 16 KB.
SKETCH_BITS = 14


def _aggregate_activity(frames: DataFrame) -> DataFrame:
    """Aggregate deduplicated frames by UTC load date, relay, hour, connection and sender."""
    hour_start = period_start("ts", HOUR).alias("hour_start")
    raw_bytes = message_bytes().alias("raw_bytes")
    load_date = utc_date("logged_at").alias("load_date")
    deduplicated = deduplicate_frames(
        frames,
        load_date,
        hour_start,
        "conn_id",
        "sender",
        "is_parcel",
        "error",
        raw_bytes,
    )
    return deduplicated.groupBy("load_date", *RELAY_HOUR_KEY, "conn_id", "sender").agg(
        count("*").alias("frame_count"),
        count_if("is_parcel").alias("parcels"),
        count("error").alias("malformed"),
        F.sum("raw_bytes").alias("raw_bytes"),
    )


def _aggregate_hourly(activity: DataFrame) -> DataFrame:
    return activity.groupBy(*RELAY_HOUR_KEY).agg(
        *(F.sum(name).alias(name) for name in ("frame_count", "parcels", "malformed")),
        count_distinct("conn_id").alias("connections"),
        count_distinct(nullif("sender", lit(""))).alias("users"),
        F.sum("raw_bytes").alias("raw_bytes"),
    )


def _apply_load(load_df: DataFrame, label: str, tables: TableStore) -> None:
    """Merge one load into the hourly table, recomputing every affected hour.

    Distinct counts of connections and users are not additive, so the job also maintains ``activity``
    and re-aggregates the affected hours from it.
    """
    hourly, activity = (
        tables.by_date(name, "hour_start") for name in ("hourly_traffic", "activity")
    )
    if hourly.has(label):
        return
    affected_hours = load_df.select(
        unix_seconds("hour_start"), utc_date("hour_start").cast("string")
    ).distinct()
    date_by_hour = dict(affected_hours.collect())
    is_affected = unix_seconds("hour_start").isin(list(date_by_hour))
    dates = set(date_by_hour.values())

    updated = _aggregate_hourly(
        activity.append(load_df, label).read(dates).filter(is_affected)
    )
    if hourly.exists():
        updated = updated.unionByName(hourly.read(dates).filter(~is_affected))
    hourly.replace_parts(dates, updated, label)


def _logged_outside(days: set[date]) -> Column:
    """Build a Parquet pushdown predicate that excludes ``days``, with one range per run of consecutive days."""
    range_starts, range_ends = (
        sorted(day for day in days if day + step not in days) for step in (-DAY, DAY)
    )
    predicate = lit(True)
    for first_day, last_day in zip(range_starts, range_ends):
        predicate &= (col("logged_at") < utc_midnight(first_day)) | (
            col("logged_at") >= utc_midnight(last_day + DAY)
        )
    return predicate


def update_hourly_traffic(spark: SparkSession, frames: str, output: str) -> DataFrame:
    """Load the log incrementally, one UTC date of ``logged_at`` at a time, skipping dates already loaded.

    The log must contain complete dates and is read once. Writes ``hourly_traffic`` (returned) and ``activity``.
    """
    tables = TableStore(spark, output)
    hourly = tables["hourly_traffic"]
    pending_frames = FRAMES.read(spark, frames, output).filter(
        _logged_outside(set(map(date.fromisoformat, hourly.labels())))
    )
    with workspace(spark):
        staging_table = Table(
            spark, new_scratch_path(spark, "loads"), ("date", col("load_date"))
        ).replace(_aggregate_activity(pending_frames))
        for load_date in sorted(staging_table.parts()):
            _apply_load(staging_table.read([load_date]), load_date, tables)
    return (
        hourly.read() if hourly.exists() else spark.createDataFrame([], HOURLY_SCHEMA)
    )


def sketch_active_users(spark: SparkSession, frames: str, output: str) -> DataFrame:
    """Estimate daily and cumulative distinct users per relay, and daily distinct users across all relays.

    Writes ``user_sketches``, with one HyperLogLog sketch per relay and date. New frames are merged
    into the stored sketches without double-counting users.
    """
    users = identifies(FRAMES.read(spark, frames, output)).filter(col("sender") != "")
    users = users.withColumn("log_date", utc_date("ts"))
    sketches = users.groupBy(*RELAY_DAY_KEY).agg(
        hll_sketch_agg("sender", SKETCH_BITS).alias("sketch")
    )
    table = TableStore(spark, output)["user_sketches"]
    sketch_union = hll_union_agg("sketch")
    if table.exists():
        sketches = (
            sketches.unionByName(table.read())
            .groupBy(*RELAY_DAY_KEY)
            .agg(sketch_union.alias("sketch"))
        )
    stored_sketches = table.replace(sketches).read()

    # Window partitions stay small: one row per date for a relay, or one row per relay for a date.
    cumulative_window = Window.partitionBy("relay_id").orderBy("log_date")
    daily_window = Window.partitionBy("log_date")
    return stored_sketches.select(
        *RELAY_DAY_KEY,
        hll_sketch_estimate("sketch").alias("users"),
        hll_sketch_estimate(sketch_union.over(cumulative_window)).alias(
            "users_to_date"
        ),
        hll_sketch_estimate(sketch_union.over(daily_window)).alias("users_all_relays"),
    )
