"""Incremental relay processing, one load date at a time."""

from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    lit,
    struct,
    when,
)

from postroom.functions.times import DAY, utc_midnight, utc_date
from postroom.operators.buffer import CAPACITY, PARCEL_KEY
from postroom.operators.memory import RelayMemory
from postroom.operators.routing import MAX_SEQ
from postroom.operators.skew import broadcast_or_salted_join
from postroom.scratch import materialize, new_scratch_path, workspace
from postroom.sources.inputs import FRAMES
from postroom.sources.tables import Table

PENDING = "pending"
STATUS_SCHEMA = "relay_id string, parcel_seq bigint, status string, end_seq bigint, inserted_on date, updated_on date"


def with_load_date(frames: DataFrame) -> DataFrame:
    """Add ``load_date``, the running maximum of the UTC date per relay in ``seq`` order.

    Unlike the frame's own date it never decreases, so loading by date preserves each log's order.
    """
    first_seq_by_date = frames.groupBy("relay_id", utc_date("ts").alias("date")).agg(
        F.min("seq").alias("seq")
    )
    # The collected list stays small: one entry per date for each relay.
    date_starts = first_seq_by_date.groupBy("relay_id").agg(
        collect_list(struct("seq", "date")).alias("_starts")
    )
    started_dates = F.filter("_starts", lambda start: start["seq"] <= col("seq"))
    dated_frames = broadcast_or_salted_join(
        frames, materialize(date_starts), ["relay_id"]
    ).withColumn("load_date", array_max(started_dates["date"]))
    return dated_frames.drop("_starts")


def _in_ranges(ranges: list[Row]) -> Column:
    """Build a predicate that binary-searches the sorted ranges and can be pushed down to Parquet."""
    relay_id = col("relay_id")
    mid = len(ranges) // 2
    if len(ranges) > 1:
        in_lower_half = relay_id < ranges[mid].relay_id
        return (in_lower_half & _in_ranges(ranges[:mid])) | (
            ~in_lower_half & _in_ranges(ranges[mid:])
        )
    return (
        (relay_id == ranges[0].relay_id) & col("seq").between(*ranges[0][1:])
        if ranges
        else lit(False)
    )


def filter_by_load_date(frames: DataFrame, load_date: date) -> DataFrame:
    """Return the frames for ``load_date``, limiting the scan to one contiguous ``seq`` range per relay."""
    ts = col("ts")
    seq = col("seq")
    next_day = utc_midnight(load_date + DAY)
    last_seq = coalesce(F.min(when(ts >= next_day, seq)) - 1, lit(MAX_SEQ))
    ranges = (
        frames.filter(ts >= utc_midnight(load_date))
        .groupBy("relay_id")
        .agg(F.min(seq), last_seq)
    )
    return frames.filter((ts < next_day) & _in_ranges(sorted(ranges.collect())))


class DailyRelays:
    """Maintains the ``statuses`` table (all parcels) and the ``relays`` table (connection and buffer state).

    Only pending parcels can still change. They have their own partition, so an upsert never
    rewrites rows that were finalized on an earlier date.
    """

    def __init__(self, spark: SparkSession, output: str, capacity: int):
        self.spark = spark
        self.capacity = capacity
        partition_expr = when(col("status") == PENDING, PENDING).otherwise(
            col("updated_on").cast("string")
        )
        self._statuses = Table(
            spark, f"{output}/statuses", split_by=("settled_on", partition_expr)
        )
        self._relays = Table(spark, f"{output}/relays")

    def last_finished(self) -> str:
        """Return the latest completed load date in ISO format, or an empty string if there is none."""
        return max(self._relays.labels(), default="")

    def statuses(self) -> DataFrame:
        """Return each parcel's status as of the last completed load date."""
        return (
            self._statuses.read()
            if self._statuses.exists()
            else self.spark.createDataFrame([], STATUS_SCHEMA)
        )

    def apply(self, frames: DataFrame, load_date: date) -> None:
        """Apply the frames for one load date, resuming from the previous date's relay state."""
        label = load_date.isoformat()
        load_date_col = lit(load_date)
        if self._relays.has(label):
            return
        if label < self.last_finished():
            raise ValueError(f"A date after {label} has been applied already.")

        with workspace(self.spark):
            state = RelayMemory(self._relays.read_if_written())
            log = state.resume(frames, self.capacity).carrying()
            outcomes = log.fates.select(*PARCEL_KEY, "status", "end_seq")
            inserted_on = load_date_col
            if self._statuses.exists():
                outcomes = outcomes.join(
                    self._statuses.read([PENDING]).select(*PARCEL_KEY, "inserted_on"),
                    PARCEL_KEY,
                    "left",
                )
                inserted_on = coalesce("inserted_on", load_date_col)
            updated_on = when(col("status") == PENDING, inserted_on).otherwise(
                load_date_col
            )
            updates = outcomes.withColumns(
                {"inserted_on": inserted_on, "updated_on": updated_on}
            )
            self._relays.replace_after(
                lambda: self._statuses.replace_parts([PENDING], updates, label),
                state.compact(log, log.pending),
                label,
            )


def relay_one_date(
    spark: SparkSession,
    frames: str,
    load_date: date,
    output: str,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Run the relays for one load date of a log, skipping it if already completed.

    Writes ``statuses`` and ``relays``. Returns ``statuses``.
    """
    job = DailyRelays(spark, output, capacity)
    job.apply(
        filter_by_load_date(FRAMES.read(spark, frames, output), load_date), load_date
    )
    return job.statuses()


def relay_daily(
    spark: SparkSession, frames: str, output: str, capacity: int = CAPACITY
) -> DataFrame:
    """Run the relays for each load date after the last completed one. The log must not contain partial days.

    Writes ``statuses`` and ``relays``. Returns ``statuses``.
    """
    job = DailyRelays(spark, output, capacity)
    with workspace(spark):
        dated_frames = with_load_date(FRAMES.read(spark, frames, output))
        unprocessed = dated_frames.filter(
            col("load_date").cast("string") > job.last_finished()
        )
        staging = Table(
            spark, new_scratch_path(spark, "loads"), split_by=("date", col("load_date"))
        ).replace(unprocessed)
        for load_date in sorted(staging.parts()):
            job.apply(staging.read([load_date]), date.fromisoformat(load_date))
    return job.statuses()
