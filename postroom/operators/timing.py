"""Operators that compare log order with timestamps, which can tie or move backwards."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    least,
    length,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from postroom.functions.times import (
    timestamp_literal,
    to_micros,
    micros_between,
    add_duration,
)
from postroom.operators.buffer import PARCEL_KEY
from postroom.operators.ordered import (
    following,
    greatest_before,
    least_after,
    previous,
    suffix_sum,
    add_running_aggregates,
    total,
)
from postroom.operators.skew import broadcast_or_salted_join
from postroom.scratch import materialize


def get_frames_as_of(frames: DataFrame, as_of: datetime) -> DataFrame:
    """Return each relay's log up to its last frame, by ``seq``, whose ``ts`` is at or before ``as_of``."""
    cutoffs = (
        frames.filter(col("ts") <= timestamp_literal(as_of))
        .groupBy("relay_id")
        .agg(F.max("seq").alias("_cut"))
    )
    return (
        broadcast_or_salted_join(frames, materialize(cutoffs), ["relay_id"])
        .filter(col("seq") <= col("_cut"))
        .drop("_cut")
    )


def find_out_of_order_frames(frames: DataFrame, skewed: bool = True) -> DataFrame:
    """Return the keys of frames logged strictly after a frame with a higher ``seq`` on the same relay."""
    aggregates = {"soonest_after": least_after("logged_at")}
    with_aggregates = add_running_aggregates(
        frames.select("relay_id", "seq", "logged_at"),
        ["relay_id"],
        ["seq"],
        aggregates,
        skewed=skewed,
    )
    return with_aggregates.filter(col("soonest_after") < col("logged_at")).select(
        "relay_id", "seq"
    )


def find_first_frame_after_timeout(
    parcels: DataFrame, frames: DataFrame, timeout: timedelta, skewed: bool = True
) -> DataFrame:
    """For each parcel, find the first later frame on its relay whose ``ts`` is more than ``timeout`` after its own.

    Returns the parcel key with ``alert_seq`` and ``alert_ts``; parcels with no such frame are omitted.
    Both inputs should be materialized and deduplicated.

    In timestamp order, this is the lowest ``seq`` after the parcel's deadline, unless the clock had already
    passed that deadline and moved backwards. Each such parcel starts a new log segment (``era``) and must
    only match frames from that era onwards. That range of eras decomposes into a few aligned blocks whose
    sizes are powers of two, so the search runs once per block. Block 0 represents the whole log and is
    the only block if no clock moved back that far.
    """
    seq = col("seq")
    ts = col("ts")
    is_deadline = col("is_deadline")
    frame_events = frames.select(
        "relay_id", "seq", "ts", lit(False).alias("is_deadline")
    )
    deadline_events = parcels.select(
        "relay_id", "parcel_seq", add_duration("ts", timeout), lit(True)
    ).toDF(*frame_events.columns)
    is_below_watermark = coalesce(col("clock") > ts, lit(False))
    era_start_flag = (is_deadline & is_below_watermark).cast("int")
    in_log_order = add_running_aggregates(
        frame_events.unionByName(deadline_events),
        ["relay_id"],
        ["seq", "is_deadline"],
        {"clock": greatest_before(when(~is_deadline, ts))},
        {"era": total(era_start_flag), "eras_left": suffix_sum(era_start_flag)},
        skewed=skewed,
        stored=True,
    )
    in_time_order = add_running_aggregates(
        in_log_order.select(
            *frame_events.columns, explode(_blocks(is_below_watermark)).alias("block")
        ),
        ["relay_id", "block"],
        ["ts", "is_deadline", "seq"],
        {
            "alert": least_after(
                when(~is_deadline, struct(seq.alias("alert_seq"), ts.alias("alert_ts")))
            )
        },
        skewed=skewed,
    )
    candidate_alerts = in_time_order.filter(
        is_deadline & col("alert").isNotNull()
    ).withColumnRenamed("seq", "parcel_seq")
    return (
        candidate_alerts.groupBy(*PARCEL_KEY)
        .agg(F.min("alert").alias("alert"))
        .select(*PARCEL_KEY, "alert.*")
    )


def _blocks(is_below_watermark: Column) -> Column:
    """Return the ids of the blocks that contain a frame's era, or that must be searched for a deadline.

    A block's id is its first era, whose lowest set bit is the block size. A frame below the high-water mark
    of earlier timestamps is never the first after a deadline in the whole log, so it also skips block 0.
    """
    era = col("era")
    is_deadline = col("is_deadline")
    bit_positions = sequence(lit(0), length(F.bin(era + col("eras_left"))) - 1)
    block_sizes = transform(
        bit_positions,
        lambda bit: call_function("shiftleft", lit(1).cast("bigint"), bit),
    )
    containing_blocks = transform(
        F.filter(block_sizes, lambda size: era.bitwiseAND(size) != 0),
        lambda size: era - era % size,
    )
    previous_era = era - 1
    search_blocks = transform(
        F.filter(block_sizes, lambda size: previous_era.bitwiseAND(size) == 0),
        lambda size: previous_era - previous_era % size + size,
    )
    empty_array = array().cast("array<bigint>")
    return concat(
        when(is_below_watermark, empty_array).otherwise(array(lit(0).cast("bigint"))),
        when(is_deadline & is_below_watermark, search_blocks)
        .when(~is_deadline & (era > 0), containing_blocks)
        .otherwise(empty_array),
    )


def flag_nearby_replicas(parcels: DataFrame, tolerance: timedelta) -> DataFrame:
    """Add ``has_replica``, true if another relay has a parcel with the same id at most ``tolerance`` earlier or later.

    Parcels with the same id are sorted by timestamp, so the nearest replica on another relay is adjacent
    to the run of consecutive rows on the same relay. This avoids a self-join.
    """

    def get_other_relay_ts(neighbour: str) -> Column:
        return when(
            col(f"{neighbour}.relay_id") != col("relay_id"), col(f"{neighbour}.ts")
        )

    replica = struct("relay_id", "ts")
    with_neighbours = add_running_aggregates(
        parcels,
        ["id"],
        ["ts", *PARCEL_KEY],
        {"_before": previous(replica), "_after": following(replica)},
        {
            "_earlier": previous(get_other_relay_ts("_before")),
            "_later": following(get_other_relay_ts("_after")),
        },
    )
    previous_ts = coalesce(get_other_relay_ts("_before"), "_earlier")
    next_ts = coalesce(get_other_relay_ts("_after"), "_later")
    min_gap_micros = least(
        micros_between(previous_ts, "ts"), micros_between("ts", next_ts)
    )
    return with_neighbours.select(
        *parcels.columns,
        coalesce(min_gap_micros <= to_micros(tolerance), lit(False)).alias(
            "has_replica"
        ),
    )
