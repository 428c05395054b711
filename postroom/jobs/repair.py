"""Jobs that repair stored parcel statuses and compact relay logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, size, struct, when

from postroom.operators.buffer import CAPACITY, PARCEL_KEY
from postroom.operators.envelopes import decode
from postroom.operators.ordered import (
    following,
    previous,
    suffix_sum,
    add_running_aggregates,
)
from postroom.operators.presence import (
    CONNECTION_KEY,
    is_binding_frame,
    bound_user_name,
)
from postroom.operators.relay import WRITE_KEY, RelayLog
from postroom.scratch import materialize
from postroom.sources.inputs import FAILURES, FRAMES
from postroom.sources.tables import Table, TableStore


def status_table(spark: SparkSession, path: str) -> Table:
    """Return the table of each parcel's ``status`` and ``end_seq``, partitioned by relay."""
    return Table(spark, path, ("relay", col("relay_id")), many_parts=True)


def repair_statuses(
    spark: SparkSession,
    statuses: str,
    frames: str,
    late_frames: str,
    output: str,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Merge late-arriving frames with the processed ones, and correct the ``status_table`` at ``statuses``.

    One late frame can change any number of parcels, so affected relays are replayed in full; the
    others are neither replayed nor rewritten. The job is idempotent. Writes and returns ``corrections``,
    which lists each parcel that was 'inserted' or 'updated'.
    """
    target_table = status_table(spark, statuses)
    late_df = FRAMES.read(spark, late_frames, output)
    affected_relays = target_table.parts_of(late_df)
    merged_frames = (
        FRAMES.read(spark, frames, output)
        .filter(col("relay_id").isin(affected_relays))
        .unionByName(late_df)
    )
    old_statuses = (
        target_table.read(affected_relays)
        .select(*PARCEL_KEY, "status", "end_seq")
        .toDF(*PARCEL_KEY, "old_status", "old_end_seq")
    )
    joined = (
        RelayLog.of(merged_frames, capacity)
        .carrying("id")
        .fates.join(old_statuses, PARCEL_KEY, "left")
    )

    is_unchanged = col("status").eqNullSafe(col("old_status")) & col(
        "end_seq"
    ).eqNullSafe(col("old_end_seq"))
    change_type = (
        when(isnull("old_status"), "inserted").otherwise("updated").alias("change")
    )
    value_columns = ("old_status", "old_end_seq", "status", "end_seq")
    changes = materialize(
        joined.filter(~is_unchanged).select(
            *PARCEL_KEY, "id", change_type, *value_columns
        )
    )

    # Write corrections first: if the job fails between the two writes, a retry detects the same changes.
    corrections = TableStore(spark, output)["corrections"]
    corrections.append(
        changes.subtract(corrections.read()) if corrections.exists() else changes
    )
    if changed_partitions := target_table.parts_of(changes):
        target_table.upsert(
            changes.select(*PARCEL_KEY, "status", "end_seq"),
            PARCEL_KEY,
            changed_partitions,
        )
    return corrections.read()


def compact_log(
    spark: SparkSession,
    frames: str,
    failures: str,
    output: str,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Compact the log by dropping idle keep-alives. Replaying the result yields the same deliveries.

    A keep-alive is idle if its connection is already bound to that user name and it drains nothing. The
    connection's preceding retained frame records the number dropped in ``folded`` and their latest timestamp in
    ``last_folded_ts``. Writes and returns ``archive``, which the other jobs accept as their frames input.
    """
    raw_frames = FRAMES.read(spark, frames, output)
    log = (
        RelayLog.of(raw_frames, capacity)
        .carrying()
        .despite(FAILURES.read(spark, failures, output))
    )
    drains = log.drained.select("relay_id", "drain_seq", "drain_conn_id").toDF(
        *WRITE_KEY
    )
    compacted = _collapse_idle_frames(raw_frames, drains, log.hot_connection)
    return TableStore(spark, output).by_date("archive", "ts").replace(compacted).read()


def _collapse_idle_frames(
    frames: DataFrame, drains: DataFrame, skewed: bool
) -> DataFrame:
    """Return the deduplicated non-idle raw frames, with ``folded`` and ``last_folded_ts`` added.

    ``drains`` are unioned in as marker rows that sort just before their frames, so one shuffle by connection suffices.
    """
    seq = col("seq")
    is_frame = col("is_frame")
    binding = col("naming")
    annotated = decode(frames).select(
        *frames.columns,
        lit(True).alias("is_frame"),
        (col("is_identify") & (size("key_types") == 1)).alias("is_bare"),
        when(is_binding_frame(), struct(bound_user_name().alias("user_name"))).alias(
            "naming"
        ),
    )
    is_first_copy = is_frame & ~seq.eqNullSafe(col("last_seq"))
    is_noop = (
        col("is_bare")
        & ~seq.eqNullSafe(col("last_drain"))
        & binding.eqNullSafe(col("last_naming"))
    )
    # Null for marker rows and duplicates, so the running aggregates skip them.
    is_idle = when(is_first_copy, is_noop)
    with_aggregates = add_running_aggregates(
        annotated.unionByName(
            drains.withColumn("is_frame", lit(False)), allowMissingColumns=True
        ),
        CONNECTION_KEY,
        ["seq", "is_frame"],
        {
            "last_seq": previous(when(is_frame, seq)),
            "last_drain": previous(when(~is_frame, seq)),
            "last_naming": previous(binding),
        },
        {
            "idle_left": suffix_sum(when(is_idle, 1).otherwise(0)),
            "next_is_idle": following(is_idle),
        },
        {
            "left_to_others": following(when(~is_idle, col("idle_left"))),
            "idle_until": following(
                when(is_idle & ~col("next_is_idle").eqNullSafe(True), col("ts"))
            ),
        },
        skewed=skewed,
    )
    return with_aggregates.filter(~is_idle).select(
        *frames.columns,
        (col("idle_left") - coalesce("left_to_others", lit(0))).alias("folded"),
        when(col("next_is_idle"), col("idle_until")).alias("last_folded_ts"),
    )
