"""Simulate the outcome of parcels queued in a bounded buffer.

A full buffer evicts its oldest parcel, and a drained parcel frees its slot. A parcel's eviction
therefore depends only on later parcels, so a hot relay can be split into slices:

1. Simulate each slice independently. This resolves all parcels except those still buffered at its end.
2. Compare those few parcels per relay to find which may carry over into each slice.
3. Simulate each slice again to find which carried parcels it evicts. Some may already have been evicted,
   but they are older than all the others and cannot affect them, so the earliest eviction is used.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from postroom.operators.ordered import add_running_aggregates, total
from postroom.operators.routing import MAILBOX_KEY, MAX_SEQ
from postroom.operators.skew import SLICE, UNSLICED, slice_hot_keys
from postroom.scratch import materialize

# The maximum number of parcels that a relay buffers across all recipients.
CAPACITY = 100

PARCEL_KEY = ["relay_id", "parcel_seq"]

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def simulate_shared_buffer(
    queued_df: DataFrame, capacity: int = CAPACITY, skewed: bool = True
) -> DataFrame:
    """Add ``status`` and ``end_seq`` to parcels that share one buffer per relay.

    ``queued_df`` has ``relay_id``, ``parcel_seq`` and ``drain_seq``, and should be cheap to re-read. The
    status is 'drained', 'evicted' or 'pending', and ``end_seq`` is the frame that drained or evicted the parcel.
    """
    _validate_capacity(capacity)
    seqs_df = queued_df.select(*PARCEL_KEY, "drain_seq")
    sliced_df = (
        slice_hot_keys(seqs_df, ["relay_id"], ["parcel_seq"]) if skewed else None
    )
    input_df = (
        seqs_df.withColumn(SLICE, lit(UNSLICED)) if sliced_df is None else sliced_df
    )
    schema = (
        input_df.schema.toNullable().add("evicted_seq", "long").add("_held", "boolean")
    )
    simulated_df = input_df.groupBy("relay_id", SLICE).applyInArrow(
        lambda parcels: _simulate_evictions(parcels, capacity), schema
    )
    if sliced_df is not None:
        simulated_df = materialize(simulated_df)
        simulated_df = simulated_df.unionByName(
            _find_cross_slice_evictions(simulated_df, capacity),
            allowMissingColumns=True,
        )
    return _with_status(
        queued_df.join(
            simulated_df.select(*PARCEL_KEY, "evicted_seq").dropna(), PARCEL_KEY, "left"
        )
    )


def simulate_recipient_buffers(
    queued_df: DataFrame, capacity: int = CAPACITY, skewed: bool = True
) -> DataFrame:
    """Like ``simulate_shared_buffer``, but with a separate buffer for each recipient on a relay.

    Draining empties such a buffer completely, so a parcel is evicted by the one queued
    ``capacity`` positions later, unless it is drained first.
    """
    _validate_capacity(capacity)
    numbered_df = materialize(
        add_running_aggregates(
            queued_df,
            MAILBOX_KEY,
            ["parcel_seq"],
            {"_place": total(lit(1))},
            skewed=skewed,
            stored=True,
        )
    )
    evictors = numbered_df.select(
        *MAILBOX_KEY,
        (col("_place") - capacity).alias("_place"),
        col("parcel_seq").alias("_by"),
    )
    is_evicted = col("_by") <= coalesce("drain_seq", lit(MAX_SEQ))
    joined_df = numbered_df.join(evictors, [*MAILBOX_KEY, "_place"], "left")
    return _with_status(
        joined_df.select(
            *queued_df.columns, when(is_evicted, col("_by")).alias("evicted_seq")
        )
    )


def _validate_capacity(capacity: int) -> None:
    if capacity < 1:
        raise ValueError(f"A buffer needs at least one slot, not {capacity}.")


def _with_status(parcels: DataFrame) -> DataFrame:
    status = (
        when(col("evicted_seq").isNotNull(), "evicted")
        .when(col("drain_seq").isNotNull(), "drained")
        .otherwise("pending")
    )
    end_seq = coalesce("evicted_seq", "drain_seq")
    return parcels.withColumns({"status": status, "end_seq": end_seq}).drop(
        "evicted_seq"
    )


def _find_cross_slice_evictions(simulated_df: DataFrame, capacity: int) -> DataFrame:
    """Find the ``evicted_seq``, if any, of parcels still buffered at the end of their own slice."""
    parcels = simulated_df.filter(col(SLICE) != UNSLICED).select(
        *PARCEL_KEY, "drain_seq", "_held", SLICE
    )
    # Each relay's group has at most ``capacity`` rows per slice.
    carryover = (
        parcels.filter("_held")
        .groupBy("relay_id")
        .applyInArrow(
            lambda buffered: _carry_forward(buffered, capacity),
            parcels.schema.toNullable(),
        )
    )

    def evict_carryover(table: pa.Table) -> pa.Table:
        table = _simulate_evictions(table, capacity)
        return table.filter(table["_carried"]).select([*PARCEL_KEY, "evicted_seq"])

    return (
        parcels.withColumn("_carried", lit(False))
        .unionByName(carryover.withColumn("_carried", lit(True)))
        .drop("_held")
        .groupBy("relay_id", SLICE)
        .applyInArrow(
            evict_carryover, "relay_id string, parcel_seq bigint, evicted_seq bigint"
        )
        .groupBy(*PARCEL_KEY)
        .agg(F.min("evicted_seq").alias("evicted_seq"))
    )


def _simulate_evictions(parcels: pa.Table, capacity: int) -> pa.Table:
    """Add ``evicted_seq``, and a ``_held`` flag for parcels still buffered after the last arrival."""
    parcels = parcels.sort_by("parcel_seq")
    seqs = parcels["parcel_seq"].to_numpy()
    num_parcels = len(parcels)
    drain_idx = np.searchsorted(
        seqs, parcels["drain_seq"].fill_null(MAX_SEQ).to_numpy(), side="right"
    )

    drain_idx_list = drain_idx.tolist()
    freed_slots = np.bincount(drain_idx, minlength=num_parcels + 1).tolist()
    evictor_idx = np.full(num_parcels, -1)
    buffer_size = oldest_idx = 0
    for arrival_idx in range(num_parcels):
        buffer_size += 1 - freed_slots[arrival_idx]
        if buffer_size > capacity:
            while drain_idx_list[oldest_idx] <= arrival_idx:
                oldest_idx += 1
            evictor_idx[oldest_idx] = arrival_idx
            freed_slots[drain_idx_list[oldest_idx]] -= 1
            oldest_idx += 1
            buffer_size -= 1

    parcels = parcels.append_column(
        "evicted_seq", pa.array(seqs[evictor_idx], mask=evictor_idx < 0)
    )
    return parcels.append_column(
        "_held", pa.array((evictor_idx < 0) & (drain_idx == num_parcels))
    )


def _carry_forward(buffered: pa.Table, capacity: int) -> pa.Table:
    """Return, for each slice, the latest ``capacity`` undrained parcels left buffered by earlier slices."""
    buffered = buffered.sort_by("parcel_seq")
    seqs = buffered["parcel_seq"].to_pylist()
    slices = buffered[SLICE].to_pylist()
    drain_seqs = buffered["drain_seq"].fill_null(MAX_SEQ).to_pylist()
    pending = []
    carryover_indices = []
    target_slices = []
    for row_idx, slice_no in enumerate(slices):
        if row_idx and slice_no != slices[row_idx - 1]:
            latest_undrained = []
            while pending and len(latest_undrained) < capacity:
                parcel_idx = pending.pop()
                if drain_seqs[parcel_idx] > seqs[row_idx - 1]:
                    latest_undrained.append(parcel_idx)
            pending += reversed(latest_undrained)
            carryover_indices += latest_undrained
            target_slices += [slice_no] * len(latest_undrained)
        pending.append(row_idx)
    carryover = buffered.take(pa.array(carryover_indices, pa.int64())).drop_columns(
        SLICE
    )
    return carryover.append_column(SLICE, pa.array(target_slices, buffered[SLICE].type))
