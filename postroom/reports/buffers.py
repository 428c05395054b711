"""Reports on relay buffer occupancy, capacity and evictions."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from postroom.functions.files import byte_count
from postroom.functions.times import (
    HOUR,
    timestamp_literal,
    micros_between,
    period_start,
    add_duration,
    utc_date,
)
from postroom.operators.buffer import CAPACITY, PARCEL_KEY, simulate_shared_buffer
from postroom.operators.envelopes import deduplicate_parcels
from postroom.operators.ordered import least_after, add_running_aggregates, total
from postroom.operators.relay import RelayLog
from postroom.operators.timing import get_frames_as_of
from postroom.scratch import materialize


def status_counts(*statuses: str) -> list[Column]:
    """Return aggregate expressions that count the parcels with each status."""
    return [count_if(col("status") == status).alias(status) for status in statuses]


def get_buffer_snapshot(
    frames: DataFrame, as_of: datetime, capacity: int = CAPACITY
) -> DataFrame:
    """Return each relay's buffered parcels at ``as_of``, with ``slot`` numbered from oldest to newest."""
    buffered = RelayLog.of(get_frames_as_of(frames, as_of), capacity).pending
    # Each window partition is bounded: a relay has at most ``capacity`` pending parcels.
    slot = row_number().over(Window.partitionBy("relay_id").orderBy("parcel_seq"))
    age = micros_between("ts", timestamp_literal(as_of))
    return buffered.select(
        *PARCEL_KEY,
        slot.alias("slot"),
        "sender",
        "recipient",
        "id",
        age.alias("age_us"),
    )


def get_latest_parcels(frames: DataFrame, limit: int = CAPACITY) -> DataFrame:
    """Return the latest parcels per relay, delivered or not. Spark also applies the limit before the shuffle."""
    detail_cols = ("ts", "sender", "recipient", "id")
    recency = row_number().over(
        Window.partitionBy("relay_id").orderBy(desc("parcel_seq"))
    )
    ranked = deduplicate_parcels(frames, *detail_cols).select(
        *PARCEL_KEY, recency.alias("recency"), *detail_cols
    )
    return ranked.filter(col("recency") <= limit)


def compute_occupancy(log: RelayLog) -> DataFrame:
    """Compute buffer throughput and peak and final size per relay and hour. Size is measured after each frame."""
    log = log.stored()
    statuses = ("queued", "drained", "evicted")
    buffer_events = array(
        struct(col("parcel_seq").alias("seq"), lit("queued").alias("status")),
        struct(col("end_seq").alias("seq"), "status"),
    )
    changes = log.outcomes.select("relay_id", inline(buffer_events)).dropna()
    changes = changes.groupBy("relay_id", "seq").agg(*status_counts(*statuses))
    frames = log.frames.select(
        "relay_id", "seq", period_start("ts", HOUR).alias("hour_start")
    )
    sizes = add_running_aggregates(
        frames.join(changes, ["relay_id", "seq"], "left").fillna(0),
        ["relay_id"],
        ["seq"],
        {"size": total(col("queued") - col("drained") - col("evicted"))},
        skewed=log.skewed,
    )
    return sizes.groupBy("relay_id", "hour_start").agg(
        *(F.sum(status).alias(status) for status in statuses),
        F.max("size").cast("int").alias("peak_size"),
        max_by("size", "seq").cast("int").alias("end_size"),
    )


def compute_restart_exposure(log: RelayLog) -> DataFrame:
    """Compute each relay's losses from a restart after each hour's last frame, and flag each day's safest hour.

    Each item is at risk during a single range of a relay's frames, so running sums cover all hours at once.
    A message is lost only if all of its eventually delivered copies are in the same buffer at the restart.
    """
    log, status = log.stored(), col("status")
    delivered_by_id = (
        log.fates.filter(status.isin("live", "drained"))
        .dropna(subset="id")
        .groupBy("id")
    )
    sole_relay = when(F.min("relay_id") == F.max("relay_id"), F.min("relay_id")).alias(
        "relay_id"
    )
    messages = delivered_by_id.agg(
        sole_relay,
        F.max("parcel_seq").alias("parcel_seq"),
        F.min("end_seq").alias("end_seq"),
    )
    risk_intervals = {
        "connections_cut": log.frames.dropna(subset="user_name").select(
            "relay_id", "seq", "to_seq"
        ),
        "parcels_dropped": log.outcomes.select(*PARCEL_KEY, "end_seq"),
        "deliveries_lost": log.outcomes.filter(status == "drained").select(
            *PARCEL_KEY, "end_seq"
        ),
        "messages_lost": messages.dropna()
        .filter(col("parcel_seq") < col("end_seq"))
        .select(*PARCEL_KEY, "end_seq"),
    }
    boundaries = array(
        *(
            struct(col(boundary).alias("seq"), lit(delta))
            for boundary, delta in [("from", 1), ("to", -1)]
        )
    )
    events = log.frames.groupBy(
        "relay_id", period_start("ts", HOUR).alias("hour_start")
    ).agg(F.max("seq").alias("seq"))
    for metric, intervals in risk_intervals.items():
        deltas = intervals.toDF("relay_id", "from", "to").select(
            "relay_id", inline(boundaries).alias("seq", metric)
        )
        events = events.unionByName(deltas.dropna(), allowMissingColumns=True)

    sums = (coalesce(F.sum(metric), lit(0)).alias(metric) for metric in risk_intervals)
    changes = events.groupBy("relay_id", "seq").agg(
        F.max("hour_start").alias("hour_start"), *sums
    )
    totals = {f"total_{metric}": total(metric) for metric in risk_intervals}
    hourly = add_running_aggregates(
        changes, ["relay_id"], ["seq"], totals, skewed=log.skewed
    ).dropna(subset="hour_start")
    hourly = hourly.select("relay_id", "hour_start", "seq", *totals).toDF(
        "relay_id", "hour_start", "cut_seq", *risk_intervals
    )
    daily_window = Window.partitionBy("relay_id", utc_date("hour_start"))
    rank = row_number().over(
        daily_window.orderBy("messages_lost", "connections_cut", "hour_start")
    )
    return hourly.withColumn("is_safest", rank == 1)


def compute_memory_peaks(log: RelayLog) -> DataFrame:
    """Compute each relay's peak buffered bytes and the parcel count at that peak.

    Usage is measured after each frame, and ``peak_seq`` is the first frame to reach the peak.
    Buffers are limited only by parcel count, so a few large files determine a relay's memory requirement.
    """
    sizes = log.texts.select(*PARCEL_KEY, byte_count("raw").alias("bytes")).distinct()
    buffer_events = array(
        struct(col("parcel_seq").alias("seq"), lit(1).alias("step")),
        struct(col("end_seq").alias("seq"), lit(-1).alias("step")),
    )
    changes = (
        log.outcomes.join(sizes, PARCEL_KEY)
        .select("relay_id", "bytes", inline(buffer_events))
        .dropna()
        .groupBy("relay_id", "seq")
        .agg(
            F.sum(col("step") * col("bytes")).alias("bytes"),
            F.sum("step").alias("step"),
        )
    )
    usage = add_running_aggregates(
        changes,
        ["relay_id"],
        ["seq"],
        {"held": total("bytes"), "parcels": total("step")},
        skewed=log.skewed,
    )
    peak = F.min(struct(-col("held"), "seq", "parcels"))
    return usage.groupBy("relay_id").agg(
        F.max("held").alias("peak_bytes"),
        peak["seq"].alias("peak_seq"),
        peak["parcels"].alias("parcels"),
    )


def sweep_capacities(
    log: RelayLog, capacities: Sequence[int] = (10, 100, 1000)
) -> DataFrame:
    """Simulate each relay's buffer at each capacity. ``missed`` counts deliverable parcels evicted before their drain."""
    queued = log.queued.select(*PARCEL_KEY, "drain_seq")
    simulations = (
        simulate_shared_buffer(queued, capacity, log.skewed).withColumn(
            "capacity", lit(capacity)
        )
        for capacity in capacities
    )
    missed_count = count_if((col("status") == "evicted") & col("drain_seq").isNotNull())
    by_relay_capacity = reduce(DataFrame.unionByName, simulations).groupBy(
        "relay_id", "capacity"
    )
    return by_relay_capacity.agg(
        *status_counts("drained", "evicted", "pending"), missed_count.alias("missed")
    )


def compute_lossless_capacity(log: RelayLog) -> DataFrame:
    """Compute the minimum buffer capacity per relay that avoids evicting any deliverable parcel.

    A parcel is deliverable if it has a matching drain. No capacity sweep is needed: after each append,
    the buffer must hold the oldest pending deliverable parcel and everything pending behind it, namely
    the other deliverable parcels and the undeliverable parcels queued since then.
    """
    is_drain = col("is_drain")
    is_deliverable = col("drain_seq").isNotNull()
    queued = log.queued.select(*PARCEL_KEY, "drain_seq")
    appends = queued.withColumns({"seq": col("parcel_seq"), "is_drain": lit(False)})
    drains = queued.filter(is_deliverable).withColumns(
        {"seq": col("drain_seq"), "is_drain": lit(True)}
    )
    events = add_running_aggregates(
        appends.union(drains),
        ["relay_id"],
        ["seq", "is_drain", "parcel_seq"],
        {
            "awaited": total(when(is_drain, -1).when(is_deliverable, 1).otherwise(0)),
            "abandoned": total((~is_deliverable).cast("int")),
        },
        skewed=log.skewed,
        stored=True,
    )
    append_states = materialize(events.filter(~is_drain))
    drain_markers = append_states.filter(is_deliverable).withColumns(
        {"seq": col("drain_seq"), "is_drain": lit(True)}
    )
    buffer_states = add_running_aggregates(
        append_states.union(drain_markers),
        ["relay_id"],
        ["seq", "is_drain", "parcel_seq"],
        {"expendable": least_after(when(is_drain, col("abandoned")))},
        skewed=log.skewed,
        stored=True,
    )
    unbounded_size = col("awaited") + col("abandoned")
    required_capacity = when(
        col("awaited") > 0, unbounded_size - col("expendable")
    ).otherwise(1)
    return (
        buffer_states.filter(~is_drain)
        .groupBy("relay_id")
        .agg(
            count("drain_seq").alias("collectable"),
            F.max(required_capacity).alias("needed_capacity"),
            F.max(unbounded_size).alias("unlimited_peak"),
        )
    )


def attribute_evictions(log: RelayLog) -> DataFrame:
    """Attribute evictions to the sender whose parcel overflowed the buffer. Null senders become the empty string."""
    outcomes = log.outcomes.fillna({"sender": ""})
    evicted = outcomes.filter(col("status") == "evicted").withColumnRenamed(
        "sender", "victim"
    )
    evicting_parcels = outcomes.select(
        "relay_id", col("parcel_seq").alias("end_seq"), "sender"
    )
    return (
        evicted.join(evicting_parcels, ["relay_id", "end_seq"])
        .groupBy("relay_id", "sender")
        .agg(
            count("*").alias("evictions"),
            count_if(col("victim") != col("sender")).alias("of_others"),
            count("drain_seq").alias("missed"),
            count_distinct("recipient").alias("recipients_hit"),
        )
    )


def detect_sender_floods(
    frames: DataFrame,
    limit: int = CAPACITY,
    window_duration: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Find senders who sent more than ``limit`` parcels to a relay in less than ``window_duration``.

    Each parcel emits +1 at its ``ts`` and -1 when it leaves the window, which turns the
    sliding-window count into a running sum.
    """
    sender_key = ["relay_id", "sender"]
    load = col("load")
    deltas = array(
        struct("ts", lit(1).alias("step")),
        struct(add_duration("ts", window_duration).alias("ts"), lit(-1).alias("step")),
    )
    events = (
        deduplicate_parcels(frames, "sender", "ts")
        .dropna(subset="sender")
        .select(*sender_key, inline(deltas))
    )
    changes = events.groupBy(*sender_key, "ts").agg(
        F.sum("step").alias("change"), count_if(col("step") > 0).alias("parcels")
    )
    loads = add_running_aggregates(
        changes, sender_key, ["ts"], {"load": total("change")}
    )
    return (
        loads.filter((col("parcels") > 0) & (load > limit))
        .groupBy(*sender_key)
        .agg(
            F.max(load).alias("peak_load"),
            F.min(struct(-load, "ts"))["ts"].alias("peak_at"),
            F.min("ts").alias("first_over_at"),
            F.sum("parcels").alias("parcels_over"),
        )
    )
