"""Reports on message delivery outcomes, latency and ordering."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode,
    sha2,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
)

from postroom.functions.times import to_micros, micros_between, utc_date
from postroom.operators.buffer import PARCEL_KEY
from postroom.operators.envelopes import deduplicate_parcels
from postroom.operators.ordered import (
    least_after,
    suffix_sum,
    add_running_aggregates,
    total,
)
from postroom.operators.presence import KEEP_ALIVE_TIMEOUT
from postroom.operators.relay import WRITE_KEY, RelayLog
from postroom.operators.skew import broadcast_or_salted_join
from postroom.reports.buffers import status_counts
from postroom.scratch import materialize


def get_drain_matches(log: RelayLog) -> DataFrame:
    """Return parcels not delivered live, with the recipient's next identify frame and the wait time."""
    wait_us = micros_between("ts", "drain_ts").alias("wait_us")
    return log.queued.select(
        *PARCEL_KEY, "recipient", "id", "drain_seq", "drain_conn_id", wait_us
    )


def compute_outcomes_with_failures(log: RelayLog, failures: DataFrame) -> DataFrame:
    """Compute each parcel's outcome, accounting for the recorded write failures."""
    return log.despite(failures).fates.select(
        *PARCEL_KEY, "status", "end_seq", "live_writes", "failed_live_writes"
    )


def compute_failure_rates(log: RelayLog, failures: DataFrame) -> DataFrame:
    """Compute the fraction of attempted writes with a recorded failure, per relay."""
    log = log.stored()
    attempts = (
        log.frames.filter("is_identify")
        .select(*WRITE_KEY)
        .union(log.live.select(*PARCEL_KEY, "to_conn_id"))
    )
    write_events = attempts.withColumn("tried", lit(True)).unionByName(
        failures.select(*WRITE_KEY, lit(False).alias("tried"))
    )
    writes = write_events.groupBy(*WRITE_KEY).agg(
        F.max("tried").alias("tried"), (~F.min("tried")).alias("recorded")
    )
    is_attempted = col("tried")
    has_failure = col("recorded")
    counts = writes.groupBy("relay_id").agg(
        count_if(is_attempted).alias("attempts"),
        count_if(is_attempted & has_failure).alias("failed"),
        count_if(~is_attempted).alias("unmatched"),
    )
    return counts.withColumn("failure_rate", try_divide("failed", "attempts"))


def message_fates(log: RelayLog) -> DataFrame:
    """Classify each message id as 'delivered', 'pending' or 'lost' across all of its copies."""
    status = col("status")
    delivered_at = F.min(
        when(status == "live", col("ts")).when(status == "drained", col("drain_ts"))
    )
    is_pending = bool_or(status == "pending")
    outcome = (
        when(delivered_at.isNotNull(), "delivered")
        .when(is_pending, "pending")
        .otherwise("lost")
    )
    first_copy = F.min(struct("ts", *PARCEL_KEY, "sender", "recipient"))
    return (
        log.fates.dropna(subset="id")
        .groupBy("id")
        .agg(
            first_copy["sender"].alias("sender"),
            first_copy["recipient"].alias("recipient"),
            first_copy["ts"].alias("sent_at"),
            count("*").alias("copies"),
            count_distinct("relay_id").alias("relay_count"),
            outcome.alias("fate"),
            delivered_at.alias("delivered_at"),
        )
    )


def find_out_of_order_messages(outcomes: DataFrame) -> DataFrame:
    """Find messages delivered after a later message with the same sender and recipient.

    ``outcomes`` is the output of ``message_fates``. Ties on send time are broken by delivery
    time, so messages sent simultaneously are never out of order relative to each other.
    """
    delivered = outcomes.select(
        "id", "sender", "recipient", "sent_at", "delivered_at"
    ).dropna()
    order_cols = ["sent_at", "delivered_at", "id"]
    with_suffix_min = add_running_aggregates(
        delivered,
        ["sender", "recipient"],
        order_cols,
        {"soonest": least_after("delivered_at")},
    )
    delays = with_suffix_min.select(
        *delivered.columns, micros_between("soonest", "delivered_at").alias("behind_us")
    )
    return delays.filter(col("behind_us") > 0)


def compute_latency(log: RelayLog) -> DataFrame:
    """Compute parcel counts by status and exact wait-time percentiles of drained parcels, per relay and day."""
    daily_key = ["relay_id", "log_date"]
    outcomes = log.fates.withColumn("log_date", utc_date("ts"))
    wait_us = micros_between("ts", "drain_ts").alias("wait")
    wait_times = outcomes.filter(col("status") == "drained").select(
        *daily_key, "parcel_seq", wait_us
    )
    rank_aggregates = {"rank": total(lit(1)), "left": suffix_sum(lit(1))}
    ranked = add_running_aggregates(
        wait_times,
        daily_key,
        ["wait", "parcel_seq"],
        rank_aggregates,
        skewed=log.skewed,
        stored=True,
    )

    def percentile(percent: int) -> Column:
        is_at_or_above = 100 * col("rank") >= percent * (col("rank") + col("left") - 1)
        return F.min(when(is_at_or_above, col("wait"))).alias(f"p{percent}_wait_us")

    percentiles = ranked.groupBy(*daily_key).agg(
        percentile(50), percentile(95), F.max("wait").alias("max_wait_us")
    )
    counts = status_counts("live", "drained", "evicted", "pending")
    return (
        outcomes.groupBy(*daily_key)
        .agg(count("*").alias("parcels"), *counts)
        .join(percentiles, daily_key, "left")
    )


def find_dead_letters(log: RelayLog) -> DataFrame:
    """Find parcels that are undeliverable at any buffer capacity, with the reason."""
    log = log.stored()
    identify_frames = log.frames.filter("is_identify").select(
        "relay_id", col("sender").alias("recipient"), "ts"
    )
    relay_last_seen = materialize(
        identify_frames.groupBy("relay_id", "recipient").agg(
            F.max("ts").alias("seen_here")
        )
    )
    global_last_seen = relay_last_seen.groupBy("recipient").agg(
        F.max("seen_here").alias("last_seen")
    )
    undeliverable = log.queued.filter(col("drain_seq").isNull()).select(
        *PARCEL_KEY, "sender", "recipient", "id"
    )
    reason = (
        when(col("recipient").isNull(), "no_recipient")
        .when(col("seen_here").isNotNull(), "not_back")
        .when(col("last_seen").isNotNull(), "other_relay")
        .otherwise("unknown_name")
    )
    enriched = broadcast_or_salted_join(
        broadcast_or_salted_join(
            undeliverable, relay_last_seen, ["relay_id", "recipient"], "left"
        ),
        global_last_seen,
        ["recipient"],
        "left",
    )
    return enriched.select(*undeliverable.columns, reason.alias("reason"), "last_seen")


def find_stale_deliveries(
    log: RelayLog, stale_after: timedelta = KEEP_ALIVE_TIMEOUT
) -> DataFrame:
    """Find parcels counted as delivered that went only to connections idle for longer than ``stale_after``."""
    delivery_stats = log.live.groupBy(*PARCEL_KEY, "recipient", "id").agg(
        count("*").alias("connections"),
        F.min(micros_between("from_ts", "ts")).alias("least_silence_us"),
    )
    return delivery_stats.filter(col("least_silence_us") > to_micros(stale_after))


def find_replica_conflicts(frames: DataFrame) -> DataFrame:
    """Find message ids whose replicas differ in 'address' or only in 'payload'. Payloads are compared by SHA-256."""
    payload_hash = unhex(sha2(to_json(struct("text", "file", "filename")), 256)).alias(
        "payload"
    )
    address = struct("sender", "recipient").alias("address")
    replicas = deduplicate_parcels(frames, "id", address, payload_hash).dropna(
        subset="id"
    )
    # Each variant's collect_set is bounded by the number of relays.
    variants = replicas.groupBy("id", "address", "payload").agg(
        count("*").alias("copies"), collect_set("relay_id").alias("relays")
    )
    variant_relays = variants.select(
        "id", "address", "copies", posexplode("relays").alias("nth", "relay_id")
    )
    is_first_relay = col("nth") == 0
    message_stats = variant_relays.groupBy("id").agg(
        F.sum(when(is_first_relay, col("copies"))).alias("copies"),
        count_if(is_first_relay).alias("variants"),
        count_distinct("relay_id").alias("relay_count"),
        when(F.min("address") == F.max("address"), "payload")
        .otherwise("address")
        .alias("conflict"),
        F.max("copies").alias("largest_variant"),
    )
    return message_stats.filter(col("variants") > 1)


def compute_relay_loss_impact(log: RelayLog) -> DataFrame:
    """Count the messages delivered exclusively by each relay, and how many of those also reached other relays."""
    is_delivered = col("delivers")
    relay_messages = log.fates.dropna(subset="id").groupBy("id", "relay_id")
    relay_messages = materialize(
        relay_messages.agg(
            bool_or(col("status").isin("live", "drained")).alias("delivers")
        )
    )
    message_stats = relay_messages.groupBy("id").agg(
        count("*").alias("carriers"),
        count_if(is_delivered).alias("deliverers"),
        F.max(when(is_delivered, col("relay_id"))).alias("relay_id"),
    )
    exclusive_deliveries = message_stats.filter(col("deliverers") == 1).groupBy(
        "relay_id"
    )
    exclusive_deliveries = exclusive_deliveries.agg(
        count("*").alias("sole_delivered"),
        count_if(col("carriers") > 1).alias("rescued"),
    )
    totals = relay_messages.groupBy("relay_id").agg(
        count("*").alias("ids_carried"), count_if(is_delivered).alias("ids_delivered")
    )
    return totals.join(exclusive_deliveries, "relay_id", "left").fillna(0)
