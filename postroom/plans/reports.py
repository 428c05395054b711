"""Report entry points that load the input tables and build each report."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postroom.operators.relay import RelayLog
from postroom.reports import (
    buffers,
    clients,
    connections,
    delivery,
    estimates,
    network,
    quality,
)
from postroom.sources.inputs import (
    CLIENT_RUNS,
    FAILURES,
    FRAMES,
    RECEIPTS,
    RELAYS,
    REQUESTS,
)

SNAPSHOT_TIME = datetime(2025, 3, 11, 12, tzinfo=timezone.utc)


def _load_relay_log(spark: SparkSession, data_dir: str) -> RelayLog:
    return RelayLog.of(FRAMES.load(spark, data_dir))


def normalize_filenames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize the filename of each requested path and flag empty or colliding names."""
    return quality.summarize_file_names(REQUESTS.load(spark, data_dir))


def envelope_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report envelope keys and value types per day to detect schema drift in clients."""
    return quality.detect_schema_drift(FRAMES.load(spark, data_dir))


def unsent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queued requests that would not reach any relay, with the reason."""
    return quality.find_unsent_requests(
        REQUESTS.load(spark, data_dir), RELAYS.load(spark, data_dir)
    )


def listener_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each listener ever connected to each of its configured relay URLs."""
    return clients.get_subscriptions(
        *(table.load(spark, data_dir) for table in (CLIENT_RUNS, RELAYS, RECEIPTS))
    )


def log_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report integrity errors in each relay's log. Check these before relying on its results."""
    return quality.check_log_integrity(FRAMES.load(spark, data_dir))


def presence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each connection was bound to each user name."""
    return connections.get_presence_intervals(_load_relay_log(spark, data_dir))


def connection_registry(
    spark: SparkSession, data_dir: str, moment: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the open connections as of ``moment``."""
    return connections.get_connections_as_of(FRAMES.load(spark, data_dir), moment)


def route_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcels delivered live and the connections that received them."""
    live_deliveries = _load_relay_log(spark, data_dir).live
    return live_deliveries.select(
        "relay_id",
        "parcel_seq",
        col("to_conn_id").alias("conn_id"),
        "ts",
        "recipient",
        "id",
    )


def match_drains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each parcel not delivered live to its recipient's next identify frame."""
    return delivery.get_drain_matches(_load_relay_log(spark, data_dir))


def buffer_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each buffered parcel: drained, evicted or pending."""
    return _load_relay_log(spark, data_dir).outcomes.select(
        "relay_id", "parcel_seq", "recipient", "id", "status", "end_seq"
    )


def buffer_snapshot(
    spark: SparkSession, data_dir: str, moment: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each relay's buffer contents as of ``moment``."""
    return buffers.get_buffer_snapshot(FRAMES.load(spark, data_dir), moment)


def retain_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 parcels per relay."""
    return buffers.get_latest_parcels(FRAMES.load(spark, data_dir))


def failed_write_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each parcel's outcome, accounting for the recorded write failures."""
    return delivery.compute_outcomes_with_failures(
        _load_relay_log(spark, data_dir), FAILURES.load(spark, data_dir)
    )


def message_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message as delivered, pending or lost across all relays."""
    return delivery.message_fates(_load_relay_log(spark, data_dir))


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily delivery counts and latency per relay."""
    return delivery.compute_latency(_load_relay_log(spark, data_dir))


def buffer_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly buffer occupancy per relay."""
    return buffers.compute_occupancy(_load_relay_log(spark, data_dir))


def buffer_memory_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each relay's peak buffer size in bytes."""
    return buffers.compute_memory_peaks(_load_relay_log(spark, data_dir))


def restart_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the losses from restarting each relay at the end of each hour, and flag each day's safest hour."""
    return buffers.compute_restart_exposure(_load_relay_log(spark, data_dir))


def buffer_capacity_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each relay's deliveries and losses at buffer capacities of 10, 100 and 1000."""
    return buffers.sweep_capacities(_load_relay_log(spark, data_dir))


def lossless_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum buffer capacity per relay that avoids evicting any deliverable parcel."""
    return buffers.compute_lossless_capacity(_load_relay_log(spark, data_dir))


def eviction_blame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute buffer evictions to the senders whose parcels triggered them."""
    return buffers.attribute_evictions(_load_relay_log(spark, data_dir))


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parcels that are undeliverable at any buffer capacity, with the reason."""
    return delivery.find_dead_letters(_load_relay_log(spark, data_dir))


def misaddressed_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the likely intended user for each unknown recipient name."""
    return quality.find_misaddressed_recipients(FRAMES.load(spark, data_dir))


def replica_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message ids with conflicting replicas."""
    return delivery.find_replica_conflicts(FRAMES.load(spark, data_dir))


def relay_loss_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that would have gone undelivered without each relay."""
    return delivery.compute_relay_loss_impact(_load_relay_log(spark, data_dir))


def out_of_order_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages delivered after a later message with the same sender and recipient."""
    return delivery.find_out_of_order_messages(message_fates(spark, data_dir))


def connection_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each connection."""
    return connections.summarize_connections(FRAMES.load(spark, data_dir))


def user_online_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each user was online on at least one relay."""
    return connections.compute_online_time(_load_relay_log(spark, data_dir))


def peak_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily peak concurrent connections and users per relay."""
    return connections.compute_daily_peaks(_load_relay_log(spark, data_dir))


def keep_alive_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long keep-alive gaps from which the connection recovered."""
    return connections.find_keep_alive_stalls(_load_relay_log(spark, data_dir))


def name_takeovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connections that switched to another user's name and count the parcels they received."""
    return connections.find_name_takeovers(_load_relay_log(spark, data_dir))


def stale_connection_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parcels delivered only to connections whose keep-alives had stopped."""
    return delivery.find_stale_deliveries(_load_relay_log(spark, data_dir))


def write_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the write failure rate per relay."""
    return delivery.compute_failure_rates(
        _load_relay_log(spark, data_dir), FAILURES.load(spark, data_dir)
    )


def relay_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods during which each relay refused connections."""
    return clients.find_outages(RECEIPTS.load(spark, data_dir))


def reconnect_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time to reconnect after each listener disconnect."""
    return clients.compute_reconnect_gaps(
        RECEIPTS.load(spark, data_dir), CLIENT_RUNS.load(spark, data_dir)
    )


def poll_unread_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parcels that polling clients miss because they stop at the first sentinel."""
    return clients.find_unread_parcels(
        RECEIPTS.load(spark, data_dir), CLIENT_RUNS.load(spark, data_dir)
    )


def repeat_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages delivered to the same user through multiple clients."""
    return clients.find_duplicate_deliveries(
        RECEIPTS.load(spark, data_dir), CLIENT_RUNS.load(spark, data_dir)
    )


def relay_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each relay's copy of a message arrives first."""
    return clients.compare_relay_arrivals(
        RECEIPTS.load(spark, data_dir), CLIENT_RUNS.load(spark, data_dir)
    )


def sender_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders whose parcel count on a relay exceeds its buffer capacity within five minutes."""
    return buffers.detect_sender_floods(FRAMES.load(spark, data_dir))


def conversation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the messages exchanged between each pair of users."""
    return network.summarize_conversations(FRAMES.load(spark, data_dir))


def correspondent_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of users who message each other and therefore need to share relays."""
    return network.groups(FRAMES.load(spark, data_dir))


def user_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank in the message graph."""
    return network.compute_user_pagerank(FRAMES.load(spark, data_dir))


def file_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace how each file propagated from its original sender."""
    return network.trace_file_propagation(FRAMES.load(spark, data_dir))


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct conversation threads from message timing."""
    return network.build_reply_threads(FRAMES.load(spark, data_dir))


def approx_parcel_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate parcel size quantiles per relay."""
    return estimates.estimate_parcel_sizes(FRAMES.load(spark, data_dir))


def approx_hot_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which recipients account for a large share of all parcels (heavy hitters)."""
    return estimates.estimate_hot_recipients(FRAMES.load(spark, data_dir))


def approx_relay_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which relay pairs have highly overlapping message sets."""
    return estimates.estimate_relay_overlap(FRAMES.load(spark, data_dir))
