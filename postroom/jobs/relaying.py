"""Jobs that replay complete relay logs to compute deliveries."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, isnull, lit, struct, when

from postroom.operators.attachments import FILE_METADATA_COLUMNS
from postroom.operators.buffer import CAPACITY, PARCEL_KEY
from postroom.operators.client_output import opened, texts_and_files
from postroom.operators.envelopes import get_malformed_frames
from postroom.operators.inbox import WRITE_ORDER, get_first_deliveries
from postroom.operators.relay import RelayLog
from postroom.operators.skew import broadcast_or_salted_join
from postroom.scratch import materialize
from postroom.session import run_concurrently
from postroom.sources.inputs import FAILURES, FRAMES, RELAYS
from postroom.sources.tables import TableStore


def _open_log(
    spark: SparkSession, frames: str, failures: str | None, output: str, capacity: int
) -> RelayLog:
    log = RelayLog.of(FRAMES.read(spark, frames, output), capacity).for_deliveries()
    return (
        log.despite(FAILURES.read(spark, failures, output))
        if failures
        else log.stored()
    )


def _write_sent(log: RelayLog, deliveries: DataFrame, tables: TableStore) -> DataFrame:
    sent_table, (sent, buffered) = tables.by_relay(
        "sent", codec="gzip", gathered=True
    ), log.sent_and_buffered(deliveries)
    run_concurrently(
        tables.spark,
        lambda: sent_table.replace(sent),
        lambda: tables.replace(still_buffered=buffered),
    )
    return sent_table.read()


def _write_inboxes(
    log: RelayLog, deliveries: DataFrame, tables: TableStore
) -> DataFrame:
    inbox = tables["inbox"].replace(get_first_deliveries(log, deliveries)).read()
    tables.replace(**texts_and_files(opened(inbox), ["client_id", "ts", *WRITE_ORDER]))
    return inbox


def _write(
    log: RelayLog, deliveries: DataFrame, output: str, *writers: Callable
) -> list[DataFrame]:
    """Run the writers concurrently with the write of the ``malformed`` table, and return their results."""
    tables = TableStore(log.frames.sparkSession, output)
    actions = (partial(writer, log, deliveries, tables) for writer in writers)
    return run_concurrently(
        tables.spark,
        *actions,
        lambda: tables.replace(malformed=get_malformed_frames(log.frames))
    )[:-1]


def replay(
    spark: SparkSession,
    frames: str,
    output: str,
    capacity: int = CAPACITY,
    failures: str | None = None,
) -> DataFrame:
    """Replay the relay logs to compute every outgoing message, accounting for any recorded ``failures``.

    Writes ``sent`` (as gzipped JSON lines), ``still_buffered`` and ``malformed``. Returns ``sent``.
    """
    log = _open_log(spark, frames, failures, output, capacity)
    return _write(log, log.deliveries, output, _write_sent)[0]


def deliver_to_inboxes(
    spark: SparkSession,
    frames: str,
    output: str,
    capacity: int = CAPACITY,
    failures: str | None = None,
) -> DataFrame:
    """Build each client's inbox from the relay logs and any ``failures``, treating all clients as listeners.

    Writes ``inbox``, ``texts``, ``files``, ``bad_files`` and ``malformed``. Returns ``inbox``.
    """
    log = _open_log(spark, frames, failures, output, capacity)
    return _write(log, log.deliveries, output, _write_inboxes)[0]


def trace_deliveries(
    spark: SparkSession,
    frames: str,
    failures: str,
    output: str,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Replay the relay logs with their write failures, and trace the messages actually sent to client inboxes.

    Writes the tables of both ``replay`` and ``deliver_to_inboxes``. Returns each sent message with its
    ``client_id``, whether that client ``accepted`` it, and if so the client's output.
    """
    log = _open_log(spark, frames, failures, output, capacity)
    join_keys = WRITE_ORDER
    deliveries = materialize(log.deliveries)
    sent, inbox = _write(log, deliveries, output, _write_sent, _write_inboxes)
    client_output = opened(inbox).select(
        *join_keys, lit(True).alias("accepted"), "line", *FILE_METADATA_COLUMNS
    )
    is_sentinel = col("via") == "sentinel"
    sent_with_client = sent.filter(~is_sentinel).join(
        deliveries.select(*join_keys, "client_id"), join_keys, "left"
    )
    traced = sent_with_client.join(client_output, join_keys, "left").unionByName(
        sent.filter(is_sentinel), allowMissingColumns=True
    )
    return traced.fillna({"accepted": False})


def resend_lost(
    spark: SparkSession, frames: str, relays: str, output: str, capacity: int = CAPACITY
) -> DataFrame:
    """Route each message whose copies were all evicted to the reachable relay that last saw its recipient.

    Reuses the first copy's payload to preserve the message id. Unroutable messages are also included,
    with ``reason`` set to 'no_recipient' or 'recipient_not_seen'. Writes and returns ``resent``.
    """
    log = RelayLog.of(FRAMES.read(spark, frames, output), capacity).stored()
    messages = (
        log.fates.dropna(subset="id")
        .groupBy("id")
        .agg(
            F.min(struct("ts", *PARCEL_KEY, "recipient")).alias("first"),
            bool_and(col("status") == "evicted").alias("is_lost"),
        )
    )
    lost_messages = messages.filter("is_lost").select("id", "first.*")

    reachable_relays = (
        RELAYS.read(spark, relays, output).filter("reachable").select("relay_id")
    )
    identify_frames = broadcast_or_salted_join(
        log.frames.filter("is_identify"), reachable_relays, ["relay_id"]
    )
    last_seen = (
        identify_frames.groupBy("sender")
        .agg(F.max(struct("ts", "relay_id")))
        .toDF("recipient", "seen")
    )
    reason = when(isnull("recipient"), "no_recipient").when(
        isnull("seen"), "recipient_not_seen"
    )
    routing_columns = (
        "seen.relay_id",
        col("seen.ts").alias("last_seen"),
        reason.alias("reason"),
    )
    routed = log.with_payload(
        broadcast_or_salted_join(
            lost_messages, materialize(last_seen), ["recipient"], "left"
        )
    )
    resent = routed.select(
        "id", "recipient", col("ts").alias("sent_at"), *routing_columns, "raw"
    )
    return TableStore(spark, output)["resent"].replace(resent).read()
