"""Streaming job that sends queued requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, unbase64

from postroom.functions.files import byte_count
from postroom.operators.compose import (
    build_outgoing_copies,
    rejected_requests,
    unpack_envelope,
)
from postroom.session import run_concurrently
from postroom.sources.inputs import RELAYS, REQUESTS
from postroom.sources.tables import TableStore
from postroom.streaming.runner import CATCH_UP, Feed, Pace


def run_sender(
    spark: SparkSession,
    source: str,
    relays: str,
    output: str,
    state: str,
    pace: Pace = CATCH_UP,
) -> None:
    """Send each request to every reachable relay it lists, dropping duplicates however late they arrive.

    Requests may arrive in any order. Output tables: ``envelopes``, ``rejected_requests`` and ``volumes``
    (sent volume per batch and relay).
    """
    tables = TableStore(spark, output)
    envelopes_table = tables.by_relay("envelopes")

    def process_batch(requests_df: DataFrame, batch_label: str) -> None:
        envelopes_df = build_outgoing_copies(requests_df, RELAYS.read(spark, relays))
        run_concurrently(
            spark,
            lambda: envelopes_table.append(envelopes_df, batch_label),
            lambda: tables.append(
                batch_label,
                rejected_requests=rejected_requests(requests_df),
                volumes=compute_sent_volume(envelopes_df),
            ),
        )

    Feed(spark, REQUESTS, source, output, state, pace).follow(
        process_batch, lambda df: df.dropDuplicates(["request_id"])
    )


def compute_sent_volume(envelopes_df: DataFrame) -> DataFrame:
    """Aggregate envelope counts and payload sizes per relay. Assumes all copies of an id are in the same batch."""
    return (
        unpack_envelope(envelopes_df)
        .groupBy("relay_id")
        .agg(
            count("*").alias("envelopes"),
            count("id").alias("parcels"),
            count_distinct("id").alias("distinct_ids"),
            F.sum(byte_count("text")).alias("text_bytes"),
            F.sum(byte_count(unbase64("file"))).alias("file_bytes"),
        )
        .fillna(0)
    )
