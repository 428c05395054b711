"""End-to-end exchange job: one-shot clients send their requests and receive their buffered messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, explode, lit, substring_index, when

from postroom.operators.buffer import CAPACITY
from postroom.operators.client_output import opened, texts_and_files, without_files
from postroom.operators.compose import (
    compose_envelopes,
    envelope_struct,
    rejected_requests,
    replicate_to_relays,
)
from postroom.operators.inbox import get_first_copies
from postroom.operators.ordered import add_running_aggregates, total
from postroom.operators.relay import RelayLog
from postroom.operators.skew import has_hot_key
from postroom.scratch import materialize
from postroom.sources.inputs import RELAYS, REQUESTS
from postroom.sources.tables import TableStore

FRAMES_PER_VISIT = 3


def build_visit_frames(replicas: DataFrame, skewed: bool = True) -> DataFrame:
    """Build the frames for replicated requests. In queue order, each opens a connection, sends and closes.

    Rows match the output of ``track_connection_state``. Each user name binding expires at the next frame.
    A close would only end that binding, so close frames are omitted.
    """
    queue_order = ["queued_at", "request_id", "url_no"]
    visits = add_running_aggregates(
        replicas,
        ["relay_id"],
        queue_order,
        {"visit_no": total(lit(1))},
        skewed=skewed,
        stored=True,
    )
    is_message = col("is_message")
    seq = col("visit_no") * FRAMES_PER_VISIT + is_message.cast("int")
    return visits.withColumn("is_message", explode(lit([False, True]))).select(
        "relay_id",
        seq.alias("seq"),
        col("queued_at").alias("ts"),
        concat_ws("/", "request_id", "url_no").alias("conn_id"),
        col("request_id").cast("string").alias("client_id"),
        *(
            when(is_message, col(name)).alias(name)
            for name in ("sender", "recipient", "id")
        ),
        (is_message & col("id").isNotNull()).alias("is_parcel"),
        is_message.alias("is_identify"),
        when(is_message, col("sender")).otherwise("").alias("user_name"),
        (seq + 1).alias("to_seq"),
    )


def run_exchange(
    spark: SparkSession,
    requests: str,
    relays: str,
    output: str,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Route queued requests through initially empty relays and write the delivered texts and files.

    Each request acts as a separate client, identified by ``reader_id``; ``source_id`` is the request that
    sent the parcel. Writes ``inbox``, ``texts``, ``files``, ``bad_files``, ``still_buffered`` and
    ``rejected_requests``. Returns ``inbox``.
    """
    queued_requests = REQUESTS.read(spark, requests, output).distinct()
    envelopes = materialize(compose_envelopes(queued_requests))
    replicas = replicate_to_relays(
        envelopes.drop("text", "file", "filename"), RELAYS.read(spark, relays, output)
    )
    skewed = has_hot_key(replicas, ["relay_id"])
    log = RelayLog(
        build_visit_frames(replicas, skewed), capacity=capacity, skewed=skewed
    )

    consumed = log.deliveries.filter(~col("after_sentinel"))
    with_url_no = consumed.withColumn(
        "url_no", substring_index("conn_id", "/", -1).cast("int")
    )
    first_copies = get_first_copies(with_url_no, ["url_no", "ord"], "relay_id", "via")
    sources = envelopes.filter(col("id").isNotNull()).withColumnRenamed(
        "request_id", "source_id"
    )
    parcels = first_copies.join(
        sources.select("id", "source_id", "text", "file", "filename"), "id"
    )
    inbox = materialize(
        opened(
            parcels.withColumn("reader_id", col("client_id").cast("bigint")).drop(
                "client_id"
            )
        )
    )

    pending = log.pending.select("relay_id", "parcel_seq", "id")
    tables = TableStore(spark, output)
    tables.replace(
        inbox=without_files(inbox),
        still_buffered=pending.join(
            sources.select("id", "source_id", envelope_struct()), "id"
        ),
        rejected_requests=rejected_requests(queued_requests),
        **texts_and_files(inbox, ["reader_id", "url_no", "ord"]),
    )
    return tables["inbox"].read()
