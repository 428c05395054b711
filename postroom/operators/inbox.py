"""Decode and deduplicate the messages that clients receive.

Senders replicate each parcel to several relays, so a client keeps only the first copy of each id.
It marks the id as seen before reading the payload, so a corrupt first copy suppresses a valid later one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct

from postroom.operators.attachments import has_file
from postroom.operators.buffer import PARCEL_KEY
from postroom.operators.client_output import opened
from postroom.operators.envelopes import decode, is_sentinel
from postroom.operators.relay import RelayLog
from postroom.operators.skew import broadcast_or_salted_join
from postroom.scratch import materialize

LISTEN, POLL = "listen", "poll"
CLIENT_MESSAGE_KEY = ["client_id", "id"]
CLIENT_CONNECTION_KEY = ["client_id", "conn_no"]
ARRIVAL_KEY = ["client_id", "event_no", "relay_id"]
WRITE_ORDER = ["relay_id", "seq", "ord", "conn_id"]


def filter_by_run_mode(receipts: DataFrame, runs: DataFrame, *modes: str) -> DataFrame:
    """Filter receipts to clients that ran in one of the given modes, and add ``run_mode``."""
    matching_runs = runs.filter(col("run_mode").isin(*modes)).select(
        "client_id", "run_mode"
    )
    return broadcast_or_salted_join(receipts, matching_runs, ["client_id"])


def decode_listener_messages(receipts: DataFrame, runs: DataFrame) -> DataFrame:
    """Decode the messages received by listeners, excluding sentinels."""
    return decode(
        filter_by_run_mode(
            receipts.filter((col("kind") == "message") & ~is_sentinel()), runs, LISTEN
        )
    )


def decode_client_messages(
    receipts: DataFrame,
    runs: DataFrame,
    modes: Sequence[str] = (LISTEN, POLL),
    payloads: bool = True,
) -> DataFrame:
    """Decode and materialize client messages, excluding sentinels. Only malformed ones keep their ``raw`` text.

    ``is_read`` flags the messages the client reads: a polling client stops reading a connection at its
    first sentinel, whose event number is ``stop_event_no``.
    """
    decoded = decode(
        filter_by_run_mode(receipts.filter(col("kind") == "message"), runs, *modes)
    )
    is_poll_sentinel = col("is_sentinel") & (col("run_mode") == POLL)
    filtered = decoded.filter(is_poll_sentinel | ~col("is_sentinel")).withColumn(
        "raw", col("malformed_raw")
    )
    materialized = materialize(
        filtered.drop(
            "malformed_raw", "key_types", *([] if payloads else ["raw", "text", "file"])
        )
    )
    if POLL not in modes:
        return materialized.withColumn("is_read", lit(True))
    first_sentinels = (
        materialized.filter(is_poll_sentinel)
        .groupBy(*CLIENT_CONNECTION_KEY)
        .agg(F.min("event_no").alias("stop_event_no"))
    )
    messages = broadcast_or_salted_join(
        materialized.filter(~is_poll_sentinel),
        materialize(first_sentinels),
        CLIENT_CONNECTION_KEY,
        "left",
    )
    return messages.withColumn(
        "is_read", coalesce(col("event_no") < col("stop_event_no"), lit(True))
    )


def get_first_copies(
    messages: DataFrame, order_by: Sequence[str], *columns: str
) -> DataFrame:
    """Deduplicate by client and id, keeping the first row by ``order_by`` and the row count as ``copies``."""
    first_copy = min_by(struct(*order_by, *columns), struct(*order_by))
    keyed_messages = messages.filter(
        col("client_id").isNotNull() & col("id").isNotNull()
    )
    grouped = keyed_messages.groupBy(*CLIENT_MESSAGE_KEY).agg(
        first_copy.alias("first"), count("*").alias("copies")
    )
    return grouped.select(*CLIENT_MESSAGE_KEY, "first.*", "copies")


def get_accepted_messages(messages: DataFrame, count_copies: bool = False) -> DataFrame:
    """Return the rows of ``decode_client_messages`` that clients accept, with payloads processed by ``opened``.

    Duplicate rows cannot change which copy is first, so they are only removed when ``count_copies`` is set.
    """
    columns = ("relay_id", "ts", "text", "file", "filename")
    read_messages = messages.filter("is_read").select(
        *CLIENT_MESSAGE_KEY, "event_no", *columns
    )
    if count_copies:
        return opened(
            get_first_copies(read_messages.distinct(), ["event_no"], *columns)
        )
    return opened(
        get_first_copies(read_messages, ["event_no"], *columns).drop("copies")
    )


def get_first_deliveries(
    log: RelayLog, deliveries: DataFrame, time_col: str = "ts"
) -> DataFrame:
    """Return the first delivery per client and id, joined with the parcel's sender, text and file.

    Each parcel is parsed once, regardless of how many clients accept it.
    """
    first_deliveries = materialize(
        get_first_copies(deliveries, [time_col, *WRITE_ORDER], "parcel_seq", "via")
    )
    parcels = decode(
        log.with_payload(first_deliveries.select(*PARCEL_KEY).distinct()).withColumn(
            "kind", lit("message")
        )
    )
    contents = parcels.select(
        *PARCEL_KEY, "sender", "text", "file", "filename", has_file().alias("has_file")
    )
    return log.with_facts(first_deliveries, contents)


def get_malformed_receipts(decoded: DataFrame) -> DataFrame:
    """Return the distinct malformed messages in decoded receipts, with their error reason."""
    malformed = decoded.filter(col("error").isNotNull())
    return malformed.select(
        "client_id", "event_no", "relay_id", "ts", "error", "raw"
    ).distinct()
