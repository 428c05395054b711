"""Decode the JSON envelopes in relay frames and client receipts."""

from functools import lru_cache, reduce
from operator import and_

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    octet_length,
    substring_index,
    when,
)

from postroom.functions.hints import with_pushdown_barrier
from postroom.functions.json import StrictJson

FRAME_KEY = ["relay_id", "seq"]

# The exact message a relay sends to end a batch of replies.
SENTINEL = "{}"

# Maps each envelope key to its output column.
ENVELOPE_COLUMNS = {
    "sender": "sender",
    "recipient": "recipient",
    "id": "id",
    "string": "text",
    "file": "file",
    "filename": "filename",
}
NON_NULLABLE_KEYS = ("sender", "id")

# Fast path: most messages are keep-alives that match this pattern and can skip JSON parsing.
PLAIN_KEEP_ALIVE = r'\A\{"sender": ?"[^"\\\x00-\x1f]*+"\}\z'


def decode(df: DataFrame) -> DataFrame:
    """Add the envelope columns to a batch or streaming DataFrame with ``kind`` and ``raw``.

    ``error`` is null unless a message is malformed: 'invalid_json', 'not_object', or 'bad_type' if
    an envelope key has a non-string value. Malformed messages and non-message rows get null values
    and false flags, so they have no effect downstream.

    ``is_parcel`` flags messages with a text or a file, ``is_identify`` those with a sender, and
    ``is_sentinel`` those that end a batch of replies. A key with a null value still counts as
    present. ``key_types`` maps every top-level key to the JSON type of its value.

    Already decoded input is returned unchanged, so every report can also run on a persisted
    decoded log and read only a few narrow columns.
    """
    if "key_types" in df.columns:
        return df
    steps, output_columns = _build_decoder_columns(df.sparkSession.sparkContext)
    for name, expr in steps.items():
        df = df.withColumn(name, expr)
    return df.withColumns(output_columns).drop(*steps.keys() - {"error"})


@lru_cache(maxsize=1)
def _build_decoder_columns(
    _: SparkContext,
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Build the parsing steps, which must be applied in order, and the output columns derived from them."""
    raw = col("raw")
    is_plain_keep_alive = col("_plain")
    envelope = StrictJson("_json")
    is_message = col("kind") == "message"
    type_checks = (
        envelope.holds_text(key, or_null=key not in NON_NULLABLE_KEYS, or_absent=True)
        for key in ENVELOPE_COLUMNS
    )
    steps = {
        "_plain": with_pushdown_barrier(
            is_message & raw.isNotNull() & raw.rlike(PLAIN_KEEP_ALIVE)
        ),
        envelope.column: when(is_message & ~is_plain_keep_alive, raw),
        **envelope.steps(),
        "error": with_pushdown_barrier(
            when(~is_message | is_plain_keep_alive, lit(None))
            .when(envelope.is_object(), when(~reduce(and_, type_checks), "bad_type"))
            .when(envelope.is_valid(), "not_object")
            .otherwise("invalid_json")
        ),
    }

    is_valid = envelope.is_object() & col("error").isNull()
    fields = {
        column: when(is_valid, envelope.text(key))
        for key, column in ENVELOPE_COLUMNS.items()
    }
    output_columns = {
        **fields,
        "sender": fields["sender"].when(
            is_plain_keep_alive, substring_index(substring_index(raw, '"', 4), '"', -1)
        ),
        "key_types": when(is_valid, envelope.key_types()).when(
            is_plain_keep_alive, create_map(lit("sender"), lit("string"))
        ),
        "is_parcel": is_valid & (envelope.has("string") | envelope.has("file")),
        "is_identify": is_plain_keep_alive | (is_valid & envelope.has("sender")),
        "is_sentinel": is_sentinel(),
        "malformed_raw": when(col("error").isNotNull(), raw),
    }
    return steps, output_columns


def is_sentinel() -> Column:
    """Return whether a row is the sentinel message that ends a batch of replies."""
    return (col("kind") == "message") & col("raw").eqNullSafe(SENTINEL)


def decode_messages(df: DataFrame) -> DataFrame:
    """Filter to messages before decoding, so the scan can skip other rows."""
    return decode(df.filter(col("kind") == "message"))


def deduplicate_frames(frames: DataFrame, *columns: Column | str) -> DataFrame:
    """Return distinct frames with their key and the given decoded columns. Only these columns are shuffled."""
    return decode(frames).select("relay_id", "seq", *columns).distinct()


def deduplicate_parcels(frames: DataFrame, *columns: Column | str) -> DataFrame:
    """Return distinct parcels with ``relay_id``, ``parcel_seq`` and the given decoded columns."""
    parcels = decode_messages(frames).filter("is_parcel")
    return parcels.select(
        "relay_id", col("seq").alias("parcel_seq"), *columns
    ).distinct()


def identifies(frames: DataFrame) -> DataFrame:
    """Return the decoded messages that identify their sender, without deduplicating them."""
    return decode_messages(frames).filter("is_identify")


def get_candidate_parcels(frames: DataFrame) -> DataFrame:
    """Return ``relay_id``, ``parcel_seq`` and ``raw`` for all frames that may be parcels, without parsing JSON."""
    candidates = frames.filter(
        (col("kind") == "message") & ~col("raw").rlike(PLAIN_KEEP_ALIVE)
    )
    return candidates.select("relay_id", col("seq").alias("parcel_seq"), "raw")


def get_malformed_frames(decoded: DataFrame) -> DataFrame:
    """Return the malformed messages in decoded frames, with their error reason."""
    return decoded.filter(col("error").isNotNull()).select(
        "relay_id", "seq", "conn_id", "ts", "error", "raw"
    )


def message_bytes() -> Column:
    """Return the message size in UTF-8 bytes, or 0 for non-message rows and null ``raw`` values."""
    return coalesce(when(col("kind") == "message", octet_length("raw")), lit(0)).cast(
        "bigint"
    )
