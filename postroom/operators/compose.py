"""Build envelopes from send requests and replicate them to the listed relays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, posexplode, split, struct, unix_micros, when

from postroom.functions.files import safe_name, to_base64
from postroom.functions.ids import stable_uuid
from postroom.operators.envelopes import ENVELOPE_COLUMNS
from postroom.operators.skew import broadcast_or_salted_join


def _is_non_empty(col_name: str) -> Column:
    return col(col_name).isNotNull() & (col(col_name) != "")


def is_unreadable() -> Column:
    """Return whether a request references a file that could not be read."""
    return _is_non_empty("path") & col("content").isNull()


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that cannot be sent, with all their columns and a rejection ``reason``."""
    return requests.filter(is_unreadable()).withColumn("reason", lit("unreadable_file"))


def with_envelope(df: DataFrame, *id_cols: Column | str) -> DataFrame:
    """Derive the envelope columns from ``sender``, ``recipient``, ``text``, ``path`` and ``content``.

    Null represents an absent key. Empty text is omitted, but an empty file is sent. The recipient is
    null if the sender is null or empty. Only parcels get an id, derived deterministically from ``id_cols``.
    """
    return df.withColumns(
        {
            "recipient": when(_is_non_empty("sender"), col("recipient")),
            "text": when(_is_non_empty("text"), col("text")),
            "file": when(_is_non_empty("path"), to_base64("content")),
            "filename": when(_is_non_empty("path"), safe_name("path")),
            "id": when(
                _is_non_empty("text") | _is_non_empty("path"), stable_uuid(*id_cols)
            ),
        }
    ).drop("path", "content")


def compose_envelopes(requests: DataFrame) -> DataFrame:
    """Build one envelope per request that can be sent. ``requests`` must already be deduplicated."""
    return with_envelope(
        requests.filter(~is_unreadable()),
        "request_id",
        "sender",
        unix_micros("queued_at"),
    )


def explode_urls(df: DataFrame) -> DataFrame:
    """Explode ``urls`` into ``url_no`` and ``url``. As in the clients, entries are not trimmed or deduplicated."""
    exploded_df = df.select("*", posexplode(split("urls", ",")).alias("url_no", "url"))
    return exploded_df.withColumn("url_no", col("url_no") + 1).drop("urls")


def replicate_to_relays(envelopes: DataFrame, relays: DataFrame) -> DataFrame:
    """Return one copy of each envelope per entry in ``urls`` that matches a reachable relay."""
    return broadcast_or_salted_join(
        explode_urls(envelopes),
        relays.filter("reachable").select("url", "relay_id"),
        ["url"],
    ).drop("url")


def envelope_struct() -> Column:
    """Return the envelope columns as a struct whose field names are the JSON keys."""
    return struct(
        *(col(col_name).alias(key) for key, col_name in ENVELOPE_COLUMNS.items())
    ).alias("envelope")


def build_outgoing_copies(requests: DataFrame, relays: DataFrame) -> DataFrame:
    """Build the outgoing copies of already deduplicated requests, each with its source, target relay and envelope."""
    return replicate_to_relays(compose_envelopes(requests), relays).select(
        "request_id", "url_no", "relay_id", envelope_struct()
    )


def unpack_envelope(df: DataFrame) -> DataFrame:
    """Flatten the struct built by ``envelope_struct`` back into columns."""
    columns = {
        col_name: col("envelope")[key] for key, col_name in ENVELOPE_COLUMNS.items()
    }
    return df.withColumns(columns).drop("envelope")
