"""Model listeners without error handling, which stop reading a connection at the first poison message."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, min_by, when

from postroom.operators.attachments import is_valid_file
from postroom.operators.client_output import opened
from postroom.operators.inbox import (
    CLIENT_CONNECTION_KEY,
    CLIENT_MESSAGE_KEY,
    get_first_copies,
)
from postroom.operators.skew import broadcast_or_salted_join
from postroom.scratch import materialize

BAD_MESSAGE = "bad_message"


def with_failure_cause(messages: DataFrame) -> DataFrame:
    """Apply ``opened`` to decoded messages that have an id or are malformed, and add the failure cause as ``hazard``.

    A 'bad_message' stalls the connection when it is read. A 'bad_text' or 'bad_file' does so only if accepted.
    """
    key_types = col("key_types")
    error = col("error")
    is_scalar = (error == "not_object") & ~col("raw").rlike(r'\A\s*["\[]')
    flagged_df = messages.withColumn("chokes", (error == "invalid_json") | is_scalar)
    failure_cause = (
        when(col("chokes"), BAD_MESSAGE)
        .when(key_types["string"] == "null", "bad_text")
        .when(
            key_types["file"].isNotNull()
            & key_types["filename"].isNotNull()
            & ~is_valid_file(),
            "bad_file",
        )
    )
    relevant_df = opened(flagged_df.filter(col("chokes") | col("id").isNotNull()))
    return relevant_df.withColumn("hazard", failure_cause).drop("chokes")


def is_read_before_stall() -> Column:
    """Return whether a message joined to ``find_stalled_connections`` was read at or before any stall."""
    return isnull("deaf_event_no") | (col("event_no") <= col("deaf_event_no"))


def find_stalled_connections(messages: DataFrame) -> DataFrame:
    """Return ``deaf_event_no`` and ``cause`` per stalled connection, from materialized ``with_failure_cause`` output.

    Which copy of an id is accepted depends on which connections have stalled, and vice versa. Both depend
    only on earlier events, so computing them alternately converges to a fixed point.
    """

    def get_first_failures(failures: DataFrame) -> DataFrame:
        agg_exprs = F.min("event_no").alias("deaf_event_no"), min_by(
            "hazard", "event_no"
        ).alias("cause")
        return materialize(failures.groupBy(*CLIENT_CONNECTION_KEY).agg(*agg_exprs))

    events = messages.select(*CLIENT_MESSAGE_KEY, "event_no", "conn_no", "hazard")
    malformed_events = materialize(events.filter(col("hazard") == BAD_MESSAGE))
    poison_ids = materialize(
        events.dropna(subset=["id", "hazard"]).select(*CLIENT_MESSAGE_KEY).distinct()
    )
    copies = materialize(
        broadcast_or_salted_join(events, poison_ids, CLIENT_MESSAGE_KEY)
    )
    stalls = get_first_failures(malformed_events)
    while True:
        read_copies = broadcast_or_salted_join(
            copies, stalls, CLIENT_CONNECTION_KEY, "left"
        ).filter(is_read_before_stall())
        accepted_copies = get_first_copies(
            read_copies, ["event_no"], "conn_no", "hazard"
        ).drop("copies")
        previous_stalls = stalls
        stalls = get_first_failures(
            malformed_events.unionByName(accepted_copies.dropna(subset="hazard"))
        )
        if (
            stalls.union(previous_stalls)
            .groupBy(*stalls.columns)
            .count()
            .filter(col("count") == 1)
            .isEmpty()
        ):
            return stalls
