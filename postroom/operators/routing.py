"""Match parcels to their recipients' connections.

A receiver interval (span) is the range of frames during which a connection holds a user name. A relay
routes a parcel before the frame's own sender takes effect, so an interval receives the parcels in
``(from_seq, to_seq]``, and an identify frame can drain its own parcel.

Joining parcels to intervals on user name would produce a Cartesian product for each high-volume user.
Instead, both are merged into one timeline per relay and user name.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
)

from postroom.operators.ordered import (
    following,
    greatest_before,
    least_after,
    add_running_aggregates,
    total,
)
from postroom.operators.skew import get_task_count

MAX_SEQ = 2**63 - 1
MAILBOX_KEY = ["relay_id", "recipient"]
PARCELS_PER_RUN = 2**16

# Optional pass-through columns from a parcel and from the frame that identifies its receiver.
PARCEL_DETAIL_COLUMNS = ("ts", "conn_id", "sender", "id")
RECEIVER_DETAIL_COLUMNS = ("ts", "conn_id", "client_id")


def select_existing_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns, skipping any that are missing from ``df``."""
    return df.select(*(column for column in columns if column in df.columns))


def build_mailbox_timelines(
    frames: DataFrame,
    skewed: bool = True,
    parcel_columns: Sequence[str] = PARCEL_DETAIL_COLUMNS,
    receiver_columns: Sequence[str] = RECEIVER_DETAIL_COLUMNS,
) -> DataFrame:
    """Build timelines of all parcels and the intervals that receive one live, from ``track_connection_state`` output.

    Split the result with ``get_routed_parcels`` and ``get_receiver_intervals``, which return only the detail
    columns selected here. Materialize ``frames`` first if it is skewed.
    """
    is_span = col("is_span")
    seq = col("seq")
    name = col("name")
    span_flags = array(
        when(col("is_parcel"), False), when(col("user_name").isNotNull(), True)
    )
    receiver = struct("seq", *receiver_columns)
    events = (
        frames.withColumn("is_span", explode(span_flags))
        .dropna(subset="is_span")
        .select(
            "relay_id",
            when(is_span, col("user_name")).otherwise(col("recipient")).alias("name"),
            *("seq", "is_span"),
            *(when(~is_span, col(column)).alias(column) for column in parcel_columns),
            when(is_span & col("is_identify"), receiver).alias("identify"),
            when(is_span & ~col("is_identify"), receiver).alias("opening"),
            when(is_span, coalesce("to_seq", lit(MAX_SEQ))).alias("to_seq"),
        )
    )
    timelines = add_running_aggregates(
        # Give each parcel with a null recipient its own partition key to avoid null-key skew.
        events.withColumn("_alone", when(name.isNull(), seq).otherwise(0)),
        ["relay_id", "_alone", "name"],
        ["seq", "is_span"],
        {
            "_online_until": greatest_before("to_seq"),
            "_next_parcel": least_after(when(~is_span, seq)),
            "drain": following("identify"),
        },
        skewed=skewed,
        stored=True,
    )
    is_live = coalesce(col("_online_until") >= seq, lit(False)).alias("is_live")
    receives_parcel = col("_next_parcel") <= col("to_seq")
    receiver_and_drain = coalesce("identify", "opening").alias("receiver"), when(
        ~is_span, col("drain")
    ).alias("drain")
    return timelines.filter(~is_span | receives_parcel).select(
        *events.drop("identify", "opening").columns, is_live, *receiver_and_drain
    )


def get_routed_parcels(timelines: DataFrame) -> DataFrame:
    """Return each parcel with ``is_live`` and its recipient's first identify frame at or after it.

    ``is_live`` is true if any connection was identified as the recipient. The identify frame is described by
    ``drain_seq``, ``drain_ts``, ``drain_conn_id`` and ``drain_client_id``, all null if there is none.
    """
    drain_columns = {
        f"drain_{field}": col(f"drain.{field}")
        for field in timelines.schema["drain"].dataType.names
    }
    parcels = timelines.filter(~col("is_span")).withColumnsRenamed(
        {"seq": "parcel_seq", "name": "recipient"}
    )
    parcel_columns = (
        "relay_id",
        "parcel_seq",
        "ts",
        "conn_id",
        "sender",
        "recipient",
        "id",
        "is_live",
    )
    return select_existing_columns(
        parcels.withColumns(drain_columns), *parcel_columns, *drain_columns
    )


def get_receiver_intervals(timelines: DataFrame) -> DataFrame:
    """Return the intervals that receive a live parcel, with the receiver in ``to_conn_id`` and ``to_client_id``."""
    intervals = timelines.filter("is_span").select(
        "relay_id", col("name").alias("user_name"), "to_seq", "receiver.*"
    )
    column_mapping = {
        "seq": "from_seq",
        "ts": "from_ts",
        "conn_id": "to_conn_id",
        "client_id": "to_client_id",
    }
    return intervals.withColumnsRenamed(column_mapping)


def join_live_deliveries(
    parcels: DataFrame, intervals: DataFrame, skewed: bool = True
) -> DataFrame:
    """Join each parcel to every interval that receives it, keeping the columns of both.

    Parcels are numbered within each mailbox so that an interval covers a range of numbers. The cost of the
    equi-join on those numbers is then proportional to its output. Both inputs are scanned more than once.
    """
    intervals = intervals.withColumnRenamed("user_name", "recipient")
    boundaries = intervals.withColumn(
        "_at", explode(array("from_seq", coalesce("to_seq", lit(MAX_SEQ))))
    )
    events = parcels.withColumn("_at", col("parcel_seq")).unionByName(
        boundaries, allowMissingColumns=True
    )
    is_boundary = col("parcel_seq").isNull()
    timelines = add_running_aggregates(
        events,
        MAILBOX_KEY,
        # A parcel has a null from_seq, so it sorts before interval boundaries at the same frame.
        ["_at", "from_seq"],
        {"_number": total((~is_boundary).cast("int"))},
        skewed=skewed,
        stored=True,
    )

    first, last = col("_first"), col("_last")
    ranges = timelines.filter(is_boundary).groupBy(*intervals.columns)
    ranges = ranges.agg(
        (F.min("_number") + 1).alias("_first"), F.max("_number").alias("_last")
    ).filter(first <= last)
    # One connection may receive most parcels, and one user may have most connections, so chunk the ranges across tasks.
    chunks = ranges.withColumn(
        "_first", explode(sequence(first, last, lit(PARCELS_PER_RUN)))
    )
    chunks = chunks.repartition(
        get_task_count(intervals.sparkSession), "from_seq", "_first"
    )
    parcel_numbers = sequence(first, least(first + (PARCELS_PER_RUN - 1), last))
    exploded_intervals = chunks.select(
        *intervals.columns, explode(parcel_numbers).alias("_number")
    )
    numbered_parcels = timelines.filter(~is_boundary).select(
        *parcels.columns, "_number"
    )
    # Force a sort-merge join: Spark cannot estimate the size of the exploded ranges and might broadcast them.
    return numbered_parcels.join(
        exploded_intervals.hint("merge"), [*MAILBOX_KEY, "_number"]
    ).drop("_number")
