"""Reports on the graph of messages between users."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from postroom.functions.times import to_micros, micros_between
from postroom.operators.attachments import decode_files, has_file
from postroom.operators.envelopes import decode_messages, identifies
from postroom.operators.graphs import (
    connected_components,
    compute_temporal_reachability,
    page_rank,
    find_roots,
)
from postroom.operators.ordered import previous, add_running_aggregates
from postroom.operators.skew import broadcast_or_salted_join
from postroom.scratch import materialize

USER_PAIR_KEY = ["user_a", "user_b"]
REPLY_WITHIN = timedelta(minutes=10)


def _is_between_distinct_users() -> Column:
    return (
        (col("sender") != "")
        & (col("recipient") != "")
        & (col("sender") != col("recipient"))
    )


def _get_parcel_copies(frames: DataFrame) -> DataFrame:
    return decode_messages(frames).filter("is_parcel").dropna(subset="id")


def get_unique_messages(frames: DataFrame) -> DataFrame:
    """Return messages between distinct users, deduplicated to the earliest copy per id, with the sorted user pair."""
    first_copy = F.min(
        struct(
            "ts",
            "relay_id",
            "seq",
            "sender",
            "recipient",
            isnotnull("file").alias("with_file"),
        )
    )
    messages = (
        _get_parcel_copies(frames)
        .groupBy("id")
        .agg(first_copy.alias("first"))
        .select("id", "first.*")
        .filter(_is_between_distinct_users())
    )
    pair_columns = {
        "user_a": least("sender", "recipient"),
        "user_b": greatest("sender", "recipient"),
    }
    return messages.drop("relay_id", "seq").withColumns(pair_columns)


def build_message_edges(frames: DataFrame) -> DataFrame:
    """Build ``source`` to ``target`` edges, excluding self-loops, with the distinct id count as ``weight``."""
    parcels = _get_parcel_copies(frames).filter(_is_between_distinct_users())
    return (
        parcels.groupBy("sender", "recipient")
        .agg(count_distinct("id"))
        .toDF("source", "target", "weight")
    )


def summarize_conversations(frames: DataFrame) -> DataFrame:
    """Summarize the messages between each pair of users. A turn is a change of sender."""
    messages = add_running_aggregates(
        get_unique_messages(frames),
        USER_PAIR_KEY,
        ["ts", "id"],
        {"sender_before": previous("sender")},
    )
    return messages.groupBy(*USER_PAIR_KEY).agg(
        count_if(col("sender") == col("user_a")).alias("a_to_b"),
        count_if(col("sender") == col("user_b")).alias("b_to_a"),
        count_if("with_file").alias("with_file"),
        count_if(col("sender") != col("sender_before")).alias("turns"),
        F.min("ts").alias("first_at"),
        F.max("ts").alias("last_at"),
    )


def groups(frames: DataFrame) -> DataFrame:
    """Group users into connected components, linking two users if each has messaged the other."""
    recipient = when(col("is_parcel"), col("recipient")).alias("recipient")
    directed_edges = materialize(
        identifies(frames)
        .filter(col("sender") != "")
        .select("sender", recipient)
        .distinct()
    )
    edges_by_pair = directed_edges.filter(_is_between_distinct_users()).groupBy(
        least("sender", "recipient").alias("a"),
        greatest("sender", "recipient").alias("b"),
    )
    mutual_edges = edges_by_pair.count().filter(col("count") == 2).select("a", "b")
    degrees = (
        mutual_edges.select(explode(array("a", "b")).alias("node"))
        .groupBy("node")
        .agg(count("*").alias("links"))
    )
    users = (
        directed_edges.select(col("sender").alias("node"))
        .distinct()
        .join(connected_components(mutual_edges).join(degrees, "node"), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    users = materialize(users.fillna(0))
    components = users.groupBy("component").agg(
        F.min("node").alias("group_name"), count("*").alias("group_size")
    )
    members = broadcast_or_salted_join(users, components, ["component"])
    return members.select(
        col("node").alias("user_name"), "group_name", "group_size", "links"
    )


def compute_user_pagerank(
    frames: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each user's PageRank in the message graph."""
    ranks = page_rank(build_message_edges(frames), iterations, damping)
    return ranks.select(col("node").alias("user_name"), "score", "sent", "received")


def trace_file_propagation(frames: DataFrame) -> DataFrame:
    """Find the users each file's content reached from its first sender, with minimum hops and earliest arrival."""
    file_messages = decode_messages(frames).filter(
        has_file() & (col("sender") != "") & (col("recipient") != "")
    )
    files = decode_files(file_messages).filter(col("byte_count") > 0)
    first_frame = F.min(struct("relay_id", "seq"))
    transfers = files.groupBy(
        "content_md5", unix_micros("ts"), "sender", "recipient"
    ).agg(first_frame)
    transfers = materialize(transfers.toDF("item", "at", "source", "target", "frame"))
    origins = transfers.groupBy("item").agg(
        min_by("source", struct("at", "frame")).alias("origin")
    )
    return compute_temporal_reachability(
        broadcast_or_salted_join(transfers, origins, ["item"])
    ).select(
        col("item").alias("content_md5"),
        col("node").alias("user_name"),
        "origin",
        col("hops").cast("int"),
        timestamp_micros("at").alias("reached_at"),
    )


def build_reply_threads(
    frames: DataFrame, max_gap: timedelta = REPLY_WITHIN
) -> DataFrame:
    """Build reply threads. A message's parent is the latest earlier one in the opposite direction within ``max_gap``.

    Each message is exploded into two rows: a candidate parent in its own direction and a lookup row in
    the opposite direction. Lookup rows sort before candidates with the same ``ts``, so ties never match.
    """
    is_parent = col("is_parent")
    exploded = get_unique_messages(frames).withColumn(
        "is_parent", explode(lit([False, True]))
    )
    from_a = ((col("sender") == col("user_a")) == is_parent).alias("from_a")
    with_previous = add_running_aggregates(
        exploded.select(*USER_PAIR_KEY, from_a, "ts", "is_parent", "id"),
        [*USER_PAIR_KEY, "from_a"],
        ["ts", "is_parent", "id"],
        {"before": previous(when(is_parent, struct("id", "ts")))},
    )
    gap_us = micros_between("before.ts", "ts")
    reply = when(
        gap_us <= to_micros(max_gap),
        struct(col("before.id").alias("parent_id"), gap_us.alias("reply_us")),
    )
    messages = materialize(
        with_previous.filter(~is_parent)
        .select("id", reply.alias("reply"))
        .select("id", "reply.*")
    )
    roots = find_roots(
        messages.select("id", "parent_id").dropna().toDF("node", "parent")
    ).toDF("id", "root_id", "depth")
    return (
        messages.join(roots, "id", "left")
        .withColumn("root_id", coalesce("root_id", "id"))
        .fillna({"depth": 0})
    )
