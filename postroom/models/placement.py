"""Assign each user to a few relays instead of replicating every message to all of them.

In each pair of communicating users, the one with the higher degree is the host, and their messages are
routed through the host's home relay. Users are clustered into communities (the ``circle`` column), sorted
by community and range-partitioned across relays by load, so most guests share their host's home relay.
The others fill their remaining slots with the home relays that carry most of their traffic.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_min,
    asc,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    desc_nulls_last,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from postroom.operators.envelopes import identifies
from postroom.operators.ordered import add_running_aggregates, total
from postroom.operators.skew import (
    Salter,
    broadcast_or_salted_join,
    salted_shuffle_join,
)
from postroom.scratch import materialize
from postroom.session import run_concurrently

# Approximate cost of an idle connection, in messages, so that users without traffic are balanced too.
IDLE_LOAD = 0.25


def plan_placement(
    frames: DataFrame,
    relays: DataFrame,
    relays_per_user: int = 3,
    relay_count: int | None = None,
) -> DataFrame:
    """Return one row per user and assigned relay, with its ``slot`` and ``role`` ('home' or 'guest').

    ``messages`` counts the user's logged messages that would have gone through that relay. The plan
    uses the ``relay_count`` busiest reachable relays, by default all of them.
    """
    spark = frames.sparkSession
    relay_pool, (users, edges) = run_concurrently(
        spark,
        lambda: _select_relay_pool(frames, relays, relay_count),
        lambda: _build_user_graph(frames),
    )
    home_relays = materialize(
        _assign_home_relays(
            _with_community(users, edges),
            edges,
            max(relay_pool.count(), 1),
            relays_per_user,
        )
    )

    host_relays = home_relays.select(
        col("user_name").alias("host"), "home_count", "slot", "relay_no"
    )
    routes = materialize(_with_slot(edges, home_relays.filter(col("slot") == 1)))
    routes = materialize(
        salted_shuffle_join(routes, host_relays, ["host", "slot"]).select(
            "guest", "host", "weight", "relay_no"
        )
    )
    assignments = materialize(_assign_user_relays(home_relays, routes, relays_per_user))

    placement = assignments.join(
        _estimate_traffic(routes, assignments).hint("merge"),
        ["user_name", "relay_no"],
        "left",
    ).fillna(0)
    return broadcast_or_salted_join(placement, relay_pool, ["relay_no"]).select(
        "user_name", "slot", "relay_id", "role", "messages"
    )


def _select_relay_pool(
    frames: DataFrame, relays: DataFrame, relay_count: int | None
) -> DataFrame:
    """Select the relays to use, with a zero-based ``relay_no``. They are few enough for an unpartitioned window."""
    traffic = frames.groupBy("relay_id").count()
    busiest_first = [desc_nulls_last("count"), asc("relay_id")]
    candidates = relays.filter("reachable").join(traffic, "relay_id", "left")
    selected_relays = (
        candidates
        if relay_count is None
        else candidates.orderBy(*busiest_first).limit(relay_count)
    )
    return materialize(
        selected_relays.select(
            "relay_id",
            (row_number().over(Window.orderBy(*busiest_first)) - 1).alias("relay_no"),
        )
    )


def _build_user_graph(frames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the vertices (users with their hosted ``load``) and edges (``guest``, ``host``, ``weight``)."""
    parcel_cols = (
        when(col("is_parcel"), col(col_name)).alias(col_name)
        for col_name in ("recipient", "id")
    )
    directed_edges = (
        identifies(frames).filter(col("sender") != "").select("sender", *parcel_cols)
    )
    directed_edges = materialize(
        directed_edges.groupBy("sender", "recipient").agg(
            count_distinct("id").alias("weight")
        )
    )
    users = directed_edges.select(col("sender").alias("user_name")).distinct()

    non_self_edges = directed_edges.filter(
        (col("sender") != col("recipient")) & (col("weight") > 0)
    )
    endpoints = (
        least("sender", "recipient").alias("a"),
        greatest("sender", "recipient").alias("b"),
    )
    pairs = salted_shuffle_join(
        non_self_edges, users.toDF("recipient"), ["recipient"]
    ).groupBy(*endpoints)
    pairs = materialize(pairs.agg(F.sum("weight").alias("weight")))
    degrees = materialize(
        pairs.select(explode(array("a", "b")).alias("name")).groupBy("name").count()
    )
    for endpoint in "ab":
        pairs = salted_shuffle_join(
            pairs, degrees.toDF(endpoint, f"peers_{endpoint}"), [endpoint]
        )
    a_is_host = col("peers_a") > col("peers_b")
    edges = pairs.select(
        when(a_is_host, col("b")).otherwise(col("a")).alias("guest"),
        when(a_is_host, col("a")).otherwise(col("b")).alias("host"),
        greatest("peers_a", "peers_b").alias("host_peers"),
        "weight",
    )
    edges = materialize(edges)
    host_loads = edges.groupBy(col("host").alias("user_name")).agg(
        (F.sum("weight") + IDLE_LOAD).alias("load")
    )
    return (
        users.join(host_loads.hint("merge"), "user_name", "left").fillna(
            {"load": IDLE_LOAD}
        ),
        edges,
    )


def _with_community(users: DataFrame, edges: DataFrame) -> DataFrame:
    """Add communities by label propagation, dividing edge weights by host degree so hubs do not absorb everyone.

    Each user gets a self-loop with their maximum edge weight; otherwise two peers would swap labels
    indefinitely. Weights are symmetric, so every label eventually converges or oscillates between two
    values. Iteration stops at that point, and the lower of the two is used.
    """
    normalized_weight = (
        (col("weight") / col("host_peers")).cast("decimal(24, 9)").alias("pull")
    )
    symmetric_edges = edges.select("guest", "host", normalized_weight).union(
        edges.select("host", "guest", normalized_weight)
    )
    adjacency = symmetric_edges.toDF("user_name", "peer", "pull")
    adjacency = materialize(
        adjacency.union(
            adjacency.groupBy("user_name").agg(
                col("user_name").alias("peer"), F.max("pull")
            )
        )
    )
    labels = materialize(
        adjacency.select(
            "peer", col("peer").alias("circle"), col("peer").alias("before")
        ).distinct()
    )
    # Use a salted shuffle join: a broadcast would collect every user's label on the driver in each iteration.
    peer_salter = Salter(adjacency, ["peer"])
    while True:
        peer_labels = peer_salter.join(
            adjacency, labels.select("peer", "circle"), shuffled=True
        )
        votes = peer_labels.groupBy("user_name", "circle").agg(
            F.sum("pull").alias("pull")
        )
        best_labels = votes.groupBy("user_name").agg(
            F.min(struct(-col("pull"), "circle"))["circle"]
        )
        previous_labels = labels.select("peer", "circle", "before").toDF(
            "peer", "before", "long_before"
        )
        labels = materialize(
            best_labels.toDF("peer", "circle").join(
                previous_labels.hint("merge"), "peer"
            )
        )
        if labels.filter(col("circle") != col("long_before")).isEmpty():
            break
    communities = labels.select("peer", least("circle", "before")).toDF(
        "user_name", "circle"
    )
    labelled_users = users.join(communities.hint("merge"), "user_name", "left")
    return materialize(
        labelled_users.withColumn("circle", coalesce("circle", "user_name"))
    )


def _with_slot(edges: DataFrame, hosts: DataFrame) -> DataFrame:
    """Add ``slot`` by hashing each edge's guest to one of the host's home relays."""
    joined_df = salted_shuffle_join(
        edges, hosts.select(col("user_name").alias("host"), "home_count"), ["host"]
    )
    return joined_df.withColumn(
        "slot", (pmod(xxhash64("guest"), "home_count") + 1).cast("int")
    )


def _assign_home_relays(
    users: DataFrame, edges: DataFrame, relay_count: int, max_home_relays: int
) -> DataFrame:
    """Assign home relays as ``slot`` and ``relay_no``, sharding hosts whose load exceeds the target peak per relay.

    With many relays, the busiest host alone pushes that peak above the mean load. Splitting communities into groups
    smaller than the difference would separate peers without lowering the peak, so groups are sized to that load.
    Each group's range is capped at the mean relay load, so relays go unused only if there are too few groups.
    """
    load = col("load")
    cumulative_load = col("end")
    total_load, max_user_load = users.agg(F.sum(load), F.max(load)).first()
    mean_relay_load = (total_load or 1) / relay_count
    peak_load = max(mean_relay_load, (max_user_load or 0) / max_home_relays)
    users = users.withColumn(
        "home_count", least(ceil(load / peak_load), lit(max_home_relays)).cast("int")
    )
    slot_weights = (
        _with_slot(edges, users)
        .groupBy("host", "slot")
        .agg(F.sum("weight"))
        .toDF("user_name", "slot", "weight")
    )
    shards = users.withColumn("slot", explode(sequence(lit(1), "home_count")))
    shards = shards.join(
        slot_weights.hint("merge"), ["user_name", "slot"], "left"
    ).fillna(0)
    shards = shards.withColumn("load", col("weight") + IDLE_LOAD)
    shards = add_running_aggregates(
        shards, ["circle"], ["user_name", "slot"], {"end": total("load")}
    )
    shards = materialize(
        shards.withColumn(
            "group",
            floor(
                (cumulative_load - load / 2)
                / max(peak_load - mean_relay_load, IDLE_LOAD)
            ),
        )
    )

    groups = shards.groupBy("circle", "group").agg(
        least(F.sum(load), lit(mean_relay_load)).alias("width")
    )
    group_ranges = add_running_aggregates(
        groups.withColumn("line", lit(0)),
        ["line"],
        ["circle", "group"],
        {"end": total("width")},
    )
    relative_midpoint = (cumulative_load - col("width") / 2) / groups.agg(
        F.sum("width")
    ).scalar()
    group_relays = materialize(
        group_ranges.select(
            "circle",
            "group",
            floor(relative_midpoint * relay_count).cast("int").alias("relay_no"),
        )
    )
    return salted_shuffle_join(shards, group_relays, ["circle", "group"]).select(
        "user_name", "home_count", "slot", "relay_no"
    )


def _assign_user_relays(
    home_relays: DataFrame, routes: DataFrame, relays_per_user: int
) -> DataFrame:
    """Assign each user up to ``relays_per_user`` relays: home relays first, then guest relays by message count."""
    guest_demand = routes.select(
        col("guest").alias("user_name"),
        "relay_no",
        "weight",
        lit(False).alias("is_home"),
    )
    candidates = guest_demand.union(
        home_relays.select("user_name", "relay_no", lit(0), lit(True))
    ).groupBy("user_name", "relay_no")
    candidates = candidates.agg(
        bool_or("is_home").alias("is_home"), F.sum("weight").alias("weight")
    )
    slot = row_number().over(
        Window.partitionBy("user_name").orderBy(
            desc("is_home"), desc("weight"), "relay_no"
        )
    )
    role = when(col("is_home"), "home").otherwise("guest")
    ranked_df = candidates.select(
        "user_name", "relay_no", slot.alias("slot"), role.alias("role")
    )
    return ranked_df.filter(col("slot") <= relays_per_user)


def _estimate_traffic(routes: DataFrame, assignments: DataFrame) -> DataFrame:
    """Count ``messages`` per user and relay. A pair uses the host's home relay, falling back to a shared relay."""
    user_relays = materialize(
        assignments.groupBy("user_name")
        .agg(collect_list("relay_no"))
        .toDF("user_name", "relays")
    )
    for endpoint in ("guest", "host"):
        routes = salted_shuffle_join(
            routes, user_relays.toDF(endpoint, f"{endpoint}_relays"), [endpoint]
        )
    planned_relay = when(
        array_contains("guest_relays", col("relay_no")), col("relay_no")
    )
    effective_relay = coalesce(
        planned_relay, array_min(array_intersect("guest_relays", "host_relays"))
    )
    user_traffic = routes.select(
        explode(array("guest", "host")).alias("user_name"),
        effective_relay.alias("relay_no"),
        "weight",
    )
    return user_traffic.groupBy("user_name", "relay_no").agg(
        F.sum("weight").alias("messages")
    )
