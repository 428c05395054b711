"""Graph algorithms as iterative joins. Intermediate results are materialized to limit plan size and recomputation."""

import sys
from collections.abc import Iterator
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from postroom.operators.skew import (
    SLICE,
    UNSLICED,
    broadcast_or_salted_join,
    get_rows_per_task,
    slice_hot_keys,
)
from postroom.scratch import materialize

POOL_NODE = ""
CHECKPOINT_INTERVAL = 5
ROWS_PER_BATCH = 10_000

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint of the undirected edges ``a``, ``b``.

    Each iteration contracts every node into the member of its neighbourhood with the lowest hash.
    Rehashing each time shrinks the graph by a constant factor regardless of topology, so the number of
    iterations is logarithmic (Bögeholz, Brand and Todor, "In-database connected component analysis").
    """
    edges = materialize(edges)
    contractions = []
    for iteration in count():
        if edges.isEmpty():
            break
        hashed_endpoints = (
            struct(
                xxhash64(lit(iteration), endpoint).alias("hash"),
                col(endpoint).alias("node"),
            )
            for endpoint in "ab"
        )
        min_endpoint = least(*hashed_endpoints)
        endpoints = edges.select(
            explode(array("a", "b")).alias("node"), min_endpoint.alias("lower")
        )
        contractions.append(
            materialize(
                endpoints.groupBy("node").agg(F.min("lower")["node"].alias("component"))
            )
        )
        for endpoint in "ab":
            edges = broadcast_or_salted_join(
                edges, contractions[-1].toDF(endpoint, f"new_{endpoint}"), [endpoint]
            )
        contracted_edges = edges.select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        edges = materialize(contracted_edges.filter(col("a") != col("b")).distinct())

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for contraction in reversed(contractions):
        joined = broadcast_or_salted_join(
            contraction, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = materialize(
            joined.select("node", coalesce("final", "component").alias("component"))
        )
    return labels


def find_roots(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``depth`` for a forest of ``node``, ``parent`` edges. Roots have no rows.

    Uses pointer jumping, which halves the remaining depth in each iteration.
    """
    unresolved = materialize(
        edges.select("node", col("parent").alias("root"), lit(1).alias("depth"))
    )
    resolved = unresolved.filter(lit(False))
    while not unresolved.isEmpty():
        ancestors = unresolved.withColumn("goes_on", lit(True)).union(
            resolved.withColumn("goes_on", lit(False))
        )
        updated = broadcast_or_salted_join(
            unresolved,
            ancestors.toDF("root", "further", "steps", "goes_on"),
            ["root"],
            "left",
        ).select(
            "node",
            coalesce("further", "root").alias("root"),
            (col("depth") + coalesce("steps", lit(0))).alias("depth"),
            coalesce("goes_on", lit(False)).alias("goes_on"),
        )
        updated = materialize(updated)
        unresolved = updated.filter("goes_on").drop("goes_on")
        resolved = resolved.union(updated.filter(~col("goes_on")).drop("goes_on"))
    return resolved


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank over the weighted edges ``source``, ``target``, ``weight``.

    Returns ``node``, ``score``, ``sent`` and ``received``. Node IDs must be non-empty strings.
    Dangling nodes (those without outgoing edges) distribute their score across all nodes. A virtual
    pool node tracks and redistributes their total, so each iteration is one join and one sum. The
    edges of nodes with a high out-degree, such as the pool, are sharded.
    """
    source = col("source")
    target = col("target")
    share = col("share")
    out_weight = col("sent")
    edges = materialize(edges)
    endpoints = edges.select(
        source.alias("node"), col("weight").alias("sent"), lit(0).alias("received")
    ).union(edges.select("target", lit(0), "weight"))
    nodes = materialize(
        endpoints.groupBy("node").agg(
            F.sum("sent").alias("sent"), F.sum("received").alias("received")
        )
    )
    num_nodes, num_dangling = nodes.agg(F.count("*"), count_if(out_weight == 0)).first()
    if not num_nodes:
        return nodes.withColumn("score", lit(0.0))

    weighted_edges = broadcast_or_salted_join(
        edges, nodes.select(col("node").alias("source"), "sent"), ["source"]
    )
    transitions = weighted_edges.select(
        source,
        target,
        (damping * col("weight") / out_weight).alias("share"),
        lit(0.0).alias("base"),
    )
    transitions = transitions.union(
        nodes.select(
            lit(POOL_NODE),
            "node",
            lit(damping / num_nodes),
            lit((1 - damping) / num_nodes),
        )
    )
    to_dangling = broadcast_or_salted_join(
        transitions,
        nodes.filter(out_weight == 0).select(col("node").alias("target")),
        ["target"],
        "left_semi",
    )
    pool_self_loop = edges.sparkSession.range(1).select(
        lit(POOL_NODE).alias("source"), lit(0.0).alias("share")
    )
    to_pool = to_dangling.unionByName(pool_self_loop, allowMissingColumns=True).groupBy(
        "source"
    )
    transitions = materialize(
        transitions.union(
            to_pool.agg(
                lit(POOL_NODE), F.sum("share"), coalesce(F.sum("base"), lit(0.0))
            )
        )
    )

    shard_size = get_rows_per_task(edges.sparkSession, transitions.count())
    shard_counts = materialize(
        transitions.groupBy("source").agg(
            ceil(F.count("*") / shard_size).alias("shards")
        )
    )
    sharded = broadcast_or_salted_join(
        transitions, shard_counts, ["source"]
    ).withColumn("shard", pmod(xxhash64(target), "shards"))
    transitions = materialize(
        broadcast_or_salted_join(
            sharded.drop("shards"),
            shard_counts.toDF("target", "shards"),
            ["target"],
            "left",
        ).fillna(1)
    )

    scores = shard_counts.withColumn(
        "score",
        when(source == POOL_NODE, num_dangling / num_nodes).otherwise(1 / num_nodes),
    )
    for iteration in range(1, iterations + 1):
        replicated_scores = scores.select(
            source, "score", explode(sequence(lit(0), col("shards") - 1)).alias("shard")
        )
        contributions = transitions.join(
            replicated_scores, ["source", "shard"]
        ).groupBy(target.alias("source"), "shards")
        scores = contributions.agg(
            F.sum(col("score") * share + col("base")).alias("score")
        )
        scores = materialize(scores) if iteration % CHECKPOINT_INTERVAL == 0 else scores
    return nodes.join(scores.select(source.alias("node"), "score"), "node")


def compute_temporal_reachability(edges: DataFrame) -> DataFrame:
    """Find the nodes each item reaches from its ``origin`` along paths with strictly increasing times.

    ``edges`` has ``item``, ``origin``, ``source``, ``target`` and an integer time ``at``. The result
    has one row per ``item`` and reachable non-origin ``node``, with ``origin``, the minimum ``hops``
    and the earliest arrival time ``at``.

    Most items are never forwarded by their direct recipients and need only one aggregation. Other items
    whose edges fit in one task are processed in a single time-ordered pass, regardless of path length.
    Larger items use distributed joins, one hop per iteration.
    """
    edges = materialize(
        edges.filter(col("target") != col("origin")).select(
            "item", "origin", "at", "source", "target"
        )
    )
    is_from_origin = col("source") == col("origin")
    first_hops = edges.filter(is_from_origin).groupBy(
        "item", "origin", col("target").alias("node")
    )
    direct_arrivals = materialize(
        first_hops.agg(lit(1).cast("bigint").alias("hops"), F.min("at").alias("at"))
    )
    last_departures = (
        edges.filter(~is_from_origin)
        .groupBy("item", "source")
        .agg(F.max("at"))
        .toDF("item", "node", "last")
    )
    forwarded_items = direct_arrivals.join(last_departures, ["item", "node"]).filter(
        col("last") > col("at")
    )
    forwarded_items = materialize(forwarded_items.select("item").distinct())
    direct_arrivals = broadcast_or_salted_join(
        direct_arrivals, forwarded_items, ["item"], "left_anti"
    )
    edges = materialize(broadcast_or_salted_join(edges, forwarded_items, ["item"]))

    sliced = slice_hot_keys(edges, ["item"], ["at"])
    unsliced_edges = (
        edges if sliced is None else sliced.filter(col(SLICE) == UNSLICED).drop(SLICE)
    )
    sorted_edges = unsliced_edges.repartition("item").sortWithinPartitions("item", "at")
    reached = sorted_edges.mapInArrow(
        _sweep_reachability,
        "item string, origin string, node string, hops bigint, at bigint",
    )
    reached = reached.unionByName(direct_arrivals)
    if sliced is None:
        return reached
    return reached.unionByName(
        _expand_by_hops(materialize(sliced.filter(col(SLICE) != UNSLICED).drop(SLICE)))
    )


def _sweep_reachability(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = (
        edge
        for batch in batches
        for edge in zip(*(column.to_pylist() for column in batch.columns))
    )
    output_rows = []
    for (item, origin), item_edges in groupby(edges, itemgetter(0, 1)):
        hops, arrivals = {origin: 0}, {}
        for event_time, simultaneous_edges in groupby(item_edges, itemgetter(2)):
            for node, path_length in [
                (target, hops[source] + 1)
                for *_, source, target in simultaneous_edges
                if source in hops
            ]:
                hops[node] = min(path_length, hops.get(node, path_length))
                arrivals.setdefault(node, event_time)
        output_rows += (
            dict(item=item, origin=origin, node=node, hops=hops[node], at=event_time)
            for node, event_time in arrivals.items()
        )
        if len(output_rows) >= ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(output_rows)
            output_rows = []
    if output_rows:
        yield pa.RecordBatch.from_pylist(output_rows)


def _expand_by_hops(edges: DataFrame) -> DataFrame:
    """Search breadth-first, extending only paths that reach a node earlier than any shorter path did.

    An edge is pruned once it has been traversed, or if it is no later than its item's earliest frontier arrival.
    """
    node_key = ["item", "origin", "node"]
    traversable, edges = (
        edges.filter((col("source") == col("origin")) == flag) for flag in (True, False)
    )
    visited = None
    for hops in count(1):
        arrivals = (
            traversable.withColumnRenamed("target", "node")
            .groupBy(*node_key)
            .agg(F.min("at").alias("at"))
        )
        if visited is not None:
            candidates = arrivals.join(
                visited.select(*node_key, col("at").alias("known")), node_key, "left"
            )
            arrivals = candidates.filter(
                col("known").isNull() | (col("at") < col("known"))
            ).drop("known")
        frontier = materialize(arrivals.withColumn("hops", lit(hops).cast("bigint")))
        reached = frontier if visited is None else visited.unionByName(frontier)
        if frontier.isEmpty():
            return reached
        visited = materialize(
            reached.groupBy(*node_key).agg(
                F.min("at").alias("at"), F.min("hops").alias("hops")
            )
        )
        frontier_sources = frontier.select(
            "item", col("node").alias("source"), col("at").alias("since")
        )
        earliest_arrivals = frontier.groupBy("item").agg(F.min("at").alias("soonest"))
        remaining_edges = broadcast_or_salted_join(
            edges, earliest_arrivals, ["item"]
        ).filter(col("at") > col("soonest"))
        is_traversable = coalesce(col("at") > col("since"), lit(False)).alias(
            "is_usable"
        )
        flagged_edges = materialize(
            broadcast_or_salted_join(
                remaining_edges, frontier_sources, ["item", "source"], "left"
            ).select(*edges.columns, is_traversable)
        )
        traversable, edges = (
            flagged_edges.filter(col("is_usable") == flag).drop("is_usable")
            for flag in (True, False)
        )
