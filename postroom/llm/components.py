"""Connected components for graphs whose components are already mostly star-shaped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, when

from postroom.llm.frames import WorkingTables, skew_join


def find_component_roots(tables: WorkingTables, edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its root, the smallest node in its component, returned as ``lower``.

    ``edges`` must be materialized and have the same columns. In each iteration a node keeps only the edge to its
    smallest neighbour, advances it one hop (pointer jumping), and reassigns its other edges to that neighbour.
    """
    node = col("node")
    lower = col("lower")
    parent = col("parent")
    while True:
        parents = tables.store(
            edges.groupBy("node").agg(F.min("lower").alias("parent"))
        )
        joined = skew_join(
            skew_join(edges, parents, ["node"]),
            parents.toDF("lower", "further"),
            ["lower"],
            "left",
        )
        is_parent_edge = lower == parent
        rewired_edges = joined.groupBy(
            when(is_parent_edge, node).otherwise(lower).alias("node"),
            when(is_parent_edge, coalesce("further", lower))
            .otherwise(parent)
            .alias("lower"),
        )
        edges = tables.store(
            rewired_edges.agg(
                bool_or(~is_parent_edge | col("further").isNotNull()).alias("changed")
            )
        )
        if edges.filter("changed").isEmpty():
            return edges.drop("changed")
