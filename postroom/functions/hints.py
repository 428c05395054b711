"""Helpers for controlling the query optimizer."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(expr: Column) -> Column:
    """Prevent predicate pushdown from inlining an expensive expression into every downstream filter on its column.

    Spark pushes filters through projections, but not through a generator.
    """
    return explode(array(expr))
