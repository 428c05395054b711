"""Merge-on-read tables, whose update cost scales with the size of the change rather than the table."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from postroom.sources.tables import Table


def _null_safe_filter_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Apply a null-safe semi or anti join, using a shuffle hash join to avoid sorting wide rows."""
    right = right.select(
        *(col(name).alias(f"other_{name}") for name in join_keys)
    ).hint("shuffle_hash")
    return left.join(
        right, [col(name).eqNullSafe(col(f"other_{name}")) for name in join_keys], how
    )


class MergeOnReadTable:
    """A partitioned table stored as a changelog. A key's current row has the highest ``batch``, unless ``deleted``.

    The ``keys`` must determine a row's partition. ``payload`` columns are never compared or aggregated.
    """

    def __init__(self, table: Table, keys: Sequence[str], payload: Sequence[str] = ()):
        self.table = table
        self.keys = keys
        self.payload = payload

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given partitions."""
        changelog = self.table.read(partitions)
        return (
            self._with_payload(changelog).drop("batch", "deleted")
            if self.payload
            else self.current(changelog)
        )

    def current(self, changelog: DataFrame) -> DataFrame:
        """Return the current rows without payload columns. ``changelog`` must hold the full history of its keys."""
        return self._latest(changelog).drop("batch", "deleted")

    def change(
        self, old_df: DataFrame | None, new_df: DataFrame, label: str | None = None
    ) -> None:
        """Replace ``old_df`` with ``new_df`` by appending upserts and tombstones. Unchanged rows are not written."""
        changelog = new_df.withColumn("deleted", lit(False))
        if old_df is not None:
            upserts = _null_safe_filter_join(
                changelog, old_df, new_df.drop(*self.payload).columns, "left_anti"
            )
            tombstones = _null_safe_filter_join(
                old_df, new_df, self.keys, "left_anti"
            ).withColumn("deleted", lit(True))
            changelog = upserts.unionByName(tombstones, allowMissingColumns=True)
        self.table.append(
            changelog.withColumn("batch", lit(self.table.writes()).cast("bigint")),
            label,
        )

    def drop_history(self, partitions: Collection[str]) -> None:
        """Compact the given partitions, keeping only their current rows."""
        if partitions:
            self.table.replace_parts(
                partitions, self._with_payload(self.table.read(partitions))
            )

    def _latest(self, changelog: DataFrame) -> DataFrame:
        values = struct(*changelog.drop(*self.keys, *self.payload).columns)
        latest = changelog.groupBy(*self.keys).agg(
            max_by(values, "batch").alias("latest")
        )
        return latest.select(*self.keys, "latest.*").filter(~col("deleted"))

    def _with_payload(self, changelog: DataFrame) -> DataFrame:
        return _null_safe_filter_join(
            changelog, self._latest(changelog), [*self.keys, "batch"], "left_semi"
        )
