"""Output tables: plain Parquet or JSON Lines directories that stay consistent across job failures and reruns.

Spark's overwrite mode deletes the old files before the new ones exist, and its append mode duplicates rows
on a rerun. Here a write is staged in a hidden directory, committed to a small state file, and published by
moving its files into place; an interrupted publish is completed on the next access. Replaced files from
earlier runs are moved to ``_retired``, and files not written by this module are never touched.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from contextlib import closing, suppress
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from postroom.functions.times import utc_date
from postroom.scratch import PARQUET_CODEC
from postroom.session import run_concurrently

UNPARTITIONED = ""

# By default, the JSON reader returns nulls for unparseable lines, including those with very long strings.
STRICT_JSON_OPTIONS = {"maxStringLen": str(2**31 - 1), "mode": "FAILFAST"}

_FILE_PREFIX = "write-"
# Commits alternate between these files, so one of them is always complete.
_STATE_FILES = ("_state-0", "_state-1")


def batch_label(stream: str, batch_id: int) -> str:
    """Return the write label for a micro-batch. A table tracks only the latest batch of each stream."""
    return f"{stream}#{batch_id}"


def _parse_batch_label(label: str) -> tuple[str, int]:
    stream, _, batch_id = label.partition("#")
    return stream, int(batch_id or 0)


class Table:
    """A table used by one job at a time. Other jobs can read its directory as a regular Spark source.

    Writes with a ``label`` are idempotent. ``split_by`` gives the partition column's name and expression,
    such as a date. Partitions can be read and overwritten individually. They are listed in memory, so their
    number must not grow with the row count. With ``many_parts``, rows are rebalanced before writing, which
    produces one file for a small partition while still spreading a large one across many tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        split_by: tuple[str, Column] | None = None,
        many_parts: bool = False,
        file_format: str = "parquet",
        codec: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.split_by = split_by
        self.many_parts = many_parts
        self.file_format = file_format
        self.codec = codec or (PARQUET_CODEC if file_format == "parquet" else "none")
        self._own_prefix = f"{_FILE_PREFIX}{uuid.uuid4().hex[:12]}-"
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._recorded())

    def writes(self) -> int:
        """Return the number of committed writes."""
        return self._recorded().get("number", 0)

    def labels(self) -> list[str]:
        """Return the labels of committed writes; for micro-batches, only the stream names."""
        return list(self._state().get("labels", ()))

    def has(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""
        if label is None:
            return False
        stream, batch_id = _parse_batch_label(label)
        return self._state().get("labels", {}).get(stream, -1) >= batch_id

    def parts(self) -> set[str]:
        """Return the values of the table's non-empty partitions as strings."""
        return set(self._state().get("folders", ()))

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``."""
        return {
            row[0]
            for row in df.select(self.split_by[1].cast("string")).distinct().collect()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. The result is valid until its rows are overwritten."""
        if not (state := self._state()):
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        selected_folders = [
            folder
            for partition, folder in state["folders"].items()
            if partitions is None or partition in partitions
        ]
        reader = self.spark.read.schema(StructType.fromJson(state["schema"])).format(
            state["format"]
        )
        reader = reader.options(
            **STRICT_JSON_OPTIONS, pathGlobFilter=f"{_FILE_PREFIX}*"
        )
        return reader.load([f"{self.path}/{folder}" for folder in selected_folders])

    def read_if_written(self) -> DataFrame | None:
        """Read the table, or return None before the first write."""
        return self.read() if self.exists() else None

    def replace(self, df: DataFrame, label: str | None = None) -> "Table":
        """Overwrite the entire table with ``df``."""
        return self._write(df, label, drops=None)

    def append(self, df: DataFrame, label: str | None = None) -> "Table":
        """Append ``df`` to the table."""
        return self._write(df, label, drops=())

    def append_new(
        self,
        df: DataFrame,
        keys: Sequence[str],
        partitions: Collection[str] | None = None,
    ) -> "Table":
        """Append rows whose keys are not already present. If ``partitions`` is given, only those are checked."""
        return self.append(
            df.join(self.read(partitions), list(keys), "left_anti")
            if self.exists()
            else df
        )

    def replace_parts(
        self, partitions: Collection[str], df: DataFrame, label: str | None = None
    ) -> "Table":
        """Drop the given partitions and append ``df`` in a single commit."""
        return self._write(df, label, drops=partitions)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], partitions: Collection[str]
    ) -> "Table":
        """Upsert ``df`` by ``keys``. Only ``partitions`` are scanned and rewritten."""
        if self.exists():
            df = df.unionByName(self.read(partitions).join(df, list(keys), "left_anti"))
        return self.replace_parts(partitions, df)

    def replace_after(
        self,
        write_results: Callable[[], object],
        df: DataFrame,
        label: str,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Overwrite a job's state table, or the given partitions, once the corresponding results are written.

        The state is staged concurrently with ``write_results``. If the job stops between the two commits,
        it restarts from the old state and finds the results already committed.
        """
        _, state = run_concurrently(
            self.spark, write_results, lambda: self._stage(df, label, drops=partitions)
        )
        self._commit(state)

    def _write(
        self, df: DataFrame, label: str | None, drops: Collection[str] | None
    ) -> "Table":
        if not self.has(label):
            self._commit(self._stage(df, label, drops))
        return self

    def _stage(
        self, df: DataFrame, label: str | None, drops: Collection[str] | None
    ) -> dict:
        """Write ``df`` to the staging directory and return the table state to commit."""
        previous_state = self._state()
        write_id = f"{self._own_prefix}{uuid.uuid4().hex[:12]}"
        schema = df.schema
        if self.split_by is None:
            writer = df.write
        else:
            partition_column, partition_expr = self.split_by
            df = df.withColumn(partition_column, partition_expr)
            writer = (
                df.hint("rebalance", partition_column) if self.many_parts else df
            ).write.partitionBy(partition_column)
        writer = writer.option("compression", self.codec)
        writer.option("mapreduce.output.basename", write_id).format(
            self.file_format
        ).save(f"{self.path}/_staged/{write_id}")

        folders = previous_state.get("folders", {})
        retained_folders = {
            partition: folder
            for partition, folder in folders.items()
            if drops is not None and partition not in drops
        }
        added_folders = (
            self._children(f"_staged/{write_id}") if self.split_by else [UNPARTITIONED]
        )
        return {
            "number": previous_state.get("number", 0) + 1,
            "format": self.file_format,
            "schema": schema.jsonValue(),
            "labels": previous_state.get("labels", {})
            | dict([_parse_batch_label(label)] if label else []),
            "folders": retained_folders
            | {unquote(folder.partition("=")[2]): folder for folder in added_folders},
            "write": write_id,
            "added": added_folders,
            "dropped": [
                folder
                for partition, folder in folders.items()
                if partition not in retained_folders
            ],
        }

    def _commit(self, state: dict) -> None:
        if self._state().get("number", 0) + 1 != state["number"]:
            raise OSError(f"Another writer has changed {self.path}")
        with closing(
            self._files.create(self._locate(_STATE_FILES[state["number"] % 2]), True)
        ) as stream:
            stream.write(json.dumps(state).encode())
        self._publish(state)

    def _recorded(self) -> dict:
        """Return the latest committed state, or an empty dict before the first write."""
        state = {}
        for state_file in filter(self._files.exists, map(self._locate, _STATE_FILES)):
            with closing(self._files.open(state_file)) as stream, suppress(
                json.JSONDecodeError
            ):
                state = max(
                    state,
                    json.loads(bytes(stream.readAllBytes())),
                    key=lambda candidate: candidate.get("number", 0),
                )
        return state

    def _state(self) -> dict:
        """Return the committed state after completing any interrupted publish."""
        state = self._recorded()
        if state and self._files.exists(self._locate(f"_staged/{state['write']}")):
            self._publish(state)
        return state

    def _publish(self, state: dict) -> None:
        write_id = state["write"]
        for folder in state["dropped"]:
            for name in self._children(folder):
                if name.startswith(_FILE_PREFIX) and not name.startswith(write_id):
                    self._retire(folder, name)
        for folder in state["added"]:
            staging_dir = f"_staged/{write_id}/{folder}"
            if not self._files.exists(self._locate(folder)):
                self._move(staging_dir, folder)
            elif self._files.exists(self._locate(staging_dir)):
                for name in self._children(staging_dir):
                    self._move(f"{staging_dir}/{name}", f"{folder}/{name}")
        self._retire("_staged", write_id)

    def _retire(self, folder: str, name: str) -> None:
        """Delete a path this instance wrote, such as the previous micro-batch's state; move others to ``_retired``."""
        if name.startswith(self._own_prefix):
            self._files.delete(self._locate(f"{folder}/{name}"), True)
        else:
            self._files.mkdirs(self._locate(f"_retired/{folder}"))
            self._move(f"{folder}/{name}", f"_retired/{folder}/{name}")

    def _move(self, source: str, target: str) -> None:
        if not self._files.rename(self._locate(source), self._locate(target)):
            raise OSError(f"Could not move {source} within {self.path}")

    def _locate(self, relative_path: str):
        return self._hadoop_path(f"{self.path}/{relative_path}")

    def _children(self, folder: str) -> list[str]:
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))


class TableStore:
    """A job's tables, accessed by name."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._opened: dict[str, Table] = {}

    def __getitem__(self, name: str) -> Table:
        """Return an unpartitioned Parquet table. Any table can be read this way, regardless of layout or format."""
        if name not in self._opened:
            self._opened[name] = Table(self.spark, f"{self.path}/{name}")
        return self._opened[name]

    def by_date(self, name: str, ts_column: str) -> Table:
        """Return a table partitioned by the UTC date of a timestamp column."""
        return Table(self.spark, f"{self.path}/{name}", ("date", utc_date(ts_column)))

    def by_relay(
        self,
        name: str,
        file_format: str = "json",
        codec: str | None = None,
        gathered: bool = False,
    ) -> Table:
        """Return a table partitioned by relay. Set ``gathered`` to skip the shuffle for rows already clustered by relay."""
        partition_spec = ("relay", col("relay_id"))
        return Table(
            self.spark,
            f"{self.path}/{name}",
            partition_spec,
            not gathered,
            file_format,
            codec,
        )

    def replace(self, **tables: DataFrame) -> None:
        """Overwrite several unpartitioned tables concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self[name].replace, df) for name, df in tables.items()),
        )

    def append(self, label: str, **tables: DataFrame) -> None:
        """Append to several unpartitioned tables concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self[name].append, df, label) for name, df in tables.items()),
        )
