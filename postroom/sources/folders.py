"""Read a directory as a DataFrame with one row per file.

Spark's ``binaryFile`` source skips empty files and names that start with a dot or an underscore.
Senders must include them, so the root directory is resolved and listed through Spark's Hadoop file system,
and tasks list its subdirectories and read the files through Arrow.
"""

import os
import re
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from postroom.scratch import materialize, new_scratch_path

BYTES_PER_TASK = 128 * 2**20
BYTES_PER_BATCH = 16 * 2**20
FILE_OPEN_COST_BYTES = 2**16
LISTING_PAGE_SIZE = 100_000

_LISTING_SCHEMA = "path string, size bigint, is_folder boolean"


def _resolve_path(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).resolvePath(path)


def resolve_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Resolve an existing directory's Spark path to an Arrow URI, applying file system defaults and mounts."""
    return re.sub(
        "^s3[an]:", "s3:", _resolve_path(spark, folder).toUri().toASCIIString()
    )


def _make_entry(path: str, size: int | None, is_folder: bool) -> dict:
    return {"path": path, "size": 0 if is_folder else size, "is_folder": is_folder}


def _list_top_level_entries(spark: SparkSession, folder: str) -> Iterator[dict]:
    root = _resolve_path(spark, folder)
    filesystem = root.getFileSystem(spark._jsc.hadoopConfiguration())
    # Use the raw file system locally, as LocalFileSystem hides files named like its checksum files.
    entries = (
        filesystem.getRaw() if filesystem.getScheme() == "file" else filesystem
    ).listStatusIterator(root)
    while entries.hasNext():
        entry = entries.next()
        yield _make_entry(
            entry.getPath().getName(), entry.getLen(), entry.isDirectory()
        )


def _list_subfolder_entries(
    filesystem: fs.FileSystem, root: str, subfolder: str
) -> Iterator[dict]:
    # Arrow loads a whole directory listing at once, whereas a mounted file system can be listed lazily.
    if filesystem.type_name == "local":
        with os.scandir(f"{root}/{subfolder}") as entries:
            for entry in entries:
                if entry.is_dir() or entry.is_file():
                    yield _make_entry(
                        f"{subfolder}/{entry.name}",
                        entry.stat().st_size,
                        entry.is_dir(),
                    )
    else:
        for entry in filesystem.get_file_info(fs.FileSelector(f"{root}/{subfolder}")):
            yield _make_entry(
                f"{subfolder}/{entry.base_name}",
                entry.size,
                entry.type == fs.FileType.Directory,
            )


def list_files(
    spark: SparkSession, folder: str, page_size: int = LISTING_PAGE_SIZE
) -> DataFrame:
    """Recursively list the relative ``path`` and ``size`` of every file under ``folder``.

    The driver pages through the top-level entries. Tasks then list the subdirectories breadth-first.
    """
    uri = resolve_arrow_uri(spark, folder)
    listing_path = new_scratch_path(spark, "listing")

    def list_subfolders(batches):
        filesystem, root = fs.FileSystem.from_uri(uri)
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        child_entries = (
            entry
            for path in paths
            for entry in _list_subfolder_entries(filesystem, root, path)
        )
        while page := list(islice(child_entries, page_size)):
            yield pa.RecordBatch.from_pylist(page)

    entries = _list_top_level_entries(spark, folder)
    has_entries = False
    while page := list(islice(entries, page_size)):
        spark.createDataFrame(pa.Table.from_pylist(page), _LISTING_SCHEMA).write.mode(
            "append"
        ).parquet(listing_path)
        has_entries = True
    levels = [spark.read.schema(_LISTING_SCHEMA).parquet(*[listing_path] * has_entries)]
    while not (subfolders := levels[-1].filter("is_folder")).isEmpty():
        repartitioned = subfolders.repartition(spark.sparkContext.defaultParallelism)
        levels.append(
            materialize(repartitioned.mapInArrow(list_subfolders, _LISTING_SCHEMA))
        )
    return (
        reduce(lambda acc, level: acc.union(level), levels)
        .filter(~col("is_folder"))
        .drop("is_folder")
    )


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full ``path`` and the ``content`` of every file under ``folder``."""
    uri = resolve_arrow_uri(spark, folder)

    def read_contents(batches):
        filesystem, root = fs.FileSystem.from_uri(uri)
        buffer, buffer_bytes = [], 0
        for path in (
            f"{root}/{path}" for batch in batches for path in batch["path"].to_pylist()
        ):
            with filesystem.open_input_stream(path, compression=None) as stream:
                buffer.append({"path": path, "content": stream.readall()})
            buffer_bytes += len(buffer[-1]["content"]) + FILE_OPEN_COST_BYTES
            if buffer_bytes >= BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    listing = list_files(spark, folder)
    total_cost_bytes = (
        listing.agg(F.sum(col("size") + FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    num_partitions = max(
        total_cost_bytes // BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return listing.repartition(num_partitions, "path").mapInArrow(
        read_contents, "path string, content binary"
    )
