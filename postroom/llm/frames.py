"""Shared DataFrame helpers for the operators: document keys, derived columns, intermediate tables and joins."""

from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    md5,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postroom.llm.arrays import CHUNK_BYTES, byte_lengths, chunk_slices
from postroom.scratch import new_scratch_path

DOCUMENT_KEY = ["id", "tie"]
MAX_ID = 2**63 - 1

Model = TypeVar("Model")

# Enabled while materialising a working table. Its upstream shuffle files are not needed after the write.
_MATERIALISE_CONF_KEYS = [
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, which identify and order documents even if ``doc_id`` is null or duplicated.

    Null ids sort last, and the text hash breaks ties between different texts with the same id.
    """
    return [
        coalesce(col("doc_id").cast("bigint"), lit(MAX_ID)).alias("id"),
        xxhash64("text").alias("tie"),
    ]


def text_digest() -> Column:
    """Return the MD5 ``digest`` that identifies a text and its exact duplicates. Null is hashed as an empty string."""
    return unhex(md5(coalesce("text", lit("")))).alias("digest")


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct so their names cannot collide with intermediate columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, **added: Column) -> DataFrame:
    """Flatten the ``row`` struct and append the ``added`` columns, which replace fields of the same name."""
    retained_fields = [
        name for name in df.schema["row"].dataType.names if name.lower() not in added
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in retained_fields),
        *(value.alias(name) for name, value in added.items()),
    )


def add_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    packed_df = df.select(pack_row(), struct_col.alias("added"))
    return unpack_row(
        packed_df,
        **{
            name: col("added")[name]
            for name in packed_df.schema["added"].dataType.names
        },
    )


def batched_text_udf(
    func: Callable[..., pa.StructArray], schema_ddl: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``func`` to chunks of a text column and matching rows of any other columns."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = pa.struct(to_arrow_schema(schema))

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = chunk_slices(byte_lengths(columns[0]), chunk_bytes)
        results = [
            func(*(column[chunk] for column in columns)).cast(arrow_type)
            for chunk in chunks
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Spark would re-evaluate a deterministic UDF for each filter on its result.
    return arrow_udf(apply_in_chunks, schema).asNondeterministic()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of rows with a ``text`` column. It returns a dict of columns with any number of rows."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(byte_lengths(batch["text"]), chunk_bytes):
                yield pa.record_batch(func(batch[chunk])).select(
                    arrow_schema.names
                ).cast(arrow_schema)

    return df.mapInArrow(apply_in_chunks, schema)


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a dataclass of bounded size and return a getter for use in tasks."""
    model_cls, broadcast_fields = type(model), spark.sparkContext.broadcast(vars(model))
    return lambda: model_cls(**broadcast_fields.value)


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a narrow, materialised lookup table.

    Both sides are shuffled for this join alone, which lets adaptive query execution split a hot key across
    tasks. The lookup table is the build side, so ``df``, which may hold full texts, is neither sorted nor spilled.
    """
    return df.join(lookup_df.hint("shuffle_hash"), list(keys), how)


class WorkingTables:
    """Manages intermediate tables in the cluster's checkpoint directory, where they survive executor loss.

    Tables written by ``store`` are deleted by ``release`` or on exiting the ``with`` block. Tables written by
    ``keep`` are retained because the operator's result reads from them.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> "WorkingTables":
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise the DataFrame as Parquet and read it back."""
        path = new_scratch_path(self._spark, "working")
        conf = self._spark.conf
        original_conf = {key: conf.get(key, "false") for key in _MATERIALISE_CONF_KEYS}
        for key in original_conf:
            conf.set(key, "true")
        try:
            df.write.option("parquet.block.size", 2**24).parquet(
                path, compression="zstd"
            )
        finally:
            for key, value in original_conf.items():
                conf.set(key, value)
        stored_df = self._spark.read.schema(df.schema).parquet(path)
        self._folders[stored_df] = path
        return stored_df

    def keep(self, df: DataFrame) -> DataFrame:
        stored_df = self.store(df)
        del self._folders[stored_df]
        return stored_df

    def release(self, *tables: DataFrame) -> None:
        for table in tables:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folders.pop(table))
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                path, True
            )
