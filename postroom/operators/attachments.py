"""Decode and validate parcel file attachments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, md5, when

from postroom.functions.files import (
    strip_non_base64,
    byte_count,
    from_base64,
    safe_name,
)
from postroom.functions.hints import with_pushdown_barrier
from postroom.operators.envelopes import deduplicate_parcels

FILE_METADATA_COLUMNS = ("safe_name", "byte_count", "content_md5", "error")


def has_file() -> Column:
    """Return whether a decoded message has both a file and a filename."""
    return col("file").isNotNull() & col("filename").isNotNull()


def is_valid_file() -> Column:
    """Return whether a row from ``decode_files`` has a file that can be saved."""
    return col("byte_count").isNotNull()


def decode_files(parcels: DataFrame) -> DataFrame:
    """Add ``safe_name``, ``content``, ``byte_count``, ``content_md5`` and ``error``; all null if there is no file.

    ``error`` is 'empty_name' or 'bad_base64' for a file that cannot be saved. The undecoded ``file``
    text is retained only for those rows.
    """
    filename = col("safe_name")
    decoded = col("_decoded")
    content = col("content")
    error = when(filename == "", "empty_name").when(
        has_file() & decoded.isNull(), "bad_base64"
    )
    return (
        parcels.withColumn("safe_name", when(has_file(), safe_name("filename")))
        .withColumn("_symbols", when(has_file(), strip_non_base64("file")))
        .withColumn("_decoded", with_pushdown_barrier(from_base64(col("_symbols"))))
        .withColumns({"error": error, "content": when(filename != "", decoded)})
        .withColumns(
            {
                "byte_count": byte_count(content),
                "content_md5": md5(content),
                "file": when(col("error").isNotNull(), col("file")),
            }
        )
        .drop("_symbols", "_decoded")
    )


def bad_files(files: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows from ``decode_files`` that cannot be saved, with their original payload and error."""
    return files.dropna(subset="error").select(
        *key_cols, "id", "error", "filename", "file"
    )


def get_relayed_files(frames: DataFrame, *extra_cols: str) -> DataFrame:
    """Return every file in the relay logs, deduplicated by parcel, along with the decoded ``extra_cols``."""
    return decode_files(
        deduplicate_parcels(frames, "id", "file", "filename", *extra_cols).filter(
            has_file()
        )
    )
