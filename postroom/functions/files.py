"""Column expressions for the file names and file contents in envelopes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    btrim,
    lit,
    ltrim,
    octet_length,
    regexp_replace,
    replace,
    substring_index,
    unbase64,
    when,
)


def safe_name(path: Column | str) -> Column:
    """Sanitize an untrusted path to a base name, preventing path traversal and hidden files.

    Strips dots and slashes from both ends, takes the last segment and removes its leading
    dots. The result may be empty.
    """
    last_segment = substring_index(btrim(path, lit("./")), "/", -1)
    return ltrim(last_segment, lit("."))


def to_base64(content: Column | str) -> Column:
    """Encode content as padded base64 without line breaks."""
    return replace(base64(content), lit("\r\n"), lit(""))


def strip_non_base64(text: Column | str) -> Column:
    """Remove line breaks and other non-base64 characters."""
    return regexp_replace(text, "[^A-Za-z0-9+/=]+", "")


def from_base64(symbols: Column) -> Column:
    """Decode base64 to bytes, returning null if the input is truncated or incorrectly padded."""
    is_well_formed = (octet_length(symbols) % 4 == 0) & symbols.rlike(
        r"\A[^=]*+={0,2}\z"
    )
    return when(is_well_formed, unbase64(symbols))


def byte_count(value: Column | str) -> Column:
    """Return the size in bytes of a binary value or UTF-8 string."""
    return octet_length(value).cast("bigint")
