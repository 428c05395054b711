"""Message ID generation."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, sha2, struct, to_json


def stable_uuid(*identity: Column | str) -> Column:
    """Build a deterministic version 8 UUID from a SHA-256 hash of the columns that identify a message.

    A random ID would change whenever Spark retries a task, and recipients would then treat the
    duplicates as distinct messages.
    """
    digest = sha2(to_json(struct(*identity)), 256)
    return regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*$", "$1-$2-8$3-8$4-$5"
    )
