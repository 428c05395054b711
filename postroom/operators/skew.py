"""Detect hot keys and distribute their rows across tasks.

A single relay, recipient, connection or message id may account for a large fraction of all rows. Aggregations
are safe because Spark aggregates partially before the shuffle; window functions and joins need skew handling.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from postroom.functions.hints import with_pushdown_barrier
from postroom.scratch import materialize

SLICE = "_slice"
UNSLICED = -1
SALT = "_salt"
SHARD = "_share"

TASK_ROWS_SETTING = "spark.postroom.rowsPerTask"
BROADCAST_SETTING = "spark.postroom.broadcastBytes"

MIN_TASK_ROWS = 300_000
MAX_TASK_ROWS = 2_000_000
MAX_SLICES = 2**17
SAMPLES_PER_TASK = 64
BROADCAST_BYTES = 32 * 2**20
SHARD_BYTES = 64 * 2**20
MAX_BLOOM_FILTER_WORDS = 2**20


def get_rows_per_task(spark: SparkSession, total_rows: int) -> int:
    """Return the maximum rows of one key per task. Defaults to an even split, clamped to fixed limits."""
    configured_rows = spark.conf.get(TASK_ROWS_SETTING, None)
    average_rows = total_rows // spark.sparkContext.defaultParallelism
    target_rows = (
        int(configured_rows)
        if configured_rows
        else min(max(average_rows, MIN_TASK_ROWS), MAX_TASK_ROWS)
    )
    return max(target_rows, total_rows // MAX_SLICES, 1)


def get_task_count(spark: SparkSession) -> int:
    """Return an explicit partition count for rows about to be exploded, which adaptive execution must not coalesce."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _estimate_key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate ``rows`` per ``_key_hash`` from a sample just large enough to detect hot keys."""
    fraction = min(SAMPLES_PER_TASK / get_rows_per_task(df.sparkSession, 0), 1.0)
    sample = df.select(xxhash64(*keys).alias("_key_hash")).sample(fraction, seed=0)
    return sample.groupBy("_key_hash").agg(
        (count("*") / fraction).cast("bigint").alias("rows")
    )


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key exceeds the per-task row limit. If none does, no finer-grained key does either."""
    total_rows, max_key_rows = (
        _estimate_key_counts(df, keys).agg(F.sum("rows"), F.max("rows")).first()
    )
    return bool(total_rows) and max_key_rows > get_rows_per_task(
        df.sparkSession, total_rows
    )


def slice_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame | None:
    """Split each hot key into contiguous slices of roughly equal size, or return None if no key is hot.

    The ``SLICE`` column increases with ``order_by`` within a hot key and is ``UNSLICED`` for other keys.
    Slice boundaries are sampled, so they adapt to any distribution of the sort columns, and there are at
    most about ``MAX_SLICES``. ``df`` is scanned several times and should be materialized.
    """
    total_rows = df.count()
    rows_per_task = get_rows_per_task(df.sparkSession, total_rows)
    if total_rows <= rows_per_task:
        return None
    sort_key = col("_point")
    slice_index = col(SLICE)
    df = df.withColumns(
        {"_point": struct(xxhash64(*keys).alias("key_hash"), *order_by), SLICE: lit(0)}
    )

    samples_per_slice = min(SAMPLES_PER_TASK, rows_per_task)
    row_number = F.row_number().over(
        Window.partitionBy(sort_key["key_hash"]).orderBy(sort_key)
    )
    sample = (
        df.select(sort_key)
        .sample(samples_per_slice / rows_per_task, seed=0)
        .withColumn("nth", row_number)
    )
    boundaries_df = materialize(
        sample.filter(col("nth") % samples_per_slice == 0).agg(
            sort_array(collect_list(sort_key)).alias("cuts")
        )
    )
    boundary_count = boundaries_df.select(size("cuts")).first()[0]
    if not boundary_count:
        return None

    # Assign each row to a slice by binary search over the boundaries.
    boundaries = boundaries_df.scalar()
    for bit in reversed(range(boundary_count.bit_length())):
        candidate_index = slice_index + 2**bit
        df = df.withColumn(
            SLICE,
            when(
                get(boundaries, candidate_index - 1) < sort_key, candidate_index
            ).otherwise(slice_index),
        )
    is_hot = sort_key["key_hash"].isin(
        get(boundaries, slice_index - 1)["key_hash"],
        get(boundaries, slice_index)["key_hash"],
    )
    # Block predicate pushdown: a filter on the slice would inline every search step into the next one.
    return df.withColumn(
        SLICE, with_pushdown_barrier(when(is_hot, slice_index).otherwise(UNSLICED))
    ).drop("_point")


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to estimate its size and return whether it is within the broadcast threshold."""
    row_bytes = lit(16 * len(df.columns))
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary") or "<" in dtype:
            row_bytes += coalesce(
                octet_length(to_json(name) if "<" in dtype else name), lit(0)
            )
    threshold = int(df.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES)))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def _compute_salt_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the number of salts per hot key, as two numeric columns and at most ``MAX_SLICES`` rows."""
    key_counts = materialize(_estimate_key_counts(df, keys))
    rows_per_task = get_rows_per_task(
        df.sparkSession, key_counts.agg(F.sum("rows")).first()[0] or 0
    )
    return key_counts.filter(col("rows") > rows_per_task).select(
        "_key_hash", ceil(col("rows") / rows_per_task).alias("_shares")
    )


class Salter:
    """Distributes each hot key of ``df`` across tasks, in proportion to its row count, by adding a ``SALT`` key."""

    def __init__(self, df: DataFrame, keys: Sequence[str], skewed: bool = True):
        self._keys = keys
        self._hot_keys = _compute_salt_counts(df, keys) if skewed else None
        self.is_needed = skewed and not self._hot_keys.isEmpty()

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign each row one of its key's salt values."""
        salt_count = col("_shares")
        return self._with_salt(
            df,
            when(salt_count > 1, pmod(xxhash64(*df.columns), salt_count)).otherwise(0),
        )

    def copy(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each lookup row for every salt value of its key."""
        return self._with_salt(
            lookup_df, explode(sequence(lit(0), coalesce("_shares", lit(1)) - 1))
        )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        shuffled: bool = False,
    ) -> DataFrame:
        """Join on the keys, plus the salt if any key is hot. ``shuffled`` forces a sort-merge join to prevent a broadcast."""
        join_keys = list(self._keys)
        if self.is_needed:
            df = self.spread(df)
            lookup_df = self.copy(lookup_df)
            join_keys = [*join_keys, SALT]
        return df.join(
            lookup_df.hint("merge") if shuffled else lookup_df, join_keys, how
        ).drop(SALT)

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        if not self.is_needed:
            return df.withColumn(SALT, lit(0))
        hashed = df.withColumn("_key_hash", xxhash64(*self._keys))
        return hashed.join(broadcast(self._hot_keys), "_key_hash", "left").select(
            *df.columns, salt.alias(SALT)
        )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with salting, distributing each hot key of ``df`` across tasks in proportion to its row count.

    Only lookup rows for hot keys are replicated. ``df`` is scanned twice, and ``how`` must not preserve
    unmatched rows of ``lookup_df``.
    """
    return Salter(df, keys).join(df, lookup_df, how)


def salted_shuffle_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a ``salted_join`` without broadcasting either side, for jobs that join many tables that scale with the input."""
    return Salter(df, keys).join(df, lookup_df, shuffled=True)


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per key.

    Broadcast the lookup table if its measured size allows; otherwise fall back to ``salted_join``.
    Either side may be scanned twice, so materialize inputs that are expensive to recompute.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose keys may be in ``keys_df`` and rows whose keys are not.

    The Bloom filter's size is capped, so false positives increase with the number of keys and an exact check
    must follow. The keys must have the same types on both sides, and ``keys_df`` is scanned twice.
    """
    key_hash = xxhash64(*keys)
    one = lit(1).cast("bigint")
    word_index = shiftrightunsigned(key_hash, 18) % min(
        keys_df.count() // 4 + 1, MAX_BLOOM_FILTER_WORDS
    )
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bitmask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (call_function("shiftleft", one, position) for position in bit_positions),
    )
    bloom_filter = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseOR(bitmask) == col("_bits")
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def split_by_key_membership(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with and without a match in the materialized ``keys_df``. Few unmatched rows are shuffled."""
    candidates, non_candidates = split_by_bloom_filter(df, keys_df, keys)
    unmatched = non_candidates.unionByName(
        candidates.join(keys_df, list(keys), "left_anti")
    )
    return (
        candidates.join(keys_df, list(keys), "left_semi").select(*df.columns),
        unmatched,
    )


def repartition_by_key_size(
    df: DataFrame, key: str, subkeys: Sequence[Column | str], row_bytes: Column
) -> DataFrame:
    """Repartition by ``key``, splitting large keys into one shard per ``SHARD_BYTES`` of total ``row_bytes``.

    Rows of a key with equal ``subkeys`` get the same ``SHARD``, so a window partitioned by the key, shard and
    subkeys needs no additional shuffle. ``df`` is scanned twice.
    """
    shard_counts = (
        df.groupBy(key)
        .agg(ceil(F.sum(row_bytes) / SHARD_BYTES).alias("_shares"))
        .filter(col("_shares") > 1)
    )
    shard = pmod(xxhash64(*subkeys), coalesce("_shares", lit(1))).alias(SHARD)
    return (
        df.join(broadcast(shard_counts), key, "left")
        .select(*df.columns, shard)
        .repartition(key, SHARD)
    )
