"""Approximate reports built on fixed-size sketches, for when an exact result is not worth the shuffle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    map_contains_key,
    percentile_approx,
    row_number,
    shiftrightunsigned,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from postroom.functions.files import byte_count
from postroom.operators.envelopes import decode_messages, deduplicate_parcels
from postroom.operators.skew import broadcast_or_salted_join
from postroom.scratch import materialize

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# The count error is at most about 3.5 / TRACKED_NAMES of the total.
TRACKED_NAMES = 10_000

# A sketch retains 2**14 ids, which keeps the standard error of an overlap below 0.004.
OVERLAP_SKETCH_BITS = 14

# Bottom-k sample size. Relays with an overlap of 0.1 share about 100 (+/- 10) of these hashes.
CANDIDATE_HASHES = 1024


def estimate_parcel_sizes(frames: DataFrame) -> DataFrame:
    """Estimate size quantiles for each relay's text and file parcels."""
    payload_type = when(map_contains_key("key_types", "file"), "file").otherwise("text")
    parcels = deduplicate_parcels(
        frames, payload_type.alias("payload"), byte_count("raw").alias("bytes")
    )
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "bytes", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return parcels.groupBy("relay_id", "payload").agg(
        count("*").alias("parcels"),
        F.max("bytes").alias("max_bytes"),
        *(
            quantiles[index].alias(f"p{percentile}_bytes")
            for index, percentile in enumerate(percentiles)
        ),
    )


def estimate_hot_recipients(frames: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return recipients whose estimated share of all addressed parcels is at least ``min_share``."""
    parcels = deduplicate_parcels(frames, "recipient").dropna(subset="recipient")
    max_hot_keys = int(1 / min_share) + 1
    top_k = call_function(
        "approx_top_k",
        col("recipient"),
        lit(2 * max_hot_keys),
        lit(max(TRACKED_NAMES, 15 * max_hot_keys)),
    )
    summary = parcels.agg(top_k.alias("top"), count("*").alias("total_parcels"))
    recipient_counts = summary.select(
        inline("top").alias("recipient", "estimated_parcels"), "total_parcels"
    )
    return recipient_counts.filter(
        col("estimated_parcels") >= min_share * col("total_parcels")
    )


def estimate_relay_overlap(frames: DataFrame, min_overlap: float = 0.06) -> DataFrame:
    """Return relay pairs whose id sets have an estimated Jaccard similarity of at least ``min_overlap``.

    Each relay is reduced to a theta sketch and its bottom-k id hashes, so downstream work does not
    grow with the log. Sketches are compared only for relays that share enough of those hashes.
    """
    parcels = decode_messages(frames).filter("is_parcel").dropna(subset="id")
    hashes = materialize(
        parcels.select("relay_id", shiftrightunsigned(xxhash64("id"), 1).alias("hash"))
    )
    sketches = materialize(
        hashes.groupBy("relay_id").agg(
            theta_sketch_agg("hash", OVERLAP_SKETCH_BITS).alias("sketch")
        )
    )

    # Limit the shuffle: use the estimated cardinality to pick a cutoff that keeps about twice the required hashes.
    cutoff = 2.0**64 * CANDIDATE_HASHES / theta_sketch_estimate("sketch")
    cutoffs = sketches.select("relay_id", cutoff.alias("cutoff"))
    below_cutoff = (
        broadcast_or_salted_join(hashes, cutoffs, ["relay_id"])
        .filter(col("hash") < col("cutoff"))
        .distinct()
    )
    hash_rank = row_number().over(Window.partitionBy("relay_id").orderBy("hash"))
    bottom_k = below_cutoff.withColumn("nth", hash_rank).filter(
        col("nth") <= CANDIDATE_HASHES
    )
    bottom_k = bottom_k.select(
        "relay_id", "hash", F.max("nth").over(Window.partitionBy("relay_id"))
    )
    shared_hashes = bottom_k.toDF("relay_a", "hash", "kept_a").join(
        bottom_k.toDF("relay_b", "hash", "kept_b"), "hash"
    )
    candidates = (
        shared_hashes.filter(col("relay_a") < col("relay_b"))
        .groupBy("relay_a", "relay_b")
        .agg((count("*") / F.max(greatest("kept_a", "kept_b"))).alias("rough_overlap"))
        .filter(col("rough_overlap") >= min_overlap / 2)
    )

    intersection_size = theta_sketch_estimate(theta_intersection("ids_a", "ids_b"))
    union_size = theta_sketch_estimate(
        theta_union("ids_a", "ids_b", OVERLAP_SKETCH_BITS)
    )
    return (
        candidates.join(sketches.toDF("relay_a", "ids_a"), "relay_a")
        .join(sketches.toDF("relay_b", "ids_b"), "relay_b")
        .select(
            "relay_a",
            "relay_b",
            least(intersection_size / union_size, lit(1.0)).alias("estimated_overlap"),
        )
        .filter(col("estimated_overlap") >= min_overlap)
    )
