"""Segment users by behaviour, for example into listeners, occasional senders and scripts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    log1p,
    when,
)

from postroom.operators.envelopes import FRAME_KEY, identifies
from postroom.scratch import materialize

BEHAVIOUR_FEATURES = ("parcels", "file_parcels", "bare_identifies", "recipients")


def build_user_features(frames: DataFrame) -> DataFrame:
    """Count each user's sent parcels, sent files, identify frames without a parcel, and distinct recipients."""
    is_parcel = col("is_parcel")
    messages = identifies(frames).filter(col("sender") != "")
    has_file = isnotnull("file").alias("with_file")
    deduplicated_df = messages.select(
        *FRAME_KEY, col("sender").alias("user_name"), "recipient", is_parcel, has_file
    ).distinct()
    return deduplicated_df.groupBy("user_name").agg(
        count_if(is_parcel).alias("parcels"),
        count_if("with_file").alias("file_parcels"),
        count_if(~is_parcel).alias("bare_identifies"),
        count_distinct(when(is_parcel, col("recipient"))).alias("recipients"),
    )


def cluster_users(frames: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Add ``cluster_no`` to the output of ``build_user_features``, using k-means on log-transformed counts.

    Many users have identical counts, so the model is fit on distinct feature vectors weighted by user count.
    """
    user_features = materialize(build_user_features(frames))
    feature_vector = array_to_vector(array(*map(log1p, BEHAVIOUR_FEATURES)))
    train_df = materialize(
        user_features.groupBy(*BEHAVIOUR_FEATURES).agg(count("*").alias("users"))
    )
    if train_df.isEmpty():
        return user_features.withColumn("cluster_no", lit(0))
    estimator = KMeans(
        k=num_clusters,
        weightCol="users",
        predictionCol="cluster_no",
        maxIter=100,
        tol=1e-3,
        seed=0,
    )
    model = estimator.fit(train_df.withColumn("features", feature_vector))
    return model.transform(user_features.withColumn("features", feature_vector)).drop(
        "features"
    )
