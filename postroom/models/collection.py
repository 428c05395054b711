"""Predict whether a recipient will collect a queued parcel within a time horizon."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    count,
    count_if,
    exp,
    lit,
    pi,
    sin,
    sqrt,
    when,
)

from postroom.functions.times import (
    HOUR,
    timestamp_literal,
    to_micros,
    micros_between,
    period_start,
    utc_hour_of_day,
)
from postroom.operators.buffer import PARCEL_KEY
from postroom.operators.ordered import previous, add_running_aggregates, total
from postroom.operators.relay import RelayLog
from postroom.operators.routing import MAILBOX_KEY
from postroom.operators.skew import broadcast_or_salted_join
from postroom.scratch import materialize


def build_examples(log: RelayLog, horizon: timedelta = HOUR) -> DataFrame:
    """Return ``ts``, the ``collected`` label and ``features`` for each queued parcel with a recipient.

    Features come from the parcel's own frame and the recipient's strictly earlier identify frames,
    both on the same relay and across all relays.
    """
    log = log.stored()
    is_collected = coalesce(
        micros_between("ts", "drain_ts") <= to_micros(horizon), lit(False)
    ).alias("collected")
    is_self_addressed = col("sender").eqNullSafe(col("recipient")).alias("to_self")
    parcels = log.queued.dropna(subset="recipient").select(
        *PARCEL_KEY, "recipient", "ts", is_collected, is_self_addressed
    )
    identify_frames = log.frames.filter("is_identify").select(
        "relay_id", col("sender").alias("recipient"), "ts"
    )
    timeline = parcels.unionByName(identify_frames, allowMissingColumns=True)
    timeline = timeline.withColumn("is_sighting", col("parcel_seq").isNull())
    timeline = _with_history(timeline, ["relay_id", "recipient"], "here", log.skewed)
    timeline = _with_history(timeline, ["recipient"], "anywhere", skewed=True)

    hours_logged = micros_between(
        log.frames.agg(F.min("ts")).scalar(), "ts"
    ) / to_micros(HOUR)
    hour_angle = utc_hour_of_day("ts") * pi() / 12
    features = array(
        *_history_features("here", hours_logged),
        *_history_features("anywhere", hours_logged),
        col("to_self").cast("double"),
        *(
            trig_fn(harmonic * hour_angle)
            for harmonic in (1, 2)
            for trig_fn in (sin, cos)
        ),
    )
    examples = timeline.filter(~col("is_sighting")).withColumn("features", features)
    return examples.select(*PARCEL_KEY, "recipient", "ts", "collected", "features")


def _with_history(
    timeline: DataFrame, partition_keys: list[str], scope: str, skewed: bool
) -> DataFrame:
    """Add the recipient's last-seen timestamp and running count of distinct active hours."""
    is_identify = col("is_sighting")
    last_seen_col = f"last_seen_{scope}"
    is_first_in_hour = is_identify & ~period_start("ts", HOUR).eqNullSafe(
        period_start(last_seen_col, HOUR)
    )
    return add_running_aggregates(
        timeline,
        partition_keys,
        ["ts", "is_sighting"],
        {last_seen_col: previous(when(is_identify, col("ts")))},
        {f"hours_seen_{scope}": total(is_first_in_hour.cast("int"))},
        skewed=skewed,
    )


def _history_features(scope: str, hours_logged: Column) -> list[Column]:
    """Return activity rate and recency features. Unlike counts, rates generalize from short histories to longer ones."""
    hours_since_seen = micros_between(f"last_seen_{scope}", "ts") / to_micros(HOUR)
    return [
        F.log((col(f"hours_seen_{scope}") + 0.5) / (hours_logged + 12)),
        coalesce(exp(-hours_since_seen), lit(0.0)),
        coalesce(exp(-12 * hours_since_seen), lit(0.0)),
        hours_since_seen.isNull().cast("double"),
    ]


def forecast_collection(
    log: RelayLog, start: datetime, end: datetime, horizon: timedelta = HOUR
) -> DataFrame:
    """Predict the ``probability`` that each parcel queued in ``[start, end)`` is collected within ``horizon``.

    A logistic regression is trained on parcels whose outcome was known at ``start``. Parcels in a
    burst share one outcome, so they are downweighted. If the training set has only one class, the
    smoothed base rate is used instead.
    """
    ts = col("ts")
    examples = materialize(
        build_examples(log, horizon).filter(ts < timestamp_literal(end))
    ).withColumn("features", array_to_vector("features"))
    train_df = examples.filter(ts < timestamp_literal(start - horizon))
    forecast_df = examples.filter(ts >= timestamp_literal(start))

    train_count, collected_count = train_df.agg(
        count("*"), count_if("collected")
    ).first()
    if collected_count in (0, train_count):
        return forecast_df.select(
            *PARCEL_KEY,
            "collected",
            lit((collected_count + 1) / (train_count + 2)).alias("probability"),
        )
    burst_key = [*MAILBOX_KEY, "hour"]
    train_df = train_df.withColumns(
        {"hour": period_start("ts", HOUR), "label": col("collected").cast("double")}
    )
    weights = train_df.groupBy(*burst_key).agg((1 / sqrt(count("*"))).alias("weight"))
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.01, maxIter=25, tol=1e-4
    )
    model = estimator.fit(broadcast_or_salted_join(train_df, weights, burst_key))
    return model.transform(forecast_df).select(
        *PARCEL_KEY, "collected", vector_to_array("probability")[1].alias("probability")
    )
