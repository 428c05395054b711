"""Detect connections that are likely impersonating a user to collect their parcels.

Relays do not authenticate user names. The model assumes that a legitimate user follows their own profile
while an impersonator follows the overall population, so each visit feature contributes a likelihood ratio.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    exp,
    floor,
    min_by,
    when,
)

from postroom.functions.times import utc_hour_of_day
from postroom.operators.presence import CONNECTION_KEY
from postroom.operators.relay import RelayLog
from postroom.operators.skew import broadcast_or_salted_join
from postroom.scratch import materialize
from postroom.session import run_concurrently

VISIT_KEY = [*CONNECTION_KEY, "user_name"]
VISIT_FEATURES = ("relay", "hours", "habit")
HOURS_PER_BLOCK = 4

# Assumed prior: 1% of visits are impersonations.
PRIOR_ODDS = 1 / 99

# Assumed likelihood ratio (impersonator vs. legitimate user) of switching from another user name.
SWITCH_ODDS = 100

# Pseudo-count that smooths each profile towards the population, so a short history is weak evidence.
PRIOR_VISITORS = 2


def extract_visits(log: RelayLog) -> DataFrame:
    """Return one row per connection and non-empty user name, with its ``visitor`` and features."""
    identify_frames = log.frames.filter(col("user_name") != "")
    visits = identify_frames.groupBy(*VISIT_KEY).agg(
        F.min("seq").alias("first_seq"),
        min_by("ts", "seq").alias("first_ts"),
        F.max("client_id").alias("client_id"),
        when(bool_or("is_parcel"), "sends")
        .when(count("*") > 1, "listens")
        .otherwise("polls")
        .alias("habit"),
    )
    visits = materialize(visits)
    first_seqs = visits.groupBy(*CONNECTION_KEY).agg(
        F.min("first_seq").alias("opening_seq")
    )
    return broadcast_or_salted_join(visits, first_seqs, CONNECTION_KEY).select(
        *VISIT_KEY,
        "first_ts",
        coalesce("client_id", concat_ws("/", *CONNECTION_KEY)).alias("visitor"),
        (col("first_seq") > col("opening_seq")).alias("switched"),
        col("relay_id").alias("relay"),
        floor(utc_hour_of_day("first_ts") / HOURS_PER_BLOCK)
        .cast("string")
        .alias("hours"),
        "habit",
    )


def with_log_likelihood_ratios(visits: DataFrame) -> DataFrame:
    """Add each feature's log-likelihood ratio of impersonator vs. legitimate user.

    A client process counts once regardless of reconnects and is excluded from the profile it is
    scored against (leave-one-out), so an impersonator's own visits cannot make it look legitimate.
    """
    visits = materialize(visits)
    feature_key = ["trait", "value"]
    feature_values = visits.unpivot(
        ["user_name", "visitor"], list(VISIT_FEATURES), *feature_key
    )
    profiles = materialize(
        feature_values.groupBy("user_name", *feature_key).agg(
            count_distinct("visitor").alias("alike")
        )
    )
    visitor_counts = materialize(
        visits.groupBy("user_name").agg(count_distinct("visitor").alias("visitors"))
    )
    population_counts = profiles.groupBy(*feature_key).agg(
        F.sum("alike").alias("all_alike")
    )

    population_prob = col("all_alike") / visitor_counts.agg(F.sum("visitors")).scalar()
    user_prob = (col("alike") - 1 + PRIOR_VISITORS * population_prob) / (
        col("visitors") - 1 + PRIOR_VISITORS
    )
    log_ratios = broadcast_or_salted_join(
        broadcast_or_salted_join(profiles, visitor_counts, ["user_name"]),
        population_counts,
        feature_key,
    )
    log_ratios = materialize(
        log_ratios.select(
            "user_name",
            *feature_key,
            F.log(population_prob / user_prob).alias("surprise"),
        )
    )
    for feature in VISIT_FEATURES:
        feature_ratios = (
            log_ratios.filter(col("trait") == feature)
            .drop("trait")
            .toDF("user_name", feature, f"{feature}_surprise")
        )
        visits = broadcast_or_salted_join(
            visits, feature_ratios, ["user_name", feature]
        )
    return visits


def score_visits(log: RelayLog) -> DataFrame:
    """Return each visit's impersonation ``score`` (0 to 1), log-likelihood ratios and received parcel count."""
    log = log.stored()
    visits, outcomes = run_concurrently(
        log.frames.sparkSession,
        lambda: with_log_likelihood_ratios(extract_visits(log)),
        lambda: log.outcomes,
    )
    drained_parcels = outcomes.filter(col("status") == "drained").select(
        "relay_id", "drain_conn_id", "recipient"
    )
    received_parcels = (
        log.live.select("relay_id", "to_conn_id", "recipient")
        .union(drained_parcels)
        .toDF(*VISIT_KEY)
    )
    parcel_counts = received_parcels.groupBy(*VISIT_KEY).agg(
        count("*").alias("parcels_received")
    )

    log_ratio_cols = [f"{feature}_surprise" for feature in VISIT_FEATURES]
    log_odds = sum(
        map(col, log_ratio_cols),
        col("switched").cast("int") * math.log(SWITCH_ODDS) + math.log(PRIOR_ODDS),
    )
    score = (1 / (1 + exp(-log_odds))).alias("score")
    joined_df = visits.join(parcel_counts, VISIT_KEY, "left").fillna(
        {"parcels_received": 0}
    )
    return joined_df.select(
        *VISIT_KEY,
        "first_ts",
        "habit",
        "switched",
        *log_ratio_cols,
        "parcels_received",
        score,
    )
