"""Entry points for the forecasting, clustering, scoring and placement models."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from postroom.functions.times import DAY, HOUR
from postroom.models import behaviour, collection, impersonation, load, placement
from postroom.operators.relay import RelayLog
from postroom.sources.inputs import FRAMES, RELAYS

FORECAST_DAY = datetime(2025, 3, 12, tzinfo=timezone.utc)


def collection_forecast(
    spark: SparkSession, data_dir: str, day: datetime = FORECAST_DAY
) -> DataFrame:
    """Predict the probability of collection within an hour for queued parcels whose one-hour window falls within ``day``."""
    return collection.forecast_collection(
        RelayLog.of(FRAMES.load(spark, data_dir)), day, day + DAY - HOUR
    )


def relay_load_forecast(
    spark: SparkSession, data_dir: str, day: datetime = FORECAST_DAY
) -> DataFrame:
    """Forecast each relay's new connections per hour on ``day`` from the previous two days."""
    return load.forecast_opens(FRAMES.load(spark, data_dir), day)


def user_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into five clusters by usage pattern."""
    return behaviour.cluster_users(FRAMES.load(spark, data_dir))


def impersonation_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the likelihood of impersonation for each use of a user name on a connection."""
    return impersonation.score_visits(RelayLog.of(FRAMES.load(spark, data_dir)))


def relay_placement_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign up to three relays per user, co-locating users who exchange messages while balancing load."""
    return placement.plan_placement(
        FRAMES.load(spark, data_dir), RELAYS.load(spark, data_dir)
    )
