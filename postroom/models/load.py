"""Forecast each relay's hourly connection count for the next day."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    create_map,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
)

from postroom.functions.times import (
    DAY,
    HOUR,
    timestamp_literal,
    to_micros,
    micros_between,
)
from postroom.scratch import materialize

HOURS_PER_DAY = 24

# Smoothing kernel by hour offset, since open counts in adjacent hours are correlated.
SMOOTHING_WEIGHTS = {-1: 0.25, 0: 0.5, 1: 0.25}

# The open count at which a relay's own seasonality and the global seasonality have equal weight.
SEASONALITY_PRIOR_OPENS = 10_000


def forecast_opens(
    frames: DataFrame, start: datetime, history_days: int = 2
) -> DataFrame:
    """Forecast each relay's connection opens for the 24 hours from ``start``, using the preceding days.

    The relay's mean daily total is distributed over a blend of its own and the global hourly
    seasonality. ``baseline_opens`` is the hourly mean, and ``actual_opens`` is the logged count.
    """
    hour, opens = col("hour"), col("opens")
    in_range = (col("ts") >= timestamp_literal(start - history_days * DAY)) & (
        col("ts") < timestamp_literal(start + DAY)
    )
    hourly_opens = (
        frames.filter((col("kind") == "open") & in_range)
        .groupBy(
            "relay_id",
            floor(
                micros_between(timestamp_literal(start), "ts") / to_micros(HOUR)
            ).alias("hour"),
        )
        .agg(count_distinct("seq").alias("opens"))
    )
    hourly_opens = materialize(hourly_opens)
    history = hourly_opens.filter(hour < 0)

    kernel = create_map(
        *(lit(value) for entry in SMOOTHING_WEIGHTS.items() for value in entry)
    )
    seasonality = (
        history.select("*", explode(kernel).alias("offset", "weight"))
        .groupBy(
            "relay_id", pmod(hour + col("offset"), lit(HOURS_PER_DAY)).alias("hour")
        )
        .agg(F.sum(opens * col("weight")).alias("smoothed"))
    )
    relay_totals = history.groupBy("relay_id").agg(F.sum(opens).alias("seen"))
    relay_hours = (
        relay_totals.withColumn(
            "hour", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1).cast("bigint")))
        )
        .join(seasonality, ["relay_id", "hour"], "left")
        .join(hourly_opens, ["relay_id", "hour"], "left")
        .fillna(0)
    )

    # Each window partition holds only one row per relay.
    hour_window = Window.partitionBy("hour")
    total_opens = col("seen")
    global_share = F.sum("smoothed").over(hour_window) / F.sum(total_opens).over(
        hour_window
    )
    blended_share = (col("smoothed") + SEASONALITY_PRIOR_OPENS * global_share) / (
        total_opens + SEASONALITY_PRIOR_OPENS
    )
    return relay_hours.select(
        "relay_id",
        timestamp_micros(
            unix_micros(timestamp_literal(start)) + hour * to_micros(HOUR)
        ).alias("hour_start"),
        opens.alias("actual_opens"),
        (total_opens / (history_days * HOURS_PER_DAY)).alias("baseline_opens"),
        (blended_share * total_opens / history_days).alias("predicted_opens"),
    )
