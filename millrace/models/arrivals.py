"""Forecast each stream's hourly arrivals for one day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.clock import DAY_S, HOUR_S, floor_div, period_number

# Per-day exponential decay of the weights used to estimate a stream's volume.
DAILY_DECAY = 0.95

# Message count at which a stream's own hourly seasonality has the same weight as the global seasonality.
SEASONALITY_PRIOR = 5_000


def forecast_day(messages: DataFrame, day_start_s: int) -> DataFrame:
    """Return the ``forecast`` based on prior days and the ``actual`` count per stream and hour of a UTC day.

    The forecast is the stream's recent daily volume times the hour's share of a day. A single stream's
    hourly counts are too sparse to estimate the shares, so they are shrunk towards the global shares.
    """
    hour_offset = period_number("arrived_at", HOUR_S) - day_start_s // HOUR_S
    days_ago = -floor_div(F.col("offset"), 24)
    is_history = F.col("offset") < 0

    def sum_or_zero(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    hourly = (
        messages.filter(
            F.col("arrived_at") < F.timestamp_seconds(F.lit(day_start_s + DAY_S))
        )
        .groupBy("stream_name", hour_offset.alias("offset"))
        .count()
        .groupBy("stream_name", F.pmod("offset", F.lit(24)).alias("hour"))
        .agg(
            sum_or_zero(
                F.when(is_history, F.col("count") * F.pow(DAILY_DECAY, days_ago - 1))
            ).alias("seen"),
            sum_or_zero(F.when(~is_history, F.col("count"))).alias("actual"),
            F.max(days_ago).alias("days"),
        )
    )
    stream_hours = (
        hourly.groupBy("stream_name")
        .agg(F.sum("seen").alias("stream_seen"), F.max("days").alias("days"))
        .filter(F.col("days") > 0)
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )
    # Safe to broadcast: there is one row per hour of the day regardless of input size.
    global_hourly = F.broadcast(
        hourly.groupBy("hour").agg(F.sum("seen").alias("fleet_seen"))
    )
    global_share = F.try_divide(
        "fleet_seen", F.sum("fleet_seen").over(Window.partitionBy("stream_name"))
    )
    smoothed_share = (F.col("seen") + SEASONALITY_PRIOR * global_share) / (
        F.col("stream_seen") + SEASONALITY_PRIOR
    )
    daily_volume = (
        F.col("stream_seen")
        * (1 - DAILY_DECAY)
        / (1 - F.pow(DAILY_DECAY, F.col("days")))
    )
    return (
        stream_hours.join(hourly.drop("days"), ["stream_name", "hour"], "left")
        .join(global_hourly, "hour", "left")
        .fillna(0, ["seen", "actual", "fleet_seen"])
        .select(
            "stream_name",
            F.timestamp_seconds(
                F.col("hour").cast("bigint") * HOUR_S + day_start_s
            ).alias("hour_start"),
            "actual",
            F.coalesce(daily_volume * smoothed_share, F.lit(0.0)).alias("forecast"),
        )
    )
