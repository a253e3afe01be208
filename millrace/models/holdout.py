"""Time-based train/test split, so that models are evaluated on unseen days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.clock import DAY_S, period_number


def holdout_start_s(messages: DataFrame, days: int) -> int:
    """Return the start, in epoch seconds, of the last ``days`` UTC days that have arrivals."""
    latest_days = (
        messages.select(period_number("arrived_at", DAY_S).alias("day"))
        .distinct()
        .orderBy(F.desc("day"))
        .limit(days)
    )
    return min((row.day for row in latest_days.collect()), default=0) * DAY_S
