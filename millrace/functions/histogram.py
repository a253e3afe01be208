"""Cumulative histogram of processing latency, with quantile estimation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bucket upper bounds in seconds, formatted as they appear in the ``le`` label.
BUCKET_LABELS = (
    "0.001",
    "0.005",
    "0.01",
    "0.05",
    "0.1",
    "0.5",
    "1.0",
    "5.0",
    "10.0",
    "+Inf",
)


def bucket_column(label: str) -> str:
    """Return the column name for a bucket's cumulative count."""
    return f"bucket_{BUCKET_LABELS.index(label)}"


def count_buckets(
    latency_s: Column, labels: Sequence[str] = BUCKET_LABELS
) -> list[Column]:
    """Build one aggregate per bucket, counting latencies at or below its upper bound."""
    return [
        F.count_if(latency_s <= float(label)).alias(bucket_column(label))
        for label in labels
    ]


def bucket_quantile(quantile: float, labels: Sequence[str] = BUCKET_LABELS) -> Column:
    """Estimate a quantile by interpolating within the first bucket whose cumulative count reaches its rank.

    The result is capped at the last finite bound, and is null if there are no observations.
    """
    total_count = bucket_column(labels[-1])
    rank = f"{total_count} * {quantile}D"
    cases, lower, prev_count = [], 0.0, "0"
    for label in labels[:-1]:
        upper, count = float(label), bucket_column(label)
        interpolated = f"{lower}D + {upper - lower}D * ({rank} - {prev_count}) / ({count} - {prev_count})"
        cases.append(f"WHEN {count} >= {rank} THEN {interpolated}")
        lower, prev_count = upper, count
    return F.expr(
        f"CASE WHEN {total_count} <= 0 THEN NULL {' '.join(cases)} ELSE {lower}D END"
    )
