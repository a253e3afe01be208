"""Compute latest values, counter increases, histogram quantiles and hourly rollups from scraped metric samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.clock import (
    HOUR_S,
    MICROS,
    TICK_S,
    floor_div,
    hour_start,
    period_start,
    next_tick_number,
)
from millrace.functions.histogram import BUCKET_LABELS, bucket_column, bucket_quantile
from millrace.operators.skew import join_materialized
from millrace.operators.spans import (
    explode_ticks,
    forward_fill_spans,
    compute_trailing_sums,
)
from millrace.scratch import materialize

LABELS = ("worker", "event_type", "error_type")
SERIES = ("metric", *LABELS, "le")
SERIES_HOUR = (*SERIES, "hour_start")

# Staleness timeout for a sample, and the lookback range for rate calculations.
STALE_AFTER_S = 300
RATE_RANGE_S = 300

_COUNTER_NAME_PATTERN = r"_(total|bucket|sum|count)\z"
_BURST_US = MICROS // 10


def filter_finite_samples(samples: DataFrame) -> DataFrame:
    """Drop samples whose value is null, NaN or infinite."""
    return samples.filter(F.abs("sample_value") < float("inf"))


def forward_fill_samples(samples: DataFrame) -> DataFrame:
    """Return spans that forward-fill each series' latest ``sample_value`` and ``scraped_at`` until it is stale."""
    latest_samples = (
        filter_finite_samples(samples)
        .groupBy(*SERIES, next_tick_number("scraped_at").alias("tick"))
        .agg(
            F.max_by("sample_value", "scraped_at").alias("sample_value"),
            F.max("scraped_at").alias("scraped_at"),
        )
    )
    return forward_fill_spans(
        latest_samples, SERIES, F.col("tick") + STALE_AFTER_S // TICK_S - 1
    )


def _counter_delta(previous: Column, current: Column) -> Column:
    """Return the counter's increase, treating a decrease as a reset to zero."""
    return F.when(current < previous, current).otherwise(current - previous)


def _null_safe_add(one: Column, other: Column) -> Column:
    return F.coalesce(one + other, one, other)


def _aggregate_bursts(samples: DataFrame) -> DataFrame:
    """Aggregate each series' distinct samples into one narrow row per 100 ms burst, summing the deltas within it."""
    values = F.col("values")
    deltas = F.transform(
        values, lambda value, i: _counter_delta(F.get(values, i - 1), value)
    )
    return (
        filter_finite_samples(samples)
        .groupBy(*SERIES, floor_div(F.unix_micros("scraped_at"), _BURST_US))
        .agg(
            F.expr(
                "sort_array(collect_set(struct(scraped_at AS at, sample_value AS value))) AS scrapes"
            )
        )
        .selectExpr(
            *SERIES,
            "scrapes[0].at AS at",
            "element_at(scrapes, -1).at AS last_at",
            "scrapes.value AS values",
        )
        .withColumns(
            {
                "samples": F.size(values),
                "first_value": values[0],
                "latest_value": F.element_at(values, -1),
                "min_value": F.array_min(values),
                "max_value": F.array_max(values),
                "step": F.aggregate(deltas, F.lit(None).cast("double"), _null_safe_add),
                "resets": F.size(
                    F.filter(values, lambda value, i: value < F.get(values, i - 1))
                ),
            }
        )
        .drop("values")
    )


def _with_inter_burst_deltas(bursts: DataFrame) -> DataFrame:
    """Add the delta from the previous burst to each burst's ``step``, and count any reset between them."""
    previous_value = F.col("previous")
    first_value = F.col("first_value")
    return (
        bursts.withColumn(
            "previous",
            F.lag("latest_value").over(Window.partitionBy(*SERIES).orderBy("at")),
        )
        .withColumn(
            "step",
            _null_safe_add(_counter_delta(previous_value, first_value), F.col("step")),
        )
        .withColumn(
            "resets",
            F.col("resets")
            + (first_value < previous_value).eqNullSafe(True).cast("int"),
        )
        .drop("previous", "first_value")
    )


def compute_counter_deltas(samples: DataFrame) -> DataFrame:
    """Return the first sample time (``at``) and counter delta (``step``) per series and non-empty 100 ms burst.

    A series' first sample has no delta. Regardless of scrape frequency, group size is bounded by the number
    of microseconds in 100 ms, and the per-series window processes only one narrow row per group.
    """
    return _with_inter_burst_deltas(_aggregate_bursts(samples))


def _sum_increases_per_tick(samples: DataFrame) -> DataFrame:
    return (
        compute_counter_deltas(samples)
        .filter(F.col("step").isNotNull())
        .groupBy(*SERIES, period_start("at", TICK_S).alias("at"))
        .agg(F.sum("step").alias("increase"))
    )


def compute_increases(samples: DataFrame, range_s: int) -> DataFrame:
    """Return spans with each counter's ``increase`` over the trailing range, without extrapolation."""
    return compute_trailing_sums(
        _sum_increases_per_tick(samples), SERIES, ["increase"], range_s
    )


def compute_counter_trends(samples: DataFrame) -> DataFrame:
    """Compute ``increase_1h`` and the per-second ``rate_5m`` for each non-histogram counter and ``tick`` number.

    The spans of both ranges are merged before exploding, so the tick grid is generated once and never shuffled.
    """
    counters = samples.filter(F.col("metric").endswith("_total") & (F.col("le") == ""))
    deltas = materialize(_sum_increases_per_tick(counters), "counter-steps")
    span = F.struct("last_tick", "increase")
    hourly_spans, recent_spans = (
        compute_trailing_sums(deltas, SERIES, ["increase"], range_s).select(
            *SERIES, "first_tick", span.alias(name)
        )
        for name, range_s in (("hourly", HOUR_S), ("recent", RATE_RANGE_S))
    )
    series_window = Window.partitionBy(*SERIES).orderBy("tick")
    merged_spans = (
        hourly_spans.unionByName(recent_spans, allowMissingColumns=True)
        .withColumnRenamed("first_tick", "tick")
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(series_window)
                for name in ("hourly", "recent")
            }
        )
    )
    spans = forward_fill_spans(merged_spans, SERIES, F.col("hourly.last_tick")).filter(
        "first_tick <= last_tick"
    )
    rate = F.when(
        F.col("tick") <= F.col("recent.last_tick"),
        F.col("recent.increase") / RATE_RANGE_S,
    )
    trend_columns = F.col("hourly.increase").alias("increase_1h"), rate.alias("rate_5m")
    return explode_ticks(spans).select("metric", *LABELS, "tick", *trend_columns)


def compute_histogram_quantiles(
    buckets: DataFrame, quantile: float, range_s: int = RATE_RANGE_S
) -> DataFrame:
    """Return spans with each histogram's ``observations`` count and ``quantile`` over the trailing range."""
    histogram_keys = ("metric", *LABELS)
    bucket_sums = [
        F.expr(f"sum(if(le = '{le}', step, 0)) AS {bucket_column(le)}")
        for le in BUCKET_LABELS
    ]
    deltas = (
        compute_counter_deltas(buckets.filter(F.col("le").isin(*BUCKET_LABELS)))
        .filter(F.col("step").isNotNull())
        .groupBy(*histogram_keys, period_start("at", TICK_S).alias("at"))
        .agg(*bucket_sums)
    )
    return compute_trailing_quantiles(deltas, histogram_keys, quantile, range_s)


def compute_trailing_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    quantile: float,
    range_s: int,
    labels: Sequence[str] = BUCKET_LABELS,
) -> DataFrame:
    """Return spans with ``observations`` and ``quantile`` from cumulative bucket counts timestamped by ``at``."""
    bucket_columns = [bucket_column(label) for label in labels]
    return (
        compute_trailing_sums(counts, keys, bucket_columns, range_s)
        .withColumns(
            {
                "observations": F.col(bucket_columns[-1]),
                "quantile": bucket_quantile(quantile, labels),
            }
        )
        .filter(F.col("observations") > 0)
        .drop(*bucket_columns)
    )


def _aggregate_by_hour(deltas: DataFrame) -> DataFrame:
    is_counter = F.col("metric").rlike(_COUNTER_NAME_PATTERN)
    return deltas.groupBy(*SERIES, hour_start("at").alias("hour_start")).agg(
        F.sum("samples").alias("samples"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.max_by("latest_value", "at").alias("latest_value"),
        F.when(is_counter, F.coalesce(F.sum("step"), F.lit(0.0))).alias("increase"),
        F.when(is_counter, F.sum("resets")).alias("resets"),
        F.min("at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def build_hourly_rollup(samples: DataFrame) -> DataFrame:
    """Aggregate samples to one row per series and hour, including the increase and reset count for counters."""
    return _aggregate_by_hour(compute_counter_deltas(samples))


def build_incremental_rollup(
    samples: DataFrame, existing_rollup: DataFrame
) -> DataFrame:
    """Return the rows to upsert into ``existing_rollup`` for a new batch of ``samples``.

    An hour is recomputed if the batch covers its entire recorded time range. Any other hour only adds samples
    later than its last one, and its latest value is the baseline for the next counter delta.
    """
    batch_bounds = filter_finite_samples(samples).groupBy(
        *SERIES, hour_start("scraped_at").alias("hour_start")
    )
    batch_bounds = batch_bounds.agg(
        F.min("scraped_at").alias("begins"), F.max("scraped_at").alias("ends")
    )
    existing_hours = existing_rollup.join(
        batch_bounds.select(*SERIES).distinct(), list(SERIES)
    ).join(batch_bounds, list(SERIES_HOUR), "left")
    retained_hours = existing_hours.filter(
        "begins IS NULL OR begins > first_at OR ends < last_at"
    ).select(*existing_rollup.columns)
    retained_hours = materialize(retained_hours, "standing-hours")

    high_water_marks = retained_hours.selectExpr(
        *SERIES_HOUR, "last_at AS counted_until"
    )
    joined_samples = join_materialized(
        samples.withColumn("hour_start", hour_start("scraped_at")),
        high_water_marks,
        SERIES_HOUR,
        "scraped_at",
    )
    bursts = _aggregate_bursts(
        joined_samples.filter("counted_until IS NULL OR scraped_at > counted_until")
    )
    baselines = retained_hours.selectExpr(*SERIES, "last_at AS at", "latest_value")
    batch_rollup = _aggregate_by_hour(
        _with_inter_burst_deltas(
            bursts.unionByName(baselines, allowMissingColumns=True)
        ).filter("samples IS NOT NULL")
    )
    return (
        batch_rollup.withColumn("is_new", F.lit(True))
        .unionByName(retained_hours, allowMissingColumns=True)
        .groupBy(*SERIES_HOUR)
        .agg(
            *(F.sum(name).alias(name) for name in ("samples", "increase", "resets")),
            *(F.min(name).alias(name) for name in ("min_value", "first_at")),
            *(F.max(name).alias(name) for name in ("max_value", "last_at", "is_new")),
            F.max_by("latest_value", "last_at").alias("latest_value"),
        )
        .filter("is_new")
        .drop("is_new")
    )
