"""Time series on the tick grid, represented as *spans* instead of one row per tick.

A span is an interval, from tick number ``first_tick`` to ``last_tick``, over which a series is constant.
Processing cost scales with the number of changes, not with the length of the grid or of a range.

Callers aggregate to one row per series and tick first. A window over a series is then bounded
at 5,760 ticks a day, however skewed the raw rows are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.clock import period_number, add_seconds, next_tick_number
from millrace.scratch import materialize

# A task sorts three rows per point, and holds several such sorts at once.
MAX_POINTS_PER_TASK = 100_000
_MIN_POINTS_PER_TASK = 5_000


def _choose_partition_count(points: DataFrame) -> int:
    count = points.count()
    cores = points.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(count / MAX_POINTS_PER_TASK),
        min(count // _MIN_POINTS_PER_TASK + 1, cores),
    )


def forward_fill_spans(
    points: DataFrame, keys: Sequence[str], max_tick: Column
) -> DataFrame:
    """Forward-fill each row into a span from its ``tick`` until the series' next row, capped at ``max_tick``."""
    next_tick = F.lead("tick").over(Window.partitionBy(*keys).orderBy("tick"))
    spans = points.withColumn("last_tick", F.least(next_tick - 1, max_tick))
    return spans.withColumnRenamed("tick", "first_tick")


def compute_trailing_sums(
    points: DataFrame, keys: Sequence[str], values: Sequence[str], range_s: Column | int
) -> DataFrame:
    """Return spans with the sums of ``values`` over the points whose ``at`` is in a tick's trailing range.

    The range includes its start and excludes the tick; ticks whose range is empty get no span.
    ``range_s`` may differ between series.

    Time is split into blocks as long as the range, so a range is always a suffix of one block
    plus a prefix of the next. Each part is a running sum with no subtraction, so rounding errors
    cannot accumulate. Each block of each series can run in a separate task. The points are
    materialized and counted first so that task count, rather than task size, grows with the input.
    """
    points = materialize(points, "points")
    block, tick = F.col("block"), F.col("first_tick")
    next_block = block + 1
    next_block_start = next_tick_number(F.timestamp_seconds(next_block * range_s))
    # A point enters the range in its own block, carries over to the start of the next block, and expires there.
    transitions = [
        (F.lit("enters"), block, next_tick_number("at")),
        (F.lit("stays"), next_block, next_block_start),
        (F.lit("leaves"), next_block, next_tick_number(add_seconds("at", range_s))),
    ]
    changes = F.stack(F.lit(len(transitions)), *chain(*transitions))
    block_window = Window.partitionBy(*keys, "block")
    prefix_window = block_window.orderBy(tick)
    suffix_window = block_window.orderBy(tick.desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def trailing_sum(name: str) -> Column:
        prefix_sum = F.expr(f"sum(if(role = 'enters', {name}, NULL))").over(
            prefix_window
        )
        suffix_sum = F.expr(f"sum(if(role = 'leaves', {name}, NULL))").over(
            suffix_window
        )
        return F.coalesce(prefix_sum + suffix_sum, prefix_sum, suffix_sum).alias(name)

    last_tick = F.coalesce(F.lead(tick).over(prefix_window), next_block_start) - 1
    return (
        points.withColumn("block", period_number("at", range_s))
        .select(*keys, *values, changes.alias("role", "block", "first_tick"))
        .repartition(_choose_partition_count(points), *keys, "block")
        .select(*keys, tick, last_tick.alias("last_tick"), *map(trailing_sum, values))
        .filter((F.col("last_tick") >= tick) & F.col(values[0]).isNotNull())
    )


def explode_ticks(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per ``tick`` number."""
    ticks = F.explode(F.sequence("first_tick", "last_tick"))
    return spans.withColumn("tick", ticks).drop("first_tick", "last_tick")


def with_run_start(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``run_start``, the first tick of the contiguous run that each span belongs to."""
    series_window = Window.partitionBy(*keys).orderBy("first_tick")
    is_contiguous = (F.lag("last_tick").over(series_window) + 1).eqNullSafe(
        F.col("first_tick")
    )
    with_starts = spans.withColumn(
        "run_start", F.when(~is_contiguous, F.col("first_tick"))
    )
    return with_starts.withColumn("run_start", F.max("run_start").over(series_window))


def merge_runs(spans: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Merge each run of contiguous spans into one span, computing ``aggregates`` over the run."""
    return (
        with_run_start(spans, keys)
        .groupBy(*keys, "run_start")
        .agg(F.max("last_tick").alias("last_tick"), *aggregates)
        .withColumnRenamed("run_start", "first_tick")
    )
