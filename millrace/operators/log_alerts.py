"""Standard alerts computed directly from the logs, so missed scrapes do not affect them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.clock import TICK_S, period_number, period_start, tick_time
from millrace.functions.histogram import BUCKET_LABELS, count_buckets
from millrace.operators.alert_rules import (
    BACKLOG_RULES,
    DLQ_GROWING,
    FIRING,
    HIGH_ERROR_RATE,
    HIGH_LATENCY,
    INACTIVE,
    NO_ACTIVE_WORKERS,
    PENDING,
    AlertRule,
    find_active_alerts,
    condition_holds,
    firing_tick,
    explode_rules,
)
from millrace.operators.attempts import (
    deduplicate_attempts,
    error_type,
    event_type,
    is_failure,
    is_success_with_valid_latency,
)
from millrace.operators.metrics import finish_tick_start
from millrace.operators.retries import final_failures
from millrace.operators.samples import LABELS, compute_trailing_quantiles
from millrace.operators.spans import (
    forward_fill_spans,
    compute_trailing_sums,
    with_run_start,
)
from millrace.settings import DEFAULT_RETRY, RetryPolicy

_WORKER_AND_TYPE = ("worker", "event_type")


def evaluate_error_rate_alerts(
    attempts: DataFrame,
    rule: AlertRule = HIGH_ERROR_RATE,
    policy: RetryPolicy = DEFAULT_RETRY,
) -> DataFrame:
    """Return the ticks where errors per second breach the threshold, per worker, event type and error type."""
    failures = attempts.filter(is_failure() & F.col("finished_at").isNotNull())
    counts = (
        deduplicate_attempts(
            failures, "worker", event_type(), error_type(policy), finish_tick_start()
        )
        .groupBy(*LABELS, "at")
        .count()
    )
    rate = (F.col("count") / rule.range_s).alias("alert_value")
    trailing_counts = compute_trailing_sums(counts, LABELS, ["count"], rule.range_s)
    return find_active_alerts(
        trailing_counts.select("*", rate, explode_rules([rule])), LABELS
    )


def evaluate_dead_letter_alerts(
    attempts: DataFrame,
    rule: AlertRule = DLQ_GROWING,
    policy: RetryPolicy = DEFAULT_RETRY,
) -> DataFrame:
    """Return the ticks where the trailing dead-letter count breaches the threshold, per worker and event type."""
    counts = (
        final_failures(attempts, "worker", event_type(), policy=policy)
        .groupBy(
            *_WORKER_AND_TYPE, period_start("dead_lettered_at", TICK_S).alias("at")
        )
        .agg(F.count("*").alias("alert_value"))
    )
    trailing_counts = compute_trailing_sums(
        counts, _WORKER_AND_TYPE, ["alert_value"], rule.range_s
    )
    return find_active_alerts(
        trailing_counts.select("*", explode_rules([rule])), _WORKER_AND_TYPE
    )


def evaluate_latency_alerts(
    attempts: DataFrame, rule: AlertRule = HIGH_LATENCY
) -> DataFrame:
    """Return the ticks where the histogram's p95 latency breaches the threshold, per worker and event type."""
    # A percentile above the threshold does not depend on how the buckets below it are divided.
    num_buckets_below = sum(
        float(label) <= rule.threshold for label in BUCKET_LABELS[1:]
    )
    bucket_labels = (
        BUCKET_LABELS[num_buckets_below:] if rule.comparison == ">" else BUCKET_LABELS
    )
    successes = attempts.filter(
        is_success_with_valid_latency() & F.col("finished_at").isNotNull()
    )
    counts = (
        deduplicate_attempts(
            successes, "worker", event_type(), finish_tick_start(), "latency_s"
        )
        .groupBy(*_WORKER_AND_TYPE, "at")
        .agg(*count_buckets(F.col("latency_s"), bucket_labels))
    )
    quantiles = compute_trailing_quantiles(
        counts, _WORKER_AND_TYPE, 0.95, rule.range_s, bucket_labels
    )
    quantiles = quantiles.withColumnRenamed("quantile", "alert_value")
    return find_active_alerts(
        quantiles.select("*", explode_rules([rule])), _WORKER_AND_TYPE
    )


def build_backlog_alert_history(
    flows: DataFrame, rules: Sequence[AlertRule] = BACKLOG_RULES
) -> DataFrame:
    """Return one row per period in which an alert on the total backlog of all streams stayed in the same state.

    Flows are first summed across streams per tick, so later steps scale only with the time range.
    """
    alert_window = Window.partitionBy("alert").orderBy("tick")
    backlog = (
        flows.groupBy("tick")
        .agg(F.sum(F.col("arrived") - F.col("finished")).alias("change"))
        .select("*", explode_rules(rules))
        .withColumn("alert_value", F.sum("change").over(alert_window))
    )
    spans = forward_fill_spans(
        backlog, ["alert"], F.max("tick").over(Window.partitionBy("alert"))
    )
    runs = with_run_start(
        spans.withColumn("holds", condition_holds()), ["alert", "holds"]
    )
    first = F.col("first_tick")
    last = F.col("last_tick")
    fires_at = firing_tick("run_start")

    def to_span(state: str, start: Column, end: Column) -> Column:
        return F.struct(
            F.lit(state).alias("state"), start.alias("begins"), end.alias("ends")
        )

    active = F.array(
        to_span(PENDING, first, F.least(last, fires_at - 1)),
        to_span(FIRING, F.greatest(first, fires_at), last),
    )
    return (
        runs.select(
            "*",
            F.inline(
                F.when(F.col("holds"), active).otherwise(
                    F.array(to_span(INACTIVE, first, last))
                )
            ),
        )
        .filter("begins <= ends")
        .groupBy("alert", "severity", "run_start", "state")
        .agg(
            tick_time(F.min("begins")).alias("first_tick"),
            tick_time(F.max("ends")).alias("last_tick"),
            F.max("alert_value").alias("peak_backlog"),
        )
        .select("alert", "first_tick", "last_tick", "severity", "state", "peak_backlog")
    )


def find_worker_outages(
    worker_counts: DataFrame, messages: DataFrame, rule: AlertRule = NO_ACTIVE_WORKERS
) -> DataFrame:
    """Return each period in which a stream had no active workers, with the number of messages that arrived.

    Arrivals are counted per tick and unioned into the stream's timeline to avoid a range join. Arrivals
    before the first outage of any stream cannot fall in one and are filtered out.
    """
    stream_window = Window.partitionBy("stream_name").orderBy("tick")
    is_idle = F.col("active_workers") == 0
    transitions = (
        worker_counts.withColumns(
            {"idle": is_idle, "was_idle": F.lag(is_idle).over(stream_window)}
        )
        .filter(~F.col("idle").eqNullSafe(F.col("was_idle")))
        .select("stream_name", "tick", "idle")
    )
    periods = forward_fill_spans(
        transitions, ["stream_name"], worker_counts.agg(F.max("tick")).scalar()
    ).select(
        "stream_name",
        F.col("first_tick").alias("tick"),
        F.struct("first_tick", "last_tick", "idle").alias("period"),
        F.lit(0).alias("count"),
    )
    # Filter on the stored column rather than the derived tick so predicate pushdown can skip older row groups.
    arrivals = (
        messages.filter(
            F.col("arrived_at")
            >= worker_counts.filter(is_idle).agg(tick_time(F.min("tick"))).scalar()
        )
        .groupBy("stream_name", period_number("arrived_at", TICK_S).alias("tick"))
        .count()
    )
    fires_at = firing_tick("first_tick")
    has_fired = fires_at <= F.col("last_tick")
    return (
        periods.unionByName(arrivals, allowMissingColumns=True)
        .withColumn("period", F.max("period").over(stream_window))
        .filter(F.col("period.idle") & (F.col("tick") <= F.col("period.last_tick")))
        .groupBy("stream_name", "period.first_tick", "period.last_tick")
        .agg(F.sum("count").alias("messages_arrived"))
        .select("*", explode_rules([rule]))
        .select(
            "stream_name",
            tick_time("first_tick").alias("active_since"),
            tick_time("last_tick").alias("last_tick"),
            F.when(has_fired, tick_time(fires_at)).alias("firing_since"),
            "alert",
            "severity",
            F.when(has_fired, FIRING).otherwise(PENDING).alias("state"),
            "messages_arrived",
        )
    )
