"""Write monitoring tables for dashboards and on-call tools. Each job returns the stored table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.clock import next_tick_number
from millrace.jobs.outputs import write_together
from millrace.operators import log_alerts
from millrace.operators.alert_rules import STANDARD_RULES, AlertRule
from millrace.operators.attempts import mark_if_unique, is_failure
from millrace.operators.metrics import METRIC_LABELS, compute_service_metrics
from millrace.operators.routing import route_projected
from millrace.operators.sample_alerts import (
    ALERT_KEY,
    evaluate_rules,
    rule_validation_error,
)
from millrace.operators.samples import (
    LABELS,
    SERIES_HOUR,
    build_incremental_rollup,
    build_hourly_rollup,
)
from millrace.operators.sketches import build_hourly_id_sketches, merge_id_sketches
from millrace.operators.workers import count_active_workers
from millrace.scratch import cached, materialize, temporary_folder
from millrace.settings import DEFAULT_RULES, DEFAULT_SETTINGS, EventRules, Settings
from millrace.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _overwrite_table(
    name: str, key: Sequence[str], rows: DataFrame, warehouse: Warehouse
) -> DataFrame:
    table = warehouse.keyed_table(name, rows.schema, key)
    table.replace(rows)
    return table.read()


def export_metrics(
    messages: DataFrame,
    attempts: DataFrame,
    worker_events: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Overwrite the ``metrics`` table with the current metrics for all workers."""
    with temporary_folder(warehouse.spark):
        outcomes = route_projected(messages, "raw_event_type", settings=settings)
        metrics = compute_service_metrics(
            messages, outcomes, attempts, worker_events, settings.retry
        )
        return _overwrite_table(
            "metrics", ["metric", *METRIC_LABELS], metrics, warehouse
        )


def monitor_worker(
    messages: DataFrame, warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rebuild ``metrics`` and the three alert tables from the worker's logs, and return the metrics.

    ``messages`` is the worker's input log; its unfinished messages make up the backlog.
    """
    attempts = mark_if_unique(warehouse.attempts.read())
    worker_events = warehouse.worker_events.read()
    with temporary_folder(warehouse.spark):
        # Failures are a small subset of the log, reused by the error alert, the error counter and the backlog.
        failures = materialize(
            attempts.filter(is_failure()).drop(
                "stream_name", "latency_s", "error_message"
            ),
            "failures",
        )
        alerts = [
            (
                "error_rate_alerts",
                [*LABELS, "tick"],
                log_alerts.evaluate_error_rate_alerts(failures, policy=settings.retry),
            ),
            (
                "latency_alerts",
                ["worker", "event_type", "tick"],
                log_alerts.evaluate_latency_alerts(attempts),
            ),
            (
                "worker_outages",
                ["stream_name", "active_since"],
                _extend_outages_to_now(worker_events, messages),
            ),
        ]
        write_together(
            warehouse.spark,
            *(partial(_overwrite_table, *alert, warehouse) for alert in alerts),
        )
        unparked = warehouse.parked.unseen(messages, "msg_id")
        metrics = compute_service_metrics(
            unparked,
            warehouse.outcomes.read(),
            attempts,
            worker_events,
            settings.retry,
            failures,
        )
        return _overwrite_table(
            "metrics", ["metric", *METRIC_LABELS], metrics, warehouse
        )


def _extend_outages_to_now(worker_events: DataFrame, messages: DataFrame) -> DataFrame:
    """Find outages, forward-filling each stream's worker count to now because stopped workers emit no events."""
    counts = count_active_workers(worker_events).select(
        "stream_name", "tick", "active_workers"
    )
    current_tick = F.greatest(
        next_tick_number(F.current_timestamp()), F.max("tick") + 1
    )
    current_counts = counts.groupBy("stream_name").agg(
        current_tick, F.max_by("active_workers", "tick")
    )
    return log_alerts.find_worker_outages(counts.union(current_counts), messages)


def record_alerts(
    samples: DataFrame,
    warehouse: Warehouse,
    rules: Sequence[AlertRule] = STANDARD_RULES,
) -> DataFrame:
    """Overwrite the ``alerts`` table with every tick at which an alert was pending or firing."""
    return _overwrite_table(
        "alerts", ALERT_KEY, evaluate_rules(samples, rules), warehouse
    )


def report_skipped_rules(rules: DataFrame) -> DataFrame:
    """Log a warning for each invalid rule, and return the rule names with their validation errors."""
    skipped = rules.select(
        "rule_name", rule_validation_error().alias("problem")
    ).filter(F.isnotnull("problem"))
    for rule in skipped.toLocalIterator():
        logger.warning("skipping alert rule %s: %s", rule.rule_name, rule.problem)
    return skipped


def downsample(samples: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert hourly rollups of ``samples`` into ``hourly_metrics``, leaving other hours unchanged.

    Runs are idempotent, and processing successive batches gives the same result as a single full run.
    """
    hourly_rollup = build_hourly_rollup(samples)
    table = warehouse.keyed_table("hourly_metrics", hourly_rollup.schema, SERIES_HOUR)
    with temporary_folder(warehouse.spark):
        table.upsert(
            build_incremental_rollup(samples, table.read())
            if table.batches()
            else hourly_rollup
        )
    return table.read().drop("first_at", "last_at")


def sketch_event_ids(
    messages: DataFrame,
    warehouse: Warehouse,
    rules: EventRules = DEFAULT_RULES,
    batch: str | None = None,
) -> DataFrame:
    """Merge ``messages`` into the hourly sketches in ``event_id_sketches``. Batches must not overlap.

    Each batch is applied only once. The batch name defaults to a digest of its message IDs.
    """
    if batch is None:
        batch = "ids-{}-{}".format(
            *messages.agg(F.count("*"), F.bit_xor(F.xxhash64("msg_id"))).first()
        )
    with cached(build_hourly_id_sketches(messages, rules)) as sketches:
        table = warehouse.keyed_table(
            "event_id_sketches", sketches.schema, ["hour_start"]
        )
        table.upsert(
            merge_id_sketches(table.read(keys=sketches).unionByName(sketches)), batch
        )
    return table.read()
