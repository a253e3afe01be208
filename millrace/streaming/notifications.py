"""Evaluate streaming backlog scrapes and emit one notification each time an alert fires or resolves."""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from millrace.functions.clock import TICK_S, next_tick_number, tick_time
from millrace.operators.alert_rules import BACKLOG_RULES, COMPARISONS, FIRING, AlertRule
from millrace.operators.metrics import BACKLOG_SIZE
from millrace.operators.samples import STALE_AFTER_S, filter_finite_samples
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.tables import AppendTable
from millrace.sources.warehouse import Warehouse
from millrace.streaming.batches import start_batches

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESOLVED = "resolved"

NOTIFICATIONS = (
    "alert string, worker string, tick timestamp, transition string, backlog double"
)

_TRANSITIONS = (
    "alert string, tick bigint, transition string, backlog double, worker string"
)
_SCRAPE_COLUMNS = ["tick", "at_us", "value"]
_TICK_MS = TICK_S * 1_000
_STALE_AFTER_TICKS = STALE_AFTER_S // TICK_S


class _AlertCondition(NamedTuple):
    alert: str
    compare: Callable[[float, float], bool]
    threshold: float
    hold_ticks: int


@dataclass
class _WorkerAlertState:
    """Per-worker state: the scrapes still needed for evaluation and the start tick of each active condition."""

    scrapes: list[list] = field(default_factory=list)
    run_starts: dict[str, int] = field(default_factory=dict)
    next_tick: float = -math.inf

    def add(self, chunk: pd.DataFrame) -> None:
        """Merge new scrapes, keeping the latest per tick and breaking ties by highest value."""
        merged = sorted(self.scrapes + chunk[_SCRAPE_COLUMNS].to_dict("split")["data"])
        self.scrapes = list({scrape[0]: scrape for scrape in merged}.values())

    def advance(
        self, watermark_tick: int, tests: Sequence[_AlertCondition]
    ) -> list[tuple]:
        """Evaluate ticks up to and including ``watermark_tick`` and return the alert transitions."""
        transitions = []
        for start, end, value in self._levels():
            start, end = max(start, self.next_tick), min(end, watermark_tick)
            if start <= end:
                transitions += filter(
                    None,
                    (self._apply(condition, start, end, value) for condition in tests),
                )
        self.scrapes = [
            scrape
            for scrape in self.scrapes
            if scrape[0] + _STALE_AFTER_TICKS > watermark_tick
        ]
        self.next_tick = watermark_tick + 1
        return transitions

    def _levels(self) -> Iterator[tuple[int, float, float | None]]:
        """Yield ``(start, end, value)`` for each scrape's fresh ticks, then for its stale ticks with value ``None``."""
        next_scrape_ticks = [scrape[0] for scrape in self.scrapes[1:]] + [math.inf]
        for (tick, _, value), next_scrape_tick in zip(self.scrapes, next_scrape_ticks):
            yield tick, min(tick + _STALE_AFTER_TICKS, next_scrape_tick) - 1, value
            yield tick + _STALE_AFTER_TICKS, next_scrape_tick - 1, None

    def _apply(
        self, condition: _AlertCondition, start: int, end: int, value: float | None
    ) -> tuple | None:
        if value is not None and condition.compare(value, condition.threshold):
            fires_at = (
                self.run_starts.setdefault(condition.alert, start)
                + condition.hold_ticks
            )
            return (
                (condition.alert, fires_at, FIRING, value)
                if start <= fires_at <= end
                else None
            )
        has_fired = (
            self.run_starts.pop(condition.alert, math.inf) + condition.hold_ticks
            < start
        )
        return (condition.alert, start, RESOLVED, value) if has_fired else None


def _latest_per_tick(chunks: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep each chunk's latest scrape per worker and tick before the shuffle to avoid hot keys."""
    for chunk in chunks:
        yield chunk.sort_values(_SCRAPE_COLUMNS).drop_duplicates(
            ["worker", "tick"], keep="last"
        )


def _evaluate_worker_alerts(
    tests: Sequence[_AlertCondition],
    key: tuple[str],
    chunks: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    alert_state = (
        _WorkerAlertState(**json.loads(state.get[0]))
        if state.exists
        else _WorkerAlertState()
    )
    if not state.hasTimedOut:
        for chunk in chunks:
            alert_state.add(chunk)
    transitions = alert_state.advance(state.getCurrentWatermarkMs() // _TICK_MS, tests)
    if alert_state.scrapes:
        state.update((json.dumps(vars(alert_state)),))
        state.setTimeoutTimestamp(alert_state.next_tick * _TICK_MS)
    else:
        state.remove()
    if transitions:
        columns = ["alert", "tick", "transition", "backlog"]
        yield pd.DataFrame(transitions, columns=columns).assign(worker=key[0])


def notifications_table(warehouse: Warehouse) -> AppendTable:
    """Return the table of firing and resolved alert notifications."""
    return warehouse.append_table("notifications", NOTIFICATIONS)


def start_backlog_notifications(
    samples: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    rules: Sequence[AlertRule] = BACKLOG_RULES,
    max_lateness: str = "1 minute",
) -> StreamingQuery:
    """Evaluate ``rules`` against each worker's backlog, preserving hold timers across restarts.

    A tick is evaluated once the watermark (delayed by ``max_lateness``) reaches it, so notifications are
    never retracted. If a worker stops reporting, its alerts resolve when its last scrape goes stale.
    """
    conditions = [
        _AlertCondition(
            rule.name,
            COMPARISONS[rule.comparison],
            rule.threshold,
            math.ceil(rule.hold_s / TICK_S),
        )
        for rule in rules
    ]
    scrapes_df = filter_finite_samples(
        samples.where(F.col("metric") == BACKLOG_SIZE)
    ).select(
        "worker",
        next_tick_number("scraped_at").alias("tick"),
        F.unix_micros("scraped_at").alias("at_us"),
        F.col("sample_value").alias("value"),
    )
    transitions_df = (
        scrapes_df.mapInPandas(_latest_per_tick, scrapes_df.schema)
        .withColumn("scraped_at", F.timestamp_micros("at_us"))
        .withWatermark("scraped_at", max_lateness)
        .groupBy("worker")
        .applyInPandasWithState(
            partial(_evaluate_worker_alerts, conditions),
            outputStructType=_TRANSITIONS,
            stateStructType="watch string",
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
        .withColumn("tick", tick_time("tick"))
    )
    table = notifications_table(warehouse)
    return start_batches(
        transitions_df,
        "notifications",
        table.append,
        written_last=table,
        warehouse=warehouse,
        settings=settings,
    )
