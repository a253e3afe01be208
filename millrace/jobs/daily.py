"""Process the message log incrementally by UTC day, carrying deduplication claims forward between days."""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.clock import MICROS
from millrace.jobs.days import split_by_day
from millrace.jobs.outputs import transform_for_output, write_batch, write_together
from millrace.jobs.replay import releases_by_replay
from millrace.operators.claims import claims_made, flag_against_claims, with_fingerprint
from millrace.operators.routing import count_outcomes, apply_duplicate_outcome
from millrace.operators.sparse_joins import materialize_with_row_numbers
from millrace.scratch import temporary_folder
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.tables import AppendTable
from millrace.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

DAILY_RUNS = (
    "arrival_day date, messages bigint, duplicates bigint, filtered bigint, "
    "dead_lettered bigint, successes bigint, claims_kept bigint"
)

_BATCH_PREFIX = "day-"


def daily_runs_table(warehouse: Warehouse) -> AppendTable:
    """Return the table of outcome counts and retained claim counts for each processed day."""
    return warehouse.append_table("daily_runs", DAILY_RUNS)


def _day_start(day: date) -> datetime:
    return datetime.combine(day, time.min, UTC)


def _day_end(day: date) -> datetime:
    return _day_start(day) + timedelta(days=1)


def _last_finished_day(warehouse: Warehouse) -> date | None:
    days = [
        name.removeprefix(_BATCH_PREFIX)
        for name in warehouse.claims.batches()
        if name.startswith(_BATCH_PREFIX)
    ]
    return max(map(date.fromisoformat, days), default=None)


def _commit_day(
    routed_df: DataFrame, day: date, warehouse: Warehouse, with_replays: bool
) -> None:
    """Write a day's outputs and summary, then commit its claims last to mark the day as complete."""
    batch_id = f"{_BATCH_PREFIX}{day}"
    day_end = _day_end(day)
    unexpired_claims = warehouse.claims.outliving(int(day_end.timestamp()) * MICROS)
    claims = unexpired_claims.unionByName(
        claims_made(routed_df).filter(F.col("expires_at") > day_end)
    )
    # Deduplication is only needed with replays, since nothing else replaces an unexpired claim.
    if with_replays:
        claims = claims.groupBy("fingerprint").agg(
            *(F.max(name).alias(name) for name in ("claimed_at", "expires_at"))
        )
    with warehouse.claims.replacing(claims, batch_id) as retained_claim_count:
        summary = routed_df.agg(
            F.count("*").alias("messages"), *count_outcomes()
        ).withColumns(
            {"arrival_day": F.lit(day), "claims_kept": F.lit(retained_claim_count)}
        )
        write_together(
            warehouse.spark,
            lambda: write_batch(routed_df, warehouse, batch_id),
            lambda: daily_runs_table(warehouse).append(summary, batch_id),
        )
    logger.info("finished %s", day)


def process_new_days(
    messages: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    before: date | None = None,
) -> DataFrame:
    """Process each day after the last committed day, and return the summaries of all processed days.

    Each day is processed once, so pass today as ``before`` if the log is still growing. An interrupted day
    restarts from the same claims and skips tables it has already written. Day boundaries do not affect
    outcomes, so multiple pending days are routed in a single pass and then committed in order.
    """
    if last_committed_day := _last_finished_day(warehouse):
        messages = messages.filter(F.col("arrived_at") >= _day_end(last_committed_day))
    if before:
        messages = messages.filter(F.col("arrived_at") < _day_start(before))
    with temporary_folder(warehouse.spark):
        events = materialize_with_row_numbers(
            transform_for_output(with_fingerprint(messages), settings.rules), "events"
        )
        releases = releases_by_replay(messages, warehouse)
        claims = warehouse.claims.read()
        flagged_df = flag_against_claims(
            events, claims, settings.dedup_ttl_s, releases, with_claims_met=False
        )
        for day, routed_df in split_by_day(
            apply_duplicate_outcome(flagged_df), "arrived_at", "outcome"
        ).items():
            _commit_day(routed_df, day, warehouse, with_replays=releases is not None)
    return daily_runs_table(warehouse).read()
