"""Streaming totals, error rates and retry states from the attempt log, which has late and duplicate rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.clock import TICK_S, add_seconds
from millrace.operators.attempts import (
    ended_at,
    error_type,
    is_completed,
    is_failure,
    is_ok,
    is_success_with_valid_latency,
)
from millrace.operators.retries import (
    POLICY_COLUMNS,
    WAITING,
    backoff_s,
    counted_attempts,
)
from millrace.operators.samples import RATE_RANGE_S
from millrace.schemas import ATTEMPT_ORDER
from millrace.scratch import cached, materialize
from millrace.settings import DEFAULT_SETTINGS, RetryPolicy, Settings
from millrace.sources.tables import KeyedTable
from millrace.sources.warehouse import Warehouse
from millrace.streaming.batches import start_batches

TICK_TOTALS = (
    "worker string, tick timestamp, ok_attempts bigint, failed_attempts bigint, "
    "observations bigint, latency_sum_s double"
)
ERROR_RATES = "stream_name string, error_type string, tick timestamp, errors bigint, errors_per_s double"
RETRY_STATES = "msg_id string, failures bigint, state string, changed_at timestamp, next_attempt_at timestamp"
COUNTED_ATTEMPTS = "attempt_id bigint, msg_id string, delivered_at timestamp, finished_at timestamp, status string, error_class string"


def _deduplicate_finished_attempts(
    attempts: DataFrame, max_lateness: str | None, *columns: Column | str
) -> DataFrame:
    """Select ``columns`` from finished attempts, keeping only the first occurrence of each attempt.

    Streaming ``dropDuplicates`` shuffles every row, so a heavily duplicated attempt would cause skew.
    To avoid this, each task deduplicates its Arrow batches locally first.
    """

    def deduplicate_locally(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            _, first_indices = np.unique(
                record_batch["attempt_id"].to_numpy(), return_index=True
            )
            yield record_batch.take(first_indices)

    finished_df = attempts.filter(F.isnotnull("finished_at")).select(
        "attempt_id", "finished_at", *columns
    )
    finished_df = finished_df.mapInArrow(deduplicate_locally, finished_df.schema)
    if max_lateness is not None:
        finished_df = finished_df.withWatermark("finished_at", max_lateness)
    return finished_df.dropDuplicates(["attempt_id", "finished_at"])


def _start_upserts(
    updates: DataFrame,
    job_name: str,
    table: KeyedTable,
    warehouse: Warehouse,
    settings: Settings,
) -> StreamingQuery:
    return start_batches(
        updates,
        job_name,
        table.upsert,
        written_last=table,
        warehouse=warehouse,
        settings=settings,
        output_mode="update",
        keeps_much_state=True,
    )


def tick_totals_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of success counts, failure counts and processing time per worker and tick."""
    return warehouse.keyed_table("tick_totals", TICK_TOTALS, ["worker", "tick"])


def start_tick_totals(
    attempts: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts per-tick totals, updating earlier ticks when late rows arrive.

    By default there is no watermark, so all late rows count and state grows without bound. Setting
    ``max_lateness`` (e.g. ``"2 days"``) bounds the state but drops rows that arrive later than that.
    """
    latency_s = F.when(is_success_with_valid_latency(), F.col("latency_s"))
    totals_df = (
        _deduplicate_finished_attempts(
            attempts.filter(is_completed()),
            max_lateness,
            "worker",
            "status",
            "latency_s",
        )
        .groupBy("worker", F.window("finished_at", f"{TICK_S} seconds"))
        .agg(
            F.count_if(is_ok()).alias("ok_attempts"),
            F.count_if(is_failure()).alias("failed_attempts"),
            F.count(latency_s).alias("observations"),
            F.sum(F.coalesce(latency_s, F.lit(0.0))).alias("latency_sum_s"),
        )
        .withColumn("tick", F.col("window.end"))
    )
    return _start_upserts(
        totals_df, "tick-totals", tick_totals_table(warehouse), warehouse, settings
    )


def error_rates_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of error rates per stream and error type over the five minutes before each tick."""
    return warehouse.keyed_table(
        "error_rates", ERROR_RATES, ["stream_name", "error_type", "tick"]
    )


def start_error_rates(
    attempts: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts sliding-window error rates. See ``start_tick_totals`` for ``max_lateness``."""
    sliding_window = F.window(
        "finished_at", f"{RATE_RANGE_S} seconds", f"{TICK_S} seconds"
    )
    rates_df = (
        _deduplicate_finished_attempts(
            attempts.filter(is_failure()),
            max_lateness,
            "stream_name",
            error_type(settings.retry),
        )
        .groupBy("stream_name", "error_type", sliding_window)
        .agg(F.count("*").alias("errors"))
        .withColumns(
            {
                "tick": F.col("window.end"),
                "errors_per_s": F.col("errors") / RATE_RANGE_S,
            }
        )
    )
    return _start_upserts(
        rates_df, "error-rates", error_rates_table(warehouse), warehouse, settings
    )


def retry_states_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table holding the current retry state of each message with a logged failure."""
    return warehouse.keyed_table("retry_states", RETRY_STATES, ["msg_id"])


def _compute_retry_states(counted_df: DataFrame, policy: RetryPolicy) -> DataFrame:
    attempt_state = F.struct(
        *ATTEMPT_ORDER, "failures", "state", ended_at().alias("changed_at")
    )
    retry_at = add_seconds("changed_at", backoff_s(F.col("failures"), policy))
    return (
        counted_df.groupBy("msg_id")
        .agg(F.max(attempt_state).alias("last"))
        .select("msg_id", "last.*")
        .withColumn("next_attempt_at", F.when(F.col("state") == WAITING, retry_at))
    )


def start_retry_tracker(
    attempts: DataFrame, warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
) -> StreamingQuery:
    """Start a query that tracks the retry state of each message.

    Each micro-batch is evaluated with the previously counted attempts, using the same retry policy as
    batch jobs, so duplicates and arrival order do not affect the result. Counted attempts are stored in
    a narrow append-only table, the only state written for a message that succeeds on its first attempt.
    """
    state_table = retry_states_table(warehouse)
    history_table = warehouse.append_table("counted_attempts", COUNTED_ATTEMPTS)

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        with cached(batch_df):
            previous_df = materialize(
                history_table.matching(batch_df, "msg_id"), "earlier-attempts"
            )
            combined_df = batch_df.unionByName(previous_df)
            counted_df = materialize(
                counted_attempts(combined_df, policy=settings.retry), "counted-attempts"
            )
            history_table.append(
                counted_df.join(previous_df, ["msg_id", "attempt_id"], "left_anti"),
                batch,
            )
            failing_df = counted_df.join(
                combined_df.filter(is_failure()).select("msg_id").distinct(),
                "msg_id",
                "left_semi",
            )
            state_table.upsert(_compute_retry_states(failing_df, settings.retry), batch)

    completed_df = attempts.filter(is_completed()).select("attempt_id", *POLICY_COLUMNS)
    return start_batches(
        completed_df,
        "retry-tracker",
        process_batch,
        written_last=state_table,
        warehouse=warehouse,
        settings=settings,
    )


def read_failing_messages(warehouse: Warehouse) -> DataFrame:
    """Return tracked messages with at least one failure counted by the retry policy."""
    return retry_states_table(warehouse).read().filter(F.col("failures") > 0)
