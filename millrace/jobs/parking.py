"""Park messages in the dead-letter queue (DLQ) at an operator's request.

As with replays, decisions are persisted first and all later steps are idempotent, so each run also
completes any interrupted run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace import schemas
from millrace.functions.fields import type_label
from millrace.jobs.replay import NOT_FOUND
from millrace.operators.dead_letters import entry_columns
from millrace.operators.skew import top_n_per_key, materialize_and_join
from millrace.operators.transform import DEAD_LETTERED
from millrace.scratch import materialize, temporary_folder
from millrace.sources.tables import AppendTable
from millrace.sources.warehouse import Warehouse

PARKED = "parked"
ALREADY_DEAD_LETTERED = "already_dead_lettered"

DECISIONS = (
    f"request_id bigint, msg_id string, status string, {schemas.DEAD_LETTERS}, "
    "arrived_at timestamp, raw_event_type string"
)


def _decisions_table(warehouse: Warehouse) -> AppendTable:
    return warehouse.append_table("park_decisions", DECISIONS)


def evaluate_park_requests(
    requests: DataFrame, messages: DataFrame, dlq_entries: DataFrame
) -> DataFrame:
    """Assign each request a ``status``. The first request per message also gets a DLQ entry if none exists."""
    first_requests = materialize(
        top_n_per_key(requests, ["msg_id"], ["requested_at", "request_id"], 1),
        "first-orders",
    )
    matched = materialize(messages.join(first_requests, "msg_id"), "ordered-messages")
    approved = matched.join(
        dlq_entries.selectExpr("original_id AS msg_id").distinct(),
        "msg_id",
        "left_anti",
    ).select(
        "request_id",
        *entry_columns(F.col("reason"), F.lit(0), F.current_timestamp()),
        "arrived_at",
        type_label(F.col("msg_fields")).alias("raw_event_type"),
    )
    flagged_requests = materialize_and_join(
        requests,
        matched.select("msg_id", F.lit(True).alias("is_known")),
        ["msg_id"],
        "request_id",
    )
    status = (
        F.when(F.isnotnull("dlq_id"), PARKED)
        .when(F.col("is_known"), ALREADY_DEAD_LETTERED)
        .otherwise(NOT_FOUND)
    )
    return flagged_requests.join(approved, "request_id", "left").withColumn(
        "status", status
    )


def park(requests: DataFrame, messages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Apply park requests to ``messages`` idempotently and return the decision for each request.

    A parked message's outcome is recorded after its DLQ entry is written, unless it already has an outcome.
    """
    decisions = _decisions_table(warehouse)
    dlq = warehouse.dead_letters

    def read_approved() -> DataFrame:
        return decisions.read().filter(F.col("status") == PARKED)

    with temporary_folder(warehouse.spark):
        queued_ids = (
            dlq.read()
            .select("original_id")
            .union(read_approved().select("original_id"))
        )
        decisions.append(
            evaluate_park_requests(
                decisions.unseen(requests, "request_id"), messages, queued_ids
            )
        )
    dlq.append_unseen(read_approved(), "dlq_id")
    warehouse.parked.append_unseen(read_approved(), "msg_id")
    outcome_columns = {
        "stream_name": F.col("original_stream"),
        "outcome": F.lit(DEAD_LETTERED),
        "error_type": F.lit(None),
    }
    warehouse.outcomes.append_unseen(
        read_approved().withColumns(outcome_columns), "msg_id"
    )
    results = decisions.read().join(requests, "request_id", "left_semi")
    return results.drop("original_id", "arrived_at", "raw_event_type")


def park_ids(
    msg_ids: Sequence[str], reason: str, messages: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Park messages by ID. Generated request IDs are negative to avoid colliding with those in a request table."""
    (min_request_id,) = (
        _decisions_table(warehouse)
        .read()
        .agg(F.least(F.min("request_id"), F.lit(0)))
        .first()
    )
    requests = [
        (request_id, msg_id, reason, None)
        for request_id, msg_id in enumerate(msg_ids, min_request_id - len(msg_ids))
    ]
    return park(
        warehouse.spark.createDataFrame(requests, schemas.PARK_REQUESTS),
        messages,
        warehouse,
    )
