"""Write invalid and permanently failed messages to the dead-letter queue (DLQ)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.attempts import error_type, event_type
from millrace.operators.dead_letters import (
    build_entries,
    find_terminal_failures,
    build_invalid_event_entries,
)
from millrace.operators.dedup import drop_duplicates
from millrace.operators.transform import DEAD_LETTERED, transform
from millrace.scratch import cached, materialize, temporary_folder
from millrace.settings import DEFAULT_RETRY, DEFAULT_SETTINGS, RetryPolicy, Settings
from millrace.sources.warehouse import Warehouse


def dead_letter_invalid(
    messages: DataFrame, warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate invalid events, append them to the DLQ, and return the entries added by this run."""
    dlq = warehouse.dead_letters
    with temporary_folder(warehouse.spark):
        invalid = transform(messages, settings.rules).filter(
            F.col("outcome") == DEAD_LETTERED
        )
        entries = build_invalid_event_entries(
            drop_duplicates(materialize(invalid, "invalid"), settings.dedup_ttl_s)
        )
        return dlq.read(dlq.append_unseen(entries, "dlq_id"))


def dead_letter_permanent_failures(
    attempts: DataFrame,
    messages: DataFrame,
    warehouse: Warehouse,
    policy: RetryPolicy = DEFAULT_RETRY,
) -> DataFrame:
    """Append permanently failed messages to the DLQ and return the entries added by this run.

    Messages already in the DLQ are skipped. Outcomes are recorded only after the DLQ write,
    so a crash between the two writes loses no data.
    """
    dlq = warehouse.dead_letters
    with cached(find_terminal_failures(attempts, messages, policy)) as failed:
        entries = build_entries(
            failed, F.col("error_message"), F.col("failures"), F.col("dead_lettered_at")
        )
        batch = dlq.append_unseen(entries, "original_id")
        outcomes = failed.withColumns(
            {
                "raw_event_type": event_type(),
                "outcome": F.lit(DEAD_LETTERED),
                "error_type": error_type(policy),
            }
        )
        warehouse.outcomes.append_unseen(outcomes, "msg_id")
    return dlq.read(batch)
