"""Recover messages left unfinished by a crashed worker."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.functions.fingerprint import content_key
from millrace.jobs.history import find_content_matches, find_historical_duplicates
from millrace.jobs.outputs import write_unseen
from millrace.operators.dedup import with_duplicates
from millrace.operators.reconcile import find_abandoned_deliveries
from millrace.operators.routing import apply_duplicate_outcome
from millrace.operators.transform import transform
from millrace.scratch import materialize
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.warehouse import Warehouse


def recover(
    messages: DataFrame,
    attempts: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Reprocess delivered but unfinished messages and return them with their routing outcomes.

    Deduplication runs against the full message log, so a message is never flagged as a duplicate of its own
    interrupted attempt. Messages with a recorded outcome are skipped, so a rerun returns no rows.
    """
    abandoned = warehouse.outcomes.unseen(
        find_abandoned_deliveries(attempts, settings.retry), "msg_id"
    )
    pending = messages.join(materialize(abandoned, "abandoned"), "msg_id").withColumn(
        "content", content_key()
    )
    pending = materialize(transform(pending, settings.rules), "pending")
    duplicates = find_historical_duplicates(
        find_content_matches(pending, messages), warehouse, settings.dedup_ttl_s
    )
    recovered = apply_duplicate_outcome(
        with_duplicates(pending, duplicates, settings.dedup_ttl_s)
    )
    if not pending.isEmpty():
        write_unseen(recovered, warehouse)
    return recovered
