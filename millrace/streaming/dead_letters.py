"""Maintain a table of pending dead-letter queue (DLQ) entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace import schemas
from millrace.operators.dead_letters import get_pending_entries
from millrace.scratch import cached
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.tables import KeyedTable
from millrace.sources.warehouse import Warehouse
from millrace.streaming.batches import start_batches


def _live_dlq_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed_table("live_dead_letters", schemas.DEAD_LETTERS, ["dlq_id"])


def start_live_dlq(
    entries: DataFrame,
    replays: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Start a query that upserts new DLQ entries and deletes replayed ones, regardless of arrival order.

    Only pending entries are stored in full. A narrow table of replayed IDs filters out entries that arrive
    after their replay.
    """
    dlq_table = _live_dlq_table(warehouse)
    replayed_table = warehouse.append_table("replayed_ids", "dlq_id string")

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        with cached(batch_df) as changes_df:
            dlq_table.delete(
                replayed_table.read(
                    replayed_table.append(
                        changes_df.filter("deleted").select("dlq_id").distinct(), batch
                    )
                )
            )
            inserts_df = changes_df.filter("not deleted")
            dlq_table.upsert(
                get_pending_entries(
                    inserts_df, replayed_table.matching(inserts_df, "dlq_id")
                ),
                batch,
            )

    events_df = entries.withColumn("deleted", F.lit(False)).unionByName(
        replays.select("dlq_id", F.lit(True).alias("deleted")), allowMissingColumns=True
    )
    return start_batches(
        events_df,
        "live-queue",
        process_batch,
        written_last=dlq_table,
        warehouse=warehouse,
        settings=settings,
    )


def read_pending_entries(warehouse: Warehouse) -> DataFrame:
    """Return the ingested DLQ entries that have not been replayed."""
    return _live_dlq_table(warehouse).read()
