"""Archive finished messages to limit the size of the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace import schemas
from millrace.operators.attempts import OK
from millrace.operators.reconcile import mark_archivable
from millrace.scratch import materialize
from millrace.settings import DEFAULT_RETRY, RetryPolicy
from millrace.sources.warehouse import Warehouse


def trim(
    attempts: DataFrame, warehouse: Warehouse, policy: RetryPolicy = DEFAULT_RETRY
) -> DataFrame:
    """Move the messages before each stream's first unfinished message from the log to the archive.

    Returns per-stream counts. The archive is written before the log is trimmed, so a crash in between loses
    no data, and after a rerun each message is in exactly one of the two tables. Concurrent appends are safe.
    """
    is_archivable = F.col("is_archivable")
    messages, batches = warehouse.messages.snapshot()
    # Workers never consume parked messages, so treat them as acknowledged.
    parked = warehouse.parked.read().withColumn("status", F.lit(OK))
    flagged = mark_archivable(
        messages, attempts.unionByName(parked, allowMissingColumns=True), policy
    )
    first_retained = F.min(F.when(~is_archivable, F.struct(*schemas.LOG_ORDER)))
    counts = flagged.groupBy("stream_name").agg(
        F.count_if(is_archivable).alias("archived"),
        F.count_if(~is_archivable).alias("kept"),
        F.max("unfinished_in_stream").alias("unfinished"),
        first_retained["msg_id"].alias("first_kept_id"),
    )
    counts = materialize(counts, "trim-counts")
    retained = warehouse.archive.unseen(flagged.filter(~is_archivable), "msg_id")
    warehouse.archive.append_unseen(flagged.filter(is_archivable), "msg_id")
    warehouse.messages.keep_only(retained, batches)
    return counts
