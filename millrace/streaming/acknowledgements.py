"""Report messages that no worker acknowledged before their deadline.

The job manages its own state instead of using a stream-stream join. Spark loses per-stream watermarks
on restart, which blocks all output until both streams receive new data, and it drops late messages.
This job persists each stream's progress and never drops a message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.clock import period_number, add_seconds
from millrace.operators.attempts import is_ok
from millrace.scratch import cached
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.tables import AppendTable, KeyedTable
from millrace.sources.warehouse import Warehouse
from millrace.streaming.batches import start_batches

ACK_TIMEOUT_S = 300

OVERDUE = "msg_id string, stream_name string, arrived_at timestamp, deadline timestamp"

# State holds pending messages, acks that may still match a message, and one row with a null ID
# that tracks the maximum event time of each stream.
_STATE = f"{OVERDUE}, acked_at timestamp"


def overdue_table(warehouse: Warehouse) -> AppendTable:
    """Return the table of messages that were not acknowledged by their deadline."""
    return warehouse.append_table("overdue_messages", OVERDUE)


def _state_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed_table("ack_watch_state", _STATE, ["msg_id", "acked_at"])


def _select_messages(state_df: DataFrame) -> DataFrame:
    return state_df.filter("deadline IS NOT NULL").drop("acked_at")


def _get_boundary_acks(state_df: DataFrame, timeout_s: int) -> DataFrame:
    """Return the first and last ack per message in each tumbling window of ``timeout_s`` seconds.

    Any interval of that length that contains an ack also contains one of these. Dropping the rest
    prevents a repeatedly acknowledged message from becoming a hot key.
    """
    return (
        state_df.filter("msg_id IS NOT NULL AND acked_at IS NOT NULL")
        .groupBy(
            F.col("msg_id").alias("acked_id"), period_number("acked_at", timeout_s)
        )
        .agg(F.expr("array_distinct(array(min(acked_at), max(acked_at))) AS ends"))
        .select("acked_id", F.explode("ends").alias("acked_at"))
    )


def start_ack_monitor(
    messages: DataFrame,
    attempts: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    timeout_s: int = ACK_TIMEOUT_S,
    max_lateness_s: int = 60,
) -> StreamingQuery:
    """Append unacknowledged messages to the overdue table once the ack watermark passes their deadline.

    Either stream may run ahead of the other, and each may be out of order by up to ``max_lateness_s``.
    """
    state_table = _state_table(warehouse)

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        with cached(state_table.read().unionByName(batch_df)) as state_df:
            progress_df = state_df.agg(
                F.max("arrived_at").alias("arrived_at"),
                F.max("acked_at").alias("acked_at"),
            )

            def is_before_watermark(time_column: str, watermark_column: str) -> Column:
                max_event_time = progress_df.select(watermark_column).scalar()
                return (
                    add_seconds(time_column, max_lateness_s) < max_event_time
                ).eqNullSafe(True)

            acks_df = _get_boundary_acks(state_df, timeout_s)
            is_acked_in_time = F.expr(
                "acked_id = msg_id AND acked_at BETWEEN arrived_at AND deadline"
            )
            unacked_df = _select_messages(state_df).join(
                acks_df, is_acked_in_time, "left_anti"
            )
            is_overdue = is_before_watermark("deadline", "acked_at")
            overdue_table(warehouse).append(unacked_df.filter(is_overdue), batch)
            early_acks_df = acks_df.filter(
                ~is_before_watermark("acked_at", "arrived_at")
            ).toDF("msg_id", "acked_at")
            pending_df = unacked_df.filter(~is_overdue).unionByName(
                early_acks_df, allowMissingColumns=True
            )
            state_table.replace(
                pending_df.unionByName(progress_df, allowMissingColumns=True), batch
            )

    deadline = add_seconds("arrived_at", timeout_s).alias("deadline")
    events_df = messages.select(
        "msg_id", "stream_name", "arrived_at", deadline
    ).unionByName(
        attempts.filter(is_ok()).selectExpr("msg_id", "finished_at AS acked_at"),
        allowMissingColumns=True,
    )
    return start_batches(
        events_df,
        "ack-watch",
        process_batch,
        written_last=state_table,
        warehouse=warehouse,
        settings=settings,
    )


def finalize_ack_monitor(warehouse: Warehouse) -> DataFrame:
    """Mark all pending messages as overdue after the input has ended, and return all overdue messages."""
    overdue = overdue_table(warehouse)
    overdue.append_unseen(_select_messages(_state_table(warehouse).read()), "msg_id")
    return overdue.read()
