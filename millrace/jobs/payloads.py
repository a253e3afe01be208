"""Load the payloads of processed events into typed tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.jobs.days import split_by_day
from millrace.jobs.outputs import write_together
from millrace.operators.payloads import (
    PAYLOAD_SCHEMAS,
    VALID,
    validate_payloads,
    combine_order_states,
    extract_order_changes,
    extract_typed_payloads,
)
from millrace.scratch import materialize, temporary_folder
from millrace.sources.tables import KeyedTable
from millrace.sources.warehouse import Warehouse

_POSITION = "arrived_at: timestamp, seq: bigint, msg_id: string"
ORDER_STATES = (
    f"order_id string, creation struct<{_POSITION}, amount: double>, "
    f"last_status struct<{_POSITION}, status: string>, updates bigint, last_seen_at timestamp"
)


def split_payloads(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write valid payloads to ``payloads_<type>``, quarantine the rest, and return the validation results.

    Payloads are parsed once and sorted by event type within each file, so each table's write can
    skip the other types. Reruns are idempotent.
    """
    columns = ["msg_id", "arrived_at", "event_type", "verdict", "bad_members"]
    is_valid = F.col("verdict") == VALID
    validated = validate_payloads(events).select(
        *columns,
        F.when(is_valid, F.col("members")).alias("members"),
        F.when(~is_valid, F.col("data")).alias("data"),
    )
    validated = materialize(validated.sortWithinPartitions("event_type"), "payloads")
    outputs = {
        f"payloads_{event_type}": extract_typed_payloads(validated, event_type)
        for event_type in PAYLOAD_SCHEMAS
    }
    outputs["quarantined_payloads"] = validated.filter(~is_valid).select(
        *columns, "data"
    )
    writes = [
        partial(
            warehouse.append_table(table_name, df.schema).append_unseen, df, "msg_id"
        )
        for table_name, df in outputs.items()
    ]
    write_together(warehouse.spark, *writes)
    return validated.select("msg_id", "event_type", "verdict", "bad_members")


def _orders_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed_table("orders", ORDER_STATES, ["order_id"])


def merge_orders(changes: DataFrame, warehouse: Warehouse, batch: str) -> None:
    """Upsert a named batch from ``extract_order_changes`` into ``orders``, unless it was already applied.

    Only orders affected by the batch are read and written.
    """
    orders = _orders_table(warehouse)
    orders.upsert(
        combine_order_states(orders.read(keys=changes).unionByName(changes)), batch
    )


def current_orders(warehouse: Warehouse) -> DataFrame:
    """Return each order's creation time, amount, latest status, update count and last-seen time."""
    return (
        _orders_table(warehouse)
        .read()
        .select(
            "order_id",
            F.col("creation.arrived_at").alias("created_at"),
            "creation.amount",
            "last_status.status",
            "updates",
            "last_seen_at",
        )
    )


def merge_orders_by_day(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge complete days of accepted events, one batch per day, and return the current orders."""
    with temporary_folder(warehouse.spark):
        for day, changes in split_by_day(
            extract_order_changes(events), "last_seen_at"
        ).items():
            merge_orders(changes, warehouse, f"day-{day}")
    return current_orders(warehouse)
