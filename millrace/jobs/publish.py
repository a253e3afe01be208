"""Publish the rows of a table as event messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.clock import format_iso_timestamp
from millrace.settings import DEFAULT_STREAM
from millrace.sources.warehouse import Warehouse

DEFAULT_SOURCE = "test-producer"


def build_envelope(
    df: DataFrame,
    source: str = DEFAULT_SOURCE,
    id_column: str = "event_id",
    type_column: str = "event_type",
    time_column: str = "ts",
) -> Column:
    """Build the message envelope as a map of five string fields, with the remaining columns as its JSON payload.

    Nulls are omitted, as are NaN and infinite values, which JSON cannot represent.
    """
    payload_columns = [
        (
            F.when(F.abs(name) < float("inf"), F.col(name)).alias(name)
            if dtype in ("float", "double")
            else name
        )
        for name, dtype in df.dtypes
        if name not in (id_column, type_column, time_column)
    ]
    fields = {
        "event_id": F.col(id_column).cast("string"),
        "event_type": F.col(type_column),
        "timestamp": format_iso_timestamp(time_column),
        "source": F.lit(source),
        "data": F.to_json(F.struct(*payload_columns), {"ignoreNullFields": "true"}),
    }
    envelope = F.map_from_arrays(F.lit(list(fields)), F.array(*fields.values()))
    return F.map_filter(envelope, lambda _, value: value.isNotNull())


def publish(
    df: DataFrame,
    warehouse: Warehouse,
    stream: str = DEFAULT_STREAM,
    fields: Column | None = None,
) -> DataFrame:
    """Append one message per row to ``stream`` and return the newly stored messages.

    ``fields`` defaults to ``build_envelope(df)``. The write is atomic.
    """
    fields = build_envelope(df) if fields is None else fields
    message_log = warehouse.messages
    messages = df.select(F.lit(stream).alias("stream_name"), fields.alias("msg_fields"))
    return message_log.read(
        message_log.extend(
            messages, msg_id=F.concat_ws("-", F.unix_millis("arrived_at"), "seq")
        )
    )
