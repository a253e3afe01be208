"""Schema definitions for tables shared across jobs."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

MESSAGES = (
    "msg_id string, seq bigint, arrived_at timestamp, stream_name string, "
    "msg_fields map<string,string>"
)
ATTEMPTS = (
    "attempt_id bigint, msg_id string, stream_name string, worker string, raw_event_type string, "
    "delivered_at timestamp, finished_at timestamp, latency_s double, status string, "
    "error_class string, error_message string"
)
WORKER_EVENTS = "worker string, stream_name string, happened_at timestamp, delta int"
INTAKE_LINES = (
    "line_id bigint, file_name string, received_at timestamp, line_text string"
)
DEAD_LETTERS = (
    "dlq_id string, original_stream string, original_id string, event_data string, "
    "error_message string, retry_count bigint, dead_lettered_at timestamp"
)
REPLAYS = "dlq_id string, new_id string, target_stream string, replayed_at timestamp"
REPLAY_REQUESTS = (
    "request_id bigint, dlq_id string, target_stream string, requested_at timestamp"
)
PARK_REQUESTS = (
    "request_id bigint, msg_id string, reason string, requested_at timestamp"
)
SINK_RESPONSES = "msg_id string, attempt int, error_class string, error_message string"
CLAIMS = "fingerprint string, claimed_at timestamp, expires_at timestamp"
RELEASES = "fingerprint string, released_at timestamp"
METRIC_SAMPLES = (
    "metric string, worker string, event_type string, error_type string, le string, "
    "scraped_at timestamp, sample_value double"
)
ALERT_RULES = (
    "rule_name string, metric string, reading string, range_s int, comparison string, "
    "threshold double, hold_s int, severity string"
)
PROCESSED = (
    "msg_id string, output_stream string, event_id string, event_type string, data string, "
    "source string, source_timestamp string, metadata string, category string, priority string, "
    "data_size_bytes bigint, processed_at timestamp"
)
FLAT_MESSAGES = "msg_id string, output_stream string, msg_fields map<string,string>"
OUTCOMES = (
    "msg_id string, stream_name string, arrived_at timestamp, raw_event_type string, "
    "outcome string, error_type string"
)

# Sort keys for the message log and for each message's delivery attempts.
LOG_ORDER = ("arrived_at", "seq", "msg_id")
ATTEMPT_ORDER = ("delivered_at", "attempt_id")


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong data type."""


@cache
def parse_schema(schema: str) -> StructType:
    """Parse a DDL schema string into a ``StructType``."""
    return StructType.fromDDL(schema)


def column_names(schema: str) -> list[str]:
    """Return the column names in a DDL schema string."""
    return parse_schema(schema).fieldNames()


def require_schema(df: DataFrame, schema: str) -> DataFrame:
    """Validate ``df`` and select the columns in ``schema``. Raises a ``SchemaError`` listing every mismatch."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString() for field in parse_schema(schema)
    }
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaError("; ".join(mismatches))
    return df.select(*expected_types)
