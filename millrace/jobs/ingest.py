"""Ingest JSON lines from producers into a stream, quarantining malformed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.binding import prevent_inlining
from millrace.functions.fields import resolve_standard_field
from millrace.functions.json_text import (
    is_json,
    json_members,
    member_string,
    members_as_fields,
)
from millrace.jobs.outputs import write_together
from millrace.scratch import cached
from millrace.settings import DEFAULT_RULES, DEFAULT_STREAM, EventRules
from millrace.sources.line_files import read_line_files
from millrace.sources.warehouse import Warehouse

ACCEPTED = "accepted"
BLANK = "blank"
QUARANTINED = "quarantined"

LINE_KEY = ("file_name", "line_id")
QUARANTINE = "file_name string, line_id bigint, received_at timestamp, line_text string, reason string"
RECEIPTS = (
    "file_name string, line_id bigint, status string, field_count bigint, "
    "raw_type string, event_id string"
)


def parse_lines(lines: DataFrame, rules: EventRules = DEFAULT_RULES) -> DataFrame:
    """Add each line's ``status``, its ``msg_fields`` if accepted, and a ``reason`` if quarantined."""
    text = F.col("line_text")
    members = F.col("members")
    has_fields = F.exists(F.map_values(members), lambda member: member.isNotNull())
    is_blank = text.isNull() | (F.btrim(text, F.lit(" \t\r\n")) == "")
    quarantine_reason = (
        F.when(members.isNotNull(), "the object has no fields")
        .when(is_json(text), "not a JSON object")
        .otherwise("not valid JSON")
    )
    return (
        lines.withColumn("members", prevent_inlining(json_members(text)))
        .withColumn(
            "status",
            F.when(is_blank, BLANK).when(has_fields, ACCEPTED).otherwise(QUARANTINED),
        )
        .withColumn(
            "msg_fields",
            F.when(F.col("status") == ACCEPTED, members_as_fields(members)),
        )
        .withColumns(
            {
                "reason": F.when(F.col("status") == QUARANTINED, quarantine_reason),
                "field_count": F.array_size(F.map_keys("msg_fields")).cast("bigint"),
                "raw_type": member_string(
                    resolve_standard_field(members, "event_type", rules)
                ),
                "event_id": member_string(
                    resolve_standard_field(members, "event_id", rules)
                ),
            }
        )
        .drop("members")
    )


def ingest_lines(
    lines: DataFrame,
    warehouse: Warehouse,
    stream: str = DEFAULT_STREAM,
    rules: EventRules = DEFAULT_RULES,
) -> DataFrame:
    """Append valid lines to ``stream``, quarantine malformed ones, and return the new receipts.

    Lines are keyed by file name and line ID, and receipts are written last. Lines that already have
    a receipt are skipped, so reloading the same files adds no rows and returns an empty result.
    """
    receipts = warehouse.append_table("intake_receipts", RECEIPTS)
    quarantine = warehouse.append_table("quarantined_lines", QUARANTINE)
    with cached(parse_lines(receipts.unseen(lines, *LINE_KEY), rules)) as parsed:
        messages = parsed.filter(F.col("status") == ACCEPTED).select(
            F.concat_ws(":", *LINE_KEY).alias("msg_id"),
            F.col("line_id").alias("seq"),
            F.col("received_at").alias("arrived_at"),
            F.lit(stream).alias("stream_name"),
            "msg_fields",
        )
        malformed = parsed.filter(F.col("status") == QUARANTINED)
        write_together(
            warehouse.spark,
            lambda: warehouse.messages.append_unseen(messages, "msg_id"),
            lambda: quarantine.append_unseen(malformed, *LINE_KEY),
        )
        return receipts.read(receipts.append(parsed))


def ingest_files(
    path: str,
    warehouse: Warehouse,
    stream: str = DEFAULT_STREAM,
    rules: EventRules = DEFAULT_RULES,
) -> DataFrame:
    """Read the JSON Lines files at ``path`` and ingest them with ``ingest_lines``."""
    return ingest_lines(
        read_line_files(warehouse.spark, path), warehouse, stream, rules
    )
