"""Transform raw messages into events: normalize, filter, validate and enrich.

Every step works row by row without a shuffle, in both batch and streaming. A bad message gets an
outcome and a reason; it never fails the job. Column expressions are cached per set of rules,
since a stream applies them to every micro-batch.
"""

from __future__ import annotations

from functools import lru_cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace import schemas
from millrace.functions.binding import prevent_inlining
from millrace.functions.clock import format_iso_timestamp
from millrace.functions.fields import (
    category,
    is_blank,
    metadata_json,
    priority,
    snake_case,
    resolve_standard_field,
    type_label,
)
from millrace.settings import DEFAULT_RULES, EventRules

SUCCESS = "success"
DUPLICATE = "duplicate"
FILTERED = "filtered"
DEAD_LETTERED = "dead_lettered"

NOISE = "noise"
EMPTY = "empty"

ENRICHED_COLUMNS = ("category", "priority", "data_size_bytes", "processed_at")

# Downstream consumers depend on this error message and stream suffix.
MISSING_FIELDS_ERROR = "Transformed event missing required fields: [%s]"
OUTPUT_STREAM_SUFFIX = "-processed"

# Long string columns that hold a raw field's value unchanged.
_VERBATIM_COLUMNS = ("data", "event_id", "source_timestamp")
_COMPACTED_FIELDS = "_abridged_fields"


@lru_cache
def _normalized_columns(rules: EventRules) -> dict[str, Column]:
    fields = F.col("msg_fields")
    columns = {
        name: resolve_standard_field(fields, name, rules) for name in rules.aliases
    }
    columns["event_type"] = prevent_inlining(snake_case(columns["event_type"]))
    return columns | {
        "metadata": metadata_json(fields, rules),
        "raw_event_type": type_label(fields),
    }


def normalize(messages: DataFrame, rules: EventRules = DEFAULT_RULES) -> DataFrame:
    """Resolve the aliases in ``msg_fields`` to standard columns and collect the other fields into ``metadata``.

    ``raw_event_type`` preserves the original type, which metrics use as their label.
    """
    return messages.withColumns(_normalized_columns(rules))


def skip_reason(rules: EventRules = DEFAULT_RULES) -> Column:
    """Return the reason to filter out a normalized event, or null if it should be processed."""
    event_type = F.col("event_type")
    is_empty = is_blank(event_type) & is_blank(F.col("data"))
    return F.when(event_type.isin(*rules.noise_types), NOISE).when(is_empty, EMPTY)


def validation_error(rules: EventRules = DEFAULT_RULES) -> Column:
    """Return an error listing a normalized event's missing required columns, or null if none are missing."""
    missing = F.concat_ws(
        ", ", *(F.when(F.isnull(name), f"'{name}'") for name in rules.required)
    )
    return F.when(missing != "", F.format_string(MISSING_FIELDS_ERROR, missing))


@lru_cache
def _outcome_columns(rules: EventRules) -> dict[str, Column]:
    filter_reason = skip_reason(rules)
    error = validation_error(rules)
    is_incomplete = reduce(or_, map(F.isnull, rules.required), F.lit(False))
    outcome = F.when(filter_reason.isNotNull(), FILTERED).when(
        is_incomplete, DEAD_LETTERED
    )
    return {
        "outcome": outcome.otherwise(SUCCESS),
        "reason": F.coalesce(filter_reason, error),
    }


def filter_and_validate(
    events: DataFrame, rules: EventRules = DEFAULT_RULES
) -> DataFrame:
    """Add an ``outcome`` to each normalized event, and a ``reason`` if it is filtered or invalid."""
    return events.withColumns(_outcome_columns(rules))


@lru_cache
def _classification_columns(rules: EventRules) -> dict[str, Column]:
    event_type = F.col("event_type")
    return {
        "category": category(event_type, rules),
        "priority": priority(event_type, rules),
    }


def enrich(
    events: DataFrame, rules: EventRules = DEFAULT_RULES, clock: Column | None = None
) -> DataFrame:
    """Add category, priority, payload size and processing timestamp to successful events.

    Despite its name, ``data_size_bytes`` counts characters, as downstream consumers expect.
    """
    enriched_columns = _classification_columns(rules) | {
        "data_size_bytes": F.length("data").cast("bigint"),
        "processed_at": F.current_timestamp() if clock is None else clock,
    }
    is_success = F.col("outcome") == SUCCESS
    return events.withColumns(
        {name: F.when(is_success, value) for name, value in enriched_columns.items()}
    )


def transform(
    messages: DataFrame, rules: EventRules = DEFAULT_RULES, clock: Column | None = None
) -> DataFrame:
    """Normalize, filter, validate and enrich each message independently."""
    return enrich(filter_and_validate(normalize(messages, rules), rules), rules, clock)


def compact_fields(events: DataFrame) -> DataFrame:
    """Compact normalized events for storage, replacing raw values duplicated in a column with that column's index."""
    when_clauses = " ".join(
        f"WHEN {name} THEN '{index}'" for index, name in enumerate(_VERBATIM_COLUMNS)
    )
    compacted = F.expr(
        f"transform_values(msg_fields, (key, text) -> CASE text {when_clauses} ELSE '=' || text END)"
    )
    return events.withColumn(_COMPACTED_FIELDS, compacted).drop("msg_fields")


def restore_fields(events: DataFrame) -> DataFrame:
    """Restore the original ``msg_fields``. Events that were not compacted are returned unchanged."""
    if _COMPACTED_FIELDS not in events.columns:
        return events
    when_clauses = " ".join(
        f"WHEN '{index}' THEN {name}" for index, name in enumerate(_VERBATIM_COLUMNS)
    )
    value_sql = f"CASE text {when_clauses} ELSE string(substr(binary(text), 2)) END"
    restored = F.expr(
        f"transform_values({_COMPACTED_FIELDS}, (key, text) -> {value_sql})"
    )
    return events.withColumn("msg_fields", restored).drop(_COMPACTED_FIELDS)


def outcome_and_class_columns() -> list[Column | str]:
    """Return the columns for a transformed event's outcome and, on success, its type, category and priority."""
    accepted_type = F.when(F.col("outcome") == SUCCESS, F.col("event_type")).alias(
        "event_type"
    )
    return ["outcome", accepted_type, "category", "priority"]


def to_processed_rows(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Project successfully transformed events to the processed table's schema, plus any ``extra_columns``."""
    return (
        events.filter(F.col("outcome") == SUCCESS)
        .withColumn(
            "output_stream", F.concat("stream_name", F.lit(OUTPUT_STREAM_SUFFIX))
        )
        .select(*schemas.column_names(schemas.PROCESSED), *extra_columns)
    )


def flatten(processed: DataFrame) -> DataFrame:
    """Serialize processed events as messages with string-valued ``msg_fields``, omitting nulls."""
    envelope = ["msg_id", "output_stream"]
    string_columns = {
        name: F.col(name).cast("string")
        for name in processed.columns
        if name not in envelope
    }
    string_columns["processed_at"] = format_iso_timestamp("processed_at")
    fields = F.map_from_arrays(
        F.lit(list(string_columns)), F.array(*string_columns.values())
    )
    non_null_fields = F.map_filter(fields, lambda _, value: value.isNotNull())
    return processed.select(*envelope, non_null_fields.alias("msg_fields"))


def profile_event_types(
    messages: DataFrame, rules: EventRules = DEFAULT_RULES
) -> DataFrame:
    """Count messages per raw event type. Each distinct value is classified once, after aggregation."""
    return (
        messages.select(
            resolve_standard_field(F.col("msg_fields"), "event_type", rules).alias(
                "raw_type"
            )
        )
        .filter(F.col("raw_type").isNotNull())
        .groupBy("raw_type")
        .agg(F.count("*").alias("messages"))
        .withColumn("event_type", snake_case(F.col("raw_type")))
        .select(
            "raw_type",
            "event_type",
            category(F.col("event_type"), rules).alias("category"),
            priority(F.col("event_type"), rules).alias("priority"),
            "messages",
        )
    )
