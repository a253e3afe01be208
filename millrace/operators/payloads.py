"""JSON payloads of processed events: schema profiling and validation, plus order, payment and session aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.binding import prevent_inlining
from millrace.functions.clock import period_number, seconds_between, utc_day
from millrace.functions.json_text import (
    json_members,
    member_number,
    member_string,
    member_type,
)
from millrace.operators.skew import top_n_per_key
from millrace.schemas import LOG_ORDER
from millrace.scratch import materialize

# Required payload fields and their column types for each known event type.
PAYLOAD_SCHEMAS = {
    "user_signup": {"user_id": "string", "email": "string", "plan": "string"},
    "user_login": {"user_id": "string", "ip": "string", "method": "string"},
    "order_created": {"order_id": "string", "amount": "double", "items": "bigint"},
    "order_updated": {"order_id": "string", "status": "string"},
    "payment_received": {
        "payment_id": "string",
        "amount": "double",
        "currency": "string",
    },
    "payment_failed": {"payment_id": "string", "error": "string"},
    "system_alert": {"severity": "string", "message": "string"},
    "error_logged": {"level": "string", "service": "string", "message": "string"},
    "analytics_pageview": {"page": "string", "session_id": "string"},
}

VALID = "valid"
INVALID = "invalid"
UNREADABLE = "unreadable"

ORDER_TYPES = ("order_created", "order_updated")
PAYMENT_TYPES = ("payment_received",)
PAGEVIEW_TYPES = ("analytics_pageview", "user_pageview")
VISIT_GAP_S = 1_800
MAX_PAYMENT = 10**12


def parse_payloads(events: DataFrame, *event_types: str) -> DataFrame:
    """Parse ``data`` into a ``members`` map, filtering to ``event_types`` if any are given."""
    if event_types:
        events = events.filter(F.col("event_type").isin(*event_types))
    return events.withColumn("members", prevent_inlining(json_members(F.col("data"))))


def typed_payload_field(name: str, column_type: str = "string") -> Column:
    """Extract a payload field as a ``string``, ``double`` or ``bigint``; null if missing or of another type."""
    field = F.col("members")[name]
    if column_type == "string":
        return member_string(field).alias(name)
    number = member_number(field)
    if column_type == "bigint":
        number = F.when(number.rlike(r"\A-?[0-9]{1,18}\z"), number)
    return number.try_cast(column_type).alias(name)


def payload_field_types() -> Column:
    """Return the name and JSON type of each field in ``data`` as ``member_types``; null for non-object payloads."""
    return F.transform(
        F.map_entries(json_members(F.col("data"))),
        lambda entry: F.struct(
            entry["key"].alias("name"), member_type(entry["value"]).alias("type")
        ),
    ).alias("member_types")


def profile_payload_fields(events: DataFrame) -> DataFrame:
    """Report the frequency and first-seen time of each field name and type in ``member_types``, per event type."""
    # Append a null sentinel to each array to count total payloads in the same pass.
    counts = (
        events.select(
            "event_type",
            "arrived_at",
            F.explode(F.array_append("member_types", None)).alias("member"),
        )
        .groupBy(
            "event_type",
            F.col("member.name").alias("member_name"),
            F.col("member.type").alias("json_type"),
        )
        .agg(F.count("*").alias("events"), F.min("arrived_at").alias("first_seen_at"))
    )
    counts = materialize(counts, "member-counts")
    payload_totals = counts.filter(F.isnull("member_name")).select(
        "event_type", F.col("events").alias("payloads")
    )
    return (
        counts.filter(F.isnotnull("member_name"))
        .join(payload_totals, "event_type")
        .withColumn("type_share", F.col("events") / F.col("payloads"))
        .select(
            "event_type",
            "member_name",
            "json_type",
            "events",
            "type_share",
            "first_seen_at",
        )
    )


def validate_payloads(events: DataFrame) -> DataFrame:
    """Validate and return the events of known types, adding ``members``, ``verdict`` and ``bad_members``."""

    def list_invalid_fields(schema: dict[str, str]) -> Column:
        names = (
            F.when(F.isnull(typed_payload_field(name, schema[name])), name)
            for name in sorted(schema)
        )
        return F.concat_ws(",", *names)

    checks_by_type = [
        F.when(F.col("event_type") == event_type, list_invalid_fields(schema))
        for event_type, schema in PAYLOAD_SCHEMAS.items()
    ]
    errors = F.col("bad_members")
    return (
        parse_payloads(events, *PAYLOAD_SCHEMAS)
        .withColumn(
            "bad_members", F.when(F.isnotnull("members"), F.coalesce(*checks_by_type))
        )
        .withColumn(
            "verdict",
            F.when(errors.isNull(), UNREADABLE)
            .when(errors == "", VALID)
            .otherwise(INVALID),
        )
        .withColumn("bad_members", F.when(errors != "", errors))
    )


def extract_typed_payloads(validated: DataFrame, event_type: str) -> DataFrame:
    """Return the valid payloads of one event type, with one typed column per required field."""
    fields = [
        typed_payload_field(name, column_type)
        for name, column_type in PAYLOAD_SCHEMAS[event_type].items()
    ]
    valid = validated.filter(
        (F.col("event_type") == event_type) & (F.col("verdict") == VALID)
    )
    return valid.select("msg_id", "arrived_at", *fields)


def extract_order_changes(events: DataFrame) -> DataFrame:
    """Convert each order event into a partial order state that reflects only that event."""
    is_update = F.col("event_type") == "order_updated"
    status = typed_payload_field("status")
    return (
        parse_payloads(events, *ORDER_TYPES)
        .select(
            typed_payload_field("order_id"),
            F.when(
                ~is_update,
                F.struct(*LOG_ORDER, typed_payload_field("amount", "double")),
            ).alias("creation"),
            F.when(is_update & status.isNotNull(), F.struct(*LOG_ORDER, status)).alias(
                "last_status"
            ),
            is_update.cast("bigint").alias("updates"),
            F.col("arrived_at").alias("last_seen_at"),
        )
        .filter(F.isnotnull("order_id"))
    )


def combine_order_states(states: DataFrame) -> DataFrame:
    """Merge partial states into one row per order. States keep their log positions, so the merge is associative."""
    return states.groupBy("order_id").agg(
        F.min("creation").alias("creation"),
        F.max("last_status").alias("last_status"),
        F.sum("updates").alias("updates"),
        F.max("last_seen_at").alias("last_seen_at"),
    )


def aggregate_daily_payments(events: DataFrame) -> DataFrame:
    """Compute exact totals of received payments per day and currency, deduplicated by ``payment_id``."""
    raw_amount = member_number(F.col("members")["amount"])
    # Treat tiny amounts as zero: rounding a number such as 1e-999999999 as a decimal would stall a task for hours.
    amount = F.when(F.abs(raw_amount.try_cast("double")) < 0.001, "0").otherwise(
        raw_amount
    )
    payments = (
        parse_payloads(events, *PAYMENT_TYPES)
        .filter(F.abs(amount.try_cast("decimal(38,18)")) < MAX_PAYMENT)
        .select(
            *LOG_ORDER,
            typed_payload_field("payment_id"),
            typed_payload_field("currency"),
            amount.try_cast("decimal(28,2)").alias("amount"),
        )
        .dropna(subset=["payment_id", "currency"])
    )
    return (
        top_n_per_key(payments, ["payment_id"], LOG_ORDER, 1)
        .groupBy(
            utc_day("arrived_at").alias("arrival_day"),
            F.upper("currency").alias("currency"),
        )
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("total_amount"))
    )


def aggregate_browsing_sessions(
    events: DataFrame, gap_s: int = VISIT_GAP_S
) -> DataFrame:
    """Summarize each session: views, distinct pages, time span, entry and exit page, and visits split by inactivity.

    Views are pre-aggregated per page and per time bucket of ``gap_s`` seconds in one pass. An inactivity gap
    cannot fit inside a bucket, so only the buckets need sorting, even for a crawler's very long session.
    """
    views = (
        parse_payloads(events, *PAGEVIEW_TYPES)
        .select(
            *LOG_ORDER,
            typed_payload_field("session_id"),
            typed_payload_field("page"),
            period_number("arrived_at", gap_s).alias("stretch"),
        )
        .dropna(subset=["session_id", "page"])
        .withColumn("view", F.struct(*LOG_ORDER, "page"))
    )
    first_last_aggs = F.min("first").alias("first"), F.max("last").alias("last")
    time_buckets = (
        views.groupingSets(
            [("session_id", "stretch"), ("session_id", "page")],
            "session_id",
            "stretch",
            "page",
        )
        .agg(
            F.count("*").alias("views"),
            F.min("view").alias("first"),
            F.max("view").alias("last"),
        )
        .groupBy("session_id", "stretch")
        .agg(
            F.sum("views").alias("views"),
            F.count("page").alias("pages"),
            *first_last_aggs,
        )
    )
    session_window = Window.partitionBy("session_id").orderBy(
        F.asc_nulls_last("stretch")
    )
    idle_s = seconds_between(
        F.lag("last.arrived_at").over(session_window), "first.arrived_at"
    )
    return (
        time_buckets.withColumn("resumes", F.isnotnull("stretch") & (idle_s > gap_s))
        .groupBy("session_id")
        .agg(
            F.max("views").alias("views"),
            F.sum("pages").alias("distinct_pages"),
            (F.count_if("resumes") + 1).alias("visits"),
            F.min("first.arrived_at").alias("started_at"),
            F.max("last.arrived_at").alias("ended_at"),
            F.min("first")["page"].alias("entry_page"),
            F.max("last")["page"].alias("exit_page"),
        )
    )
