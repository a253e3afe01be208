"""Queries on the data quality, schema and business content of producer messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.payloads import merge_orders_by_day, split_payloads
from millrace.operators import payloads, producers
from millrace.operators.routing import (
    get_accepted_projected,
    get_accepted_events,
    compute_payload_size_percentiles,
)
from millrace.sources.catalog import read_messages, read_table
from millrace.sources.warehouse import Warehouse


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, noise, invalid events, missing IDs and conflicting fields per producer."""
    return producers.compute_quality_by_source(read_messages(spark, data_dir))


def field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: the days on which a producer starts or stops sending a field."""
    return producers.detect_field_drift(read_table(spark, data_dir, "stream_messages"))


def source_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late and how far out of order each producer's events arrive."""
    return producers.compute_lateness_by_source(read_messages(spark, data_dir))


def payload_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payload size percentiles per event type for accepted events."""
    return compute_payload_size_percentiles(
        get_accepted_projected(
            read_messages(spark, data_dir), "event_type", "data_size_bytes"
        )
    )


def payload_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload fields and their JSON types for each event type."""
    events = get_accepted_projected(
        read_messages(spark, data_dir), "event_type", payloads.payload_field_types()
    )
    return payloads.profile_payload_fields(events)


def split_typed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the payloads of the nine known event types and load each type into a typed table."""
    events = get_accepted_events(
        read_messages(spark, data_dir), event_types=payloads.PAYLOAD_SCHEMAS
    )
    return split_payloads(events, Warehouse.scratch(spark, "payloads"))


def order_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert order events in daily batches into a table of each order's current state."""
    events = get_accepted_events(
        read_messages(spark, data_dir), event_types=payloads.ORDER_TYPES
    )
    return merge_orders_by_day(events, Warehouse.scratch(spark, "orders"))


def payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate received payments and aggregate them by day and currency."""
    events = get_accepted_events(
        read_messages(spark, data_dir), event_types=payloads.PAYMENT_TYPES
    )
    return payloads.aggregate_daily_payments(events)


def pageview_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each browsing session's time span, depth, visits, and entry and exit pages."""
    events = get_accepted_events(
        read_messages(spark, data_dir), event_types=payloads.PAGEVIEW_TYPES
    )
    return payloads.aggregate_browsing_sessions(events)
