"""Per-producer reports on data quality, schema drift and late-arriving data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.binding import prevent_inlining
from millrace.functions.clock import HOUR_S, parse_source_time, seconds_between, utc_day
from millrace.functions.fields import (
    has_alias_conflict,
    is_blank,
    resolve_standard_field,
)
from millrace.operators.routing import count_outcomes, route_projected
from millrace.operators.skew import with_preceding_aggregate
from millrace.operators.transform import SUCCESS
from millrace.schemas import LOG_ORDER
from millrace.scratch import materialize
from millrace.settings import DEFAULT_RULES, DEFAULT_SETTINGS, EventRules, Settings


def source_label(rules: EventRules = DEFAULT_RULES) -> Column:
    """Return a raw message's producer as ``source``, or the empty string if it is missing."""
    return F.coalesce(
        resolve_standard_field(F.col("msg_fields"), "source", rules), F.lit("")
    ).alias("source")


def compute_quality_by_source(
    messages: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count message outcomes, missing event ids and field alias conflicts per source."""
    routed = route_projected(
        messages,
        source_label(settings.rules),
        is_blank(F.col("event_id")).alias("lacks_id"),
        has_alias_conflict(F.col("msg_fields"), settings.rules).alias("has_conflict"),
        settings=settings,
    )
    return routed.groupBy("source").agg(
        F.count("*").alias("messages"),
        *count_outcomes(),
        (F.count_if(F.col("outcome") == SUCCESS) / F.count("*")).alias("success_share"),
        F.count_if("lacks_id").alias("without_id"),
        F.count_if("has_conflict").alias("alias_conflicts"),
    )


def detect_field_drift(
    messages: DataFrame, rules: EventRules = DEFAULT_RULES
) -> DataFrame:
    """Find the fields that each source added or removed between its consecutive active days."""
    field_names = F.map_keys(
        F.map_filter("msg_fields", lambda _, value: value.isNotNull())
    )
    field_counts = (
        messages.select(
            source_label(rules),
            utc_day("arrived_at").alias("day"),
            F.explode_outer(field_names).alias("field_name"),
        )
        .groupBy("source", "day", "field_name")
        .agg(F.count("*").alias("messages"))
    )
    field_counts = materialize(field_counts, "field-usage")
    source_window = Window.partitionBy("source").orderBy("day")
    adjacent_days = (
        field_counts.select("source", "day")
        .distinct()
        .withColumns(
            {
                "before": F.lag("day").over(source_window),
                "after": F.lead("day").over(source_window),
            }
        )
    )

    def build_candidate(drift: str, previous_day: str, arrival_day: str) -> Column:
        day_cols = F.col(previous_day).alias("previous_day"), F.col(arrival_day).alias(
            "arrival_day"
        )
        return F.struct(F.lit(drift).alias("drift"), *day_cols)

    drift_candidates = F.array(
        build_candidate("added", "before", "day"),
        build_candidate("removed", "day", "after"),
    )
    return (
        field_counts.join(adjacent_days, ["source", "day"])
        .select("source", "field_name", "messages", F.inline(drift_candidates))
        .dropna(subset=["field_name", "previous_day", "arrival_day"])
        .groupBy("source", "arrival_day", "field_name", "previous_day")
        .agg(
            F.max("drift").alias("drift"),
            F.max("messages").alias("messages"),
            F.count("*").alias("sides"),
        )
        .filter(F.col("sides") == 1)
        .drop("sides")
    )


def compute_lateness_by_source(
    messages: DataFrame, rules: EventRules = DEFAULT_RULES
) -> DataFrame:
    """Measure the lag from event time to arrival time and count out-of-order messages per source."""
    event_times = messages.select(
        source_label(rules),
        *LOG_ORDER,
        resolve_standard_field(F.col("msg_fields"), "source_timestamp", rules).alias(
            "sent_at"
        ),
    ).withColumn("sent_at", prevent_inlining(parse_source_time(F.col("sent_at"))))
    with_running_max = with_preceding_aggregate(
        materialize(event_times, "source-times"),
        "newest_before",
        F.max,
        F.col("sent_at"),
        keys=["source"],
        order=LOG_ORDER,
    )
    lag_s = seconds_between("sent_at", "arrived_at")
    return with_running_max.groupBy("source").agg(
        F.count("*").alias("messages"),
        F.count("sent_at").alias("readable"),
        F.count_if(lag_s < 0).alias("ahead"),
        F.count_if(lag_s > HOUR_S).alias("late_over_1h"),
        F.max(lag_s).alias("max_lag_s"),
        F.count_if(F.col("sent_at") < F.col("newest_before")).alias("out_of_order"),
    )
