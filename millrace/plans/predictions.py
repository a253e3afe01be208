"""Queries that fit models to historical data. Predictive models are evaluated on holdout days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.fields import is_blank
from millrace.models import (
    anomalies,
    arrivals,
    error_clusters,
    failure_risk,
    type_inference,
)
from millrace.models.holdout import holdout_start_s
from millrace.operators.transform import normalize
from millrace.scratch import scratch_folder
from millrace.sources.catalog import read_messages, read_table, read_tables

HOLDOUT_DAYS = 2


def _is_holdout(messages: DataFrame) -> Column:
    return F.col("arrived_at") >= F.timestamp_seconds(
        F.lit(holdout_start_s(messages, HOLDOUT_DAYS))
    )


def predict_delivery_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted first-attempt failure probability and actual label for messages in the last two days."""
    messages = read_messages(spark, data_dir)
    is_held_out = _is_holdout(messages)
    labels = failure_risk.label_first_attempts(
        read_table(spark, data_dir, "delivery_attempts")
    )
    train_df = messages.filter(~is_held_out).join(labels, "msg_id")
    model = failure_risk.train(train_df, scratch_folder(spark, "failure-model").uri)
    scored = failure_risk.score(messages.filter(is_held_out), model)
    return scored.join(labels, "msg_id", "left").select(
        "msg_id", "failed", "failure_probability"
    )


def infer_missing_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing event types, also scoring labeled events from the last two days for validation."""
    messages = read_messages(spark, data_dir)
    events = normalize(messages).filter(~is_blank(F.col("data")))
    needs_prediction = is_blank(F.col("event_type")) | _is_holdout(messages)
    return type_inference.predict_event_types(
        events.filter(needs_prediction),
        type_inference.train(events.filter(~needs_prediction)),
    )


def forecast_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the day-ahead forecast with actual hourly arrivals per stream for the last day."""
    messages = read_table(spark, data_dir, "stream_messages")
    return arrivals.forecast_day(messages, holdout_start_s(messages, days=1))


def detect_metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of anomalous backlog, error rate or latency, flagging those missed by the static alert rules."""
    return anomalies.find_anomalies(read_table(spark, data_dir, "metric_samples"))


def cluster_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize attempt and dead-letter errors into templates and cluster them by likely cause."""
    attempts, dead_letters = read_tables(
        spark, data_dir, "delivery_attempts", "dead_letters"
    )
    return error_clusters.cluster_errors(
        error_clusters.extract_errors(attempts, dead_letters)
    )
