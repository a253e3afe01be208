"""Evaluate the models on held-out days and on synthetic cases with known results."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import pandas as pd
import pytest

from millrace import schemas
from millrace.models.anomalies import find_anomalies
from millrace.models.error_clusters import cluster_errors, extract_errors
from millrace.plans import predictions
from tests import awkward_tables
from tests.brute_force import Tables, group_by, select_fields
from tests.helpers import HOUR, assert_same_rows, at, make_df, collect_records


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def test_failure_model_meets_auc_threshold_on_held_out_days(spark, large_dir):
    scored = pd.DataFrame(
        collect_records(predictions.predict_delivery_failure(spark, large_dir))
    )
    assert scored["failure_probability"].between(0, 1).all()
    labelled = scored.dropna()
    ranks = labelled["failure_probability"].rank()
    failed = labelled["failed"].astype(bool)
    roc_auc = (ranks[failed].mean() - (failed.sum() + 1) / 2) / (~failed).sum()
    assert roc_auc >= 0.8


def test_type_inference_meets_accuracy_threshold_on_held_out_days(spark, sample_dir):
    actual = collect_records(predictions.infer_missing_types(spark, sample_dir))
    label_matches = [
        row["suggested_type"] == row["known_type"]
        for row in actual
        if row["known_type"]
    ]
    assert (
        len(label_matches) > 1_000 and sum(label_matches) / len(label_matches) >= 0.75
    )
    assert all(row["suggested_type"] for row in actual)


def test_forecast_outperforms_seasonal_naive_and_mean_baselines(spark, large_dir):
    forecasts = collect_records(predictions.forecast_arrivals(spark, large_dir))
    day_start = min(row["hour_start"] for row in forecasts)
    hourly_counts = Counter(
        (
            row["stream_name"],
            row["arrived_at"].replace(minute=0, second=0, microsecond=0),
        )
        for row in Tables(large_dir).rows("stream_messages")
    )
    training_counts = Counter(
        stream for stream, hour in hourly_counts.elements() if hour < day_start
    )
    training_hours = 24 * len(
        {hour.date() for _, hour in hourly_counts if hour < day_start}
    )

    def sum_squared_errors(predict):
        return sum((predict(row) - row["actual"]) ** 2 for row in forecasts)

    assert len(forecasts) == 24 * len(training_counts)
    assert (
        sum_squared_errors(
            lambda row: hourly_counts[row["stream_name"], row["hour_start"]]
        )
        == 0
    )
    assert sum_squared_errors(lambda row: row["forecast"]) < min(
        sum_squared_errors(
            lambda row: hourly_counts[
                row["stream_name"], row["hour_start"] - timedelta(days=1)
            ]
        ),
        sum_squared_errors(
            lambda row: training_counts[row["stream_name"]] / training_hours
        ),
    )


def test_held_out_rows_do_not_leak_into_training(spark, awkward_dir, tmp_path_factory):
    tables = awkward_tables.build_tables()
    messages = tables["stream_messages"]
    held_out_ids = {
        row["msg_id"] for row in messages if row["arrived_at"] >= at(48 * HOUR)
    }

    def assert_unchanged(query, columns, **overrides):
        modified_dir = awkward_tables.write(
            tables | overrides, tmp_path_factory.mktemp("changed")
        )
        before, after = (
            collect_records(query(spark, path).selectExpr(*columns))
            for path in (awkward_dir, modified_dir)
        )
        assert before
        assert_same_rows(after, before)

    assert_unchanged(
        predictions.predict_delivery_failure,
        ["msg_id", "round(failure_probability, 5)"],
        delivery_attempts=[
            row
            for row in tables["delivery_attempts"]
            if row["msg_id"] not in held_out_ids
        ],
    )
    relabelled_messages = [
        (
            row | {"msg_fields": row["msg_fields"] | {"eventType": "other"}}
            if row["msg_id"] in held_out_ids
            else row
        )
        for row in messages
    ]
    assert_unchanged(
        predictions.infer_missing_types,
        ["msg_id", "suggested_type"],
        stream_messages=relabelled_messages,
    )
    augmented = messages + [
        row | {"msg_id": f"extra{n}", "arrived_at": at(80 * HOUR)}
        for n, row in enumerate(messages)
    ]
    assert_unchanged(
        predictions.forecast_arrivals,
        ["stream_name", "hour_start", "forecast"],
        stream_messages=augmented,
    )


def test_flags_backlog_anomaly_below_static_threshold(spark):
    peaks = {"calm": 65.0, "creeping": 600.0, "swamped": 3000.0}
    samples = [
        (
            "event_backlog_size",
            worker,
            "",
            "",
            "",
            at(15 * n),
            peak if 40 <= n < 70 else 50.0 + n % 10,
        )
        for worker, peak in peaks.items()
        for n in range(100)
    ]
    actual = collect_records(
        find_anomalies(make_df(spark, samples, schemas.METRIC_SAMPLES))
    )
    period = {"first_tick": at(15 * 41), "last_tick": at(15 * 70)}
    assert_same_rows(
        actual,
        [
            period
            | {"worker": "creeping", "peak_value": 600.0, "missed_by_rule": True},
            period
            | {"worker": "swamped", "peak_value": 3000.0, "missed_by_rule": False},
        ],
    )


def test_flags_error_burst_but_not_sporadic_errors(spark):
    def get_cumulative_errors(worker, scrape):
        return scrape // 30 + (
            min(max(scrape - 100, 0), 24) if worker == "bursting" else 0
        )

    samples = [
        (
            "events_errors_total",
            worker,
            "a",
            "b",
            "",
            at(15 * n),
            float(get_cumulative_errors(worker, n)),
        )
        for worker in ("calm", "bursting")
        for n in range(300)
    ]
    anomalies_df = find_anomalies(make_df(spark, samples, schemas.METRIC_SAMPLES))
    assert anomalies_df.select("worker", "missed_by_rule").collect() == [
        ("bursting", True)
    ]


def test_each_monitored_metric_has_anomalies_missed_by_alert_rule(spark, large_dir):
    missed_df = predictions.detect_metric_anomalies(spark, large_dir).where(
        "missed_by_rule"
    )
    assert missed_df.select("metric").distinct().count() == 3


def test_clusters_errors_by_cause_despite_text_variations(spark):
    # These error messages are synthetic.
    texts_by_cause = [
        [
            "no free socket in pool amber (3 waiting)",
            "No free socket in pool basalt (41 waiting)\n  at frame 7",
        ],
        [
            "link to 192.0.2.1:80 dropped",
            "link to host-7.invalid dropped",
            "link to 'far away' dropped",
        ],
        ["disk full"],
        ["disk missing"] * 4,
        [None, "", " ", "", ""],
    ]
    texts = [text for variants in texts_by_cause for text in variants]
    attempts = [{"attempt_id": 1, "status": "failed", "error_message": texts[0]}] * 2
    dlq_entries = [
        {"dlq_id": str(n), "error_message": text} for n, text in enumerate(texts[1:])
    ]
    errors_df = extract_errors(
        make_df(spark, attempts, schemas.ATTEMPTS),
        make_df(spark, dlq_entries, schemas.DEAD_LETTERS),
    )
    clusters = group_by(
        collect_records(cluster_errors(errors_df)), lambda row: row["cluster_id"]
    )
    assert sorted(rows[0]["cluster_errors"] for rows in clusters.values()) == sorted(
        map(len, texts_by_cause)
    )


def test_assigns_each_error_to_exactly_one_cluster(spark, data_dir):
    tables = Tables(data_dir)
    actual = pd.DataFrame(
        collect_records(predictions.cluster_error_messages(spark, data_dir))
    )
    assert actual["template"].is_unique
    assert select_fields(
        actual.sum(numeric_only=True), "failed_attempts", "dead_letters"
    ) == {
        "failed_attempts": sum(
            a["status"] == "failed"
            for history in tables.histories.values()
            for a in history
        ),
        "dead_letters": len(tables.rows("dead_letters")),
    }
