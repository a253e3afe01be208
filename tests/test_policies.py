"""Example-based tests for the failure, alerting and escalation policies."""

from __future__ import annotations

from millrace import schemas
from millrace.jobs.monitoring import report_skipped_rules
from millrace.operators.dead_letters import classify_queue_growth
from millrace.operators.log_alerts import build_backlog_alert_history
from millrace.operators.sample_alerts import evaluate_rules
from tests.awkward_tables import RULES
from tests.helpers import HOUR, at, collect_column, make_df, collect_records


def test_alert_stays_pending_for_hold_duration_then_fires(spark):
    backlog_sizes = [1000.0] + [1001.0] * 21 + [1000.0]
    samples = [
        ("event_backlog_size", "w", "", "", "", at(15 * n), size)
        for n, size in enumerate(backlog_sizes)
    ]
    alerts = collect_records(
        evaluate_rules(make_df(spark, samples, schemas.METRIC_SAMPLES)).orderBy("tick")
    )
    assert [row["state"] for row in alerts] == ["pending"] * 20 + ["firing"]
    assert all(
        row["summary"] and row["description"].startswith("1001 messages")
        for row in alerts
    )


def test_backlog_history_covers_idle_ticks_in_every_state(spark):
    tick_counts = [
        (0, 1000, 0),
        (10, 1, 0),
        (35, 5000, 0),
        (40, 0, 5000),
        (50, 0, 1001),
    ]
    history_df = build_backlog_alert_history(
        make_df(spark, tick_counts, "tick bigint, arrived bigint, finished bigint")
    )
    tick_exprs = [
        f"unix_seconds({name}) DIV 15" for name in ("first_tick", "last_tick")
    ]
    actual = sorted(
        history_df.selectExpr(
            "severity", *tick_exprs, "state", "peak_backlog"
        ).collect()
    )
    assert actual == [
        ("critical", 0, 34, "inactive", 1001),
        ("critical", 35, 39, "pending", 6001),
        ("critical", 40, 50, "inactive", 1001),
        ("warning", 0, 9, "inactive", 1000),
        ("warning", 10, 29, "pending", 1001),
        ("warning", 30, 49, "firing", 6001),
        ("warning", 50, 50, "inactive", 0),
    ]


def test_escalation_grades_change_at_five_and_above_twenty(spark):
    dlq_entries = [
        {"dead_lettered_at": at(count * HOUR)}
        for count in (4, 5, 20, 21)
        for _ in range(count)
    ]
    graded_df = classify_queue_growth(
        make_df(spark, dlq_entries, schemas.DEAD_LETTERS)
    ).orderBy("entries")
    assert collect_column(graded_df, "grade") == [
        "monitor",
        "investigate",
        "investigate",
        "incident",
    ]


def test_reports_invalid_rules(spark, caplog):
    skipped_df = report_skipped_rules(make_df(spark, RULES, schemas.ALERT_RULES))
    assert sorted(collect_column(skipped_df, "rule_name")) == [
        "BadReading",
        "BadSign",
        "NoRange",
        "ZeroRange",
    ]
    assert "BadSign: unknown comparison" in caplog.text
