"""Example-based tests for per-message transformation and routing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from millrace import schemas
from millrace.operators.routing import route
from millrace.operators.transform import flatten, to_processed_rows, transform
from millrace.settings import EventRules, RetryPolicy, Settings
from tests.helpers import START, collect_column, make_df, make_message, collect_records

EXAMPLES = [
    (
        {"type": "userSignup", "payload": "x"},
        {"event_type": "user_signup", "data": "x"},
    ),
    (
        {"eventType": "OrderCreated"},
        {"event_type": "order_created", "category": "commerce"},
    ),
    (
        {"type": "a", "event_type": "b", "eventType": "c"},
        {"event_type": "c", "metadata": None},
    ),
    ({"type": "a", "data": "x", "body": ""}, {"data": "", "data_size_bytes": 0}),
    ({"type": "a", "data": "x", "body": None}, {"data": "x"}),
    ({"type": "a"}, {"outcome": "success", "data_size_bytes": None}),
    ({"type": "a", "data": "é😀"}, {"data_size_bytes": 2}),
    (
        {"type": "a", "userId": "7", "retry_count": "2"},
        {"metadata": '{"retry_count":"2","userId":"7"}'},
    ),
    ({"type": "HTTPError"}, {"event_type": "http_error", "category": "general"}),
    ({"type": "v2Ready"}, {"event_type": "v2_ready"}),
    ({"type": "order.Created"}, {"event_type": "order.created"}),
    ({"type": "USER_LOGIN"}, {"event_type": "user_login", "category": "user_activity"}),
    ({"type": "system_restart"}, {"category": "infrastructure", "priority": "normal"}),
    ({"type": "error_critical"}, {"category": "monitoring", "priority": "high"}),
    ({"type": "analytics_click"}, {"priority": "low"}),
    ({"type": "login"}, {"category": "observability", "priority": "low"}),
    ({"type": "HeartBeat"}, {"event_type": "heart_beat", "outcome": "success"}),
    (
        {"type": "Health Check"},
        {"outcome": "filtered", "reason": "noise", "category": None},
    ),
    ({"source": "x"}, {"outcome": "filtered", "reason": "empty"}),
    ({"type": "", "data": "x"}, {"outcome": "success", "category": "general"}),
    ({"data": "{}"}, {"outcome": "dead_lettered", "processed_at": None}),
]


def make_messages_df(spark, *payloads):
    return make_df(
        spark,
        [make_message(n, n, **fields) for n, fields in enumerate(payloads)],
        schemas.MESSAGES,
    )


@pytest.fixture(scope="module")
def transformed(spark):
    return collect_records(
        transform(make_messages_df(spark, *(fields for fields, _ in EXAMPLES))).orderBy(
            "seq"
        )
    )


@pytest.mark.parametrize(
    "index", range(len(EXAMPLES)), ids=[str(fields) for fields, _ in EXAMPLES]
)
def test_transform_produces_expected_fields(transformed, index):
    expected = EXAMPLES[index][1]
    assert {name: transformed[index][name] for name in expected} == expected


def test_duplicate_outcome_takes_precedence_over_filtered_and_dead_lettered(spark):
    payloads = [{"type": "heartbeat"}, {"data": "x"}, {"type": "order"}]
    routed_df = route(make_messages_df(spark, *payloads, *payloads)).orderBy("seq")
    assert collect_column(routed_df, "outcome") == [
        "filtered",
        "dead_lettered",
        "success",
        *["duplicate"] * 3,
    ]


def test_flattened_messages_contain_only_non_null_strings(spark):
    events_df = transform(
        make_messages_df(spark, {"type": "log", "data": ""}), clock=F.lit(START)
    )
    (flat_message,) = collect_records(flatten(to_processed_rows(events_df)))
    assert flat_message["output_stream"] == "events-processed"
    assert flat_message["msg_fields"] == {
        "event_type": "log",
        "data": "",
        "category": "observability",
        "priority": "low",
        "data_size_bytes": "0",
        "processed_at": "2025-03-01T00:00:00.000000+00:00",
    }


def test_transform_applies_custom_rules(spark):
    rules = EventRules(
        noise_types=("tick",),
        categories={"net": ("ping",)},
        required=("event_id", "source"),
    )
    messages_df = make_messages_df(
        spark,
        {"type": "tick"},
        {"type": "ping", "id": "1", "origin": "a"},
        {"type": "x"},
    )
    actual = collect_records(transform(messages_df, rules).orderBy("seq"))
    assert [(row["category"], row["reason"]) for row in actual] == [
        (None, "noise"),
        ("net", None),
        (None, "Transformed event missing required fields: ['event_id', 'source']"),
    ]


@pytest.mark.parametrize(
    ("kind", "options"),
    [
        (EventRules, {"required": ("source_timestamp",)}),
        (EventRules, {"required": ("colour",)}),
        (RetryPolicy, {"max_attempts": 0}),
        (Settings, {"dedup_ttl_s": 0}),
    ],
)
def test_rejects_invalid_settings(kind, options):
    with pytest.raises(ValueError):
        kind(**options)
