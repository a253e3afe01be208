"""Small input tables covering edge cases: ties, boundary values, nulls, duplicates and malformed text.

All data is synthetic, including the deliberately corrupted JSON.
"""

from __future__ import annotations

import json
import math
import random
from datetime import timedelta

import pyarrow.parquet as pq

from millrace.functions.histogram import BUCKET_LABELS
from millrace.sources.catalog import TABLE_SCHEMAS
from tests.brute_force import digest
from tests.helpers import HOUR, arrow_table, at

EVENTS = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"

TIME_OFFSETS_S = (0, 0, 0, 0, 1e-6, -1e-6, 7, 15, 60, 300)
STREAMS = ("events", "events", "Events", "side", "")
SOURCES = ("web", "web", "web", "Web", "kiosk-é", "", None)
TYPES = (
    *(
        "heartbeat",
        "Health-Check",
        "HeartBeat",
        "PING",
        " ping",
        "TestEvent",
        "login",
        "HTTPError",
    ),
    *(
        "slot٣Open",
        "v𝟗Ready",
        "ΟΔΟΣ",
        "alert raised",
        "systemCritical",
        "ABCdEFg",
        "",
        None,
        None,
    ),
)
SOURCE_TIMES = (
    *(
        "1740787200",
        "1740787200123",
        "174078720",
        "١٧٤٠٧٨٧٢٠٠",
        "1740787200\n",
        "soon",
        "",
        None,
    ),
    *(
        "2025-03-01T05:30:00+05:30",
        "2025-03-02 00:00:00.5",
        "2025-03-01T23:59:59.999999Z",
    ),
    *(
        "2025-03-03T01:00:00-23:59",
        "2025-02-30T10:00:00Z",
        "2025-03-01T24:00:00",
        "2025-03-01",
    ),
    *(
        "2025-03-01T00:00:00.1234567",
        " 2025-03-01T00:00:00",
        "0001-01-02T00:00:00",
        "2024-02-29 00:00:60",
    ),
)
MALFORMED_JSON = (
    *(
        "",
        " ",
        "\t\r\n",
        "\u00a0",
        "oops",
        "null",
        "12",
        '"text"',
        '"open',
        "[1]",
        '[{"a":1}]',
        "{",
    ),
    *(
        "{}{}",
        '{"a":1},{"b":2}',
        '{"a":1}]',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        "{1:2}",
    ),
    *(
        '{"a":"\t"}',
        '{"a":"\\x"}',
        '{"a":1} x',
        '\ufeff{"a":1}',
        '{"a":.5}',
        '{"a":1/**/}',
    ),
)
EDGE_CASE_JSON = (
    *(
        "{}",
        ' {"a" : null}\n',
        '{"type":"a","type":null,"id":7}',
        '{"":"","type":"PING"}',
    ),
    '{"eventType":null,"event_type":7,"type":"x","data":{"z": [1.50, 1E+2, -0], "a": "\\u00e9\\/"}}',
    '{"type":"first","id":"7:","type":":second","body":{"k":"\\ud83d\\ude00 \\\\uD83D"},"ok":true}',
    '{"data":"only data","😀":"1","\uffff":"2","timestamp":"1"}',
)
AMOUNTS = (
    "1.005",
    "-2.675",
    "10",
    "1e2",
    "0.004",
    "12.5E-1",
    "999999999999.99999",
    "1e12",
    "1e-999999",
    '"3"',
    "null",
)


def _generate_payload(rng):
    """Return a random ``(event_type, payload)`` pair."""
    entity_id = rng.randrange(25)
    amount = rng.choice(AMOUNTS)
    items = rng.choice(("1", "-0", "1.0", "1e0", "9" * 18, "1" + "0" * 18, '"2"'))
    status = rng.choice(('"paid"', '"sent"', "3", "null"))
    page = rng.choice(('"/"', '"/a"', '"/A"', "1"))
    currency = rng.choice(("eur", "EUR", " usd"))
    return rng.choice(
        [
            (
                "OrderCreated",
                f'{{"order_id":"o{entity_id}","amount":{amount},"items":{items}}}',
            ),
            (
                "order-updated",
                f'{{"order_id":1,"status":{status},"order_id":"o{entity_id}"}}',
            ),
            (
                "PAYMENT_RECEIVED",
                f'{{"payment_id":"p{entity_id}","amount":{amount},"currency":"{currency}"}}',
            ),
            ("user pageview", f'{{"session_id":"s{entity_id % 3}","page":{page}}}'),
            (
                "analyticsPageview",
                f'{{"session_id":"s{entity_id % 3}","page":{page},"x":[],"y":false}}',
            ),
            ("user_login", rng.choice(MALFORMED_JSON + EDGE_CASE_JSON + (None,))),
            (rng.choice(TYPES), rng.choice(MALFORMED_JSON + EDGE_CASE_JSON)),
            (
                rng.choice(TYPES),
                rng.choice(("", None, "é😀\x7f\x01\n", '","', '},{"key":')),
            ),
        ]
    )


def _generate_message_fields(rng):
    event_type, payload = _generate_payload(rng)
    fields = {
        rng.choice(("eventType", "event_type", "type")): event_type,
        rng.choice(("body", "data", "payload")): payload,
        rng.choice(("origin", "source")): rng.choice(SOURCES),
        rng.choice(("eventId", "event_id", "id")): rng.choice(
            (f"e{rng.randrange(150)}", "", None)
        ),
        rng.choice(("created_at", "timestamp", "ts")): rng.choice(SOURCE_TIMES),
    }
    extra_key = rng.choice(
        ("zone", "Type", "😀", "\uffff", "", "type", "id", "payload")
    )
    return {extra_key: rng.choice(("x", "", None))} | fields


def _generate_messages(rng):
    templates = [_generate_message_fields(rng) for _ in range(260)] + [
        {},
        {"timestamp": "1"},
    ]
    templates += [
        template | {"eventId": f"e{rng.randrange(150)}"} for template in templates[:60]
    ]
    templates += [{"type": "heartbeat", "source": "probe"}] * 150
    for index in range(900):
        fields = dict(rng.choice(templates))
        if rng.random() < 0.3:
            fields = dict(reversed(fields.items())) | {"retry_count": str(index)}
        seconds = (
            rng.randrange(1, 16) * 6 * HOUR
            + rng.choice((0, 0, 1800, HOUR))
            + rng.choice(TIME_OFFSETS_S)
        )
        yield {
            "msg_id": f"m{index}",
            "seq": rng.randrange(3),
            "arrived_at": at(seconds),
            "stream_name": rng.choice(STREAMS),
            "msg_fields": fields,
        }


def _generate_attempts(rng, messages):
    arrivals = [(row["msg_id"], row["arrived_at"]) for row in messages] + [
        ("gone", at(0))
    ] * 3
    burst_arrivals = [(f"storm{n}", at(6 * HOUR + 3 * n)) for n in range(150)]
    for msg_index, (msg_id, arrived_at) in enumerate(arrivals + burst_arrivals):
        for attempt in range(rng.choice((0, 1, 1, 2, 3, 5))):
            delivered_at = arrived_at + timedelta(
                seconds=rng.choice((*TIME_OFFSETS_S, -40))
            )
            finished_at = delivered_at + timedelta(seconds=rng.choice(TIME_OFFSETS_S))
            in_burst = msg_id.startswith("storm")
            yield {
                "attempt_id": 10 * msg_index - attempt,
                "msg_id": msg_id,
                "stream_name": rng.choice(STREAMS),
                "worker": "w0" if in_burst else f"w{rng.randrange(3)}",
                "raw_event_type": (
                    None if in_burst else rng.choice(("a", "A ", "", "unknown", None))
                ),
                "delivered_at": delivered_at,
                "finished_at": rng.choice((finished_at,) * 6 + (None,)),
                "latency_s": rng.choice(
                    (
                        0.0,
                        0.001,
                        0.3,
                        5.0,
                        7.0,
                        10.0,
                        11.0,
                        -1.0,
                        math.nan,
                        math.inf,
                        None,
                    )
                ),
                "status": rng.choice(
                    ("ok", "ok", "failed", "failed", "failed", "OK", None)
                ),
                "error_class": rng.choice(
                    ("TransformationError", "Timeout", "Timeout", "unknown", "", None)
                ),
                "error_message": rng.choice(("timed out after 5 ms", "", None)),
            }


def _generate_worker_events(rng):
    for _ in range(120):
        seconds = rng.randrange(16) * 6 * HOUR + rng.choice(TIME_OFFSETS_S)
        yield f"w{rng.randrange(2)}", rng.choice((*STREAMS[:4], "idle")), at(
            seconds
        ), rng.choice((1, 2, 0, -1))


def _generate_dlq_tables(rng, messages):
    """Generate DLQ entries, replays and replay requests. The first 40 entries form a single replay chain."""
    payloads = [
        *MALFORMED_JSON,
        *EDGE_CASE_JSON,
        None,
        *(json.dumps(row["msg_fields"]) for row in messages[:40]),
    ]
    entries = [
        {
            "dlq_id": f"d{n}",
            "original_stream": rng.choice((*STREAMS, None)),
            "original_id": (
                f"r{n - 1}"
                if n < 40
                else rng.choice((f"r{rng.randrange(60)}", f"m{n}", "", None))
            ),
            "event_data": payloads[n % len(payloads)],
            "error_message": rng.choice(
                ("bad 12\n at 3", "bad 7", "bad 7\r\n", "bad ٣", "\nx", "", None)
            ),
            "retry_count": rng.choice((1, 3, None)),
            "dead_lettered_at": at(100 * n if n < 40 else rng.randrange(12) * 600),
        }
        for n in range(220)
    ]
    replays = [(f"d{n % 50}", f"r{n}", "events", at(n)) for n in range(55)] + [
        ("nobody", "r59", "", at(0))
    ]
    candidate_ids = [*(entry["dlq_id"] for entry in entries), " d60", "D61", "", None]
    requests = [
        (n, rng.choice(candidate_ids), rng.choice((None, None, "x", "")), at(n % 3))
        for n in range(300)
    ]
    return entries, replays, requests


def _generate_claims_and_releases(rng, messages):
    """Generate fingerprint claims and releases at and around the matching messages' arrival times."""
    claims, releases = {}, []
    for row in messages[:250]:
        fingerprint = digest(row["msg_fields"])
        arrived_at = row["arrived_at"]
        claimed_at = arrived_at + timedelta(hours=rng.choice((-30, -24, -6, 0, 6)))
        if rng.random() < 0.6:
            claims[fingerprint] = (
                fingerprint,
                claimed_at,
                claimed_at + timedelta(hours=rng.choice((24, 24, -6))),
            )
        if rng.random() < 0.4:
            released_at = rng.choice((claimed_at, arrived_at)) + timedelta(
                seconds=rng.choice(TIME_OFFSETS_S)
            )
            releases.append(
                (
                    rng.choice((fingerprint, fingerprint, fingerprint.upper())),
                    released_at,
                )
            )
    return list(claims.values()), releases


def _generate_metric_samples(rng):
    gauges = {
        "event_backlog_size": (50, 1000, 1001, 5000, 5000.5, 9000),
        "active_workers": (0, 1),
    }
    counters = [
        "events_errors_total",
        "events_dead_lettered_total",
        "event_processing_latency_seconds_sum",
    ]
    series = [
        (metric, label, le)
        for metric in [*gauges, *counters]
        for label, le in (("", ""), ("a", "1"))
    ]
    series += [
        ("event_processing_latency_seconds_bucket", "a", le)
        for le in (*BUCKET_LABELS, "5")
    ]
    for worker in ("p0", "p1", "p2"):
        for series_index, (metric, label, le) in enumerate(series):
            seconds, value = HOUR - 600, 0.0
            for _ in range(8 if le == "1" else 90):
                seconds += rng.choice((15,) * 24 + (0.5, 7, 7.5, 45, 300, 315))
                if metric not in gauges:
                    value = (
                        rng.randrange(3)
                        if rng.random() < 0.03
                        else value + rng.randrange(series_index + 2)
                    )
                elif rng.random() < 0.1:
                    value = rng.choice(gauges[metric])
                sample_value = rng.choice(
                    (value,) * 40 + (None, math.nan, math.inf, -math.inf)
                )
                yield metric, worker, label, "", le, at(seconds), sample_value


def _generate_sink_errors(rng, messages):
    for msg_id in [*(row["msg_id"] for row in messages), "gone"]:
        for attempt in rng.choice(
            ((), (), (1,), (1, 2), (1, 2, 3), (0, 1, 2, 3, 4), (2, 3), (1, 3))
        ):
            error_class = rng.choice(
                ("Timeout",) * 4
                + ("TransformationError", "transformationerror", "", None)
            )
            yield msg_id, attempt, error_class, rng.choice(
                (f"refusal {attempt}\né", "", None)
            )


def _generate_park_requests(rng):
    candidate_ids = [
        *(f"m{index}" for index in range(150)),
        " m200",
        "M201",
        "r1",
        "",
        None,
    ]
    return [
        (n, rng.choice(candidate_ids), rng.choice((" wrong\n", "", None)), at(-(n % 3)))
        for n in range(400)
    ]


RULES = [
    ("Deep", "event_backlog_size", "level", None, ">", 1000.0, 40, "info"),
    ("Exact", "event_backlog_size", "level", 5, "==", 5000.0, None, None),
    ("Brief", "events_errors_total", "increase", 7, ">", 1.0, -20, "info"),
    ("Uneven", "events_errors_total", "rate", 100, "<", 0.2, 30, None),
    (
        "Flat",
        "event_processing_latency_seconds_bucket",
        "increase",
        30,
        "==",
        0.0,
        0,
        "info",
    ),
    ("Long", "active_workers", "increase", 7200, ">", 1.0, 600, "info"),
    ("Unheard", "spool_bytes", "level", None, ">", 0.0, 0, "info"),
    ("NoRange", "events_errors_total", "rate", None, ">", 0.0, 0, "info"),
    ("ZeroRange", "events_errors_total", "increase", 0, ">", 0.0, 0, "info"),
    ("BadReading", "events_errors_total", "mean", 60, ">", 0.0, 0, "info"),
    ("BadSign", "events_errors_total", "level", None, ">=", 0.0, 0, "info"),
]


def _add_duplicates(rng, rows):
    rows = list(rows)
    rows += rng.sample(rows, len(rows) // 8)
    rng.shuffle(rows)
    return rows


def build_tables(seed=7):
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    messages = list(_generate_messages(rng))
    entries, replays, requests = _generate_dlq_tables(rng, messages)
    claims, releases = _generate_claims_and_releases(rng, messages)
    event_time = at(0.00025).replace(tzinfo=None)
    events = [(1, event_time, 7, "click", 1.5, '{"k": 1}')] * 2 + [
        (1, None, None, None, math.nan, None)
    ]
    return {
        "stream_messages": messages,
        "delivery_attempts": _add_duplicates(rng, _generate_attempts(rng, messages)),
        "worker_events": _add_duplicates(rng, _generate_worker_events(rng)),
        "intake_lines": [
            (n, f"f{n % 3}", at(n), entry["event_data"])
            for n, entry in enumerate(entries)
        ],
        "dead_letters": entries,
        "dlq_replays": _add_duplicates(rng, replays),
        "replay_requests": requests,
        "fingerprint_claims": claims,
        "fingerprint_releases": _add_duplicates(rng, releases),
        "metric_samples": _add_duplicates(rng, _generate_metric_samples(rng)),
        "alert_rules": RULES,
        "events": [*events, (-2, event_time, 0, "", -math.inf, "not json")],
        "sink_responses": _add_duplicates(rng, _generate_sink_errors(rng, messages)),
        "park_requests": _generate_park_requests(rng),
    }


def write(tables, output_dir):
    """Write each input table to ``output_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in (TABLE_SCHEMAS | {"events": EVENTS}).items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
