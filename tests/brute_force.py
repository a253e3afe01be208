"""Row-by-row reference implementations of queries that SQL cannot express, for small in-memory tables."""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, time, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property
from itertools import pairwise
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq

# The documented rules, duplicated here so that tests catch mistakes in the library's own lookup tables.
FIELD_ALIASES = {
    "event_id": ("eventId", "event_id", "id"),
    "event_type": ("eventType", "event_type", "type"),
    "data": ("body", "data", "payload"),
    "source": ("origin", "source"),
    "source_timestamp": ("created_at", "timestamp", "ts"),
}
VOLATILE_FIELDS = ("retry_count", "timestamp")
NOISE_TYPES = ("heartbeat", "ping", "health_check", "test_event")
CATEGORY_PREFIXES = {
    "user_activity": ("user",),
    "commerce": ("order", "payment"),
    "infrastructure": ("system",),
    "monitoring": ("alert", "error"),
    "observability": ("log",),
}
PRIORITY_PREFIXES = {
    "high": ("error", "alert", "payment_failed", "system_critical"),
    "low": ("log", "analytics", "user_pageview"),
}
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

DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MISSING_TYPE = "Transformed event missing required fields: ['event_type']"
NORMALIZED = (*FIELD_ALIASES, "metadata")
ENRICHED = ("category", "priority", "data_size_bytes")


class Number(str):
    """A JSON number that preserves its original text."""


def select_fields(row, *names):
    return {name: row[name] for name in names}


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def non_null_fields(fields, exclude=()):
    return {
        key: fields[key]
        for key in sorted(fields)
        if fields[key] is not None and key not in exclude
    }


def coalesce_fields(fields, names, default=None):
    return next(
        (fields[name] for name in names if fields.get(name) is not None), default
    )


def digest(fields):
    return hashlib.sha256(
        json.dumps(non_null_fields(fields, VOLATILE_FIELDS)).encode()
    ).hexdigest()


def compact(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{compact(key)}:{compact(item)}" for key, item in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        str(value)
        if isinstance(value, Number)
        else json.dumps(value, ensure_ascii=False)
    )


def try_parse_json(text):
    """Return the parsed value in a single-element list, or an empty list if ``text`` is not valid JSON."""
    try:
        return [
            json.loads(text, parse_int=Number, parse_float=Number, parse_constant=int)
        ]
    except (TypeError, ValueError):
        return []


def parse_json_object(text):
    return next(
        (value for value in try_parse_json(text) if isinstance(value, dict)), None
    )


def json_type(value):
    type_names = {
        str: "string",
        Number: "number",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    return type_names.get(type(value), "null")


def decode_dead_letter(text):
    """Decode a DLQ payload into ``(form, fields)``."""
    if text is None:
        return "missing", {}
    if parse_json_object(text) is None:
        return "raw", {"raw": text}
    items = non_null_fields(parse_json_object(text)).items()
    return "object", {
        key: value if type(value) is str else compact(value) for key, value in items
    }


def label(fields):
    return coalesce_fields(fields, ["event_type", "type"], "unknown")


def to_snake_case(name):
    chars = []
    for prev_char, char, next_char in zip(f".{name}", name, f"{name[1:]}."):
        ends_acronym = prev_char in ascii_uppercase and next_char in ascii_lowercase
        if char in ascii_uppercase and (
            prev_char in ascii_lowercase or prev_char.isdecimal() or ends_acronym
        ):
            chars.append("_")
        chars.append("_" if char in "- " else char)
    return "".join(chars).lower()


def transform_event(fields):
    event = {
        name: coalesce_fields(fields, aliases)
        for name, aliases in FIELD_ALIASES.items()
    }
    event_type = event["event_type"] and to_snake_case(event["event_type"])
    data = event["data"]
    extra_fields = non_null_fields(fields, sum(FIELD_ALIASES.values(), ()))
    outcome_rules = [
        (event_type in NOISE_TYPES, "filtered", "noise"),
        (not (event_type or data), "filtered", "empty"),
        (event_type is None, "dead_lettered", MISSING_TYPE),
        (True, "success", None),
    ]
    _, outcome, reason = next(filter(itemgetter(0), outcome_rules))
    event |= {
        "event_type": event_type,
        "metadata": compact(extra_fields) if extra_fields else None,
    }
    event |= {"outcome": outcome, "reason": reason} | dict.fromkeys(ENRICHED)
    if outcome == "success":
        event["category"] = next(
            (c for c, p in CATEGORY_PREFIXES.items() if event_type.startswith(p)),
            "general",
        )
        event["priority"] = next(
            (c for c, p in PRIORITY_PREFIXES.items() if event_type.startswith(p)),
            "normal",
        )
        event["data_size_bytes"] = None if data is None else len(data)
    return event


def classify_event(event, is_duplicate):
    outcome = "duplicate" if is_duplicate else event["outcome"]
    output_fields = select_fields(event, "event_type", "category", "priority")
    return {"outcome": outcome} | (
        output_fields if outcome == "success" else dict.fromkeys(output_fields)
    )


def deduplicated(messages, ttl=DAY, claims=(), releases=()):
    """Yield ``messages`` in log order, adding ``is_duplicate`` and ``expires_at`` to each."""
    store = {claim["fingerprint"]: claim for claim in claims}
    pending_releases = sorted(releases, key=itemgetter("released_at"), reverse=True)
    for row in sorted(messages, key=itemgetter("arrived_at", "seq", "msg_id")):
        now = row["arrived_at"]
        key = digest(row["msg_fields"])
        while pending_releases and pending_releases[-1]["released_at"] <= now:
            released_key, released_at = itemgetter("fingerprint", "released_at")(
                pending_releases.pop()
            )
            if (
                released_key in store
                and store[released_key]["claimed_at"] <= released_at
            ):
                del store[released_key]
        is_duplicate = key in store and now < store[key]["expires_at"]
        if not is_duplicate:
            store[key] = {"claimed_at": now, "expires_at": now + ttl}
        yield row | {
            "is_duplicate": is_duplicate,
            "expires_at": store[key]["expires_at"],
        }


def parse_source_time(text):
    if re.fullmatch(r"[0-9]{10}([0-9]{3})?", text or ""):
        return EPOCH + timedelta(milliseconds=int(text.ljust(13, "0")))
    digit_mask = re.sub("[0-9]", "9", text or "")
    if (
        not re.fullmatch(r"9999-99-99[T ]99:99:99(\.9{1,6})?(Z|[+-]99:99)?", digit_mask)
        or text[11:13] == "24"
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def matches_type(value, column_type):
    if column_type == "string":
        return type(value) is str
    return type(value) is Number and (
        column_type == "double" or re.fullmatch(r"-?\d{1,18}", value)
    )


class Tables:
    """Input tables from one directory, plus intermediate results shared by several queries."""

    def __init__(self, data_dir):
        self.data_dir = data_dir

    def rows(self, name):
        return pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist(
            maps_as_pydicts="strict"
        )

    @cached_property
    def events(self):
        return [
            row | transform_event(row["msg_fields"])
            for row in deduplicated(self.rows("stream_messages"))
        ]

    def kept(self, outcome):
        return [
            row
            for row in self.events
            if row["outcome"] == outcome and not row["is_duplicate"]
        ]

    def payloads(self, event_types, **schema):
        """Yield accepted events of these types whose payload matches ``schema``, parsed into ``members``."""
        for row in self.kept("success"):
            payload = parse_json_object(row["data"]) or {}
            if row["event_type"] in event_types and all(
                matches_type(payload.get(n), t) for n, t in schema.items()
            ):
                yield row | {"members": payload}

    @cached_property
    def deliveries(self):
        """Events with their final ``outcome`` and a ``tries`` list holding each attempt's error or None."""
        sink_errors = {
            (row["msg_id"], row["attempt"]): row for row in self.rows("sink_responses")
        }
        transform_error = {
            "error_class": "TransformationError",
            "error_message": MISSING_TYPE,
        }
        results = []
        for row in self.events:
            outcome = classify_event(row, row["is_duplicate"])["outcome"]
            attempts = [
                {
                    "success": sink_errors.get((row["msg_id"], 1)),
                    "dead_lettered": transform_error,
                }.get(outcome)
            ]
            while (
                attempts[-1]
                and attempts[-1]["error_class"] != "TransformationError"
                and len(attempts) < 3
            ):
                attempts.append(sink_errors.get((row["msg_id"], len(attempts) + 1)))
            results.append(
                row
                | {
                    "tries": attempts,
                    "outcome": "dead_lettered" if attempts[-1] else outcome,
                }
            )
        return results

    @cached_property
    def histories(self):
        attempts = {
            row["attempt_id"]: row for row in self.rows("delivery_attempts")
        }.values()
        return group_by(
            sorted(attempts, key=itemgetter("delivered_at", "attempt_id")),
            itemgetter("msg_id"),
        )

    @cached_property
    def waiting(self):
        replayed_ids = {row["dlq_id"] for row in self.rows("dlq_replays")}
        pending = [
            row
            for row in self.rows("dead_letters")
            if row["dlq_id"] not in replayed_ids
        ]
        pending.sort(key=itemgetter("dead_lettered_at", "dlq_id"))
        return [
            row | {"fields": decode_dead_letter(row["event_data"])[1]}
            for row in pending
        ]


EXPECTED = {}


def expected(function):
    """Register ``function`` as the reference implementation of the query with the same name."""
    EXPECTED[function.__name__] = function
    return function


@expected
def ingest_json_lines(tables):
    for line in tables.rows("intake_lines"):
        fields = non_null_fields(parse_json_object(line["line_text"]) or {})
        has_text = (line["line_text"] or "").strip(" \t\r\n")
        raw_type, event_id = (
            coalesce_fields(fields, FIELD_ALIASES[name])
            for name in ("event_type", "event_id")
        )
        yield {
            "line_id": line["line_id"],
            "status": "accepted" if fields else "quarantined" if has_text else "blank",
            "field_count": len(fields) or None,
            "raw_type": raw_type if type(raw_type) is str else None,
            "event_id": event_id if type(event_id) is str else None,
        }


@expected
def transform_events(tables):
    return [
        select_fields(
            row, "msg_id", "outcome", "reason", "event_type", "data", *ENRICHED
        )
        for row in tables.events
    ]


@expected
def flatten_output(tables):
    for row in tables.events:
        if row["outcome"] == "success":
            fields = {
                name: str(value)
                for name, value in non_null_fields(
                    select_fields(row, *NORMALIZED, *ENRICHED)
                ).items()
            }
            yield {
                "msg_id": row["msg_id"],
                "fields_json": compact(fields),
                "field_count": len(fields),
            }


@expected
def process_event_stream(tables):
    for row in tables.kept("success"):
        yield select_fields(row, "msg_id", *NORMALIZED, *ENRICHED) | {
            "output_stream": row["stream_name"] + "-processed"
        }


@expected
def run_worker_loop(tables):
    json_by_msg_id = {
        row["msg_id"]: row["fields_json"] for row in flatten_output(tables)
    }
    for row in tables.deliveries:
        is_delivered = row["outcome"] == "success"
        yield select_fields(row, "msg_id", "outcome") | {
            "failures": sum(map(bool, row["tries"])),
            "output_stream": (
                row["stream_name"] + "-processed" if is_delivered else None
            ),
            "fields_json": json_by_msg_id[row["msg_id"]] if is_delivered else None,
            "error_message": (row["tries"][-1] or {}).get("error_message"),
        }


def _get_error_fields(error):
    return {name: error and error[name] for name in ("error_class", "error_message")}


@expected
def monitor_live_worker(tables):
    for row in tables.deliveries:
        for attempt, error in enumerate(row["tries"], 1):
            attempt_fields = {
                "attempt": attempt,
                "worker": "worker-1",
                "status": "failed" if error else "ok",
            }
            labels = select_fields(row, "msg_id", "stream_name") | {
                "raw_event_type": label(row["msg_fields"])
            }
            yield labels | attempt_fields | _get_error_fields(error)


@expected
def deliver_with_retries(tables):
    accepted_ids = {row["msg_id"] for row in tables.kept("success")}
    for row in tables.deliveries:
        if row["msg_id"] in accepted_ids:
            state = "dead_lettered" if row["tries"][-1] else "delivered"
            yield {
                "msg_id": row["msg_id"],
                "attempts": len(row["tries"]),
                "state": state,
            } | _get_error_fields(row["tries"][-1])


@expected
def redrive_failed_events(tables):
    seen = set()
    for row in tables.deliveries:
        if row["outcome"] == "dead_lettered":
            outcome = (
                "duplicate"
                if digest(row["msg_fields"]) in seen
                else transform_event(row["msg_fields"])["outcome"]
            )
            seen.add(digest(row["msg_fields"]))
            event = select_fields(row, "event_id", "event_type", "data") | {
                "output_stream": row["stream_name"] + "-processed"
            }
            output_fields = event if outcome == "success" else dict.fromkeys(event)
            yield {"original_id": row["msg_id"], "outcome": outcome} | output_fields


@expected
def park_messages(tables):
    messages = {row["msg_id"]: row for row in tables.rows("stream_messages")}
    dlq_msg_ids = {row["original_id"] for row in tables.rows("dead_letters")}
    for request in sorted(
        tables.rows("park_requests"), key=itemgetter("requested_at", "request_id")
    ):
        msg = messages.get(request["msg_id"])
        status = (
            "not_found"
            if not msg
            else (
                "already_dead_lettered"
                if request["msg_id"] in dlq_msg_ids
                else "parked"
            )
        )
        dlq_msg_ids.add(request["msg_id"])
        entry = [None] * 4
        if status == "parked":
            entry = [
                msg["stream_name"],
                compact(non_null_fields(msg["msg_fields"])),
                request["reason"],
                0,
            ]
        columns = ("original_stream", "event_data", "error_message", "retry_count")
        yield select_fields(request, "request_id", "msg_id") | {
            "status": status
        } | dict(zip(columns, entry))


@expected
def fingerprint_events(tables):
    return [
        {"msg_id": row["msg_id"], "fingerprint": digest(row["msg_fields"])}
        for row in tables.events
    ]


@expected
def dedup_ttl_sweep(tables):
    for ttl_s in (60, 3600, 21600, 86400, 259200):
        flagged = deduplicated(tables.events, timedelta(seconds=ttl_s))
        for stream, rows in group_by(flagged, itemgetter("stream_name")).items():
            duplicates = sum(row["is_duplicate"] for row in rows)
            counts = {"kept": len(rows) - duplicates, "duplicates": duplicates}
            yield {
                "ttl_s": ttl_s,
                "stream_name": stream,
                "duplicate_share": duplicates / len(rows),
            } | counts


@expected
def dedup_ttl_stream(tables):
    claims = tables.rows("fingerprint_claims")
    releases = tables.rows("fingerprint_releases")
    for row in deduplicated(tables.events, DAY, claims, releases):
        yield select_fields(row, "msg_id", "is_duplicate", "expires_at")


@expected
def process_daily_increments(tables):
    store = {
        claim["fingerprint"]: claim["expires_at"]
        for claim in tables.rows("fingerprint_claims")
    }
    for day, rows in group_by(
        tables.events, lambda row: row["arrived_at"].date()
    ).items():
        claims = [
            {"fingerprint": key, "expires_at": expiry} for key, expiry in store.items()
        ]
        flagged = list(deduplicated(rows, DAY, claims))
        store |= {digest(row["msg_fields"]): row["expires_at"] for row in flagged}
        store = {
            key: expiry
            for key, expiry in store.items()
            if expiry > datetime.combine(day, time.min, UTC) + DAY
        }
        outcomes = Counter(
            classify_event(row, row["is_duplicate"])["outcome"] for row in flagged
        )
        yield select_fields(outcomes, "filtered", "dead_lettered") | {
            "arrival_day": day,
            "messages": len(rows),
            "duplicates": outcomes["duplicate"],
            "successes": outcomes["success"],
            "claims_kept": len(store),
        }


@expected
def resend_groups(tables):
    def get_match_keys(row):
        content = itemgetter("source", "event_type", "data", "source_timestamp")(row)
        return [key for key in (row["event_id"], all(content) and content) if key]

    rows_by_key = group_by(
        ((key, row) for row in tables.events for key in get_match_keys(row)),
        itemgetter(0),
    )
    visited = set()
    for root in tables.events:
        component = set()
        frontier = [] if root["msg_id"] in visited else [root]
        while frontier:
            row = frontier.pop()
            component.add(row["msg_id"])
            frontier += [
                neighbor
                for key in get_match_keys(row)
                for _, neighbor in rows_by_key.pop(key, [])
            ]
        visited |= component
        for msg_id in component:
            yield {
                "msg_id": msg_id,
                "first_msg_id": root["msg_id"],
                "group_size": len(component),
            }


@expected
def recover_pending_events(tables):
    for row in tables.events:
        history = tables.histories.get(row["msg_id"], [])
        errors = [
            attempt["error_class"]
            for attempt in history
            if attempt["status"] == "failed"
        ]
        is_acknowledged = any(attempt["status"] == "ok" for attempt in history)
        if (
            history
            and not is_acknowledged
            and len(errors) < 3
            and "TransformationError" not in errors
        ):
            retry_state = {
                "last_worker": history[-1]["worker"],
                "failures": len(errors),
            }
            yield select_fields(
                row, "msg_id", "stream_name"
            ) | retry_state | classify_event(row, row["is_duplicate"])


@expected
def dlq_write(tables):
    for row in tables.kept("dead_lettered"):
        yield {
            "original_id": row["msg_id"],
            "original_stream": row["stream_name"],
            "event_data": compact(non_null_fields(row["msg_fields"])),
            "error_message": MISSING_TYPE,
            "retry_count": 1,
        }


@expected
def dead_letter_failures(tables):
    json_by_msg_id = {
        row["msg_id"]: compact(non_null_fields(row["msg_fields"]))
        for row in tables.events
    }
    dlq_msg_ids = {row["original_id"] for row in tables.rows("dead_letters")}
    for msg_id in tables.histories.keys() - dlq_msg_ids:
        completed_attempts = [
            row for row in tables.histories[msg_id] if row["status"] in ("ok", "failed")
        ]
        for failures, attempt in enumerate(completed_attempts, 1):
            if attempt["status"] == "ok":
                break
            if failures == 3 or attempt["error_class"] == "TransformationError":
                yield {
                    "original_id": msg_id,
                    "original_stream": attempt["stream_name"],
                    "event_data": json_by_msg_id.get(msg_id),
                    "error_message": attempt["error_message"],
                    "retry_count": failures,
                    "dead_lettered_at": attempt["finished_at"]
                    or attempt["delivered_at"],
                }
                break


@expected
def dlq_decode(tables):
    for row in tables.rows("dead_letters"):
        form, fields = decode_dead_letter(row["event_data"])
        yield {
            "dlq_id": row["dlq_id"],
            "form": form,
            "field_count": len(fields),
            "fields_json": compact(fields),
        }


@expected
def dlq_list(tables):
    for rank, row in enumerate(tables.waiting[:100], 1):
        payload_info = {
            "is_json": bool(try_parse_json(row["event_data"])),
            "raw_event_type": label(row["fields"]),
        }
        yield select_fields(row, *sorted(row.keys() - {"fields"})) | payload_info | {
            "list_rank": rank
        }


@expected
def dlq_replay_preview(tables):
    for entries in group_by(tables.waiting, lambda row: digest(row["fields"])).values():
        for row in entries:
            yield {"dlq_id": row["dlq_id"]} | classify_event(
                transform_event(row["fields"]), row is not entries[0]
            )


@expected
def dlq_replay(tables):
    pending = {row["dlq_id"]: row for row in tables.waiting}
    for request in sorted(
        tables.rows("replay_requests"), key=itemgetter("requested_at", "request_id")
    ):
        entry = pending.pop(request["dlq_id"], None)
        yield select_fields(request, "request_id", "dlq_id") | {
            "status": "replayed" if entry else "not_found",
            "target_stream": entry
            and coalesce_fields(
                request | entry, ["target_stream", "original_stream"], "events"
            ),
            "fields_json": entry and compact(entry["fields"]),
        }


@expected
def dead_letter_counts(tables):
    entries = tables.rows("dead_letters")
    counts = Counter(
        (
            row["dead_lettered_at"].date(),
            label(decode_dead_letter(row["event_data"])[1]),
        )
        for row in entries
    )
    totals = Counter()
    for (day, raw_type), count in sorted(counts.items()):
        totals[raw_type] += count
        yield {
            "raw_event_type": raw_type,
            "entry_day": day,
            "entries": count,
            "dead_lettered_total": totals[raw_type],
        }


@expected
def source_lateness(tables):
    for source, rows in group_by(
        tables.events, lambda row: row["source"] or ""
    ).items():
        times = [
            (row["arrived_at"], sent)
            for row in rows
            if (sent := parse_source_time(row["source_timestamp"]))
        ]
        lags = [(arrived - sent).total_seconds() for arrived, sent in times]
        sent_times = [sent for _, sent in times]
        yield {
            "source": source,
            "messages": len(rows),
            "readable": len(lags),
            "ahead": sum(lag < 0 for lag in lags),
            "late_over_1h": sum(lag > 3600 for lag in lags),
            "max_lag_s": max(lags, default=None),
            "out_of_order": sum(
                sent < max(sent_times[: i + 1]) for i, sent in enumerate(sent_times)
            ),
        }


@expected
def payload_schema_profile(tables):
    parseable_events = [
        row
        for row in tables.kept("success")
        if parse_json_object(row["data"]) is not None
    ]
    for event_type, rows in group_by(
        parseable_events, itemgetter("event_type")
    ).items():
        fields = [
            (n, json_type(v), row["arrived_at"])
            for row in rows
            for n, v in parse_json_object(row["data"]).items()
        ]
        for (name, field_type), matches in group_by(fields, itemgetter(0, 1)).items():
            stats = {
                "events": len(matches),
                "type_share": len(matches) / len(rows),
                "first_seen_at": matches[0][2],
            }
            yield {
                "event_type": event_type,
                "member_name": name,
                "json_type": field_type,
            } | stats


@expected
def split_typed_payloads(tables):
    for row in tables.kept("success"):
        if schema := PAYLOAD_SCHEMAS.get(row["event_type"]):
            payload = parse_json_object(row["data"])
            invalid_fields = (
                []
                if payload is None
                else [
                    name
                    for name in schema
                    if not matches_type(payload.get(name), schema[name])
                ]
            )
            status = (
                "unreadable"
                if payload is None
                else "invalid" if invalid_fields else "valid"
            )
            yield select_fields(row, "msg_id", "event_type") | {
                "verdict": status,
                "bad_members": ",".join(sorted(invalid_fields)) or None,
            }


@expected
def order_state_upsert(tables):
    events = tables.payloads(["order_created", "order_updated"], order_id="string")
    for order_id, rows in group_by(
        events, lambda row: row["members"]["order_id"]
    ).items():
        created_event = next(
            (row for row in rows if row["event_type"] == "order_created"), None
        )
        amount = created_event and created_event["members"].get("amount")
        statuses = [
            row["members"].get("status")
            for row in rows
            if row["event_type"] == "order_updated"
        ]
        yield {
            "order_id": order_id,
            "created_at": created_event and created_event["arrived_at"],
            "amount": float(amount) if matches_type(amount, "double") else None,
            "status": next(
                (
                    status
                    for status in reversed(statuses)
                    if matches_type(status, "string")
                ),
                None,
            ),
            "updates": len(statuses),
            "last_seen_at": rows[-1]["arrived_at"],
        }


@expected
def payment_totals(tables):
    events = tables.payloads(
        ["payment_received"], payment_id="string", currency="string", amount="double"
    )
    valid_payments = [
        row for row in events if abs(Decimal(row["members"]["amount"])) < 10**12
    ]
    unique_payments = [
        rows[0]
        for rows in group_by(
            valid_payments, lambda row: row["members"]["payment_id"]
        ).values()
    ]
    groups = group_by(
        unique_payments,
        lambda row: (row["arrived_at"].date(), row["members"]["currency"].upper()),
    )
    for (day, currency), rows in groups.items():
        amounts = [
            Decimal(row["members"]["amount"]).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for row in rows
        ]
        yield {
            "arrival_day": day,
            "currency": currency,
            "payments": len(rows),
            "total_amount": sum(amounts),
        }


@expected
def pageview_sessions(tables):
    events = tables.payloads(
        ["analytics_pageview", "user_pageview"], session_id="string", page="string"
    )
    for session_id, rows in group_by(
        events, lambda row: row["members"]["session_id"]
    ).items():
        pages, times = [row["members"]["page"] for row in rows], [
            row["arrived_at"] for row in rows
        ]
        yield {
            "session_id": session_id,
            "views": len(rows),
            "distinct_pages": len(set(pages)),
            "visits": 1
            + sum(
                later - earlier > timedelta(minutes=30)
                for earlier, later in pairwise(times)
            ),
            "started_at": times[0],
            "ended_at": times[-1],
            "entry_page": pages[0],
            "exit_page": pages[-1],
        }


def _backlog_levels(scrapes):
    """Yield a worker's backlog size at each evaluation tick, from its first scrape until its last is stale."""
    step = timedelta(seconds=15)
    tick, end = (
        EPOCH + (min(scrapes)[0] - EPOCH) // step * step,
        max(scrapes)[0] + 21 * step,
    )
    while tick <= end:
        recent_scrapes = [
            scrape for scrape in scrapes if tick - 20 * step <= scrape[0] < tick
        ]
        yield tick, max(recent_scrapes)[1] if recent_scrapes else None
        tick += step


@expected
def stream_alert_transitions(tables):
    samples = [
        row
        for row in tables.rows("metric_samples")
        if row["metric"] == "event_backlog_size"
    ]
    finite = [
        row
        for row in samples
        if row["sample_value"] is not None and abs(row["sample_value"]) < float("inf")
    ]
    for worker, rows in group_by(finite, itemgetter("worker")).items():
        levels = list(
            _backlog_levels([(row["scraped_at"], row["sample_value"]) for row in rows])
        )
        for alert, threshold, hold_ticks in (
            ("EventBacklogHigh", 1000, 20),
            ("EventBacklogCritical", 5000, 8),
        ):
            breaches = 0
            for tick, level in levels:
                was_firing = breaches > hold_ticks
                breaches = breaches + 1 if (level or 0) > threshold else 0
                if was_firing != (breaches > hold_ticks):
                    transition = "resolved" if was_firing else "firing"
                    yield {
                        "alert": alert,
                        "worker": worker,
                        "tick": tick,
                        "transition": transition,
                        "backlog": level,
                    }
