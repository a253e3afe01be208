"""Content hashing for event deduplication."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.binding import let
from millrace.functions.json_text import sorted_entries
from millrace.settings import VOLATILE_FIELDS

# Split JSON text into ASCII runs that need no escaping, single \u escapes, and runs of other characters.
_PLAIN_ASCII = r"(?:[ -\[\]-~]++|\\[^u])++"
_PIECES = rf"{_PLAIN_ASCII}|\\u....|[^ -~]++"


def _content_json(fields: str) -> Column:
    return F.to_json(sorted_entries(fields, without=VOLATILE_FIELDS))


def _escape_piece(piece: Column) -> Column:
    code_units = F.lower(F.hex(F.encode(piece, "UTF-16BE")))
    return (
        F.when(
            F.ascii(piece) > ord("~"), F.regexp_replace(code_units, ".{4}", r"\\u$0")
        )
        .when(piece.startswith("\\u"), F.lower(piece))
        .otherwise(piece)
    )


def _escape_to_ascii(text: Column) -> Column:
    pieces = F.regexp_extract_all(text, F.lit(_PIECES), 0)
    escaped = F.array_join(F.transform(pieces, _escape_piece), "")
    return F.when(text.rlike(rf"\A{_PLAIN_ASCII}\z"), text).otherwise(escaped)


def _as_object(entries_json: Column) -> Column:
    """Rewrite ``[{"key":"a","value":"b"},...]`` as ``{"a": "b", ...}``.

    Quotes inside strings are escaped, so string replacement only matches the ``key`` and ``value`` field names.
    """
    prefix, suffix = '[{"key":', "}]"
    inner_bytes = F.octet_length(entries_json) - len(prefix + suffix)
    inner = F.substr(entries_json.cast("binary"), F.lit(len(prefix) + 1), inner_bytes)
    members = F.replace(inner.cast("string"), F.lit(',"value":'), F.lit(": "))
    return F.concat(
        F.lit("{"), F.replace(members, F.lit('},{"key":'), F.lit(", ")), F.lit("}")
    )


def canonical_json(fields: str) -> Column:
    """Serialize an event's content as ASCII-only JSON with sorted keys and a space after each separator."""
    return let(let(_content_json(fields), _as_object), _escape_to_ascii)


@cache
def fingerprint(fields: str = "msg_fields") -> Column:
    """Return the SHA-256 of the canonical JSON in lowercase hex, as stored in the claims table."""
    return F.sha2(canonical_json(fields), 256)


@cache
def content_key(fields: str = "msg_fields") -> Column:
    """Return a deduplication key that matches exactly when fingerprints do, at half the cost and size.

    Intended for jobs that only compare messages with each other, never with the claims table.
    """
    return F.unhex(F.sha2(_content_json(fields), 256))
