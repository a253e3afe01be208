"""Strict, lossless parsing and canonical serialization of JSON objects.

On its own, ``from_json`` ignores content after the first value, reformats numbers, and cannot distinguish the
string ``"1"`` from the number ``1``. To avoid this, a regular expression tags scalars before parsing:
the string ``"abc"`` becomes ``":abc"`` and the number ``2.50`` becomes ``"2.50:"``. The first
character of a parsed *member* then identifies its JSON type, and its original format is preserved. An untagged
end marker, which cannot collide with tagged input, confirms that exactly one value preceded it.

Spark's parser also rejects valid JSON that is nested over 1,000 levels deep or has very long keys.
Rejected input that is long enough to hit either limit falls back to token-by-token parsing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.binding import let

# JSON string and number patterns. Possessive quantifiers avoid backtracking on long inputs.
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
_SCALAR = rf'(?s)"({_STRING_BODY})"?|(?<![0-9])({_NUMBER})(?=[ \t\r\n]*+[,\]}}])'
_TAGGED_SCALAR = rf'("):({_STRING_BODY}")|"([^":]++):"'
_SURROGATE_PAIR = r"\\u(D[89AB]..)\\u(D[C-F]..)"
_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

_LONG_TEXT_THRESHOLD = 2_000
_STRICT_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_TOKEN = rf'(?s)"{_STRING_BODY}"?|{_NUMBER}|true|false|null|[^ \t\r\n]'

# Matches an innermost array or object in a string of token symbols, where s is a string and v is any other value.
_FLAT_CONTAINER = r"\[(?:[sv](?:,[sv])*+)?\]|\{(?:s:[sv](?:,s:[sv])*+)?\}"


def _parse_before_marker(text: Column, marker: str, element_type: str) -> Column:
    tagged = F.regexp_replace(
        F.concat(F.lit("["), text, F.lit(",")), _SCALAR, '"$2:$1"'
    )
    return F.from_json(
        F.concat(tagged, F.lit(f"{marker}]")), f"array<{element_type}>", _STRICT
    )


def _tokenize_and_validate(text: Column) -> Column:
    """Return the tokens of a long input that is exactly one JSON value, else null. Validates by bottom-up reduction."""

    def classify_token(token: Column) -> Column:
        return (
            F.when(token.rlike(rf"\A{_STRICT_STRING}\z"), "s")
            .when(token.rlike(rf"\A(?:{_NUMBER}|true|false|null)\z"), "v")
            .when(token.rlike(r"\A[\[\]{}:,]\z"), token)
            .otherwise("?")
        )

    def reduce_containers(symbols: Column, _: Column) -> Column:
        is_reducible = symbols.rlike(rf"{_FLAT_CONTAINER}|\A[sv]\z")
        return F.when(
            is_reducible, F.regexp_replace(symbols, _FLAT_CONTAINER, "v")
        ).otherwise("?")

    def validate_tokens(tokens: Column) -> Column:
        return F.when(
            F.aggregate(
                tokens,
                F.array_join(F.transform(tokens, classify_token), ""),
                reduce_containers,
            ).isin("s", "v"),
            tokens,
        )

    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 0)
    return F.when(
        F.octet_length(text) > _LONG_TEXT_THRESHOLD, let(tokens, validate_tokens)
    )


def _entries_from_tokens(tokens: Column) -> Column:
    """Build the tagged entries Spark's parser would produce from a valid object's tokens, or null for non-objects."""

    def parse_scalar(token: Column) -> Column:
        return F.get(_parse_before_marker(token, "0", "string"), 0)

    def tag_token(token: Column) -> Column:
        tagged = F.btrim(F.to_json(F.array(parse_scalar(token))), F.lit("[]"))
        return F.when(token.rlike(r'\A["0-9-]'), tagged).otherwise(token)

    def track_boundaries(state: Column, position: Column) -> Column:
        token = F.element_at(tokens, position)
        depth = (
            state["depth"]
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        is_boundary = (position == 1) | (depth == 0) | (depth == 1) & (token == ",")
        boundaries = F.when(
            is_boundary, F.array_append(state["borders"], position)
        ).otherwise(state["borders"])
        return F.struct(depth.alias("depth"), boundaries.alias("borders"))

    def parse_entry(start: Column, end: Column) -> Column:
        nested_json = F.array_join(
            F.transform(F.slice(tokens, start + 3, end - start - 3), tag_token), ""
        )
        value = F.when(
            end - start == 4, parse_scalar(F.get(tokens, start + 2))
        ).otherwise(nested_json)
        return F.when(
            end - start >= 4,
            F.struct(
                parse_scalar(F.get(tokens, start)).alias("key"), value.alias("value")
            ),
        )

    def build_entries(state: Column) -> Column:
        boundaries = state["borders"]
        return F.array_compact(
            F.zip_with(
                boundaries, F.slice(boundaries, 2, F.size(boundaries)), parse_entry
            )
        )

    initial_state = F.expr(
        "named_struct('depth', 0, 'borders', cast(array() AS array<int>))"
    )
    return F.when(
        F.get(tokens, 0) == "{",
        F.aggregate(
            F.sequence(F.lit(1), F.size(tokens)),
            initial_state,
            track_boundaries,
            build_entries,
        ),
    )


def _entries_to_map(tagged_entries: Column) -> Column:
    """Convert tagged entries to a map with untagged keys, keeping the last value for duplicate keys."""

    def index_entry(entry: Column, position: Column) -> Column:
        return F.struct(
            F.substr(entry["key"], F.lit(2)).alias("name"),
            position,
            entry["value"].alias("value"),
        )

    def deduplicate_keys(members: Column) -> Column:
        deduped = F.filter(
            members,
            lambda member, i: ~member["name"].eqNullSafe(F.get(members, i + 1)["name"]),
        )
        return F.map_from_entries(
            F.transform(
                deduped, lambda member: F.struct(member["name"], member["value"])
            )
        )

    return let(F.sort_array(F.transform(tagged_entries, index_entry)), deduplicate_keys)


def _unescape_surrogate_pairs(text: Column) -> Column:
    """Decode the surrogate-pair escapes that Spark adds for characters above U+FFFF inside nested values."""

    def unescape(piece: Column) -> Column:
        code_units = F.unhex(F.regexp_replace(piece, _SURROGATE_PAIR, "$1$2"))
        return F.when(
            piece.rlike(_SURROGATE_PAIR), F.decode(code_units, "UTF-16BE")
        ).otherwise(piece)

    pieces = F.regexp_extract_all(text, F.lit(rf"{_SURROGATE_PAIR}|\\.|[^\\]++"), 0)
    unescaped = F.array_join(F.transform(pieces, unescape), "")
    return F.when(text.contains("\\uD"), unescaped).otherwise(text)


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one strictly valid JSON value. Returns false for null."""
    values = _parse_before_marker(text, '"end"', "string")
    return F.get(values, 1).eqNullSafe("end") | _tokenize_and_validate(text).isNotNull()


def json_members(text: Column) -> Column:
    """Parse ``text`` into a map of top-level members, or return null unless it is exactly one JSON object.

    Duplicate keys keep their last value. Read the values with the ``member_*`` functions.
    """
    objects = _parse_before_marker(text, '{"end":""}', "map<string,string>")
    parsed_entries = let(
        objects,
        lambda pair: F.when(
            F.get(pair, 1)["end"].isNotNull(), F.map_entries(F.get(pair, 0))
        ),
    )
    return _entries_to_map(
        F.coalesce(
            parsed_entries, let(_tokenize_and_validate(text), _entries_from_tokens)
        )
    )


def member_type(member: Column) -> Column:
    """Return the JSON type name: ``string``, ``number``, ``boolean``, ``object``, ``array`` or the string ``null``."""
    return (
        F.when(member.isNull(), "null")
        .when(member.startswith(":"), "string")
        .when(member.endswith(":"), "number")
        .when(member.startswith("{"), "object")
        .when(member.startswith("["), "array")
        .otherwise("boolean")
    )


def member_string(member: Column) -> Column:
    """Return the unescaped value of a JSON string member, or null for other types."""
    return F.when(member.startswith(":"), F.substr(member, F.lit(2)))


def member_number(member: Column) -> Column:
    """Return the original text of a JSON number member, or null for other types."""
    return F.when(
        ~member.startswith(":") & member.endswith(":"),
        F.substring_index(member, ":", 1),
    )


def member_text(member: Column) -> Column:
    """Return a string member's value, null for a JSON null, or compact JSON text for any other type."""
    return F.coalesce(
        member_string(member),
        member_number(member),
        F.regexp_replace(_unescape_surrogate_pairs(member), _TAGGED_SCALAR, "$1$2$3"),
    )


def members_as_fields(members: Column) -> Column:
    """Convert members to string-valued message fields, dropping nulls."""
    non_null_members = F.map_filter(members, lambda _, member: member.isNotNull())
    return F.transform_values(non_null_members, lambda _, member: member_text(member))


def sorted_entries(fields: Column | str, without: Sequence[str] = ()) -> Column:
    """Sort a string map's entries by key in code-point order, excluding null values and keys in ``without``."""
    return F.sort_array(
        F.filter(
            F.map_entries(fields),
            lambda entry: entry["value"].isNotNull() & ~entry["key"].isin(*without),
        )
    )


def compact_json(fields: Column | str, without: Sequence[str] = ()) -> Column:
    """Serialize a string map as a JSON object with sorted keys, no extra whitespace and minimal escaping."""
    return F.to_json(F.map_from_entries(sorted_entries(fields, without)))
