"""Column expressions that extract and classify raw message fields."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.binding import let
from millrace.functions.json_text import compact_json
from millrace.settings import DEFAULT_RULES, EventRules

UNKNOWN = "unknown"

# Matches the last character of a camelCase word or acronym that is followed by another word.
_WORD_END = r"[a-z\p{Nd}](?=[A-Z])|[A-Z](?=[A-Z][a-z])"


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def resolve_standard_field(
    fields: Column, name: str, rules: EventRules = DEFAULT_RULES
) -> Column:
    """Return the value of the highest-precedence non-null alias of ``name``, even if it is empty."""
    return F.coalesce(*(fields[alias] for alias in rules.aliases[name]))


def has_alias_conflict(fields: Column, rules: EventRules = DEFAULT_RULES) -> Column:
    """Check whether two aliases of the same standard column have different non-null values."""
    alias_values = [
        F.array(*(fields[alias] for alias in aliases))
        for aliases in rules.aliases.values()
    ]
    return _any_of(
        ~F.array_min(values).eqNullSafe(F.array_max(values)) for values in alias_values
    )


def metadata_json(fields: Column, rules: EventRules = DEFAULT_RULES) -> Column:
    """Serialize fields that are not aliases of a standard column to JSON, or return null if there are none."""
    known_aliases = [alias for aliases in rules.aliases.values() for alias in aliases]
    return let(
        compact_json(fields, without=known_aliases),
        lambda text: F.when(text != "{}", text),
    )


def type_label(fields: Column) -> Column:
    """Return the raw event type, before normalization, for use as a metric label."""
    return F.coalesce(fields["event_type"], fields["type"], F.lit(UNKNOWN))


def snake_case(name: Column) -> Column:
    """Convert to snake case: ``HTTPError``, ``httpError``, ``http-error`` and ``Http Error`` become ``http_error``."""
    delimited = F.when(F.lower(name) == name, name).otherwise(
        F.lower(F.regexp_replace(name, _WORD_END, "$0_"))
    )
    return F.replace(
        F.replace(delimited, F.lit("-"), F.lit("_")), F.lit(" "), F.lit("_")
    )


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null or empty. Whitespace-only strings are not considered blank."""
    return text.isNull() | (text == "")


def _label_by_prefix(
    text: Column, prefixes_by_label: Mapping[str, tuple[str, ...]], default: str
) -> Column:
    labels = [
        F.when(_any_of(text.startswith(prefix) for prefix in prefixes), label)
        for label, prefixes in prefixes_by_label.items()
    ]
    return F.coalesce(*labels, F.lit(default))


def category(event_type: Column, rules: EventRules = DEFAULT_RULES) -> Column:
    """Return the category of a snake-cased event type."""
    return _label_by_prefix(event_type, rules.categories, rules.default_category)


def priority(event_type: Column, rules: EventRules = DEFAULT_RULES) -> Column:
    """Return the priority of a snake-cased event type."""
    return _label_by_prefix(event_type, rules.priorities, rules.default_priority)
