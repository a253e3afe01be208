"""Helpers that make Spark evaluate an expensive expression only once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` in a generator so downstream filters read the column instead of recomputing it.

    Predicate pushdown inlines a regular column's expression into every pushed filter, but Spark cannot
    push a filter below the generator that produces the column.
    """
    return F.explode(F.array(value))
