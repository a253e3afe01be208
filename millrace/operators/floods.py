"""Exact deduplication of hot keys: content keys with far too many rows for one task.

Whether a message is kept depends on the previous kept message, so a hot key cannot simply be partitioned
by time. It can be partitioned by *phase*, the arrival time modulo the TTL. A claim expires at the phase at
which it started, so while messages keep arriving, the next kept message falls in the same narrow *band* of
phases, one TTL period later. If that band has no later message in that period, the next kept message is
the first of some band in some period. This gives three distributed steps:

1. Per band, compute the candidate run of kept messages starting at the first message of each period.
2. Per key, chain the candidate runs by their endpoints to find the runs that actually occur.
3. Per band, replay those runs to identify the kept messages.

Bands are narrower where arrivals are dense. With n messages over p periods, steady or bursty, no step
collects much more than sqrt(n * p) timestamps in one group, and identical timestamps count once.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.clock import floor_div
from millrace.operators.skew import materialize_and_join

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CONTENT_KEY = ["content", "ttl_us"]

_NUM_QUANTILES = 32

# The phases of a key's arrival quantiles split the period into ranges of similar load, each then divided evenly.
_BALANCED_BAND_SQL = f"""
    aggregate(
        transform(milestones, at -> pmod(at, ttl_us)),
        named_struct('low', 0L, 'high', ttl_us),
        (ends, cut) -> if(
            cut <= pmod(at_us, ttl_us),
            named_struct('low', greatest(ends.low, cut), 'high', ends.high),
            named_struct('low', ends.low, 'high', least(ends.high, cut))
        ),
        ends -> pmod(at_us, ttl_us) - (pmod(at_us, ttl_us) - ends.low) % ceil(
            (ends.high - ends.low) * {_NUM_QUANTILES}
            / sqrt(estimated_rows / ((element_at(milestones, -1) - milestones[0]) / ttl_us + 1))
        )
    )
"""


def arrival_quantiles() -> Column:
    """Aggregate a hot key's ``at_us`` into evenly spaced approximate quantiles, aliased ``milestones``."""
    probabilities = [i / _NUM_QUANTILES for i in range(_NUM_QUANTILES + 1)]
    return F.expr(
        f"percentile_approx(at_us, array{tuple(probabilities)}, 1000) AS milestones"
    )


def assign_balanced_band() -> Column:
    """Compute a row's band, identified by its lowest phase, from its key's ``milestones`` and ``estimated_rows``."""
    return F.expr(_BALANCED_BAND_SQL)


def _find_band_successors(at: np.ndarray, ttl: int) -> np.ndarray:
    """Return the next kept index for each of a band's sorted timestamps, or its own index at the end of a run."""
    next_indexes = np.minimum(np.searchsorted(at, at + ttl), len(at) - 1)
    has_successor = (at[next_indexes] >= at + ttl) & (
        at[next_indexes] // ttl == at // ttl + 1
    )
    return np.where(has_successor, next_indexes, np.arange(len(at)))


def _traverse_successors(successors: np.ndarray, starts: Iterable[int]) -> list[int]:
    visited = []
    for index in starts:
        visited.append(index)
        while successors[visited[-1]] != visited[-1]:
            visited.append(successors[visited[-1]])
    return visited


def _find_candidate_runs(at: np.ndarray, ttl: int) -> list[list[int]]:
    """Return the first and last timestamp of the candidate run starting at each period's first timestamp."""
    end_indexes = _find_band_successors(at, ttl)
    while not np.array_equal(end_indexes, next_indexes := end_indexes[end_indexes]):
        end_indexes = next_indexes
    _, start_indexes = np.unique(at // ttl, return_index=True)
    return np.column_stack([at[start_indexes], at[end_indexes[start_indexes]]]).tolist()


def _resolve_run_starts(
    firsts: np.ndarray, lasts: np.ndarray, bands: np.ndarray, ttl: int
) -> list[list[int]]:
    """Return the start timestamp and band of each actual run. A run starts once the previous one has expired."""
    next_indexes = np.searchsorted(firsts, lasts + ttl)
    successors = np.where(
        next_indexes < len(firsts), next_indexes, np.arange(len(firsts))
    )
    return np.column_stack([firsts, bands])[
        _traverse_successors(successors, [0])
    ].tolist()


def _find_kept_timestamps(at: np.ndarray, starts: np.ndarray, ttl: int) -> np.ndarray:
    return at[
        _traverse_successors(
            _find_band_successors(at, ttl), np.searchsorted(at, starts)
        )
    ]


def _explode_udf(
    func: Callable[..., Iterable], element_type: str, *columns: str
) -> Column:
    """Apply ``func`` to each row's ``columns`` in a pandas UDF and explode the result. Arrays are NumPy arrays."""

    def apply(*args: pd.Series) -> pd.Series:
        return pd.Series(list(map(func, *args)), dtype=object)

    return F.explode(F.pandas_udf(apply, f"array<{element_type}>")(*columns))


def _find_claim_starts(messages: DataFrame) -> DataFrame:
    """Return the ``at_us`` timestamps of the kept messages for each content key."""
    # The final join drops null bands anyway. Filtering here lets both consumers of the bands reuse one shuffle.
    banded = messages.where(F.isnotnull("band"))
    bands = banded.groupBy(*_CONTENT_KEY, "band").agg(
        F.expr("sort_array(collect_set(at_us)) AS instants")
    )
    run_start = _explode_udf(
        _resolve_run_starts,
        "array<bigint>",
        "runs.first",
        "runs.last",
        "runs.band",
        "ttl_us",
    )
    starts_by_band = (
        bands.withColumn(
            "run",
            _explode_udf(_find_candidate_runs, "array<bigint>", "instants", "ttl_us"),
        )
        .groupBy(*_CONTENT_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(run[0] AS first, run[1] AS last, band))) AS runs"
            )
        )
        .select(*_CONTENT_KEY, run_start.alias("start"))
        .groupBy(*_CONTENT_KEY, F.expr("start[1] AS band"))
        .agg(F.expr("collect_list(start[0]) AS starts"))
    )
    kept_timestamp = _explode_udf(
        _find_kept_timestamps, "bigint", "instants", "starts", "ttl_us"
    )
    return bands.join(starts_by_band, [*_CONTENT_KEY, "band"]).select(
        *_CONTENT_KEY, kept_timestamp.alias("at_us")
    )


def find_hot_key_duplicates(messages: DataFrame) -> DataFrame:
    """Return the duplicates in ``messages``, with the ``kept_msg_id`` and ``expires_us`` of the matching claim.

    ``messages`` must have ``content``, ``ttl_us``, ``at_us``, ``seq``, ``msg_id`` and ``band``. Any partitioning
    of a key's phases into intervals gives the same result.
    """
    at, ttl = F.col("at_us"), F.col("ttl_us")
    period = floor_div(at, ttl)
    claim_starts = _find_claim_starts(messages).withColumn("is_start", F.lit(True))
    claims = (
        materialize_and_join(messages, claim_starts, [*_CONTENT_KEY, "at_us"], "msg_id")
        .where("is_start")
        .groupBy(*_CONTENT_KEY, "at_us")
        .agg(F.expr("min(struct(seq, msg_id)).msg_id AS kept_msg_id"))
        .withColumns(
            {"expires_us": at + ttl, "period": F.explode(F.array(period, period + 1))}
        )
        .drop("at_us")
    )
    return (
        materialize_and_join(
            messages.withColumn("period", period),
            claims,
            [*_CONTENT_KEY, "period"],
            "msg_id",
        )
        .where("expires_us - at_us BETWEEN 1 AND ttl_us AND msg_id <> kept_msg_id")
        .drop("period")
    )
