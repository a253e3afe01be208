"""Infer an event's type from its payload.

Each payload has several *signatures*, ranging from its word sequence to a wildcard. Training finds
each signature's most frequent type and its reliability; prediction uses the payload's most reliable
signature. The model is a lookup table, so it supports any number of types. It does not require valid
JSON, so it also handles truncated payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.binding import let
from millrace.operators.skew import join_materialized
from millrace.scratch import materialize

# Pseudocount of misclassifications added to each signature when estimating its reliability.
RELIABILITY_SMOOTHING = 3

_JSON_KEY_PATTERN = r'"([^"\\]*+)"\s*+:'


def _extract_signatures(payload: Column) -> Column:
    def build_signatures(json_keys: Column) -> Column:
        return F.array(
            F.xxhash64(F.lit("wording"), F.regexp_replace(payload, r"[^\p{L}]++", " ")),
            F.xxhash64(F.lit("members"), F.sort_array(F.array_distinct(json_keys))),
            F.xxhash64(F.lit("first member"), F.get(json_keys, 0)),
        )

    return let(
        F.regexp_extract_all(payload, F.lit(_JSON_KEY_PATTERN), 1), build_signatures
    )


def _wildcard_signature() -> Column:
    """Return the signature that matches every payload."""
    return F.xxhash64(F.lit("anything"))


def train(events: DataFrame) -> DataFrame:
    """Compute each signature's ``best`` type and reliability from events with ``data`` and ``event_type``."""
    signatures = F.array_append(
        _extract_signatures(F.col("data")), _wildcard_signature()
    )
    return (
        events.select("event_type", F.explode(signatures).alias("signature"))
        .groupBy("signature", "event_type")
        .count()
        .groupBy("signature")
        .agg(
            F.struct(
                (F.max("count") / (F.sum("count") + RELIABILITY_SMOOTHING)).alias(
                    "reliability"
                ),
                F.max(F.struct("count", "event_type"))["event_type"].alias(
                    "event_type"
                ),
            ).alias("best")
        )
    )


def predict_event_types(events: DataFrame, model: DataFrame) -> DataFrame:
    """Return the ``known_type`` and ``suggested_type`` per ``msg_id``. The suggestion uses only ``data``.

    The wildcard fallback is a scalar subquery and is not part of the join.
    """
    model = materialize(model, "type-model")
    fallback = (
        model.filter(F.col("signature") == _wildcard_signature())
        .agg(F.max("best"))
        .scalar()
    )
    signature = F.explode(_extract_signatures(F.col("data"))).alias("signature")
    event_signatures = events.select(
        "msg_id", F.col("event_type").alias("known_type"), signature
    )
    return (
        join_materialized(
            event_signatures,
            model.select("signature", "best.*"),
            ["signature"],
            "msg_id",
        )
        .groupBy("msg_id", "known_type")
        .agg(F.max(F.struct("reliability", "event_type")).alias("best"))
        .select(
            "msg_id",
            "known_type",
            F.greatest("best", fallback)["event_type"].alias("suggested_type"),
        )
    )
