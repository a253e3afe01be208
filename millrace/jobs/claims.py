"""Maintenance jobs for the deduplication store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.operators.claims import released_claims
from millrace.operators.sketches import build_bloom_filter
from millrace.sources.warehouse import Warehouse


def import_claims(claims: DataFrame, warehouse: Warehouse) -> None:
    """Initialize the store from existing claims. No-op if the store has already been written to."""
    if not warehouse.claims.batches():
        warehouse.claims.replace(claims, "imported")


def release_claims(releases: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Delete released claims so their content is accepted again, and return the remaining claims."""
    warehouse.claims.delete(released_claims(warehouse.claims.read(), releases))
    return warehouse.claims.read()


def build_claims_bloom_filter(claims: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write a Bloom filter of ``claims`` for later membership checks, and return the stored table."""
    bloom_filter = build_bloom_filter(claims)
    table = warehouse.keyed_table("claims_bloom", bloom_filter.schema, ["block"])
    table.replace(bloom_filter)
    return table.read()
