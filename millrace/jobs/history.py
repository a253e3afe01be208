"""Detect duplicates across the full warehouse history, for jobs that do not use the claims table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.fingerprint import content_key
from millrace.jobs.replay import republished_ids
from millrace.operators.claims import separate_by_releases
from millrace.operators.dedup import find_duplicates
from millrace.operators.skew import materialize_and_join
from millrace.schemas import LOG_ORDER
from millrace.scratch import materialize
from millrace.sources.warehouse import Warehouse


def find_content_matches(targets: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the ``content`` key and log position of each message whose key appears in ``targets``."""
    keyed_messages = messages.select(content_key().alias("content"), *LOG_ORDER)
    target_keys = targets.select("content", F.lit(True).alias("is_wanted")).distinct()
    return materialize(
        materialize_and_join(keyed_messages, target_keys, ["content"], "msg_id")
        .filter("is_wanted")
        .drop("is_wanted"),
        "copies",
    )


def find_historical_duplicates(
    keyed_messages: DataFrame, warehouse: Warehouse, ttl_s: int
) -> DataFrame:
    """Find duplicates among stored messages using their ``content`` key column.

    Archived messages retain their deduplication claims. A replay releases the claim of the failed original,
    so the republished message is not treated as a duplicate of any earlier message.
    """
    candidates = keyed_messages.select("content", *LOG_ORDER)
    if warehouse.archive.folder.exists():
        candidates = candidates.unionByName(
            find_content_matches(candidates, warehouse.archive.read()).join(
                candidates, "msg_id", "left_anti"
            )
        )
    if (replayed_ids := republished_ids(warehouse)) is not None:
        candidates = candidates.withColumn("fingerprint", F.hex("content"))
        releases = candidates.join(replayed_ids, "msg_id", "left_semi").selectExpr(
            "fingerprint", "arrived_at AS released_at"
        )
        candidates = separate_by_releases(candidates, releases).withColumn(
            "content", F.col("fingerprint")
        )
    return materialize(
        find_duplicates(candidates, [ttl_s], content="content"), "duplicates"
    )
