"""Backfill historical messages in a single run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace import schemas
from millrace.functions.fingerprint import content_key
from millrace.jobs.history import find_historical_duplicates
from millrace.jobs.outputs import transform_for_output, write_unseen
from millrace.operators.dedup import with_duplicates
from millrace.scratch import materialize, temporary_folder
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.warehouse import Warehouse


def backfill_messages(
    messages: DataFrame, warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Route ``messages`` into the warehouse and return the stored outcomes table.

    Raises ``SchemaError`` before any write if the input does not match the message log schema. The input is
    read once, and a rerun appends only the rows that earlier runs did not write.
    """
    keyed_df = schemas.require_schema(messages, schemas.MESSAGES).withColumn(
        "content", content_key()
    )
    with temporary_folder(warehouse.spark):
        events = materialize(transform_for_output(keyed_df, settings.rules), "events")
        duplicates = find_historical_duplicates(events, warehouse, settings.dedup_ttl_s)
        write_unseen(
            with_duplicates(events, duplicates, settings.dedup_ttl_s), warehouse
        )
    return warehouse.outcomes.read()


def backfill(
    spark: SparkSession,
    input_path: str,
    output_root: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run ``backfill_messages`` on the Parquet data at ``input_path``, writing to the warehouse at ``output_root``."""
    return backfill_messages(
        spark.read.parquet(input_path), Warehouse(spark, output_root), settings
    )
