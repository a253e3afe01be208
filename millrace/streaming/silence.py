"""Detect gaps in producer activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.clock import HOUR_S, period_number, seconds_between
from millrace.operators.producers import source_label
from millrace.scratch import cached
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.tables import KeyedTable
from millrace.sources.warehouse import Warehouse
from millrace.streaming.batches import start_batches

SILENCES = "source string, silent_since timestamp, resumed_at timestamp"
LAST_SEEN = "source string, last_at timestamp"


def silences_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of message gaps per source. ``resumed_at`` is null while a gap is open."""
    return warehouse.keyed_table("silences", SILENCES, ["source", "silent_since"])


def _find_gaps(activity: DataFrame, max_gap_s: int) -> DataFrame:
    """Return gaps over ``max_gap_s`` between a source's activity windows, or from its last to the latest arrival."""
    latest_arrival = activity.agg(F.max("last_at")).scalar()
    resumed_at = F.lead("first_at").over(
        Window.partitionBy("source").orderBy("first_at")
    )
    return (
        activity.filter(F.col("source") != "")
        .select(
            "source",
            F.col("last_at").alias("silent_since"),
            resumed_at.alias("resumed_at"),
        )
        .filter(
            seconds_between("silent_since", F.coalesce("resumed_at", latest_arrival))
            > max_gap_s
        )
    )


def start_silence_monitor(
    messages: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    max_gap_s: int = HOUR_S,
) -> StreamingQuery:
    """Upsert gaps longer than ``max_gap_s`` as they open and close. The stream must be in arrival order.

    The latest arrival across all sources serves as the current time. Arrivals are aggregated to the
    first and last in each tumbling window of ``max_gap_s`` seconds, since no reportable gap fits inside
    one. Gap detection therefore costs no more for a high-volume source than for a low-volume one.
    """
    last_seen = warehouse.keyed_table("sources_last_seen", LAST_SEEN, ["source"])

    def process_batch(arrivals: DataFrame, batch_id: str) -> None:
        activity = (
            arrivals.unionByName(
                last_seen.read().withColumnRenamed("last_at", "arrived_at")
            )
            .groupBy("source", period_number("arrived_at", max_gap_s).alias("stretch"))
            .agg(
                F.min("arrived_at").alias("first_at"),
                F.max("arrived_at").alias("last_at"),
            )
        )
        with cached(activity) as cached_activity:
            silences_table(warehouse).upsert(
                _find_gaps(cached_activity, max_gap_s), batch_id
            )
            last_seen.replace(
                cached_activity.groupBy("source").agg(
                    F.max("last_at").alias("last_at")
                ),
                batch_id,
            )

    arrivals = messages.select(source_label(settings.rules), "arrived_at")
    return start_batches(
        arrivals,
        "silence-watch",
        process_batch,
        written_last=last_seen,
        warehouse=warehouse,
        settings=settings,
    )
