"""Tables maintained by the jobs, stored under a single root directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from millrace import schemas
from millrace.scratch import scratch_folder
from millrace.sources.folders import Location
from millrace.sources.log import MessageLog
from millrace.sources.tables import AppendTable, ExpiringTable, KeyedTable


class Warehouse:
    """Provides access to shared tables, job-specific tables and checkpoint locations."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint directory."""
        return cls(spark, scratch_folder(spark, purpose).uri)

    def append_table(self, name: str, schema: str | StructType) -> AppendTable:
        """Return the append-only table with the given name."""
        return AppendTable(self.root / name, schema)

    def keyed_table(
        self, name: str, schema: str | StructType, key: Sequence[str]
    ) -> KeyedTable:
        """Return the keyed table with the given name, which has one current row per key."""
        return KeyedTable(self.root / name, schema, key)

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job's offsets and state."""
        return f"{self.root.uri}/_checkpoints/{job_name}"

    @property
    def messages(self) -> MessageLog:
        """Raw messages from all streams."""
        return MessageLog(self.root / "messages", self.root / "trimmed_messages")

    @property
    def archive(self) -> AppendTable:
        """Messages trimmed from the log."""
        return self.append_table("archived_messages", schemas.MESSAGES)

    @property
    def processed(self) -> AppendTable:
        """Events that passed every processing step."""
        return self.append_table("processed", schemas.PROCESSED)

    @property
    def outcomes(self) -> AppendTable:
        """Processing outcomes. A row here marks its message as complete, so this table is written last."""
        return self.append_table("outcomes", schemas.OUTCOMES)

    @property
    def dead_letters(self) -> AppendTable:
        """Full history of dead-letter queue (DLQ) entries."""
        return self.append_table("dead_letters", schemas.DEAD_LETTERS)

    @property
    def replays(self) -> AppendTable:
        """Completed replays. Entries referenced here are no longer in the DLQ."""
        return self.append_table("dlq_replays", schemas.REPLAYS)

    @property
    def parked(self) -> AppendTable:
        """IDs of messages manually moved to the DLQ and excluded from further processing."""
        return self.append_table("parked_messages", "msg_id string")

    @property
    def claims(self) -> ExpiringTable:
        """Deduplication store containing the active claim for each fingerprint."""
        return ExpiringTable(self.root / "claims", schemas.CLAIMS, ["fingerprint"])

    @property
    def output(self) -> AppendTable:
        """Output streams containing accepted events as messages with string-only values."""
        return self.append_table("output_messages", schemas.FLAT_MESSAGES)

    @property
    def attempts(self) -> AppendTable:
        """Worker log with one row per processing attempt."""
        return self.append_table("attempts", f"{schemas.ATTEMPTS}, attempt bigint")

    @property
    def worker_events(self) -> AppendTable:
        """Worker start and stop events."""
        return self.append_table("worker_events", schemas.WORKER_EVENTS)
