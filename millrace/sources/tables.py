"""Parquet output tables with idempotent writes, so a restarted job does not duplicate rows.

Each write is staged in a hidden directory and committed with a single rename, so readers never see
a partial batch. A batch may have an ID; writing an ID that is already committed is a no-op.
Files are never overwritten or deleted. The file system must support atomic directory renames,
which Spark's streaming checkpoints also require.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import dropwhile
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.schemas import parse_schema
from millrace.sources.folders import Location

# Version types for a keyed table. A full snapshot sorts last among versions with the same number.
_CHANGES = "changes"
_DELETES = "deletes"
_FULL = "full"

_METADATA_FILE = "_note.json"


def _validate_batch_id(batch: str) -> str:
    if not re.fullmatch(r"[\w.-]+", batch):
        raise ValueError(
            f"a batch name may hold only letters, digits, '_', '.' and '-', unlike {batch!r}"
        )
    return batch


class _ParquetTable:
    def __init__(self, folder: Location, schema: str | StructType) -> None:
        self.folder = folder
        self.spark = folder.spark
        self.schema = (
            parse_schema(schema) if isinstance(schema, str) else schema.toNullable()
        )

    def _no_rows(self) -> DataFrame:
        return self.spark.sql("SELECT 1 LIMIT 0").to(self.schema)

    def _stage(self, rows: DataFrame) -> Location:
        staging_dir = self.folder / f"_pending-{uuid.uuid4().hex}"
        rows.select(*self.schema.names).to(self.schema).write.parquet(
            staging_dir.uri, compression="zstd"
        )
        return staging_dir


class AppendTable(_ParquetTable):
    """Append-only table, partitioned by ``batch`` and readable by any Parquet reader."""

    def has(self, batch: str) -> bool:
        """Return whether the batch has been committed."""
        return (self.folder / f"batch={_validate_batch_id(batch)}").exists()

    def read(self, batch: str | None = None) -> DataFrame:
        """Read all currently committed rows, or only those in the given batch."""
        folder = self.folder if batch is None else self.folder / f"batch={batch}"
        if not folder.exists():
            return self._no_rows()
        return (
            self.spark.read.schema(self.schema)
            .parquet(folder.uri)
            .select(*self.schema.names)
        )

    def append(self, rows: DataFrame, batch: str | None = None) -> str:
        """Append ``rows`` unless the batch is already committed, and return the batch ID."""
        batch = batch or f"run-{uuid.uuid4().hex}"
        if not self.has(batch):
            self._stage(rows).rename(self.folder / f"batch={batch}")
        return batch

    def matching(self, rows: DataFrame, key: str) -> DataFrame:
        """Return stored rows whose key appears in ``rows``. Older files are skipped if keys increase over time."""
        min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
        in_range_df = self.read().filter(
            F.col(key).between(F.lit(min_key), F.lit(max_key))
        )
        return in_range_df.join(rows.select(key).distinct(), key, "left_semi")

    def unseen(self, rows: DataFrame, *key: str) -> DataFrame:
        """Return the input rows whose key is not in the table."""
        if not self.folder.exists():
            return rows
        existing_keys_df = self.read().select(*key).distinct()
        return rows.join(existing_keys_df, list(key), "left_anti").select(*rows.columns)

    def append_unseen(self, rows: DataFrame, *key: str) -> str:
        """Append the input rows whose key is not already in the table."""
        return self.append(self.unseen(rows, *key))


class _Version(NamedTuple):
    number: int
    kind: str
    batch: str

    @classmethod
    def parse(cls, folder_name: str) -> _Version:
        number, kind, batch = folder_name.removeprefix("version=").split("_", 2)
        return cls(int(number), kind, batch)

    @property
    def folder_name(self) -> str:
        return f"version={self.number:010d}_{self.kind}_{self.batch}"


class KeyedTable(_ParquetTable):
    """Merge-on-read table with one current row per key.

    Data is stored as a full snapshot followed by upserts and tombstones, so write cost scales with
    the change rather than the table size, and a write does not overwrite another job's changes.
    Versions are compacted into one when a read would have to merge more than ``max_versions``.
    """

    def __init__(
        self,
        folder: Location,
        schema: str | StructType,
        key: Sequence[str],
        max_versions: int = 16,
    ) -> None:
        super().__init__(folder, schema)
        self.key = list(key)
        self.max_versions = max_versions

    def batches(self) -> list[str]:
        """Return the committed batch IDs, oldest first."""
        return [version.batch for version in self._versions()]

    def has(self, batch: str | None) -> bool:
        """Return whether the batch has been committed."""
        return batch is not None and _validate_batch_id(batch) in self.batches()

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the given ``keys``."""
        return self._merge(self._current_versions(), keys)

    def rows_to_merge(self) -> int:
        """Count the stored rows that a read must scan, without shuffling them."""
        versions = self._current_versions()
        return self._scan(versions).count() if versions else 0

    def replace(self, rows: DataFrame, batch: str | None = None) -> None:
        """Replace the table contents with ``rows``, unless the batch is already committed."""
        self._add_version(rows, _FULL, batch)

    def upsert(
        self, rows: DataFrame, batch: str | None = None, keep: Column | None = None
    ) -> None:
        """Insert or update one row per key, unless the batch is already committed.

        Rows that do not satisfy the ``keep`` predicate are dropped during compaction.
        """
        self._add_version(rows, _CHANGES, batch)
        if len(self._current_versions()) > self.max_versions:
            self.compact(keep)

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows with the given keys."""
        tombstones_df = self._no_rows().unionByName(
            keys.select(*self.key).distinct(), allowMissingColumns=True
        )
        self._add_version(tombstones_df, _DELETES, None)

    def compact(self, keep: Column | None = None) -> None:
        """Rewrite the current rows that satisfy ``keep`` as one snapshot, reusing the latest version number."""
        versions = self._current_versions()
        if versions:
            rows = self._merge(versions).filter(F.lit(True) if keep is None else keep)
            self._stage(rows).rename(
                self.folder
                / _Version(versions[-1].number, _FULL, "compacted").folder_name
            )

    def superseded(self) -> list[str]:
        """Return the directories whose files are obsolete. Their names still record the committed batches."""
        current = self._current_versions()
        return [
            self._uri(version) for version in self._versions() if version not in current
        ]

    def _uri(self, version: _Version) -> str:
        return f"{self.folder.uri}/{version.folder_name}"

    def _versions(self) -> list[_Version]:
        return [_Version.parse(name) for name in self.folder.names("version=")]

    def _current_versions(self) -> list[_Version]:
        versions = self._versions()
        snapshot_index = max(
            (i for i, version in enumerate(versions) if version.kind == _FULL),
            default=0,
        )
        return versions[snapshot_index:]

    def _scan(self, versions: Sequence[_Version]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", self.folder.uri)
        return reader.parquet(*map(self._uri, versions))

    def _merge(
        self, versions: Sequence[_Version], keys: DataFrame | None = None
    ) -> DataFrame:
        if not versions:
            return self._no_rows()
        rows = self._scan(versions)
        if keys is not None:
            rows = rows.join(keys.select(*self.key).distinct(), self.key, "left_semi")
        if len(versions) > 1:
            newest_first = Window.partitionBy(*self.key).orderBy(F.desc("version"))
            rows = rows.withColumn("_age", F.row_number().over(newest_first)).filter(
                "_age = 1"
            )
        if any(version.kind == _DELETES for version in versions):
            rows = rows.filter(f"split_part(version, '_', 2) <> '{_DELETES}'")
        return rows.select(*self.schema.names)

    def _add_version(self, rows: DataFrame, kind: str, batch: str | None) -> None:
        if not self.has(batch):
            self._commit(self._stage(rows), kind, batch)

    def _commit(self, staging_dir: Location, kind: str, batch: str | None) -> None:
        next_version = (
            max((version.number for version in self._versions()), default=-1) + 1
        )
        staging_dir.rename(
            self.folder / _Version(next_version, kind, batch or "unnamed").folder_name
        )


class ExpiringTable(KeyedTable):
    """Keyed table whose rows expire when the source stream's event time reaches their ``expires_at``.

    Each version's metadata records the stream position and its latest expiry, so reads skip fully expired
    versions. A key must have expired or been deleted before it is written again.
    """

    def position(self) -> list | None:
        """Return the stream position: event time in microseconds, followed by any tiebreakers."""
        versions = self._versions()
        return self._note(versions[-1]).get("position") if versions else None

    def advance(self, rows: DataFrame, position: list, ttl_us: int, batch: str) -> None:
        """Advance to ``position`` and add the unexpired ``rows``, which must expire within ``ttl_us`` of it."""
        if not self.has(batch):
            staging_dir = super()._stage(
                rows.filter(F.unix_micros("expires_at") > position[0])
            )
            (staging_dir / _METADATA_FILE).write_json(
                {"position": position, "last_expiry": position[0] + ttl_us}
            )
            self._commit(staging_dir, _CHANGES, batch)
        if len(super()._current_versions()) > self.max_versions:
            self.compact()

    def outliving(self, cutoff_us: int) -> DataFrame:
        """Return current rows expiring after ``cutoff_us``, skipping the scan if metadata shows there are none."""
        expiries = (
            self._note(version).get("last_expiry") or inf
            for version in self._current_versions()
        )
        if all(expiry <= cutoff_us for expiry in expiries):
            return self._no_rows()
        return self.read().filter(F.unix_micros("expires_at") > cutoff_us)

    @contextmanager
    def replacing(self, rows: DataFrame, batch: str) -> Iterator[int]:
        """Stage ``rows`` and yield the row count, then replace the table contents if the block succeeds."""
        observation = Observation()
        metrics = F.count("*").alias("rows"), F.unix_micros(F.max("expires_at")).alias(
            "last_expiry"
        )
        staging_dir = super()._stage(rows.observe(observation, *metrics))
        yield observation.get["rows"]
        if not self.has(batch):
            (staging_dir / _METADATA_FILE).write_json(
                {
                    "position": self.position(),
                    "last_expiry": observation.get["last_expiry"],
                }
            )
            self._commit(staging_dir, _FULL, batch)

    def _note(self, version: _Version) -> dict:
        metadata_file = self.folder / f"{version.folder_name}/{_METADATA_FILE}"
        return metadata_file.read_json() if metadata_file.exists() else {}

    def _stage(self, rows: DataFrame) -> Location:
        staging_dir = super()._stage(rows)
        staged_df = self.spark.read.schema(self.schema).parquet(
            f"{staging_dir.uri}/*.parquet"
        )
        (last_expiry,) = staged_df.agg(F.unix_micros(F.max("expires_at"))).first()
        (staging_dir / _METADATA_FILE).write_json(
            {"position": self.position(), "last_expiry": last_expiry}
        )
        return staging_dir

    def _current_versions(self) -> list[_Version]:
        versions = super()._current_versions()
        if position := self.position():
            versions = [
                v
                for v in versions
                if (self._note(v).get("last_expiry") or inf) > position[0]
            ]
        return list(dropwhile(lambda version: version.kind == _DELETES, versions))

    def _scan(self, versions: Sequence[_Version]) -> DataFrame:
        rows = super()._scan(versions)
        position = self.position()
        return (
            rows.filter(
                f"expires_at IS NULL OR expires_at > timestamp_micros({position[0]})"
            )
            if position
            else rows
        )
