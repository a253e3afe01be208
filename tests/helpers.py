"""Helpers for building test inputs, comparing results and injecting job failures."""

from __future__ import annotations

import re
from collections import defaultdict
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from millrace import schemas
from millrace.sources.folders import Location

START = datetime(2025, 3, 1, tzinfo=UTC)
HOUR = 3_600


def at(seconds):
    return START + timedelta(seconds=seconds)


def arrow_table(rows, schema):
    """Build an Arrow table from dicts or tuples. Missing columns are null."""
    columns = schemas.column_names(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schemas.parse_schema(schema)))


def make_df(spark, rows, schema):
    return spark.createDataFrame(
        arrow_table(rows, schema), schemas.parse_schema(schema)
    )


def make_message(msg_number, seconds, stream="events", **fields):
    return {
        "msg_id": f"m{msg_number}",
        "seq": msg_number,
        "arrived_at": at(seconds),
        "stream_name": stream,
        "msg_fields": fields,
    }


def collect_records(df):
    """Collect a DataFrame's rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def collect_column(df, column):
    return [row[column] for row in collect_records(df.select(column))]


def _normalize_value(value):
    is_naive = isinstance(value, datetime) and value.tzinfo is None
    return value.replace(tzinfo=UTC) if is_naive else value


def _sort_rows(rows, columns):
    normalized_rows = [
        [_normalize_value(row[column]) for column in columns] for row in rows
    ]
    return sorted(
        normalized_rows,
        key=lambda row: [str(value) for value in row if not isinstance(value, float)],
    )


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing only the columns in ``expected``."""
    assert len(actual) == len(expected)
    columns = list(expected[0]) if expected else []
    for actual_row, expected_row in zip(
        _sort_rows(actual, columns), _sort_rows(expected, columns)
    ):
        approx_row = [
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        ]
        assert dict(zip(columns, actual_row)) == dict(zip(columns, approx_row))


def _table_name(path):
    segments = [
        name
        for name in path.split("/")
        if "=" not in name and not name.startswith("_pending-")
    ]
    return re.sub(r"-[0-9a-f]{32}$", "", segments[-1])


@contextmanager
def scans_by_table():
    """Map each table written in this context to the tables its query plans scan, with one entry per scan."""
    scans = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def record_scans_and_write(writer, path, **options):
        leaves = writer._df._jdf.queryExecution().sparkPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName().startswith("Scan parquet"):
                scans[_table_name(path)].append(
                    _table_name(
                        leaf.relation().location().rootPaths().head().toString()
                    )
                )
        original_write(writer, path, **options)

    with mock.patch.object(DataFrameWriter, "parquet", record_scans_and_write):
        yield scans


@contextmanager
def stopped_before_writing(table, batch=""):
    """Inject a failure just before a batch of ``table`` is committed, and assert that the enclosed job raises it."""
    original_rename = Location.rename

    def fail_or_rename(self, target):
        *_, parent, name = target.uri.split("/")
        if parent == table and name.endswith(batch):
            raise RuntimeError("stopped by the test")
        original_rename(self, target)

    with mock.patch.object(Location, "rename", fail_or_rename):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
