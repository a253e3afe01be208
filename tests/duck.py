"""Run the queries' reference SQL in DuckDB."""

from __future__ import annotations

from importlib.resources import files

import duckdb

from millrace.plans import QUERIES
from millrace.plans.sql import load_expected_sql
from millrace.sources.catalog import TABLE_SCHEMAS, table_path

QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if files("millrace.plans.sql").joinpath(f"{name}.sql").is_file()
]


def run_sql_query(name, data_dir):
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.read_parquet(table_path(data_dir, table)).create_view(table)
        result = conn.sql(load_expected_sql(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
