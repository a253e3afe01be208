"""Fixtures for edge-case documents, an empty corpus and the small sample dataset."""

from __future__ import annotations

import pytest

from tests.llm.corpus import make_documents_df, edge_case_rows, add_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return add_conflicting_columns(make_documents_df(spark, edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")
