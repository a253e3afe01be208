"""Tests that daily runs avoid redundant scans of events and claims. All rows are synthetic test data."""

from __future__ import annotations

from millrace import schemas
from millrace.jobs.claims import import_claims
from millrace.jobs.daily import process_new_days
from millrace.operators import sparse_joins
from tests.helpers import (
    HOUR,
    at,
    collect_column,
    make_df,
    make_message,
    scans_by_table,
)


def test_claims_are_computed_once_per_day_without_scanning_expired_claims(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(sparse_joins, "FEW_ROWS", 0)
    rows = [make_message(hours, hours * HOUR, type="a") for hours in (1, 2, 30)]
    with scans_by_table() as scans:
        daily_runs = process_new_days(make_df(spark, rows, schemas.MESSAGES), warehouse)

    assert daily_runs.orderBy("arrival_day").select(
        "duplicates", "claims_kept"
    ).collect() == [(1, 1), (0, 1)]
    assert scans["days"].count("events") == 1
    assert scans["claims"] == scans["daily_runs"] == ["days", "days"]


def test_daily_counts_with_duplicate_ids_empty_messages_and_edge_case_claims(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(sparse_joins, "FEW_ROWS", 0)
    expiries = {
        "no expiry": None,
        "midnight": at(24 * HOUR),
        "next midnight": at(48 * HOUR),
        None: at(25 * HOUR),
    }
    import_claims(
        make_df(
            spark,
            [
                (fingerprint, at(0), expires_at)
                for fingerprint, expires_at in expiries.items()
            ],
            schemas.CLAIMS,
        ),
        warehouse,
    )
    rows = [
        make_message(1, 1, type="a"),
        *[make_message(2, 2, type="a")] * 2,
        make_message(3, 3) | {"msg_id": None},
    ]
    messages = make_df(
        spark, [*rows, make_message(4, 24 * HOUR, data="typeless")], schemas.MESSAGES
    )
    assert process_new_days(messages.limit(0), warehouse).isEmpty()

    daily_runs = (
        process_new_days(messages, warehouse).orderBy("arrival_day").drop("arrival_day")
    )
    # The join fans out: each of the two m2 rows matches both duplicate records for that ID.
    assert daily_runs.collect() == [(6, 4, 1, 0, 1, 4), (1, 0, 0, 1, 0, 0)]
    assert collect_column(warehouse.dead_letters.read(), "original_id") == ["m4"]
