"""Every job that has a DuckDB statement returns exactly that statement's rows."""

from __future__ import annotations

import pytest
from compare import compare, duckdb_over
from jobs import JOBS

from starboard.plans.sql import statement, all_statements

NAMES = sorted(all_statements())

# Jobs that must fail on a null asin or review time (the odd tables hold both).
FAILS_ON_ODD = {"first_load", "load_staged_csv", "scan_csv_typed", "load_truncate",
                "conform_schema", "daily_top15", "sort_asc", "publish_snapshot",
                "upsert_by_key", "daily_upsert_board", "board_changes", "refresh_leaderboard",
                "backfill_top15_by_run", "board_replay", "board_history",
                "leaderboard_stays", "load_export_to_table"}


def test_every_statement_has_a_job():
    assert set(NAMES) <= set(JOBS)


@pytest.mark.parametrize("name", NAMES)
def test_matches_statement(spark, sf001, name):
    ok, msg = compare(duckdb_over(sf001), statement(name), JOBS[name](spark, sf001))
    assert ok, msg


@pytest.mark.parametrize("name", [n for n in NAMES if n not in FAILS_ON_ODD])
def test_matches_statement_on_odd_rows(spark, odd, name):
    ok, msg = compare(duckdb_over(odd), statement(name), JOBS[name](spark, odd))
    assert ok, msg


@pytest.mark.parametrize("name", sorted(FAILS_ON_ODD))
def test_missing_keys_fail_the_job(spark, odd, name):
    with pytest.raises(Exception, match="is null"):
        JOBS[name](spark, odd).collect()
