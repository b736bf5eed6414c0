"""Verify that each job with a reference SQL statement matches the DuckDB result."""

import importlib.util
import re

import pytest

from tests.compare import assert_matches_sql
from tickerloom import half_year
from tickerloom.jobs import all_jobs
from tickerloom.operators.common.hot_groups import MAX_GROUP_ROWS_CONF

# Matches Cartesian products, nested loop joins, row-at-a-time UDFs and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = (
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|definition\(\S+ (ASC|DESC) "
)

# Any dates and filters in the SQL statements match those of the half-year reports.
JOBS = {name: getattr(half_year, name, job) for name, job in all_jobs().items()}
SQL_STATEMENTS = {
    name: statement
    for name, job in all_jobs().items()
    if importlib.util.find_spec(f"{job.__module__}_sql")
    if (
        statement := getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_sql_with_scalable_plan(spark, data_dir, recorded_plans, name):
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, SQL_STATEMENTS[name])
    for plan in recorded_plans:
        assert not re.search(UNSCALABLE_PLAN_PATTERN, plan), plan


@pytest.mark.parametrize(
    "name",
    [
        "apply_asset_changes",
        "book_manual_trades",
        "linked_user_groups",
        "market_signals_end_to_end",
        "portfolio_returns",
        "post_withdrawals",
        "price_snapshots",
        "realized_gains",
        "search_symbols",
        "stream_deposit_matches",
        "stream_intraday_signals",
        "stream_portfolio_values",
        "stream_positions",
        "stream_valuations",
        "void_double_submits",
    ],
)
def test_job_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), empty_dir, SQL_STATEMENTS[name])


@pytest.mark.parametrize(
    ("name", "group_rows"),
    [
        ("account_directory", 1),
        ("approve_pending", 6),
        ("book_manual_trades", 2),
        ("filter_choices", 2),
        ("position_history", 8),
        ("post_withdrawals", 15),
        ("realized_gains", 8),
        ("stream_duplicate_guard", 15),
        ("trade_history_pages", 8),
    ],
)
def test_job_matches_sql_with_sliced_hot_groups(
    spark, awkward_dir, configure, name, group_rows
):
    configure(MAX_GROUP_ROWS_CONF, group_rows)
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), awkward_dir, SQL_STATEMENTS[name]
    )


@pytest.mark.parametrize("name", ["approve_pending", "post_withdrawals"])
def test_job_matches_sql_with_skew_join_splitting(
    spark, awkward_dir, eager_skew_splitting, name
):
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), awkward_dir, SQL_STATEMENTS[name]
    )
