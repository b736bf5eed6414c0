"""Verify that jobs updating a few rows rewrite only the affected partitions."""

import pytest

from tests.tables import column, write_landing_tables
from tickerloom.plans import assets, users
from tickerloom.sources.partitions import ID_RANGE_BITS
from tickerloom.sources.warehouse import Warehouse

# An ID in a different range partition from the lowest IDs.
NEXT_RANGE_ID = 2**ID_RANGE_BITS


def quote(symbol, price, row_seq):
    return {
        "row_seq": row_seq,
        "listing": {"symbol": symbol},
        "match": {"match_price": price},
    }


@pytest.mark.parametrize(
    "job", [assets.sync_assets, assets.refresh_asset_prices, assets.quote_symbols]
)
def test_price_update_rewrites_one_partition(spark, tmp_path, out_dir, job):
    landing_dir = write_landing_tables(
        tmp_path,
        assets=[
            {"symbol": "AAA"},
            {"symbol": "BBB"},
            {"asset_id": NEXT_RANGE_ID, "symbol": "FAR"},
        ],
        listings=[{"ticker": "AAA", "organ_name": "A"}],
        quote_board=[quote("AAA", 7.0, row_seq=2)],
        web_requests=[{"action": "quote", "message": "AAA"}],
    )
    job(spark, landing_dir, out_dir)
    before_df = Warehouse(spark, landing_dir, out_dir)["assets"]
    write_landing_tables(tmp_path, quote_board=[quote("AAA", 8.0, row_seq=1)])
    job(spark, landing_dir, out_dir)
    after_df = Warehouse(spark, landing_dir, out_dir)["assets"]

    assert column(before_df, "current_price") == [7, 100, 100]
    assert column(after_df, "current_price") == [8, 100, 100]
    (unchanged_file,) = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert column(spark.read.parquet(unchanged_file), "symbol") == ["FAR"]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (assets.refresh_asset_prices, "assets"),
        (users.default_bank_accounts, "bank_accounts"),
    ],
)
def test_rerun_without_changes_rewrites_no_files(
    spark, sample_dir, out_dir, job, table
):
    def run_and_list_files():
        job(spark, sample_dir, out_dir)
        return set(Warehouse(spark, sample_dir, out_dir)[table].inputFiles())

    assert run_and_list_files() == run_and_list_files()
