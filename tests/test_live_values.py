"""Tests that live valuations track the full ledger and price or claim batches write only changes."""

from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from tests.tables import (
    claim,
    column,
    write_landing_tables,
    read_latest_commit,
    minutes_after_start,
    read,
    collect_rows,
)
from tickerloom.plans import assets, portfolios, streams
from tickerloom.schemas import TABLES
from tickerloom.sources.warehouse import Warehouse, upsert

ASSETS = [{"symbol": "AAA"}, {"symbol": "BBB"}]
TRADES = [{"quantity": 2}, {"portfolio_id": 2, "asset_id": 2}]


def make_quote_rows(minutes, **prices):
    return [
        {
            "polled_at": minutes_after_start(minutes),
            "listing": {"symbol": symbol},
            "match": {"match_price": price},
        }
        for symbol, price in prices.items()
    ]


def test_valuations_match_rebuild_after_deletes_and_updates(
    spark, sample_dir, tmp_path, out_dir
):
    non_quote_tables = {
        name: read(sample_dir, name) for name in TABLES if name != "quote_board"
    }
    landing_dir = write_landing_tables(tmp_path, **non_quote_tables)
    ledger_dir = f"{tmp_path}/ledger"
    initial_count = streams.stream_valuations(
        spark, landing_dir, out_dir, ledger_dir=ledger_dir
    ).count()
    portfolios.apply_portfolio_changes(spark, landing_dir, ledger_dir)
    assets.apply_asset_changes(spark, landing_dir, ledger_dir)
    live_df = streams.stream_valuations(
        spark, landing_dir, out_dir, ledger_dir=ledger_dir
    )

    compare_cols = ("portfolio_id", "total_value", "total_cost", "profit")
    trades_df = Warehouse(spark, landing_dir, ledger_dir)["trades"]
    rebuilt = portfolios.portfolio_valuation(spark, landing_dir, ledger_dir)
    rebuilt = collect_rows(
        rebuilt.join(trades_df, "portfolio_id", "left_semi").select(*compare_cols)
    )
    assert len(rebuilt) < initial_count
    assert_same_rows(collect_rows(live_df.select(*compare_cols)), rebuilt)


def test_valuation_uses_latest_asset_commit_and_drops_quote_after_rename(
    spark, tmp_path, out_dir
):
    landing_dir = write_landing_tables(
        tmp_path,
        assets=ASSETS[:1],
        trades=TRADES,
        quote_board=make_quote_rows(0, AAA=120),
    )
    assert streams.stream_valuations(spark, landing_dir, out_dir).collect() == [
        (1, 1, 1, 240, 200, 40)
    ]

    warehouse = Warehouse(spark, landing_dir, out_dir)
    for price in (9, 7):
        updates = {
            "symbol": lit("NEW"),
            "current_price": lit(price).cast("decimal(15,2)"),
        }
        warehouse.commit(
            {"assets": upsert(warehouse["assets"].withColumns(updates), "asset_id")}
        )
    assert streams.stream_valuations(spark, landing_dir, out_dir).collect() == [
        (1, 1, 0, 14, 200, -186)
    ]


def test_poll_writes_only_portfolios_affected_by_price_changes(
    spark, tmp_path, out_dir
):
    seed_tables = {"assets": ASSETS, "trades": TRADES, "portfolios": [{}] * 50}
    landing_dir = write_landing_tables(
        tmp_path, quote_board=make_quote_rows(0, AAA=110, BBB=90), **seed_tables
    )
    streams.stream_portfolio_values(spark, landing_dir, out_dir)
    write_landing_tables(tmp_path, quote_board=make_quote_rows(30, AAA=120, BBB=90))
    values_df = streams.stream_portfolio_values(spark, landing_dir, out_dir)
    assert column(values_df, "total_value") == [240, 90, *[0] * 48]
    assert (
        read_latest_commit(spark, landing_dir, out_dir, "live_portfolio_values").count()
        == 1
    )


def test_statement_page_writes_only_settled_or_revised_claims(spark, tmp_path, out_dir):
    def make_page(page_id, **amounts):
        lines = [
            {"description": code, "amount": amount} for code, amount in amounts.items()
        ]
        return {"page_id": page_id, "data": lines}

    claims = [claim(f"C{i}", 5000) for i in range(50)]
    landing_dir = write_landing_tables(
        tmp_path, web_requests=claims, bank_statement=[make_page(5, C0=5000, C1=5000)]
    )
    streams.stream_deposit_matches(spark, landing_dir, out_dir)
    write_landing_tables(
        tmp_path,
        web_requests=claims,
        bank_statement=[make_page(4, C0=1), make_page(6, C1=1, C2=5000)],
    )
    matches_df = streams.stream_deposit_matches(spark, landing_dir, out_dir)
    assert column(matches_df, "status") == [
        "mismatch",
        "matched",
        "matched",
        *["waiting"] * 47,
    ]
    assert column(
        read_latest_commit(spark, landing_dir, out_dir, "claim_matches"), "code"
    ) == ["C0", "C2"]
