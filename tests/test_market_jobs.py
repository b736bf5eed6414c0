"""Tests for market job outputs and rerun safety."""

import json
from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id
from tests.tables import (
    bars,
    column,
    write_landing_tables,
    message,
    minutes_after_start,
    read,
    collect_rows,
)
from tickerloom.half_year import CLOSED_AT
from tickerloom.operators.market import quotes, snapshots
from tickerloom.plans import assets, feed, streams
from tickerloom.sources.topics import FolderTopic
from tickerloom.sources.warehouse import Warehouse


def board_row(symbol, price, at=0):
    match = {"match_price": price}
    return {
        "polled_at": minutes_after_start(at),
        "listing": {"symbol": symbol},
        "match": match,
    }


def read_stored_assets(spark, data_dir, out_dir):
    rows = collect_rows(Warehouse(spark, data_dir, out_dir)["assets"])
    by_symbol = {row["symbol"]: row for row in rows}
    assert len(rows) == len(by_symbol) == len({row["asset_id"] for row in rows})
    assert all(None not in row.values() for row in rows)
    for source_asset in read(data_dir, "assets"):
        assert by_symbol[source_asset["symbol"]]["asset_id"] == source_asset["asset_id"]
    return by_symbol


@pytest.mark.parametrize(
    ("columns", "symbol", "price"),
    [
        (["ticker", "symbol", "price", "match_price"], "symbol", "match_price"),
        (["ticker", "vol", "Last_Price", "open_price"], "ticker", "Last_Price"),
    ],
)
def test_board_columns_are_resolved_by_priority(columns, symbol, price):
    assert quotes.resolve_quote_columns(columns) == {
        "symbol": symbol,
        "match_price": price,
    }


@pytest.mark.parametrize("columns", [["symbol", "vol"], ["name", "price"]])
def test_board_requires_symbol_and_price_columns(columns):
    with pytest.raises(ValueError, match="no column"):
        quotes.resolve_quote_columns(columns)


def write_tables_with_quote_board(spark, path, fields_ddl, values):
    """Write an AAA listing and asset, plus a one-row quote board in another vendor's schema."""
    schema = f"row_seq bigint, polled_at timestamp, {fields_ddl}"
    board_df = spark.createDataFrame([(1, minutes_after_start(0), *values)], schema)
    board_df.write.parquet(f"{path}/quote_board.parquet")
    return write_landing_tables(
        path,
        listings=[{"ticker": "AAA", "organ_name": "A"}],
        assets=[{"symbol": "AAA"}],
    )


def test_flat_board_skips_missing_price_limit_columns(spark, tmp_path):
    landing_dir = write_tables_with_quote_board(
        spark, tmp_path, "ticker string, match_price string", ["AAA", "12.5"]
    )
    assert collect_rows(feed.export_live_price_board(spark, landing_dir)) == [
        {"symbol": "AAA", "match_price": 12.5}
    ]
    assert column(assets.refresh_asset_prices(spark, landing_dir), "new_price") == [
        12.5
    ]


def test_all_jobs_support_flat_board_schema(spark, tmp_path):
    landing_dir = write_tables_with_quote_board(
        spark, tmp_path, "ticker string, price double", ["AAA", 12.5]
    )
    quote_request = {"action": "quote", "message": "AAA"}
    write_landing_tables(
        tmp_path,
        daily_bars=bars([1]),
        web_requests=[quote_request],
        portfolios=[{}],
        trades=[{}],
    )
    price_col_by_job = {
        assets.sync_assets: "current_price",
        assets.quote_symbols: "price",
        feed.publish_market_history: "current_price",
        feed.price_snapshots: "price",
        feed.listing_quotes: "price",
        streams.stream_portfolio_values: "total_value",
    }
    for job, price_col in price_col_by_job.items():
        assert column(job(spark, landing_dir), price_col) == [12.5]
    assert column(feed.listing_quotes(spark, landing_dir), "ref_price") == [None]


def test_sync_rejects_board_without_price_column(spark, tmp_path):
    landing_dir = write_tables_with_quote_board(
        spark, tmp_path, "ticker string, vol double", ["AAA", 1.0]
    )
    with pytest.raises(ValueError, match="no column"):
        assets.sync_assets(spark, landing_dir)


def test_publish_returns_only_messages_from_current_run(spark, tmp_path, out_dir):
    landing_dir = write_landing_tables(
        tmp_path, listings=[{"ticker": "AAA"}], daily_bars=bars([1, 2])
    )
    for _ in range(2):
        published_df = feed.publish_market_history(spark, landing_dir, out_dir)
        assert column(published_df, "close", "bar_date") == [1, 2]


def test_poll_symbol_grid_is_evenly_partitioned(spark, configure):
    configure("spark.sql.shuffle.partitions", 64)
    symbols_df = spark.range(5000).selectExpr("string(id) AS symbol").distinct()
    quotes_df = spark.range(1000).selectExpr(
        "timestamp_seconds(id) AS polled_at",
        "id AS row_seq",
        "'7' AS symbol",
        "1d AS match_price",
    )
    grid_df = snapshots.poll_snapshots(quotes_df, symbols_df).withColumn(
        "task", spark_partition_id()
    )
    partition_stats_df = grid_df.groupBy("task").agg(
        count("*").alias("rows"), F.sum("price")
    )
    partition_sizes = column(partition_stats_df, "rows")
    assert (
        sum(partition_sizes) == 5_000_000
        and max(partition_sizes) < 1.5 * 5_000_000 / 64
    )


def test_listing_includes_change_percent_when_present_on_board(spark, tmp_path):
    fields_ddl = (
        "symbol string, price int, ref_price int, match_vol int, change_percent double"
    )
    landing_dir = write_tables_with_quote_board(
        spark, tmp_path, fields_ddl, ["AAA", 11, 10, 500, 10.0]
    )
    assert column(feed.listing_quotes(spark, landing_dir), "change_pct") == [10]


def test_publish_respects_watch_list_date_range_and_topics(spark, tmp_path):
    landing_dir = write_landing_tables(
        tmp_path,
        daily_bars=bars([1, 2, 3, 4]) + bars([5], "BBB"),
        quote_board=[board_row("AAA", 7.0)],
    )
    published_df = feed.publish_market_history(
        spark,
        landing_dir,
        watch_list=["AAA", "CCC"],
        start=date(2024, 1, 2),
        end=date(2024, 1, 3),
        history_topic=f"{tmp_path}/history",
        snapshot_topic=f"{tmp_path}/prices",
        as_of=CLOSED_AT,
    )
    assert column(published_df, "close", "position") == [2, 3]
    assert column(FolderTopic(f"{tmp_path}/history").read(spark), "key") == ["AAA"]
    snapshot_payloads = column(
        FolderTopic(f"{tmp_path}/prices").read(spark), "payload", "key"
    )
    assert list(map(json.loads, snapshot_payloads)) == [
        {"time": "2024-07-01T00:00:00.000Z", "symbol": "AAA", "price": 7.0},
        {"time": "2024-07-01T00:00:00.000Z", "symbol": "CCC", "price": None},
    ]


def test_snapshot_log_appends_only_new_polls(spark, tmp_path, out_dir):
    listings = [{"ticker": "AAA"}, {"ticker": "B.B"}]
    landing_dir = write_landing_tables(
        tmp_path, listings=listings, quote_board=[board_row("AAA", 1.0)]
    )
    feed.price_snapshots(spark, landing_dir, out_dir)
    write_landing_tables(tmp_path, quote_board=[board_row("B.B", 2.0, at=30)])
    pivoted_df = feed.price_snapshots(
        spark, landing_dir, out_dir, watch_list=["B.B", "AAA"]
    )
    assert collect_rows(pivoted_df.orderBy("polled_at")) == [
        {"polled_at": minutes_after_start(0), "B.B": None, "AAA": 1.0},
        {"polled_at": minutes_after_start(30), "B.B": 2.0, "AAA": None},
    ]
    assert feed.price_snapshots(spark, landing_dir, out_dir).count() == 4


def test_sync_persists_reported_changes_and_is_idempotent(spark, medium_dir, out_dir):
    run_sync = partial(assets.sync_assets, spark, medium_dir, out_dir, as_of=CLOSED_AT)
    sync_rows = collect_rows(run_sync())
    stored_assets = read_stored_assets(spark, medium_dir, out_dir)
    actions = [row.pop("action") for row in sync_rows]
    for row in sync_rows:
        assert (
            row["name"] is None or row.items() <= stored_assets[row["symbol"]].items()
        )
    created_count = actions.count("created")
    updated_count = actions.count("updated")
    assert created_count and updated_count
    assert Warehouse(spark, medium_dir, out_dir).reports["sync_assets"] == {
        "created": created_count,
        "updated": updated_count,
        "errors": actions.count("error"),
        "total": created_count + updated_count,
    }
    assert "created" not in column(run_sync(), "action")
    assert read_stored_assets(spark, medium_dir, out_dir) == stored_assets


def test_refresh_logs_snapshot_and_persists_prices(spark, tmp_path, out_dir):
    landing_dir = write_landing_tables(
        tmp_path,
        assets=[{"symbol": "AAA"}, {"symbol": "BBB"}],
        listings=[{"ticker": symbol} for symbol in ("AAA", "BBB", "CCC")],
        quote_board=[board_row("AAA", 0.0), board_row("CCC", 5.0)],
    )
    assets.refresh_asset_prices(spark, landing_dir, out_dir)
    warehouse = Warehouse(spark, landing_dir, out_dir)
    assert column(warehouse["assets"], "current_price") == [0, 100]
    assert warehouse.reports["live_snapshot"] == {"prices": 2}
    assert warehouse.reports["refresh_asset_prices"] == {"updated": 1}
    log_df = spark.read.csv(f"{out_dir}/logs/live_snapshots", header=True)
    assert column(log_df, "price", "symbol") == ["0.0", None, "5.0"]


def test_quotes_reprice_existing_assets_and_insert_new_assets_once(
    spark, tmp_path, out_dir
):
    landing_dir = write_landing_tables(
        tmp_path,
        assets=[{"symbol": "AAA"}, {"symbol": "BBB"}],
        quote_board=[
            board_row("AAA", 300.0),
            board_row("BBB", 1.0),
            board_row("NEW", 5.0),
        ],
        web_requests=[
            {"action": "quote", "message": symbol}
            for symbol in ("AAA", "NEW", "NEW", "X")
        ],
    )
    assert column(assets.quote_symbols(spark, landing_dir, out_dir), "buy_price") == [
        298,
        5,
        5,
        None,
    ]
    stored_assets = read_stored_assets(spark, landing_dir, out_dir)
    prices = {symbol: row["current_price"] for symbol, row in stored_assets.items()}
    assert prices == {"AAA": 300, "BBB": 100, "NEW": 5}
    assert (stored_assets["NEW"]["type"], stored_assets["NEW"]["sector"]) == (
        "stock",
        "Unknown",
    )


def test_ensure_ordered_assets_is_idempotent(spark, awkward_dir, out_dir):
    inserted_count = assets.ensure_ordered_assets(spark, awkward_dir, out_dir).count()
    assert inserted_count > 0
    assert assets.ensure_ordered_assets(spark, awkward_dir, out_dir).isEmpty()
    stored_assets = read_stored_assets(spark, awkward_dir, out_dir)
    source_assets = read(awkward_dir, "assets")
    assert len(stored_assets) == len(source_assets) + inserted_count
    assert all(stored_assets[row["symbol"]] == row for row in source_assets)
