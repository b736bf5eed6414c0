"""Test warehouse guarantees and lossless round trips through files, topics and a database."""

import json
import math
import os
import uuid
from datetime import UTC, date, datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tests.compare import assert_same_rows
from tests.tables import bars, column, write_landing_tables, message, read, collect_rows
from tickerloom import session
from tickerloom.operators.market.bars import get_latest_bars
from tickerloom.plans import feed
from tickerloom.sources import files, folders, topics
from tickerloom.sources.warehouse import Warehouse, append, delete, replace, upsert


@pytest.fixture
def tables(spark, empty_dir, out_dir):
    return Warehouse(spark, empty_dir, out_dir)


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.data_dir, warehouse.out_dir)


def count_scanned_files(df):
    """Return the number of files read by the plan's first scan after partition pruning."""
    scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    return scan.selectedPartitions().totalNumberOfFiles()


def test_failed_commit_leaves_tables_unchanged(spark, tables):
    tables.commit({"a": replace(spark.range(1)), "b": replace(spark.range(1))})
    failing_df = spark.range(1).select((1 / col("id")).cast("bigint").alias("id"))
    with pytest.raises(PySparkException):
        tables.commit({"a": append(spark.range(5)), "b": append(failing_df)})
    assert tables["a"].count() == reopen_warehouse(tables)["a"].count() == 1
    assert any("/tables/a/" in folder for folder in tables.superseded_folders())


def test_stale_writer_cannot_commit(spark, tables):
    stale_writer = reopen_warehouse(tables)
    tables.commit({"a": replace(spark.range(1))})
    with pytest.raises(FileExistsError):
        stale_writer.commit({"a": replace(spark.range(2))})
    assert reopen_warehouse(tables)["a"].count() == 1


def test_upserts_deletes_and_appends_apply_cumulatively(spark, tables):
    expected = {}
    for load_id in range(5):
        upsert_df = spark.range(
            load_id * 3000, load_id * 3000 + 12_000, 1000
        ).withColumn("load", lit(load_id))
        append_df = spark.range(-load_id - 1, -load_id).withColumn("load", lit(load_id))
        tables.commit(
            {"t": upsert(upsert_df, "id", removed=spark.range(-2, load_id * 500))}
        )
        tables.commit({"t": append(append_df)})
        expected = {
            key: value
            for key, value in expected.items()
            if not -2 <= key < load_id * 500
        }
        expected |= dict(upsert_df.collect() + append_df.collect())
        assert sorted(reopen_warehouse(tables)["t"].collect()) == sorted(
            expected.items()
        )


@pytest.mark.parametrize("key", ["id", "string(id)", "date_from_unix_date(int(id))"])
def test_single_row_update_reads_and_writes_one_partition(spark, tables, key):
    df = spark.range(40_000).selectExpr(f"{key} AS key", "id")
    tables.commit({"t": upsert(df, "key")})
    files_before = set(tables["t"].inputFiles())
    update_df = df.filter("id = 5").withColumn("id", lit(-1))
    assert (
        len(files_before) == 8
        and count_scanned_files(tables.rows_for("t", update_df, "key")) == 1
    )

    tables.commit({"t": tables.update("t", update_df, "key")})
    assert len(files_before - set(tables["t"].inputFiles())) == 1
    assert tables["t"].agg(count("*"), F.min("id")).first() == (40_000, -1)


def test_empty_delete_rewrites_no_files(spark, sample_dir, out_dir):
    warehouse = Warehouse(spark, sample_dir, out_dir)
    trades_df = warehouse["trades"]
    warehouse.commit(
        {"trades": delete(trades_df.select("portfolio_id").filter("portfolio_id < -9"))}
    )
    assert reopen_warehouse(warehouse)["trades"].inputFiles() == trades_df.inputFiles()


def test_files_arriving_during_or_after_rewrite_are_not_lost(spark, tmp_path, out_dir):
    warehouse = Warehouse(
        spark, write_landing_tables(tmp_path / "a [b] c", trades=[{}, {}]), out_dir
    )
    delete_keys_df = warehouse["trades"].filter("trade_id != 2").select("trade_id")
    write_landing_tables(warehouse.data_dir, trades=[{"trade_id": 3}])
    warehouse.commit({"trades": delete(delete_keys_df)})
    write_landing_tables(warehouse.data_dir, trades=[{"trade_id": 4}])
    assert column(reopen_warehouse(warehouse)["trades"], "trade_id") == [2, 3, 4]


def test_ingested_table_can_be_replaced_while_files_arrive(spark, tmp_path, out_dir):
    warehouse = Warehouse(
        spark, write_landing_tables(tmp_path, trades=[{}, {}]), out_dir
    )
    warehouse.take_in("trades")
    replacement_df = warehouse["trades"].filter("trade_id = 2")
    write_landing_tables(tmp_path, trades=[{"trade_id": 3}])
    warehouse.commit({"trades": replace(replacement_df)})
    assert column(reopen_warehouse(warehouse)["trades"], "trade_id") == [2, 3]


def test_crash_after_load_does_not_reingest_files(
    spark, tmp_path, out_dir, monkeypatch
):
    def publish_then_crash(*args, original_publish=folders.publish):
        original_publish(*args)
        raise OSError("crashed before the checkpoint was written")

    warehouse = Warehouse(
        spark, write_landing_tables(tmp_path, trades=[{}, {}]), out_dir
    )
    changes = {"trades": delete(spark.range(2).toDF("trade_id"))}
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="crashed"
    ):
        patch.setattr(folders, "publish", publish_then_crash)
        warehouse.commit(changes)
    write_landing_tables(tmp_path, trades=[{"trade_id": 3}])
    reopen_warehouse(warehouse).commit(changes)
    assert column(reopen_warehouse(warehouse)["trades"], "trade_id") == [2, 3]


def test_warehouse_does_not_modify_session_config(spark, empty_dir):
    new_session = spark.newSession()
    for conf_key in session.SCALE_SETTINGS:
        new_session.conf.unset(conf_key)
    conf_before = new_session.conf.getAll
    Warehouse(new_session, empty_dir)["trades"].count()
    assert new_session.conf.getAll == conf_before


def test_cluster_requires_shared_dir_setting():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=session.SHARED_DIR_SETTING):
        session.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={session.SHARED_DIR_SETTING: "hdfs:///x"}
    )
    assert session.new_scratch_path(configured_session).startswith("hdfs:///x/")


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_file_round_trip_preserves_values(spark, out_dir, file_format):
    texts = [None, "", " ", '"', '""', "a,b", "a\nb", "a\r\nb", "\r", "\\", '\\"', "#x"]
    texts += ["text", "𝐀", "\uffff"]
    numbers = [None, math.inf, -math.inf, 0.1 + 0.2, 1e-300, 1e22, -0.0]
    timestamp = datetime(2024, 3, 10, 5, 30, 0, 123456, tzinfo=UTC)
    rows = [(text, number, timestamp) for text, number in zip(texts, numbers * 3)]
    df = spark.createDataFrame(rows, "text string, number double, instant timestamp")
    assert_same_rows(
        collect_rows(files.write_files(df, out_dir, file_format)), collect_rows(df)
    )


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_loaded_bar_files_match_deduplicated_landing_table(
    spark, awkward_dir, tmp_path, file_format
):
    source_df = Warehouse(spark, awkward_dir)["daily_bars"]
    files.write_files(source_df, str(tmp_path), file_format)
    loaded_df = feed.load_bar_files(
        spark, str(tmp_path), file_format=file_format, start=None, end=None
    )
    assert_same_rows(collect_rows(loaded_df), collect_rows(get_latest_bars(source_df)))


def test_bar_files_are_filtered_by_symbol_and_date(spark, tmp_path):
    write_landing_tables(tmp_path, daily_bars=bars([1, 2, 3]) + bars([4, 5, 6], "BBB"))
    filters = {"symbols": ["BBB"], "start": date(2024, 1, 2), "end": date(2024, 1, 2)}
    bars_dir = f"{tmp_path}/daily_bars.parquet"
    loaded_df = feed.load_bar_files(spark, bars_dir, file_format="parquet", **filters)
    assert column(loaded_df, "close") == [5]


@pytest.mark.parametrize(
    ("name", "file_format"),
    [("listings", "csv"), ("daily_bars", "csv"), ("quote_board", "json")],
)
def test_vendor_file_ingestion_is_idempotent(
    spark, awkward_dir, empty_dir, tmp_path, out_dir, name, file_format
):
    source_df = Warehouse(spark, awkward_dir)[name]
    files.write_files(source_df, str(tmp_path), file_format)
    for _ in range(2):
        loaded_df = feed.load_vendor_files(
            spark, empty_dir, out_dir, table=name, path=str(tmp_path)
        )
        assert (
            loaded_df.count() == source_df.count()
            and loaded_df.exceptAll(source_df).isEmpty()
        )


def test_bank_statement_fields_are_mapped_to_schema(spark, empty_dir, tmp_path):
    page = {"page_id": 1, "data": [{"Mô tả": "DEP1 x", "Giá trị": 12.5}, {}]}
    (tmp_path / "page.json").write_text(json.dumps(page))
    loaded_df = feed.load_vendor_files(
        spark, empty_dir, table="bank_statement", path=str(tmp_path)
    )
    assert column(loaded_df, "data") == [
        [
            {"description": "DEP1 x", "amount": 12.5},
            {"description": None, "amount": None},
        ]
    ]


def test_publish_assigns_offsets_without_reading_topic(spark, tmp_path, monkeypatch):
    write_landing_tables(tmp_path, history_messages=[message([1], msg_offset=40)])
    topic = topics.open_topic(f"{tmp_path}/history_messages.parquet")
    messages_df = spark.range(0, 50, 1, 4).selectExpr(
        "string(id) AS key", "'x' AS payload"
    )
    topic.publish(messages_df)
    with monkeypatch.context() as patch:
        patch.delattr(topics.FolderTopic, "read")
        is_new = topic.publish(messages_df)
        topic.stream(spark, 10_000)
    assert column(topic.read(spark), "msg_offset") == [40] + [41] * 50 + [42] * 50
    assert column(topic.read(spark).filter(is_new), "msg_offset") == [42] * 50


def test_parses_kafka_urls_and_records(spark):
    assert topics.open_topic("kafka://a:1,b:2/history").read_options() == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "history",
        "startingOffsets": "earliest",
    }
    with pytest.raises(ValueError):
        topics.open_topic("kafka://a:1")
    records_df = spark.sql(
        "SELECT 5L AS offset, now() AS timestamp, X'41' AS key, X'7B7D' AS value"
    )
    assert topics.from_kafka_records(records_df).drop("published_at").collect() == [
        (5, "A", "{}")
    ]
