"""Tests for the common operators against brute force, with a third of the rows on one hot key."""

import random
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rand, when, xxhash64

from tests.compare import assert_same_rows
from tests.tables import collect_rows
from tickerloom.operators.common import components, keyed, running, substrings
from tickerloom.operators.common.changes import update_rows, with_new_ids
from tickerloom.operators.common.cover import Leg, apply_if_covered
from tickerloom.operators.common.hot_groups import (
    MAX_GROUP_ROWS_CONF,
    SLICE_COLUMN,
    plan_slices,
)
from tickerloom.operators.common.pages import paginate
from tickerloom.operators.market.indicators import with_macd


@pytest.fixture(scope="module")
def events():
    rng = random.Random(2)
    keys = [
        rng.choice([1, 1, 2, rng.randint(3, 40), rng.randint(3, 40)])
        for _ in range(240)
    ]
    return [
        {"key": key, "step": step, "value": rng.randint(-9, 9)}
        for step, key in enumerate(keys)
    ]


@pytest.fixture
def frame(spark, events):
    return spark.createDataFrame(events, "key bigint, step bigint, value bigint")


def test_hot_groups_are_split_into_small_ordered_slices(frame, events, configure):
    configure(MAX_GROUP_ROWS_CONF, 25)
    slice_plan = plan_slices(frame, ["key"], ["step"], small_group=1)
    regular_df = slice_plan.ordinary_rows(frame)
    hot_df = slice_plan.assign(slice_plan.hot_rows(frame))
    sliced_rows = collect_rows(hot_df.orderBy("key", "step"))
    assert {row["key"] for row in sliced_rows} == {1, 2}
    assert regular_df.count() + len(sliced_rows) == len(events)
    slice_ids = [row[SLICE_COLUMN] for row in sliced_rows]
    assert slice_ids == sorted(slice_ids)
    assert max(map(slice_ids.count, slice_ids)) <= 30


def test_sampling_detects_hot_group_and_splits_it_evenly(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    df = spark.range(240_000).withColumn("key", key)
    slice_plan = plan_slices(df, ["key"], ["id"], small_group=5_000)
    assert slice_plan.hot_rows(df).count() == 80_000
    sizes_df = slice_plan.assign(df).groupBy("key", SLICE_COLUMN).count()
    assert sizes_df.agg(F.max("count")).first()[0] < 240_000 / 8
    assert sizes_df.count() == 1001 + slice_plan.cut_count
    assert (
        plan_slices(df.filter("key >= 0"), ["key"], ["id"], small_group=5_000) is None
    )


def test_running_aggregates(spark, events, any_group_size):
    rows_with_nulls = [
        {
            **row,
            "key": None if row["key"] == 2 else row["key"],
            "value": row["value"] or None,
        }
        for row in events
    ]
    expected, values_by_key = [], defaultdict(list)
    for row in rows_with_nulls:
        preceding_values = [value for value in values_by_key[row["key"]] if value]
        values_by_key[row["key"]].append(row["value"])
        running_values = [value for value in values_by_key[row["key"]] if value]
        expected.append(
            {
                **row,
                "total": sum(running_values) if running_values else None,
                "peak": max(preceding_values, default=None),
                "rank": len(values_by_key[row["key"]]),
                "size": sum(other["key"] == row["key"] for other in rows_with_nulls),
            }
        )
    result_df = running.with_running_aggregates(
        spark.createDataFrame(rows_with_nulls, "key bigint, step bigint, value bigint"),
        "key",
        ["step"],
        total=running.running_sum("value"),
        peak=running.preceding_max("value"),
        rank=running.rank_in_group(),
        size=running.group_size(),
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_lookup_against_aggregate_uses_skew_join(spark, eager_skew_splitting):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000).alias("key")
    df = spark.range(60_000, numPartitions=8).select(key, xxhash64("id").alias("noise"))
    joined_df = keyed.lookup(df, df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def split_by_a_join(spark, eager_skew_splitting):
    """Return the output of a join on `symbol` whose hot key AQE splits across partitions."""
    symbol = when(col("id") % 3 == 0, 0).otherwise(col("id") % 50 + 1).alias("symbol")
    df = spark.range(9_000, numPartitions=8).select(
        symbol, "id", rand(1).alias("close")
    )
    return df.join(
        spark.range(51).toDF("symbol").withColumn("value", lit(1)), "symbol", "left"
    )


def test_apply_if_covered_processes_full_group_after_skew_join(split_by_a_join):
    counter = Leg(lit(""), lit(0).cast("bigint"), col("value"), lit(True))
    result_df = apply_if_covered(
        split_by_a_join, "symbol", ["id"], {"n": counter}, largest=3_000
    )
    assert max(row["n"] for row in collect_rows(result_df)) == 3_000


def test_ema_uses_full_history_after_skew_join(split_by_a_join):
    macd_rows = collect_rows(
        with_macd(split_by_a_join.withColumnRenamed("id", "bar_date"))
    )
    assert sum(row["ema12"] == row["close"] for row in macd_rows) == 51


@pytest.mark.parametrize(
    ("asked", "shown"), [("2", 2), ("abc", 1), ("", 1), (99, 3), (0, 3), ("9" * 30, 3)]
)
def test_paginate_returns_requested_or_fallback_page(spark, asked, shown):
    df = spark.range(25).withColumn("owner", lit(1))
    page = collect_rows(paginate(df, "owner", ["id"], asked))
    descending_ids = list(reversed(range(25)))
    assert {row["id"] for row in page} == set(
        descending_ids[(shown - 1) * 10 : shown * 10]
    )


def test_new_ids_are_unused_and_do_not_depend_on_partitioning(spark):
    existing_ids_df = spark.range(5, 50)
    ids = [
        dict(
            with_new_ids(
                spark.range(9000, numPartitions=num_partitions),
                "new",
                "id",
                existing_ids_df,
            ).collect()
        )
        for num_partitions in (1, 7)
    ]
    assert ids[0] == ids[1]
    assert len(set(ids[0].values())) == 9000
    assert min(ids[0].values()) >= 50


def test_new_ids_do_not_collide_with_high_outlier_ids(spark):
    def assign_ids(*existing_ids):
        return with_new_ids(
            spark.range(3), "new", "id", spark.createDataFrame(existing_ids, "bigint")
        )

    assert all(7 < row["new"] < 2**62 for row in assign_ids(7, 2**63 - 1).collect())
    with pytest.raises(PySparkException, match="No unused new is left"):
        assign_ids(2**62 - 1, 2**62 + 1).collect()


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_update_rows_can_set_null(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", broadcast_limit)
    target_df = spark.createDataFrame(
        [("a", 1, "x"), ("b", 2, "y")], "name string, id int, tag string"
    )
    updates_df = spark.createDataFrame([(2, None), (3, "z")], "id int, tag string")
    assert set(update_rows(target_df, updates_df, "id").collect()) == {
        ("a", 1, "x"),
        ("b", 2, None),
    }


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_find_patterns_returns_all_substring_matches(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_ROWS", broadcast_limit)
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab𝐀\n.", k=rng.randint(0, 160))) for _ in range(40)]
    patterns = {"".join(rng.choices("ab𝐀\n.", k=rng.randint(1, 6))) for _ in range(300)}
    patterns |= {texts[0], texts[1][3:], texts[2] + "a"}
    matches_df = substrings.find_patterns(
        spark.createDataFrame(enumerate([*texts, None]), "id int, text string"),
        spark.createDataFrame([(pattern,) for pattern in patterns], "pattern string"),
    )
    assert set(matches_df.select("id", "pattern").collect()) == {
        (text_id, pattern)
        for text_id, text in enumerate(texts)
        for pattern in patterns
        if pattern and pattern in text
    }


def test_long_chain_converges_to_one_component_in_few_iterations(spark, monkeypatch):
    chain = random.Random(4).sample(range(1, 301), 300)
    edges = [*zip(chain, chain[1:]), (501, 500), (500, 501), (600, 600)]
    iterations = []
    small_star = components._small_star
    monkeypatch.setattr(
        components, "_small_star", lambda e: iterations.append(1) or small_star(e)
    )
    roots_df = components.find_component_roots(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert sorted(roots_df.collect()) == [
        *[(node, 1) for node in range(2, 301)],
        (501, 500),
    ]
    assert len(iterations) <= 10
