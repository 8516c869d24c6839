"""Test physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from chandlery.intervals import HOUR
from chandlery.operators.bars import resample_selected_bars
from chandlery.queries import analytics, archives, candles, plans, quality, universe
from chandlery.runtime import checkpointed
from chandlery.store.upsert import prepare_upsert
from tests.rows import candle


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def whole_plans(setting):
    setting("spark.sql.maxMetadataStringLength", "2000")


def test_range_scan_pushes_down_filters_to_parquet(spark, data_dir):
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\], ReadSchema",
        get_executed_plan(candles.candle_range_scan(spark, data_dir)),
    )[1]
    assert all(
        predicate in pushed_filters
        for predicate in (
            "EqualTo(figi",
            "EqualTo(interval_type",
            "LessThanOrEqual(candle_time",
        )
    )


def test_top_volume_prunes_price_columns_and_avoids_global_sort(spark, data_dir):
    plan = get_executed_plan(universe.top_volume(spark, data_dir))
    assert (
        "TakeOrderedAndProject" in plan
        and "partial_sum" in plan
        and "price" not in plan
    )


def test_load_plan_reads_only_candle_key_columns(spark, data_dir):
    assert "price" not in get_executed_plan(plans.candle_load_plan(spark, data_dir))


def test_intraday_resampling_uses_one_scan_and_one_shuffle(spark, data_dir):
    plan = get_executed_plan(candles.resample_intraday(spark, data_dir))
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "query", [analytics.smoothed_closes, analytics.approx_feed_cardinality]
)
def test_shared_input_is_scanned_once_and_reuses_exchange(spark, data_dir, query):
    plan = get_executed_plan(query(spark, data_dir))
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_archive_parsing_uses_python_only_for_decompression(spark, data_dir):
    plan = get_executed_plan(archives.parse_archive_candles(spark, data_dir))
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan


@pytest.mark.parametrize(
    "query",
    [
        plans.candle_load_plan,
        plans.gap_backfill_plan,
        analytics.dividend_yields,
        analytics.correlated_peers,
    ],
    ids=lambda query: query.__name__,
)
def test_query_avoids_cartesian_and_nested_loop_joins(spark, data_dir, query):
    assert not re.search(
        "CartesianProduct|NestedLoop", get_executed_plan(query(spark, data_dir))
    )


def test_feed_revisions_uses_two_shuffles(spark, data_dir):
    assert (
        get_executed_plan(quality.feed_revisions(spark, data_dir)).count("Exchange")
        == 2
    )


def test_reconciliation_filters_minute_candles_to_archived_days_before_shuffle(
    spark, data_dir
):
    plan_above_scan = get_executed_plan(
        archives.reconcile_archives(spark, data_dir)
    ).partition("FileScan")[0]
    assert "LeftSemi" in plan_above_scan.rpartition("Exchange hashpartitioning")[2]


def test_dividend_yields_shuffles_only_closes_of_dividend_paying_figis(spark, data_dir):
    assert "LeftSemi" in get_executed_plan(analytics.dividend_yields(spark, data_dir))


def test_upsert_does_not_recompute_partition_columns_per_affected_day(store, frames):
    store.import_tables(
        {
            "candles": frames.candles(
                *[candle("A", f"2024-01-{day:02} 10:00", 1) for day in (1, 9, 31)]
            )
        }
    )
    updates_df = store.candles.read().withColumn("volume", F.lit(77))
    merged_df = prepare_upsert(store.candles, checkpointed(updates_df)).preview()
    assert store.candles.partitions() == {
        (202401, grain) for grain in ("minute-01", "minute-09", "minute-31")
    }
    assert [row.volume for row in merged_df.collect()] == [
        77
    ] * 3 and "CASE WHEN" not in get_executed_plan(merged_df)


def test_bars_above_broadcast_threshold_are_resampled_without_salted_join(
    frames, setting
):
    minute_candles_df = frames.candles(
        *[
            candle("A", f"2024-01-10 {hour}:0{n}", hour + n)
            for hour in (10, 12)
            for n in (0, 1)
        ]
    )
    setting("spark.sql.autoBroadcastJoinThreshold", "1")
    bars_df = resample_selected_bars(
        minute_candles_df, frames.candles(candle("A", "2024-01-10 12:00")), HOUR
    )
    assert [(bar.open_price, bar.close_price) for bar in bars_df.collect()] == [
        (12, 13)
    ] and "_salt" not in get_executed_plan(bars_df)
