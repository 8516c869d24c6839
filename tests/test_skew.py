"""Test that skew-handling operators match their plain Spark equivalents and distribute hot keys across tasks."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chandlery.operators.joins import (
    skew_safe_join,
    is_within_broadcast_threshold,
    split_by_bloom_filter,
)
from chandlery.operators.keys import last_per_key, with_surrogate_ids
from chandlery.operators.timeline import Timeline
from tests.compare import assert_rows_equal, collect_rows
from tests.rows import t

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
TIMELINE = Timeline(["figi"], "time", timedelta(days=5))


@pytest.fixture(scope="module")
def facts(spark):
    figi = F.when(F.col("id") % 2 == 0, "HOT").when(
        F.col("id") % 97 != 0, (F.col("id") % 1500).cast("string")
    )
    return spark.range(6000, numPartitions=32).withColumn("figi", figi)


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame(
        [("HOT", 0), *[(str(n), n) for n in range(1000)]], "figi string, lot int"
    )


@pytest.fixture(scope="module")
def series(spark):
    """Return time series with dense and sparse periods spanning the Unix epoch, plus a single-row series."""
    rng = random.Random(1)
    rows = [("LONE", t("2020-01-01"), 5)]
    for figi, length in (("HOT", 900), ("QUIET", 60)):
        time = t("1969-10-01")
        for _ in range(length):
            time += timedelta(hours=rng.choice([1, 1, 1, 1, 30, 400]))
            rows.append((figi, time, rng.choice([None, *range(20)])))
    return spark.createDataFrame(rows, "figi string, time timestamp_ntz, value int")


def get_largest_task_fraction(df):
    counts = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("threshold", ["10MB", "1k"])
def test_skew_safe_join_matches_plain_join_above_and_below_broadcast_threshold(
    facts, lookup, setting, how, threshold
):
    expected_rows = collect_rows(facts.join(lookup, "figi", how))
    setting(BROADCAST_THRESHOLD_KEY, threshold)
    joined_df = skew_safe_join(facts, lookup, ["figi"], how)

    assert (
        "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == (threshold == "10MB")
    assert_rows_equal(joined_df, expected_rows)


def test_skew_safe_join_salts_hot_key_when_lookup_cannot_be_broadcast(
    facts, lookup, setting
):
    setting(BROADCAST_THRESHOLD_KEY, "-1")
    setting("spark.sql.adaptive.enabled", "false")
    assert get_largest_task_fraction(facts.join(lookup, "figi", "left")) > 0.5
    assert (
        get_largest_task_fraction(skew_safe_join(facts, lookup, ["figi"], "left")) < 0.3
    )


def test_large_lookup_is_broadcast_when_few_join_keys_match(facts, lookup, setting):
    filtered_df = facts.where("figi IN ('HOT', '7', '1201')")
    expected_rows = collect_rows(filtered_df.join(lookup, "figi", "left"))
    setting(BROADCAST_THRESHOLD_KEY, "1k")
    joined_df = skew_safe_join(filtered_df, lookup, ["figi"], "left")

    assert "_salt" not in joined_df._jdf.queryExecution().executedPlan().toString()
    assert_rows_equal(joined_df, expected_rows)


def test_broadcast_threshold_uses_session_config(spark, setting):
    setting(BROADCAST_THRESHOLD_KEY, "2m")
    assert is_within_broadcast_threshold(
        spark, 2 * 1024**2
    ) and not is_within_broadcast_threshold(spark, 2 * 1024**2 + 1)
    setting(BROADCAST_THRESHOLD_KEY, "-1")
    assert not is_within_broadcast_threshold(spark, 0)


def test_neighbours_are_found_across_sparse_blocks(series):
    def build_window_columns(window_spec):
        return {
            "recent": F.sum("value").over(window_spec.rowsBetween(-7, 0)),
            "ahead": F.lead("time", 3).over(window_spec),
        }

    expected_df = series.withColumns(
        build_window_columns(Window.partitionBy("figi").orderBy("time"))
    )
    assert_rows_equal(
        TIMELINE.with_neighbours(series, build_window_columns, before=7, after=3),
        collect_rows(expected_df),
    )


@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates_carry_across_blocks_and_include_ties(series, backwards):
    tied_df = series.union(series.where("value < 3"))
    window_spec = Window.partitionBy("figi").orderBy(
        F.desc("time") if backwards else "time"
    )
    expected_df = tied_df.withColumns(
        {
            "total": F.sum("value").over(window_spec),
            "most": F.max("value").over(window_spec),
        }
    )
    aggregates = {"total": (F.sum, F.col("value")), "most": (F.max, F.col("value"))}
    assert_rows_equal(
        TIMELINE.with_running(tied_df, aggregates, backwards), collect_rows(expected_df)
    )


def test_long_series_is_distributed_across_tasks(series, setting):
    setting("spark.sql.adaptive.enabled", "false")
    totals_df = TIMELINE.with_running(series, {"total": (F.sum, F.col("value"))})
    assert get_largest_task_fraction(totals_df.where("total IS NOT NULL")) < 0.3


def test_last_per_key_keeps_entire_latest_row_including_nulls(spark):
    df = spark.createDataFrame(
        [("A", 1, 9, "old"), ("A", 2, 1, "tie"), ("A", 2, 2, None), ("B", 1, 1, "only")]
    )
    assert_rows_equal(
        last_per_key(df, ["_1"], ["_2", "_3"]), [("A", 2, 2, None), ("B", 1, 1, "only")]
    )


def test_surrogate_ids_are_unique_and_independent_of_partitioning(spark):
    keys_df = spark.range(10_000).toDF("key")
    ids = dict(with_surrogate_ids(keys_df, ["key"], above=77).collect())
    assert len(set(ids.values())) == 10_000 and min(ids.values()) > 77
    assert ids == dict(
        with_surrogate_ids(keys_df.repartition(3), ["key"], above=77).collect()
    )


@pytest.mark.parametrize("count, most", [(600, 800), (1, 5000)])
def test_bloom_filter_split_has_no_lost_rows_or_false_negatives_even_when_saturated(
    spark, facts, count, most
):
    keys_df = spark.range(600).select(F.col("id").cast("int"))
    candidates_df, unmatched_df = split_by_bloom_filter(
        facts, keys_df, count, F.col("id") < 5000
    )

    assert_rows_equal(candidates_df.union(unmatched_df), collect_rows(facts))
    assert unmatched_df.where("id < 600").isEmpty() and candidates_df.count() <= most
