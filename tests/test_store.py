from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chandlery.functions.times import at
from chandlery.intervals import DAY, HOUR, MINUTE
from chandlery.jobs import maintenance
from chandlery.operators.candles import to_candles
from chandlery.runtime import get_checkpoint_dir
from chandlery.store import Store
from chandlery.store.table import LEAST_FILE_ROWS, Table
from chandlery.store.upsert import upsert
from tests.compare import assert_rows_equal
from tests.rows import (
    EARLIER,
    NOW,
    candle,
    closes,
    list_data_files,
    make_feed_candle,
    reopen_store,
    t,
)


@pytest.fixture
def filled(store, frames):
    frames.fill(
        store,
        candles=[candle("A", f"2024-{month:02}-10", month) for month in (1, 2, 3, 4)],
    )
    return store


@pytest.fixture
def crowded(store, frames):
    """Like ``filled``, with enough candles for the FIGI ``FILLER`` that each month spans multiple files."""
    base_df = frames.candles(
        *[candle("A", f"2024-{month:02}-10", month) for month in (1, 2, 3, 4)]
    )
    start = F.col("candle_time")
    second = timedelta(seconds=1)
    times = F.explode(
        F.sequence(start, start + LEAST_FILE_ROWS * second, F.lit(second))
    )
    filler_df = base_df.withColumn("figi", F.lit("FILLER")).withColumn(
        "candle_time", times
    )
    store.import_tables({"candles": base_df.union(filler_df)})
    return store


def merge(store, frames, *rows, **options):
    return upsert(
        store.candles,
        to_candles(frames.candle_feed(*rows), NOW),
        ["created_at"],
        **options,
    )


def test_partitions_by_month_and_grain_at_month_boundary(store, frames):
    rows = [
        candle("A", "2024-01-31 23:59:59.999999"),
        candle("A", "2024-02-01", interval=HOUR),
        candle("A", "2024-02-01", interval=DAY),
        candle("A", "2024-02-01", interval_type="fortnight"),
    ]
    frames.fill(store, candles=rows)

    assert store.candles.partitions() == {
        (202401, "minute-31"),
        (202402, "intraday"),
        (202402, "daily"),
        (202402, "other"),
    }
    assert_rows_equal(
        reopen_store(store).read_candles(), [row.values() for row in rows]
    )


def test_filtered_read_prunes_partitions(filled, frames):
    frames.fill(filled, candles=[candle("A", "2024-02-10", interval=DAY)])
    for file in list_data_files(filled.candles) - list_data_files(
        filled.candles, "month=202402/grain=minute-10"
    ):
        file.write_bytes(b"made unreadable for the test")
    assert_rows_equal(
        filled.read_candles([MINUTE], t("2024-02-01"), t("2024-02-29")).select(
            "close_price"
        ),
        [(2,)],
    )


def test_upsert_rewrites_only_partitions_with_updates(crowded, frames):
    files_before = {
        month: list_data_files(crowded.candles, f"month=20240{month}")
        for month in (1, 2, 3, 4)
    }
    outcomes_df = merge(
        crowded,
        frames,
        make_feed_candle(1, "A", "2024-02-10", 2),
        make_feed_candle(2, "A", "2024-03-10", 30),
        make_feed_candle(3, "A", "2024-04-11", 40),
        make_feed_candle(4, "A", "2024-05-10", 50),
    )
    files_after = {
        month: list_data_files(crowded.candles, f"month=20240{month}")
        for month in files_before
    }

    assert_rows_equal(
        outcomes_df.select("close_price", "outcome"),
        [(2, "unchanged"), (30, "updated"), (40, "inserted"), (50, "inserted")],
    )
    assert files_after[1] == files_before[1] and files_after[2] == files_before[2]
    assert (
        files_after[3].isdisjoint(files_before[3]) and files_after[4] > files_before[4]
    )
    assert crowded.read_candles().where("figi = 'FILLER'").count() == 4 * (
        LEAST_FILE_ROWS + 1
    )
    stored_df = (
        crowded.read_candles()
        .where("figi <> 'FILLER'")
        .select("close_price", "created_at")
    )
    assert_rows_equal(
        stored_df,
        [(1, EARLIER), (2, EARLIER), (30, EARLIER), (4, EARLIER), (40, NOW), (50, NOW)],
    )


def test_upsert_keeps_small_partition_in_one_file(filled, frames):
    merge(filled, frames, make_feed_candle(1, "B", "2024-02-10", 9))
    assert len(list_data_files(filled.candles, "month=202402")) == 1
    assert sorted(closes(filled).values()) == [1, 2, 3, 4, 9]


def test_upsert_works_with_auto_broadcast_disabled(filled, frames, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    merge(
        filled,
        frames,
        make_feed_candle(1, "A", "2024-03-10", 30),
        make_feed_candle(2, "B", "2024-03-10", 7),
    )
    assert sorted(closes(filled).values()) == [1, 2, 4, 7, 30]


def test_upsert_retains_null_in_preserved_column(store, frames):
    frames.fill(store, candles=[candle("A", "2024-01-10", created_at=None)])
    merge(store, frames, make_feed_candle(1, "A", "2024-01-10", 5))
    assert_rows_equal(
        store.read_candles().select("close_price", "created_at"), [(5, None)]
    )


def test_delivery_with_unchanged_values_supersedes_older_deliveries(filled, frames):
    merge(filled, frames, make_feed_candle(9, "A", "2024-01-10", 1), by_delivery=True)
    merge(filled, frames, make_feed_candle(8, "A", "2024-01-10", 99), by_delivery=True)
    assert closes(filled)["A", t("2024-01-10")] == 1


def test_insert_only_upsert_rewrites_large_partition(crowded, frames):
    files_before = list_data_files(crowded.candles, "month=202401")
    merge(crowded, frames, make_feed_candle(1, "B", "2024-01-10", 7))
    assert list_data_files(crowded.candles, "month=202401").isdisjoint(files_before)


def test_failed_write_leaves_table_unchanged(filled):
    closes_before = closes(filled)
    failing_volume = F.when(
        F.col("close_price") == 4, F.raise_error("executor lost")
    ).otherwise(0)
    with pytest.raises(PySparkException, match="executor lost"):
        filled.candles.overwrite(
            filled.candles.read().withColumn("volume", failing_volume)
        )
    assert closes(reopen_store(filled)) == closes_before


def test_migrate_completes_interrupted_partition_swap_once(filled, frames):
    staged_df = filled.candles.with_partition_columns(
        frames.candles(candle("A", "2024-04-10", 40), candle("A", NOW, 50))
    )
    staged_df.write.partitionBy("month", "grain").parquet(
        f"{filled.candles.location}/.spark-staging-killed"
    )

    store = reopen_store(filled)
    maintenance.migrate(store)
    assert sorted(closes(store).values()) == [1, 2, 3, 40, 50]

    merge(store, frames, make_feed_candle(1, "A", NOW, 60))
    maintenance.migrate(store)
    assert sorted(closes(store).values()) == [1, 2, 3, 40, 60]


def test_minute_candle_update_rewrites_only_its_day_partition(store, frames):
    minute_candles = [candle("A", "2024-01-09"), candle("A", "2024-01-10")]
    frames.fill(store, candles=[*minute_candles, candle("A", "2024-01-10", 3, DAY)])
    files_before = list_data_files(store.candles)

    merge(store, frames, make_feed_candle(1, "A", "2024-01-10", 2))

    assert {
        file.parent.name for file in files_before ^ list_data_files(store.candles)
    } == {"grain=minute-10"}
    assert_rows_equal(store.read_candles([MINUTE]).select("close_price"), [(1,), (2,)])


def test_migrate_splits_legacy_monthly_minute_partitions_by_day(store, frames):
    minute_candles_df = frames.candles(
        candle("A", "2024-01-09", 1), candle("A", "2024-01-10", 2)
    )
    minute_candles_df.write.parquet(
        f"{store.location}/candles/month=202401/grain=minute"
    )
    maintenance.migrate(store)
    assert reopen_store(store).candles.partitions() == {
        (202401, "minute-09"),
        (202401, "minute-10"),
    }
    assert store.read_candles().count() == 2


@pytest.mark.parametrize("others", [0, 600])
def test_figis_with_quotes_and_escapes_are_matched_exactly(store, frames, others):
    figis = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "line\nbreak",
        "50\\%",
        "🕯",
        *map(str, range(others)),
    ]
    frames.fill(store, candles=[candle(figi, NOW) for figi in figis])
    merge(
        store,
        frames,
        *[make_feed_candle(n, figi, NOW, 2) for n, figi in enumerate(figis)],
    )
    assert_rows_equal(
        store.read_candles().select("figi", "close_price"),
        [(figi, 2) for figi in figis],
    )


def test_only_large_partitions_are_written_by_multiple_tasks(spark, store, frames):
    times = F.explode(
        F.sequence(
            at(t("2024-01-31")), at(t("2024-02-01 01:00")), F.lit(timedelta(minutes=1))
        )
    )
    base_df = frames.candles(*[candle(f"F{n}", NOW) for n in range(40)])
    store.import_tables({"candles": base_df.withColumn("candle_time", times)})
    assert_rows_equal(
        maintenance.summarise_files(store.candles).select("month", F.col("files") > 1),
        [(202401, True), (202402, False)],
    )


def test_partition_drop_persists_without_deleting_files(filled, frames):
    files_before = list_data_files(filled.candles)
    filled.candles.drop({(202401, "minute-10")})

    assert (
        sorted(closes(filled).values())
        == sorted(closes(reopen_store(filled)).values())
        == [2, 3, 4]
    )
    assert list_data_files(filled.candles) == files_before
    assert filled.candles.dropped_folders() == [
        f"{filled.candles.location}/month=202401/grain=minute-10"
    ]

    merge(filled, frames, make_feed_candle(1, "A", "2024-01-10 10:00", 7))

    assert sorted(closes(reopen_store(filled)).values()) == [2, 3, 4, 7]
    assert filled.candles.dropped_folders() == []


def test_scratch_store_uses_checkpoint_dir_and_deletes_dropped_partitions(
    spark, frames
):
    store = Store.scratch(spark)
    frames.fill(store, candles=[candle("A", "2024-01-10"), candle("A", "2024-02-10")])
    store.candles.drop({(202401, "minute-10")})

    assert store.location.startswith(get_checkpoint_dir(spark))
    assert {file.parent.parent.name for file in list_data_files(store.candles)} == {
        "month=202402"
    }


def test_open_rejects_conflicting_or_invalid_database_name(spark, store, tmp_path):
    with pytest.raises(ValueError, match="another folder"):
        Store.open(spark, tmp_path / "other", store.database)
    with pytest.raises(ValueError, match="database name"):
        Store.open(spark, tmp_path / "other", "no; name")


def test_store_path_supports_spaces_and_quotes(spark, frames, tmp_path):
    store = Store.open(spark, tmp_path / "the team's store", "quoted_store")
    frames.fill(
        store, candles=[candle("A", "2024-01-10", 1), candle("A", "2024-02-10", 2)]
    )
    store.candles.drop({(202401, "minute-10")})
    assert list(closes(reopen_store(store)).values()) == [2]
    assert Path(tmp_path, "the team's store", "candles", "month=202402").is_dir()


def test_reopened_store_registers_all_tables_for_sql(spark, filled):
    for run_id in ("first", "second", "second"):
        filled.record("notes", run_id, spark.range(2))
    reopened = reopen_store(filled)
    reopened.register_all()
    reopened.record("notes", "third", spark.range(1))

    assert spark.table(f"{reopened.database}.candles").count() == 4
    assert spark.table(f"{reopened.database}.instrument_view").count() == 0
    assert_rows_equal(
        spark.table(f"{reopened.database}.notes").groupBy("run").count(),
        [("first", 2), ("second", 2), ("third", 1)],
    )


def test_compaction_rewrites_only_fragmented_partitions(filled, frames):
    late_df = frames.candles(candle("B", "2024-02-10")).coalesce(1)
    late_df.write.parquet(
        f"{filled.candles.location}/month=202402/grain=minute-10", "append"
    )
    filled = reopen_store(filled)
    closes_before = closes(filled)
    january_files = list_data_files(filled.candles, "month=202401")

    assert maintenance.compact(filled)["candles"] == {(202402, "minute-10")}
    assert not any(maintenance.compact(filled).values())
    assert (
        closes(filled) == closes_before
        and list_data_files(filled.candles, "month=202401") == january_files
    )
    summary_df = maintenance.summarise_files(filled.candles).select(
        "month", "rows", "files"
    )
    assert_rows_equal(
        summary_df, [(202401, 1, 1), (202402, 2, 1), (202403, 1, 1), (202404, 1, 1)]
    )


@pytest.fixture
def shuffled_for_writing(monkeypatch):
    """Record the number of rows shuffled by each write."""
    row_counts, original_spread = [], Table._spread

    def spy_spread(table, df, *args):
        row_counts.append(df.count())
        return original_spread(table, df, *args)

    monkeypatch.setattr(Table, "_spread", spy_spread)
    return row_counts


def test_update_does_not_shuffle_unaffected_rows_in_large_partition(
    crowded, frames, shuffled_for_writing
):
    merge(
        crowded,
        frames,
        make_feed_candle(1, "FILLER", "2024-01-10", 7),
        make_feed_candle(2, "A", "2024-01-10", 1),
    )

    assert sum(shuffled_for_writing) < 100
    january_counts_df = (
        crowded.candles.read(F.col("month") == 202401)
        .groupBy("figi", "close_price")
        .count()
    )
    assert_rows_equal(
        january_counts_df,
        [("A", 1, 1), ("FILLER", 1, LEAST_FILE_ROWS), ("FILLER", 7, 1)],
    )


def test_archiving_new_months_does_not_shuffle(filled, shuffled_for_writing):
    closes_before = closes(filled)
    maintenance.archive_months(filled, t("2024-04-01"))

    assert sum(shuffled_for_writing) == 0
    assert closes(filled) == closes_before and [
        table.read().count() for table in filled.candle_tables()
    ] == [3, 1]


def test_partition_discovery_parallelism_is_limited_unless_configured(spark, setting):
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    setting(config_key, "77")
    Store.scratch(spark)
    assert spark.conf.get(config_key) == "77"
    spark.conf.unset(config_key)
    Store.scratch(spark)
    assert int(spark.conf.get(config_key)) == 2 * spark.sparkContext.defaultParallelism
