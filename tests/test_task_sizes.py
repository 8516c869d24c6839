"""Test that task count scales with input size while rows per task stay bounded."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from chandlery import runtime
from chandlery.functions.times import at
from chandlery.intervals import DAY, HOUR, MINUTE, parse_interval
from chandlery.jobs.archives import save_archives
from chandlery.operators import tasks
from chandlery.operators.bars import resample
from chandlery.operators.candles import (
    format_feed_prices,
    revisions,
    validate_candles,
    to_candles,
)
from chandlery.plans.gaps import find_missing_days
from chandlery.store import table
from chandlery.store.history import CandleUpsert
from chandlery.store.upsert import INSERTED, UPDATED, prepare_upsert
from chandlery.streaming.ingest import stream_candles
from tests.rows import NOW, archive, candle, make_feed_candle, instrument, line

ROW_COUNT = 12_000
ROWS_PER_TASK = 500


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def as_large_file(spark, tmp_path, setting, monkeypatch):
    """Round-trip a DataFrame through a Parquet file with many small splits that Spark reads in one task by default."""
    monkeypatch.setattr(runtime, "SPLIT_BYTES", "8k")
    setting("spark.sql.files.openCostInBytes", "4m")

    def round_trip(df):
        df.write.option("parquet.block.size", 4096).parquet(str(tmp_path / "landed"))
        return spark.read.parquet(str(tmp_path / "landed"))

    return round_trip


def generate_minute_rows(template_df):
    """Replicate each input row ``ROW_COUNT`` times at one-minute intervals, numbering the copies by ``id``."""
    replicated_df = template_df.sparkSession.range(
        ROW_COUNT, numPartitions=1
    ).crossJoin(F.broadcast(template_df))
    return replicated_df.withColumn(
        "candle_time", at(NOW) + F.lit(timedelta(minutes=1)) * F.col("id")
    )


def count_rows_per_task(df):
    return df.select(F.hash(*df.columns)).rdd.glom().map(len).collect()


def test_multi_interval_resample_has_bounded_task_size(frames):
    sizes = count_rows_per_task(
        resample(
            generate_minute_rows(frames.candles(candle("A", NOW))),
            MINUTE,
            [parse_interval("2min"), HOUR],
        )
    )
    assert (
        sum(sizes) == ROW_COUNT // 2 + ROW_COUNT // 60 and max(sizes) <= ROWS_PER_TASK
    )


def test_feed_deduplication_has_bounded_task_size(frames):
    feed_df = generate_minute_rows(
        frames.candle_feed(make_feed_candle(1, "A", NOW))
    ).withColumn("feed_id", F.col("id"))
    sizes = count_rows_per_task(format_feed_prices(feed_df.union(feed_df)))
    assert sum(sizes) == ROW_COUNT and max(sizes) <= ROWS_PER_TASK


def test_revisions_repartitions_to_bounded_task_size_before_aggregating(frames):
    feed_df = generate_minute_rows(
        frames.candle_feed(
            *[make_feed_candle(1, "A", NOW)] * 2, make_feed_candle(2, "A", NOW, 5)
        )
    )
    revisions_df = revisions(
        feed_df.withColumn("feed_id", F.col("feed_id") * ROW_COUNT + F.col("id"))
    )
    first_shuffle = (
        revisions_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rpartition("Exchange hashpartitioning")[2]
    )

    assert (
        "Aggregate" not in first_shuffle
        and f", {3 * ROW_COUNT // ROWS_PER_TASK})" in first_shuffle.splitlines()[0]
    )
    assert revisions_df.groupBy("deliveries", "versions").count().collect() == [
        (2, 2, ROW_COUNT)
    ]


def test_equal_size_partitions_are_balanced_across_write_tasks(
    store, frames, monkeypatch
):
    monkeypatch.setattr(table, "LEAST_FILE_ROWS", ROWS_PER_TASK)
    day = at(NOW) + F.lit(timedelta(days=1)) * (F.col("id") % 16)
    candles_df = generate_minute_rows(frames.candles(candle("A", NOW)))
    store.import_tables(
        {
            "candles": candles_df.withColumns(
                {"figi": F.col("id").cast("string"), "candle_time": day}
            )
        }
    )

    task_sizes_df = (
        store.candles.scan()
        .groupBy(F.substring_index("_metadata.file_name", "-", 2))
        .count()
    )
    assert [row["count"] for row in task_sizes_df.collect()] == [ROW_COUNT // 16] * 16


def test_very_large_write_scales_task_count_not_task_size(store, frames, monkeypatch):
    write_plans = []
    monkeypatch.setattr(
        table.Table, "overwrite_as_files", lambda *args: write_plans.append(args[2:4])
    )
    store.candles.overwrite(frames.candles(), {(202401, "daily"): 120_000_000})
    assert write_plans == [({(202401, "daily"): 300}, 300)]


def test_feed_upsert_deduplicates_and_detects_changes_with_bounded_task_size(
    store, frames
):
    store.import_tables({"candles": frames.candles(candle("A", NOW))})
    feed_df = generate_minute_rows(
        frames.candle_feed(
            make_feed_candle(2, "A", NOW, 5), make_feed_candle(1, "A", NOW, 4)
        )
    )
    outcomes_df = prepare_upsert(store.candles, to_candles(feed_df, NOW)).outcomes

    assert max(count_rows_per_task(outcomes_df)) <= ROWS_PER_TASK
    assert dict(
        outcomes_df.where("close_price = 5").groupBy("outcome").count().collect()
    ) == {
        UPDATED: 1,
        INSERTED: ROW_COUNT - 1,
    }


def test_archive_upsert_preparation_has_bounded_task_size(store, frames, monkeypatch):
    prepared_upserts = []
    monkeypatch.setattr(
        CandleUpsert, "commit", lambda upsert: prepared_upserts.extend(upsert.parts)
    )
    frames.fill(store, instruments=[instrument("A")], candles=[candle("A", NOW)])
    csv_text = "".join(line(NOW - timedelta(minutes=n)) for n in range(ROW_COUNT))
    archives_df = frames.candle_archives(archive(1, "A_2025.zip", csv_text))
    save_archives(store, archives_df, archives_df, NOW, "run")

    sizes = count_rows_per_task(prepared_upserts[0].outcomes)
    assert sum(sizes) == ROW_COUNT and max(sizes) <= 1.2 * ROWS_PER_TASK


def test_find_missing_days_uses_one_shuffle_with_bounded_task_size(spark):
    figi, day = F.expr("id div 12"), F.col("id") % 12
    ids_df = spark.range(ROW_COUNT).where((figi != 7) | (day != 3))
    missing_days_df = find_missing_days(
        ids_df.select(
            figi.cast("string").alias("figi"),
            (at(NOW) + F.lit(timedelta(days=1)) * day).alias("candle_time"),
            F.lit(DAY.code).alias("interval_type"),
        )
    )
    _, *shuffles = (
        missing_days_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Exchange hashpartitioning(figi")
    )

    assert (
        len(shuffles) == 1
        and f", {ROW_COUNT // ROWS_PER_TASK})" in shuffles[0].splitlines()[0]
    )
    assert missing_days_df.collect() == [("7", NOW.date() + timedelta(days=3), 2)]


def test_import_reads_large_file_with_bounded_task_size(
    spark, store, frames, as_large_file
):
    source_df = as_large_file(generate_minute_rows(frames.candles(candle("A", NOW))))
    original_max_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    store.import_tables(
        {"candles": source_df.withColumn("volume", F.input_file_block_start())}
    )

    sizes = [
        row["count"] for row in store.read_candles().groupBy("volume").count().collect()
    ]
    assert sum(sizes) == ROW_COUNT and max(sizes) <= ROWS_PER_TASK
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_max_bytes


def test_load_reads_large_feed_with_bounded_task_size(frames, as_large_file):
    feed_df = as_large_file(
        generate_minute_rows(frames.candle_feed(make_feed_candle(1, "A", NOW)))
    )
    sizes = count_rows_per_task(validate_candles(feed_df, read_once=True).accepted)
    assert sum(sizes) == ROW_COUNT and max(sizes) <= ROWS_PER_TASK


def test_stream_copies_existing_candles_with_bounded_task_size(
    spark, store, frames, tmp_path, monkeypatch
):
    monkeypatch.setattr(table, "MOST_FILE_ROWS", ROWS_PER_TASK)
    monkeypatch.setattr("chandlery.store.upsert.LEAST_COPIED_ROWS", 1)
    unique_keys_df = generate_minute_rows(frames.candles(candle("A", NOW))).withColumn(
        "figi", F.col("id").cast("string")
    )
    invalid_keys_df = frames.candles(candle(None, NOW), *[candle("TWICE", NOW)] * 2)
    store.import_tables(
        {
            "candles": unique_keys_df.withColumn("candle_time", at(NOW))
            .drop("id")
            .union(invalid_keys_df)
        }
    )
    frames.fill(store, instruments=[instrument("A")])
    feed_df = frames.candle_feed(
        *[make_feed_candle(1, "A", NOW, 5)] * 2, make_feed_candle(2, "A", None)
    )
    feed_df.write.parquet(str(tmp_path / "feed"))

    stream_candles(
        store,
        spark.readStream.schema(feed_df.schema).parquet(str(tmp_path / "feed")),
        NOW,
    ).awaitTermination()

    sizes = [
        row["count"]
        for row in store.candles.scan().groupBy("_metadata.file_name").count().collect()
    ]
    # Spark may still pack two files this small into one read task.
    assert sum(sizes) == ROW_COUNT + 4 and max(sizes) <= 2.4 * ROWS_PER_TASK
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
