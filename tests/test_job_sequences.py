"""Test job sequences on a store in a user directory, with failures and archiving between jobs."""

from datetime import timedelta

import pytest

from chandlery.intervals import DAY, MINUTE
from chandlery.jobs import (
    archives,
    bars,
    candles,
    dividends,
    instruments,
    maintenance,
    repairs,
    workflows,
)
from chandlery.operators import rules
from chandlery.operators.bars import resample
from chandlery.operators.universe import Selection
from chandlery.plans.window import LoadWindow
from chandlery.runtime import checkpointed
from chandlery.sources.landing import read_zip_folder
from chandlery.store import layout
from chandlery.streaming import ingest
from tests.compare import assert_rows_equal, collect_rows
from tests.rows import (
    EARLIER,
    NOW,
    WINDOW,
    SimulatedJobFailure,
    archive,
    candle,
    closes,
    list_data_files,
    dividend,
    make_feed_candle,
    make_feed_dividend,
    instrument,
    line,
    make_listing,
    reopen_store,
    fail_next_write,
    t,
    make_zip_archive,
)


def corrupt_files(files):
    for file in files:
        file.write_bytes(b"made unreadable for the test")


def test_load_resumes_without_gaps_after_commit_interrupted_between_partitions(
    store, frames
):
    times = [t("2025-01-13 10:00"), t("2025-01-14 10:00"), t("2025-01-15 10:00")]
    frames.fill(
        store,
        instruments=[instrument("A"), instrument("B")],
        candles=[candle("A", times[1])],
    )
    staged_df = store.candles.with_partition_columns(
        frames.candles(candle("A", times[0]))
    )
    staged_df.write.partitionBy("month", "grain").parquet(
        f"{store.candles.location}/.spark-staging-killed"
    )
    keys = [(figi, time) for figi in "AB" for time in times]

    store = reopen_store(store)
    feed_df = frames.candle_feed(
        *[make_feed_candle(n, *key) for n, key in enumerate(keys)]
    )
    candles.load_candles(store, feed_df, [MINUTE], WINDOW)
    assert sorted(closes(store)) == keys
    maintenance.migrate(store)
    assert_rows_equal(store.read_candles().select("figi", "candle_time"), keys)


def test_progress_is_read_from_store_after_partial_commit(store, frames, monkeypatch):
    frames.fill(
        store,
        instruments=[instrument("A")],
        candles=[candle("A", "2024-12-19", 1, DAY)],
    )
    maintenance.archive_months(store, t("2025-01-01"))
    feed_df = frames.candle_feed(
        make_feed_candle(1, "A", "2024-12-30", 2, DAY),
        make_feed_candle(2, "A", "2025-01-03", 3, DAY),
    )
    fail_next_write(monkeypatch, "candles")
    with pytest.raises(SimulatedJobFailure):
        candles.load_candles(store, feed_df, [DAY], WINDOW)
    assert_rows_equal(
        store.instruments.read().select("last_loaded_time"), [(t("2024-12-30"),)]
    )

    assert_rows_equal(
        candles.load_candles(store, feed_df, [DAY], WINDOW).progress(),
        [("A", DAY.code, "update", 1, 1)],
    )
    assert [table.read().count() for table in store.candle_tables()] == [2, 1]


def test_load_scans_feed_once_with_pushdown_and_old_partitions_only_for_missing_series(
    spark, store, frames, tmp_path, monkeypatch, setting
):
    stored_rows = [candle("A", f"2025-01-{day}") for day in (10, 13, 14)] + [
        candle("IDLE", "2018-01-10")
    ]
    frames.fill(
        store, instruments=[instrument("A"), instrument("IDLE")], candles=stored_rows
    )
    plan_df = candles.load_candles(store, frames.candle_feed(), [MINUTE], WINDOW).plan
    assert_rows_equal(
        plan_df.select("figi", "last_time"),
        [("A", t("2025-01-14")), ("IDLE", t("2018-01-10"))],
    )

    instruments.disable(store, Selection(figis=["IDLE"]))
    corrupt_files(
        file
        for file in list_data_files(store.candles)
        if file.parent.name == "grain=minute-10"
    )
    frames.candle_feed(
        make_feed_candle(1, "A", NOW, 7), make_feed_candle(2, "A", None)
    ).write.parquet(str(tmp_path / "feed"))
    scan_plans = []

    def checkpoint_and_corrupt_feed(df):
        scan_plans.append(df._jdf.queryExecution().executedPlan().toString())
        checkpointed_df = checkpointed(df)
        corrupt_files((tmp_path / "feed").glob("*.parquet"))
        return checkpointed_df

    setting("spark.sql.maxMetadataStringLength", "2000")
    monkeypatch.setattr(rules, "checkpointed", checkpoint_and_corrupt_feed)
    candles.load_candles(
        store, spark.read.parquet(str(tmp_path / "feed")), [MINUTE], WINDOW
    )

    assert "GreaterThanOrEqual(candle_time,2025-01-14T00:00)" in scan_plans[0]
    assert_rows_equal(
        store.read_candle_partitions([(202501, "minute-15")]).select("close_price"),
        [(7,)],
    )


def test_scheduled_loads_quarantine_invalid_row_once_and_log_each_run(store, frames):
    frames.fill(store, instruments=[instrument("A")])
    run_times = [NOW + timedelta(minutes=minutes) for minutes in (0, 2, 4)]
    late_row = make_feed_candle(2, "A", NOW, 5, received_at=run_times[1])
    feed_df = frames.candle_feed(*[make_feed_candle(1, "A", None)] * 2, late_row)
    files_per_run = []
    for run_time in run_times:
        workflows.run_scheduled_load(
            reopen_store(store), feed_df, [MINUTE], LoadWindow(WINDOW.start, run_time)
        )
        files_per_run.append(list_data_files(store.table(layout.REJECTED_CANDLES)))

    assert (
        store.table(layout.REJECTED_CANDLES).read().count() == 1
        and files_per_run[0] == files_per_run[2]
    )
    assert_rows_equal(
        store.table(layout.LOAD_LOG)
        .read()
        .select("run_time", "action", "loaded", "last_close", "total_volume"),
        [
            (run_times[0], "full", 0, None, 0),
            (run_times[1], "full", 1, 5, 10),
            (run_times[2], "update", 1, 5, 10),
        ],
    )


def test_bar_refresh_covers_all_minute_candle_writers_and_preserves_archived_months(
    store, frames
):
    old_rows = [candle("A", f"2023-05-05 10:0{minute}") for minute in range(5)]
    frames.fill(
        store,
        instruments=[instrument("A")],
        candles=[*old_rows, candle("A", "2025-01-13 10:00")],
    )
    bars.rebuild_bars(store, DAY)
    maintenance.archive_months(store, t("2024-01-01"))

    store = reopen_store(store)
    feed_df = frames.candle_feed(
        make_feed_candle(1, "A", "2025-01-13 10:00", 5),
        make_feed_candle(2, "A", "2025-01-14 10:00", 6),
    )
    candles.load_candles(store, feed_df, [MINUTE], WINDOW)
    archives.load_archives(
        store,
        frames.candle_archives(archive(1, "A_2022.zip", line("2022-03-03", 7))),
        2017,
        NOW,
    )
    changed_df = bars.refresh_bars(
        store, frames.candle_feed(make_feed_candle(3, "A", "2023-05-05 10:02")), NOW
    )

    assert_rows_equal(
        changed_df.select("close_price", "changed_minutes"), [(5, 1), (6, 1), (7, 1)]
    )
    refreshed_rows = collect_rows(store.table(layout.derived_bars(DAY)).read())
    assert sorted(row[-1] for row in refreshed_rows) == [1, 1, 1, 5]
    assert bars.refresh_stale_bars(store).isEmpty()
    bars.rebuild_bars(store, DAY)
    assert_rows_equal(store.table(layout.derived_bars(DAY)).read(), refreshed_rows)


def test_year_end_rerun_recovers_from_failure(store, frames, monkeypatch):
    stored_rows = [candle("A", time) for time in ("2019-06-03", "2024-06-03")]
    frames.fill(store, instruments=[instrument("A")], candles=stored_rows)
    times = ["2019-06-03", "2024-06-03", "2024-12-03", "2025-01-03"]
    feed_df = frames.candle_feed(
        *[make_feed_candle(n, "A", time, 2) for n, time in enumerate(times)]
    )
    fail_next_write(monkeypatch, "instruments")
    with pytest.raises(SimulatedJobFailure):
        workflows.run_year_end(store, feed_df, WINDOW)

    store = reopen_store(store)
    workflows.run_year_end(store, feed_df, WINDOW)

    assert closes(store) == {("A", t(time)): 2 for time in times[1:]}
    assert [table.read().count() for table in store.candle_tables()] == [2, 1]
    assert_rows_equal(
        store.table(layout.derived_bars(DAY)).read(),
        collect_rows(resample(store.read_candles(), MINUTE, [DAY])),
    )


@pytest.mark.parametrize("as_stream", [False, True])
def test_empty_misnamed_and_unknown_archives_are_reported(
    spark, store, frames, tmp_path, as_stream
):
    frames.fill(store, instruments=[instrument("A")])
    folder = tmp_path / "zips"
    content = make_zip_archive({"a.csv": line(NOW) + "bad"})
    folder.mkdir()
    for name, data in {
        "A_2022.zip": b"",
        "A_2025.zip": content,
        "notes.zip": content,
        "X_2025.zip": content,
    }.items():
        (folder / name).write_bytes(data)
    if as_stream:
        ingest.stream_zip_files(store, str(folder)).awaitTermination()
    else:
        archives.load_archives(store, read_zip_folder(spark, str(folder)), 2017, NOW)

    assert list(closes(store)) == [("A", NOW)]
    assert_rows_equal(
        store.table(layout.REJECTED_ARCHIVES).read().select("file_name", "reason"),
        [
            ("A_2022.zip", "corrupt"),
            ("notes.zip", "misnamed"),
            ("X_2025.zip", "unknown figi"),
        ],
    )
    assert store.table(layout.REJECTED_ARCHIVE_LINES).read().count() == 1 + as_stream


def test_retry_loads_newly_valid_quarantined_rows_after_failure(
    store, frames, monkeypatch
):
    rows = [
        make_feed_candle(1, "NEW", NOW, 1),
        make_feed_candle(2, "NEW", EARLIER, 2),
        make_feed_candle(3, "NEW", None),
    ]
    candles.upsert_candles(
        store, frames.candle_feed(*rows, make_feed_candle(4, "NEVER", NOW)), NOW
    )
    instruments.load_instruments(store, frames.catalogue([make_listing(1, "NEW")]), NOW)
    candles.upsert_candles(
        store, frames.candle_feed(make_feed_candle(5, "NEW", NOW, 9)), NOW
    )
    fail_next_write(monkeypatch, "rejected_candles")
    with pytest.raises(SimulatedJobFailure):
        candles.retry_rejected(store, NOW)

    candles.retry_rejected(store, NOW)

    assert_rows_equal(
        store.read_candles().select("candle_time", "close_price"),
        [(EARLIER, 2), (NOW, 9)],
    )
    remaining_df = (
        store.table(layout.REJECTED_CANDLES).read().select("feed_id", "reason")
    )
    assert_rows_equal(remaining_df, [(3, "candle_time: null"), (4, "figi: unknown")])


def test_repair_uses_first_valid_source_or_leaves_candle_unchanged(store, frames):
    days = [t(f"2024-03-0{day}") for day in range(1, 5)]
    stored_rows = [candle("A", day, price) for day, price in zip(days, (0, 0, 0, 1))]
    frames.fill(store, instruments=[instrument("A")], candles=stored_rows)
    feed_prices = [
        (days[0], 5),
        (days[1], "5.001"),
        (days[2], 5),
        (days[2], -1),
        (days[3], 9),
    ]
    feed_df = frames.candle_feed(
        *[
            make_feed_candle(n, "A", *time_and_price)
            for n, time_and_price in enumerate(feed_prices)
        ]
    )
    valid_archive = archive(1, "A_2024.zip", line(days[0], 7) + line(days[1], 7))
    archives_df = frames.candle_archives(valid_archive, archive(2, "A_2023.zip", b"PK"))

    result_df = repairs.repair_candles(store, feed_df, archives_df, NOW)

    assert_rows_equal(
        result_df.select("close_price", "repaired_from"),
        [(5, "feed"), (7, "archive"), (0, "none")],
    )
    assert closes(store) == {
        ("A", day): price for day, price in zip(days, (5, 7, 0, 1))
    }
    assert_rows_equal(
        store.read_candles().select("created_at").distinct(), [(EARLIER,)]
    )


def test_dividend_upsert_handles_existing_id_near_bigint_max(store, frames):
    stored_rows = [dividend(2**63 - 2, "A", EARLIER), dividend(1, "A", "2021-01-01")]
    frames.fill(store, instruments=[instrument("A")], dividends=stored_rows)
    feed_df = frames.dividend_feed(
        *[make_feed_dividend(n, "A", f"202{n}-05-01") for n in range(5)]
    )
    dividends.upsert_dividends(store, feed_df, NOW)
    assert store.read_dividends().select("id").distinct().count() == 7


def test_retry_finds_partitions_to_rewrite_without_comparing_prices(
    store, frames, monkeypatch
):
    frames.fill(store, instruments=[instrument("A")])
    candles.upsert_candles(
        store,
        frames.candle_feed(
            make_feed_candle(1, "B", NOW, 7), make_feed_candle(2, "C", NOW)
        ),
        NOW,
    )
    frames.fill(store, instruments=[instrument("A"), instrument("B")])
    quarantine = store.table(layout.REJECTED_CANDLES)
    captured_columns = []
    original_sizes_of = quarantine.sizes_of
    monkeypatch.setattr(
        quarantine,
        "sizes_of",
        lambda df: captured_columns.append(df.columns) or original_sizes_of(df),
    )

    candles.retry_rejected(store, NOW)

    assert "close_price" not in captured_columns[0] and closes(store) == {("B", NOW): 7}
    assert_rows_equal(quarantine.read().select("figi"), [("C",)])
