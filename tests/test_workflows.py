import pytest

from chandlery.jobs import workflows
from chandlery.queries import workflows as queries
from chandlery.queries.candle_loads import LOAD_MINUTE_CANDLES_SQL
from chandlery.queries.catalogue import LOAD_INSTRUMENTS_SQL
from chandlery.queries.common import WINDOW, create_scratch_store
from chandlery.queries.dividends import LOADED_DIVIDENDS_WITHOUT_NEW_IDS_SQL
from chandlery.sources.landing import LandingZone
from chandlery.store import layout
from tests import plain_archives
from tests.compare import assert_rows_equal, connect, collect_rows
from tests.rows import SimulatedJobFailure, fail_next_write


def test_bootstrap_matches_stages_run_sequentially(spark, data_dir):
    with connect(data_dir) as conn:

        def materialise_view(name, query):
            conn.execute(f"CREATE OR REPLACE TABLE stored_{name} AS {query}")
            conn.execute(f"CREATE OR REPLACE VIEW {name} AS FROM stored_{name}")

        for name in layout.CORE_TABLES:
            materialise_view(name, f"FROM {name} LIMIT 0")
        materialise_view("instruments", LOAD_INSTRUMENTS_SQL)
        conn.execute(
            "UPDATE stored_instruments SET enabled = instrument_type = 'share' AND currency = 'rub'"
        )

        start_year_by_figi = dict(
            conn.sql(
                "SELECT figi, greatest(2017, year(ipo_date)) FROM instruments WHERE enabled"
            ).fetchall()
        )
        archived_candles = plain_archives.latest_candles(
            plain_archives.needed(
                plain_archives.read_folder(data_dir), start_year_by_figi
            )
        )
        conn.executemany(
            "INSERT INTO stored_candles VALUES (?, ?, ?, ?, ?, ?, ?, 'CANDLE_INTERVAL_1_MIN', NULL)",
            [(*key, *values[:5]) for key, values in archived_candles.items()],
        )
        expected = conn.sql(f"""
            SELECT figi, ticker, enabled, coalesce(c.n, 0), coalesce(volume, 0), first_time, last_time,
                   coalesce(d.n, 0), coalesce(amount, 0)
            FROM instruments
            LEFT JOIN (
                SELECT figi, count(*) AS n, sum(volume) AS volume,
                       min(candle_time) AS first_time, max(candle_time) AS last_time
                FROM ({LOAD_MINUTE_CANDLES_SQL}) GROUP BY figi
            ) c USING (figi)
            LEFT JOIN (
                SELECT figi, count(*) AS n, sum(amount) AS amount
                FROM ({LOADED_DIVIDENDS_WITHOUT_NEW_IDS_SQL}) GROUP BY figi
            ) d USING (figi)
        """).fetchall()

    assert_rows_equal(queries.bootstrap_store(spark, data_dir), expected)


def test_daily_refresh_retry_after_partial_failure_matches_uninterrupted_run(
    spark, tiny_data_dir, monkeypatch
):
    landing = LandingZone(spark, tiny_data_dir)
    baseline_store, retried_store = (
        create_scratch_store(spark, tiny_data_dir, *layout.CORE_TABLES)
        for _ in range(2)
    )
    workflows.run_daily_refresh(baseline_store, landing, WINDOW)

    fail_next_write(monkeypatch, "rejected_dividends")
    with pytest.raises(SimulatedJobFailure):
        workflows.run_daily_refresh(retried_store, landing, WINDOW)
    workflows.run_daily_refresh(retried_store, landing, WINDOW)

    for spec in layout.CORE_TABLES.values():
        assert_rows_equal(
            retried_store.table(spec).read(),
            collect_rows(baseline_store.table(spec).read()),
        )
