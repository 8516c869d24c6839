"""Queries for schema migration, monthly partition management, data repair and cascading edits."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.jobs import candles, edits, instruments, maintenance, repairs
from chandlery.operators.edits import validate_renames, resolve_chains
from chandlery.operators.keys import union_all
from chandlery.queries.common import NOW, read, read_tables, create_scratch_store
from chandlery.runtime import checkpointed
from chandlery.schemas import LEGACY_INSTRUMENTS
from chandlery.sources.landing import LandingZone
from chandlery.store import Store, layout


def _migrate_legacy_store(store: Store, legacy_instruments: DataFrame) -> Store:
    store.table(replace(layout.INSTRUMENTS, schema=LEGACY_INSTRUMENTS)).overwrite(
        legacy_instruments
    )
    maintenance.migrate(store)
    return store


def migrate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a legacy store to the current schema and return its instrument table."""
    store = create_scratch_store(spark, data_dir, "dividends")
    return _migrate_legacy_store(
        store, read(spark, data_dir, "legacy_instruments")
    ).instruments.read()


MIGRATE_STORE_SQL = """
SELECT figi, ticker, name, instrument_type, currency, lot_size, min_price_increment, trading_status,
       NULL::VARCHAR AS isin, false AS short_enabled_flag, NULL::DATE AS ipo_date, NULL::BIGINT AS issue_size,
       NULL::VARCHAR AS sector, NULL::VARCHAR AS real_exchange, NULL::TIMESTAMP AS first_1min_candle_date,
       NULL::TIMESTAMP AS first_1day_candle_date, NULL::BIGINT AS data_source_id, created_at, updated_at,
       last_loaded_time, false AS enabled
FROM legacy_instruments
"""


def write_month_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the candles partitioned by calendar month and summarise each partition."""
    return maintenance.summarise_months(
        create_scratch_store(spark, data_dir, "candles").read_candles()
    )


WRITE_MONTH_PARTITIONS_SQL = """
SELECT strftime(month_start, 'candles_%Y_%m') AS partition_name, month_start,
       month_start + INTERVAL 1 MONTH AS next_month_start, count(*) AS candles, count(DISTINCT figi) AS instruments,
       sum(volume)::BIGINT AS total_volume
FROM (SELECT *, date_trunc('month', candle_time)::TIMESTAMP AS month_start FROM candles) GROUP BY month_start
"""


def retain_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop monthly partitions older than five years and return per-partition candle counts before and after."""
    store = create_scratch_store(spark, data_dir, "candles")

    def count_by_month(alias: str) -> DataFrame:
        return maintenance.summarise_months(store.read_candles()).select(
            "partition_name", F.col("candles").alias(alias)
        )

    counts_before = checkpointed(count_by_month("candles_before"))
    maintenance.drop_expired_months(store, NOW, years=5)
    candles_after = F.coalesce("candles_after", F.lit(0))
    counts = counts_before.join(
        count_by_month("candles_after"), "partition_name", "left"
    )
    return counts.select(
        "partition_name",
        (candles_after == 0).alias("dropped"),
        "candles_before",
        candles_after.alias("candles_after"),
    )


RETAIN_MONTHS_SQL = """
SELECT strftime(candle_time, 'candles_%Y_%m') AS partition_name, year(candle_time) < 2020 AS dropped,
       count(*) AS candles_before, count(*) FILTER (year(candle_time) >= 2020) AS candles_after
FROM candles GROUP BY ALL
"""


def archive_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive monthly partitions before 2024 and summarise the live and archive tables per FIGI."""
    store = create_scratch_store(spark, data_dir, "candles")
    maintenance.archive_months(store, before=datetime(2024, 1, 1))
    tables = {"live": store.candles, "archive": store.table(layout.CANDLES_ARCHIVE)}
    all_candles = union_all(
        table.read().withColumn("location", F.lit(name))
        for name, table in tables.items()
    )
    return all_candles.groupBy("location", "figi").agg(
        F.count("*").alias("candles"),
        F.min("candle_time").alias("first_time"),
        F.max("candle_time").alias("last_time"),
        F.sum("volume").alias("total_volume"),
    )


ARCHIVE_MONTHS_SQL = """
SELECT CASE WHEN year(candle_time) < 2024 THEN 'archive' ELSE 'live' END AS location, figi, count(*) AS candles,
       min(candle_time) AS first_time, max(candle_time) AS last_time, sum(volume)::BIGINT AS total_volume
FROM candles GROUP BY ALL
"""


def _count_rows_per_figi(store: Store) -> DataFrame:
    tables = (store.instruments, store.candles, store.dividends)
    figis = union_all(
        table.read().select(F.lit(table.spec.name).alias("table_name"), "figi")
        for table in tables
    )
    return figis.groupBy("table_name", "figi").agg(F.count("*").alias("row_count"))


_STORED_FIGIS = """(
    SELECT 'instruments' AS table_name, figi FROM instruments
    UNION ALL SELECT 'candles', figi FROM candles UNION ALL SELECT 'dividends', figi FROM dividends
)"""


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested instruments with their candles and dividends; count remaining rows per table and FIGI."""
    store = create_scratch_store(spark, data_dir, "instruments", "candles", "dividends")
    edits.cascade_delete(store, read(spark, data_dir, "instrument_edits"))
    return _count_rows_per_figi(store)


CASCADE_DELETE_SQL = f"""
SELECT table_name, figi, count(*) AS row_count
FROM {_STORED_FIGIS}
ANTI JOIN (FROM instrument_edits SEMI JOIN instruments USING (figi) WHERE edit_type = 'delete') USING (figi)
GROUP BY ALL
"""


def cascade_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade the requested renames to all tables; return row counts per table and FIGI, with the previous FIGI."""
    store = create_scratch_store(spark, data_dir, "instruments", "candles", "dividends")
    edits.cascade_rename(store, read(spark, data_dir, "instrument_edits"))
    applied_renames = store.table(layout.RENAME_LOG).read(F.col("refusal").isNull())
    figi_mapping = applied_renames.select(
        F.col("new_figi").alias("figi"), F.col("figi").alias("old_figi")
    )
    return (
        _count_rows_per_figi(store)
        .join(figi_mapping, "figi", "left")
        .select("table_name", "figi", "old_figi", "row_count")
    )


_APPLIED_RENAMES = f"""(
    FROM (
        FROM instrument_edits e SEMI JOIN instruments USING (figi) ANTI JOIN {_STORED_FIGIS} s ON s.figi = e.new_figi
        WHERE edit_type = 'rename' AND new_figi IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY e.figi ORDER BY edit_id) = 1
    ) QUALIFY row_number() OVER (PARTITION BY new_figi ORDER BY edit_id) = 1
)"""

CASCADE_RENAME_SQL = f"""
SELECT table_name, coalesce(r.new_figi, s.figi) AS figi, r.figi AS old_figi, count(*) AS row_count
FROM {_STORED_FIGIS} s LEFT JOIN {_APPLIED_RENAMES} r ON r.figi = s.figi GROUP BY ALL
"""


def refused_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the rename requests and return those that would be rejected, with the reason."""
    requests, stored_instruments = read_tables(
        spark, data_dir, "instrument_edits", "instruments"
    )
    child_tables = read_tables(spark, data_dir, "candles", "dividends")
    return validate_renames(requests, stored_instruments, child_tables).where(
        F.col("refusal").isNotNull()
    )


REFUSED_RENAMES_SQL = f"""
SELECT edit_id, figi, new_figi,
       CASE WHEN figi NOT IN (SELECT figi FROM instruments) THEN 'unknown figi' WHEN new_figi IS NULL THEN 'no new figi'
            WHEN new_figi IN (SELECT figi FROM {_STORED_FIGIS}) THEN 'new figi in use'
            ELSE 'conflicts with an earlier request' END AS refusal
FROM instrument_edits ANTI JOIN {_APPLIED_RENAMES} USING (edit_id) WHERE edit_type = 'rename'
"""


def resolve_rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each rename chain to its final FIGI so that historical data can be rekeyed to it."""
    return resolve_chains(read(spark, data_dir, "instrument_edits"))


RESOLVE_RENAME_CHAINS_SQL = """
WITH RECURSIVE links AS (
    SELECT figi, arg_min(new_figi, edit_id) AS target FROM instrument_edits
    WHERE edit_type = 'rename' AND new_figi IS NOT NULL GROUP BY figi
), ended AS (
    SELECT figi, target AS final_figi, 1 AS hops FROM links WHERE target NOT IN (SELECT figi FROM links)
    UNION ALL
    SELECT links.figi, final_figi, hops + 1 FROM links JOIN ended ON ended.figi = links.target
)
SELECT figi, final_figi, hops, hops IS NULL AS cyclic FROM links LEFT JOIN ended USING (figi)
"""


def repair_damaged_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair corrupt candles from the feed or the archives and return the resulting state of each."""
    store = create_scratch_store(spark, data_dir, "instruments", "candles")
    return repairs.repair_candles(
        store, *read_tables(spark, data_dir, "candle_feed", "candle_archives"), NOW
    )


def retry_quarantined_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed, refresh the stale catalogue and retry quarantined rows; return row counts per FIGI."""
    landing = LandingZone(spark, data_dir)
    store = _migrate_legacy_store(
        Store.scratch(spark), landing.read("legacy_instruments")
    )

    def count_quarantined(alias: str) -> DataFrame:
        return (
            store.table(layout.REJECTED_CANDLES)
            .read()
            .groupBy("figi")
            .agg(F.count("*").alias(alias))
        )

    candles.upsert_candles(store, landing.read("candle_feed"), NOW)
    counts_before = checkpointed(count_quarantined("quarantined"))
    instruments.load_instruments(store, landing.catalogue(), NOW)
    candles.retry_rejected(store, NOW)

    stored_candles = store.read_candles()
    stored_totals = stored_candles.groupBy("figi").agg(
        F.count("*").alias("candles"), F.sum("volume").alias("total_volume")
    )
    counts = (
        counts_before.join(count_quarantined("remaining"), "figi", "left")
        .join(stored_totals, "figi", "left")
        .fillna(0)
    )
    released = (F.col("quarantined") - F.col("remaining")).alias("released")
    return counts.select(
        "figi", "quarantined", released, "remaining", "candles", "total_volume"
    )
