"""Data quality checks for the stored tables and landed feeds."""

from pyspark.sql import DataFrame, SparkSession

from chandlery.jobs.integrity import quarantine_orphans
from chandlery.operators import audits
from chandlery.operators.candles import revisions, validate_candles
from chandlery.queries.common import (
    BAR_AGGREGATES,
    CATALOGUE,
    INTERVAL_TABLE,
    IS_DAY,
    IS_MINUTE,
    NOW,
    PRICES,
    nanos_sql,
    read,
    read_tables,
)
from chandlery.schemas import (
    SCHEMAS_BY_NAME,
    CANDLE_KEY,
    REQUIRED_COLUMNS,
    MAX_TEXT_LENGTHS,
    UNIQUE_KEYS,
)
from chandlery.store import Store


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and count stored and incoming rows that reference a missing instrument or data source."""
    child_tables = {
        name: read(spark, data_dir, name)
        for name in ("candles", "dividends", "candle_feed", "dividend_feed")
    }
    instruments, data_sources = read_tables(
        spark, data_dir, "instruments", "data_sources"
    )
    return quarantine_orphans(
        Store.scratch(spark), instruments, data_sources, child_tables, NOW
    )


ORPHAN_REFERENCES_SQL = """
SELECT table_name, figi AS missing_key, count(*) AS orphan_rows
FROM (
    SELECT 'candles' AS table_name, figi FROM candles UNION ALL SELECT 'dividends', figi FROM dividends
    UNION ALL SELECT 'candle_feed', figi FROM candle_feed UNION ALL SELECT 'dividend_feed', figi FROM dividend_feed
) ANTI JOIN instruments USING (figi) GROUP BY ALL
UNION ALL
SELECT 'instruments', data_source_id::VARCHAR, count(*)
FROM instruments ANTI JOIN data_sources ON id = data_source_id WHERE data_source_id IS NOT NULL GROUP BY data_source_id
"""


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the not-null, length and range violations for each delivery in the five feeds."""
    return audits.find_feed_violations(
        {name: read(spark, data_dir, name) for name in audits.AUDITED_FEEDS}
    )


def _violations_sql(
    feed: str,
    required_columns: str,
    max_lengths: dict[str, int],
    range_limits: dict[str, int],
) -> str:
    checks = [
        *[(column, "null", f"{column} IS NULL") for column in required_columns.split()],
        *[
            (column.split(".")[0], "length", f"length({column}) > {limit}")
            for column, limit in max_lengths.items()
        ],
        *[
            (column, "range", f"abs({nanos_sql(column)}) >= {nanos}")
            for column, nanos in range_limits.items()
        ],
    ]
    return " UNION ".join(
        f"SELECT table_name, feed_id, '{column}' AS column_name, '{rule}' AS rule FROM {feed} WHERE {predicate}"
        for column, rule, predicate in checks
    )


CONSTRAINT_VIOLATIONS_SQL = " UNION ".join(
    [
        _violations_sql(
            f"(SELECT *, instrument_type || '_feed' AS table_name FROM {CATALOGUE})",
            "figi ticker name currency lot min_price_increment trading_status short_enabled_flag",
            {"figi": 50, "real_exchange": 50, "ticker": 30, "isin": 12, "currency": 3},
            {"min_price_increment": 10**20},
        ),
        _violations_sql(
            "(SELECT *, 'candle_feed' AS table_name FROM candle_feed)",
            "candle_time open_price high_price low_price close_price volume",
            {"figi": 50, "interval_type": 30},
            dict.fromkeys(PRICES, 10**20),
        ),
        _violations_sql(
            "(SELECT *, 'dividend_feed' AS table_name FROM dividend_feed)",
            "payment_date dividend_net",
            {"figi": 50, "dividend_net.currency": 3},
            {"dividend_net": 10**19, "yield_value": 999_995_000_000},
        ),
    ]
)


def store_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of every not-null, length and unique constraint on the four stored tables."""
    return audits.check_tables(
        {name: read(spark, data_dir, name) for name in REQUIRED_COLUMNS}
    )


def _table_checks_sql(table: str) -> list[str]:
    max_lengths = {
        column: MAX_TEXT_LENGTHS[column]
        for column in SCHEMAS_BY_NAME[table].names
        if column in MAX_TEXT_LENGTHS
    }
    checks = [
        *[
            (column, "null", f"count(*) - count({column})")
            for column in REQUIRED_COLUMNS[table]
        ],
        *[
            (column, "length", f"count(*) FILTER (length({column}) > {limit})")
            for column, limit in max_lengths.items()
        ],
        *[
            (
                ", ".join(key),
                "unique",
                f"count(*) - count(DISTINCT row({', '.join(key)}))",
            )
            for key in UNIQUE_KEYS[table]
        ],
    ]
    return [
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, {count_expr} AS violations "
        f"FROM {table}"
        for column, rule, count_expr in checks
    ]


STORE_CONSTRAINT_AUDIT_SQL = " UNION ALL ".join(
    check for table in REQUIRED_COLUMNS for check in _table_checks_sql(table)
)


def rejected_feed_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candle feed deliveries that a merge would reject, each with its first rejection reason."""
    rejected = validate_candles(
        *read_tables(spark, data_dir, "candle_feed", "instruments")
    ).rejected
    return rejected.select("feed_id", *CANDLE_KEY, "received_at", "reason").distinct()


REJECTED_FEED_CANDLES_SQL = f"""
SELECT DISTINCT feed_id, figi, interval_type, candle_time, received_at,
       CASE WHEN figi NOT IN (SELECT figi FROM instruments) THEN 'figi: unknown'
            WHEN interval_type NOT IN (SELECT interval_type FROM {INTERVAL_TABLE}) THEN 'interval_type: unknown'
            WHEN candle_time IS NULL THEN 'candle_time: null'
            {" ".join(f"WHEN abs({nanos_sql(price)}) >= {10**20} THEN '{price}: range'" for price in PRICES)}
       END AS reason
FROM candle_feed WHERE reason IS NOT NULL
"""


def feed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candle keys delivered more than once, distinguishing duplicates from revisions."""
    return revisions(read(spark, data_dir, "candle_feed"))


FEED_REVISIONS_SQL = f"""
SELECT figi, candle_time, interval_type, count(DISTINCT feed_id) AS deliveries,
       count(DISTINCT ({", ".join(map(nanos_sql, PRICES))}, coalesce(volume, 0))) AS versions,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM candle_feed WHERE candle_time IS NOT NULL GROUP BY ALL HAVING deliveries > 1
"""


def candle_sanity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored candles that fail price, high-low range, volume or tick size checks."""
    return audits.damaged_candles(
        *read_tables(spark, data_dir, "candles", "instruments")
    )


CANDLE_SANITY_AUDIT_SQL = f"""
SELECT figi, candle_time, interval_type,
       {" OR ".join(f"{price} <= 0" for price in PRICES)} AS nonpositive_price,
       {" OR ".join(f"low_price > {price} OR high_price < {price}" for price in PRICES)} AS bad_range,
       volume < 0 AS negative_volume,
       coalesce({" OR ".join(f"{price} % min_price_increment <> 0" for price in PRICES)}, false) AS off_step
FROM candles LEFT JOIN (FROM instruments WHERE min_price_increment > 0) USING (figi)
WHERE nonpositive_price OR bad_range OR negative_volume OR off_step
"""


def reconcile_daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the broker's daily candles with the stored minute candles for the same day."""
    return audits.reconcile_days(read(spark, data_dir, "candles"))


RECONCILE_DAILY_CANDLES_SQL = f"""
SELECT d.figi, d.candle_time, source_candles AS minutes,
       d.open_price = m.open_price AS open_matches, d.high_price = m.high_price AS high_matches,
       d.low_price = m.low_price AS low_matches, d.close_price = m.close_price AS close_matches,
       d.volume - m.volume AS volume_gap
FROM (FROM candles WHERE {IS_DAY}) d
JOIN (SELECT figi, candle_time::DATE AS day, {BAR_AGGREGATES} FROM candles c WHERE {IS_MINUTE} GROUP BY ALL) m
    ON m.figi = d.figi AND m.day = d.candle_time::DATE
"""
