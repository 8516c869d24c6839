"""Explicit schemas for the stored tables and landed feeds. Timestamps are UTC, stored as TIMESTAMP_NTZ."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(20, 9)
AMOUNT = DecimalType(20, 10)
TOTAL_AMOUNT = DecimalType(30, 10)
PERCENT = DecimalType(5, 2)

# Maximum length, in characters, that the store accepts for each text column.
MAX_TEXT_LENGTHS = {
    "figi": 50,
    "ticker": 30,
    "instrument_type": 20,
    "currency": 3,
    "trading_status": 40,
    "isin": 12,
    "sector": 100,
    "real_exchange": 50,
    "interval_type": 30,
    "base_url": 200,
}

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
CANDLE_VALUES = (*PRICE_COLUMNS, "volume")
SERIES_KEY = ("figi", "interval_type")
CANDLE_KEY = (*SERIES_KEY, "candle_time")
DIVIDEND_KEY = ("figi", "payment_date")

# Not-null and unique constraints for each stored table.
REQUIRED_COLUMNS = {
    "data_sources": ("id", "name"),
    "instruments": (
        "figi",
        "ticker",
        "name",
        "instrument_type",
        "currency",
        "lot_size",
        "min_price_increment",
        "trading_status",
        "short_enabled_flag",
        "created_at",
        "updated_at",
        "enabled",
    ),
    "candles": (*CANDLE_KEY, *CANDLE_VALUES),
    "dividends": ("id", *DIVIDEND_KEY, "amount"),
}
UNIQUE_KEYS = {
    "data_sources": [("id",), ("name",)],
    "instruments": [("figi",)],
    "candles": [CANDLE_KEY],
    "dividends": [("id",), DIVIDEND_KEY],
}


def record(**fields: DataType) -> StructType:
    """Build a struct type with nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(base: StructType, **fields: DataType) -> StructType:
    """Return a new schema with ``fields`` appended to ``base``."""
    return StructType(base.fields + record(**fields).fields)


DATA_SOURCES = record(
    id=LONG,
    name=TEXT,
    description=TEXT,
    base_url=TEXT,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)

_INSTRUMENT_CORE = record(
    figi=TEXT,
    ticker=TEXT,
    name=TEXT,
    instrument_type=TEXT,
    currency=TEXT,
    lot_size=INT,
    min_price_increment=PRICE,
    trading_status=TEXT,
)
LEGACY_INSTRUMENTS = extend_schema(
    _INSTRUMENT_CORE,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    last_loaded_time=TIMESTAMP,
)
INSTRUMENTS = extend_schema(
    _INSTRUMENT_CORE,
    isin=TEXT,
    short_enabled_flag=BOOLEAN,
    ipo_date=DATE,
    issue_size=LONG,
    sector=TEXT,
    real_exchange=TEXT,
    first_1min_candle_date=TIMESTAMP,
    first_1day_candle_date=TIMESTAMP,
    data_source_id=LONG,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    last_loaded_time=TIMESTAMP,
    enabled=BOOLEAN,
)

CANDLES = record(
    figi=TEXT,
    candle_time=TIMESTAMP,
    **dict.fromkeys(PRICE_COLUMNS, PRICE),
    volume=LONG,
    interval_type=TEXT,
    created_at=TIMESTAMP,
)

BARS = record(
    figi=TEXT,
    candle_time=TIMESTAMP,
    interval_type=TEXT,
    **dict.fromkeys(PRICE_COLUMNS, PRICE),
    volume=LONG,
    source_candles=LONG,
)

DIVIDENDS = record(
    id=LONG,
    figi=TEXT,
    payment_date=TIMESTAMP,
    declared_date=TIMESTAMP,
    amount=AMOUNT,
    currency=TEXT,
    yield_percent=PERCENT,
    created_at=TIMESTAMP,
)

# Lineage of a stored row. Fields are in order of precedence, so a later delivery compares as greater.
DELIVERY = record(received_at=TIMESTAMP, id=LONG, member_no=INT, line_no=INT)

QUOTATION = record(units=LONG, nano=INT)
MONEY = extend_schema(QUOTATION, currency=TEXT)

_CATALOGUE_CORE = record(
    feed_id=LONG,
    figi=TEXT,
    ticker=TEXT,
    name=TEXT,
    currency=TEXT,
    isin=TEXT,
    lot=INT,
    min_price_increment=QUOTATION,
    trading_status=TEXT,
    api_trade_available_flag=BOOLEAN,
    short_enabled_flag=BOOLEAN,
    for_qual_investor_flag=BOOLEAN,
    real_exchange=TEXT,
)
SHARE_FEED = extend_schema(
    _CATALOGUE_CORE,
    ipo_date=TIMESTAMP,
    issue_size=LONG,
    share_type=TEXT,
    div_yield_flag=BOOLEAN,
    issue_size_plan=LONG,
    received_at=TIMESTAMP,
)
BOND_FEED = extend_schema(
    _CATALOGUE_CORE,
    issue_size=LONG,
    state_reg_date=TIMESTAMP,
    placement_date=TIMESTAMP,
    placement_price=QUOTATION,
    received_at=TIMESTAMP,
)
ETF_FEED = extend_schema(_CATALOGUE_CORE, received_at=TIMESTAMP)

CANDLE_FEED = record(
    feed_id=LONG,
    figi=TEXT,
    interval_type=TEXT,
    candle_time=TIMESTAMP,
    **dict.fromkeys(PRICE_COLUMNS, QUOTATION),
    volume=LONG,
    received_at=TIMESTAMP,
)

DIVIDEND_FEED = record(
    feed_id=LONG,
    figi=TEXT,
    payment_date=TIMESTAMP,
    declared_date=TIMESTAMP,
    dividend_net=MONEY,
    yield_value=QUOTATION,
    received_at=TIMESTAMP,
)

CANDLE_ARCHIVES = record(
    archive_id=LONG, file_name=TEXT, content=BinaryType(), received_at=TIMESTAMP
)

INSTRUMENT_EDITS = record(
    edit_id=LONG, edit_type=TEXT, figi=TEXT, new_figi=TEXT, requested_at=TIMESTAMP
)

SCHEMAS_BY_NAME = {
    "data_sources": DATA_SOURCES,
    "instruments": INSTRUMENTS,
    "legacy_instruments": LEGACY_INSTRUMENTS,
    "candles": CANDLES,
    "dividends": DIVIDENDS,
    "share_feed": SHARE_FEED,
    "bond_feed": BOND_FEED,
    "etf_feed": ETF_FEED,
    "candle_feed": CANDLE_FEED,
    "dividend_feed": DIVIDEND_FEED,
    "candle_archives": CANDLE_ARCHIVES,
    "instrument_edits": INSTRUMENT_EDITS,
}
