"""Row builders and helpers for tests. All FIGIs, prices and archives built here are synthetic."""

import io
import zipfile
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from chandlery import schemas
from chandlery.functions.labels import NORMAL_TRADING_CODE
from chandlery.intervals import MINUTE
from chandlery.operators.catalogue import combine_feeds
from chandlery.plans.window import LoadWindow
from chandlery.runtime import unique_name
from chandlery.store import Store, Table

NOW = datetime(2025, 1, 15, 12)
EARLIER = datetime(2020, 1, 1)
WINDOW = LoadWindow(datetime(2017, 1, 1), NOW)


def t(timestamp):
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def make_quotation(value):
    if value is None or isinstance(value, dict):
        return value
    decimal_value = Decimal(str(value))
    return {
        "units": int(decimal_value),
        "nano": int((decimal_value - int(decimal_value)) * 10**9),
    }


def instrument(figi, **changes):
    return {
        "figi": figi,
        "ticker": figi,
        "name": f"{figi} Ltd",
        "instrument_type": "share",
        "currency": "rub",
        "lot_size": 1,
        "min_price_increment": Decimal("0.01"),
        "trading_status": "normal_trading",
        "short_enabled_flag": False,
        "created_at": EARLIER,
        "updated_at": EARLIER,
        "enabled": True,
        **changes,
    }


def candle(figi, time, price=1, interval=MINUTE, **changes):
    return {
        "figi": figi,
        "candle_time": t(time),
        **dict.fromkeys(schemas.PRICE_COLUMNS, Decimal(str(price))),
        "volume": 10,
        "interval_type": interval.code,
        "created_at": EARLIER,
        **changes,
    }


def dividend(id, figi, paid_at, amount=1, **changes):
    defaults = {
        "amount": Decimal(str(amount)),
        "currency": "rub",
        "created_at": EARLIER,
    }
    return {"id": id, "figi": figi, "payment_date": t(paid_at), **defaults, **changes}


def make_listing(feed_id, figi, **changes):
    defaults = {
        "ticker": figi,
        "name": figi,
        "currency": "rub",
        "lot": 1,
        "trading_status": NORMAL_TRADING_CODE,
    }
    return {"feed_id": feed_id, "figi": figi, **defaults, "received_at": NOW, **changes}


def make_feed_candle(feed_id, figi, time, price=1, interval=MINUTE, **changes):
    return {
        "feed_id": feed_id,
        "figi": figi,
        "interval_type": interval.code,
        "candle_time": t(time),
        **dict.fromkeys(schemas.PRICE_COLUMNS, make_quotation(price)),
        "volume": 10,
        "received_at": NOW,
        **changes,
    }


def make_feed_dividend(feed_id, figi, paid_at, amount=1, currency="rub", **changes):
    dividend_net = (
        None if amount is None else {**make_quotation(amount), "currency": currency}
    )
    return {
        "feed_id": feed_id,
        "figi": figi,
        "payment_date": t(paid_at),
        "dividend_net": dividend_net,
        "received_at": NOW,
        **changes,
    }


def make_edit(edit_id, edit_type, figi, new_figi=None):
    return {
        "edit_id": edit_id,
        "edit_type": edit_type,
        "figi": figi,
        "new_figi": new_figi,
        "requested_at": NOW,
    }


def make_zip_archive(
    members: dict[str, str | bytes], compression=zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as zip_file:
        for name, content in members.items():
            zip_file.writestr(name, content)
    return buffer.getvalue()


def archive(archive_id, file_name, content, received_at=NOW):
    content = (
        make_zip_archive({"day.csv": content}) if isinstance(content, str) else content
    )
    return {
        "archive_id": archive_id,
        "file_name": file_name,
        "content": content,
        "received_at": received_at,
    }


def line(time, price=1, volume=10):
    return f"uid;{t(time).isoformat()}Z;{price};{price};{price};{price};{volume};\n"


class DataFrameFactory:
    """``frames.candles(row, ...)`` builds a DataFrame with the declared schema of that table or feed."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def __getattr__(self, name):
        if name not in schemas.SCHEMAS_BY_NAME:
            raise AttributeError(name)
        schema = schemas.SCHEMAS_BY_NAME[name]
        return lambda *rows: self.spark.createDataFrame(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
        )

    def catalogue(self, shares=(), bonds=(), etfs=()) -> DataFrame:
        return combine_feeds(
            self.share_feed(*shares), self.bond_feed(*bonds), self.etf_feed(*etfs)
        )

    def fill(self, store: Store, **tables) -> None:
        store.import_tables(
            {name: getattr(self, name)(*rows) for name, rows in tables.items()}
        )


def list_data_files(table: Table, subdir: str = "") -> set[Path]:
    """Return a table's Parquet files. File names are unique per write, so equal sets mean nothing was written."""
    return set(Path(table.location.removeprefix("file:"), subdir).rglob("*.parquet"))


def reopen_store(store: Store) -> Store:
    """Reopen the store's location in a new database, simulating a new session without a persistent catalog."""
    return Store.open(store.spark, store.location, unique_name("test"))


def closes(store: Store) -> dict:
    """Return stored close prices keyed by (figi, candle_time), excluding filler rows that only pad partitions."""
    rows = store.read_candles().where("figi <> 'FILLER'").collect()
    return {(row.figi, row.candle_time): row.close_price for row in rows}


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def fail_next_write(monkeypatch, table_name: str, method: str = "overwrite") -> None:
    """Make the next call to ``method`` on the named table fail before it modifies any data."""
    original = getattr(Table, method)

    def fail_once(table, *args):
        if table.spec.name != table_name:
            return original(table, *args)
        monkeypatch.setattr(Table, method, original)
        raise SimulatedJobFailure(f"stopped at {table_name}")

    monkeypatch.setattr(Table, method, fail_once)
