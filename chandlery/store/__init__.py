"""Storage layer: a database of partitioned Parquet tables in the Spark catalog, with key-based upserts."""

from chandlery.store.database import Store, run_name
from chandlery.store.table import Table

__all__ = ["Store", "Table", "run_name"]
