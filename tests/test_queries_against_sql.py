"""Compare the columns, types and rows of built-in queries with their DuckDB reference SQL, where defined."""

import importlib
import pkgutil

import pytest
from pyspark.sql import functions as F

import chandlery.queries
from chandlery.queries import dividends
from chandlery.queries.common import read
from tests.compare import assert_matches_sql

ORDERED_QUERIES = {
    "list_instruments",
    "list_enabled_shares",
    "universe_stats",
    "report_enabled",
    "report_disabled",
    "report_shortable",
    "sector_stats",
    "top_issue_size",
    "top_volume",
    "candle_range_scan",
}


def discover_sql_queries():
    for module_info in pkgutil.iter_modules(chandlery.queries.__path__):
        members = vars(importlib.import_module(f"chandlery.queries.{module_info.name}"))
        for name, query in members.items():
            if callable(query) and f"{name.upper()}_SQL" in members:
                yield pytest.param(query, members[f"{name.upper()}_SQL"], id=name)


@pytest.mark.parametrize(("query", "statement"), list(discover_sql_queries()))
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(
        query(spark, data_dir),
        data_dir,
        statement,
        ordered=query.__name__ in ORDERED_QUERIES,
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            dividends.load_dividends,
            dividends.LOADED_DIVIDENDS_WITHOUT_NEW_IDS_SQL,
            id="load",
        ),
        pytest.param(
            dividends.upsert_dividends,
            dividends.MERGED_DIVIDENDS_WITHOUT_NEW_IDS_SQL,
            id="merge",
        ),
    ],
)
def test_dividend_loads_match_reference_sql_except_generated_ids(
    spark, data_dir, query, statement
):
    result_df = query(spark, data_dir)
    max_existing_id = read(spark, data_dir, "dividends").agg(F.max("id")).first()[0]

    assert_matches_sql(
        result_df.withColumn("id", F.when(F.col("id") <= max_existing_id, F.col("id"))),
        data_dir,
        statement,
    )
    assert result_df.agg(F.count_distinct("id") == F.count("*")).first()[0]
