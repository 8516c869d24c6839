"""Load planning for yearly archives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.operators.joins import skew_safe_join
from chandlery.operators.universe import is_active
from chandlery.sources.archives import with_name_parts


def build_year_plan(
    instruments: DataFrame, archives: DataFrame, start_year: int, end_year: int
) -> DataFrame:
    """Return one row per archive required for an enabled, trading instrument; ``landed`` is 0 until downloaded."""
    required = (
        _get_start_years(instruments, start_year, end_year)
        .select(
            "figi",
            F.explode(F.sequence("first_year", F.lit(end_year))).alias("archive_year"),
        )
        .withColumn("file_name", F.format_string("%s_%04d.zip", "figi", "archive_year"))
    )
    downloads = required.join(
        archives.groupBy("file_name").count(), "file_name", "left"
    )
    return downloads.select(
        "figi",
        "archive_year",
        "file_name",
        F.coalesce("count", F.lit(0)).alias("landed"),
    )


def filter_planned_archives(
    instruments: DataFrame, archives: DataFrame, start_year: int, end_year: int
) -> DataFrame:
    """Filter the landed archives to those in the year plan."""
    matched = skew_safe_join(
        with_name_parts(archives),
        _get_start_years(instruments, start_year, end_year),
        ["figi"],
    )
    return matched.where(
        F.col("archive_year").between(F.col("first_year"), end_year)
    ).select(*archives.columns)


def _get_start_years(
    instruments: DataFrame, start_year: int, end_year: int
) -> DataFrame:
    """Return the first year to request for each active instrument, skipping years before its IPO."""
    first_year = F.greatest(F.lit(start_year), F.year("ipo_date"))
    return instruments.where(is_active() & (first_year <= end_year)).select(
        "figi", first_year.alias("first_year")
    )
