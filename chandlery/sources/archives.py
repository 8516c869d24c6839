"""Read and parse yearly archives of minute candles.

An archive is a zip file named ``FIGI_YYYY.zip``. Its ``.csv`` members have no header and no quoting, and
lines of the form ``uid;time;open;close;high;low;volume``. The figi comes from the file name, not the uid.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions.money import parse_integer, parse_price
from chandlery.functions.times import at, micros_between, parse_utc
from chandlery.intervals import MINUTE
from chandlery.operators.keys import last_per_key, union_all
from chandlery.runtime import checkpointed
from chandlery.schemas import CANDLE_VALUES, DELIVERY, INT, PRICE_COLUMNS
from chandlery.sources.unzip import BLOCK_BYTES, unzip

_FILE_NAME_PATTERN = r"(?s)\A(.+)_(\d{4})\.zip\z"

# CSV fields in file order. Note that close comes before high and low.
_CSV_FIELDS = (
    "uid",
    "candle_time",
    "open_price",
    "close_price",
    "high_price",
    "low_price",
    "volume",
)

_SOURCE_POSITION_COLUMNS = ("archive_id", "member_no", "line_no")
_DELIVERY_ORDER = ("received_at", *_SOURCE_POSITION_COLUMNS)


def with_name_parts(archives: DataFrame) -> DataFrame:
    """Add ``figi`` and ``archive_year`` parsed from the file name; both are null unless it is ``FIGI_YYYY.zip``."""
    figi, year = (
        F.when(
            F.col("file_name").rlike(_FILE_NAME_PATTERN),
            F.regexp_extract("file_name", _FILE_NAME_PATTERN, group),
        )
        for group in (1, 2)
    )
    return archives.withColumns({"figi": figi, "archive_year": year.cast(INT)})


def build_inventory(archives: DataFrame) -> DataFrame:
    """Return each archive's status (``'ok'``, ``'misnamed'`` or ``'corrupt'``), member counts and CSV size."""
    has_valid_name = F.col("figi").isNotNull()
    named_df = with_name_parts(archives).withColumn(
        "content", F.when(has_valid_name, F.col("content"))
    )
    status = (
        F.when(~has_valid_name, "misnamed")
        .when(F.col("intact"), "ok")
        .otherwise("corrupt")
    )
    return unzip(named_df.drop("received_at"), with_text=False).select(
        "archive_id",
        "file_name",
        "figi",
        "archive_year",
        status.alias("status"),
        "members",
        "csv_members",
        "csv_bytes",
    )


def read_archives(
    archives: DataFrame, block_bytes: int = BLOCK_BYTES
) -> "ArchiveContents":
    """Extract and parse archives with valid file names. Corrupt archives and malformed lines do not fail the job.

    Text blocks are rebalanced before parsing to limit skew: the task that reads a very large archive
    only has to decompress it.
    """
    named_df = with_name_parts(archives).where(F.col("figi").isNotNull())
    selected_df = named_df.select(
        "archive_id", "file_name", "figi", "archive_year", "received_at", "content"
    )
    blocks = unzip(selected_df, block_bytes=block_bytes).hint(
        "rebalance", "archive_id", "member_no", "first_line_no"
    )
    return ArchiveContents(_classify_lines(_parse(blocks)))


@dataclass(frozen=True)
class ArchiveContents:
    """The parsed contents of a set of archives.

    ``entries`` has one row per archive and one per line. Its ``finding`` column is ``'intact'`` or ``'corrupt'``
    for an archive; for a line it is ``'candle'``, ``'blank'``, or the rejection reason.
    """

    entries: DataFrame

    def checkpointed(self) -> "ArchiveContents":
        """Return an eagerly checkpointed copy, so that multiple queries do not repeat extraction and parsing."""
        return ArchiveContents(checkpointed(self.entries))

    def candles(self) -> DataFrame:
        """Return one candle per valid line, without deduplication."""
        return self._with_finding("candle").select(
            *_SOURCE_POSITION_COLUMNS, "figi", "candle_time", *CANDLE_VALUES
        )

    def latest_candles(self) -> DataFrame:
        """Return the latest candle per figi and time, with its ``delivery``, by download and then source position."""
        lines = self._with_finding("candle").select(
            "figi", "candle_time", *CANDLE_VALUES, *_DELIVERY_ORDER
        )
        latest_df = last_per_key(lines, ["figi", "candle_time"], _DELIVERY_ORDER)
        return latest_df.withColumn(
            "delivery", F.struct(*_DELIVERY_ORDER).cast(DELIVERY)
        ).drop(*_DELIVERY_ORDER)

    def to_candles(self, now: datetime) -> DataFrame:
        """Return the latest candles as new rows for the candle table."""
        return self.latest_candles().withColumns(
            {"interval_type": F.lit(MINUTE.code), "created_at": at(now)}
        )

    def rejected_lines(self, *extra_columns: str) -> DataFrame:
        """Return invalid non-empty lines with the first failed check: fields, time, volume or price."""
        rejected_df = self._with_finding("fields", "time", "volume", "price")
        return rejected_df.select(
            *_SOURCE_POSITION_COLUMNS,
            "file_name",
            "line",
            F.col("finding").alias("reason"),
            *extra_columns,
        )

    def corrupt_archives(self) -> DataFrame:
        """Return the archives that could not be extracted."""
        corrupt_df = self._with_finding("corrupt")
        return corrupt_df.select(
            "archive_id", "file_name", "received_at", F.col("finding").alias("reason")
        )

    def member_stats(self) -> DataFrame:
        """Return each CSV member's row and candle counts, and its first and last timestamps in line order."""
        read_line_no = F.when(F.col("is_read"), F.col("line_no"))
        return (
            self.entries.where(F.col("member_no").isNotNull())
            .groupBy("archive_id", "member_no", "member_name")
            .agg(
                F.count(read_line_no).alias("rows_read"),
                F.count_if(F.col("finding") == "candle").alias("candles"),
                F.min_by("candle_time", read_line_no).alias("first_time"),
                F.max_by(
                    "candle_time",
                    F.when(F.col("candle_time").isNotNull(), read_line_no),
                ).alias("last_time"),
            )
            .withColumn(
                "span_micros", micros_between(F.col("first_time"), F.col("last_time"))
            )
        )

    def totals(self) -> DataFrame:
        """Count intact archives and their candles at each rollup ``level``: year, instrument and grand total."""
        yearly_counts = (
            self._with_finding("intact", "candle")
            .groupBy("figi", "archive_year")
            .agg(
                F.count_if(F.col("finding") == "intact").alias("archives"),
                F.count_if(F.col("finding") == "candle").alias("candles"),
            )
        )
        # A rollup over empty input returns no rows; a zero row with a null figi guarantees a grand total.
        zero_counts = self.entries.sparkSession.sql(
            "SELECT 0L AS archives, 0L AS candles"
        )
        levels = F.array(F.lit("year"), F.lit("instrument"), F.lit("total"))
        return (
            union_all([yearly_counts, zero_counts])
            .rollup("figi", "archive_year")
            .agg(
                levels[F.bit_count(F.grouping_id())].alias("level"),
                F.sum("archives").alias("archives"),
                F.sum("candles").alias("candles"),
            )
            .where(F.col("figi").isNotNull() | (F.col("level") == "total"))
            .select("level", "figi", "archive_year", "archives", "candles")
        )

    def _with_finding(self, *findings: str) -> DataFrame:
        return self.entries.where(F.col("finding").isin(*findings))


def _parse(blocks: DataFrame) -> DataFrame:
    """Parse text blocks into one row per line with typed columns; invalid values become null."""
    lines = blocks.select(
        "*", F.posexplode_outer(F.split("text", "\n")).alias("offset", "line")
    ).drop("text")
    split_df = lines.withColumns(
        {
            "line_no": F.col("first_line_no") + F.col("offset"),
            "fields": F.split("line", ";"),
        }
    )
    num_fields = F.size("fields")
    is_read = (F.col("line") != "") & (num_fields == F.col("field_count"))
    flagged_df = split_df.withColumns(
        {"is_read": is_read, "is_complete": is_read & (num_fields >= len(_CSV_FIELDS))}
    )

    raw_fields = {
        name: F.get("fields", index) for index, name in enumerate(_CSV_FIELDS)
    }
    parsed_fields = {
        "candle_time": F.when(
            F.col("is_complete"), parse_utc(raw_fields["candle_time"])
        ),
        **{name: parse_price(raw_fields[name]) for name in PRICE_COLUMNS},
        "volume": parse_integer(raw_fields["volume"]),
    }
    # The generator blocks predicate pushdown. With a plain projection, pushed filters would parse each line twice.
    return flagged_df.withColumns(parsed_fields).select(
        *flagged_df.columns, F.inline_outer(F.array(F.struct(*parsed_fields)))
    )


def _classify_lines(lines: DataFrame) -> DataFrame:
    finding = (
        F.when(
            F.col("member_no").isNull(),
            F.when(F.col("intact"), "intact").otherwise("corrupt"),
        )
        .when(F.col("line") == "", "blank")
        .when(~F.col("is_complete"), "fields")
        .when(F.col("candle_time").isNull(), "time")
        .when(F.col("volume").isNull(), "volume")
        .when(F.greatest(*[F.col(name).isNull() for name in PRICE_COLUMNS]), "price")
        .otherwise("candle")
    )
    return lines.withColumn("finding", finding).select(
        *_DELIVERY_ORDER,
        "file_name",
        "figi",
        "archive_year",
        "member_name",
        "finding",
        "is_read",
        F.when(F.col("finding") != "candle", F.col("line")).alias("line"),
        "candle_time",
        *CANDLE_VALUES,
    )
