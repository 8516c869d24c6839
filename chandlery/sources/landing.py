"""Batch and streaming readers for landing zone files, using explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery import files, schemas
from chandlery.functions.times import to_utc
from chandlery.operators.catalogue import combine_feeds

FORMATS = ("parquet", "orc", "json")

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class LandingZone:
    """A folder with one file or sub-folder per feed or exported table, such as ``candle_feed.parquet``."""

    spark: SparkSession
    folder: str
    format: str = "parquet"

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(
                f"unknown format {self.format!r}; use one of {', '.join(FORMATS)}"
            )

    def path(self, name: str) -> str:
        """Return the landing path of the feed or table ``name``."""
        if name not in schemas.SCHEMAS_BY_NAME:
            raise ValueError(
                f"unknown feed {name!r}; use one of {', '.join(schemas.SCHEMAS_BY_NAME)}"
            )
        return f"{str(self.folder).rstrip('/')}/{name}.{self.format}"

    def read(self, name: str) -> DataFrame:
        """Read all files of the feed or table ``name`` as a batch.

        A JSON record that does not match the schema fails the read. In permissive mode it would be
        loaded with null prices, which are treated as 0.
        """
        return self.spark.read.load(
            self.path(name), self.format, schemas.SCHEMAS_BY_NAME[name], mode="FAILFAST"
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream files as they arrive in the sub-folder for ``name``."""
        if not files.is_folder(self.spark, self.path(name)):
            raise ValueError(
                f"a stream needs a folder in which files land, and {self.path(name)} is not one"
            )
        reader = self.spark.readStream.options(**_batch_size_options(files_per_batch))
        return reader.load(
            self.path(name), self.format, schemas.SCHEMAS_BY_NAME[name], mode="FAILFAST"
        )

    def catalogue(self) -> DataFrame:
        """Read and combine the share, bond and ETF feeds."""
        return combine_feeds(
            self.read("share_feed"), self.read("bond_feed"), self.read("etf_feed")
        )


def read_zip_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the files in ``folder`` into the ``candle_archives`` feed schema.

    Each file's modification time is used as its ``received_at``.
    """
    non_empty_df = _as_archives(
        spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    )
    return non_empty_df.union(read_empty_zip_files(spark, folder))


def read_empty_zip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the zero-byte files left by failed downloads, which Spark's file readers skip."""
    empty_files = spark.createDataFrame(
        list(files.list_empty_files(spark, folder)), "path string, millis long"
    )
    return _as_archives(
        empty_files.withColumns(
            {"modificationTime": F.timestamp_millis("millis"), "content": F.lit(b"")}
        )
    )


def stream_zip_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the non-empty files. Each path is read only once, so put re-downloaded files in a new sub-folder."""
    reader = spark.readStream.options(**_batch_size_options(files_per_batch))
    return _as_archives(
        reader.load(folder, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True)
    )


def _as_archives(binary_files: DataFrame) -> DataFrame:
    return binary_files.select(
        F.xxhash64("path").alias("archive_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        "content",
        to_utc(F.col("modificationTime")).alias("received_at"),
    )


def _batch_size_options(files_per_batch: int | None) -> dict[str, int]:
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
