"""Pipeline from raw documents to training sequences: language filter, line and near dedup, PII masking and packing.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last preserve their input columns,
regardless of name, and recompute ``n_chars`` where the text may have changed. Every stage returns
an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.llm.language import fit_language_model
from chandlery.llm.line_dedup import remove_repeated_lines
from chandlery.llm.near_dedup import drop_near_duplicates
from chandlery.llm.packing import pack_pieces, estimate_shard_count
from chandlery.llm.pii import redact_pii
from chandlery.llm.queries import SEQUENCE_TOKENS, read, build_training_pieces
from chandlery.runtime import get_checkpoint_dir, unique_name

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with at least half their text in one of the languages that appear in the ``lang`` column.

    Null texts and texts without letters are dropped. Documents with a null ``lang`` are scored like any other.
    """
    return docs.where(
        fit_language_model(docs).predict("text")["score"] >= MIN_LANGUAGE_SCORE
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans of lines that occur earlier in the corpus, and drop documents left blank as a result.

    Null texts, empty texts and rows with a null ID pass through unchanged.
    """
    row_struct = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped_df = remove_repeated_lines(docs.select("doc_id", "text", row_struct))
    filtered_df = deduped_df.where(
        (F.size("removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    return _recompute_n_chars(
        filtered_df.select(
            F.col("row").withField("text", F.col("text")).alias("row")
        ).select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near duplicates (at least 80% similarity on five-word shingles), keeping the first.

    Texts without words and rows with a null ID are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII (addresses, numbers and secrets) with placeholders. All rows are kept, and null text stays null."""
    return _recompute_n_chars(docs.withColumn("text", redact_pii("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids``, their checksum and its position in a sequence.

    A null or empty text yields a piece containing only the end-of-document token.
    """
    # The JVM retains its full heap after the shuffles in earlier stages, so keep the workers' word cache small.
    pieces_df = build_training_pieces(docs, cached_words=1 << 19)
    packed_df = pack_pieces(
        pieces_df, SEQUENCE_TOKENS, estimate_shard_count(docs, shard_bytes=16 << 20)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result in the shared checkpoint directory."""
    output_dir = f"{get_checkpoint_dir(spark)}/{unique_name('corpus')}"
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
