import pyarrow as pa
from pyspark.sql import functions as F

from chandlery.llm.batches import limit_arrow_batches, map_texts

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_limits_arrow_batches_to_about_one_megabyte(spark):
    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    docs = spark.range(200, numPartitions=1).select(
        F.rpad(F.col("id").cast("string"), 50_000, "x").alias("text")
    )
    length_col = map_texts(
        "text", lambda texts: [len(text) for text in texts], pa.int64()
    )
    lengths, batch_sizes = zip(*docs.select(length_col, batch_bytes("text")).collect())
    assert lengths == (50_000,) * 200
    assert max(batch_sizes) < 1_200_000


def test_preserves_configured_arrow_batch_limit(spark, setting):
    setting(MAX_BATCH_BYTES_KEY, "8m")
    limit_arrow_batches(spark)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "8m"
