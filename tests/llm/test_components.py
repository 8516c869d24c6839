import random

from pyspark.sql import functions as F

from chandlery.llm.components import EDGE_SCHEMA, connected_components
from chandlery.llm.sampling import sample_per_label
from chandlery.llm.skew import bloom_semi_join, salted_join, bloom_anti_join
from tests.compare import assert_rows_equal
from tests.llm.corpus import find_connected_components


def test_resolves_long_chain_and_large_star_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    chain = random.Random(1).sample(range(-50, 50), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 600)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    expected = find_connected_components(
        [node for edge in edges for node in edge], edges
    )

    result_df = connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA), links_in_memory=50
    )

    assert_rows_equal(
        result_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_salted_join_spreads_skewed_key_across_partitions(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    key_counts_df = skewed_df.dropna().groupBy("key").agg(F.count("*").alias("size"))

    joined_df = salted_join(skewed_df, key_counts_df, "key", "left").withColumn(
        "task", F.spark_partition_id()
    )
    tasks = (
        joined_df.groupBy("task")
        .agg(F.count("*").alias("rows"), F.sum("size").alias("sizes"))
        .collect()
    )

    assert (sum(task.rows for task in tasks), sum(task.sizes for task in tasks)) == (
        30_000,
        10_000**2 + 10_000,
    )
    assert max(task.rows for task in tasks) < 6000


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000)
    keys_df = spark.range(0, 20_000, 10)
    candidates_df = bloom_semi_join(df, keys_df, "id")
    unmatched_df = bloom_anti_join(df, keys_df, "id")
    assert unmatched_df.where("id % 10 = 0").isEmpty()
    assert candidates_df.count() == 20_000 - unmatched_df.count() < 2020


def test_stratified_sample_is_bounded_weighted_and_independent_of_partitioning(spark):
    df = spark.range(3005).selectExpr(
        "id AS doc_id", "'x' AS text", "if(id < 3000, 'often', 'rare') AS label"
    )
    sample = sample_per_label(df.union(df), df, 100).collect()
    assert (
        sorted((row.label, row.weight) for row in sample)
        == [("often", 30)] * 100 + [("rare", 1)] * 5
    )
    assert_rows_equal(sample_per_label(df, df.repartition(5), 100), sample)
