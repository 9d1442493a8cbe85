import random

from pyspark.sql.functions import col, count, spark_partition_id, when

from ringledger.llm.groups import connected_components, with_group_totals
from ringledger.llm.learning import balanced_sample
from tests.comparing import rows


def test_long_path_and_star_graphs_form_two_connected_components(spark):
    path = random.Random(0).sample(range(100, 130), 30)
    edges = [
        *zip(path, path[1:]),
        *((9, leaf) for leaf in range(-2, 9)),
        (9, 3),
        (50, 50),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert dict(rows(components_df)) == dict.fromkeys(
        range(-1, 10), -2
    ) | dict.fromkeys(range(101, 130), 100)


def test_group_totals_spread_hot_key_across_partitions(spark, large_data_plans):
    skewed_df = spark.range(900).select(
        "id", when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        totals_df = with_group_totals(skewed_df, ["key"], "id", size=count("*"))
        result_rows = totals_df.withColumn("task", spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((row.id, row.size) for row in result_rows) == [
        (i, 1 if i % 3 else 300) for i in range(900)
    ]
    assert len({row.task for row in result_rows if row.key == 0}) > 1


def test_balanced_sample_respects_size_limit_and_retains_minority_class(spark):
    label = when(col("id") < 10, "rare").when(col("id") < 4000, "common")
    sample_df = balanced_sample(
        spark.range(5000).select(col("id").alias("doc_id"), label.alias("kind")),
        "kind",
        200,
        0,
    )
    counts = dict(rows(sample_df.groupBy("kind").count()))
    assert set(counts) == {"rare", "common"}
    assert counts["rare"] >= 9 and 150 < sum(counts.values()) <= 200
