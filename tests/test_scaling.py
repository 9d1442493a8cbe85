"""Tests for plan properties that matter only at scale: skew handling, pruning and shared scratch storage."""

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, spark_partition_id, when

from ringledger import session
from ringledger.analytics import queries as analytics
from ringledger.analytics import reports
from ringledger.models import amounts
from ringledger.operators import queries as steps
from ringledger.operators import skew
from ringledger.operators.joins import fits_broadcast, join_lookup
from ringledger.operators.ordering import MAX, MIN, SUM, Running
from ringledger.plans.publish import write_reports
from tests.comparing import rows
from tests.samples import make_call, make_calls_df, generate_edge_case_calls


@pytest.fixture
def skewed(spark):
    """Return a DataFrame of 90,000 rows, one third of which have the hot key 0."""
    return spark.range(90_000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )


@pytest.fixture
def uncoalesced(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def largest_task_share(hot_key_df):
    counts = [count for _, count in hot_key_df.groupBy("task").count().collect()]
    return max(counts) / sum(counts)


def get_explain_output(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_find_hot_keys_detects_only_high_frequency_keys(skewed):
    assert rows(
        skewed.filter(skew.find_hot_keys(skewed, ["key"])).select("key").distinct()
    ) == [(0,)]
    assert skew.find_hot_keys(skewed, ["id"]) is None


@pytest.mark.parametrize(
    "hot", ["'default'", "NULL", "repeat('long', 100)", "string(x'ff')"]
)
def test_hot_key_predicate_handles_any_value_and_is_null_safe(skewed, hot):
    string_keys_df = skewed.selectExpr(
        f"CASE WHEN key = 0 THEN {hot} WHEN key > 1 THEN string(key) END AS key"
    )
    row_counts = dict(
        rows(
            string_keys_df.groupBy(skew.find_hot_keys(string_keys_df, ["key"])).count()
        )
    )
    assert row_counts == (
        {True: 30_001, False: 59_999}
        if hot == "NULL"
        else {True: 30_000, False: 60_000}
    )


def test_hot_key_predicate_is_pushed_down_to_scan(skewed, capsys):
    materialized_df = session.materialize(skewed)
    assert "EqualTo(key,0)" in get_explain_output(
        materialized_df.filter(skew.find_hot_keys(materialized_df, ["key"])), capsys
    )


def test_broadcast_size_estimate_includes_nested_values(spark):
    assert fits_broadcast(
        spark.range(40).selectExpr("struct(repeat('x', 10)) AS nested")
    )
    assert not fits_broadcast(
        spark.range(40).selectExpr("struct(repeat(string(id), 1000000)) AS nested")
    )


@pytest.mark.usefixtures("uncoalesced")
def test_key_aggregates_distribute_hot_key_across_partitions(skewed):
    with_counts_df = skew.with_key_aggregates(
        skewed,
        ["key"],
        {"rows": F.count("*")},
        skew.find_hot_keys(skewed, ["key"]),
        "id",
    )
    hot_key_df = with_counts_df.withColumn("task", spark_partition_id()).filter(
        "rows = 30000"
    )
    assert hot_key_df.count() == 30_000
    assert largest_task_share(hot_key_df) < 0.4


@pytest.mark.usefixtures("uncoalesced", "large_data_plans")
def test_non_broadcast_lookup_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(100).select(
        col("id").alias("key"), (col("id") + 1).alias("value")
    )
    joined_df = join_lookup(skewed, lookup_df, ["key"], spread_by="id").withColumn(
        "task", spark_partition_id()
    )
    assert rows(
        joined_df.agg(F.count("*"), count_if(col("value") == col("key") + 1))
    ) == [(90_000, 30_066)]
    assert largest_task_share(joined_df.filter("value = 1")) < 0.7


@pytest.mark.usefixtures("uncoalesced", "large_data_plans")
def test_scoring_distributes_calls_with_identical_features_across_partitions(
    spark, store, skewed
):
    template = (
        make_calls_df(spark, [make_call("a")])
        .drop("call_id", "customer_phone")
        .first()
        .asDict()
    )
    calls_df = skewed.selectExpr(
        "string(id) AS call_id", "string(key) AS customer_phone"
    )
    calls_df = calls_df.withColumns(
        {name: lit(value) for name, value in template.items()}
    )
    amounts.train(store, calls_df)
    scored_df = amounts.with_estimated_amounts(store, calls_df).withColumn(
        "task", spark_partition_id()
    )
    assert (
        largest_task_share(
            scored_df.filter("customer_phone = '0' AND predicted_amount > 0")
        )
        < 0.7
    )


def test_hot_key_buckets_are_balanced_and_ordered_with_tied_timestamps(skewed):
    timestamped_df = skewed.withColumn(
        "at", lit("2025-03-09 02:30:00.000001").cast("timestamp_ntz")
    )
    bucketed_df = timestamped_df.withColumn(
        "slice", skew.bucket_hot_keys(timestamped_df, ["key"], ["at", "id"]).number
    ).dropna()
    bucket_ids = [bucket_id for _, bucket_id in rows(bucketed_df, "id", "slice")]
    assert len(bucket_ids) == 30_000
    assert bucket_ids == sorted(bucket_ids)
    assert max(Counter(bucket_ids).values()) < 3_000


@pytest.mark.parametrize(("fold", "in_python"), [(SUM, sum), (MIN, min), (MAX, max)])
@pytest.mark.parametrize("inclusive", [False, True])
def test_running_aggregates_accumulate_across_buckets(
    spark, fold, in_python, inclusive
):
    df = spark.range(60).selectExpr(
        "id", "id * 7 % 23 - 11 AS position", "nullif(id * 5 % 13, 0) AS value"
    )
    running_agg = Running(
        "result", fold, col("value"), col("position"), inclusive=inclusive
    )
    results = running_agg.over_ranges(df, [], width=4).collect()
    for row in results:
        window_values = [
            other.value
            for other in results
            if other.value and other.position < row.position + inclusive
        ]
        assert row.result == (in_python(window_values) if window_values else None)


def test_report_prunes_unused_columns(spark, small_dataset, capsys):
    plan = get_explain_output(
        analytics.connect_rate_by_language(spark, small_dataset), capsys
    )
    assert "ReadSchema: struct<call_outcome:string,language:string>" in plan


@pytest.mark.parametrize(
    "query", [steps.validate_records, steps.enrich_calls, analytics.retry_chains]
)
def test_core_steps_shuffle_once_and_avoid_python_udfs(
    spark, small_dataset, capsys, query
):
    plan = get_explain_output(query(spark, small_dataset), capsys)
    assert plan.count(") Exchange") == 1
    assert "Python" not in plan and "SinglePartition" not in plan


def test_publishing_scans_calls_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    calls_df = make_calls_df(spark, generate_edge_case_calls(50))
    write_reports(
        reports.aggregate_call_metrics(
            calls_df.mapInArrow(count_rows, calls_df.schema)
        ),
        str(tmp_path),
    )
    assert rows_read.value == 50


def test_row_counts_do_not_double_count_retried_tasks(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    counts = session.RowCounts(even=col("id") % 2 == 0, negative=col("id") < 0)
    session.materialize(
        counts.watch(spark.range(9).mapInArrow(fail_first_attempt, "id long"))
    )
    assert counts.get() == {"even": 5, "negative": 0}


def test_row_counts_do_not_break_classifiers_in_same_session(spark):
    session.materialize(session.RowCounts(rows=lit(True)).watch(spark.range(1)))
    train_df = spark.range(4).select(
        array_to_vector(array("id")).alias("features"), (col("id") % 2).alias("label")
    )
    assert (
        len(LogisticRegression(maxIter=1).fit(train_df).transform(train_df).collect())
        == 4
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.create_scratch_folder(
            SimpleNamespace(sparkContext=mock_context, conf={}), "table"
        )
