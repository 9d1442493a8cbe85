"""Approximate aggregations that use mergeable sketches to avoid shuffling every distinct value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from ringledger.functions.measures import observed_amount, total_calls

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14

# A quantile's relative rank error within its group is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000

# A frequent-items sketch with k counters overcounts by less than 3.5 * n / k over n rows.
_COUNTERS_PER_SHARE = 10
_SKETCH_GROUPS = 256


def customer_reach(calls: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct phone numbers for each language and date with calls.

    One HyperLogLog sketch is built per language and day. Seven-day estimates union the daily sketches.
    """
    day_keys = ["language", "call_date"]
    # Hash first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_phone"), _HLL_PRECISION)
    daily_sketches = calls.groupBy(*day_keys).agg(total_calls(), sketch.alias("sketch"))
    contributions = daily_sketches.withColumn(
        "days_ago", explode(sequence(lit(0), lit(6)))
    )
    is_same_day = col("days_ago") == 0
    return (
        contributions.withColumn("call_date", date_add("call_date", "days_ago"))
        .groupBy(*day_keys)
        .agg(
            F.max(when(is_same_day, col("total_calls"))).alias("total_calls"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "customers_1d"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers_7d"),
        )
        .filter(col("total_calls").isNotNull())
        .withColumn("customers_7d", greatest("customers_1d", "customers_7d"))
    )


def amount_quantiles(
    calls: DataFrame,
    groups: Sequence[str] = ("language", "duration_bucket"),
    percents: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate quantiles of the non-imputed promised amounts. Unlike the mean, they are robust to outliers."""
    promises = calls.select(*groups, observed_amount().alias("amount")).filter(
        col("amount").isNotNull()
    )
    quantiles = percentile_approx(
        "amount", [p / 100 for p in percents], _QUANTILE_ACCURACY
    )
    return promises.groupBy(*groups).agg(
        count("*").alias("promises"),
        *(quantiles[i].alias(f"p{p}_amount") for i, p in enumerate(percents)),
    )


def frequent_values(
    df: DataFrame, column: str, inverse_support: int = 1000
) -> DataFrame:
    """Find all values that occur in at least ``1 / inverse_support`` of the non-null rows.

    Sketches never undercount. False positives are possible, but not at or below half the threshold.
    Sketches are merged in two stages so that no single task has to merge one per input partition.
    """
    num_counters = lit(_COUNTERS_PER_SHARE * inverse_support)
    sketches = (
        df.filter(col(column).isNotNull())
        .groupBy(pmod(spark_partition_id(), lit(_SKETCH_GROUPS)))
        .agg(
            call_function("approx_top_k_accumulate", col(column), num_counters).alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input returns no rows; a global aggregate would fail.
    merged = sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), num_counters).alias(
            "sketch"
        ),
        F.sum("rows").alias("rows"),
    )
    top_items = call_function(
        "approx_top_k_estimate", col("sketch"), lit(2 * inverse_support)
    )
    return (
        merged.select("rows", inline(top_items))
        .filter(col("count") * inverse_support >= col("rows"))
        .select(col("item").alias(column), col("count").alias("estimated_records"))
    )
