"""Validation results for a batch, aggregated by reason, agent, call and date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    max_by,
    min_by,
    when,
)

from ringledger.functions.measures import percent, total_calls
from ringledger.functions.parsing import parse_amount
from ringledger.functions.times import utc_clock, utc_to_local
from ringledger.operators.enrichment import enrich
from ringledger.operators.ordering import sort_by_measure
from ringledger.operators.validation import (
    validate_and_filter,
    lacks_required_field,
    record_error_reason,
    filter_rejected,
)
from ringledger.schema import BAD_TYPE, MISSING_FIELD, REJECT_REASONS


def rejection_breakdown(validated: DataFrame) -> DataFrame:
    """Count rejected records by reason, in descending order of count."""
    return sort_by_measure(
        filter_rejected(validated).groupBy("reason").agg(count("*").alias("records")),
        "records",
        "reason",
    )


def bucket_breakdown(calls: DataFrame) -> DataFrame:
    """Count calls by duration bucket, in descending order of count."""
    return sort_by_measure(
        calls.groupBy("duration_bucket").agg(total_calls()),
        "total_calls",
        "duration_bucket",
    )


def run_summary(records: DataFrame) -> DataFrame:
    """Return one row of load metrics for the batch without loading it.

    An id with any well-formed record has exactly one accepted record, so a single aggregation by id is enough.
    """
    is_amount_missing = parse_amount(col("amount_promised")).isNull()
    validated = records.withColumn(
        "well_formed_at", when(record_error_reason().isNull(), col("ingest_seq"))
    )
    stats_by_id = validated.groupBy("call_id").agg(
        count("*").alias("records"),
        min_by(is_amount_missing, "well_formed_at").alias("is_imputed"),
    )
    read_count = coalesce(F.sum("records"), lit(0))
    accepted_count = count("is_imputed")
    return stats_by_id.agg(
        read_count.alias("records_read"),
        accepted_count.alias("records_accepted"),
        (read_count - accepted_count).alias("records_rejected"),
        accepted_count.alias("records_after_dedup"),
        count_if("is_imputed").alias("amounts_imputed"),
    )


def reject_rate_by(validated: DataFrame, key: str) -> DataFrame:
    """Return the record count, rejection counts by reason and rejection rate per ``key`` value, including null."""
    return validated.groupBy(key).agg(
        count("*").alias("records"),
        *(count_if(col("reason") == reason).alias(reason) for reason in REJECT_REASONS),
        percent(count("reason"), count("*")).alias("reject_rate_pct"),
    )


def find_lost_calls(records: DataFrame, calls: DataFrame) -> DataFrame:
    """Find the call ids in a batch that have no valid record and are missing from the stored calls."""
    stats_by_id = (
        records.filter(col("call_id").isNotNull())
        .withColumns(
            {
                "is_well_formed": record_error_reason().isNull(),
                "is_incomplete": lacks_required_field(),
            }
        )
        .groupBy("call_id")
        .agg(
            count("*").alias("records"),
            F.min("ingest_seq").alias("first_ingest_seq"),
            F.max("ingest_seq").alias("last_ingest_seq"),
            when(max_by("is_incomplete", "ingest_seq"), MISSING_FIELD)
            .otherwise(BAD_TYPE)
            .alias("last_reason"),
            bool_or("is_well_formed").alias("is_loadable"),
        )
    )
    return (
        stats_by_id.filter(~col("is_loadable"))
        .drop("is_loadable")
        .join(calls, "call_id", "left_anti")
    )


def late_arrivals_by_date(records: DataFrame) -> DataFrame:
    """For each local call date, count the accepted calls received on a later or earlier local date."""
    calls = enrich(validate_and_filter(records), keep=["received_at"])
    delay_days = datediff(
        utc_to_local(utc_clock(col("received_at"))).cast("date"), "call_date"
    )
    return calls.groupBy("call_date").agg(
        total_calls(),
        count_if(delay_days > 0).alias("late_calls"),
        count_if(delay_days < 0).alias("early_calls"),
        F.max(delay_days).alias("max_delay_days"),
    )
