"""Data quality reports over a dataset.

Each ``_SQL`` constant is the equivalent query in DuckDB SQL, implemented independently of the Spark code.
"""

from pyspark.sql import DataFrame, SparkSession

from ringledger.analytics.queries import PERCENT_TEMPLATE_SQL
from ringledger.operators.enrichment import enrich
from ringledger.operators.queries import (
    ACCEPTED_CALLS_SQL,
    JUDGED_RECORDS_SQL,
    PARSED_RECORDS_SQL,
)
from ringledger.operators.validation import validate_and_filter, validate
from ringledger.plans.queries import (
    FILE_RECORDS_SQL,
    MESSAGE_RECORDS_SQL,
    create_empty_store,
)
from ringledger.quality import audits, profiling, verdicts
from ringledger.schema import CALL_COLUMNS, RECORD_FIELDS
from ringledger.sources.tables import call_feed, call_files, raw_calls, stored_calls


def rejection_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw batch's rejected records by reason, in descending order of count."""
    return verdicts.rejection_breakdown(validate(raw_calls(spark, data_dir)))


REJECTION_BREAKDOWN_SQL = f"""
SELECT reason, count(*) AS records FROM ({JUDGED_RECORDS_SQL}) WHERE reason IS NOT NULL
GROUP BY ALL ORDER BY records DESC, reason DESC
"""


def bucket_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw batch's accepted calls by duration bucket, in descending order of count."""
    return verdicts.bucket_breakdown(
        enrich(validate_and_filter(raw_calls(spark, data_dir)))
    )


BUCKET_BREAKDOWN_SQL = f"""
SELECT duration_bucket, count(*) AS total_calls FROM ({ACCEPTED_CALLS_SQL})
GROUP BY ALL ORDER BY total_calls DESC, duration_bucket DESC
"""


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row counting the records that a load would read, accept, reject and impute."""
    return verdicts.run_summary(raw_calls(spark, data_dir))


RUN_SUMMARY_SQL = f"""
SELECT count(*) AS records_read, count(*) FILTER (reason IS NULL) AS records_accepted,
    count(reason) AS records_rejected, count(DISTINCT call_id) FILTER (reason IS NULL) AS records_after_dedup,
    count(*) FILTER (reason IS NULL AND amount IS NULL) AS amounts_imputed
FROM ({JUDGED_RECORDS_SQL})
"""


def reject_rate_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's rejection rate and rejection counts by reason."""
    return verdicts.reject_rate_by(validate(raw_calls(spark, data_dir)), "agent_id")


REJECT_RATE_BY_AGENT_SQL = f"""
SELECT agent_id, count(*) AS records, count(*) FILTER (reason = 'missing_field') AS missing_field,
    count(*) FILTER (reason = 'duplicate') AS duplicate, count(*) FILTER (reason = 'bad_type') AS bad_type,
    {PERCENT_TEMPLATE_SQL.format("count(reason)", "count(*)")} AS reject_rate_pct
FROM ({JUDGED_RECORDS_SQL}) GROUP BY ALL
"""


def lost_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find received calls that have no valid record and aren't stored, so they can be requested again."""
    return verdicts.find_lost_calls(
        raw_calls(spark, data_dir), stored_calls(spark, data_dir)
    )


LOST_CALLS_SQL = f"""
SELECT call_id, count(*) AS records, min(ingest_seq) AS first_ingest_seq, max(ingest_seq) AS last_ingest_seq,
    arg_max(reason, ingest_seq) AS last_reason
FROM ({JUDGED_RECORDS_SQL}) WHERE call_id IS NOT NULL AND call_id NOT IN (SELECT call_id FROM stored_calls)
GROUP BY ALL HAVING count(reason) = count(*)
"""


def late_arrivals_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving calls per date, to determine when a daily report is complete."""
    return verdicts.late_arrivals_by_date(raw_calls(spark, data_dir))


LATE_ARRIVALS_BY_DATE_SQL = f"""
SELECT call_date, count(*) AS total_calls, count(*) FILTER (delay > 0) AS late_calls,
    count(*) FILTER (delay < 0) AS early_calls, max(delay)::INTEGER AS max_delay_days
FROM (SELECT timezone('Asia/Kolkata', timezone('UTC', start_utc))::DATE AS call_date,
          timezone('Asia/Kolkata', received_at)::DATE - call_date AS delay
      FROM ({JUDGED_RECORDS_SQL}) WHERE reason IS NULL)
GROUP BY ALL
"""


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, empty, invalid and distinct values of each raw field."""
    return profiling.field_profile(raw_calls(spark, data_dir))


_FIELD_VALUES_SQL = f"""
SELECT field_name, value, value IS NOT NULL AND CASE field_name
    WHEN 'start_time' THEN start_utc IS NULL WHEN 'end_time' THEN end_utc IS NULL
    WHEN 'call_outcome' THEN bad_outcome WHEN 'language' THEN bad_language
    WHEN 'amount_promised' THEN amount IS NULL AND value <> 'NaN' WHEN 'retry_flag' THEN flag IS NULL END AS is_invalid
FROM ({PARSED_RECORDS_SQL}) UNPIVOT INCLUDE NULLS (value FOR field_name IN ({", ".join(RECORD_FIELDS)}))
"""
FIELD_QUALITY_PROFILE_SQL = f"""
SELECT field_name, count(found.field_name) - count(value) AS null_rows, count(*) FILTER (value = '') AS empty_rows,
    count(*) FILTER (is_invalid) AS invalid_rows, count(DISTINCT value) AS distinct_values,
    max(length(value))::INTEGER AS max_length
FROM unnest({list(RECORD_FIELDS)}) fields(field_name) LEFT JOIN ({_FIELD_VALUES_SQL}) found USING (field_name)
GROUP BY ALL
"""


def top_invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent invalid values of each validated field."""
    return profiling.top_invalid_values(raw_calls(spark, data_dir))


TOP_INVALID_VALUES_SQL = f"""
SELECT field_name, row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, value DESC)::INTEGER AS place,
    value AS bad_value, count(*) AS records
FROM ({_FIELD_VALUES_SQL}) WHERE is_invalid GROUP BY field_name, value QUALIFY place <= 10
"""


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate call ids and their conflicting fields, if any."""
    return profiling.duplicate_conflicts(raw_calls(spark, data_dir))


DUPLICATE_CONFLICTS_SQL = f"""
SELECT call_id, count(*) AS records, count(DISTINCT [{", ".join(RECORD_FIELDS)}]) AS versions,
    concat_ws(',', {", ".join(f"if(count(DISTINCT [{field}]) > 1, '{field}', NULL)" for field in RECORD_FIELDS)})
        AS differing_fields
FROM raw_calls WHERE call_id IS NOT NULL GROUP BY call_id HAVING count(*) > 1
"""


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types observed in each source, with their first-seen dates."""
    return profiling.schema_drift(
        call_files(spark, data_dir), call_feed(spark, data_dir)
    )


SCHEMA_DRIFT_SQL = f"""
SELECT source_table, member.key AS json_key,
    CASE WHEN member.type = 'VARCHAR' THEN 'string' WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(member.type) END AS json_type,
    count(*) AS records, member.key IN {RECORD_FIELDS} AS is_expected,
    min(timezone('UTC', received_at))::DATE AS first_seen
FROM (SELECT 'call_files' AS source_table, received_at, record FROM ({FILE_RECORDS_SQL})
      WHERE json_type(record) = 'OBJECT'
      UNION ALL
      SELECT 'call_feed', received_at, record FROM ({MESSAGE_RECORDS_SQL})), json_each(record) AS member
GROUP BY ALL
"""


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source files whose content is identical to an earlier file's."""
    return profiling.find_resent_files(call_files(spark, data_dir))


RESENT_FILES_SQL = r"""
SELECT file_id, file_name, regexp_matches(body, '^\s*\[') AND contains(body, '{') AS has_records,
    min(file_id) OVER (PARTITION BY body) AS first_file_id
FROM call_files WHERE body IS NOT NULL QUALIFY file_id > first_file_id
"""


def double_logged_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored calls that are likely duplicates logged under a different id."""
    return audits.find_double_logged_calls(stored_calls(spark, data_dir))


DOUBLE_LOGGED_CALLS_SQL = f"""
SELECT c.call_id, agent_id, customer_phone, start_time_ist, o.call_id AS first_call_id,
    concat_ws(',', {", ".join(f"if(o.{name} <> c.{name}, '{name}', NULL)" for name in audits.DETAIL_COLUMNS)})
        AS differing_columns
FROM stored_calls c JOIN stored_calls o USING (agent_id, customer_phone, start_time_ist)
WHERE o.call_id < c.call_id QUALIFY row_number() OVER (PARTITION BY c.call_id ORDER BY o.call_id) = 1
"""


def number_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nonstandard phone numbers in the stored calls and map them to normalized customer numbers."""
    return audits.find_phone_format_variants(stored_calls(spark, data_dir))


NUMBER_SPELLINGS_SQL = """
SELECT *, (SELECT count(*) FROM stored_calls s WHERE s.customer_phone = plain_number) AS plain_calls
FROM (SELECT customer_phone, count(*) AS total_calls,
          nullif(regexp_extract(regexp_replace(translate(customer_phone, '०१२३४५६७८९', '0123456789'), '\\D', '', 'g'),
                                '^\\d{0,4}(\\d{10})$', 1), '') AS plain_number
      FROM stored_calls WHERE customer_phone NOT SIMILAR TO '[0-9]{10}' GROUP BY ALL)
"""


def implausible_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data quality issues in the stored calls that validation doesn't catch."""
    return audits.find_implausible_calls(stored_calls(spark, data_dir))


IMPLAUSIBLE_CALLS_SQL = """
SELECT call_id, 'ends_before_start' AS finding FROM stored_calls WHERE end_time_ist < start_time_ist
UNION ALL SELECT call_id, 'negative_amount' FROM stored_calls WHERE amount_promised < 0
UNION ALL SELECT call_id, 'empty_agent' FROM stored_calls WHERE agent_id = ''
UNION ALL SELECT call_id, 'bad_phone' FROM stored_calls WHERE customer_phone NOT SIMILAR TO '[0-9]{10}'
UNION ALL SELECT call_id, 'unknown_disposition' FROM stored_calls WHERE disposition_code NOT SIMILAR TO 'D0[1-5]'
"""


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which calls a full refresh from the raw batch would add, remove or change."""
    return audits.preview_refresh(
        stored_calls(spark, data_dir), raw_calls(spark, data_dir)
    )


REFRESH_DIFF_SQL = f"""
SELECT call_id, status, if(status = 'changed', unequal, NULL) AS changed_columns
FROM (SELECT call_id,
          concat_ws(',', {", ".join(f"if(o.{name} <> n.{name}, '{name}', NULL)" for name in CALL_COLUMNS)}) AS unequal,
          CASE WHEN o.call_id IS NULL THEN 'added' WHEN n.call_id IS NULL THEN 'removed'
               WHEN unequal = '' THEN 'unchanged' ELSE 'changed' END AS status
      FROM stored_calls o FULL JOIN ({ACCEPTED_CALLS_SQL}) n USING (call_id))
"""


def approx_seen_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw batch's call ids against a saved Bloom filter of the stored ids."""
    store = create_empty_store(spark)
    audits.summarize_loaded_ids(store, stored_calls(spark, data_dir))
    return audits.screen_ids(store, raw_calls(spark, data_dir))
