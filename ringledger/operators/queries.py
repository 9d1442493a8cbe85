"""Queries that run the load steps on a dataset, combined and individually, to trace how a record was processed.

Each ``_SQL`` constant computes the same result in DuckDB SQL, independently of the Spark code.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from ringledger.operators import dedup, enrichment, validation
from ringledger.schema import CALL_COLUMNS, DUPLICATE, RECORD_FIELDS, REQUIRED_FIELDS
from ringledger.sources.tables import raw_calls, stored_calls

# Shared SQL templates. {records} is a relation with the ten record fields as strings,
# {order} lists its arrival order columns, and {taken} selects previously accepted ids.
_TIME_SQL = """CASE WHEN regexp_full_match({0}, '\\d\\d\\d\\d-\\d\\d?-\\d\\d?[Tt]\\d\\d?:\\d\\d?:\\d\\d?')
    AND {0} NOT LIKE '0000%' THEN try_strptime(upper({0}), '%Y-%m-%dT%H:%M:%S') END"""

PARSED_TEMPLATE_SQL = f"""
SELECT *, CASE
    WHEN {" OR ".join(f"{field} IS NULL" for field in REQUIRED_FIELDS)} THEN 'missing_field'
    WHEN start_utc IS NULL OR end_utc IS NULL OR bad_outcome OR bad_language OR flag IS NULL
      OR (amount IS NULL AND amount_promised <> 'NaN') THEN 'bad_type' END AS fault
FROM (
    SELECT *, {_TIME_SQL.format("start_time")} AS start_utc, {_TIME_SQL.format("end_time")} AS end_utc,
        CASE WHEN regexp_full_match(amount_promised, '-?(0|[1-9]\\d*)(\\.\\d+)?([eE][+-]?\\d+)?')
              AND isfinite(try_cast(amount_promised AS DOUBLE)) THEN amount_promised::DOUBLE END AS amount,
        CASE WHEN retry_flag IN ('true', 'false', '1', '0') THEN retry_flag IN ('true', '1') END AS flag,
        call_outcome NOT IN ('connected', 'no_answer', 'dropped', 'callback_requested') AS bad_outcome,
        language NOT IN ('Hindi', 'English', 'Marathi') AS bad_language
    FROM {{records}})
"""

JUDGED_TEMPLATE_SQL = f"""
SELECT *, CASE
    WHEN fault = 'missing_field' THEN fault
    WHEN call_id IN ({{taken}}) OR bool_or(fault IS NULL) OVER (
        PARTITION BY call_id ORDER BY {{order}} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 'duplicate'
    ELSE fault END AS reason
FROM ({PARSED_TEMPLATE_SQL})
"""

# {parsed} is a relation of well-formed rows from PARSED_TEMPLATE_SQL.
ENRICHED_TEMPLATE_SQL = """
SELECT call_id, agent_id, customer_phone,
    timezone('Asia/Kolkata', timezone('UTC', start_utc)) AS start_time_ist,
    timezone('Asia/Kolkata', timezone('UTC', end_utc)) AS end_time_ist,
    call_outcome, language, disposition_code, coalesce(amount, 0) AS amount_promised, flag AS retry_flag,
    date_diff('second', start_utc, end_utc) AS call_duration_seconds,
    hour(start_time_ist)::INTEGER AS call_hour, start_time_ist::DATE AS call_date,
    isodow(start_time_ist) > 5 AS is_weekend,
    CASE WHEN call_duration_seconds > 300 THEN 'long' WHEN call_duration_seconds >= 60 THEN 'medium'
         ELSE 'short' END AS duration_bucket,
    amount IS NULL AS is_amount_imputed
FROM {parsed}
"""

NO_IDS_SQL = "SELECT '' WHERE false"
PARSED_RECORDS_SQL = PARSED_TEMPLATE_SQL.format(records="raw_calls")
JUDGED_RECORDS_SQL = JUDGED_TEMPLATE_SQL.format(
    records="raw_calls", order="ingest_seq", taken=NO_IDS_SQL
)
ACCEPTED_CALLS_SQL = ENRICHED_TEMPLATE_SQL.format(
    parsed=f"({JUDGED_RECORDS_SQL}) WHERE reason IS NULL"
)
_LOCAL_TIMES_SQL = f"""
SELECT ingest_seq, timezone('Asia/Kolkata', timezone('UTC', start_utc)) AS start_time_ist,
    timezone('Asia/Kolkata', timezone('UTC', end_utc)) AS end_time_ist
FROM ({PARSED_RECORDS_SQL})
"""


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first validation rule that each raw record fails, or null if it is accepted."""
    return validation.validate(raw_calls(spark, data_dir)).select(
        "ingest_seq", "call_id", "reason"
    )


VALIDATE_RECORDS_SQL = f"SELECT ingest_seq, call_id, reason FROM ({JUDGED_RECORDS_SQL})"


def rejection_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected record with its call id and a single rejection reason."""
    return validation.rejection_log(validation.validate(raw_calls(spark, data_dir)))


REJECTION_LOG_SQL = f"""
SELECT ingest_seq, coalesce(call_id, 'UNKNOWN') AS call_id, reason FROM ({JUDGED_RECORDS_SQL}) WHERE reason IS NOT NULL
"""


def dedup_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw records by call id, keeping the latest start time and adding a version count."""
    return dedup.keep_latest(
        raw_calls(spark, data_dir).select("ingest_seq", *RECORD_FIELDS)
    )


DEDUP_KEEP_LATEST_SQL = f"""
SELECT ingest_seq, {", ".join(RECORD_FIELDS)}, count(*) OVER (PARTITION BY call_id) AS versions
FROM ({PARSED_RECORDS_SQL}) WHERE call_id IS NOT NULL AND start_utc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY start_utc DESC, ingest_seq) = 1
"""


def enrich_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest well-formed version of each call in the stored call schema."""
    return enrichment.enrich_latest(
        validation.filter_well_formed(raw_calls(spark, data_dir))
    ).select(*CALL_COLUMNS)


ENRICH_CALLS_SQL = ENRICHED_TEMPLATE_SQL.format(
    parsed=f"""({PARSED_RECORDS_SQL}) WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY start_utc DESC, ingest_seq) = 1"""
)


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with missing required fields, along with the names of those fields."""
    missing_fields = concat_ws(
        ",", *(when(col(field).isNull(), field) for field in REQUIRED_FIELDS)
    )
    incomplete = raw_calls(spark, data_dir).filter(validation.lacks_required_field())
    return incomplete.select(
        "ingest_seq", "call_id", missing_fields.alias("missing_fields")
    )


REQUIRE_FIELDS_SQL = f"""
SELECT ingest_seq, call_id,
    concat_ws(',', {", ".join(f"if({field} IS NULL, '{field}', NULL)" for field in REQUIRED_FIELDS)}) AS missing_fields
FROM raw_calls WHERE missing_fields <> ''
"""


def reject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that an append would reject as duplicates of a stored call or an earlier batch record."""
    validated = validation.validate(
        raw_calls(spark, data_dir), taken=stored_calls(spark, data_dir)
    )
    return validated.filter(col("reason") == DUPLICATE).select("ingest_seq", "call_id")


JUDGED_AGAINST_STORED_SQL = JUDGED_TEMPLATE_SQL.format(
    records="raw_calls", order="ingest_seq", taken="SELECT call_id FROM stored_calls"
)
REJECT_DUPLICATES_SQL = f"SELECT ingest_seq, call_id FROM ({JUDGED_AGAINST_STORED_SQL}) WHERE reason = 'duplicate'"


def _select_failing_records(records: DataFrame, first: str, second: str) -> DataFrame:
    malformed = records.filter(
        validation.is_malformed(first) | validation.is_malformed(second)
    )
    return malformed.select("ingest_seq", "call_id", first, second)


def check_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose start or end time is non-null but not a valid timestamp."""
    return _select_failing_records(raw_calls(spark, data_dir), "start_time", "end_time")


CHECK_TIMESTAMPS_SQL = f"""
SELECT ingest_seq, call_id, start_time, end_time FROM ({PARSED_RECORDS_SQL})
WHERE (start_time IS NOT NULL AND start_utc IS NULL) OR (end_time IS NOT NULL AND end_utc IS NULL)
"""


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose outcome or language is non-null but not an allowed value."""
    return _select_failing_records(
        raw_calls(spark, data_dir), "call_outcome", "language"
    )


CHECK_DOMAINS_SQL = f"""
SELECT ingest_seq, call_id, call_outcome, language FROM ({PARSED_RECORDS_SQL}) WHERE bad_outcome OR bad_language
"""


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all raw records to their target types, replacing unparseable values with null."""
    return enrichment.cast_record_types(raw_calls(spark, data_dir)).select(
        "ingest_seq", *RECORD_FIELDS
    )


TYPED_FIELDS_SQL = """call_id, agent_id, customer_phone, start_utc AS start_time, end_utc AS end_time, call_outcome,
    language, disposition_code, amount AS amount_promised, flag AS retry_flag"""
CONFORM_SCHEMA_SQL = (
    f"SELECT ingest_seq, {TYPED_FIELDS_SQL} FROM ({PARSED_RECORDS_SQL})"
)


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's start and end times as UTC timestamps."""
    return conform_schema(spark, data_dir).select(
        "ingest_seq", "start_time", "end_time"
    )


PARSE_TIMESTAMPS_SQL = (
    f"SELECT ingest_seq, start_time, end_time FROM ({CONFORM_SCHEMA_SQL})"
)


def _select_local_time_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return enrichment.with_local_times(conform_schema(spark, data_dir)).select(
        "ingest_seq", *columns
    )


def normalize_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record's start and end times to IST."""
    return _select_local_time_columns(spark, data_dir, "start_time_ist", "end_time_ist")


NORMALIZE_TIMEZONE_SQL = _LOCAL_TIMES_SQL


def local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local hour of each record's start time."""
    return _select_local_time_columns(spark, data_dir, "call_hour")


LOCAL_HOUR_SQL = f"SELECT ingest_seq, hour(start_time_ist)::INTEGER AS call_hour FROM ({_LOCAL_TIMES_SQL})"


def local_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local date of each record's start time."""
    return _select_local_time_columns(spark, data_dir, "call_date")


LOCAL_DATE_SQL = (
    f"SELECT ingest_seq, start_time_ist::DATE AS call_date FROM ({_LOCAL_TIMES_SQL})"
)


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each record's local start time falls on a Saturday or Sunday."""
    return _select_local_time_columns(spark, data_dir, "is_weekend")


WEEKEND_FLAG_SQL = f"SELECT ingest_seq, isodow(start_time_ist) > 5 AS is_weekend FROM ({_LOCAL_TIMES_SQL})"


def call_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's call duration in seconds, which is negative if the end precedes the start."""
    return enrichment.with_duration(conform_schema(spark, data_dir)).select(
        "ingest_seq", "call_duration_seconds"
    )


CALL_DURATION_SQL = f"""
SELECT ingest_seq, date_diff('second', start_utc, end_utc) AS call_duration_seconds FROM ({PARSED_RECORDS_SQL})
"""


def bucket_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each record's call duration as short, medium or long."""
    return enrichment.with_duration(conform_schema(spark, data_dir)).select(
        "ingest_seq", "duration_bucket"
    )


BUCKET_DURATION_SQL = f"""
SELECT ingest_seq, ['short', 'medium', 'long'][
    1 + (call_duration_seconds >= 60)::INTEGER + (call_duration_seconds > 300)::INTEGER] AS duration_bucket
FROM ({CALL_DURATION_SQL})
"""


def impute_with_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's amount, with missing or invalid values imputed as 0 and flagged."""
    imputed = enrichment.with_imputed_amount(conform_schema(spark, data_dir))
    return imputed.select("ingest_seq", "amount_promised", "is_amount_imputed")


IMPUTE_WITH_FLAG_SQL = f"""
SELECT ingest_seq, coalesce(amount, 0) AS amount_promised, amount IS NULL AS is_amount_imputed
FROM ({PARSED_RECORDS_SQL})
"""


def encode_temporal_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the stored calls' timestamps and dates as strings, for systems without temporal types."""
    temporal_df = stored_calls(spark, data_dir).select(
        "call_id", "start_time_ist", "end_time_ist", "call_date"
    )
    return enrichment.format_temporal_columns(temporal_df)


TEMPORAL_TEXTS_SQL = """strftime(start_time_ist, '%Y-%m-%d %H:%M:%S+05:30') AS start_time_ist,
    strftime(end_time_ist, '%Y-%m-%d %H:%M:%S+05:30') AS end_time_ist, call_date::VARCHAR AS call_date"""
ENCODE_TEMPORAL_TEXT_SQL = f"SELECT call_id, {TEMPORAL_TEXTS_SQL} FROM stored_calls"


def encode_flags_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the stored calls' flags as 1 and 0, for systems without a boolean type."""
    flags_df = stored_calls(spark, data_dir).select(
        "call_id", "retry_flag", "is_weekend", "is_amount_imputed"
    )
    return enrichment.cast_flags_to_int(flags_df)


INTEGER_FLAGS_SQL = """retry_flag::INTEGER AS retry_flag, is_weekend::INTEGER AS is_weekend,
    is_amount_imputed::INTEGER AS is_amount_imputed"""
ENCODE_FLAGS_INT_SQL = f"SELECT call_id, {INTEGER_FLAGS_SQL} FROM stored_calls"


def calls_in_other_zone(
    spark: SparkSession, data_dir: str, zone: str = "Europe/London"
) -> DataFrame:
    """Convert the stored calls' timestamps and calendar fields to another time zone."""
    return enrichment.convert_to_timezone(stored_calls(spark, data_dir), zone)


CALLS_IN_OTHER_ZONE_SQL = """
SELECT call_id, timezone('Europe/London', timezone('Asia/Kolkata', start_time_ist)) AS start_time_local,
    timezone('Europe/London', timezone('Asia/Kolkata', end_time_ist)) AS end_time_local,
    hour(start_time_local)::INTEGER AS call_hour, start_time_local::DATE AS call_date,
    isodow(start_time_local) > 5 AS is_weekend,
    date_sub('second', start_time_ist, end_time_ist) AS call_duration_seconds
FROM stored_calls
"""
