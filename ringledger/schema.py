"""Call record schemas for each pipeline stage, and the allowed field values."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The fields of a record as the dialler sends it. Only the amount is optional.
RECORD_FIELDS = (
    "call_id",
    "agent_id",
    "customer_phone",
    "start_time",
    "end_time",
    "call_outcome",
    "language",
    "disposition_code",
    "amount_promised",
    "retry_flag",
)
REQUIRED_FIELDS = tuple(name for name in RECORD_FIELDS if name != "amount_promised")

# Known values of the categorical fields. Validation enforces outcomes and languages only.
OUTCOMES = ("connected", "no_answer", "dropped", "callback_requested")
LANGUAGES = ("Hindi", "English", "Marathi")
DISPOSITION_CODES = ("D01", "D02", "D03", "D04", "D05")

# Rejection reasons, in the order the validation rules are applied.
MISSING_FIELD = "missing_field"
DUPLICATE = "duplicate"
BAD_TYPE = "bad_type"
REJECT_REASONS = (MISSING_FIELD, DUPLICATE, BAD_TYPE)

# Validation status of a message that can't be parsed as a record.
UNREADABLE = "unreadable"

# Record timestamps are in UTC; business reports use India Standard Time.
LOCAL_ZONE = "Asia/Kolkata"
LOCAL_OFFSET = "+05:30"


def build_schema(**columns: DataType) -> StructType:
    """Build a schema from the given column names and types, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_STRING_FIELD_TYPES = dict.fromkeys(RECORD_FIELDS, StringType())

# Read all fields as strings so that a malformed value is not mistaken for a missing one.
RECORD_SCHEMA = build_schema(**_STRING_FIELD_TYPES)

RAW_CALLS_SCHEMA = build_schema(
    ingest_seq=LongType(), received_at=TimestampType(), **_STRING_FIELD_TYPES
)

CALL_FILES_SCHEMA = build_schema(
    file_id=LongType(),
    file_name=StringType(),
    received_at=TimestampType(),
    body=StringType(),
)

CALL_FEED_SCHEMA = build_schema(
    message_id=LongType(), received_at=TimestampType(), payload=StringType()
)

CALLS_SCHEMA = build_schema(
    call_id=StringType(),
    agent_id=StringType(),
    customer_phone=StringType(),
    start_time_ist=TimestampNTZType(),
    end_time_ist=TimestampNTZType(),
    call_outcome=StringType(),
    language=StringType(),
    disposition_code=StringType(),
    amount_promised=DoubleType(),
    retry_flag=BooleanType(),
    call_duration_seconds=LongType(),
    call_hour=IntegerType(),
    call_date=DateType(),
    is_weekend=BooleanType(),
    duration_bucket=StringType(),
    is_amount_imputed=BooleanType(),
)
CALL_COLUMNS = tuple(CALLS_SCHEMA.names)

INGESTION_LOG_SCHEMA = build_schema(
    id=LongType(),
    run_timestamp=TimestampType(),
    records_processed=LongType(),
    records_rejected=LongType(),
    records_loaded=LongType(),
)
