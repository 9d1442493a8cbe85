"""Generate batches of JSON files for testing ingestion, from stored calls or from call ids alone."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    parse_json,
    struct,
    to_json,
    when,
)

from ringledger.functions.draws import (
    random_long,
    random_between,
    random_choice,
    range_bucket,
)
from ringledger.functions.times import format_time
from ringledger.operators.joins import join_lookup
from ringledger.operators.ordering import SUM, Running
from ringledger.rehearsal.faults import DEFAULT_SEED, inject_all
from ringledger.schema import DISPOSITION_CODES, LANGUAGES, OUTCOMES, RECORD_FIELDS
from ringledger.session import materialize
from ringledger.sources import json_records
from ringledger.sources.exports import write_json_arrays

# Inclusive value ranges for synthetic records.
AGENTS = 20
PERIOD = (datetime(2024, 6, 1), datetime(2024, 6, 30))
MOBILE_NUMBERS = (9_100_000_000, 9_999_999_999)
CALL_SECONDS = (30, 600)
AMOUNTS = (500, 50_000)
PERCENT_WITHOUT_AMOUNT = 30

# Files are the reader's unit of parallelism, so aim for one file per core within these size limits.
RECORDS_PER_FILE = (1_000, 100_000)
_FILES_PER_CHUNK = 100_000


def numbered_call_ids(spark: SparkSession, count: int) -> DataFrame:
    """Generate sequential call ids: ``CALL_0001``, ``CALL_0002`` and so on."""
    return spark.range(1, count + 1).select(
        format_string("CALL_%04d", "id").alias("call_id")
    )


def synthesize_records(
    call_ids_df: DataFrame,
    seed: int = DEFAULT_SEED,
    num_agents: int = AGENTS,
    period: tuple[datetime, datetime] = PERIOD,
) -> DataFrame:
    """Generate a valid synthetic record for each call id, deterministically from the id and the seed."""

    def random_int(low: int, high: int, salt: str) -> Column:
        return random_between(low, high, seed, salt, "call_id")

    def random_field_value(values: tuple, field: str) -> Column:
        return random_choice(values, seed, field, "call_id").alias(field)

    period_start, period_end = period
    offset = random_int(0, int((period_end - period_start).total_seconds()), "start")
    start = lit(period_start.isoformat()).cast("timestamp_ntz") + offset.cast(
        "interval second"
    )
    end = start + random_int(*CALL_SECONDS, "length").cast("interval second")
    amount = random_int(AMOUNTS[0] * 100, AMOUNTS[1] * 100, "amount") / 100
    return call_ids_df.select(
        "call_id",
        format_string("AGT_%03d", random_int(1, num_agents, "agent")).alias("agent_id"),
        random_int(*MOBILE_NUMBERS, "phone").cast("string").alias("customer_phone"),
        format_time(start).alias("start_time"),
        format_time(end).alias("end_time"),
        random_field_value(OUTCOMES, "call_outcome"),
        random_field_value(LANGUAGES, "language"),
        random_field_value(DISPOSITION_CODES, "disposition_code"),
        when(random_int(1, 100, "promise") > PERCENT_WITHOUT_AMOUNT, amount).alias(
            "amount_promised"
        ),
        random_field_value((True, False), "retry_flag"),
    )


def _record_to_json() -> Column:
    """Serialize a record as producers do: missing fields are omitted, but a null amount is written explicitly."""
    amount = coalesce(col("amount_promised").cast("variant"), parse_json(lit("null")))
    return to_json(
        struct(*RECORD_FIELDS).withField("amount_promised", amount),
        {"ignoreNullFields": "true"},
    )


def write_noisy_batch(
    records_df: DataFrame,
    folder: str,
    seed: int = DEFAULT_SEED,
    records_per_file: tuple[int, int] = RECORDS_PER_FILE,
) -> None:
    """Inject the default faults into clean records, shuffle them and write JSON array files to a new folder.

    A single random sort key determines both a record's file and its position in that file, so the order
    doesn't depend on the file count. Each file's id is the offset of its first record in the batch.
    """
    key_columns = ("call_id", "copy_no")
    record_count, (min_per_file, max_per_file) = records_df.count(), records_per_file
    num_files = max(
        min(
            records_df.sparkSession.sparkContext.defaultParallelism,
            record_count // min_per_file,
        ),
        record_count // max_per_file + 1,
    )
    sort_key = random_long(seed, "place in batch", *key_columns)
    noisy_df = inject_all(records_df, ["call_id"], seed).withColumns(
        {"lot": sort_key, "file_no": range_bucket(sort_key, num_files)}
    )
    file_offset = Running("file_id", SUM, col("count"), col("file_no"))
    file_ids_df = file_offset.over_ranges(
        noisy_df.groupBy("file_no").count(), [], _FILES_PER_CHUNK
    )
    batch_df = join_lookup(
        noisy_df,
        materialize(file_ids_df.fillna(0).drop("count")),
        ["file_no"],
        spread_by="lot",
    )
    write_json_arrays(batch_df, folder, _record_to_json(), order=["lot", *key_columns])


def read_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Read a generated batch as ingestion would, with ``record_no`` numbered across all its files."""
    parsed_df = json_records.parse_deliveries(
        json_records.read_deliveries(spark, folder)
    )
    record_no = col("file_id") + col("record_no")
    return json_records.select_delivered_records(parsed_df).select(
        record_no.alias("record_no"), *RECORD_FIELDS
    )
