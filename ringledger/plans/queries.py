"""Sandboxed runs of the batch jobs over a dataset.

Each query runs a job against a temporary store and returns its output. The source dataset is
never modified. Each ``_SQL`` constant is the equivalent query in DuckDB SQL.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from ringledger.analytics import queries as reports
from ringledger.operators import queries as steps
from ringledger.operators.dedup import DuplicateKeyError, find_duplicate_keys
from ringledger.plans import (
    history,
    inspection,
    load,
    merge,
    publish,
    quarantine,
    upkeep,
)
from ringledger.schema import CALLS_SCHEMA, INGESTION_LOG_SCHEMA, RECORD_FIELDS
from ringledger.session import materialize, create_scratch_folder
from ringledger.sources import exports
from ringledger.sources.store import Store
from ringledger.sources.tables import call_feed, raw_calls, stored_calls, table_path


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store in a scratch folder."""
    return Store(spark, create_scratch_folder(spark, "store"))


def create_store_from_dataset(
    spark: SparkSession, data_dir: str, *, with_calls: bool = True
) -> Store:
    """Create a temporary store that references the dataset's ingestion log and, optionally, its calls in place."""
    store = create_empty_store(spark)
    with store.update() as update:
        update.adopt(
            load.INGESTION_LOG,
            INGESTION_LOG_SCHEMA,
            table_path(data_dir, "ingestion_log"),
        )
        if with_calls:
            update.adopt(load.CALLS, CALLS_SCHEMA, table_path(data_dir, "stored_calls"))
    return store


def etl_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the raw batch and return the calls table."""
    store = create_store_from_dataset(spark, data_dir)
    load.full_refresh(store, raw_calls(spark, data_dir))
    return store.read(load.CALLS)


ETL_FULL_REFRESH_SQL = steps.ACCEPTED_CALLS_SQL


def etl_rerun_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw batch twice and return the ingestion log, which gains two rows with equal counts."""
    store = create_store_from_dataset(spark, data_dir, with_calls=False)
    for _ in range(2):
        load.full_refresh(store, raw_calls(spark, data_dir))
    return store.read(load.INGESTION_LOG)


def etl_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw batch to the stored calls and return the calls table."""
    store = create_store_from_dataset(spark, data_dir)
    load.append_batch(store, raw_calls(spark, data_dir))
    return store.read(load.CALLS)


_ADDED_CALLS_SQL = steps.ENRICHED_TEMPLATE_SQL.format(
    parsed=f"({steps.JUDGED_AGAINST_STORED_SQL}) WHERE reason IS NULL"
)
ETL_INCREMENTAL_APPEND_SQL = f"SELECT * FROM stored_calls UNION ALL {_ADDED_CALLS_SQL}"


def upsert_latest_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected records and return the calls table with each call's merge action."""
    store = create_store_from_dataset(spark, data_dir)
    merge.upsert_latest(store, raw_calls(spark, data_dir))
    return merge.calls_with_merge_action(store)


UPSERT_LATEST_CALLS_SQL = f"""
SELECT * FROM (
    SELECT *, 'kept' AS merge_action FROM stored_calls
    UNION ALL
    SELECT *, if(call_id IN (SELECT call_id FROM stored_calls), 'updated', 'inserted') FROM ({steps.ENRICH_CALLS_SQL}))
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY start_time_ist DESC, merge_action = 'kept' DESC) = 1
"""


def call_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of stored and incoming calls, with each version's validity interval."""
    store = create_store_from_dataset(spark, data_dir)
    history.update_version_history(store, raw_calls(spark, data_dir))
    return store.read(history.CALL_VERSIONS)


_RAW_VERSIONS_SQL = steps.ENRICHED_TEMPLATE_SQL.replace(
    "SELECT", "SELECT ingest_seq, received_at,", 1
).format(parsed=f"({steps.PARSED_RECORDS_SQL}) WHERE fault IS NULL")
CALL_VERSION_HISTORY_SQL = f"""
SELECT call_id, row_number() OVER w AS version_no, received_at AS valid_from, lead(received_at) OVER w AS valid_to,
    valid_to IS NULL AS is_current, * EXCLUDE (call_id, ingest_seq, received_at)
FROM (FROM (FROM stored_calls UNION ALL BY NAME {_RAW_VERSIONS_SQL})
      QUALIFY start_time_ist > coalesce(max(start_time_ist) OVER (
          PARTITION BY call_id ORDER BY ingest_seq NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
          '-infinity'))
WINDOW w AS (PARTITION BY call_id ORDER BY ingest_seq NULLS FIRST)
"""


def _vacuum_and_count_by_date(store: Store, stage: str) -> DataFrame:
    """Vacuum the store, then compare the current row count with the on-disk row count for each date."""
    upkeep.vacuum(store)
    current = (
        store.read(load.CALLS)
        .groupBy("call_date")
        .agg(
            count("*").alias("call_rows"),
            F.sum("call_duration_seconds").alias("total_duration_seconds"),
        )
    )
    on_disk = (
        upkeep.read_rows_on_disk(store, load.CALLS)
        .groupBy("call_date")
        .agg(count("*").alias("rows_on_disk"))
    )
    return materialize(
        current.join(on_disk, "call_date", "full")
        .fillna(0)
        .select(lit(stage).alias("stage"), "*")
    )


def etl_free_superseded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current and on-disk row counts per date after an upsert and a full refresh, vacuuming after each."""
    store = create_store_from_dataset(spark, data_dir, with_calls=False)
    with store.update() as update:
        load.ensure_tables(update)
        update.append(load.CALLS, stored_calls(spark, data_dir))
    merge.upsert_latest(store, raw_calls(spark, data_dir))
    upsert_counts = _vacuum_and_count_by_date(store, "merged")
    load.full_refresh(store, raw_calls(spark, data_dir))
    return upsert_counts.unionByName(_vacuum_and_count_by_date(store, "refreshed"))


ETL_FREE_SUPERSEDED_ROWS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, call_date, count(*) AS call_rows,
        sum(call_duration_seconds)::BIGINT AS total_duration_seconds, count(*) AS rows_on_disk
    FROM ({calls}) GROUP BY call_date
    """
    for stage, calls in (
        ("merged", UPSERT_LATEST_CALLS_SQL),
        ("refreshed", ETL_FULL_REFRESH_SQL),
    )
)


def merge_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw batch's new calls into the daily volume table and return it."""
    store = create_store_from_dataset(spark, data_dir)
    merge.rebuild_daily_volume(store)
    merge.append_with_daily_volume(store, raw_calls(spark, data_dir))
    return store.read(merge.DAILY_VOLUME)


MERGE_DAILY_VOLUME_SQL = f"""
SELECT call_date, count(*) AS total_calls, count(*) FILTER (call_outcome = 'connected') AS connected,
    count(*) FILTER (is_added) AS added_calls
FROM (SELECT *, false AS is_added FROM stored_calls UNION ALL SELECT *, true FROM ({_ADDED_CALLS_SQL})) GROUP BY ALL
"""


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the call ids that violate the unique key when the raw batch is loaded without validation."""
    store = create_empty_store(spark)
    try:
        load.load_unvalidated(store, "records", raw_calls(spark, data_dir))
    except DuplicateKeyError as error:
        return error.repeats
    return find_duplicate_keys(store.read("records"))


CHECK_UNIQUE_KEY_SQL = """
SELECT call_id, count(*) AS occurrences FROM raw_calls WHERE call_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def accepted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw batch's rejected records and return the accepted records unchanged."""
    store = create_empty_store(spark)
    quarantine.split_batch(store, raw_calls(spark, data_dir))
    return store.read(quarantine.ACCEPTED_RECORDS).select("ingest_seq", *RECORD_FIELDS)


ACCEPTED_RECORDS_SQL = f"""
SELECT ingest_seq, {", ".join(RECORD_FIELDS)} FROM ({steps.JUDGED_RECORDS_SQL}) WHERE reason IS NULL
"""

_REPLAYED_COLUMNS = (
    "ingest_seq",
    "call_id",
    "start_time",
    "end_time",
    "call_outcome",
    "language",
    "reason",
)


def replay_repaired_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the raw batch's malformed records and return them with their revalidation results."""
    store = create_empty_store(spark)
    quarantine.split_batch(store, raw_calls(spark, data_dir))
    quarantine.replay_repaired(store)
    return store.read(quarantine.REPLAYED_RECORDS).select(*_REPLAYED_COLUMNS)


_TRIMMED = "trim({0}, ' ' || chr(9) || chr(10) || chr(160))"
_REPAIRED_TIME = f"regexp_replace(replace({_TRIMMED}, ' ', 'T'), 'Z$', '') AS {{0}}"
_REPAIRED_CHOICE = f"""coalesce(
    [v FOR v IN {{1}} IF lower(v) = lower({_TRIMMED}) AND strlen(v) = strlen({_TRIMMED})][1], {_TRIMMED}) AS {{0}}"""
_REPAIRED_RECORDS_SQL = f"""(
SELECT * REPLACE ({_REPAIRED_TIME.format("start_time")}, {_REPAIRED_TIME.format("end_time")},
    {_REPAIRED_CHOICE.format("call_outcome", "['connected', 'no_answer', 'dropped', 'callback_requested']")},
    {_REPAIRED_CHOICE.format("language", "['Hindi', 'English', 'Marathi']")})
FROM raw_calls WHERE ingest_seq IN (SELECT ingest_seq FROM ({steps.JUDGED_RECORDS_SQL}) WHERE reason = 'bad_type'))
"""
_REPLAYED_SQL = steps.JUDGED_TEMPLATE_SQL.format(
    records=_REPAIRED_RECORDS_SQL,
    order="ingest_seq",
    taken=f"SELECT call_id FROM ({ACCEPTED_RECORDS_SQL})",
)
REPLAY_REPAIRED_REJECTS_SQL = (
    f"SELECT {', '.join(_REPLAYED_COLUMNS)} FROM ({_REPLAYED_SQL})"
)


def conform_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the deduplicated feed messages into a typed table, flagging unparseable ones."""
    store = create_empty_store(spark)
    quarantine.stage_messages(store, call_feed(spark, data_dir))
    return store.read(quarantine.MESSAGE_RECORDS)


_FIELD_TEXTS = ", ".join(
    f"json_extract_string(record, '$.{field}') AS {field}" for field in RECORD_FIELDS
)
MESSAGE_RECORDS_SQL = f"""
SELECT *, record IS NOT NULL AS is_readable, {_FIELD_TEXTS}
FROM (SELECT DISTINCT message_id, received_at, if(try(json_type(payload)) = 'OBJECT', payload, NULL) AS record
      FROM call_feed)
"""
FILE_RECORDS_SQL = f"""
SELECT *, {_FIELD_TEXTS}
FROM (SELECT file_id, received_at, unnest(range(len(elements)))::INTEGER AS record_no, unnest(elements) AS record
      FROM (SELECT *, try(json_extract(body, '$[*]')) AS elements FROM call_files))
"""
CONFORM_JSON_LINES_SQL = f"""
SELECT message_id, is_readable, {steps.TYPED_FIELDS_SQL}
FROM ({steps.PARSED_TEMPLATE_SQL.format(records=f"({MESSAGE_RECORDS_SQL})")})
"""


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five CSV reports from the stored calls and return all their metrics."""
    folder = f"{create_scratch_folder(spark, 'output')}/reports"
    publish.publish_reports(create_store_from_dataset(spark, data_dir), folder)
    return publish.read_reports(spark, folder)


PUBLISH_REPORTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS report, row_no, group_value, measure, measure_value
    FROM (SELECT (row_number() OVER ())::INTEGER AS row_no, {key}::VARCHAR AS group_value,
              COLUMNS(* EXCLUDE ({key}))::DOUBLE FROM ({sql}))
    UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (COLUMNS(* EXCLUDE (row_no, group_value))))
    """
    for name, key, sql in (
        (
            "q1_connect_rate_by_language",
            "language",
            reports.CONNECT_RATE_BY_LANGUAGE_SQL,
        ),
        ("q2_callback_rate_by_hour", "call_hour", reports.CALLBACK_RATE_BY_HOUR_SQL),
        (
            "q3_long_calls_analysis",
            "duration_bucket",
            reports.DURATION_BUCKET_ANALYSIS_SQL,
        ),
        ("q4_top_agents", "agent_id", reports.TOP_AGENTS_SQL),
        ("q5_call_volume_by_date", "call_date", reports.CALL_VOLUME_BY_DATE_SQL),
    )
)


def raw_calls_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw batch into an empty store, publish the five CSV reports and return all their metrics."""
    folder = f"{create_scratch_folder(spark, 'output')}/reports"
    publish.refresh_and_publish(
        create_empty_store(spark), raw_calls(spark, data_dir), folder
    )
    return publish.read_reports(spark, folder)


RAW_CALLS_TO_REPORTS_SQL = (
    f"WITH stored_calls AS ({steps.ACCEPTED_CALLS_SQL}) {PUBLISH_REPORTS_SQL}"
)

# Ad hoc Spark SQL query: compare daily call volume with daily ingestion runs.
CALLS_BESIDE_RUNS = """
WITH calls_per_day AS (
    SELECT call_date AS report_date, count(*) AS total_calls, count(DISTINCT agent_id) AS agents
    FROM calls GROUP BY ALL
), runs_per_day AS (
    SELECT date_from_unix_date(floor(unix_seconds(from_utc_timestamp(run_timestamp, 'Asia/Kolkata')) / 86400)::int)
            AS report_date,
        count(*) AS runs, sum(records_rejected) AS records_rejected
    FROM ingestion_log GROUP BY ALL)
SELECT report_date, coalesce(total_calls, 0) AS total_calls, coalesce(agents, 0) AS agents,
    coalesce(runs, 0) AS runs, coalesce(records_rejected, 0) AS records_rejected
FROM calls_per_day FULL JOIN runs_per_day USING (report_date)
ORDER BY report_date
"""


def run_sql(
    spark: SparkSession, data_dir: str, sql: str = CALLS_BESIDE_RUNS
) -> DataFrame:
    """Run an ad hoc query and read back its saved result. The default compares daily calls with ingestion runs."""
    folder = create_scratch_folder(spark, "output")
    result = publish.run_sql(
        create_store_from_dataset(spark, data_dir), sql, folder, "answer"
    )
    return exports.read_csv(spark, f"{folder}/answer", result.schema)


CALLS_BESIDE_RUNS_SQL = """
SELECT report_date, count(agent_id) AS total_calls, count(DISTINCT agent_id) AS agents, count(rejected) AS runs,
    coalesce(sum(rejected), 0)::BIGINT AS records_rejected
FROM (SELECT call_date AS report_date, agent_id, NULL AS rejected FROM stored_calls
      UNION ALL
      SELECT timezone('Asia/Kolkata', run_timestamp)::DATE, NULL, records_rejected FROM ingestion_log)
GROUP BY ALL
"""


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each table in the dataset's store."""
    store = create_store_from_dataset(spark, data_dir)
    load.create_store(store)
    return inspection.table_row_counts(store)


TABLE_ROW_COUNTS_SQL = """
SELECT 'calls' AS table_name, count(*) AS row_count FROM stored_calls
UNION ALL SELECT 'ingestion_log', count(*) FROM ingestion_log
"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview five columns of the first three stored calls, ordered by id."""
    return inspection.preview_rows(stored_calls(spark, data_dir))


PREVIEW_ROWS_SQL = f"SELECT {', '.join(inspection.PREVIEW_COLUMNS)} FROM stored_calls ORDER BY call_id LIMIT 3"


def export_calls_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored calls to CSV for systems without temporal or boolean types and return the exported rows."""
    folder = f"{create_scratch_folder(spark, 'export')}/calls"
    return publish.export_calls_csv(
        stored_calls(spark, data_dir), folder, compress=True
    )


EXPORT_CALLS_CSV_SQL = f"SELECT * REPLACE ({steps.TEMPORAL_TEXTS_SQL}, {steps.INTEGER_FLAGS_SQL}) FROM stored_calls"


def export_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored calls to JSON in the ten-field raw schema and return the exported records."""
    folder = f"{create_scratch_folder(spark, 'export')}/calls"
    return publish.export_records_json(
        stored_calls(spark, data_dir), folder, compress=True
    )


EXPORT_RAW_JSON_SQL = """
SELECT call_id, agent_id, customer_phone,
    strftime(timezone('UTC', timezone('Asia/Kolkata', start_time_ist)), '%Y-%m-%dT%H:%M:%S') AS start_time,
    strftime(timezone('UTC', timezone('Asia/Kolkata', end_time_ist)), '%Y-%m-%dT%H:%M:%S') AS end_time,
    call_outcome, language, disposition_code,
    if(NOT is_amount_imputed AND isfinite(amount_promised), amount_promised, NULL) AS amount_promised, retry_flag
FROM stored_calls
"""

# Ad hoc Spark SQL query: count calls per agent per day.
AGENT_DAYS = (
    "SELECT agent_id, call_date, count(*) AS total_calls FROM calls GROUP BY ALL"
)


def _publish_and_count_exports(store: Store, folder: str, version: int) -> DataFrame:
    """Publish both exports and a query result, then count the rows, keys and calls at or under each output path."""
    calls = store.read(load.CALLS)
    query_result = publish.run_sql(store, AGENT_DAYS, folder, "agent_days")

    def summarize_output(
        name: str, df: DataFrame, keys: list[str], calls_per_row: Column
    ) -> DataFrame:
        return df.agg(
            lit(version).alias("edition"),
            lit(name).alias("output_name"),
            count("*").alias("data_rows"),
            count_distinct(*keys).alias("distinct_keys"),
            coalesce(F.sum(calls_per_row), lit(0)).alias("total_calls"),
        )

    agent_days = exports.read_csv(
        store.spark, f"{folder}/agent_days", query_result.schema
    )
    calls_csv = publish.export_calls_csv(calls, f"{folder}/calls_csv", compress=True)
    calls_json = publish.export_records_json(
        calls, f"{folder}/calls_json", compress=True
    )
    summaries = [
        summarize_output("calls_csv", calls_csv, ["call_id"], lit(1)),
        summarize_output("calls_json", calls_json, ["call_id"], lit(1)),
        summarize_output(
            "agent_days", agent_days, ["agent_id", "call_date"], col("total_calls")
        ),
    ]
    return materialize(reduce(DataFrame.unionByName, summaries))


def republish_at_fixed_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish to the same three paths before and after a full refresh and return both sets of output counts."""
    store = create_store_from_dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "output")
    initial_counts = _publish_and_count_exports(store, folder, 1)
    load.full_refresh(store, raw_calls(spark, data_dir))
    return initial_counts.unionByName(_publish_and_count_exports(store, folder, 2))


REPUBLISH_AT_FIXED_PATHS_SQL = " UNION ALL ".join(
    f"""
    SELECT {version} AS edition, '{name}' AS output_name, count(DISTINCT {key}) AS data_rows,
        count(DISTINCT {key}) AS distinct_keys, count(*) AS total_calls
    FROM {calls}
    """
    for version, calls in enumerate(("stored_calls", f"({ETL_FULL_REFRESH_SQL})"), 1)
    for name, key in (
        ("calls_csv", "call_id"),
        ("calls_json", "call_id"),
        ("agent_days", "(agent_id, call_date)"),
    )
)
