"""Publish data from the store: the five business reports, ad hoc SQL results and full exports."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    first,
    inline,
    monotonically_increasing_id,
    row_number,
    substring_index,
)

from ringledger.analytics import reports
from ringledger.operators.enrichment import (
    cast_flags_to_int,
    format_temporal_columns,
    to_records,
)
from ringledger.operators.validation import ARRIVAL_ORDER
from ringledger.plans.load import CALLS, LoadSummary, full_refresh
from ringledger.schema import CALL_COLUMNS, OUTCOMES
from ringledger.session import (
    cached,
    create_child_session,
    force_evaluation,
    run_concurrently,
)
from ringledger.sources import exports
from ringledger.sources.store import Store

# Maps each output file name to the function that builds the report.
REPORT_FILES = {
    "q1_connect_rate_by_language": reports.connect_rate_by_language,
    "q2_callback_rate_by_hour": reports.callback_rate_by_hour,
    "q3_long_calls_analysis": reports.duration_bucket_analysis,
    "q4_top_agents": reports.top_agents,
    "q5_call_volume_by_date": reports.call_volume_by_date,
}
_MAX_MEASURES = 1 + len(OUTCOMES)


def write_reports(metrics: DataFrame, output_folder: str) -> None:
    """Write the five reports from pre-aggregated metrics as one CSV file each, overwriting existing files."""

    def write_report(name: str) -> None:
        exports.write_csv_file(
            REPORT_FILES[name](metrics), f"{output_folder}/{name}.csv"
        )

    with cached(metrics):
        # Populate the cache first so that the concurrent writers don't each recompute the metrics.
        force_evaluation(metrics)
        run_concurrently(
            metrics.sparkSession,
            *(partial(write_report, name) for name in REPORT_FILES),
        )


def publish_reports(store: Store, output_folder: str) -> None:
    """Compute the five business reports in a single scan of the calls table and write them as CSV."""
    write_reports(reports.aggregate_call_metrics(store.read(CALLS)), output_folder)


def refresh_and_publish(
    store: Store,
    records: DataFrame,
    output_folder: str,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> LoadSummary:
    """Overwrite the calls table with a batch and, only if that succeeds, publish the reports."""
    summary = full_refresh(store, records, order)
    publish_reports(store, output_folder)
    return summary


def read_reports(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the published reports into one long-format DataFrame, for dashboards or comparing runs."""
    value_cols = [f"cell_{i}" for i in range(_MAX_MEASURES)]
    schema = ", ".join(f"{name} string" for name in ("group_value", *value_cols))
    lines = exports.read_csv_lines(
        spark, [f"{output_folder}/{name}.csv" for name in REPORT_FILES], schema
    ).select(
        substring_index("_metadata.file_name", ".", 1).alias("report"),
        monotonically_increasing_id().alias("line"),
        "group_value",
        array(*value_cols).alias("figure"),
    )
    window = Window.partitionBy("report").orderBy("line")
    return (
        lines.withColumns(
            {
                "row_no": row_number().over(window) - 1,
                "measure": first("figure").over(window),
            }
        )
        .select(
            "report", "row_no", "group_value", inline(arrays_zip("measure", "figure"))
        )
        .filter((col("row_no") > 0) & col("measure").isNotNull())
        .select(
            "report",
            "row_no",
            "group_value",
            "measure",
            col("figure").cast("double").alias("measure_value"),
        )
    )


def run_sql(store: Store, sql: str, output_folder: str, name: str) -> DataFrame:
    """Run a query on the store's tables, export the result as CSV to ``<output_folder>/<name>``, and return it.

    The tables are registered as temp views in a separate session, so they can't shadow the caller's.

    Raises:
        AnalysisException: ``sql`` is not a valid query. Commands are rejected before they execute.
    """
    spark = create_child_session(store.spark)
    snapshot = Store(spark, store.location).snapshot()
    for table in snapshot.tables():
        snapshot.read(table).createTempView(table)
    # Spark executes commands eagerly. Wrapping the SQL in parentheses ensures that only queries parse.
    result = spark.sql("(\n" + sql.rstrip("; \t\r\n") + "\n)")
    exports.export_csv(result, f"{output_folder}/{name}")
    return result


def export_calls_csv(
    calls: DataFrame, folder: str, *, compress: bool = False
) -> DataFrame:
    """Export calls as plain or gzipped CSV for systems without temporal or boolean types, and read the export back."""
    spark = calls.sparkSession
    encoded = cast_flags_to_int(format_temporal_columns(calls.select(*CALL_COLUMNS)))
    exports.export_csv(encoded, folder, compress=compress)
    return exports.read_csv(spark, folder, encoded.schema)


def export_records_json(
    calls: DataFrame, folder: str, *, compress: bool = False
) -> DataFrame:
    """Export calls as plain or gzipped JSON Lines in the input record format, and read the export back."""
    spark = calls.sparkSession
    records = to_records(calls)
    exports.export_json_lines(records, folder, compress=compress)
    return spark.read.schema(records.schema).json(
        folder, mode="FAILFAST", recursiveFileLookup=True
    )
