"""Validate, store and analyse the call logs of voice agents."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ringledger.analytics import agents, customers, estimates, retries, traffic
from ringledger.models import agent_effects, anomalies, connecting, forecast, segments
from ringledger.operators.validation import to_string_fields, rejection_log, validate
from ringledger.plans import history, inspection, load, merge, publish, upkeep
from ringledger.quality import audits, profiling, verdicts
from ringledger.rehearsal import batches, faults
from ringledger.schema import CALL_FEED_SCHEMA
from ringledger.session import build_session
from ringledger.sources import exports
from ringledger.sources.folders import stream_parquet
from ringledger.sources.store import Store
from ringledger.streaming import loads

ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "agent-scorecard": agents.scorecard,
    "busiest-agents": agents.busiest_by_day_and_language,
    "agent-occupancy": agents.occupancy,
    "drop-spikes": agents.dropped_call_spikes,
    "review-sample": agents.review_sample,
    "adjusted-connect-share": agent_effects.adjusted_connect_share,
    "metrics-cube": traffic.metrics_cube,
    "weekday-hour-rates": traffic.weekday_hour_rates,
    "volume-trend": traffic.daily_volume_trend,
    "volume-backtest": forecast.backtest_last_week,
    "disposition-outcomes": traffic.disposition_outcomes,
    "duration-percentiles": traffic.duration_percentiles,
    "peak-concurrency": traffic.peak_concurrency,
    "amount-quantiles": estimates.amount_quantiles,
    "customer-reach": estimates.customer_reach,
    "customer-summary": customers.contact_summary,
    "customer-segments": segments.customer_segments,
    "callback-follow-up": customers.callback_follow_up,
    "over-contacted": customers.over_contacted,
    "retry-chains": retries.chains,
    "retry-effectiveness": retries.effectiveness,
    "connect-chance": retries.connect_probability,
    "implausible-calls": audits.find_implausible_calls,
    "double-logged-calls": audits.find_double_logged_calls,
    "number-spellings": audits.find_phone_format_variants,
    "unusual-calls": anomalies.rank_anomalous_calls,
}

PROFILES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "summary": verdicts.run_summary,
    "rejection-log": lambda records: rejection_log(validate(records)),
    "rejects-by-agent": lambda records: verdicts.reject_rate_by(
        validate(records), "agent_id"
    ),
    "late-arrivals": verdicts.late_arrivals_by_date,
    "fields": profiling.field_profile,
    "invalid-values": profiling.top_invalid_values,
    "conflicts": profiling.duplicate_conflicts,
}


def _generate(spark: SparkSession, options: argparse.Namespace) -> None:
    """write a batch of made-up JSON call files with the usual faults"""
    records_df = batches.synthesize_records(
        batches.numbered_call_ids(spark, options.calls), options.seed
    )
    batches.write_noisy_batch(records_df, options.output, options.seed)


def _create(spark: SparkSession, options: argparse.Namespace) -> None:
    """create a store's calls table and log, unless it has them"""
    load.create_store(Store(spark, options.store))


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """validate a batch, replace or extend the stored calls, and log the run"""
    store = Store(spark, options.store)
    if options.format == "json":
        print(load.load_files(store, options.input, append=options.append))
    else:
        job = load.append_batch if options.append else load.full_refresh
        print(job(store, spark.read.parquet(options.input)))
    if options.reports:
        publish.publish_reports(store, options.reports)


def _upsert(spark: SparkSession, options: argparse.Namespace) -> None:
    """merge Parquet records into the stored calls, keeping each call's latest version"""
    merge.upsert_latest(Store(spark, options.store), spark.read.parquet(options.input))


def _history(spark: SparkSession, options: argparse.Namespace) -> None:
    """add Parquet records to the history of every version that a call has had; run it before their upsert"""
    history.update_version_history(
        Store(spark, options.store), spark.read.parquet(options.input)
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """load JSON files, or Parquet files of feed messages, as they arrive in a folder"""
    store = Store(spark, options.store)
    if options.feed or options.corrections:
        messages_df = stream_parquet(
            spark, options.input, CALL_FEED_SCHEMA, options.files_per_batch
        )
        query = (loads.upsert_feed if options.corrections else loads.load_feed)(
            store, messages_df, options.every
        )
    else:
        query = loads.load_arriving_files(
            store, options.input, options.every, options.files_per_batch
        )
    query.awaitTermination()


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """publish the five business reports as CSV files"""
    publish.publish_reports(Store(spark, options.store), options.output)


def _analyze(spark: SparkSession, options: argparse.Namespace) -> None:
    """run an analysis of the stored calls and export its result as CSV"""
    result_df = ANALYSES[options.name](Store(spark, options.store).read(load.CALLS))
    exports.export_csv(result_df, f"{options.output}/{options.name}")


def _profile(spark: SparkSession, options: argparse.Namespace) -> None:
    """report on the quality of Parquet records without loading them, as CSV"""
    result_df = PROFILES[options.name](
        to_string_fields(spark.read.parquet(options.input))
    )
    exports.export_csv(result_df, f"{options.output}/{options.name}")


def _advise(spark: SparkSession, options: argparse.Namespace) -> None:
    """learn from the stored calls, save the model, and export each customer's best time to call as CSV"""
    store = Store(spark, options.store)
    exports.export_csv(
        connecting.best_time_to_call(store, store.read(load.CALLS)), options.output
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """answer a Spark SQL query over the store's tables and export the answer as CSV"""
    publish.run_sql(
        Store(spark, options.store), options.query, options.output, options.name
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """export all stored calls as CSV, or as JSON records in their raw form"""
    job = (
        publish.export_calls_csv
        if options.format == "csv"
        else publish.export_records_json
    )
    job(
        Store(spark, options.store).read(load.CALLS),
        options.output,
        compress=options.compress,
    )


def _inspect(spark: SparkSession, options: argparse.Namespace) -> None:
    """show the store's tables, their row counts and a few calls"""
    store = Store(spark, options.store)
    for table, row_count in inspection.table_row_counts(store).collect():
        print(f"{table}: {row_count} rows")
    inspection.preview_rows(store.read(load.CALLS)).show(truncate=False)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """merge the store's small files and list the folders that it no longer uses"""
    store = Store(spark, options.store)
    upkeep.compact(store)
    print(*upkeep.list_unreferenced_folders(store), sep="\n")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ringledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *folders: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for folder in folders:
            subparser.add_argument(folder, help=f"{folder} folder")
        return subparser

    generate_parser = add_command("generate", _generate, "output")
    generate_parser.add_argument(
        "--calls",
        type=int,
        default=500,
        help="calls before copies are added (default: 500)",
    )
    generate_parser.add_argument("--seed", type=int, default=faults.DEFAULT_SEED)

    add_command("create", _create, "store")

    load_parser = add_command("load", _load, "input", "store")
    load_parser.add_argument(
        "--format",
        choices=("json", "parquet"),
        default="json",
        help="Parquet needs ingest_seq",
    )
    load_parser.add_argument(
        "--append",
        action="store_true",
        help="keep the stored calls and reject their ids",
    )
    load_parser.add_argument(
        "--reports",
        metavar="FOLDER",
        help="publish the reports here after a successful load",
    )

    add_command("upsert", _upsert, "input", "store")
    add_command("history", _history, "input", "store")

    watch_parser = add_command("watch", _watch, "input", "store")
    watch_parser.add_argument(
        "--feed", action="store_true", help="the files hold feed messages"
    )
    watch_parser.add_argument(
        "--corrections",
        action="store_true",
        help="they hold messages to merge by latest start",
    )
    watch_parser.add_argument(
        "--files-per-batch",
        type=int,
        default=10_000,
        metavar="N",
        help="(default: %(default)s)",
    )
    watch_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '1 minute'; else stop when caught up",
    )

    add_command("report", _report, "store", "output")
    add_command("analyze", _analyze, "store", "output").add_argument(
        "name", choices=ANALYSES
    )
    add_command("profile", _profile, "input", "output").add_argument(
        "name", choices=PROFILES
    )
    add_command("advise", _advise, "store", "output")

    sql_parser = add_command("sql", _sql, "store", "output")
    sql_parser.add_argument("name", help="name of the answer")
    sql_parser.add_argument("query")

    export_parser = add_command("export", _export, "store", "output")
    export_parser.add_argument("--format", choices=("csv", "json"), default="csv")
    export_parser.add_argument(
        "--compress", action="store_true", help="write gzip files"
    )

    add_command("inspect", _inspect, "store")
    add_command("compact", _compact, "store")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _parser().parse_args(argv)
    options.run(build_session(), options)
