"""Check that every query with a SQL equivalent matches the result from DuckDB."""

import pytest

from ringledger.analytics import queries as analytics
from ringledger.operators import queries as steps
from ringledger.plans import queries as jobs
from ringledger.quality import queries as quality
from tests.comparing import assert_matches_sql
from tests.samples import write_dataset

SQL_TEST_CASES = [
    pytest.param(query, getattr(module, f"{name.upper()}_SQL"), id=name)
    for module in (steps, analytics, quality, jobs)
    for name, query in vars(module).items()
    if callable(query) and hasattr(module, f"{name.upper()}_SQL")
] + [pytest.param(jobs.run_sql, jobs.CALLS_BESIDE_RUNS_SQL, id="run_sql")]

ORDERED_QUERIES = {
    analytics.connect_rate_by_language,
    analytics.callback_rate_by_hour,
    analytics.duration_bucket_analysis,
    analytics.top_agents,
    analytics.call_volume_by_date,
    quality.rejection_breakdown,
    quality.bucket_breakdown,
    jobs.preview_rows,
}

QUERIES_WITH_ROWS_ON_EMPTY_INPUT = {
    analytics.weekday_hour_rates,
    quality.run_summary,
    quality.field_quality_profile,
    jobs.table_row_counts,
}


@pytest.mark.parametrize(("query", "sql"), SQL_TEST_CASES)
def test_matches_sql_on_sample_dataset(spark, small_dataset, query, sql):
    assert_matches_sql(
        query(spark, small_dataset),
        small_dataset,
        sql,
        ordered=query in ORDERED_QUERIES,
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        case
        for case in SQL_TEST_CASES
        if case.values[0] in QUERIES_WITH_ROWS_ON_EMPTY_INPUT
    ],
)
def test_matches_sql_on_empty_tables(spark, tmp_path, query, sql):
    dataset = write_dataset(tmp_path)
    assert_matches_sql(query(spark, dataset), dataset, sql)


@pytest.mark.usefixtures("large_data_plans")
@pytest.mark.parametrize(("query", "sql"), SQL_TEST_CASES)
def test_matches_sql_on_dirty_data_with_skewed_keys(spark, messy_dataset, query, sql):
    assert_matches_sql(
        query(spark, messy_dataset),
        messy_dataset,
        sql,
        ordered=query in ORDERED_QUERIES,
    )
