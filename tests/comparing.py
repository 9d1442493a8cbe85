"""Helpers for comparing results, and a pure Python reference implementation of the validation rules."""

import math
import re
from datetime import datetime

import duckdb

from ringledger import schema

_TABLES = ("raw_calls", "call_files", "call_feed", "stored_calls", "ingestion_log")


def rows(df, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def sort_rows(tuples):
    """Sort expected tuples in the same order as :func:`rows`."""
    return sorted(tuples, key=_sort_key)


def _sort_key(row):
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [
        (type(value).__name__, 0 if value is None else value) for value in floats_last
    ]


def query_duckdb(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in _TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_matches_sql(df, data_dir, sql, *, ordered=False):
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    tables = df.toArrow(), query_duckdb(data_dir, sql)
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema] for table in tables
    )
    assert actual_schema == expected_schema
    normalize = list if ordered else sort_rows
    actual, expected = (normalize(zip(*table.to_pydict().values())) for table in tables)
    assert len(actual) == len(expected)
    assert [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if not all(map(_values_match, actual_row, expected_row))
    ] == []


def _is_valid_timestamp(text):
    match = re.fullmatch(
        r"(\d{4})-(\d\d?)-(\d\d?)[Tt](\d\d?):(\d\d?):(\d\d?)", text, re.ASCII
    )
    try:
        return bool(match and datetime(*map(int, match.groups())))
    except ValueError:
        return False


def _is_valid_amount(text):
    if text in (None, "NaN"):
        return True
    return bool(
        re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", text, re.ASCII)
    ) and math.isfinite(float(text))


def compute_expected_reasons(records, existing_ids=()):
    """Compute each record's rejection reason by brute force, checking it against all previous results."""
    reasons = []
    for record in records:
        accepted_ids = [
            previous["call_id"]
            for previous, reason in zip(records, reasons)
            if reason is None
        ]
        if None in map(record.get, schema.REQUIRED_FIELDS):
            reasons.append("missing_field")
        elif record["call_id"] in (*existing_ids, *accepted_ids):
            reasons.append("duplicate")
        else:
            checks = (
                _is_valid_timestamp(record["start_time"])
                and _is_valid_timestamp(record["end_time"]),
                record["call_outcome"] in schema.OUTCOMES
                and record["language"] in schema.LANGUAGES,
                _is_valid_amount(record["amount_promised"])
                and record["retry_flag"] in ("true", "false", "1", "0"),
            )
            reasons.append(None if all(checks) else "bad_type")
    return reasons
