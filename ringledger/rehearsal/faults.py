"""Inject faults into a table at known rates, to test how ingestion handles them at full scale.

``key`` lists the columns that uniquely identify a row. Faults are deterministic for a given seed and input.
``share`` is the exact fraction of rows affected, rounded down, which costs a few passes over the key columns.
With ``exact=False`` it is a per-row probability instead, which needs no extra pass and also works on streams.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, when

from ringledger.functions.draws import random_choice
from ringledger.operators.sampling import (
    bernoulli_sample_condition,
    exact_sample_conditions,
)

DEFAULT_SEED = 42

# Typical faults in a dialler export: the fraction of rows affected, and how records are corrupted.
DUPLICATE_SHARE = Fraction(1, 20)
MISSING_SHARE = Fraction(1, 7)
MALFORMED_SHARE = Fraction(1, 35)
BLANKABLE_FIELDS = (
    "agent_id",
    "call_outcome",
    "language",
    "disposition_code",
    "retry_flag",
)
MALFORMED_TIME = "NOT-A-DATE"


def _sample_condition(
    rows: DataFrame,
    key: Sequence[str],
    fault: str,
    share: Fraction,
    seed: int,
    exact: bool,
) -> Column:
    if exact:
        return exact_sample_conditions(rows, key, {fault: share}, seed)[fault]
    return bernoulli_sample_condition(key, fault, share, seed)


def _duplicate_rows(rows: DataFrame, is_sampled: Column) -> DataFrame:
    return rows.withColumn("copy_no", explode(sequence(lit(0), is_sampled.cast("int"))))


def _nullify_random_field(
    rows: DataFrame,
    is_sampled: Column,
    key: Sequence[str],
    fields: Sequence[str],
    seed: int,
) -> DataFrame:
    flagged_df = rows.withColumn(
        "_lost_field", when(is_sampled, random_choice(fields, seed, "lost field", *key))
    )
    updated_columns = {
        field: when(~col("_lost_field").eqNullSafe(field), col(field))
        for field in fields
    }
    return flagged_df.withColumns(updated_columns).drop("_lost_field")


def _corrupt_timestamp(
    rows: DataFrame, is_sampled: Column, field: str = "start_time"
) -> DataFrame:
    return rows.withColumn(
        field, when(is_sampled, MALFORMED_TIME).otherwise(col(field))
    )


def inject_duplicates(
    rows: DataFrame,
    key: Sequence[str],
    share: Fraction = DUPLICATE_SHARE,
    seed: int = DEFAULT_SEED,
    exact: bool = True,
) -> DataFrame:
    """Add one exact, unflagged duplicate of each sampled row."""
    return _duplicate_rows(
        rows, _sample_condition(rows, key, "duplicate", share, seed, exact)
    ).drop("copy_no")


def inject_missing(
    rows: DataFrame,
    key: Sequence[str],
    share: Fraction = MISSING_SHARE,
    fields: Sequence[str] = BLANKABLE_FIELDS,
    seed: int = DEFAULT_SEED,
    exact: bool = True,
) -> DataFrame:
    """Set one of ``fields``, chosen uniformly at random, to null in each sampled row."""
    return _nullify_random_field(
        rows,
        _sample_condition(rows, key, "missing", share, seed, exact),
        key,
        fields,
        seed,
    )


def inject_malformed(
    rows: DataFrame,
    key: Sequence[str],
    share: Fraction = MALFORMED_SHARE,
    field: str = "start_time",
    seed: int = DEFAULT_SEED,
    exact: bool = True,
) -> DataFrame:
    """Replace a timestamp with an unparseable string in the sampled rows, and flag them with ``is_injected``."""
    flagged_df = rows.withColumn(
        "is_injected", _sample_condition(rows, key, "malformed", share, seed, exact)
    )
    return _corrupt_timestamp(flagged_df, col("is_injected"), field)


def inject_all(
    records_df: DataFrame, key: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject all three faults independently. Duplicates inherit their original's faults and have ``copy_no`` 1."""
    shares = {
        "missing": MISSING_SHARE,
        "malformed": MALFORMED_SHARE,
        "duplicate": DUPLICATE_SHARE,
    }
    conditions = exact_sample_conditions(records_df, key, shares, seed)
    corrupted_df = _corrupt_timestamp(
        _nullify_random_field(
            records_df, conditions["missing"], key, BLANKABLE_FIELDS, seed
        ),
        conditions["malformed"],
    )
    return _duplicate_rows(corrupted_df, conditions["duplicate"])
