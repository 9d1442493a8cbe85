"""Count, rate and mean expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    floor,
    lit,
    pmod,
    try_divide,
    try_mod,
    when,
)

from ringledger.functions.parsing import is_finite
from ringledger.schema import OUTCOMES

# Large amounts have no sub-cent precision as doubles. Sums of oversized amounts can overflow any decimal type.
_LARGE_AMOUNT, _OVERSIZED_AMOUNT = 1e15, 1e24


def has_outcome(outcome: str) -> Column:
    """Check whether a call's outcome exactly matches ``outcome``."""
    return col("call_outcome") == outcome


def total_calls() -> Column:
    """Return an aggregate that counts all calls."""
    return F.count("*").alias("total_calls")


def outcome_count(outcome: str) -> Column:
    """Return an aggregate that counts calls with the given outcome, aliased to the outcome name."""
    return count_if(has_outcome(outcome)).alias(outcome)


def outcome_counts() -> list[Column]:
    """Return one count aggregate per known outcome. Unlike a pivot, a missing outcome yields 0."""
    return [outcome_count(outcome) for outcome in OUTCOMES]


def sums(*col_names: str) -> list[Column]:
    """Return a sum aggregate for each column, keeping its name, to roll counts up to a coarser grain."""
    return [F.sum(name).alias(name) for name in col_names]


def quotient(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def percent(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half up to two decimals, or null if ``total`` is 0.

    Rounding uses integer arithmetic to avoid floating-point error: as a double, 201 of 20,000 is just under 1.005%.
    """
    return when(total > 0, quotient(count * 20_000 + total, total * 2) / 100)


def connect_rate() -> Column:
    """Return the ``connected`` column as a percentage of the ``total_calls`` column."""
    return percent(col("connected"), col("total_calls")).alias("connect_rate_pct")


def observed_amount() -> Column:
    """Return the promised amount, or null if it was imputed or is not finite."""
    amount = col("amount_promised")
    return when(~col("is_amount_imputed") & is_finite(amount), amount)


def split_amount(amount: Column) -> tuple[Column, Column, Column]:
    """Place an amount in one of three columns by magnitude, leaving the other two null.

    Regular amounts become high-precision decimals, large amounts become whole half cents, and amounts
    too large to sum as decimals remain doubles.
    """
    is_large = F.abs(amount) >= _LARGE_AMOUNT
    is_oversized = F.abs(amount) >= _OVERSIZED_AMOUNT
    return (
        when(~is_large, amount.cast("decimal(27,10)")),
        when(
            is_large & ~is_oversized,
            (amount.cast("decimal(27,2)") * 200).cast("decimal(28,0)"),
        ),
        when(is_oversized, amount),
    )


def rounded_mean_amount(
    regular_sum: Column, large_sum: Column, oversized_sum: Column, count: Column
) -> Column:
    """Compute the mean from the sums of the :func:`split_amount` columns, rounding half away from zero."""
    regular_sum = coalesce(regular_sum, lit(0))
    fraction = pmod(regular_sum, lit(1)).cast("decimal(11,10)") * 200
    half_cents = (
        coalesce(large_sum, lit(0)) + floor(regular_sum) * 200 + floor(fraction)
    )
    # Rounding needs the floor of the total's absolute value, but a negative total was floored away from zero.
    is_negative = half_cents < 0
    numerator = (
        F.abs(half_cents)
        - (is_negative & (fraction != floor(fraction))).cast("int")
        + count
    )
    abs_mean = try_divide(numerator - try_mod(numerator, 2 * count), 200 * count)
    mean = when(is_negative, lit(-1) * abs_mean).otherwise(abs_mean).cast("double")
    return mean + coalesce(try_divide(oversized_sum, count), lit(0.0))
