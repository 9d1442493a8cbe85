"""Impute missing amounts from similar calls instead of leaving them at 0."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asinh, avg, coalesce, col, greatest, least, lit, sinh

from ringledger.functions.measures import observed_amount
from ringledger.models.effects import AdditiveModel, Factor, Loss
from ringledger.sources.store import Store

# Amounts are modelled on the asinh scale, which is like a logarithm but allows zero and negatives.
# A residual of 2 is a factor of about 7. Larger residuals are treated as data entry errors and clipped.
_MAX_RESIDUAL = 2.0
_MAX_FINITE_SCORE = 700.0


def _clip(value: Column, bound: float) -> Column:
    return least(greatest(value, lit(-bound)), lit(bound))


_HUBER_LOSS = Loss(
    baseline=avg,
    residual=lambda target, score: _clip(target - score, _MAX_RESIDUAL),
    curvature=lambda score: lit(1.0),
)

AMOUNT_MODEL = AdditiveModel(
    "amount",
    [
        Factor("kind_of_call", ["call_outcome", "disposition_code", "language"], 2),
        Factor("customer", ["customer_phone"], 1),
    ],
    _HUBER_LOSS,
)


def train(store: Store, calls: DataFrame) -> None:
    """Train the model on observed amounts, excluding imputed zeros, and save it."""
    AMOUNT_MODEL.train(
        store, calls.filter(observed_amount().isNotNull()), asinh(observed_amount())
    )


def with_estimated_amounts(store: Store, calls: DataFrame) -> DataFrame:
    """Add ``predicted_amount`` and ``amount_filled`` (the observed amount, falling back to the prediction)."""
    predicted = sinh(_clip(col("score"), _MAX_FINITE_SCORE))
    estimates = {
        "predicted_amount": predicted,
        "amount_filled": coalesce(observed_amount(), predicted),
    }
    return (
        AMOUNT_MODEL.score(store.snapshot(), calls)
        .withColumns(estimates)
        .select(*calls.columns, *estimates)
    )
