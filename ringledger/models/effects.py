"""Additive model with coefficients stored as tables, so it scales to a billion per-customer coefficients.

A call's score is a baseline plus one effect per *factor*, such as its hour, agent or customer. The
factors are fitted sequentially, each with one Newton step on the residuals of the previous ones,
which takes a single aggregation. Effects are regularized towards 0, so a level with few calls
gets a small effect and an unseen level gets none.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit, xxhash64

from ringledger.operators.joins import fits_broadcast
from ringledger.operators.skew import find_hot_keys, salted_join
from ringledger.session import materialize
from ringledger.sources.store import Snapshot, Store


@dataclass(frozen=True)
class Factor:
    """A categorical feature with one effect per combination of ``keys``, regularized towards 0 by ``shrinkage``."""

    name: str
    keys: Sequence[str]
    shrinkage: float


@dataclass(frozen=True)
class Loss:
    """A loss function, defined by its optimal constant score and the residual and curvature for a Newton step."""

    baseline: Callable[[Column], Column]
    residual: Callable[[Column, Column], Column]
    curvature: Callable[[Column], Column]


@dataclass(frozen=True)
class AdditiveModel:
    """A model specification. Fitted coefficients are saved to a store, in tables prefixed with the model name."""

    name: str
    factors: Sequence[Factor]
    loss: Loss

    def train(self, store: Store, calls: DataFrame, target: Column) -> None:
        """Fit the model on historical calls and overwrite any previously saved coefficients."""
        keys = sorted({key for factor in self.factors for key in factor.keys})
        train_df = calls.select(
            *keys, xxhash64("call_id").alias("identity"), target.alias("target")
        )
        score, target = col("score"), col("target")
        with store.update() as update:
            baseline = coalesce(self.loss.baseline(target), lit(0.0))
            update.replace(
                f"{self.name}_baseline", train_df.agg(baseline.alias("effect"))
            )
            scored = train_df.withColumn("score", self.baseline(update))
            for factor in self.factors:
                step = F.sum(self.loss.residual(target, score)) / (
                    F.sum(self.loss.curvature(score)) + factor.shrinkage
                )
                update.replace(
                    f"{self.name}_{factor.name}",
                    scored.groupBy(*factor.keys).agg(step.alias("effect")),
                )
                if factor != self.factors[-1]:
                    scored, was_shuffled = self._add_effect(
                        update, scored, factor, train_df, "identity"
                    )
                    # Every later factor reads these scores, and would otherwise recompute the join.
                    scored = (
                        materialize(scored)
                        if was_shuffled and factor != self.factors[-2]
                        else scored
                    )

    def score(self, snapshot: Snapshot, df: DataFrame) -> DataFrame:
        """Add a ``score`` column using the saved model. The input needs the factor columns and ``call_id``."""
        scored = df.withColumn("score", self.baseline(snapshot))
        for factor in self.factors:
            scored, _ = self._add_effect(snapshot, scored, factor, df, "call_id")
        return scored

    def effects(self, snapshot: Snapshot, factor: Factor) -> DataFrame:
        """Read the fitted ``effect`` for each level of a factor."""
        return snapshot.read(f"{self.name}_{factor.name}")

    def baseline(self, snapshot: Snapshot) -> Column:
        """Return the fitted intercept as a literal column."""
        return lit(snapshot.read(f"{self.name}_baseline").collect()[0].effect)

    def _add_effect(
        self,
        snapshot: Snapshot,
        scored: DataFrame,
        factor: Factor,
        source_df: DataFrame,
        id_col: str,
    ) -> tuple[DataFrame, bool]:
        """Add a factor's effect to ``score``, returning the result and whether the join needs a shuffle.

        Hot keys are detected on ``source_df``, the input before any joins.
        """
        effects = self.effects(snapshot, factor)
        if can_broadcast := fits_broadcast(effects):
            joined = scored.join(broadcast(effects), list(factor.keys), "left")
        else:
            is_hot = find_hot_keys(source_df, factor.keys)
            joined = salted_join(scored, effects, factor.keys, is_hot, id_col)
        updated_score = col("score") + coalesce("effect", lit(0.0))
        return (
            joined.withColumn("score", updated_score).drop("effect"),
            not can_broadcast,
        )


def is_recent(calls: DataFrame, num_dates: int) -> Column:
    """Build a holdout predicate that matches the latest ``num_dates`` distinct call dates."""
    latest_dates = (
        calls.select("call_date").distinct().orderBy(desc("call_date")).take(num_dates)
    )
    return col("call_date").isin([row.call_date for row in latest_dates])
