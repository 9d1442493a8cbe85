"""Ranking and running aggregate operators that avoid sorting any large group in a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    row_number,
)

from ringledger.functions.measures import quotient
from ringledger.operators.skew import RangeBuckets, bucket_hot_keys, window_by


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark also applies the limit map-side, so a hot key shuffles only ``n`` rows per task.
    """
    ranked = rows.withColumn(
        rank_col, row_number().over(window_by(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n)


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    for_join: bool = False
) -> DataFrame:
    """Return the first row per key, using the same approach as :func:`top_n_per_key`.

    ``for_join`` partitions and sorts by the raw keys, which is slower but lets a join on them reuse the shuffle.
    """
    window = (Window.partitionBy if for_join else window_by)(*keys).orderBy(*order_by)
    return (
        rows.withColumn("_place", row_number().over(window))
        .filter(col("_place") == 1)
        .drop("_place")
    )


def sort_by_measure(rows: DataFrame, measure: str, key: str) -> DataFrame:
    """Sort by ``measure`` descending, breaking ties by ``key`` descending."""
    return rows.orderBy(desc(measure), desc(key))


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate that supports partial aggregation: ``many`` aggregates a column and ``two`` merges two results."""

    many: Callable[[Column], Column]
    two: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, lambda left, right: coalesce(left + right, left, right))
MIN = MergeableAggregate(F.min, least)
MAX = MergeableAggregate(F.max, greatest)


@dataclass(frozen=True, eq=False)
class Running:
    """A running aggregate that applies ``fold`` to ``value`` over the preceding rows, or is null if there are none.

    Rows are ordered by the integer ``position``. Rows at the same position are peers and don't precede
    each other, unless ``ties`` lists tiebreaker columns that give a total order. With ``inclusive``, the
    frame also includes the current row and its peers. Keys, positions and tiebreakers must not be null.
    """

    name: str
    fold: MergeableAggregate
    value: Column
    position: Column
    ties: Sequence[str] = ()
    inclusive: bool = False

    def over_keys(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add the aggregate using one window partition per key. Each key's rows must fit in a single task."""
        window = window_by(*keys).orderBy(self.position, *self.ties)
        frame_between = window.rowsBetween if self.ties else window.rangeBetween
        frame = frame_between(
            Window.unboundedPreceding, Window.currentRow if self.inclusive else -1
        )
        # Repartition by the raw keys so that a downstream groupBy or join on them needs no extra shuffle.
        partitioned = rows.repartition(*keys) if keys else rows
        return partitioned.withColumn(self.name, self.fold.many(self.value).over(frame))

    def over_ranges(
        self, rows: DataFrame, keys: Sequence[str], width: int
    ) -> DataFrame:
        """Add the aggregate globally or for a few large keys. Each range of ``width`` positions must fit in a task."""
        return self._over_slices(
            rows,
            keys,
            RangeBuckets(lit(True), quotient(self.position, width)),
            are_few=False,
        )

    def over_skewed_keys(
        self, rows: DataFrame, keys: Sequence[str], then: "Running | None" = None
    ) -> DataFrame:
        """Add the aggregate for high-cardinality keys that may be skewed. Only hot keys are split into range buckets.

        ``then`` is an optional second aggregate. If there are no hot keys, skew detection is not repeated for it.
        """
        with_position = rows.withColumn("_position", self.position)
        buckets = bucket_hot_keys(with_position, keys, ["_position", *self.ties])
        if buckets is None:
            aggregated = self.over_keys(rows, keys)
            return then.over_keys(aggregated, keys) if then else aggregated
        running_agg = replace(self, position=col("_position"))
        aggregated = running_agg._over_slices(
            with_position, keys, buckets, are_few=True
        ).drop("_position")
        return then.over_skewed_keys(aggregated, keys) if then else aggregated

    def _over_slices(
        self, rows: DataFrame, keys: Sequence[str], buckets: RangeBuckets, are_few: bool
    ) -> DataFrame:
        """Aggregate within each bucket, then merge in the preceding buckets using a window over per-bucket totals."""
        bucket_keys = [*keys, "_slice"]
        bucketed = rows.withColumn("_slice", buckets.number)
        totals = (
            bucketed.filter(buckets.where)
            .groupBy(*bucket_keys)
            .agg(self.fold.many(self.value).alias("_total"))
        )
        prefix_totals = Running(
            "_carried", self.fold, col("_total"), col("_slice")
        ).over_keys(totals, keys)
        return (
            self.over_keys(bucketed, bucket_keys)
            .join(
                broadcast(prefix_totals) if are_few else prefix_totals,
                bucket_keys,
                "left",
            )
            .withColumn(self.name, self.fold.two(col("_carried"), col(self.name)))
            .select(*rows.columns, self.name)
        )
