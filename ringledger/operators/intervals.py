"""Count overlapping intervals with a running sum over their endpoints (a sweep line), avoiding a self-join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from ringledger.operators.ordering import SUM, Running


def explode_boundaries(
    df: DataFrame, keep_cols: Sequence[str], start: Column, end: Column
) -> DataFrame:
    """Explode each interval into an ``opened`` row and a ``closed`` row, with its start or end in ``at``."""

    def build_boundary(position: Column, opened: int) -> Column:
        return struct(
            position.alias("at"),
            lit(opened).alias("opened"),
            lit(1 - opened).alias("closed"),
        )

    return df.select(
        *keep_cols, inline(array(build_boundary(start, 1), build_boundary(end, 0)))
    )


def count_open_intervals(output_col: str, id_cols: Sequence[str] = ()) -> Running:
    """Build a running count of active ``[start, end)`` intervals over the output of :func:`explode_boundaries`.

    With ``id_cols``, boundaries at the same timestamp are counted individually, ends first, so that
    they can also be distributed across tasks. Only the last one then has that timestamp's full count.
    """
    tiebreakers = ["opened", *id_cols] if id_cols else []
    return Running(
        output_col,
        SUM,
        col("opened") - col("closed"),
        col("at"),
        tiebreakers,
        inclusive=True,
    )
