"""Training utilities shared by the classifiers: bounded class-balanced sampling and the Adam optimizer."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays

from ringledger.llm.columns import random_uniform

MAX_LABELS = 1000


def balanced_sample(
    df: DataFrame, label_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Sample at most ``max_rows`` rows by ``doc_id``, balanced across labels as far as their counts allow.

    Rows with a null label are excluded.

    Raises:
        ValueError: there are more than ``MAX_LABELS`` distinct labels.
    """
    labelled_df = df.filter(col(label_col).isNotNull())
    label = col(label_col).cast("string")
    counts = (
        labelled_df.groupBy(label.alias("label"))
        .count()
        .orderBy("count", "label")
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(counts) > MAX_LABELS:
        raise ValueError(f"{label_col} has more than {MAX_LABELS} different values")
    rates, remaining = {"": 1.0}, max_rows
    for i, (value, count) in enumerate(counts):
        quota = min(count, remaining / (len(counts) - i))
        rates[value], remaining = quota / count, remaining - quota
    rate = map_from_arrays(lit(list(rates)), lit(list(rates.values())))[label]
    sample_key = random_uniform(seed, "training sample", "doc_id") / rate
    return labelled_df.filter(sample_key < 1).orderBy(sample_key).limit(max_rows)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._states = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], lr: float) -> None:
        """Apply one gradient update. Each parameter changes by at most roughly the learning rate ``lr``."""
        self._steps += 1
        for (param, exp_avg, exp_avg_sq), gradient in zip(
            self._states, gradients, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            param -= (
                lr
                * exp_avg
                / (1 - 0.9**self._steps)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**self._steps)) + 1e-8)
            )
