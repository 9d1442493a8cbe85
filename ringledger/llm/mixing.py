"""Sample a corpus to target mixture weights by iterative proportional fitting, using only built-in functions.

Targets are set independently for each *margin*, such as source, language or topic. Tokens are summed per
*cell* (a combination of margin categories), and each cell has a sampling rate. *Raking* rescales the rates
to match each margin in turn until they converge. It operates only on the cells, so the documents are
scanned twice and are never shuffled as long as the cells are small enough to broadcast.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    lower,
    map_from_arrays,
    struct,
    try_divide,
    try_element_at,
    when,
)

from ringledger.functions.reuse import evaluate_once
from ringledger.llm.columns import (
    random_uniform,
    unique_column_name,
    estimate_token_count,
    to_valid_text,
)
from ringledger.operators.joins import fits_broadcast, join_lookup
from ringledger.session import materialize

UNKNOWN = "unknown"

# Keywords used to infer a topic for corpora without topic labels. The first matching topic is used.
TOPIC_KEYWORDS = {
    "legal": ("license", "copyright"),
    "software": ("password", "token", "api_key", "import "),
    "contacts": ("@", "phone"),
    "listings": (" | ",),
}

_log = logging.getLogger(__name__)


def classify_topic(
    text: Column | str = "text", keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the first topic with a keyword anywhere in the lowercased text, or ``general`` if none matches."""

    def match_topic(lowered: Column) -> Column:
        matches = [
            when(reduce(or_, map(lowered.contains, terms)), topic)
            for topic, terms in keywords.items()
        ]
        return coalesce(*matches, lit("general"))

    return evaluate_once(lower(to_valid_text(text)), match_topic)


def document_tokens(text: Column | str = "text") -> Column:
    """Estimate a text's token count, including one end-of-document token."""
    return estimate_token_count(to_valid_text(text)) + 1


@dataclass(frozen=True, eq=False)
class Margin:
    """A categorical dimension of the corpus and the target token share of each category.

    Attributes:
        name: the column containing each document's category. Nulls are treated as ``unknown``.
        weights: relative weight per category. Unlisted categories get weight 0.
        exponent: if ``weights`` is unset, a category's weight is its token count raised to this power.
            1 preserves the existing shares and 0 makes them uniform.
        derived: an expression that computes the category when the documents have no such column.
    """

    name: str
    weights: Mapping[str, float] | None = None
    exponent: float = 1.0
    derived: Column | None = None

    def __post_init__(self):
        if self.weights is not None and not (
            self.weights and min(self.weights.values()) >= 0
        ):
            raise ValueError(
                f"The weights of {self.name} must name a part, and none may be negative"
            )

    def part(self) -> Column:
        """Return each document's category as a string column."""
        return coalesce(
            (col(self.name) if self.derived is None else self.derived).cast("string"),
            lit(UNKNOWN),
        )

    def weight(self, category: Column, tokens: Column) -> Column:
        """Return the relative weight of a category with the given token count."""
        if self.weights is None:
            return F.pow(tokens, self.exponent)
        lookup = map_from_arrays(
            lit(list(self.weights)),
            lit([float(share) for share in self.weights.values()]),
        )
        return coalesce(try_element_at(lookup, category), lit(0.0))


def smoothed_margins() -> list[Margin]:
    """Return default margins that upweight small sources strongly, languages moderately and topics slightly."""
    return [
        Margin("source", exponent=0.5),
        Margin("lang", exponent=0.7),
        Margin("topic", None, 0.9, classify_topic()),
    ]


def _token_targets(
    cells: DataFrame, key: str, margin: Margin, budget: float
) -> DataFrame:
    """Compute each category's token target: its share of the budget, capped at its available tokens."""
    categories = cells.groupBy(key).agg(F.sum("tokens").alias("available"))
    weight = margin.weight(col(key), col("available"))
    total_weight = categories.agg(F.sum(weight)).first()[0] or 1.0
    return categories.select(
        key,
        least("available", weight * (budget / total_weight)).alias(f"goal_of_{key}"),
    )


def rake(
    documents: DataFrame,
    margins: Sequence[Margin],
    token_share: float,
    tokens: Column | None = None,
    *,
    tolerance: float = 1e-3,
    max_iterations: int = 50,
) -> DataFrame:
    """Fit rates to sample ``token_share`` of all tokens. Return each cell's categories, ``tokens`` and ``probability``.

    Sampling is without replacement, so probabilities are capped at 1; other cells in the same category
    compensate for a capped cell. A category smaller than its target is included in full, and the first
    margin takes precedence when targets conflict. Raking converges when an iteration changes at most
    ``tolerance`` of the sample. Null and negative token counts are treated as 0. Empty input yields no cells.
    """
    if not 0 < token_share <= 1:
        raise ValueError("The share of tokens must be above 0 and at most 1")
    keys = [f"part_{i}" for i in range(len(margins))]
    token_sum = F.sum(
        greatest((document_tokens() if tokens is None else tokens).cast("long"), lit(0))
    )
    category_cols = [margin.part().alias(key) for margin, key in zip(margins, keys)]
    totals = materialize(
        documents.groupBy(*category_cols).agg(token_sum.alias("tokens"))
    )
    budget = token_share * (totals.agg(F.sum("tokens")).first()[0] or 0)
    # Per-category lookup tables are no larger than the cell table, so one size check covers them all.
    can_broadcast = fits_broadcast(totals)

    def join_on_category(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
        if can_broadcast:
            return df.join(broadcast(lookup_df), key, "left")
        return materialize(
            join_lookup(df, materialize(lookup_df), [key], struct(*keys))
        )

    cells = (totals.coalesce(1) if can_broadcast else totals).withColumn(
        "rate", lit(float(token_share))
    )
    for key, margin in zip(keys, margins):
        cells = join_on_category(
            cells, _token_targets(totals, key, margin, budget), key
        )
    cells = materialize(cells)

    probability = least("rate", lit(1.0))
    expected_tokens = col("tokens") * probability
    for _ in range(max_iterations):
        cells = cells.withColumn("before", expected_tokens)
        for key in reversed(keys):
            factor = coalesce(
                try_divide(F.max(f"goal_of_{key}"), F.sum(expected_tokens)), lit(1.0)
            )
            cells = join_on_category(
                cells, cells.groupBy(key).agg(factor.alias("factor")), key
            )
            cells = cells.withColumn("rate", col("rate") * col("factor")).drop("factor")
        cells = materialize(cells)
        if (
            cells.agg(F.sum(F.abs(expected_tokens - col("before")))).first()[0] or 0
        ) <= tolerance * budget:
            break
    else:
        _log.warning(
            "Raking had not settled after %d sweeps; the targets may contradict each other",
            max_iterations,
        )
    margin_cols = [col(key).alias(margin.name) for key, margin in zip(keys, margins)]
    return cells.select(*margin_cols, "tokens", probability.alias("probability"))


def _with_probability(
    documents: DataFrame, margins: Sequence[Margin], cells: DataFrame
) -> tuple[DataFrame, str]:
    """Add each document's cell probability as a temporary column. Return the DataFrame and the column name."""
    keys = [unique_column_name(documents, f"part_{i}") for i in range(len(margins))]
    prob_col = unique_column_name(documents, "cell_probability")
    keyed_df = documents.withColumns(
        {key: margin.part() for key, margin in zip(keys, margins)}
    )
    return (
        join_lookup(
            keyed_df,
            cells.toDF(*keys, "tokens", prob_col).drop("tokens"),
            keys,
            "doc_id",
        ).drop(*keys),
        prob_col,
    )


def sample_documents(
    documents: DataFrame, margins: Sequence[Margin], cells: DataFrame, seed: int = 0
) -> DataFrame:
    """Add or replace the ``probability`` column from :func:`rake` and the boolean ``sampled`` column.

    Sampling depends only on the seed and ``doc_id``, so it is deterministic across retries, and rows with
    duplicate or null ids share one random value. Rows with no matching cell get probability 0.
    """
    joined_df, prob_col = _with_probability(documents, margins, cells)
    probability = coalesce(prob_col, lit(0.0))
    sample_cols = {
        "probability": probability,
        "sampled": random_uniform(seed, "mixture", "doc_id") < probability,
    }
    return joined_df.withColumns(sample_cols).drop(prob_col)


def mix(
    documents: DataFrame, margins: Sequence[Margin], token_share: float, seed: int = 0
) -> DataFrame:
    """Run raking and return the documents that :func:`sample_documents` would select, with columns unchanged."""
    joined_df, prob_col = _with_probability(
        documents, margins, rake(documents, margins, token_share)
    )
    return joined_df.filter(
        random_uniform(seed, "mixture", "doc_id") < col(prob_col)
    ).drop(prob_col)
