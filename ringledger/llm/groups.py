"""Skew-tolerant operations on document groups, where a single group may contain a large share of all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    stack,
    when,
    xxhash64,
)

from ringledger.operators.joins import broadcast_if_small
from ringledger.operators.skew import get_shuffle_partitions
from ringledger.session import materialize


def repartition_by_size(rows: DataFrame, min_partitions: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, using ``min_partitions`` if it exceeds the configured shuffle partition count."""
    return (
        rows.repartition(min_partitions, *keys)
        if min_partitions > get_shuffle_partitions(rows)
        else rows.repartition(*keys)
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], spread_by: Column | str, **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to every row. The grouping keys must not be null.

    Aggregates are combined map-side. The join back is salted by ``spread_by``, and each group's aggregates
    are replicated only to the salts it uses, so hot keys do not need to be detected up front.
    """
    salted_df = rows.withColumn(
        "_salt", pmod(xxhash64(spread_by), lit(get_shuffle_partitions(rows)))
    )
    aggregated_df = salted_df.groupBy(*keys).agg(
        collect_set("_salt").alias("_salt"),
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return salted_df.join(
        aggregated_df.withColumn("_salt", explode("_salt")), [*keys, "_salt"]
    ).drop("_salt")


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in the id pairs to its component's minimum id (``class_id``), omitting self-mappings.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until the graph is a star forest. The
    edge count never grows, and the edges are materialized to shared storage after each iteration.
    """
    edges = materialize(_canonicalize_edges(pairs))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("doc_id", "class_id")


def _canonicalize_edges(pairs: DataFrame) -> DataFrame:
    edges = pairs.select(
        greatest(*pairs.columns).alias("high"), least(*pairs.columns).alias("low")
    )
    return edges.filter(col("high") != col("low")).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency_df = with_group_totals(
        _symmetrize_edges(edges), ["node"], "neighbour", smallest=F.min("neighbour")
    )
    larger_df = adjacency_df.filter(col("neighbour") > col("node"))
    return larger_df.select(
        col("neighbour").alias("high"), least("node", "smallest").alias("low")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    adjacency_df = with_group_totals(edges, ["high"], "low", smallest=F.min("low"))
    source_node = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return _canonicalize_edges(
        adjacency_df.select(source_node.alias("moved"), "smallest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("smallest"), count("*").alias("all"))
    )
    return not nodes.filter((col("smallest") < col("node")) & (col("all") > 1)).count()


def apply_dedup_decisions(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return documents with any ``kept`` decision or no decision, deduplicated on ``doc_id`` and ``text``."""
    decisions_by_id = decisions.groupBy("doc_id").agg(bool_or("kept").alias("kept"))
    dropped = materialize(decisions_by_id.filter(~col("kept")).select("doc_id"))
    remaining = documents.join(
        broadcast_if_small(dropped),
        documents["doc_id"].eqNullSafe(dropped["doc_id"]),
        "anti",
    )
    # Check the ids first to avoid shuffling the text column when there are no duplicates.
    duplicate_id_count = (
        documents.groupBy("doc_id").count().filter(col("count") > 1).count()
    )
    return (
        remaining.dropDuplicates(["doc_id", "text"])
        if duplicate_id_count
        else remaining
    )
