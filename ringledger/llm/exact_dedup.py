"""Find exact duplicates with an extendible hash index (Fagin et al., 1979) on shared storage, using only built-ins.

Each text is hashed to a *key*. The *directory* maps a key's leading bits to a *bucket*, so each bucket
covers a key range. While a bucket exceeds capacity, the directory doubles and that bucket splits on the
next bit. Each bucket is then shuffled to a single task, which sorts each key's texts into a collision
*chain* with one *link* per distinct byte sequence, so hash collisions never merge different texts.

Bucket splits cannot separate duplicates of the same text. Hot keys are instead salted into overflow
partitions (*lanes*) that are processed independently. Only each link's first text is compared across lanes.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    least,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from ringledger.llm.columns import to_valid_text
from ringledger.llm.groups import (
    repartition_by_size,
    with_group_totals,
    apply_dedup_decisions,
)
from ringledger.operators.joins import broadcast_if_small, join_lookup
from ringledger.operators.skew import get_shuffle_partitions
from ringledger.session import materialize, create_scratch_folder

KEY_BITS = 62
BUCKET_BYTES = 256 * 2**20

_ROW_OVERHEAD_BYTES = 64
_LANES_PER_BUCKET = 4
_MOST_NAMED_BUCKETS = 64
_LINK = ("key", "lane", "link")


def normalize_whitespace(text: Column | str = "text") -> Column:
    """Collapse each run of ASCII whitespace to a single space, without trimming. Nulls become empty strings."""
    return regexp_replace(to_valid_text(text), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def _with_hash_key(documents: DataFrame, key_bits: int) -> DataFrame:
    texts = documents.select(
        "doc_id", normalize_whitespace().cast("binary").alias("content")
    )
    return texts.withColumn(
        "key", shiftrightunsigned(xxhash64("content"), 64 - key_bits)
    )


def _slot(depth: int, key_bits: int) -> Column:
    return shiftright("key", key_bits - depth).alias("slot")


def _bucket(depth: int) -> Column:
    """Compute the bucket ID: the slot's first ``local_depth`` bits, with a leading 1 to encode the prefix length."""
    return call_function(
        "shiftright", col("slot") + 2**depth, depth - col("local_depth")
    )


def _grow_directory(
    key_loads: DataFrame, depth: int, capacity: int, key_bits: int
) -> tuple[DataFrame, int]:
    """Double the directory from ``depth`` until each bucket's ``load`` fits. Return it and its global depth."""
    directory = key_loads.sparkSession.range(2**depth).select(
        col("id").alias("slot"), lit(depth).alias("local_depth")
    )
    bucket_load = F.sum(coalesce("load", lit(0))).over(Window.partitionBy("bucket"))
    while True:
        slot_loads = key_loads.groupBy(_slot(depth, key_bits)).agg(
            F.sum("load").alias("load")
        )
        directory = directory.withColumn("bucket", _bucket(depth)).join(
            slot_loads, "slot", "left"
        )
        directory = materialize(
            directory.withColumn("overfull", bucket_load > capacity)
        )
        if depth == key_bits or not directory.filter("overfull").count():
            return directory.select("slot", "bucket", "local_depth"), depth
        directory = directory.select(
            explode(array(col("slot") * 2, col("slot") * 2 + 1)).alias("slot"),
            (col("local_depth") + col("overfull").cast("int")).alias("local_depth"),
        )
        depth = depth + 1


def _assign_buckets(
    keyed_df: DataFrame, directory: DataFrame, depth: int, key_bits: int, spread_by: str
) -> DataFrame:
    """Add a ``bucket`` column by looking up each row's key in the directory."""
    return join_lookup(
        keyed_df.select("*", _slot(depth, key_bits)),
        directory.select("slot", "bucket"),
        ["slot"],
        spread_by,
    )


def _build_collision_chains(bucketed_df: DataFrame, min_partitions: int) -> DataFrame:
    """Number the distinct texts (links) per key and lane by comparing bytes, and add each link's min ID and size."""
    chain_window = Window.partitionBy("bucket", "lane", "key")
    content_window = chain_window.orderBy("content", asc_nulls_last("doc_id"))
    link_window = Window.partitionBy("bucket", *_LINK)
    is_link_start = ~lag("content").over(content_window).eqNullSafe(col("content"))
    return (
        repartition_by_size(bucketed_df, min_partitions, "bucket", "lane")
        .withColumns(
            {"opens_link": is_link_start, "place": row_number().over(content_window)}
        )
        .withColumn("text_sha256", sha2("content", 256))
        .withColumn(
            "content", when(col("opens_link") & (col("lanes") > 1), col("content"))
        )
        .withColumn("link", count_if("opens_link").over(chain_window.orderBy("place")))
        .withColumns(
            {
                "keep_id": F.min("doc_id").over(link_window),
                "group_size": count("*").over(link_window),
            }
        )
        .select(
            "bucket",
            *_LINK,
            "doc_id",
            "opens_link",
            "keep_id",
            "group_size",
            "text_sha256",
            "content",
        )
    )


def _merge_overflow_partitions(entries: DataFrame) -> DataFrame:
    """For each link in an overflow partition, compute the min ID and total size of all links with the same content."""
    aggregations = {
        "overall_keep_id": F.min("keep_id"),
        "overall_size": F.sum("group_size"),
    }
    representatives = entries.filter(col("content").isNotNull())
    return with_group_totals(
        representatives, ["key", "content"], "lane", **aggregations
    ).select(*_LINK, *aggregations)


@dataclass(frozen=True)
class HashIndex:
    """A hash index stored in a shared folder as the Parquet tables ``directory``, ``buckets`` and ``overflow``."""

    spark: SparkSession
    folder: str
    key_bits: int = KEY_BITS

    def table(self, name: str) -> DataFrame:
        """Read an index table by name."""
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each indexed row.

        Each duplicate group keeps exactly one row, the one with the smallest ID, even if entire rows are
        duplicated. Null IDs sort last.
        """
        entries = join_lookup(
            self.table("buckets"), self.table("overflow"), _LINK, "doc_id"
        )
        keep_id = coalesce("overall_keep_id", "keep_id")
        return entries.select(
            "doc_id",
            keep_id.alias("keep_id"),
            coalesce("overall_size", "group_size").alias("group_size"),
            (col("opens_link") & keep_id.eqNullSafe(col("doc_id"))).alias("kept"),
            "text_sha256",
        )

    def chains(self, keys: DataFrame) -> DataFrame:
        """Look up the buckets for the given keys and return the first entry of each link in their collision chains.

        Bucket files are sorted, so a lookup of a few buckets can skip the other buckets' row groups and pages.
        """
        directory = self.table("directory")
        depth = directory.agg(F.max("local_depth")).first()[0]
        lookup_keys = materialize(
            _assign_buckets(
                keys.select("key").distinct(), directory, depth, self.key_bits, "key"
            ).drop("slot")
        )
        representatives = self.table("buckets").filter("opens_link")
        buckets = lookup_keys.select("bucket").distinct()
        if buckets.count() <= _MOST_NAMED_BUCKETS:
            # Use OR predicates because Spark would push a long IN list down to Parquet as a single range.
            representatives = representatives.filter(
                reduce(
                    or_,
                    [col("bucket") == row[0] for row in buckets.collect()],
                    lit(False),
                )
            )
        return representatives.join(
            broadcast_if_small(lookup_keys), ["bucket", "key"], "semi"
        )

    def find(self, new_documents: DataFrame, indexed_documents: DataFrame) -> DataFrame:
        """Return each new document's ``doc_id`` and the ``keep_id`` of its indexed duplicate, or null if none.

        The index is not a text store, so the content for matching keys is fetched from ``indexed_documents``.
        """
        probes = _with_hash_key(new_documents, self.key_bits)
        candidates = indexed_documents.join(
            broadcast_if_small(materialize(self.chains(probes).select("doc_id"))),
            "doc_id",
            "semi",
        )
        keep_ids = (
            _with_hash_key(candidates, self.key_bits)
            .groupBy("key", "content")
            .agg(F.min("doc_id").alias("keep_id"))
        )
        return join_lookup(
            probes, materialize(keep_ids), ["key", "content"], "doc_id"
        ).select("doc_id", "keep_id")


def build_index(
    documents: DataFrame,
    folder: str | None = None,
    *,
    bucket_bytes: int = BUCKET_BYTES,
    key_bits: int = KEY_BITS,
) -> HashIndex:
    """Index each row's full text after :func:`normalize_whitespace`, in a new folder (scratch space by default).

    Texts are read twice and shuffled once. Buckets are capped at roughly ``bucket_bytes``, or less if
    that size would leave shuffle partitions idle. Other columns are ignored, and empty input produces
    an empty index.
    """
    spark = documents.sparkSession
    index = HashIndex(spark, folder or create_scratch_folder(spark, "index"), key_bits)
    keyed_df = _with_hash_key(documents, key_bits)
    size_bytes = F.sum(octet_length("content") + _ROW_OVERHEAD_BYTES)
    key_stats = materialize(
        keyed_df.groupBy("key").agg(size_bytes.alias("size"), count("*").alias("rows"))
    )
    total_bytes = key_stats.agg(F.sum("size")).first()[0] or 0
    lane_bytes = max(
        1,
        min(bucket_bytes, total_bytes // get_shuffle_partitions(keyed_df))
        // _LANES_PER_BUCKET,
    )
    capacity = lane_bytes * _LANES_PER_BUCKET

    # At any smaller depth, the average bucket would hold at least twice its capacity.
    min_depth = min(key_bits, int(math.log2(max(1, total_bytes / capacity))))
    key_loads = key_stats.select("key", least("size", lit(lane_bytes)).alias("load"))
    directory, depth = _grow_directory(key_loads, min_depth, capacity, key_bits)
    directory.write.parquet(f"{index.folder}/directory")

    num_salts = least("rows", ceil(col("size") / lane_bytes))
    bucketed_df = _assign_buckets(keyed_df, directory, depth, key_bits, "doc_id")
    bucketed_df = join_lookup(
        bucketed_df,
        key_stats.filter(num_salts > 1).select("key", num_salts.alias("lanes")),
        ["key"],
        "doc_id",
    )
    bucketed_df = bucketed_df.withColumn(
        "lane", pmod(xxhash64("doc_id"), coalesce("lanes", lit(1)))
    )
    _build_collision_chains(bucketed_df, total_bytes // bucket_bytes).write.parquet(
        f"{index.folder}/buckets"
    )
    _merge_overflow_partitions(index.table("buckets")).write.parquet(
        f"{index.folder}/overflow"
    )
    return index


def drop_exact_copies(documents: DataFrame) -> DataFrame:
    """Drop exact duplicates as determined by :meth:`HashIndex.groups`, leaving all columns unchanged."""
    return apply_dedup_decisions(documents, build_index(documents).groups())
