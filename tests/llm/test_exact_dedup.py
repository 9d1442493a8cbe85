import hashlib
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ringledger.llm import exact_dedup, queries
from tests.comparing import sort_rows, rows
from tests.llm.samples import make_documents_df, get_physical_plan, generate_text

LONG_TEXT = generate_text(0, 200_000)
EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, " "),
        (4, "\t\r\n "),
        (5, "a b"),
        (6, "a \x0b\x0c b"),
        (7, "a b "),
        (8, "A b"),
    ],
    *[
        (9, "a\xa0b"),
        (10, "twice"),
        (10, "twice"),
        (None, "twice"),
        (None, "no id"),
        (-4, LONG_TEXT),
        (11, LONG_TEXT + "."),
    ],
    (12, LONG_TEXT.replace(" ", "\n")),
]
SKEWED_ROWS = [(i, generate_text(0 if i % 3 == 0 else i % 250, 12)) for i in range(600)]


def brute_force_dedup(input_rows):
    groups = defaultdict(list)
    for doc_id, text in input_rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = []
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), i == 0, digest) for i, doc_id in enumerate(ids)
        ]
    return sort_rows(expected)


@pytest.fixture(scope="module")
def skewed_index(spark):
    return exact_dedup.build_index(
        make_documents_df(spark, SKEWED_ROWS), bucket_bytes=4000
    )


def test_duplicate_groups_match_reference_sql(spark, medium_dataset):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dataset}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_COPY_GROUPS_SQL).fetchall()
    assert rows(queries.exact_duplicate_groups(spark, medium_dataset)) == sort_rows(
        expected
    )


def test_hash_collisions_are_chained_and_resolved_by_byte_comparison(spark):
    input_rows = EDGE_CASE_ROWS + [(100 + doc_id, text) for doc_id, text in SKEWED_ROWS]
    index = exact_dedup.build_index(make_documents_df(spark, input_rows), key_bits=2)
    assert sorted(rows(index.groups()), key=repr) == sorted(
        brute_force_dedup(input_rows), key=repr
    )
    assert index.table("buckets").agg(F.max("link")).first()[0] > 1


def test_oversized_buckets_split_and_hot_key_is_spread_across_lanes(skewed_index):
    assert rows(skewed_index.groups()) == brute_force_dedup(SKEWED_ROWS)
    directory = skewed_index.table("directory").collect()
    global_depth = max(slot.local_depth for slot in directory)
    assert sorted(slot.slot for slot in directory) == list(range(2**global_depth))
    for slot in directory:
        assert sum(other.bucket == slot.bucket for other in directory) == 2 ** (
            global_depth - slot.local_depth
        )
    assert (
        max(
            row["count"]
            for row in skewed_index.table("buckets")
            .groupBy("bucket", "lane")
            .count()
            .collect()
        )
        < 50
    )


def test_find_matches_new_documents_against_index(spark, skewed_index):
    new_docs_df = make_documents_df(
        spark,
        [
            (900, generate_text(0, 12).replace(" ", "  ")),
            (901, generate_text(7, 12)),
            (902, "new"),
            (903, None),
        ],
    )
    matches_df = skewed_index.find(new_docs_df, make_documents_df(spark, SKEWED_ROWS))
    assert dict(rows(matches_df)) == {900: 0, 901: 7, 902: None, 903: None}


@pytest.mark.parametrize("named_buckets", [0, 64])
def test_directory_lookup_returns_chain_for_every_key(
    skewed_index, monkeypatch, named_buckets
):
    monkeypatch.setattr(exact_dedup, "_MOST_NAMED_BUCKETS", named_buckets)
    entries_df = skewed_index.table("buckets")
    assert rows(skewed_index.chains(entries_df), "doc_id") == rows(
        entries_df.filter("opens_link"), "doc_id"
    )
    assert skewed_index.chains(entries_df.filter("doc_id < 0")).count() == 0
    single_chain_df = skewed_index.chains(entries_df.filter("doc_id = 7"))
    assert rows(single_chain_df, "doc_id") == [(7,)]
    assert bool(
        re.search(
            r"DataFilters: .*\(bucket#\d+L = \d+\)", get_physical_plan(single_chain_df)
        )
    ) == bool(named_buckets)


def test_index_partition_count_scales_with_corpus_size(spark, skewed_index):
    assert len(skewed_index.table("buckets").inputFiles()) > 3 * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_dedup_preserves_columns_with_conflicting_names(spark, large_data_plans):
    conflicting_columns = dict.fromkeys(
        ("key", "kept", "content", "_salt"), lit("mine")
    )
    input_df = make_documents_df(
        spark, [(2, "a  b"), (1, "a\nb"), (3, "c"), (3, "c"), (4, None)]
    ).withColumns(conflicting_columns)
    deduped_df = exact_dedup.drop_exact_copies(input_df)
    assert deduped_df.columns == input_df.columns
    assert rows(deduped_df, "doc_id", "text", "kept") == [
        (1, "a\nb", "mine"),
        (3, "c", "mine"),
        (4, None, "mine"),
    ]


def test_dedup_handles_empty_input(spark):
    assert exact_dedup.drop_exact_copies(make_documents_df(spark, [])).count() == 0
