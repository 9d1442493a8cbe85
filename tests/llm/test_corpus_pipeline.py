import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from ringledger.llm import queries
from ringledger.session import materialize
from tests.llm.samples import read_rows


def test_each_stage_processes_previous_stage_output(spark, small_dataset, tmp_path):
    corpus = read_rows(small_dataset, "documents")
    longest_doc = max(corpus, key=lambda row: len(row["text"]))
    extra_texts = {
        9001: None,
        9002: "404 - 17",
        9003: longest_doc["text"].replace(" ", "  "),
        9004: longest_doc["text"] + " And more.",
    }
    rows = (
        corpus
        + [
            {**longest_doc, "doc_id": doc_id, "text": text}
            for doc_id, text in extra_texts.items()
        ]
        + [longest_doc]
    )
    pq.write_table(
        pa.Table.from_pylist([{**row, "score": "mine"} for row in rows]),
        tmp_path / "documents.parquet",
    )

    docs_df = input_df = queries.read_table(spark, str(tmp_path), "documents")
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        ids_by_stage.append([row.doc_id for row in docs_df.select("doc_id").collect()])
    lang_filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, packed_ids = map(
        set, ids_by_stage
    )
    assert lang_filtered_ids == {row["doc_id"] for row in corpus} | {9003, 9004}
    assert (
        lang_filtered_ids > exact_dedup_ids > near_dedup_ids > mixed_ids == packed_ids
    )
    assert (
        exact_dedup_ids & set(extra_texts) == {9004}
        and not near_dedup_ids & set(extra_texts)
        and len(ids_by_stage[1]) == len(exact_dedup_ids)
    )
    assert (
        len(near_dedup_ids) > 0.85 * len(corpus)
        and 0.3 < len(mixed_ids) / len(near_dedup_ids) < 0.8
    )
