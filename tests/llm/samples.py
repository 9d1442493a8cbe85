"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def table(spark, rows, schema):
    """Create a DataFrame from tuples, padding missing trailing columns with nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_documents_df(spark, rows):
    return table(spark, rows, DOCUMENTS_SCHEMA)


def read_rows(dataset_dir, table_name):
    return pq.read_table(f"{dataset_dir}/{table_name}.parquet").to_pylist()


def generate_words(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    ]


def generate_text(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    return " ".join(generate_words(seed, num_words, alphabet))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
