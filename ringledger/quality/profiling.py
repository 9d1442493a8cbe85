"""Source data profiling, to expose issues that a single rejection reason per record hides."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrays_zip,
    col,
    concat_ws,
    count,
    desc,
    element_at,
    explode,
    inline,
    inline_outer,
    length,
    lit,
    reverse,
    sha2,
    struct,
    when,
)

from ringledger.functions import json_text
from ringledger.functions.measures import sums
from ringledger.functions.times import utc_clock
from ringledger.operators.dedup import find_duplicate_rows
from ringledger.operators.ordering import top_n_per_key
from ringledger.operators.skew import (
    find_hot_keys,
    repartition_if_few_files,
    with_key_aggregates,
)
from ringledger.operators.validation import FIELD_CHECKS, is_malformed
from ringledger.schema import RECORD_FIELDS
from ringledger.session import materialize
from ringledger.sources.json_records import deduplicate_messages


def _unpivot_fields(records: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Unpivot to one row per record and field, with columns ``field_name``, ``value`` and ``is_invalid``."""
    field_structs = [
        struct(
            lit(field).alias("field_name"),
            col(field).alias("value"),
            (is_malformed(field) if field in FIELD_CHECKS else lit(False)).alias(
                "is_invalid"
            ),
        )
        for field in fields
    ]
    return records.select(inline(array(*field_structs)))


def field_profile(records: DataFrame) -> DataFrame:
    """Profile each field: null, empty and invalid row counts, distinct value count and maximum length."""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    value_counts = (
        _unpivot_fields(records, RECORD_FIELDS)
        .groupBy("field_name", "value", "is_invalid")
        .count()
    )
    count_exprs = {
        "null_rows": count_rows_where(col("value").isNull()),
        "empty_rows": count_rows_where(col("value") == ""),
        "invalid_rows": count_rows_where(col("is_invalid")),
        "distinct_values": count("value"),
    }
    profile = value_counts.groupBy("field_name").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.max(length("value")).alias("max_length"),
    )
    one_row = records.sparkSession.range(1, numPartitions=1)
    fields = one_row.select(explode(lit(list(RECORD_FIELDS))).alias("field_name"))
    return fields.join(profile, "field_name", "left").fillna(
        0, subset=list(count_exprs)
    )


def top_invalid_values(records: DataFrame, values: int = 10) -> DataFrame:
    """Return the most frequent invalid values of each validated field, to prioritize upstream fixes."""
    invalid = _unpivot_fields(records, tuple(FIELD_CHECKS)).filter("is_invalid")
    counts = invalid.groupBy("field_name", col("value").alias("bad_value")).agg(
        count("*").alias("records")
    )
    top_values = top_n_per_key(
        counts, ["field_name"], [desc("records"), desc("bad_value")], values
    )
    return top_values.select("field_name", "place", "bad_value", "records")


def duplicate_conflicts(records: DataFrame) -> DataFrame:
    """Return the record count, distinct version count and conflicting fields for each duplicate call id."""
    value_fields = [field for field in RECORD_FIELDS if field != "call_id"]
    # Most ids are unique. Filtering them out first shrinks the input to the two full-record aggregations.
    keyed_records = records.filter(col("call_id").isNotNull())
    is_hot_key = find_hot_keys(keyed_records, ["call_id"])
    with_counts = with_key_aggregates(
        keyed_records,
        ["call_id"],
        {"of_id": count("*")},
        is_hot_key,
        spread_by="ingest_seq",
    )
    versions = (
        with_counts.filter(col("of_id") > 1)
        .groupBy(*RECORD_FIELDS)
        .agg(count("*").alias("records"))
    )

    def has_conflict(field: str) -> Column:
        is_partially_null = count(field).between(1, count("*") - 1)
        return is_partially_null | (F.min(field) != F.max(field))

    return versions.groupBy("call_id").agg(
        *sums("records"),
        count("*").alias("versions"),
        concat_ws(
            ",", *(when(has_conflict(field), field) for field in value_fields)
        ).alias("differing_fields"),
    )


def find_resent_files(call_files: DataFrame) -> DataFrame:
    """Find duplicate files by content hash, regardless of file name, along with the original file's id.

    ``has_records`` distinguishes a resent batch, which starts with an array containing an object, from
    a repeated empty body or error message.
    """
    has_records = col("body").rlike(r"\A\s*+\[[^{]*+\{").alias("has_records")
    files_with_body = call_files.filter(col("body").isNotNull())
    digests = materialize(
        files_with_body.select(
            "file_id", "file_name", has_records, sha2("body", 256).alias("digest")
        )
    )
    return find_duplicate_rows(
        digests, ["digest"], "file_id", original="first_file_id"
    ).drop("digest")


def _count_record_schemas(json_objects: DataFrame, source: str) -> DataFrame:
    """Count records per schema (lists of keys and types). Source schemas rarely vary, so the result is small."""
    return json_objects.groupBy(
        lit(source).alias("source_table"),
        json_text.member_keys(col("text")).alias("keys"),
        json_text.member_types(col("outline")).alias("types"),
    ).agg(count("*").alias("records"), F.min("received_at").alias("received_at"))


def schema_drift(call_files: DataFrame, call_feed: DataFrame) -> DataFrame:
    """Report each source's top-level keys and JSON types, with record counts and first-seen dates."""
    body = col("body")
    file_objects = (
        repartition_if_few_files(call_files, "file_id")
        .withColumns(
            {
                "text": json_text.array_objects(body),
                "outline": json_text.element_skeletons(body),
            }
        )
        .select("received_at", inline_outer(arrays_zip("text", "outline")))
    )
    feed_objects = deduplicate_messages(call_feed).withColumns(
        {
            "text": json_text.compact_json_object(col("payload")),
            "outline": json_text.json_skeleton(col("payload")),
        }
    )
    schema_counts = _count_record_schemas(file_objects, "call_files").unionByName(
        _count_record_schemas(feed_objects, "call_feed")
    )

    key = col("json_key")
    last_type = element_at("types", -array_position(reverse("keys"), key).cast("int"))
    return (
        schema_counts.withColumn("json_key", explode(array_distinct("keys")))
        .groupBy("source_table", "json_key", last_type.alias("json_type"))
        .agg(
            *sums("records"),
            key.isin(*RECORD_FIELDS).alias("is_expected"),
            utc_clock(F.min("received_at")).cast("date").alias("first_seen"),
        )
    )
