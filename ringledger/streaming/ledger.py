"""Stateful validation and deduplication across micro-batches.

Spark's keyed state holds each call ID's *claim*: the position of its first well-formed record. Each batch
includes the claims for its own IDs and is deduplicated against them by the same rule as a batch load,
so the cost of a batch doesn't depend on the number of previous batches.

A stream also writes a *ledger*: each record's position, call ID, validation result and the data to retract it.
The ledger is read only when a record is accepted out of order, and only from that position onward. An entry found
there with the same ID is *superseded*: it is marked as a duplicate, and the stream retracts its effects.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when

from ringledger.operators.joins import join_lookup, prefilter_by_keys
from ringledger.operators.validation import (
    filter_accepted,
    mark_duplicates,
    record_error_reason,
)
from ringledger.schema import BAD_TYPE, DUPLICATE, UNREADABLE
from ringledger.session import cached, materialize
from ringledger.sources.json_records import parse_messages
from ringledger.sources.store import Update


@dataclass(frozen=True, eq=False)
class ValidationResults:
    """A batch's records with their ``reason``, and any superseded ledger entries with their previous ``reason``."""

    arrivals: DataFrame
    overturned: DataFrame | None

    def changes(self, *columns: str) -> DataFrame:
        """Return deltas for incremental counts: ``weight`` is 1 for each new result and -1 for each retraction."""
        additions = self.arrivals.select(*columns, "reason", lit(1).alias("weight"))
        if self.overturned is None:
            return additions
        retractions = self.overturned.select(*columns, "reason", lit(-1))
        return additions.union(retractions).union(
            self.overturned.select(*columns, lit(DUPLICATE), lit(1))
        )


def _can_be_duplicate() -> Column:
    return col("reason").isNull() | (col("reason") == BAD_TYPE)


@dataclass(frozen=True)
class Ledger:
    """A ledger's table name, its ordering columns, and the extra columns needed to retract a record."""

    table: str
    order: Sequence[str]
    remember: Sequence[str] = ()
    has_redeliveries: bool = False

    @property
    def columns(self) -> list[str]:
        return [*self.order, "call_id", *self.remember, "reason"]

    def with_claims(self, validated: DataFrame) -> DataFrame:
        """Drop any redeliveries from a stream with record-level errors in ``reason``, and add ``is_claim`` rows."""
        first_position = F.min(when(col("reason").isNull(), struct(*self.order))).alias(
            "first"
        )
        by_id = validated.groupBy(
            when(_can_be_duplicate(), col("call_id")).alias("call_id")
        ).agg(first_position)
        claims = by_id.filter(col("first").isNotNull()).select(
            "call_id", "first.*", lit(True).alias("is_claim")
        )
        records = (
            validated.dropDuplicates(list(self.order))
            if self.has_redeliveries
            else validated
        )
        return records.withColumn("is_claim", lit(False)).unionByName(
            claims, allowMissingColumns=True
        )

    @contextmanager
    def judge(
        self, update: Update, batch_df: DataFrame, existing_ids: DataFrame | None = None
    ) -> Iterator[ValidationResults]:
        """Mark duplicates in a cached :meth:`with_claims` batch and log it. ``existing_ids`` count as accepted first."""
        if existing_ids is not None:
            (existing_ids,) = prefilter_by_keys(
                batch_df.select("call_id"), existing_ids
            )
        marked_df = mark_duplicates(batch_df, self.order, existing_ids)
        with cached(marked_df.filter(~col("is_claim")).drop("is_claim")) as records:
            superseded = self._overturn(update, records)
            update.append(self.table, records.select(*self.columns))
            yield ValidationResults(records, superseded)

    def _overturn(self, update: Update, records: DataFrame) -> DataFrame | None:
        """Advance the stream's high-water mark, and mark entries superseded by late records as duplicates."""
        position = struct(*self.order)
        saved_mark = update.stream_marks.get(self.table)
        high_water_mark = (
            struct(*map(lit, saved_mark)) if saved_mark else lit(None)
        ).cast(records.select(*self.order).schema.toNullable())
        is_late = col("reason").isNull() & (position < high_water_mark)
        min_late_position, new_mark = records.agg(
            F.min(when(is_late, position)), greatest(F.max(position), high_water_mark)
        ).first()
        update.stream_marks[self.table] = list(new_mark or ())
        if min_late_position is None:
            return None

        entries = update.read(self.table).filter(_can_be_duplicate())
        if min_late_position[0] is not None:
            # Unlike a comparison of position structs, this predicate lets the scan skip older ledger files.
            entries = entries.filter(col(self.order[0]) >= min_late_position[0])
        late_columns = [f"late_{name}" for name in self.order]
        late_records = (
            filter_accepted(records)
            .filter(position < high_water_mark)
            .select("call_id", *self.order)
            .toDF("call_id", *late_columns)
        )
        late_position = struct(
            *(
                col(name).alias(original)
                for name, original in zip(late_columns, self.order)
            )
        )
        matched = join_lookup(
            entries, late_records, ["call_id"], spread_by=position
        ).dropna(subset=late_columns[-1])
        superseded = materialize(
            matched.filter(late_position < position).select(*self.columns)
        )
        if not superseded.count():
            return None
        mark_as_duplicates(update, self.table, superseded.select(*self.order))
        return superseded


def mark_as_duplicates(update: Update, table: str, keys_df: DataFrame) -> None:
    """Set ``reason`` to ``duplicate`` for the table rows that match ``keys_df``."""
    match = update.match(table, keys_df)
    update.substitute(match, match.rows.withColumn("reason", lit(DUPLICATE)))


def check_messages(messages: DataFrame) -> DataFrame:
    """Parse messages into record fields and set ``reason`` to any record-level validation error."""
    reason = when(col("is_readable"), record_error_reason()).otherwise(UNREADABLE)
    return parse_messages(messages).withColumn("reason", reason).drop("is_readable")
