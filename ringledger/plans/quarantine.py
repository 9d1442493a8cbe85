"""Split raw input into accepted and quarantined records, and recover those with only formatting errors.

These jobs keep records in their raw form, for teams that forward them downstream rather than load them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from ringledger.operators.enrichment import cast_record_types
from ringledger.operators.repair import normalize_formatting
from ringledger.operators.validation import (
    ARRIVAL_ORDER,
    filter_accepted,
    filter_rejected,
    validate,
)
from ringledger.plans.load import UNREADABLE_FILES
from ringledger.schema import BAD_TYPE, RECORD_FIELDS
from ringledger.session import cached, run_concurrently
from ringledger.sources import json_records
from ringledger.sources.store import Store

ACCEPTED_RECORDS = "accepted_records"
QUARANTINE = "quarantine"
REPLAYED_RECORDS = "replayed_records"
FILE_RECORDS = "file_records"
MESSAGE_RECORDS = "message_records"
UNREADABLE_MESSAGES = "unreadable_messages"


def stage_files(store: Store, input_folder: str) -> None:
    """Stage a folder of JSON array files into the ``file_records`` and ``unreadable_files`` tables."""
    records, unreadable = json_records.read_folder(store.spark, input_folder)
    with store.update() as update:
        update.replace(FILE_RECORDS, records.hint("rebalance"))
        update.append(UNREADABLE_FILES, unreadable)


def stage_messages(store: Store, messages: DataFrame) -> None:
    """Parse JSON messages into the typed ``message_records`` table, saving failures as is to ``unreadable_messages``."""
    parsed = json_records.parse_messages(json_records.deduplicate_messages(messages))
    with store.update() as update, cached(parsed):
        update.replace(
            MESSAGE_RECORDS,
            cast_record_types(parsed).select(
                "message_id", "is_readable", *RECORD_FIELDS
            ),
        )
        update.append(
            UNREADABLE_MESSAGES,
            parsed.filter(~col("is_readable")).select(*messages.columns),
        )


def split_batch(
    store: Store, records: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
) -> None:
    """Validate a batch and write each record, unmodified, to either ``accepted_records`` or ``quarantine``."""
    with store.update() as update, cached(validate(records, order)) as validated:
        update.replace(ACCEPTED_RECORDS, filter_accepted(validated))
        update.replace(QUARANTINE, filter_rejected(validated))


def replay_repaired(store: Store, order: Sequence[str] = ARRIVAL_ORDER) -> None:
    """Normalize the formatting of quarantined ``bad_type`` records and revalidate them.

    Recovered records are appended to ``accepted_records``; ids already in that table count as duplicates.
    The rest stay quarantined with their original values and an updated reason. ``replayed_records`` holds
    every repaired record and its validation result.
    """
    with store.update() as update:
        quarantine = update.read(QUARANTINE)
        is_candidate = col("reason") == BAD_TYPE
        candidates = quarantine.filter(is_candidate).drop("reason")
        repaired = normalize_formatting(
            candidates.withColumn("original", struct(*candidates.columns))
        )
        replayed = update.replace(
            REPLAYED_RECORDS,
            validate(repaired, order, taken=update.read(ACCEPTED_RECORDS)),
        )
        remaining = quarantine.filter(~is_candidate).unionByName(
            filter_rejected(replayed).select("original.*", "reason")
        )
        run_concurrently(
            store.spark,
            lambda: update.append(
                ACCEPTED_RECORDS, filter_accepted(replayed).drop("original")
            ),
            lambda: update.replace(QUARANTINE, remaining),
        )
