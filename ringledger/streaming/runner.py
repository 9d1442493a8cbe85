"""Start streaming queries that commit each micro-batch to the store exactly once."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ringledger.plans.upkeep import compact_small_files
from ringledger.session import force_evaluation
from ringledger.sources import files
from ringledger.sources.store import Store, Update

# Every batch adds a few small files to each table, so compact them at this interval.
BATCHES_PER_COMPACTION = 25


def start(
    writer: DataStreamWriter, checkpoint_dir: str, every: str | None
) -> StreamingQuery:
    """Start a query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` if none is given."""
    configured_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option("checkpointLocation", checkpoint_dir).start()


def stream_into(
    store: Store,
    name: str,
    rows: DataFrame,
    process_batch: Callable[[Update, DataFrame], None],
    table_schemas: Mapping[str, StructType],
    every: str | None,
    before_compaction: Callable[[Update], None] = lambda update: None,
) -> StreamingQuery:
    """Apply each micro-batch to the store in one transaction, resuming from the stream's checkpoint.

    The batch ID is committed with the batch's changes. If the job stops after that commit but before
    Spark checkpoints the batch, it is replayed on restart and skipped. The tables in ``table_schemas``
    are created up front, so they can be read before any data arrives.
    ``before_compaction`` runs before each small-file compaction and can consolidate the appended rows.
    """
    checkpoint = f"{store.location}/_checkpoints/{name}"
    if name in store.snapshot().stream_batches and not files.exists(
        store.spark, checkpoint
    ):
        raise FileNotFoundError(
            f"The store holds batches of {name}, but their checkpoint {checkpoint} is gone"
        )
    store.require(table_schemas)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.snapshot().stream_batches.get(name, -1):
            # Spark saves any streaming state for a batch only when the batch is evaluated.
            force_evaluation(batch_df)
            return
        with store.update() as update:
            process_batch(update, batch_df)
            update.stream_batches[name] = batch_id
            if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                before_compaction(update)
                compact_small_files(update)

    return start(
        rows.writeStream.outputMode("update").foreachBatch(commit_batch),
        checkpoint,
        every,
    )
