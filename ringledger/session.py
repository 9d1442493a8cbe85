"""Spark session setup, and helpers for managing scratch storage, caching and concurrent actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit
from pyspark.sql.types import StructType

from ringledger.sources import files

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site costs ten JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams and solvers repeatedly reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Compress cached blocks that spill to disk.
    "spark.rdd.compress": "true",
    # Tables are partitioned by date. Listing a few months of partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "200",
    # Streaming state grows with the number of calls, agents and customers, so keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Cached partitions become output files, so let AQE size them by data volume as it does for any other result.
_CACHE_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
_SETTINGS_LOCK = threading.Lock()

# With artifact isolation, generated classes would be recompiled for every observed write.
_COUNTING_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Query results don't depend on the default settings applied here."""
    builder = SparkSession.builder.appName("ringledger").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_child_session(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with its own temp views and the parent's config, overridden by ``settings``."""
    child_session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **(settings or {}),
    }.items() - child_session.conf.getAll.items():
        try:
            child_session.conf.set(name, value)
        except AnalysisException as error:
            # A streaming session formats the JVM options differently. They are application-wide, so skip them.
            if error.getCondition() != "CANNOT_MODIFY_CONFIG" or name in (
                settings or {}
            ):
                raise
    return child_session


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder that is accessible to all executors and is deleted when the application exits."""
    return files.make_temporary_folder(
        spark, _shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}"
    )


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _local_scratch_root()


@cache
def _local_scratch_root() -> str:
    """Return the fallback scratch root for local mode, where executors are threads on this machine."""
    return Path(tempfile.mkdtemp(prefix="ringledger-")).as_uri()


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty and can prune from the plan."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).filter(lit(False))


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate every row with a no-op write, to populate a cache or update streaming state."""
    rows.write.format("noop").mode("append").save()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    This avoids recomputation when it is reused. It also truncates the lineage, survives
    executor loss and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def materialize_temporarily(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on context exit so that micro-batches leave no files behind."""
    spark = rows.sparkSession
    with files.staging_folder(spark, _shared_folder(spark)) as folder:
        rows.write.parquet(f"{folder}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{folder}/rows")


class RowCounts:
    """Counts of the rows matching each named condition, observed during a write to avoid an extra scan."""

    def __init__(self, **conditions: Column):
        self._counts = [
            count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        self._observation = Observation()

    def watch(self, rows: DataFrame) -> DataFrame:
        """Attach the observation. Don't shuffle afterwards: only the final stage counts a retried task once."""
        # Observing makes a session unserializable, but Spark ML classifiers need to serialize the caller's session.
        # A union runs in the session of its left side, which moves the observation to a child session.
        child_session_df = empty_table(
            create_child_session(rows.sparkSession, _COUNTING_SETTINGS), rows.schema
        ).union(rows)
        return child_session_df.observe(self._observation, *self._counts)

    def get(self) -> dict[str, int]:
        """Return the counts by name, blocking until the observed DataFrame has been written."""
        return self._observation.get


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    with _SETTINGS_LOCK:
        original_settings = {name: spark.conf.get(name) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse and unpersist it on context exit. Lost cache blocks are recomputed."""
    with _override_settings(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
