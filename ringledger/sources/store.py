"""A store of named Parquet tables with atomic multi-table commits.

Overwriting a Parquet directory deletes the old rows before the new ones are durable, and two
directories can't be updated atomically. A job therefore writes to new directories, then commits a
small versioned manifest that lists the paths of each table. Readers use the latest manifest, so a
failed job exposes no partial writes and needs no cleanup before a restart.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_replace
from pyspark.sql.types import StructType

from ringledger.operators.joins import broadcast_if_small
from ringledger.session import RowCounts, empty_table
from ringledger.sources import files

PARTITION_COLUMN = "store_part"
FOLDER_COLUMN = "store_folder"


class ConcurrentUpdateError(RuntimeError):
    """Another job committed first. None of this job's changes are visible, so it can be retried."""


@dataclass(frozen=True, eq=False)
class RowMatch:
    """A table's matched rows, the manifest paths that contain them, and the unmatched rows in those paths."""

    table: str
    rows: DataFrame
    paths: list[str]
    neighbours: DataFrame


class Snapshot:
    """A view of the store's tables at one manifest version, isolated from later commits."""

    def __init__(self, store: "Store", manifest: dict):
        self.store = store
        self._tables: dict[str, dict] = manifest.setdefault("tables", {})
        self.stream_batches: dict[str, int] = manifest.setdefault("stream_batches", {})
        self.stream_marks: dict[str, int | list] = manifest.setdefault(
            "stream_marks", {}
        )
        self.written: set[str] = set()

    def tables(self) -> list[str]:
        """Return the sorted table names."""
        return sorted(self._tables)

    def paths(self, table: str) -> list[str]:
        """Return the paths of a table's data directories and files."""
        return [
            path if ":/" in path else f"{self.store.location}/{path}"
            for path in self._tables[table]["paths"]
        ]

    def schema(self, table: str) -> StructType:
        """Return the schema of a table."""
        if table not in self._tables:
            raise LookupError(f"The store {self.store.location} has no table {table!r}")
        return StructType.fromJson(self._tables[table]["schema"])

    def read(self, table: str, paths: Sequence[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to a subset of its paths."""
        spark = self.store.spark
        schema = self.schema(table)
        paths = self.paths(table) if paths is None else paths
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(spark, schema)
        )

    def locate(self, table: str) -> DataFrame:
        """Read a table with each row's source directory in ``FOLDER_COLUMN``."""
        file_path = col("_metadata.file_path") if self.paths(table) else lit("")
        return self.read(table).withColumn(
            FOLDER_COLUMN, regexp_replace(file_path, "/[^/]*$", "")
        )

    def match(
        self,
        table: str,
        keys_df: DataFrame,
        among: Column | None = None,
        located: DataFrame | None = None,
    ) -> RowMatch:
        """Find the rows that match ``keys_df`` on all of its columns, with a single scan of those columns.

        ``among`` is a predicate that all matching rows are known to satisfy, used for file skipping.
        ``located`` is a subset of :meth:`locate` known to contain all matches, scanned instead of the full table.
        """
        if not self.paths(table):
            return RowMatch(table, self.read(table), [], self.read(table))
        lookup_df = broadcast_if_small(
            keys_df.toDF(*(f"_wanted_{name}" for name in keys_df.columns))
        )
        condition = [
            col(name).eqNullSafe(col(f"_wanted_{name}")) for name in keys_df.columns
        ]
        located = self.locate(table) if located is None else located
        candidates = located if among is None else located.filter(among)
        folder_uris = (
            candidates.join(lookup_df, condition, "left_semi")
            .select(FOLDER_COLUMN)
            .distinct()
            .collect()
        )
        # Spark reports directories as URIs, but accepts and lists them as plain Hadoop paths.
        paths = files.filter_overlapping_paths(
            [unquote(uri).replace(":///", ":/", 1) for (uri,) in folder_uris],
            self.paths(table),
        )
        df = self.read(table, paths)
        return RowMatch(
            table,
            df.join(lookup_df, condition, "left_semi"),
            paths,
            df.join(lookup_df, condition, "left_anti"),
        )


class Update(Snapshot):
    """A store transaction. Changes are visible through this object immediately, and to others after commit."""

    def create(
        self, table: str, schema: StructType, part_by: str | None = None
    ) -> None:
        """Create an empty table if it doesn't exist. New rows are partitioned by the SQL expression ``part_by``."""
        entry = self._tables.setdefault(
            table, {"schema": schema.toNullable().jsonValue(), "paths": []}
        )
        entry["part_by"] = part_by or entry.get("part_by")

    def adopt(self, table: str, schema: StructType, path: str) -> None:
        """Register existing Parquet data with a table without copying it. The source data is never modified."""
        self.create(table, schema)
        self._list(
            table, [*self.paths(table), files.qualify_path(self.store.spark, path)]
        )

    def append(
        self, table: str, df: DataFrame, counts: RowCounts | None = None
    ) -> DataFrame:
        """Append rows to a table, creating it or adding columns as needed. Return the written rows.

        ``counts`` are collected by the write tasks.
        """
        return self.read(table, self._write(table, df, counts))

    def replace(
        self, table: str, df: DataFrame, counts: RowCounts | None = None
    ) -> DataFrame:
        """Overwrite a table and return the written rows."""
        self.create(table, df.schema, self._tables.pop(table, {}).get("part_by"))
        return self.append(table, df, counts)

    def substitute(self, match: RowMatch, df: DataFrame | None) -> None:
        """Replace matched rows with ``df``, or delete them if it is None. Only paths with a match are rewritten."""
        self.rewrite(
            match.table,
            match.paths,
            match.neighbours if df is None else match.neighbours.unionByName(df),
        )

    def rewrite(self, table: str, paths: Sequence[str], df: DataFrame) -> None:
        """Remove ``paths`` from a table's manifest entry and write ``df`` in their place."""
        self._list(table, sorted(set(self.paths(table)) - set(paths)))
        self._write(table, df)

    def _write(
        self, table: str, df: DataFrame, counts: RowCounts | None = None
    ) -> list[str]:
        """Append rows to a table and return the new data directories."""
        self._admit_columns(table, df.schema.toNullable())
        if part_by := self._tables[table]["part_by"]:
            # Rebalancing keeps the file count per partition low and splits large partitions across tasks.
            df = df.withColumn(PARTITION_COLUMN, expr(part_by)).hint(
                "rebalance", PARTITION_COLUMN
            )
        folder = self.store.write_rows(table, counts.watch(df) if counts else df)
        folders = (
            files.list_subfolders(self.store.spark, folder) if part_by else [folder]
        )
        self.written.update(folders)
        self._list(table, [*self.paths(table), *folders])
        return folders

    def _list(self, table: str, paths: Sequence[str]) -> None:
        """Set a table's manifest paths. Paths inside the store are relative, so the store can be copied or moved."""
        self._tables[table]["paths"] = [
            path.removeprefix(f"{self.store.location}/") for path in paths
        ]

    def _admit_columns(self, table: str, incoming_schema: StructType) -> None:
        self.create(table, incoming_schema)
        schema = self.schema(table)
        for field in incoming_schema:
            if field.name not in schema.names:
                schema.add(field)
            elif field.dataType != schema[field.name].dataType:
                raise TypeError(
                    f"{table} has {schema[field.name].simpleString()}, not {field.simpleString()}"
                )
        self._tables[table]["schema"] = schema.jsonValue()


class Store:
    """A directory of tables, created on first update. ``written`` holds the paths committed by this instance."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.written: set[str] = set()

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables at the latest version."""
        return Snapshot(self, self._manifest(self._latest_version()))

    def read(self, table: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.snapshot().read(table)

    @contextmanager
    def update(self) -> Iterator[Update]:
        """Open a transaction that commits atomically if the block exits without an error."""
        version = self._latest_version()
        manifest = self._manifest(version)
        yield (update := Update(self, manifest))
        try:
            files.write_text(
                self.spark, self._manifest_path(version + 1), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentUpdateError(
                f"{self.location} changed since version {version}"
            ) from error
        self.written |= update.written

    def require(self, table_schemas: Mapping[str, StructType]) -> None:
        """Create any missing tables. Nothing is written if they all exist."""
        if not set(table_schemas) <= set(self.snapshot().tables()):
            with self.update() as update:
                for table, schema in table_schemas.items():
                    update.create(table, schema)

    def write_rows(self, table: str, df: DataFrame) -> str:
        """Write rows to a new, uncommitted directory and return its path."""
        folder = f"{self.location}/{table}/{uuid.uuid4().hex}"
        df.write.parquet(
            folder,
            partitionBy=PARTITION_COLUMN if PARTITION_COLUMN in df.columns else None,
        )
        return folder

    def _manifest_path(self, version: int) -> str:
        return f"{self.location}/_manifests/{version:012d}.json"

    def _manifest(self, version: int) -> dict:
        return (
            json.loads(files.read_text(self.spark, self._manifest_path(version)))
            if version
            else {}
        )

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous from 1, so no listing is needed."""
        version, step = 0, 1
        while step:
            if files.exists(self.spark, self._manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version
