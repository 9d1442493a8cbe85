"""Helpers for running Arrow and NumPy code in Spark tasks, processing text in slices to bound memory usage."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from ringledger.llm.columns import to_valid_text
from ringledger.session import create_scratch_folder
from ringledger.sources import files

SLICE_BYTES = 2**20

_contexts_with_library = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors when it runs from a directory rather than a submitted archive."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{create_scratch_folder(spark, 'library')}/{package_dir.name}-modules.zip"
    files.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` as an Arrow UDF to batches of whole texts. ``func`` never receives nulls."""
    ship_library(SparkSession.active())

    @arrow_udf(return_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[rows]) for rows in iter_slices(texts)])

    return apply_to_slices(to_valid_text(text))


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes`` covering all rows. An oversized text gets its own slice."""
    _, offsets = flatten(texts)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def release_freed_memory() -> None:
    """Return unused memory to the OS. Workers are reused across tasks, so their allocators would retain it."""
    pa.default_memory_pool().release_unused()
    # Releasing the system pool trims the C heap, which NumPy and other native libraries also use.
    pa.system_memory_pool().release_unused()


def flatten(
    values: pa.Array | pa.ChunkedArray, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column as a flat NumPy array of ``dtype`` and its row boundary offsets."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets, "i8" if is_large else "i4", values.offset + len(values) + 1
    )[values.offset :]
    data = np.frombuffer(data_buffer or b"", "u1")[offsets[0] : offsets[-1]].view(dtype)
    return data, (offsets - offsets[0]).astype(np.int64) // data.itemsize


def binary_rows(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from a flat array and row offsets. This is the inverse of :func:`flatten`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within its run."""
    run_idx = np.repeat(np.arange(len(counts)), counts)
    return run_idx, np.arange(len(run_idx)) - counts_to_offsets(counts)[run_idx]
