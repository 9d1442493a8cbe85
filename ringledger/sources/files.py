"""File operations that DataFrame writers don't provide, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    return _resolve_path(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_empty(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is an empty folder."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return not file_system.listStatusIterator(hadoop_path).hasNext()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of a folder's immediate subfolders."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    return [
        status.getPath().toString()
        for status in file_system.listStatus(hadoop_path)
        if status.isDirectory()
    ]


def filter_overlapping_paths(folders: Iterable[str], paths: Iterable[str]) -> list[str]:
    """Return the paths that may cover a file in any of the folders: the folder, an ancestor or a direct child."""
    folders = set(folders)
    enclosing_paths = {
        folder.rsplit("/", levels_up)[0]
        for folder in folders
        for levels_up in range(folder.count("/"))
    }
    return [
        path
        for path in paths
        if path in enclosing_paths or path.rpartition("/")[0] in folders
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(
    spark: SparkSession, path: str, text: str, *, replace: bool = False
) -> None:
    """Write text as UTF-8 using :func:`write_bytes`."""
    write_bytes(spark, path, text.encode(), replace=replace)


def write_bytes(
    spark: SparkSession, path: str, content: bytes, *, replace: bool = False
) -> None:
    """Write a small file atomically, so that readers never see partial content."""
    folder, _, name = path.rpartition("/")
    staging_path = f"{folder}/_{name}.{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, staging_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    publish(spark, staging_path, path, replace=replace)


def publish(
    spark: SparkSession, draft: str, path: str, *, replace: bool = False
) -> None:
    """Rename the staged file or folder at ``draft`` to its final ``path``.

    Raises:
        FileExistsError: the target already exists and ``replace`` is false.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    file_system, target_path = _resolve_path(spark, path)
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = (
        hadoop.Options.Rename.OVERWRITE if replace else hadoop.Options.Rename.NONE
    )
    file_context = hadoop.FileContext.getFileContext(
        target_path.toUri(), file_system.getConf()
    )
    try:
        file_context.rename(_resolve_path(spark, draft)[1], target_path, options)
    except Py4JJavaError as error:
        if (
            error.java_exception.getClass().getSimpleName()
            == "FileAlreadyExistsException"
        ):
            raise FileExistsError(path) from error
        raise


def _make_folder(spark: SparkSession, path: str):
    file_system, hadoop_path = _resolve_path(spark, path)
    if file_system.exists(hadoop_path) or not file_system.mkdirs(hadoop_path):
        raise FileExistsError(path)
    return file_system, hadoop_path


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified path.

    Raises:
        FileExistsError: the path already exists.
    """
    return _make_folder(spark, path)[1].toString()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Only use this on folders created by the current run."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.delete(hadoop_path, True)


def make_temporary_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a temporary folder under ``parent`` and mark it for deletion when the application exits."""
    file_system, hadoop_path = _make_folder(spark, f"{parent}/{name}")
    file_system.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden staging folder under ``parent`` and delete it on context exit."""
    file_system, hadoop_path = _make_folder(
        spark, f"{parent}/_draft-{uuid.uuid4().hex}"
    )
    try:
        yield hadoop_path.toString()
    finally:
        file_system.delete(hadoop_path, True)
