"""File and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_on_local_disk(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` resolves to the local file system (the ``file`` scheme)."""
    fs, _ = _resolve_hadoop_path(spark, path)
    return fs.getUri().getScheme() == "file"


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, including the scheme, that Spark resolves ``path`` to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names directly under ``directory``, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_numeric_suffixes(
    spark: SparkSession, directory: str, prefix: str = ""
) -> list[int]:
    """Return the integers that follow ``prefix`` in the entry names under ``directory``."""
    suffixes = [name.removeprefix(prefix) for name in list_names(spark, directory)]
    return [int(suffix) for suffix in suffixes if suffix.isdigit()]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_glob_size_bytes(spark: SparkSession, pattern: str) -> int:
    """Like :func:`get_size_bytes`, summed over all glob matches. Return 0 if nothing matches."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def make_directory(spark: SparkSession, path: str) -> None:
    """Create ``path`` and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Rename ``path`` to ``destination``, which must not exist."""
    fs, dest_path = _resolve_hadoop_path(spark, destination)
    fs.mkdirs(dest_path.getParent())
    if fs.exists(dest_path) or not fs.rename(
        _resolve_hadoop_path(spark, path)[1], dest_path
    ):
        raise OSError(f"could not move {path} to {destination}")


class StagingPath:
    """A unique path under ``directory`` that Spark readers ignore until it is moved into place.

    A staging path is owned by the run that created it, so that run can safely delete it.
    """

    def __init__(self, spark: SparkSession, directory: str):
        self._spark = spark
        self.path = f"{directory}/_draft-{uuid.uuid4().hex}"

    def move_to(self, destination: str) -> None:
        """Move the staged data to its final location."""
        move(self._spark, self.path, destination)
        self.path = destination

    def discard(self) -> None:
        """Recursively delete the data at the current path."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


def write_text_if_absent(
    spark: SparkSession, path: str, text: str
) -> StagingPath | None:
    """Like :func:`write_bytes_if_absent`, for UTF-8 text."""
    return write_bytes_if_absent(spark, path, text.encode())


def write_bytes_if_absent(
    spark: SparkSession, path: str, content: bytes
) -> StagingPath | None:
    """Atomically write a small file to ``path``, unless it already exists."""
    if exists(spark, path):
        return None
    staging = StagingPath(spark, path.rpartition("/")[0])
    fs, hadoop_path = _resolve_hadoop_path(spark, staging.path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    staging.move_to(path)
    return staging


def create_temp_directory(spark: SparkSession, parent: str, label: str) -> str:
    """Create a temporary directory under ``parent`` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
