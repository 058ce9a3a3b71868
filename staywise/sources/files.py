"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

import itertools
from collections.abc import Iterable

from pyspark.sql import SparkSession

_CHUNKS_PER_WRITE = 1000


def join(directory: str, *parts: str) -> str:
    """Append path segments to a directory path or URI."""
    return "/".join((str(directory).rstrip("/"), *parts))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_matching_names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted names in ``directory`` matching a glob, or containing a match for a multi-level glob."""
    fs, hadoop_path = _resolve(spark, join(directory, pattern))
    paths = (status.getPath().toString() for status in fs.globStatus(hadoop_path) or ())
    return sorted(path.split("/")[-1 - pattern.count("/")] for path in paths)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str | Iterable[str]) -> None:
    """Create a UTF-8 file and its parent directories, failing if the file exists. Iterable input is streamed."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        for chunks in itertools.batched(
            [text] if isinstance(text, str) else text, _CHUNKS_PER_WRITE
        ):
            stream.write("".join(chunks).encode())
    finally:
        stream.close()


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch directory created by this run."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a scratch directory created by this run for deletion when the application exits."""
    fs, hadoop_path = _resolve(spark, path)
    fs.deleteOnExit(hadoop_path)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
