"""Helpers for marker files and small text files on any Hadoop-compatible file system."""

from collections.abc import Iterable
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def any_path_within(spark: SparkSession, paths: Iterable[str], directory: str) -> bool:
    """Return whether any of the fully qualified ``paths`` is ``directory`` or is nested under it."""
    fs, hadoop_path = _resolve_path(spark, directory)
    prefix = fs.makeQualified(hadoop_path).toUri().getPath().rstrip("/") + "/"
    return any(f"{unquote(urlsplit(path).path)}/".startswith(prefix) for path in paths)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a UTF-8 file, creating parent directories as needed."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


class OwnedPaths:
    """Tracks ownership of new paths so that cleanup never deletes pre-existing data."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: set[str] = set()

    def claim(self, path: str) -> str:
        """Take ownership of ``path``, which must not exist yet."""
        if exists(self._spark, path):
            raise FileExistsError(path)
        self._paths.add(path)
        return path

    def release(self, path: str) -> None:
        """Delete ``path`` if this instance owns it; otherwise do nothing."""
        if path in self._paths:
            fs, hadoop_path = _resolve_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._paths.remove(path)

    def release_all(self) -> None:
        """Delete all paths owned by this instance."""
        for path in list(self._paths):
            self.release(path)
