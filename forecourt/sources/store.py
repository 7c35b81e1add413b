"""Versioned Parquet tables with atomic commits."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.runtime import create_local_df
from forecourt.sources import filesystem
from forecourt.sources.outputs import OutputFolder

# Number of commits with the same span that triggers compaction.
MERGED_AT_ONCE = 16


def _parse_commit_number(commit: str) -> int:
    return int(commit.split("-")[0])


def _parse_commit_span(commit: str) -> int:
    """Return how many commit numbers a commit covers, up to and including its own."""
    return int(commit.split("-")[1])


class VersionedStore:
    """A directory of numbered commits that supports a single writer and concurrent readers.

    Each commit writes its tables to its own directory, then creates an empty marker file. Readers
    only see commits with a marker, so partial writes are never visible. Directories are never
    renamed, because object stores cannot do that atomically.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._own = filesystem.OwnedPaths(spark)

    def _commits(self) -> list[str]:
        return filesystem.list_names(self.spark, f"{self.root}/_commits")

    def last_number(self) -> int:
        """Return the latest commit number, or -1 if there are no commits."""
        commits = self._commits()
        return _parse_commit_number(commits[-1]) if commits else -1

    @contextmanager
    def commit(
        self, number: int | None = None, span: int = 1
    ) -> Iterator[OutputFolder]:
        """Yield an output directory and commit it if the block exits without an error."""
        name = f"{self.last_number() + 1 if number is None else number:010d}-{span:010d}-{uuid.uuid4().hex}"
        yield OutputFolder(self.spark, self._own.claim(f"{self.root}/{name}"))
        filesystem.write_text(
            self.spark, self._own.claim(f"{self.root}/_commits/{name}")
        )

    def latest(self, table_name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table's latest snapshot. If ``schema`` is given, an empty store returns an empty DataFrame."""
        return self._read(self._commits()[-1:], table_name, schema)

    def accumulated(
        self, table_name: str, schema: StructType | None = None
    ) -> DataFrame:
        """Read the rows appended by all commits. If ``schema`` is given, an empty store returns an empty DataFrame."""
        return self._read(self._standing(), table_name, schema)

    def _standing(self) -> list[str]:
        """Return the active commits (those not superseded by compaction), newest first."""
        active = []
        for name in reversed(self._commits()):
            if not active or _parse_commit_number(name) <= _parse_commit_number(
                active[-1]
            ) - _parse_commit_span(active[-1]):
                active.append(name)
        return active

    def compact(
        self,
        table_names: Sequence[str],
        reduce: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact the newest commits of append-only tables once enough share a span. Call after each commit.

        This keeps read and write amplification logarithmic in the number of commits. Superseded commits are retained
        for in-flight readers until the next compaction, which deletes those written by this instance.
        """
        active = self._standing()
        superseded = set(self._commits()) - set(active)
        while (
            len(
                same_span := [
                    name
                    for name in active
                    if _parse_commit_span(name) == _parse_commit_span(active[0])
                ]
            )
            >= MERGED_AT_ONCE
        ):
            to_compact = active[: active.index(same_span[-1]) + 1]
            with self.commit(
                _parse_commit_number(to_compact[0]),
                sum(map(_parse_commit_span, to_compact)),
            ) as commit_dir:
                for table_name in table_names:
                    commit_dir.table(
                        table_name, reduce(self._read(to_compact, table_name, None))
                    )
            self._retire(superseded)
            active = self._standing()

    def latest_text(self, name: str) -> str:
        """Read a text file from the latest commit."""
        commits = self._commits()
        if not commits:
            raise FileNotFoundError(f"Nothing has been committed to {self.root}")
        return filesystem.read_text(self.spark, f"{self.root}/{commits[-1]}/{name}")

    def _read(
        self, commits: list[str], table_name: str, schema: StructType | None
    ) -> DataFrame:
        if commits:
            reader = (
                self.spark.read if schema is None else self.spark.read.schema(schema)
            )
            return reader.parquet(
                *[f"{self.root}/{name}/{table_name}.parquet" for name in commits]
            )
        if schema is None:
            raise FileNotFoundError(f"Nothing has been committed to {self.root}")
        return create_local_df(self.spark, [], schema)

    def retire_own_commits(self, keep: int) -> None:
        """Delete commits written by this instance, retaining the store's latest ``keep`` commits.

        Only safe if older commits are no longer read. Commits from previous runs are never deleted.
        """
        self._retire(self._commits()[:-keep])

    def _retire(self, commits: Iterable[str]) -> None:
        for name in commits:
            self._own.release(f"{self.root}/_commits/{name}")
            self._own.release(f"{self.root}/{name}")
