"""Output directory for a job's tables and reports."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from forecourt.functions.names import quoted
from forecourt.runtime import new_staging_path
from forecourt.sources import filesystem
from forecourt.sources.csv_files import read_written_csv, write_csv

log = logging.getLogger(__name__)

OWNERSHIP_MARKER = "_FORECOURT_OUTPUT"
MAX_LOGGED_ROWS = 20


class OutputFolder:
    """Writes named outputs under a root directory. Reruns overwrite outputs with the same name.

    The root must be new, empty or created by a previous run, so a mistyped path cannot overwrite
    unrelated data. Each DataFrame writer returns the data read back from its output.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        existing_names = filesystem.list_names(spark, self.root)
        if not existing_names:
            filesystem.write_text(spark, self.path(OWNERSHIP_MARKER))
        elif OWNERSHIP_MARKER not in existing_names:
            raise FileExistsError(
                f"{self.root} holds other files; name a new or empty output folder"
            )

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "OutputFolder":
        """Create a new output directory under the session's staging directory."""
        return cls(spark, new_staging_path(spark, label))

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the root directory."""
        return f"{self.root}/{name}"

    def _target(self, name: str, df: DataFrame) -> str:
        path = self.path(name)
        if filesystem.exists(self.spark, path) and filesystem.any_path_within(
            self.spark, df.inputFiles(), path
        ):
            raise ValueError(
                f"{path} is an input of this job; name another output folder"
            )
        return path

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table of any size as Parquet."""
        path = self._target(f"{name}.parquet", df)
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        log.info("Wrote %s", path)
        return (
            self.spark.read.schema(df.schema)
            .parquet(path)
            .select(*map(quoted, df.columns))
        )

    def csv(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table of any size as CSV files with a header."""
        path = self._target(f"{name}.csv", df)
        write_csv(df, path, "overwrite", partition_by)
        log.info("Wrote %s", path)
        return read_written_csv(self.spark, path, df.schema).select(
            *map(quoted, df.columns)
        )

    def report(self, name: str, df: DataFrame, *sort_cols: Column | str) -> DataFrame:
        """Write a small aggregate as a single CSV file ordered by ``sort_cols``, and log its first rows."""
        coalesced_df = df.coalesce(1)
        written_df = self.csv(
            name,
            (
                coalesced_df.sortWithinPartitions(*sort_cols)
                if sort_cols
                else coalesced_df
            ),
        )
        if log.isEnabledFor(logging.INFO):
            for row in written_df.take(MAX_LOGGED_ROWS):
                log.info("%s: %s", name, row.asDict())
        return written_df

    def text(self, name: str, text: str) -> None:
        """Write a small text file."""
        filesystem.write_text(self.spark, self.path(name), text)
        log.info("Wrote %s", self.path(name))
