"""Hive-style partitioned Parquet table, readable by any tool. Updates rewrite only the affected partitions."""

import json
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.sources import filesystem
from forecourt.sources.outputs import OutputFolder
from forecourt.sources.store import VersionedStore


class PartitionedTable:
    """Single-writer table in ``<column>=<value>`` directories. The root must be new or created by a previous run.

    Partitions cannot be replaced atomically, so new data is first committed to a hidden write-ahead journal. If the
    writer then fails, ``read`` serves those partitions from the journal and the next writer completes the overwrite.
    """

    def __init__(self, spark: SparkSession, root: str, column: str):
        self.spark, self.column = spark, column
        self.root = OutputFolder(spark, root).root
        self._journal = VersionedStore(spark, f"{self.root}/_journal")

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._journal.last_number() >= 0

    def properties(self) -> dict:
        """Return the table metadata: schema, ``pending`` partitions and any properties passed to ``create``."""
        return json.loads(self._journal.latest_text("table.json"))

    def create(self, df: DataFrame, dealt: bool = False, **properties) -> None:
        """Write the initial data. Set ``dealt`` to skip the shuffle if ``df`` already has one task per output file."""
        self._overwrite_partitions(self._balanced(df, dealt))
        self._record({**properties, "schema": df.schema.jsonValue(), "pending": []})

    def read(self, values: Collection | None = None) -> DataFrame:
        """Read all partitions, or only those in ``values``. The result is valid until the next ``replace``."""
        properties = self.properties()
        partition_col = F.col(self.column)
        schema = StructType.fromJson(properties["schema"])
        df = self.spark.read.schema(schema).parquet(self.root)
        if properties["pending"]:
            df = df.filter(~partition_col.isin(properties["pending"])).unionByName(
                self._journal.latest("rows", schema)
            )
        return df if values is None else df.filter(partition_col.isin(list(values)))

    def replace(self, df: DataFrame, values: Collection, dealt: bool = False) -> None:
        """Overwrite the partitions in ``values`` with ``df``. Call ``finish`` before reading to build ``df``."""
        if values:
            with self._journal.commit() as commit_dir:
                commit_dir.table(
                    "rows", self._balanced(df, dealt), partition_by=[self.column]
                )
                commit_dir.text(
                    "table.json",
                    json.dumps({**self.properties(), "pending": list(values)}),
                )
            self.finish()

    def finish(self) -> None:
        """Apply pending journal changes to the partition directories. This is idempotent."""
        properties = self.properties()
        if not properties["pending"]:
            return
        pending_df = self._journal.latest(
            "rows", StructType.fromJson(properties["schema"])
        )
        self._overwrite_partitions(pending_df)
        written_dirs = {file.split("/")[-2] for file in pending_df.inputFiles()}
        existing_dirs = set(filesystem.list_names(self.spark, self.root))
        for stale_dir in {
            f"{self.column}={value}" for value in properties["pending"]
        } & existing_dirs - written_dirs:
            pending_df.drop(self.column).limit(0).write.mode("overwrite").parquet(
                f"{self.root}/{stale_dir}"
            )
        self._record({**properties, "pending": []})

    def _balanced(self, df: DataFrame, dealt: bool) -> DataFrame:
        """Rebalance to avoid small files and split skewed partitions across tasks, unless ``dealt`` is set."""
        return df if dealt else df.hint("rebalance", self.column)

    def _overwrite_partitions(self, df: DataFrame) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self.column).parquet(self.root)

    def _record(self, properties: dict) -> None:
        with self._journal.commit() as commit_dir:
            commit_dir.text("table.json", json.dumps(properties))
        self._journal.retire_own_commits(keep=1)
