"""Read files as a stream and publish each micro-batch to a versioned store exactly once."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from forecourt.runtime import new_staging_path
from forecourt.sources import filesystem
from forecourt.sources.outputs import OutputFolder
from forecourt.sources.schemas import SCHEMAS
from forecourt.sources.store import VersionedStore
from forecourt.sources.tables import table_path

# State grows with every distinct key, so store it on disk (RocksDB) rather than on the executor heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Cap the micro-batch size so that little work is lost if the query stops while processing a backlog.
BATCH_BYTES = 256 * 1024**3

# Snapshots to retain for tables that every batch rewrites, since readers may still be using an older version.
SNAPSHOTS = 3

_settings_lock = threading.Lock()


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path``, a directory or a single file."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    if filesystem.is_file(spark, path):
        # The file source only accepts directories and globs, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).options(**rate_limit).parquet(path)


def table_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the standard tables in ``data_dir`` as a stream."""
    return read_stream(spark, table_path(data_dir, table_name), SCHEMAS[table_name])


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set any ``STATE_STORE_CONF`` options the session lacks, so a query can copy them at startup."""
    with _settings_lock:
        unset_keys = [
            key for key in STATE_STORE_CONF if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_CONF[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the logic that applies each micro-batch to a stored table.

    The batch ID is used as the store's commit number. After a restart Spark may replay the last batch;
    it is skipped if already committed, so no rows are lost or duplicated.

    Attributes:
        stream: The streaming DataFrame.
        mode: The streaming output mode.
        publish: Writes a batch to a new commit; it may read the store's earlier commits.
        table: The name of the job's output table.
        keep: The number of recent commits to retain when each commit is a full snapshot. None when
            each commit appends rows; those commits are compacted as they accumulate.
        current: Filters the appended rows to those that are still current. Keeps all rows by default.
    """

    stream: DataFrame
    mode: str
    publish: Callable[[DataFrame, OutputFolder, VersionedStore], object]
    table: str
    keep: int | None = None
    current: Callable[[DataFrame], DataFrame] = lambda df: df

    def start(self, store_dir: str, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without a trigger ``interval`` (e.g. "1 minute"), stop once all files are read."""
        store = VersionedStore(self.stream.sparkSession, store_dir)
        last_committed_id = store.last_number()

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= last_committed_id:
                # A replayed batch must still be consumed so that Spark updates its state store.
                batch_df.write.format("noop").mode("append").save()
                return
            with store.commit(batch_id) as output:
                self.publish(batch_df, output, store)
            if self.keep:
                store.retire_own_commits(self.keep)
            else:
                store.compact([self.table], self.current)

        writer = self.stream.writeStream.outputMode(self.mode).foreachBatch(
            commit_batch
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with _apply_state_store_defaults(store.spark):
            return writer.option(
                "checkpointLocation", f"{store.root}/_progress"
            ).start()

    def result(self, store_dir: str) -> DataFrame:
        """Return the current contents of the output table."""
        store = VersionedStore(self.stream.sparkSession, store_dir)
        return (
            store.latest(self.table)
            if self.keep
            else self.current(store.accumulated(self.table))
        )

    def catch_up(self, store_dir: str | None = None) -> DataFrame:
        """Process all available files and return the output table. A new store is created by default."""
        store_dir = store_dir or new_staging_path(self.stream.sparkSession, self.table)
        self.start(store_dir).awaitTermination()
        return self.result(store_dir)
