"""Cluster runtime utilities: durable intermediate results and bounded collects."""

import pickle
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import forecourt
from forecourt.sources.filesystem import OwnedPaths, any_path_within

# Pickle task-side functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(forecourt)

STAGING_DIR_CONF_KEY = "spark.checkpoint.dir"

_staging_dir_lock = threading.Lock()
_open_scopes: ContextVar[tuple[OwnedPaths, ...]] = ContextVar("open_scopes", default=())


class RowLimitExceededError(ValueError):
    """Raised when a result that must fit in a single process exceeds its row limit."""


def get_staging_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which must be accessible to all executors.

    Uses ``spark.checkpoint.dir`` if set, otherwise the SparkContext's checkpoint directory.
    Only local sessions fall back to a temporary directory.
    """
    configured_dir = spark.conf.get(STAGING_DIR_CONF_KEY, None)
    sc = spark.sparkContext
    with _staging_dir_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (
            current_dir and any_path_within(spark, [current_dir], configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {STAGING_DIR_CONF_KEY} to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-"))
    return configured_dir or sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in the staging directory."""
    return f"{get_staging_dir(spark).rstrip('/')}/forecourt/{label}-{uuid.uuid4().hex}"


def checkpoint(table: DataFrame) -> DataFrame:
    """Checkpoint ``table`` to the staging directory, preserving its partitions and their row order."""
    get_staging_dir(table.sparkSession)
    return table.checkpoint()


@cache
def _get_staged_paths(spark: SparkSession) -> OwnedPaths:
    return OwnedPaths(spark)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables staged in this block, except those staged with ``result=True``."""
    scope = OwnedPaths(spark)
    token = _open_scopes.set((*_open_scopes.get(), scope))
    try:
        yield
    finally:
        _open_scopes.reset(token)
        scope.release_all()


def stage(table: DataFrame, result: bool = False) -> DataFrame:
    """Materialize ``table`` as Parquet in the staging directory.

    Prefer this to ``checkpoint`` for wide tables: the output is smaller and supports column pruning. The data is
    deleted when the innermost ``staging_scope`` exits; with ``result=True`` it belongs to the parent scope instead.
    """
    spark = table.sparkSession
    scopes = _open_scopes.get()[:-1] if result else _open_scopes.get()
    path = (scopes[-1] if scopes else _get_staged_paths(spark)).claim(
        new_staging_path(spark, "stage")
    )
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def remove_staged_tables(spark: SparkSession) -> None:
    """Delete the tables staged outside any scope. Call only once results derived from them are no longer needed."""
    _get_staged_paths(spark).release_all()


def get_advisory_partition_bytes(spark: SparkSession) -> int:
    """Return the AQE advisory shuffle partition size in bytes."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(size)


def collect_bounded(table: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small table to the driver, raising rather than truncating if it exceeds ``max_rows``."""
    rows = table.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise RowLimitExceededError(f"Expected at most {max_rows} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows that has size statistics and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


class _PickleByValue:
    """Wrapper that pickles a value with this library's class definitions and unpickles as the value itself."""

    def __init__(self, value: Any):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size. Unlike a plain broadcast, this works on executors without the library."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that none waits on another's straggler tasks."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
