"""Manifests for directories of task-written files, and a memory-mappable container format for arrays."""

import json
import struct
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.tables import releasing_shuffles
from forecourt.sources import filesystem
from forecourt.sources.task_files import open_file

MANIFEST = "manifest.parquet"

_ALIGNMENT = 8
_TRAILER_FORMAT = "<Q8s"


def require_empty(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if the output folder is not empty."""
    if filesystem.list_names(spark, folder):
        raise FileExistsError(f"{folder} holds other files; name a new or empty folder")


def write_manifest(files: DataFrame, folder: str) -> None:
    """Run the tasks that write the folder's files and commit a manifest with one row per ``file``."""
    with releasing_shuffles(files.sparkSession):
        files.write.parquet(f"{folder}/{MANIFEST}")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's manifest and add the full ``path`` of each file."""
    return spark.read.parquet(f"{folder}/{MANIFEST}").withColumn(
        "path", F.concat(F.lit(f"{folder}/"), "file")
    )


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition a file listing to one partition per file, since each row is tiny but expensive to process."""
    return files.repartitionByRange(max(files.count(), 1), "path")


class ArrayWriter:
    """Writes named NumPy arrays sequentially, each 8-byte aligned, then a JSON table of contents and a trailer."""

    def __init__(self, stream: pa.NativeFile, magic: bytes):
        self._stream = stream
        self._magic = magic
        self._size = 0
        self._contents: dict[str, dict] = {}

    def append(self, name: str, values: np.ndarray) -> None:
        """Start the array ``name``, or extend it if it is the most recently written array."""
        if name not in self._contents:
            self._size += self._stream.write(bytes(-self._size % _ALIGNMENT))
            self._contents[name] = {
                "dtype": values.dtype.str,
                "offset": self._size,
                "count": 0,
            }
        self._size += self._stream.write(values.tobytes())
        self._contents[name]["count"] += values.size

    def finish(self, arrays: Mapping[str, np.ndarray]) -> None:
        """Write the remaining arrays, the table of contents and the trailer."""
        for name, values in arrays.items():
            self.append(name, values)
        toc = json.dumps(self._contents).encode()
        self._stream.write(toc + struct.pack(_TRAILER_FORMAT, len(toc), self._magic))


def memory_map_arrays(path: str, magic: bytes) -> dict[str, np.ndarray]:
    """Return the arrays in an ``ArrayWriter`` file as memory-mapped views. Files in an object store are downloaded."""
    with open_file(path) as source:
        buffer = source.read_buffer()
    toc_end = buffer.size - struct.calcsize(_TRAILER_FORMAT)
    toc_length, actual_magic = (
        struct.unpack_from(_TRAILER_FORMAT, buffer, toc_end)
        if toc_end >= 0
        else (0, b"")
    )
    if actual_magic != magic:
        raise ValueError(f"{path} is not a complete {magic.decode()} file")
    toc = json.loads(buffer[toc_end - toc_length : toc_end].to_pybytes())
    return {name: np.frombuffer(buffer, **entry) for name, entry in toc.items()}
