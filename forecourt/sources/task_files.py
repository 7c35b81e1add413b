"""Direct file I/O from tasks, where Spark has no suitable reader or writer. Paths must be on shared storage."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or ":/" not in path:
        return fs.LocalFileSystem(use_mmap=True), path.removeprefix(
            "file:"
        ).removeprefix("//")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading. Files on a local or mounted file system are memory-mapped."""
    file_system, resolved_path = _resolve_path(path)
    return file_system.open_input_file(resolved_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``path`` on success.

    A failed task leaves at most a hidden temporary file, and its retry writes the same content to the same path.
    """
    file_system, resolved_path = _resolve_path(path)
    parent_dir = resolved_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1024**2
    ) as stream:
        yield stream
    file_system.move(temp_path, resolved_path)


def write_binary_files(files: DataFrame, output_dir: str) -> None:
    """Write each row's binary ``content`` unchanged to the file ``name`` in ``output_dir``."""

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(
                batch["name"].to_pylist(), batch["content"], strict=True
            ):
                with create_file(f"{output_dir}/{name}") as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["name"])

    files.mapInArrow(write_batches, "name string").write.format("noop").mode(
        "append"
    ).save()
