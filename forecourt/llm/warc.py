"""Write pages to WARC files and read them back as reassembled records.

A large record is stored as a first segment plus ``continuation`` records, which may appear in any file and order.
The reader groups segments by origin record, sorts them by segment number and validates the total length before
decoding the HTTP framing, since a segment may end mid-chunk. Unsegmented records are not shuffled.
"""

import base64
import gzip
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.llm import files
from forecourt.llm.tables import materialize
from forecourt.llm.warc_format import (
    WarcFormatError,
    build_chunked_response,
    read_records,
    serialize_record,
    extract_response_payload,
    sha1_base32,
)
from forecourt.runtime import staging_scope
from forecourt.sources.task_files import create_file, open_file

# Standard profile URI for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BATCH_BYTES = 4 * 1024**2
_TEXT, _LONG = pa.string(), pa.int64()

# Maps each column name to its WARC header field and Arrow type.
_FIELDS = {
    "record_id": ("warc-record-id", _TEXT),
    "record_type": ("warc-type", _TEXT),
    "page_id": ("page-id", _LONG),
    "url": ("warc-target-uri", _TEXT),
    "date": ("warc-date", _TEXT),
    "content_type": ("content-type", _TEXT),
    "stated_digest": ("warc-payload-digest", _TEXT),
    "refers_to_record": ("warc-refers-to", _TEXT),
}
_SEGMENT_FIELDS = {
    "origin_id": ("warc-segment-origin-id", _TEXT),
    "number": ("warc-segment-number", _LONG),
    "total_length": ("warc-segment-total-length", _LONG),
}
_COMMON_SCHEMA_FIELDS = [(name, dtype) for name, (_, dtype) in _FIELDS.items()] + [
    ("path", _TEXT)
]
_SEGMENT_SCHEMA = pa.schema(
    _COMMON_SCHEMA_FIELDS
    + [(name, dtype) for name, (_, dtype) in _SEGMENT_FIELDS.items()]
    + [("block", pa.binary())]
)
_RECORD_SCHEMA = pa.schema(
    _COMMON_SCHEMA_FIELDS
    + [
        ("segments", _LONG),
        ("payload", pa.binary()),
        ("payload_digest", _TEXT),
        ("problem", _TEXT),
    ]
)


@dataclass(frozen=True)
class WarcWriteOptions:
    """WARC writer options. Identical payloads of at least ``revisit_from_bytes`` are deduplicated."""

    revisit_from_bytes: int = 0
    segment_bytes: int = 16 * 1024
    chunk_bytes: int = 4096
    file_bytes: int = 1024**3
    compression_level: int = 3

    def __post_init__(self):
        if min(self.segment_bytes, self.chunk_bytes, self.file_bytes) < 1:
            raise ValueError("Segments, chunks and files must hold at least one byte")


def _record_urn(key: str, segment_number: int = 1) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{key}/{segment_number}').urn}>"


def _build_page_records(
    page: dict, warc_date: str, options: WarcWriteOptions
) -> Iterator[tuple[dict, bytes]]:
    """Yield the header fields and block for a page's record, or for each of its segments."""
    common_fields = {
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"] or "about:blank",
    }
    header = {
        "WARC-Record-ID": _record_urn(page["key"]),
        **common_fields,
        "Page-ID": page["page_id"],
    }
    header["WARC-Payload-Digest"] = "sha1:" + base64.b32encode(page["digest"]).decode()
    if page["original"]:
        revisit_fields = {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_urn(page["original"]),
        }
        yield {"WARC-Type": "revisit", **header, **revisit_fields}, b""
        return
    block = build_chunked_response(page["payload"], options.chunk_bytes)
    fields = {
        "WARC-Type": "response",
        **header,
        "Content-Type": "application/http; msgtype=response",
    }
    if len(block) <= options.segment_bytes:
        yield fields, block
        return
    for segment_number, start in enumerate(
        range(0, len(block), options.segment_bytes), 1
    ):
        end = start + options.segment_bytes
        if segment_number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _record_urn(page["key"], segment_number),
                **common_fields,
            }
            fields["WARC-Segment-Origin-ID"] = header["WARC-Record-ID"]
            fields["WARC-Segment-Total-Length"] = (
                len(block) if end >= len(block) else None
            )
        yield {**fields, "WARC-Segment-Number": segment_number}, block[start:end]


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map the ``key`` of each page with a duplicate payload to its ``original`` key, without shuffling payloads."""
    digests = materialize(
        pages.where(F.octet_length("payload") >= min_bytes).select(
            "digest", "page_id", "key"
        )
    )
    original_key = F.min(F.struct(F.isnull("page_id"), "page_id", "key"))["key"].alias(
        "original"
    )
    # Materializing makes the originals a plain join input, so Spark can split partitions skewed by a common payload.
    originals = materialize(
        digests.groupBy("digest")
        .agg(original_key, F.count("*").alias("pages"))
        .where("pages > 1")
    )
    return materialize(
        digests.join(originals, "digest")
        .where("key != original")
        .select("key", "original")
        .distinct()
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    options: WarcWriteOptions = WarcWriteOptions(),
    captured_at: datetime | None = None,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` to a new directory of ``.warc.gz`` files.

    Among identical payloads, the lowest ``page_id`` (nulls last) is written as the response and the rest as
    revisits. Null html becomes an empty payload and a null url becomes ``about:blank``. Rows that match on all
    three columns are deduplicated into one record. An empty DataFrame produces no archive.
    """
    spark = pages.sparkSession
    files.require_empty(spark, output_dir)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def iter_gzip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        last_key = None
        for page in _iter_rows(batches):
            if page["key"] != last_key:
                for fields, block in _build_page_records(page, warc_date, options):
                    yield serialize_record(fields, block, options.compression_level)
            last_key = page["key"]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = iter_gzip_members(batches)
        for file_index, first_member in enumerate(members):
            filename = (
                f"pages-{TaskContext.get().partitionId():08d}-{file_index:05d}.warc.gz"
            )
            with create_file(f"{output_dir}/{filename}") as stream:
                bytes_written = stream.write(first_member)
                while bytes_written < options.file_bytes and (
                    member := next(members, None)
                ):
                    bytes_written += stream.write(member)
            yield pa.record_batch({"file": [filename], "bytes": [bytes_written]})

    keyed_pages = (
        pages.select(
            F.col("page_id").cast("long"),
            F.col("url").cast("string"),
            F.col("html").cast("string"),
        )
        .select(
            "page_id",
            "url",
            F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
        )
        .withColumn("digest", F.unhex(F.sha1("payload")))
        .withColumn("key", F.md5(F.to_json(F.struct("page_id", "url", "digest"))))
    )
    with staging_scope(spark):
        with_originals = keyed_pages.repartition("key").join(
            _find_revisits(keyed_pages, options.revisit_from_bytes), "key", "left"
        )
        files.write_manifest(
            with_originals.sortWithinPartitions("key").mapInArrow(
                write_partition, "file string, bytes long"
            ),
            output_dir,
        )


def _iter_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[dict]:
    return chain.from_iterable(
        batch.slice(start, chunk_size).to_pylist()
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    )


def _iter_batches(
    rows: Iterable[dict], content_col: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get(content_col) or b"") + 1024
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _cast_header_value(value: str | None, dtype: pa.DataType) -> str | int | None:
    if value is None or dtype == _TEXT:
        return value
    is_long = (
        len(value) <= 20
        and value.removeprefix("-").isdecimal()
        and -(2**63) <= int(value) < 2**63
    )
    return int(value) if is_long else None


def _scan_files(
    path_batches: Iterator[pa.RecordBatch], segments: bool
) -> Iterator[dict]:
    """Stream either segments or unsegmented records. On corruption, the rest of the file becomes one ``problem`` row."""
    columns = _FIELDS | _SEGMENT_FIELDS if segments else _FIELDS
    for path in (entry["path"] for entry in _iter_rows(path_batches)):
        with open_file(path) as source:
            is_gzip = source.read(2) == b"\x1f\x8b"
            source.seek(0)
            stream = (
                gzip.GzipFile(fileobj=source, mode="rb")
                if is_gzip
                else io.BufferedReader(source)
            )
            try:
                for fields, block in read_records(stream):
                    if (
                        "warc-segment-number" in fields
                        or fields.get("warc-type") == "continuation"
                    ) == segments:
                        row = {
                            name: _cast_header_value(fields.get(field), dtype)
                            for name, (field, dtype) in columns.items()
                        }
                        yield {**row, "path": path, "block": block, "segments": 1}
            except (WarcFormatError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
                if not segments:
                    yield {"path": path, "problem": f"rest of file unreadable: {exc}"}


def _decode_and_verify_payload(record: dict) -> dict:
    """Decode a complete record's block and verify the payload against the digest in its header."""
    block = record.pop("block", None)
    if record.get("problem"):
        return record
    algorithm, _, expected_digest = (
        (record["stated_digest"] or "").upper().partition(":")
    )
    expected_digest = (
        expected_digest if algorithm == "SHA1" and len(expected_digest) == 32 else None
    )
    if record["record_type"] == "revisit":
        return {**record, "payload_digest": expected_digest}
    is_response = record["record_type"] == "response"
    is_http = is_response and (record["content_type"] or "").lower().startswith(
        "application/http"
    )
    try:
        payload = extract_response_payload(block) if is_http else block
    except WarcFormatError as exc:
        return {**record, "problem": str(exc)}
    digest = sha1_base32(payload)
    if is_response and expected_digest not in (None, digest):
        return {**record, "problem": "payload digest differs"}
    return {**record, "payload": payload, "payload_digest": digest}


def _segment_validation_error(max_record_bytes: int) -> Column:
    """Return the validation error, if any, for a group of distinct segments, using only counts and sums."""
    segment_count = F.count("*")
    actual_length = F.sum("length")
    expected_length = F.max_by("total_length", "number")
    return (
        F.when(F.count_distinct("number") < F.count("number"), "conflicting segments")
        .when(
            (F.count("number") < segment_count)
            | (F.min("number") != 1)
            | (F.max("number") != segment_count),
            "missing segment",
        )
        .when(expected_length.isNull(), "missing last segment")
        .when(expected_length != actual_length, "total length differs")
        .when(actual_length > max_record_bytes, "too large for one row")
    )


def _reassemble_segments(segments: DataFrame, max_record_bytes: int) -> DataFrame:
    """Reassemble one record per origin. Segments are deduplicated, and only those that pass validation are collected."""
    header_cols = [name for name, _ in _COMMON_SCHEMA_FIELDS if name != "record_id"]
    # Fall back to the block hash so segments without an ID are not all grouped under a null key.
    origin_id = F.coalesce("origin_id", "record_id", F.md5("block")).alias("record_id")
    deduplicated = segments.groupBy(origin_id, "number", "total_length", "block").agg(
        F.min(F.struct(*header_cols)).alias("head")
    )
    with_lengths = materialize(
        deduplicated.withColumn("length", F.octet_length("block"))
    )
    validation_results = with_lengths.groupBy("record_id").agg(
        F.min(F.struct("number", "head"))["head"].alias("head"),
        F.count("*").alias("segments"),
        _segment_validation_error(max_record_bytes).alias("problem"),
    )
    valid_groups = with_lengths.join(
        validation_results.where("problem IS NULL"), "record_id", "left_semi"
    ).groupBy("record_id")
    sorted_blocks = valid_groups.agg(
        F.sort_array(F.collect_list(F.struct("number", "block")))["block"].alias(
            "blocks"
        )
    )

    def decode_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reassembled = (
            {**row, "block": b"".join(row["blocks"] or [])}
            for row in _iter_rows(batches)
        )
        return _iter_batches(
            map(_decode_and_verify_payload, reassembled), "payload", _RECORD_SCHEMA
        )

    records = (
        validation_results.join(sorted_blocks, "record_id", "left")
        .select("*", "head.*")
        .drop("head")
    )
    return records.mapInArrow(decode_records, from_arrow_schema(_RECORD_SCHEMA))


def read_warc(
    spark: SparkSession, path: str, max_record_bytes: int = 1024**3
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``path``, returning one row per logical record.

    Each row has the main header fields, the ``payload``, its ``payload_digest`` and the number of ``segments``. A
    revisit has no payload, only the digest of the referenced one. Corrupt data is never returned or silently
    dropped: the record gets a null payload and an error in ``problem``. The same applies when a record's segments
    total more than ``max_record_bytes``, since a payload must fit in one row.
    """

    def read_unsegmented(
        path_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _iter_batches(
            map(_decode_and_verify_payload, _scan_files(path_batches, segments=False)),
            "payload",
            _RECORD_SCHEMA,
        )

    def read_segments(
        path_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _iter_batches(
            _scan_files(path_batches, segments=True), "block", _SEGMENT_SCHEMA
        )

    # Spark only lists the files. Tasks stream them, since an archive may not fit in memory.
    warc_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    file_paths = files.repartition_by_file(warc_files.select("path"))
    unsegmented = file_paths.mapInArrow(
        read_unsegmented, from_arrow_schema(_RECORD_SCHEMA)
    )
    segments = file_paths.mapInArrow(read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    return unsegmented.unionByName(_reassemble_segments(segments, max_record_bytes))


def build_catalogue(records: DataFrame) -> DataFrame:
    """Drop payloads from the output of ``read_warc`` and resolve each revisit to its original.

    ``payload_bytes`` is the size of the full payload, and ``refers_to`` is the ``page_id`` of the original record.
    Both are null for a revisit whose original is not in ``records``.
    """
    metadata = materialize(
        records.withColumn(
            "payload_bytes", F.octet_length("payload").cast("long")
        ).drop("payload")
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = metadata.where(~is_revisit)
    targets = originals.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", "payload_bytes"
    )
    targets = targets.where("payload_bytes IS NOT NULL").distinct()
    revisits = (
        metadata.where(is_revisit)
        .drop("payload_bytes")
        .join(targets, "refers_to_record", "left")
    )
    return originals.unionByName(revisits, allowMissingColumns=True)
