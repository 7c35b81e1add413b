"""Tests for WARC archives: exact round trips and hand-built files with out-of-order or corrupt records."""

import gzip

import pytest
from pyspark.sql import functions as F

from forecourt.llm import warc
from forecourt.llm.warc_format import WarcFormatError, extract_response_payload
from forecourt.runtime import create_local_df
from tests.llm.plain import digest
from tests.llm.support import CONFLICTING_COLUMN_NAMES, sort_rows, make_edge_case_rows

CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
RESPONSE = (
    CHUNKED_HEADERS
    + b"5;note=x\r\nhello\r\nA\r\n, \r\n0\r\nend\r\n0\r\nExpires: never\r\n\r\n"
)
PAYLOAD = b"hello, \r\n0\r\nend"


def make_pages_df(spark, rows):
    pages_df = create_local_df(spark, rows, "page_id long, url string, html string")
    return pages_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit(1)))


def make_warc_record(block, **fields):
    header = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header += f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n"
    return f"WARC/1.0\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def segments(record_id, total=len(RESPONSE)):
    """Split the response into 11 WARC segments, enough for numeric and lexicographic order to differ."""
    blocks = [RESPONSE[start : start + 8] for start in range(0, 80, 8)] + [
        RESPONSE[80:]
    ]
    records = [
        make_warc_record(
            blocks[0], Type="response", Record_ID=record_id, Segment_Number=1
        )
    ]
    for segment_number, block in enumerate(blocks[1:], 2):
        extra_fields = (
            {"Segment_Total_Length": total} if segment_number == len(blocks) else {}
        )
        records.append(
            make_warc_record(
                block,
                Type="continuation",
                Segment_Origin_ID=record_id,
                Segment_Number=segment_number,
                **extra_fields,
            )
        )
    return records


def test_segmented_pages_round_trip_across_multiple_files(spark, tmp_path):
    html_with_delimiters = "<p>\r\n0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n</p>"
    rows = [
        (page_id, f"http://example.org/{page_id}\r\nX: y", html)
        for page_id, html in make_edge_case_rows()
    ]
    rows += [
        (7, None, html_with_delimiters),
        (3, "u", html_with_delimiters),
        (3, "u", html_with_delimiters),
        (None, "v", html_with_delimiters),
        (-1, "w", "alone"),
    ]
    options = warc.WarcWriteOptions(
        segment_bytes=4000, chunk_bytes=333, file_bytes=10_000
    )
    warc.write_warc(make_pages_df(spark, rows), f"{tmp_path}/out", options)

    records_df = warc.read_warc(spark, f"{tmp_path}/out")
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    revisits = {7: 3, None: 3, 9001: 9000}
    responses = records_df.filter("record_type = 'response'").collect()
    assert {row.page_id: row.payload for row in responses} == {
        page_id: payloads[page_id] for page_id in payloads.keys() - revisits
    }
    assert (
        max(row.segments for row in responses) > 40
        and len(list(tmp_path.glob("out/*.warc.gz"))) > 5
    )
    catalogue_df = warc.build_catalogue(records_df).select(
        "page_id", "payload_bytes", "payload_digest", "refers_to", "problem"
    )
    expected = [
        (page_id, len(payload), digest(payload), revisits.get(page_id), None)
        for page_id, payload in payloads.items()
    ]
    assert sort_rows(catalogue_df.collect()) == sort_rows(expected)


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "a", "xx"), (2, "b", "xx"), (3, "c", "xxx"), (4, "d", "xxx")]
    warc.write_warc(
        make_pages_df(spark, rows),
        str(tmp_path),
        warc.WarcWriteOptions(revisit_from_bytes=3),
    )
    assert [
        row.page_id
        for row in warc.read_warc(spark, str(tmp_path)).collect()
        if row.refers_to_record
    ] == [4]


def test_empty_input_writes_no_records_and_overwrite_is_rejected(spark, tmp_path):
    warc.write_warc(make_pages_df(spark, []), str(tmp_path))
    assert warc.build_catalogue(warc.read_warc(spark, str(tmp_path))).count() == 0
    with pytest.raises(FileExistsError):
        warc.write_warc(make_pages_df(spark, []), str(tmp_path))


def test_read_reassembles_out_of_order_segments_and_reports_each_corruption_type(
    spark, tmp_path
):
    records = [
        *segments("whole"),
        *segments("twice") * 2,
        *segments("gap")[:4],
        *segments("gap")[5:],
        *segments("headless")[1:],
        *segments("endless")[:-1],
        *segments("short", total=len(RESPONSE) + 1),
        *segments("conflict"),
        make_warc_record(
            b"other",
            Type="continuation",
            Segment_Origin_ID="conflict",
            Segment_Number=2,
        ),
        make_warc_record(
            RESPONSE,
            Type="response",
            Record_ID="forged",
            Payload_Digest=f"sha1:{digest(b'other')}",
        ),
        make_warc_record(RESPONSE[:60], Type="response", Record_ID="torn"),
    ][::-1]
    (tmp_path / "a.warc").write_bytes(
        b"".join(records[::2]) + make_warc_record(RESPONSE, Type="response")[:-20]
    )
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    actual = {
        row.record_id: row.problem or row.payload
        for row in warc.read_warc(spark, str(tmp_path)).collect()
    }
    assert actual == {
        "whole": PAYLOAD,
        "twice": PAYLOAD,
        "gap": "missing segment",
        "headless": "missing segment",
        "endless": "missing last segment",
        "short": "total length differs",
        "conflict": "conflicting segments",
        "forged": "payload digest differs",
        "torn": "broken chunk framing",
        None: "rest of file unreadable: block cut short",
    }
    oversized_record = (
        warc.read_warc(spark, str(tmp_path), max_record_bytes=50)
        .filter("record_id = 'whole'")
        .first()
    )
    assert (oversized_record.problem, oversized_record.segments) == (
        "too large for one row",
        11,
    )


@pytest.mark.parametrize(
    "body",
    [b"", b"zz\r\n", b"2\r\nabc\r\n0\r\n\r\n", b"2\r\nab\r\n", b"f" * 30 + b"\r\n"],
)
def test_malformed_chunks_raise_only_with_chunked_transfer_encoding(body):
    with pytest.raises(WarcFormatError):
        extract_response_payload(CHUNKED_HEADERS + body)
    assert extract_response_payload(b"HTTP/1.0 200 OK\r\n\r\n" + body) == body
