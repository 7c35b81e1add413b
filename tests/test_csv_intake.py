"""Tests for CSV ingestion against a character-by-character reference parser, using synthetic malformed files."""

import random
import re
from datetime import date, datetime

import pandas as pd
import pytest

from forecourt.operators.cleaning import CleaningSettings
from forecourt.plans import csv_intake
from forecourt.plans.cleaning import run_csv_cleaning
from forecourt.runtime import get_staging_dir
from forecourt.sources import filesystem
from forecourt.sources.csv_records import CsvFiles
from forecourt.sources.schemas import SALES_HEADERS, SCHEMAS
from forecourt.sources.tables import read_path
from tests.support import assert_same_rows, read_report

NULL_TOKENS = {"", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "#N/A"}
NUMBER_PATTERN = r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?"
TYPE_PATTERNS = {
    "empty": "(?!)",
    "boolean": "(?i)true|false",
    "integer": r"[-+]?\d+",
    "decimal": NUMBER_PATTERN,
    "text": "(?s).*",
}
DATE_FORMATS = {
    "yyyy-M-d": "%Y-%m-%d",
    "yyyy/M/d": "%Y/%m/%d",
    "M/d/yyyy": "%m/%d/%Y",
    "M-d-yyyy": "%m-%d-%Y",
    "M.d.yyyy": "%m.%d.%Y",
    "d/M/yyyy": "%d/%m/%Y",
    "d-M-yyyy": "%d-%m-%Y",
    "d.M.yyyy": "%d.%m.%Y",
    "d-MMM-yyyy": "%d-%b-%Y",
    "d MMM yyyy": "%d %b %Y",
    "MMMM d, yyyy": "%B %d, %Y",
}
HEADER = ",".join(SALES_HEADERS.values())


def parse_csv_records(content):
    """Parse CSV content into a list of fields per record, or None for a record with an unclosed quote."""
    records, fields, state = [], [""], "record"
    for character in re.findall(
        r"(?s)\r\n|.", content.removeprefix("\N{BYTE ORDER MARK}") + "\n"
    ):
        if state == "quoted" and character != '"':
            fields[-1] += character
        elif character == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "closed" if state == "quoted" else "quoted"
        elif character.endswith("\n"):
            records = records + [fields] * (state != "record")
            fields = [""]
            state = "record"
        elif character == ",":
            fields, state = [*fields, ""], "field"
        else:
            fields[-1], state = fields[-1] + character, "plain"
    return records + [None] * (state == "quoted")


def accepted(content):
    """Return the header and the well-formed records, keyed by record number and padded with nulls."""
    header, *records = parse_csv_records(content) or [None]
    header = header or []
    return header, {
        record_no: [None if value in NULL_TOKENS else value for value in fields]
        + [None] * (len(header) - len(fields))
        for record_no, fields in enumerate(records, 1)
        if fields and len(fields) <= len(header)
    }


def parse_date_or_none(text, date_format):
    try:
        return datetime.strptime(text.strip(), DATE_FORMATS[date_format]).date()
    except (AttributeError, KeyError, ValueError):
        return None


@pytest.fixture(scope="module")
def contents(sample_dir):
    return (
        pd.read_parquet(f"{sample_dir}/upload_files.parquet")
        .set_index("file_id")
        .content.to_dict()
    )


def test_parses_records_across_input_split_boundaries(spark, tmp_path):
    rng = random.Random(8)
    tokens = ['"', '"', '""', ",", ',"', "\n", "\n", "\r\n", "a", "é", " ", "\rx"]
    file_contents = [
        "a,b,c\n" + "".join(rng.choices(tokens, k=size))
        for size in (3000, 40, 40, 40, 5)
    ]
    file_contents += [
        "",
        "\n\r\n",
        '"never closed\nx',
        '\N{BYTE ORDER MARK}"a\n\nb",\r\n\r\n""\n1',
    ]
    for file_index, content in enumerate(file_contents):
        (tmp_path / f"with space+{file_index}.csv").write_bytes(content.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    files = CsvFiles.read(session, str(tmp_path))

    expected_records, expected_shapes = [], []
    for file_index, content in enumerate(file_contents):
        file_uri, (header, valid_records) = (
            f"file:{tmp_path}/with space+{file_index}.csv",
            accepted(content),
        )
        data_records = [
            (record_no, fields)
            for record_no, fields in enumerate(parse_csv_records(content))
            if record_no or not fields
        ]
        for record_no, fields in data_records:
            reason = (
                None
                if record_no in valid_records
                else "too_many_fields" if fields else "unclosed_quote"
            )
            expected_records.append((file_uri, record_no, fields, reason))
        expected_shapes.append(
            (
                file_uri,
                len(header),
                len(valid_records),
                len(data_records) - len(valid_records),
            )
        )
    actual_df = files.records.selectExpr(
        "file", "record_no", "if(reason <=> 'unclosed_quote', NULL, fields)", "reason"
    )
    assert_same_rows(actual_df, expected_records)
    assert_same_rows(files.shapes(), expected_shapes)


def test_reads_all_uploaded_fields_and_infers_types(spark, sample_dir, contents):
    expected = []
    for file_id, content in contents.items():
        header, records = accepted(content)
        for index, name in enumerate(header):
            values = [
                fields[index]
                for fields in records.values()
                if fields[index] is not None
            ]
            inferred_type = next(
                dtype
                for dtype, pattern in TYPE_PATTERNS.items()
                if all(re.fullmatch(pattern, value) for value in values)
            )
            expected += [
                (file_id, record_no, index + 1, name, inferred_type, fields[index])
                for record_no, fields in records.items()
            ]
    assert_same_rows(csv_intake.read_any_csv(spark, sample_dir), expected)


def test_sales_load_infers_date_format_per_file(spark, sample_dir, contents):
    expected = []
    for file_id, content in contents.items():
        header, records = accepted(content)
        if set(SALES_HEADERS.values()) <= set(header):
            column_indices = list(map(header.index, SALES_HEADERS.values()))
            sales = {
                record_no: [fields[index] for index in column_indices]
                for record_no, fields in records.items()
            }
            date_format = max(
                [None, *DATE_FORMATS],
                key=lambda fmt: sum(
                    bool(parse_date_or_none(sale[1], fmt)) for sale in sales.values()
                ),
            )
            for record_no, (sale_id, raw_date, *raw_values) in sales.items():
                raw_amounts = raw_values[5:]
                if (not raw_date or parse_date_or_none(raw_date, date_format)) and all(
                    re.fullmatch(NUMBER_PATTERN, value or "0") for value in raw_amounts
                ):
                    amounts = [value and float(value) for value in raw_amounts]
                    expected.append(
                        (
                            file_id,
                            record_no,
                            date_format,
                            sale_id,
                            parse_date_or_none(raw_date, date_format),
                            *raw_values[:5],
                            *amounts,
                        )
                    )
    assert len({row[2] for row in expected}) > 3
    assert_same_rows(csv_intake.load_sales_files_job(spark, sample_dir), expected)


def test_sales_load_reports_date_formats_skipped_files_and_rejected_records(
    spark, tmp_path
):
    files = {
        "tie": f"{HEADER}\na, 1/2/2026 ",
        "day_first": f'{HEADER}\nb,1/2/2026\nc,13/2/2026\nd,2026-02-01\ne,,,,,,,1oo\nf,,,,,,,,,,,12th\n"g',
        "named": f'{HEADER}\nh,"MAY 3, 2026"\ni,"Feb 3, 2026"',
        "undated": f"{HEADER}\nj,NA",
        "staff": "Name\nx,y",
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / f"in/{name}.csv").write_text(content)
    sales_df = csv_intake.run_sales_load(
        spark, f"{tmp_path}/in", tmp_path / "out"
    ).select("sale_id", "sale_date")
    expected_dates = {
        "a": date(2026, 1, 2),
        "b": date(2026, 2, 1),
        "c": date(2026, 2, 13),
        "h": date(2026, 5, 3),
        "j": None,
    }
    assert dict(sales_df.collect()) == expected_dates
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine.parquet").select(
            "record_no", "reason"
        ),
        [
            (3, "bad_date"),
            (4, "bad_number"),
            (5, "too_many_fields"),
            (6, "unclosed_quote"),
            (2, "bad_date"),
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/files.parquet").drop("file"),
        [
            (True, "M/d/yyyy"),
            (True, "d/M/yyyy"),
            (True, "MMMM d, yyyy"),
            (True, None),
            (False, None),
        ],
    )


def test_read_path_infers_date_format_and_raises_on_malformed_records(spark, tmp_path):
    (tmp_path / "good.csv").write_text(f"{HEADER}\na,01/31/2026")
    (tmp_path / "bad.csv").write_text(f"{HEADER}\na,01/31/2026,,,,,,,,,,EXTRA")
    assert read_path(
        spark, f"{tmp_path}/good.csv", SCHEMAS["vehicle_sales"]
    ).first().sale_date == date(2026, 1, 31)
    with pytest.raises(ValueError, match="too_many_fields"):
        read_path(spark, f"{tmp_path}/bad.csv", SCHEMAS["vehicle_sales"])


def test_csv_cleaning_preserves_newlines_imputes_booleans_and_removes_staged_tables(
    spark, tmp_path
):
    def list_staged_tables():
        return [
            name
            for name in filesystem.list_names(
                spark, f"{get_staging_dir(spark)}/forecourt"
            )
            if "stage" in name
        ]

    lines = [
        "id,note,amount,paid",
        '1,"Two\nLines",5,TRUE',
        "2,X,6,false,EXTRA",
        "3,X,8,",
        "4,X,,true",
    ]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    staged_before = list_staged_tables()
    outputs = run_csv_cleaning(
        spark, f"{tmp_path}/in.csv", CleaningSettings(), tmp_path / "out"
    )
    assert list_staged_tables() == staged_before
    assert_same_rows(
        outputs.cleaned,
        [("1", "Two\nLines", 5.0, True), ("3", "X", 8.0, True), ("4", "X", 6.5, True)],
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/out/quarantine.parquet").drop("file")
    assert rejected_df.collect() == [(2, "too_many_fields", "2,X,6,false,EXTRA")]
    assert read_report(spark, tmp_path / "out", "column_types").collect()[-1][:3] == (
        "paid",
        "boolean",
        "categorical",
    )


def test_cleans_files_independently_with_per_file_id_column(spark, tmp_path):
    contents = {
        "a.csv": "Code,Team,Pay\nx1, sales,10\nx1,SALES,10\nx2,sales,30\nNA\nx4,ops,5,surplus\n",
        "b.csv": 'Code,Team,Pay\ny1,"night\nshift",1000\ny2,,\n',
        "empty.csv": "",
    }
    (tmp_path / "in").mkdir()
    for name, content in contents.items():
        (tmp_path / "in" / name).write_text(content)
    id_columns_df = spark.sql("SELECT 'a.csv' AS file_name, 'Code' AS id_column")
    cells_df = csv_intake.run_cleaning_each_file(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), id_columns_df
    )

    records = {}
    for cell in cells_df.orderBy("column_no").collect():
        value = cell.number_value if cell.role == "numeric" else cell.text_value
        records.setdefault((cell.file.rpartition("/")[2], cell.record_no), []).append(
            value
        )
    assert records == {
        ("a.csv", 1): ["x1", "Sales", 10],
        ("a.csv", 3): ["x2", "Sales", 30],
        ("a.csv", 4): [None, "Sales", 20],
        ("b.csv", 1): ["Y1", "Night\nShift", 1000],
        ("b.csv", 2): ["Y2", "Night\nShift", 1000],
    }

    def read_output(name):
        return spark.read.parquet(str(tmp_path / "out" / f"{name}.parquet")).where(
            "endswith(file, 'a.csv')"
        )

    assert_same_rows(
        read_output("quarantine").select("record_no", "reason"),
        [(5, "too_many_fields")],
    )
    expected_steps = [
        ("load", 4),
        ("text", 3),
        ("dedup_standardized", 1),
        ("median", 1),
        ("mode", 1),
    ]
    assert_same_rows(
        read_output("audit_log").select("step", "affected"), expected_steps
    )
    quality_df = read_output("quality_summary").select(
        "stage", "row_count", "missing_cells"
    )
    assert_same_rows(quality_df, [("before", 4, 3), ("after", 3, 1)])
