"""Test loading CSV uploads. The input lines are synthetic, and some are deliberately malformed."""

import re
from datetime import datetime
from unittest import mock

import pytest

from forecourt.operators.joins import Lookup
from forecourt.operators.uploads import Uploads
from forecourt.plans import uploads
from forecourt.runtime import create_local_df
from forecourt.sources.outputs import OutputFolder
from forecourt.sources.schemas import SCHEMAS
from forecourt.sources.tables import read_table
from tests.support import assert_same_rows, physical_plan


def number_lines(*files):
    return [
        (file_id, line_no, text)
        for file_id, lines in enumerate(files, 1)
        for line_no, text in enumerate(lines, 1)
    ]


def make_lines_df(spark, *files):
    return create_local_df(spark, number_lines(*files), SCHEMAS["export_lines"])


def test_rejected_lines_are_quarantined_with_their_reason(spark, tmp_path):
    header = "Units Sold,Sale ID,Note,Sale ID"
    body = [
        '2,"a,""b""",x,other',
        "",
        '1,"a,x,y',
        "1,a",
        "1e3,a,x,y",
        'NA,5" by 6",x,y',
        header,
    ]
    lines_df = make_lines_df(spark, [header, *body])
    loaded_df = uploads.run_load(lines_df, tmp_path).select(
        "line_no", "sale_id", "units_sold", "brand"
    )
    assert_same_rows(loaded_df, [(2, 'a,"b"', 2.0, None), (7, '5" by 6"', None, None)])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine.parquet")),
        [
            (1, 4, "bad_quotes", '1,"a,x,y'),
            (1, 5, "bad_field_count", "1,a"),
            (1, 6, "bad_number", "1e3,a,x,y"),
            (1, 8, "bad_number", header),
        ],
    )
    schema_drift = spark.read.parquet(str(tmp_path / "files.parquet")).first()
    assert (len(schema_drift.absent_columns), schema_drift.unknown_columns) == (
        9,
        ["Note"],
    )


def test_header_detection_does_not_sort_or_shuffle_line_text(spark, odd_dir):
    with mock.patch.object(Lookup, "of", wraps=Lookup.of) as lookup_spy:
        Uploads(read_table(spark, odd_dir, "export_lines"))
    plan_nodes = [
        node
        for call in lookup_spy.call_args_list
        for node in physical_plan(*call.args).split("\n\n")
    ]
    assert not [
        node
        for node in plan_nodes
        if re.match(r"\(\d+\) (Sort|Exchange)", node) and "line_text" in node
    ]


def test_resent_file_detection_requires_same_lines_in_same_order(
    spark, many_partitions
):
    body = [f"S{number}" for number in range(200)]
    files = [
        ["h", *body],
        ["h", *body[::-1]],
        ["h", *body],
        ["h", *body, "S1", "S1"],
        ["h", *body[::-1]],
        ["h", *body],
    ]
    assert_same_rows(
        Uploads(make_lines_df(spark, *files)).resent_files(), [(3, 1), (5, 2), (6, 1)]
    )


def test_incremental_load_recovers_from_partial_failure(
    spark, odd_dir, tmp_path, monkeypatch
):
    lines_df = read_table(spark, odd_dir, "export_lines")
    store_dir = tmp_path / "store"
    store = uploads.run_incremental_load(lines_df, store_dir, max_files=2)
    original_write = OutputFolder.table

    def fail_after_sales_write(folder, name, df):
        if name == "files":
            raise InterruptedError
        return original_write(folder, name, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(OutputFolder, "table", fail_after_sales_write)
        uploads.run_incremental_load(lines_df, store_dir)
    assert store.accumulated("files").count() == 2

    uploads.run_incremental_load(lines_df, store_dir)
    uploads.run_incremental_load(lines_df, store_dir)
    assert store.last_number() == 1
    assert_same_rows(
        store.accumulated("sales"), uploads.run_load(lines_df, tmp_path / "once")
    )
    assert_same_rows(
        store.accumulated("quarantine"),
        spark.read.parquet(str(tmp_path / "once/quarantine.parquet")),
    )


def test_restarted_run_reuses_completed_stages(spark, tmp_path, monkeypatch):
    upload = [
        "Sale ID,Brand,Region,Units Sold,Unit Price (INR),Discount (%)",
        "S1,alda,north,2,100,10",
        ",x,y,1,1,1",
    ]
    lines_df = make_lines_df(spark, upload, upload)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(uploads, "run_cleaning", raise_interrupted)
        uploads.run_uploads_to_dashboard(lines_df, tmp_path)

    monkeypatch.setattr(uploads, "Uploads", raise_interrupted)
    kpis = (1, 180.0, 2.0, 180.0, "Alda")
    expected = [("all", "All Regions", *kpis), ("region", "North", *kpis)]
    assert_same_rows(uploads.run_uploads_to_dashboard(lines_df, tmp_path), expected)

    monkeypatch.setattr(uploads, "run_cleaning", raise_interrupted)
    assert_same_rows(uploads.run_uploads_to_dashboard(lines_df, tmp_path), expected)

    monkeypatch.undo()
    assert (
        uploads.run_uploads_to_dashboard(make_lines_df(spark, upload[:1]), tmp_path)
        .first()
        .transactions
        == 0
    )


def test_unknown_schema_uploads_are_cleaned_per_layout_without_data_loss(
    spark, tmp_path
):
    valid_lines = [f"e{number},23.04.90,sales,100" for number in range(20)]
    staff_file = ["Staff ID,DOB,Team,Pay", *valid_lines, "x1,1.2.91, SALES,1oo"]
    reordered_file = [
        "Pay,Team,Staff ID,DOB",
        "100,sales,e0,23.04.90",
        "100.0,Sales,e1,1990-04-23",
    ]
    other_file = [
        "Pay,Staff ID,Active",
        "NA,x2,TRUE",
        "7,x3,",
        "Pay,Staff ID,Active",
        "too,short",
    ]
    cells_df = uploads.run_cleaning_any_uploads(
        make_lines_df(spark, staff_file, reordered_file, other_file), tmp_path
    )

    def read_output(name, *columns):
        return spark.read.parquet(f"{tmp_path}/{name}.parquet").select(*columns)

    assert cells_df.count() == 21 * 4 + 2 * 3
    value_columns = (
        "column_name",
        "text_value",
        "number_value",
        "date_value",
        "was_filled",
    )
    assert_same_rows(
        cells_df.where("file_id = 3 OR line_no = 22").select("line_no", *value_columns),
        [
            (22, "Staff ID", "x1", None, None, False),
            (22, "DOB", None, None, datetime(1991, 2, 1), False),
            (22, "Team", "Sales", None, None, False),
            (22, "Pay", None, 100.0, None, True),
            (2, "Staff ID", "x2", None, None, False),
            (2, "Pay", None, 7.0, None, True),
            (2, "Active", "true", None, None, False),
            (3, "Staff ID", "x3", None, None, False),
            (3, "Pay", None, 7.0, None, False),
            (3, "Active", "true", None, None, True),
        ],
    )
    assert_same_rows(
        read_output("unreadable_numbers", "*").drop("layout"), [(1, 22, "Pay", "1oo")]
    )
    assert_same_rows(
        read_output("quarantine", "line_no", "reason"),
        [(4, "repeated_header"), (5, "bad_field_count")],
    )
    staff_audit = [
        ("load", None, 23),
        ("dedup_raw", None, 1),
        ("unreadable", "Pay", 1),
        ("text", "Team", 21),
    ]
    staff_audit += [("dedup_standardized", None, 1), ("median", "Pay", 1)]
    other_audit = [
        ("load", None, 2),
        ("text", "Active", 1),
        ("median", "Pay", 1),
        ("mode", "Active", 1),
    ]
    assert_same_rows(
        read_output("audit_log", "step", "column_name", "affected"),
        staff_audit + other_audit,
    )
    assert_same_rows(
        read_output(
            "quality_summary",
            "stage",
            "row_count",
            "column_count",
            "missing_cells",
            "duplicate_rows",
        ),
        [
            ("before", 23, 4, 0, 1),
            ("after", 21, 4, 0, 0),
            ("before", 2, 3, 2, 0),
            ("after", 2, 3, 0, 0),
        ],
    )


def test_cleaned_lines_have_only_source_file_columns(spark, odd_dir):
    headers = Uploads(
        read_table(spark, odd_dir, "export_lines")
    ).headers.table.collect()
    line_columns = (
        uploads.clean_any_csv_job(spark, odd_dir)
        .toPandas()
        .groupby(["file_id", "line_no"])
        .column_name.agg(sorted)
    )
    file_columns = {header.file_id: sorted(header.names) for header in headers}
    assert len(line_columns) > 150 and all(
        actual == file_columns[file_id] for (file_id, _), actual in line_columns.items()
    )
