"""Tests for the cleaning pipeline, using small synthetic datasets with deliberate data quality issues."""

import math
import re
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from forecourt.operators.cleaning import CleaningSettings, clean
from forecourt.operators.faults import FaultRates, inject_faults
from forecourt.operators.missing import find_columns_with_nulls
from forecourt.operators.quality import profile_text_inconsistency
from forecourt.operators.roles import Roles, guess_id_column, infer_types
from forecourt.plans import cleaning
from forecourt.plans.cleaning import (
    DAY_FIRST_SALES_SETTINGS,
    SALES_SETTINGS,
    run_cleaning,
    run_messy_export,
)
from forecourt.runtime import create_local_df
from forecourt.sources.csv_records import CsvFiles
from forecourt.sources.outputs import OutputFolder
from forecourt.sources.tables import read_table
from tests.support import assert_same_rows, physical_plan, read_report

SETTINGS = CleaningSettings(
    id_column="Ref.",
    rules={
        "Qty": "positive",
        "Price (net)": "non_negative",
        "Absent": "positive",
        "Fuel": "positive",
    },
    formulas={"Total": "Qty * `Price (net)`", "Absent": "1"},
)


@pytest.fixture
def export(spark):
    rows = [
        ("a ", "09-04-2025", "CNG", 1, 0.5, 1.0, None, True),
        ("a ", "09-04-2025", "CNG", 1, 0.5, 1.0, None, True),
        ("b", "2025-04-23", "PETROL", 2, 1.25, 99.0, None, None),
        ("b", "23/04/2025", " petrol\t", 2, 1.25, 99.0, None, None),
        ("c", "soon", "cng", 0, -1.0, float("nan"), None, False),
        ("d", None, "CNG ", 5, None, 7.0, None, False),
        (None, "nan", "nan", 6, 4.0, 24.0, None, False),
    ]
    schema = "`Ref.` string, `Sale Date` string, Fuel string, Qty int, `Price (net)` double, Total double"
    return create_local_df(spark, rows, f"{schema}, value string, paid boolean")


def test_runs_all_cleaning_steps_on_custom_schema(spark, export, tmp_path):
    outputs = run_cleaning(export, SETTINGS, tmp_path)
    assert_same_rows(
        outputs.cleaned,
        [
            ("a ", date(2025, 9, 4), "CNG", 1.0, 0.5, 0.0, "Unknown", True),
            ("b", date(2025, 4, 23), "Petrol", 2.0, 1.25, 2.0, "Unknown", False),
            ("c", None, "Cng", 3.5, 1.25, 4.0, "Unknown", False),
            ("d", None, "CNG", 5.0, 1.25, 6.0, "Unknown", False),
            (None, None, "CNG", 6.0, 4.0, 24.0, "Unknown", False),
        ],
    )
    assert [entry[:6] for entry in outputs.audit.collect()] == [
        (1, "load", None, 7, None, None),
        (2, "dedup_raw", None, 1, None, None),
        (3, "text", "Fuel", 3, None, None),
        (4, "dates", "Sale Date", 1, None, None),
        (5, "dedup_standardized", None, 1, None, None),
        (6, "invalid", "Qty", 1, None, None),
        (7, "invalid", "Price (net)", 1, None, None),
        (8, "median", "Qty", 1, 3.5, None),
        (9, "median", "Price (net)", 2, 1.25, None),
        (10, "median", "Total", 1, 15.5, None),
        (11, "mode", "Fuel", 1, None, "CNG"),
        (12, "mode", "value", 5, None, "Unknown"),
        (13, "mode", "paid", 1, None, "false"),
        (14, "recompute", "Total", 2, None, None),
    ]
    *_, score = outputs.summary.collect()
    log_lines = (tmp_path / "audit_log.txt").read_text().splitlines()
    assert log_lines[0] == "  1. Read 7 rows"
    assert (
        log_lines[-1]
        == f"Quality score (0 to 100): {score.before_value} before, {score.after_value} after"
    )
    assert read_report(spark, tmp_path, "cleaned").columns == export.columns
    assert read_report(spark, tmp_path, "missing_by_column").collect()[-1][:3] == (
        "value",
        7,
        100.0,
    )

    run_cleaning(export.filter("Qty = 1"), SETTINGS, tmp_path)
    assert read_report(spark, tmp_path, "cleaned").count() == 1


def test_reports_reuse_counts_from_cleaning_steps(export, tmp_path, monkeypatch):
    original_report, scans = OutputFolder.report, {}

    def report_spy(folder, name, df, *order_by):
        scans[name] = re.findall(r"ReadSchema: struct<(.*)>", physical_plan(df))
        return original_report(folder, name, df, *order_by)

    monkeypatch.setattr(OutputFolder, "report", report_spy)
    monkeypatch.setattr(
        type(export),
        "count",
        lambda _: pytest.fail("A table was read only to count its rows"),
    )
    run_cleaning(export, SETTINGS, tmp_path)
    assert scans["missing_by_column"] == []
    # Two scans remain: one for spelling variants in the input and one for duplicates created by imputation.
    assert sum("Fuel" in columns for columns in scans["quality_summary"]) == 2


@pytest.mark.parametrize(
    "kept, settings",
    [
        ("true", SETTINGS),
        ("true", replace(SETTINGS, spelling="commonest", formulas={"digits": "Qty"})),
        ("true", replace(SETTINGS, missing_as_category=True)),
        ("`Ref.` IS NULL", SETTINGS),
        ("false", SETTINGS),
    ],
)
def test_reusing_counts_does_not_change_rows_or_reports(export, kept, settings):
    # Synthetic free text with two case variants; after imputation, only one of them is still a singleton.
    remarks = F.expr(
        "CASE Qty WHEN 5 THEN repeat('x', 30) WHEN 0 THEN repeat('X', 30) END"
    )
    extra_columns = {
        "remark": remarks,
        "yard id": F.col("Fuel"),
        "digits": F.expr("concat(' ', Qty)"),
    }
    df = export.union(export).withColumns(extra_columns).filter(kept)
    baseline = clean(df, settings)
    reused = clean(df, settings, reported=True)
    assert_same_rows(reused.rows, baseline.rows)
    assert_same_rows(reused.audit(), baseline.audit())
    assert_same_rows(reused.summary(), baseline.summary())
    assert_same_rows(
        find_columns_with_nulls(reused.source, reused.profile),
        find_columns_with_nulls(baseline.source),
    )


def test_generates_reports_without_string_columns(spark, tmp_path):
    outputs = run_cleaning(
        create_local_df(spark, [[1.0], [None]], "x double"),
        CleaningSettings(),
        tmp_path,
    )
    assert {("Missing Cells", 2, 1.0, 0.0), ("Duplicate Rows", 4, 0.0, 1.0)} < set(
        outputs.summary.collect()
    )


def test_applies_most_frequent_spelling_and_day_first_dates(export):
    cleaned_df = clean(
        export, replace(SETTINGS, spelling="commonest", day_first=True)
    ).rows
    expected = [
        (date(2025, 4, 9), "CNG"),
        (date(2025, 4, 23), "PETROL"),
        *[(None, "CNG")] * 3,
    ]
    assert_same_rows(cleaned_df.select("Sale Date", "Fuel"), expected)


def test_missing_as_category_skips_string_imputation(export):
    result = clean(
        export,
        replace(
            SETTINGS, missing_as_category=True, formulas={"Total": F.col("Qty") * 2}
        ),
    )
    assert_same_rows(
        result.rows.filter("Qty = 6").select("Fuel", "value", "Total"),
        [("Nan", "Nan", 12.0)],
    )
    assert [
        entry.column_name for entry in result.audit().collect() if entry.step == "mode"
    ] == ["paid"]


def test_cleans_groups_independently(spark):
    long_text = "a remark that is long enough to be free text"
    rows = [
        (1, "red", 1),
        (1, "RED ", 4),
        (1, "red", 9),
        (1, None, None),
        (2, long_text, None),
        (3, None, 7),
    ]
    result = clean(
        create_local_df(spark, rows, "part int, note string, size int"),
        CleaningSettings(),
        by=["part"],
    )
    first_group = [(1, "Red", 1.0), (1, "RED", 4.0), (1, "Red", 9.0), (1, "Red", 4.0)]
    expected = [*first_group, (2, long_text, None), (3, "Unknown", 7.0)]
    assert_same_rows(result.rows, expected)


@pytest.mark.parametrize(
    "schema, value",
    [("x double", 1.0), ("x string", "A"), ("dob date", date(2000, 1, 1))],
)
def test_cleans_table_with_single_column_role(spark, schema, value):
    result = clean(create_local_df(spark, [[value]] * 2, schema), CleaningSettings())
    assert_same_rows(result.rows, [(value,)])
    assert ("Data Quality Score", 6, 50.0, 100.0) in result.summary().collect()


def test_selects_most_frequent_spelling_per_group(spark):
    rows = [
        (1, "Red", 1),
        (1, "Red", 2),
        (1, "RED", 3),
        (2, "RED", 1),
        (2, "RED", 2),
        (2, "Red", 3),
    ]
    df = create_local_df(spark, rows, "part int, colour string, size int")
    result = clean(df, CleaningSettings(spelling="commonest"), by=["part"])
    assert_same_rows(
        result.rows.select("part", "colour").distinct(), [(1, "Red"), (2, "RED")]
    )


def test_column_names_allow_reserved_words_and_special_characters(spark):
    names = ["column_name", "value", "count", "a.b", "c`d", "it's {x}", "e:f", "select"]
    df = create_local_df(
        spark, [[" ab"] * 8, [None] * 8], ", ".join(f"c{n} string" for n in range(8))
    ).toDF(*names)
    result = clean(df, CleaningSettings())
    assert [row.asDict() for row in result.rows.collect()] == [
        dict.fromkeys(names, "Ab")
    ] * 2
    assert [entry.column_name for entry in result.audit().collect()] == [
        None,
        *names,
        *names,
    ]
    assert ("Inconsistent Text Entries", 5, 8.0, 0.0) in result.summary().collect()


def test_second_pass_only_removes_duplicates_created_by_imputation(spark, odd_dir):
    first_pass_df = clean(
        read_table(spark, odd_dir, "vehicle_sales_raw"), SALES_SETTINGS
    ).rows
    assert_same_rows(
        clean(first_pass_df, SALES_SETTINGS).rows, first_pass_df.distinct()
    )


def test_rejects_invalid_spelling_setting():
    with pytest.raises(ValueError, match="spelling"):
        CleaningSettings(spelling="shouting")


def test_role_detection_prefers_column_name_over_type(export):
    roles = Roles.detect(
        export.withColumnRenamed("Qty", "Updates").schema, exclude=["Ref."]
    )
    assert roles == Roles(
        ("Sale Date", "Updates"), ("Price (net)", "Total"), ("Fuel", "value"), ("paid",)
    )
    assert guess_id_column(["paid", "Valid", "Sale ID", "stock_id"]) == "Sale ID"


def test_inconsistency_counts_match_for_id_and_text_columns(spark):
    values = ["S1", "s1", "S2", "S2", " S2", "S3", "s4", "s4 ", "ß", "SS", None]
    profile_df = profile_text_inconsistency(
        create_local_df(
            spark, zip(values, values, strict=True), "sale_id string, plain string"
        )
    )
    assert_same_rows(
        profile_df, [(name, 10, 2, 5, 7, 9, 6) for name in ("sale_id", "plain")]
    )


def test_infers_types_from_all_values(spark):
    rows = [("007", " 1", "1", "1", None, "20250101")] * 19 + [
        ("8", "-2", "2.5e1", "two", None, "20250102")
    ]
    raw_df = create_local_df(
        spark,
        rows,
        "id string, whole string, real string, typo string, void string, dob string",
    )
    typed_df, column_types_df = infer_types(raw_df, keep_as_text=["id"])
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "string",
        "bigint",
        "double",
        "string",
        "double",
        "string",
    ]
    assert ("8", -2, 25.0, "two", None, "20250102") in typed_df.collect()
    assert {
        ("typo", "string", "categorical", 20),
        ("void", "double", "numeric", 0),
    } < set(column_types_df.collect())


def test_long_numeric_codes_remain_strings(spark):
    typed_df, _ = infer_types(
        create_local_df(spark, [("9" * 15, "9" * 16)], "amount string, code string")
    )
    assert typed_df.dtypes == [("amount", "bigint"), ("code", "string")]


def test_parses_free_form_inventory_dates(spark, sample_dir):
    date_formats = ["%Y-%m-%d", "%d-%m-%Y", "%d/%m/%Y", "%m-%d-%Y", "%m/%d/%Y"]
    date_formats += [
        "%Y/%m/%d",
        "%d.%m.%y",
        "%d %b %Y",
        "%B %d, %Y",
        "%Y-%m-%d %H:%M:%S",
    ]

    def parse_expected(text):
        for date_format in date_formats:
            try:
                return datetime.strptime((text or "").strip(), date_format)
            except ValueError:
                continue
        return None

    rows = cleaning.parse_free_form_dates(spark, sample_dir).collect()
    assert len(rows) == read_table(spark, sample_dir, "dealer_stock_raw").count()
    for row in rows:
        raw_dates = row.arrival_date_text, row.count_timestamp_text
        assert (row.arrival_date, row.count_timestamp) == tuple(
            map(parse_expected, raw_dates)
        )
        assert row.unparsed_values == sum(
            text is not None and parse_expected(text) is None for text in raw_dates
        )


@pytest.fixture
def tidy_sales(spark):
    return spark.range(20_000).selectExpr(
        "string(id) AS sale_id",
        "DATE '2025-04-09' AS sale_date",
        "'Alda' AS brand",
        "'i20' AS model",
        "'Petrol' AS fuel_type",
        "'North' AS region",
        "'Zoo' AS dealer",
        "2L AS units_sold",
        "100L AS unit_price",
        "10L AS discount_pct",
        "180L AS revenue",
    )


def test_injects_faults_at_configured_rates(spark, tidy_sales, tmp_path):
    messy_df = run_messy_export(tidy_sales.union(tidy_sales), tmp_path)
    uppercase_duplicate_rate = 0.04 / 1.04
    expected_rates = {
        "unit_price IS NULL": 0.05,
        "discount_pct IS NULL": 0.06 * 0.97,
        "fuel_type IS NULL": 0.04,
        "region IS NULL": 0.03,
        "fuel_type = 'petrol'": 0.96 * 0.12,
        "fuel_type = 'PETROL'": 0.96 * (0.12 + 0.66 * uppercase_duplicate_rate),
        "fuel_type = '  Petrol  '": 0.96 * 0.10 * (1 - uppercase_duplicate_rate),
        "region = 'NORTH'": 0.97 * 0.10,
        "dealer = '  Zoo  '": 0.15,
        "sale_date = '2025-04-09'": 0.6,
        "sale_date = '09/04/2025'": 0.2,
        "discount_pct = -5": 0.03,
        "units_sold = 0": 0.02,
        "dealer = '  Zoo  ' AND sale_date = '09-04-2025'": 0.15 * 0.2,
    }
    row_count, distinct_id_count, *counts = messy_df.selectExpr(
        "count(*)",
        "count(DISTINCT sale_id)",
        *[f"count_if({condition})" for condition in expected_rates],
    ).first()
    assert distinct_id_count == 20_000
    assert row_count == pytest.approx(20_000 * 1.06 * 1.04, abs=200)
    for (condition, rate), count in zip(expected_rates.items(), counts, strict=True):
        assert abs(count - row_count * rate) < 4 * math.sqrt(
            row_count * rate * (1 - rate)
        ), condition

    assert_same_rows(inject_faults(tidy_sales.repartition(3)), messy_df)
    assert inject_faults(tidy_sales, seed=1).exceptAll(messy_df).count() > 10_000
    written_df = CsvFiles.read(spark, str(tmp_path / "messy_sales.csv")).table()
    assert_same_rows(
        written_df.select("Sale ID", "Dealer"), messy_df.select("sale_id", "dealer")
    )


def test_zero_fault_rates_leave_data_unchanged(tidy_sales):
    zero_rates = FaultRates(
        blanks={},
        repeats=0,
        shouted_repeats=0,
        misspellings={},
        date_layouts={},
        impossible={},
    )
    assert_same_rows(
        inject_faults(tidy_sales, zero_rates).withColumn(
            "sale_date", F.to_date("sale_date")
        ),
        tidy_sales,
    )


def test_cleaning_repairs_injected_faults(tidy_sales):
    cleaned_df = clean(inject_faults(tidy_sales), DAY_FIRST_SALES_SETTINGS).rows
    assert cleaned_df.subtract(tidy_sales).isEmpty()
    assert cleaned_df.distinct().count() == 20_000
