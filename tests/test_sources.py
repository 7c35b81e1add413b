"""Test reading and writing CSV files, output folders and versioned stores. The edge-case strings are synthetic."""

import random
from datetime import date, datetime

import pytest

from forecourt.runtime import create_local_df
from forecourt.sources import store as stores
from forecourt.sources.csv_records import CsvFiles
from forecourt.sources.outputs import OutputFolder
from forecourt.sources.schemas import SCHEMAS
from forecourt.sources.store import VersionedStore
from forecourt.sources.tables import read_path
from tests.support import assert_same_rows


def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("a é,\"'\\\n\r\t#\xa0", k=rng.randint(0, 5)))
        for _ in range(3000)
    ]
    texts += [None, "", "NA", "null", "\\N", '""', "x" * 100_000] * 20
    rows = [(rng.choice(texts), text) for text in texts] + [
        (None, None),
        ("", ""),
        (" ", None),
    ]
    assert_same_rows(
        OutputFolder(spark, tmp_path).csv(
            "texts", create_local_df(spark, rows, "a string, b string")
        ),
        rows,
    )


def test_csv_round_trip_preserves_numeric_and_timestamp_precision(spark, tmp_path):
    numbers = [
        0.1 + 0.2,
        19734000.0,
        -12345678.123456789,
        1e-300,
        3e22,
        1e300,
        float("inf"),
        None,
    ]
    rows = [
        (number, 2**63 - 1, date(1, 1, 1), datetime(2025, 3, 9, 2, 30, 0, 123456))
        for number in numbers
    ]
    df = create_local_df(
        spark, rows, "x double, n bigint, day date, moment timestamp_ntz"
    )
    assert set(
        map(tuple, OutputFolder(spark, tmp_path).report("numbers", df).collect())
    ) == set(rows)
    assert "\n19734000.0," in next(tmp_path.glob("numbers.csv/*.csv")).read_text()


def test_sales_csv_is_read_by_header_names_in_any_order(spark, tmp_path):
    header = "Dealer,Sale ID,Date,Brand,Model,Fuel Type,Region,Units Sold,Unit Price (INR),Discount (%),Revenue (INR)"
    line = '"A, ""B""",S1,2026-01-31,X,NA,CNG,,2,100,7.5,185,x'
    (tmp_path / "sales.csv").write_text(
        f"{header},Note\r\n{line}\r\n", encoding="utf-8-sig"
    )
    sales_df = read_path(spark, str(tmp_path / "sales.csv"), SCHEMAS["vehicle_sales"])
    assert_same_rows(
        sales_df,
        [
            (
                "S1",
                date(2026, 1, 31),
                "X",
                None,
                "CNG",
                None,
                'A, "B"',
                2.0,
                100.0,
                7.5,
                185.0,
            )
        ],
    )


def test_header_allows_empty_and_duplicate_column_names(spark, tmp_path):
    (tmp_path / "one.csv").write_text(",a,a\n0,x,y\n")
    assert CsvFiles.read(spark, str(tmp_path)).table().first().asDict() == {
        "_c0": "0",
        "a1": "x",
        "a2": "y",
    }


def test_rejects_csv_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(ValueError, match="header does not conform"):
        CsvFiles.read(spark, str(tmp_path)).table().collect()


def test_rerun_overwrites_previous_outputs(spark, tmp_path):
    OutputFolder(spark, tmp_path).table("numbers", spark.range(10))
    assert OutputFolder(spark, tmp_path).table("numbers", spark.range(3)).count() == 3


def test_output_cannot_overwrite_its_input(spark, tmp_path):
    output = OutputFolder(spark, tmp_path / "with space")
    numbers_df = output.table("numbers", spark.range(10))
    with pytest.raises(ValueError, match="is an input"):
        output.table("numbers", numbers_df.filter("id > 5"))
    assert numbers_df.count() == 10


def test_rejects_output_folder_with_unmanaged_files(spark, tmp_path):
    (tmp_path / "cleaned.csv").write_text("precious")
    with pytest.raises(FileExistsError):
        OutputFolder(spark, tmp_path)
    assert (tmp_path / "cleaned.csv").read_text() == "precious"


def commit_numbers(store, count):
    with store.commit() as staging:
        staging.table("numbers", store.spark.range(count))


def test_interrupted_commit_is_not_visible_to_readers(spark, tmp_path):
    store = VersionedStore(spark, tmp_path)
    commit_numbers(store, 1)
    with pytest.raises(InterruptedError), store.commit() as staging:
        staging.table("numbers", spark.range(100))
        raise InterruptedError
    assert store.latest("numbers").count() == 1

    commit_numbers(store, 2)
    assert (
        store.last_number(),
        store.latest("numbers").count(),
        store.accumulated("numbers").count(),
    ) == (1, 2, 3)


def test_store_instance_expires_only_its_own_commits(spark, tmp_path):
    commit_numbers(VersionedStore(spark, tmp_path), 1)
    store = VersionedStore(spark, tmp_path)
    commit_numbers(store, 10)
    commit_numbers(store, 100)
    store.retire_own_commits(keep=1)
    assert store.accumulated("numbers").count() == 101
    assert len(list(tmp_path.glob("0*"))) == 2


def test_compaction_preserves_rows_and_reduces_folder_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "MERGED_AT_ONCE", 2)
    store = VersionedStore(spark, tmp_path)
    for count in range(1, 8):
        commit_numbers(store, count)
        store.compact(["numbers"])
    numbers_df = store.accumulated("numbers")
    assert (numbers_df.count(), store.last_number()) == (28, 6)
    assert len({file.split("/")[-3] for file in numbers_df.inputFiles()}) == 3
    assert len(list(tmp_path.glob("0*"))) == 5
