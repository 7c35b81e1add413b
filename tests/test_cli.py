"""CLI tests on synthetic sales data, including chained jobs that read each other's output."""

from datetime import date

import pytest

from forecourt.cli import main
from forecourt.sources.store import VersionedStore
from forecourt.sources.tables import table_path
from tests.support import assert_same_rows, read_report

EXPORT = """\
Sale ID,Date,Brand,Model,Fuel Type,Region,Dealer,Units Sold,Unit Price (INR),Discount (%),Revenue (INR)
T1,05-01-2026,Alda,i20,CNG,North,"Zoo, Ltd",1,100,0,100
T1,2026-01-05,ALDA,i20,cng,North,"Zoo, Ltd",1,100,0,100
T2,05/02/2026,Alda,i20,CNG,N/A,"Zoo, Ltd",0,100,0,1
T3,2026-03-05,Alda,i20,CNG,  North  ,"Zoo, Ltd",3,,0,300
"""


def test_raw_csv_to_dashboard_and_forecast_end_to_end(spark, tmp_path, capsys):
    (tmp_path / "export.csv").write_text(EXPORT)
    formula = (
        "Revenue (INR)=`Units Sold` * `Unit Price (INR)` * (1 - `Discount (%)` / 100)"
    )
    options = [
        "--day-first",
        "--spelling",
        "commonest",
        "--rule",
        "Units Sold=positive",
        "--formula",
        formula,
    ]
    main(["clean", f"{tmp_path}/export.csv", f"{tmp_path}/clean", *options])
    assert "Data Quality Score" in capsys.readouterr().out

    main(
        [
            "dashboard",
            f"{tmp_path}/clean/cleaned.csv",
            f"{tmp_path}/dashboard",
            "--region",
            "North",
        ]
    )
    kpis_df = read_report(spark, tmp_path / "dashboard", "kpis")
    assert_same_rows(kpis_df, [("region", "North", 3, 600.0, 6.0, 200.0, "Alda")])

    main(
        [
            "forecast",
            f"{tmp_path}/clean/cleaned.csv",
            f"{tmp_path}/forecast",
            "--by",
            "dealer",
            "--horizon",
            "1",
        ]
    )
    forecast_df = read_report(spark, tmp_path / "forecast", "forecast").select(
        "dealer", "month", "forecast_revenue"
    )
    assert_same_rows(forecast_df, [("Zoo, Ltd", date(2026, 4, 1), 400.0)])


def test_stream_processes_available_data_and_stops(spark, odd_dir, tmp_path):
    main(
        ["stream", table_path(odd_dir, "sale_feed"), str(tmp_path), "--job", "archive"]
    )
    assert VersionedStore(spark, tmp_path).accumulated("messages").count() == 122


def test_runs_predefined_query_by_name(spark, odd_dir, tmp_path):
    main(["query", odd_dir, str(tmp_path), "--name", "monthly_revenue_dense"])
    assert spark.read.parquet(f"{tmp_path}/monthly_revenue_dense.parquet").count() == 66


@pytest.mark.parametrize(
    "line", ["clean --rule positive", "stream --job score", "query --name nothing"]
)
def test_rejects_incomplete_or_invalid_options(spark, tmp_path, line):
    command, *options = line.split()
    with pytest.raises(SystemExit):
        main([command, str(tmp_path), f"{tmp_path}/out", *options])
