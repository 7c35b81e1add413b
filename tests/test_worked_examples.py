"""Test queries on a small synthetic dataset against hand-calculated results and reports."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import pytest

from forecourt.cli import discover_queries
from forecourt.sources.schemas import SCHEMAS
from tests.odd_tables import NAN, write_table
from tests.support import assert_same_rows, read_report

JAN, FEB, MAR, MAY, JUN = (date(2026, month, 1) for month in (1, 2, 3, 5, 6))

# The MD5 hashes of these sale IDs put every row that passes the plausibility filter in the training split.
SALES = [
    ("b", JAN, "Alda", "m", "CNG", "N", "Ace", 1, 100, 0, 100),
    ("c", FEB, "Alda", "m", "CNG", "N", "Ace", 2, 100, 0, 200),
    ("d", MAR, "Brio", "m", "Petrol", "N", "Ace", 3, 100, 0, 400),
    ("f", MAY, "Brio", "k", "Steam", "N", "Ace", 4, 100, 0, 400),
    ("i", JUN, None, "m", "CNG", "S", "Ace", 5, 100, 0, 400),
    *[("h", JAN, "Alda", "k", "Diesel", "N", "Bob", -1, 100, 10, -250)] * 2,
]
EXPORT = [
    ("r1", "2026-02-01", "Alda", "m", "CNG", "N", "Ace", 1, 100.0, 0.0, 100),
    ("r1", "01-02-2026", " ALDA", "m", "CNG", "N", "Ace", 1, 100.0, 0.0, 100),
    ("r2", "13/02/2026", "Alda", "m", "nan", "N", "Ace", 0, NAN, -5.0, 7),
    ("r2", "02/13/2026", "Brio", "m", None, "N", "Ace", -2, None, -5.0, 7),
    ("r3", "03-03-2026", "Brio", "m", "CNG", "N", "Ace", 3, 300.0, 10.0, 800),
    ("r4", "soon", None, "m", "CNG", "N", "Ace", None, 200.0, 0.0, None),
]
RULES = [
    ("vehicle_sales_raw", "units_sold", "positive"),
    ("vehicle_sales_raw", "unit_price", "non_negative"),
    ("vehicle_sales_raw", "brand", "positive"),
    ("vehicle_sales", "revenue", "odd"),
    ("nowhere", "x", "positive"),
]
TABLES = {
    "vehicle_sales": SALES,
    "vehicle_sales_raw": EXPORT,
    "validity_rules": RULES,
    "sale_quotes": [
        (1, datetime(2026, 7, 1), None, "m", "Petrol", "S", "New", 5, 103, None)
    ],
    "channel_groups": [
        ("Ace", "N", "amber"),
        ("Ace", "S", "indigo"),
        ("Bob", "N", "slate"),
    ],
}

EXPECTED = {
    "dealer_scorecard": [
        ("Ace", 5, 1500, 15, 300.0, 2, "Brio", 1, 150.0),
        ("Bob", 2, -500, -2, -250.0, 1, "Alda", 2, -50.0),
    ],
    "dealer_fuel_pivot": [
        ("Ace", 400, 0, 700, 0, 400, 400 / 15, 0.0, 700 / 15, 0.0, 400 / 15),
        ("Bob", 0, -500, 0, 0, 0, 0.0, 100.0, 0.0, 0.0, 0.0),
    ],
    "peak_and_low_months": [
        ("Alda", "N", 2, FEB, 200, JAN, -400),
        ("Brio", "N", 2, MAR, 400, MAR, 400),
    ],
    "discount_sensitivity": [
        ("N", 2, 5.0, 300.0, -160.0, -1.0),
        ("S", 1, 0.0, 400.0, None, None),
    ],
    # A linear trend fitted to 100 and 200 predicts 300, 400 and 500.
    "forecast_backtest": [
        ("Ace", 2, 1200, 1200.0, 200 / 3, math.sqrt(20_000 / 3), 50 / 3)
    ],
    "conflicting_sale_ids": [("r2", 2, 2, "brand,units_sold")],
    "spelling_variants": [
        ("brand", "Alda", "alda", 2, 200 / 3, True),
        ("brand", " ALDA", "alda", 1, 100 / 3, False),
    ],
    "date_layout_profile": [
        ("iso", 1, FEB, FEB),
        ("ambiguous", 1, date(2026, 1, 2), date(2026, 1, 2)),
        ("day_first_only", 1, date(2026, 2, 13), date(2026, 2, 13)),
        ("month_first_only", 1, date(2026, 2, 13), date(2026, 2, 13)),
        ("same_either_way", 1, date(2026, 3, 3), date(2026, 3, 3)),
        ("unparseable", 1, None, None),
    ],
    "rule_violation_counts": [
        (*RULES[0], "checked", 5, 2, -2.0),
        (*RULES[1], "checked", 4, 0, None),
        (*RULES[2], "no_column", None, None, None),
        (*RULES[3], "unknown_rule", None, None, None),
        (*RULES[4], "no_table", None, None, None),
    ],
    # Feature vector layout: three numeric features, then Alda, Brio, null; CNG, Petrol, Steam; N, S; Ace.
    "encode_quote_features": [(1, math.sqrt(2), 3.0, None, 5, 7, 10, None, 12)],
}

# Maps queries that also write a report to (output directory prefix, report name, expected rows).
REPORTS = {
    "drop_duplicate_rows": ("duplicates", "removed_rows", [(6, 6, 0)]),
    "parse_mixed_dates": (
        "mixed-dates",
        "changes",
        [("dates", "month_first", 1, None, None)],
    ),
    "null_invalid_numbers": (
        "invalid-numbers",
        "changes",
        [
            ("invalid", "units_sold", 2, None, None),
            ("invalid", "unit_price", 0, None, None),
        ],
    ),
    "impute_median": (
        "impute-median",
        "changes",
        [
            ("median", "units_sold", 1, 1.0, None),
            ("median", "unit_price", 2, 150.0, None),
            ("median", "discount_pct", 0, 0.0, None),
            ("median", "revenue", 1, 100.0, None),
        ],
    ),
    "recompute_revenue": (
        "recompute-revenue",
        "changes",
        [("recompute", "revenue", 1, None, None)],
    ),
    "refine_channel_groups": ("refined-groups", "convergence", [(1, 0.0)]),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("examples"))
    for name in SCHEMAS:
        write_table(folder, name, TABLES.get(name, []))
    return folder


@pytest.fixture(scope="module")
def results(spark, data_dir):
    with ThreadPoolExecutor(4) as pool:
        queries = {name: discover_queries()[name] for name in EXPECTED}
        return {
            name: pool.submit(lambda run: run(spark, data_dir).collect(), run)
            for name, run in queries.items()
        }


def run_and_get_output_dir(spark, data_dir, query, prefix):
    """Run a query and return the output directory it created."""
    output_root = Path(spark.conf.get("spark.checkpoint.dir"), "forecourt")
    existing_dirs = set(output_root.glob(f"{prefix}-*"))
    discover_queries()[query](spark, data_dir)
    (output_dir,) = set(output_root.glob(f"{prefix}-*")) - existing_dirs
    return output_dir


@pytest.mark.parametrize("query", EXPECTED)
def test_results(results, query):
    assert_same_rows(results[query].result(), EXPECTED[query])


@pytest.mark.parametrize("query", REPORTS)
def test_reports(spark, data_dir, query):
    prefix, report, expected = REPORTS[query]
    assert_same_rows(
        read_report(
            spark, run_and_get_output_dir(spark, data_dir, query, prefix), report
        ),
        expected,
    )


def test_scaling_parameters_are_saved(spark, data_dir):
    output_dir = run_and_get_output_dir(
        spark, data_dir, "scaled_channel_features", "channel-scaling"
    )
    scaling = json.loads((output_dir / "scaling.json").read_text())
    assert scaling["means"]["total_revenue"] == pytest.approx((1100 + 400 - 500) / 3)
    assert scaling["deviations"]["num_transactions"] == pytest.approx(math.sqrt(14) / 3)


def test_forecast_job_writes_trend_report(spark, data_dir):
    trend_df = read_report(
        spark,
        run_and_get_output_dir(spark, data_dir, "revenue_forecast_job", "forecast"),
        "trend",
    )
    expected = [
        (JAN, 100, 140.0),
        (FEB, 200, 220.0),
        (MAR, 400, 300.0),
        (MAY, 400, 380.0),
        (JUN, 400, 460.0),
    ]
    assert_same_rows(trend_df.select("month", "revenue", "fitted"), expected)
