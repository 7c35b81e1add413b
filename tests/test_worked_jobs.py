"""End-to-end job tests on small synthetic datasets with deliberate errors and hand-computed expected results."""

import hashlib
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from forecourt.cli import discover_queries
from forecourt.sources.schemas import SALES_HEADERS, SCHEMAS
from tests.odd_tables import NAN, write_table
from tests.support import assert_same_rows
from tests.test_worked_examples import SALES
from tests.test_worked_examples import TABLES as BOOKED

JAN, FEB, MAR, APR, MAY, JUN, JUL, AUG, SEP = (
    date(2026, month, 1) for month in range(1, 10)
)
MARCH_13 = date(2026, 3, 13)

# A row and its exact duplicate, a near-duplicate, a row with invalid numbers, and a row with missing values.
EXPORT = [
    *[("r1", "2026-02-01", "Alda", "m", "CNG", "N", "Ace", 1, 100.0, 0.0, 100)] * 2,
    ("r1", "02/01/2026", " alda", "m", "CNG", "N", "Ace", 1, 100.0, 0.0, 100),
    ("r2", "13/03/2026", "Brio", "m", "nan", "N", "Ace", 0, NAN, -5.0, 7),
    ("r3", "soon", None, "m", "CNG", "N", "Ace", 3, 300.0, 10.0, None),
]
UPLOADS = {
    1: [",".join(map(str, row)) for row in [SALES_HEADERS.values(), *EXPORT]],
    2: ["Sale ID,Units Sold", "NA,2", "s9,two", "s9", 's9,"3', ""],
}
REMARK = "a remark that is long enough to be free text"
STOCK = [
    *[
        (
            " k1",
            "2026-02-01",
            "2026-02-01 10:00:00",
            " ace motors",
            "GTQ",
            "red",
            None,
            2,
            10.0,
            20.0,
            REMARK,
        )
    ]
    * 2,
    (
        "k2",
        "13/03/2026",
        "2026-02-30 10:00:00",
        "ACE MOTORS",
        "VXQ450",
        "nan",
        None,
        -1,
        NAN,
        5.0,
        None,
    ),
    ("k3", None, "2026-03-01", None, "4zo", "BLUE", None, 0, 30.0, None, "nan"),
]
# A new sale delivered twice and then updated to region S, an update to an existing sale, and a no-op update.
FEED = [
    *[
        (
            1,
            datetime(2026, 7, 1, 9),
            "n1",
            JUL,
            "Alda",
            "m",
            "CNG",
            "N",
            "Ace",
            1,
            100,
            0,
            100,
        )
    ]
    * 2,
    (
        2,
        datetime(2026, 7, 2, 9),
        "n1",
        JUL,
        "Alda",
        "m",
        "CNG",
        "S",
        "Ace",
        2,
        100,
        0,
        200,
    ),
    (3, datetime(2026, 7, 1, 8), "b", JAN, "Alda", "m", None, "N", "Ace", 0, 100, 0, 0),
    (4, datetime(2026, 7, 2, 8), *SALES[1]),
]
TABLES = BOOKED | {
    "vehicle_sales_raw": EXPORT,
    "export_lines": [
        (file_id, line_no, line)
        for file_id, lines in UPLOADS.items()
        for line_no, line in enumerate(lines)
    ],
    "dealer_stock_raw": STOCK,
    "sale_feed": FEED,
    "validity_rules": [("dealer_stock_raw", "units_on_hand", "non_negative")],
}


def with_nulls(row):
    return tuple(None if str(value) == "nan" else value for value in row)


def bucket(sale_id):
    return int(hashlib.md5(sale_id.encode()).hexdigest()[:8], 16) % 100


CLEANED = [
    ("r1", FEB, "Alda", "M", "CNG", "N", "Ace", 1.0, 100.0, 0.0, 100.0),
    ("r2", MARCH_13, "Brio", "M", "CNG", "N", "Ace", 2.0, 200.0, 5.0, 380.0),
    ("r3", None, "Alda", "M", "CNG", "N", "Ace", 3.0, 300.0, 10.0, 810.0),
]
EXPECTED_FROM_EXPORT = {
    "clean_sales_job": CLEANED,
    # Day-first parsing gives the near-duplicate a different date, so it is retained and lowers the medians.
    "clean_sales_day_first": [
        ("r1", FEB, "Alda", "m", "CNG", "N", "Ace", 1.0, 100.0, 0.0, 100.0),
        (
            "r1",
            date(2026, 1, 2),
            "Alda",
            "m",
            "CNG",
            "N",
            "Ace",
            1.0,
            100.0,
            0.0,
            100.0,
        ),
        ("r2", MARCH_13, "Brio", "m", "CNG", "N", "Ace", 1.0, 100.0, 0.0, 100.0),
        ("r3", None, "Alda", "m", "CNG", "N", "Ace", 3.0, 300.0, 10.0, 810.0),
    ],
    "raw_export_to_forecast": [("N", month, 3, 100.0) for month in (APR, MAY, JUN)],
    # The streaming job imputes missing values from the booked sales rather than the export.
    "stream_clean_sales": [
        CLEANED[0],
        (*CLEANED[1][:7], 2.0, 100.0, 0.0, 200.0),
        CLEANED[2],
    ],
    "cleaning_audit_log": [
        (1, "load", None, 5, None, None),
        (2, "dedup_raw", None, 1, None, None),
        (3, "text", "brand", 1, None, None),
        (4, "text", "model", 4, None, None),
        (5, "dates", "sale_date", 1, None, None),
        (6, "dedup_standardized", None, 1, None, None),
        (7, "invalid", "units_sold", 1, None, None),
        (8, "invalid", "discount_pct", 1, None, None),
        (9, "median", "units_sold", 1, 2.0, None),
        (10, "median", "unit_price", 1, 200.0, None),
        (11, "median", "discount_pct", 1, 5.0, None),
        (12, "median", "revenue", 1, 53.5, None),
        (13, "mode", "brand", 1, None, "Alda"),
        (14, "mode", "fuel_type", 1, None, "CNG"),
        (15, "recompute", "revenue", 2, None, None),
    ],
    # The unparseable date is the only missing value left after cleaning.
    "quality_summary_report": [
        ("Rows", 1, 5.0, 3.0),
        ("Missing Cells", 2, 4.0, 1.0),
        ("Missing %", 3, 7.27, 3.03),
        ("Duplicate Rows", 4, 1.0, 0.0),
        ("Inconsistent Text Entries", 5, 2.0, 0.0),
        ("Data Quality Score", 6, 57.5, 93.9),
    ],
    "cleaning_impact_on_revenue": [
        ("alda", 3, 2, 300.0, 910.0, 610 / 3),
        ("brio", 1, 1, 7.0, 380.0, 37_300 / 7),
        ("(missing)", 1, 0, 0.0, 0.0, None),
    ],
    "duplicate_row_groups": [(*EXPORT[0], 2)],
    "drop_near_duplicates": [
        ("r1", FEB, "Alda", "M", "CNG", "N", "Ace", 1, 100.0, 0.0, 100, 3),
        ("r2", MARCH_13, "Brio", "M", None, "N", "Ace", 0, None, -5.0, 7, 1),
        ("r3", None, None, "M", "CNG", "N", "Ace", 3, 300.0, 10.0, None, 1),
    ],
    "canonical_spelling": [
        *[("r1", "Alda", "m", "CNG", "N", "Ace")] * 3,
        ("r2", "Brio", "m", None, "N", "Ace"),
        ("r3", None, "m", "CNG", "N", "Ace"),
    ],
    "text_inconsistency_by_column": [
        ("sale_id", 5, 0, 0, 0, 3, 3),
        ("brand", 4, 1, 1, 2, 3, 2),
        ("fuel_type", 4, 0, 0, 0, 1, 1),
        *[(column, 5, 0, 0, 0, 1, 1) for column in ("model", "region", "dealer")],
    ],
    "quality_score_by_dealer": [("ace", 5, 4, 1, 2, 72 - 160 / 11)],
}

EXPECTED_FROM_UPLOADS = {
    "csv_load_typed": [
        *[(1, line_no, *with_nulls(row)) for line_no, row in enumerate(EXPORT, 1)],
        (2, 1, *[None] * 7, 2.0, None, None, None),
    ],
    "csv_rejected_lines": [(2, line_no, UPLOADS[2][line_no]) for line_no in (2, 3, 4)],
    "csv_column_roles": [
        (1, 1, "Sale ID", 5, 0, "text", "categorical"),
        (1, 2, "Date", 5, 0, "text", "date"),
        (1, 3, "Brand", 4, 1, "text", "categorical"),
        (1, 4, "Model", 5, 0, "text", "categorical"),
        (1, 5, "Fuel Type", 4, 1, "text", "categorical"),
        (1, 6, "Region", 5, 0, "text", "categorical"),
        (1, 7, "Dealer", 5, 0, "text", "categorical"),
        (1, 8, "Units Sold", 5, 0, "integer", "numeric"),
        (1, 9, "Unit Price (INR)", 4, 1, "decimal", "numeric"),
        (1, 10, "Discount (%)", 5, 0, "decimal", "numeric"),
        (1, 11, "Revenue (INR)", 4, 1, "integer", "numeric"),
        (2, 1, "Sale ID", 1, 1, "text", "categorical"),
        (2, 2, "Units Sold", 2, 0, "text", "categorical"),
    ],
    "resumable_file_load": [(1, 5, 3, 307.0, 5), (2, 1, 0, 0.0, 1)],
    "clean_each_file_report": [
        (1, 5, 4, 1, 2, 72 - 160 / 11, 3, 1, 0, 0, 100 - 200 / 33, 1290.0)
    ],
    "csv_to_dashboard_run": [
        ("all", "All Regions", 3, 1290.0, 6.0, 430.0, "Alda"),
        ("region", "N", 3, 1290.0, 6.0, 430.0, "Alda"),
    ],
}

EXPECTED_FROM_STOCK = {
    "csv_export_round_trip": list(map(with_nulls, STOCK)),
    "standardize_text": [
        *[(" k1", "Ace Motors", "GTQ", "Red", None, REMARK)] * 2,
        ("k2", "Ace Motors", "Vxq450", None, None, None),
        ("k3", None, "4Zo", "BLUE", None, None),
    ],
    "impute_mode": [
        *[(" k1", " ace motors", "GTQ", "red", "Unknown", REMARK, 1)] * 2,
        ("k2", "ACE MOTORS", "VXQ450", "red", "Unknown", REMARK, 3),
        ("k3", " ace motors", "4zo", "BLUE", "Unknown", REMARK, 3),
    ],
    "column_fill_values": [
        ("stock_id", "categorical", 0, None, "k1", 2.0, False),
        ("arrival_date", "date", 1, None, None, None, None),
        ("count_timestamp", "date", 0, None, None, None, None),
        ("dealer", "categorical", 1, None, "ace motors", 10.0, False),
        ("model", "categorical", 0, None, "GTQ", 3.75, False),
        ("colour", "categorical", 1, None, "red", 10 / 3, False),
        ("yard", "categorical", 4, None, "Unknown", None, False),
        ("units_on_hand", "numeric", 0, 1.0, None, None, None),
        ("unit_cost", "numeric", 1, 10.0, None, None, None),
        ("stock_value", "numeric", 1, 20.0, None, None, None),
        ("remarks", "categorical", 2, None, REMARK, 44.0, True),
    ],
    "clean_stock_job": [
        (
            stock_id,
            arrived_at,
            counted_at,
            "Ace Motors",
            model,
            colour,
            "Unknown",
            units,
            cost,
            units * cost,
            REMARK,
        )
        for stock_id, arrived_at, counted_at, model, colour, units, cost in [
            (
                " k1",
                datetime(2026, 2, 1),
                datetime(2026, 2, 1, 10),
                "GTQ",
                "Red",
                2.0,
                10.0,
            ),
            ("k2", datetime(2026, 3, 13), None, "Vxq450", "BLUE", 1.0, 20.0),
            ("k3", None, datetime(2026, 3, 1), "4Zo", "BLUE", 0.0, 30.0),
        ]
    ],
}

EXPECTED_FROM_FEED = {
    "stream_dedup_feed": FEED[1:],
    "stream_monthly_revenue": [
        (JUL, "S", 1, 2, 200),
        (JAN, "N", 1, 0, 0),
        (FEB, "N", 1, 2, 200),
    ],
    "stream_quality_monitor": [
        (JUL, 3, 2, 1, 100 / 22, 1, 1),
        (date(2026, 7, 2), 2, 2, 0, 0.0, 0, 1),
    ],
    "sales_upsert": [
        (*FEED[2][2:], 2, "inserted"),
        (*FEED[3][2:], 3, "updated"),
        (*SALES[1], 4, "unchanged"),
        *[(*sale, None, "unchanged") for sale in SALES[2:6]],
    ],
}

CHANNELS = [
    ("Ace", "N", 1100, 10, 4, 100.0, 0.0, 3, 2, 275.0, "Petrol", "Ace - N"),
    ("Ace", "S", 400, 5, 1, 100.0, 0.0, 1, 0, 400.0, "CNG", "Ace - S"),
    ("Bob", "N", -500, -2, 2, 100.0, 10.0, 1, 1, -250.0, "Diesel", "Bob - N"),
]
EXPECTED_FROM_SALES = {
    "channel_features": CHANNELS,
    "stream_channel_features": CHANNELS,
    "stream_region_kpis": [
        ("all", "All Regions", 7, 1000, 13, 1000 / 7, "Brio"),
        ("region", "N", 6, 600, 8, 100.0, "Brio"),
        ("region", "S", 1, 400, 5, 400.0, None),
    ],
    "sales_summary_tables": [
        (dimension, *summary, position)
        for dimension, summaries in {
            "month": [
                ("2026-01", 3, -400),
                ("2026-02", 1, 200),
                *[(f"2026-0{n}", 1, 400) for n in (3, 5, 6)],
            ],
            "brand": [("Brio", 2, 800), ("Alda", 4, -200)],
            "region": [("N", 6, 600), ("S", 1, 400)],
            "fuel_type": [
                ("CNG", 3, 700),
                ("Petrol", 1, 400),
                ("Steam", 1, 400),
                ("Diesel", 2, -500),
            ],
        }.items()
        for position, summary in enumerate(summaries, 1)
    ],
    "category_value_counts": [
        (column, *value_count, position)
        for column, value_counts in {
            "brand": {"Alda": 4, "Brio": 2},
            "model": {"m": 4, "k": 3},
            "fuel_type": {"CNG": 3, "Diesel": 2, "Petrol": 1, "Steam": 1},
            "region": {"N": 6, "S": 1},
            "dealer": {"Ace": 5, "Bob": 2},
        }.items()
        for position, value_count in enumerate(value_counts.items(), 1)
    ],
    "group_profile": [
        ("amber", 1, "High-Value", 1, 1100.0, 10.0, 4.0, 100.0, 0.0, 3.0, 275.0),
        ("indigo", 2, "Mid-Value", 1, 400.0, 5.0, 1.0, 100.0, 0.0, 1.0, 400.0),
        ("slate", 3, "Low-Value", 1, -500.0, -2.0, 2.0, 100.0, 10.0, 1.0, -250.0),
    ],
    "group_fuel_share": [
        (group, fuel, *sales_by_fuel.get(fuel, (0, 0, 0.0)))
        for group, sales_by_fuel in {
            "amber": {
                "CNG": (2, 300, 300 / 11),
                "Petrol": (1, 400, 400 / 11),
                "Steam": (1, 400, 400 / 11),
            },
            "indigo": {"CNG": (1, 400, 100.0)},
            "slate": {"Diesel": (2, -500, 100.0)},
        }.items()
        for fuel in ("CNG", "Diesel", "Petrol", "Steam")
    ],
    "sanity_filter_sales": [(*sale, sale[1]) for sale in SALES[:5]],
    "train_test_split": [
        (sale[0], bucket(sale[0]), "train", sale[-1]) for sale in SALES[:5]
    ],
    # The least-squares fit of 100, 200, 400 and 400 has intercept 110 and slope 110.
    "forecast_by_channel": [
        *[
            ("Ace", "N", n, month, 4, 110.0, 440.0 + 110 * n)
            for n, month in enumerate((JUN, JUL, AUG), 1)
        ],
        *[
            ("Ace", "S", n, month, 1, 0.0, 400.0)
            for n, month in enumerate((JUL, AUG, SEP), 1)
        ],
    ],
    # Each regression line passes through its series' mean at the midpoint of the month range.
    "forecast_by_model_dense": [
        (
            brand,
            model,
            "N",
            month,
            num_months,
            mean + slope * ((num_months - 1) / 2 + horizon),
        )
        for brand, model, num_months, mean, slope in [
            ("Alda", "m", 6, 50, -550 / 17.5),
            ("Brio", "m", 4, 100, -120),
            ("Brio", "k", 2, 200, -400),
        ]
        for horizon, month in enumerate((JUL, AUG, SEP), 1)
    ],
}

EXPECTED = (
    EXPECTED_FROM_EXPORT
    | EXPECTED_FROM_UPLOADS
    | EXPECTED_FROM_STOCK
    | EXPECTED_FROM_FEED
    | EXPECTED_FROM_SALES
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently, dropping `message` and `reason`, and return futures by query name."""
    data_dir = str(tmp_path_factory.mktemp("jobs"))
    for table_name in SCHEMAS:
        write_table(data_dir, table_name, TABLES.get(table_name, []))

    def run_query(query):
        return (
            discover_queries()[query](spark, data_dir)
            .drop("message", "reason")
            .collect()
        )

    selected = [
        test.callspec.params["query"]
        for test in request.session.items
        if test.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        return {query: pool.submit(run_query, query) for query in selected}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(results, query):
    assert_same_rows(results[query].result(), EXPECTED[query])
