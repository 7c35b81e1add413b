"""Tests that sketch estimates stay within their error bounds when compared with exact results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.operators import sketches
from forecourt.plans import dashboard, profiling
from forecourt.plans.cleaning import read_export
from forecourt.sources.schemas import SALES_CATEGORIES
from forecourt.sources.tables import read_table
from tests.support import physical_plan


def test_distinct_profile_on_edge_case_data(spark, odd_dir):
    export_pdf = read_export(spark, odd_dir).toPandas()
    exact_counts = {
        name: (export_pdf[name].count(), export_pdf[name].nunique())
        for name in export_pdf
    }
    exact_counts["(row)"] = len(export_pdf), len(export_pdf.drop_duplicates())
    profile = profiling.approx_distinct_profile(spark, odd_dir).collect()
    assert {row.column_name for row in profile} == set(exact_counts)
    for name, non_null_count, estimate in profile:
        assert non_null_count == exact_counts[name][0]
        assert estimate == pytest.approx(exact_counts[name][1], rel=0.02, abs=2)


def test_distinct_profile_on_high_cardinality_data(spark):
    df = spark.range(1_000_000).selectExpr(
        "id % 600000 AS many", "string(NULL) AS none"
    )
    estimates = {
        name: estimate
        for name, _, estimate in sketches.estimate_distinct_counts(df).collect()
    }
    assert estimates == pytest.approx(
        {"many": 600_000, "none": 0, "(row)": 600_000}, rel=0.02
    )


def test_median_estimates_on_edge_case_data(spark, odd_dir):
    export_pdf = read_export(spark, odd_dir).toPandas()
    lower_bounds = {
        "units_sold": 1e-9,
        "unit_price": 1e-9,
        "discount_pct": 0,
        "revenue": -np.inf,
    }
    estimates = profiling.approx_fill_medians(spark, odd_dir).collect()
    assert sorted(row.column_name for row in estimates) == sorted(lower_bounds)
    for name, valid_count, impute_count, estimate in estimates:
        valid_values = export_pdf[name][export_pdf[name] >= lower_bounds[name]]
        assert (valid_count, impute_count) == (
            len(valid_values),
            len(export_pdf) - len(valid_values),
        )
        assert (
            max((valid_values < estimate).mean(), (valid_values > estimate).mean())
            <= 0.501
        )


def test_median_estimate_on_large_input(spark):
    estimate = (
        sketches.estimate_medians(spark.range(500_000), ["id"], {})
        .first()
        .median_estimate
    )
    assert estimate == pytest.approx(250_000, abs=500)


def test_frequent_values_on_edge_case_data(spark, odd_dir):
    export_pdf = read_export(spark, odd_dir).toPandas()
    rows = profiling.approx_frequent_values(spark, odd_dir).collect()
    for name in SALES_CATEGORIES:
        counts = export_pdf[name].dropna().str.strip().str.lower().value_counts()
        estimates = {
            row.category: row.count_estimate for row in rows if row.column_name == name
        }
        frequencies = counts / counts.sum()
        assert (
            set(counts[frequencies >= 0.01].index)
            <= set(estimates)
            <= set(counts[frequencies >= 0.005].index)
        )
        assert estimates == pytest.approx(
            counts[list(estimates)].to_dict(), abs=0.005 * counts.sum()
        )


def test_frequent_values_finds_heavy_hitter_in_long_tail_data(spark):
    value_expr = "CASE WHEN id % 100 = 0 THEN ' Often' WHEN id % 250 = 1 THEN 'seldom' ELSE string(id) END AS text"
    df = (
        spark.range(400_000)
        .selectExpr(value_expr)
        .union(spark.range(100_000).selectExpr("string(NULL)"))
    )
    ((_, category, estimate),) = sketches.frequent_values(df, ["text"]).collect()
    assert category == "often"
    assert estimate == pytest.approx(4000, abs=400)


def test_dealer_reach_counts_distinct_dealers_across_months(spark, odd_dir):
    sales_df = read_table(spark, odd_dir, "vehicle_sales").dropna(
        subset=["brand", "dealer", "sale_date"]
    )
    periods_df = sales_df.withColumn(
        "period", F.expr("explode(array(date_format(sale_date, 'yyyy-MM'), 'all'))")
    )
    counts_df = periods_df.groupBy("brand", "period").agg(
        F.count("*"), F.count_distinct("dealer")
    )
    exact_counts = {row[:3]: row[3] for row in counts_df.collect()}
    estimates = {
        row[:3]: row[3]
        for row in dashboard.approx_dealer_reach(spark, odd_dir).collect()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05)


@pytest.mark.parametrize(
    "query", [profiling.approx_fill_medians, profiling.approx_frequent_values]
)
def test_sketch_merge_avoids_single_partition_shuffle(spark, odd_dir, query):
    assert "SinglePartition" not in physical_plan(query(spark, odd_dir))


def test_median_estimate_handles_skewed_partitions_and_all_null_column(spark):
    skewed_df = spark.range(90_000, numPartitions=1).union(
        spark.range(10**6, 10**6 + 10_000, numPartitions=7)
    )
    df = skewed_df.withColumn("void", F.lit(None).cast("double"))
    actual = {
        row[0]: row[1:]
        for row in sketches.estimate_medians(df, ["id", "void"], {}).collect()
    }
    assert actual == {
        "id": (100_000, 0, pytest.approx(50_000, abs=100)),
        "void": (0, 100_000, None),
    }
