"""Dashboard metrics: KPIs, summaries, rankings and revenue shares.

Input rows are used as is, sums ignore nulls, and ties are broken by name in ascending order. Each
function first aggregates sales to the grain it needs, so skew in dealers or brands adds no cost.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import month_label, month_start
from forecourt.functions.measures import arg_max, percent, total
from forecourt.operators.ordering import with_row_number
from forecourt.operators.reshape import value_counts
from forecourt.runtime import collect_bounded, create_local_df

ALL_REGIONS = "All Regions"
SUMMARY_DIMENSIONS = ("month", "brand", "region", "fuel_type")
MEASURES = ("transactions", "units", "revenue")


def totals(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate ``transactions``, ``units`` and ``revenue`` by ``keys``, including groups with null keys."""
    return sales.groupBy(*keys).agg(
        F.count("*").alias("transactions"),
        total("units_sold").alias("units"),
        total("revenue").alias("revenue"),
    )


def build_dashboard_cube(sales: DataFrame) -> DataFrame:
    """Aggregate sales by all summary dimensions, so the dashboard needs only one scan of the sales."""
    return totals(
        sales, month_start("sale_date").alias("month"), "brand", "region", "fuel_type"
    )


def roll_up(cube: DataFrame, dimension: str) -> DataFrame:
    """Roll up the cube to a single dimension, excluding null dimension values."""
    return (
        cube.filter(F.isnotnull(dimension))
        .groupBy(dimension)
        .agg(*[F.sum(name).alias(name) for name in MEASURES])
    )


def _kpi_columns(condition: Column) -> list[Column]:
    """Build the KPI aggregations. ``condition`` must match one row of totals per brand in each group."""
    transactions, units, revenue = (
        total(F.when(condition, F.col(name))) for name in MEASURES
    )
    return [
        transactions.alias("transactions"),
        revenue.alias("total_revenue"),
        units.alias("total_units"),
        F.try_divide(revenue, transactions).alias("avg_order_value"),
        arg_max("brand", "revenue").alias("top_brand"),
    ]


def region_kpis(cube: DataFrame) -> DataFrame:
    """Compute overall and per-region KPIs from ``totals`` at region and brand grain or finer.

    The overall row includes sales with a null region and is returned even if the input is empty.
    """
    scope_expr = (
        f"stack(2, 'all', '{ALL_REGIONS}', 'region', region) AS (scope, region)"
    )
    scoped_df = cube.selectExpr(scope_expr, "brand", *MEASURES).filter(
        "region IS NOT NULL"
    )
    overall_placeholder = create_local_df(
        cube.sparkSession, [("all", ALL_REGIONS)], "scope string, region string"
    )
    brand_totals = (
        scoped_df.unionByName(overall_placeholder, allowMissingColumns=True)
        .groupBy("scope", "region", "brand")
        .agg(*[total(name).alias(name) for name in MEASURES])
    )
    return brand_totals.groupBy("scope", "region").agg(*_kpi_columns(F.lit(True)))


def summarize_by_dimension(cube: DataFrame) -> DataFrame:
    """Summarize revenue by month, brand, region and fuel type from the output of ``build_dashboard_cube``.

    ``position`` orders months chronologically and all other values by descending revenue.
    """
    df = cube.withColumn("month", month_label("month"))
    unpivoted_df = df.unpivot(
        ["transactions", "revenue"],
        list(SUMMARY_DIMENSIONS),
        "dimension",
        "dimension_value",
    )
    window = Window.partitionBy("dimension").orderBy(
        F.expr("if(dimension = 'month', 0, -revenue)"), "dimension_value"
    )
    return (
        unpivoted_df.filter("dimension_value IS NOT NULL")
        .groupBy("dimension", "dimension_value")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumn("position", F.row_number().over(window))
    )


def dealer_kpis(sales: DataFrame) -> DataFrame:
    """Compute each dealer's KPIs, distinct region count, revenue rank and revenue share."""
    subtotals = (
        sales.filter("dealer IS NOT NULL")
        .groupingSets(
            [["dealer", "brand"], ["dealer", "region"]], "dealer", "brand", "region"
        )
        .agg(
            F.expr("grouping(brand) = 0 AS is_brand"),
            F.count("*").alias("transactions"),
            total("units_sold").alias("units"),
            total("revenue").alias("revenue"),
        )
    )
    *metrics, top_brand = _kpi_columns(F.col("is_brand"))
    dealer_totals = subtotals.groupBy("dealer").agg(
        *metrics, F.count("region").alias("regions"), top_brand
    )
    ranked_df = with_row_number(
        dealer_totals, [F.desc("total_revenue"), "dealer"], name="revenue_rank"
    )
    grand_total = ranked_df.agg(F.sum("total_revenue")).scalar()
    return ranked_df.withColumn(
        "share_pct", percent(F.col("total_revenue"), grand_total)
    )


def top_models(sales: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each brand's ``top_n`` models by revenue, with their share of the brand's total revenue."""
    model_totals = totals(sales.filter("brand IS NOT NULL"), "brand", "model")
    rollup_df = model_totals.groupingSets(
        [["brand", "model"], ["brand"]], "brand", "model"
    ).agg(
        F.expr("grouping(model) = 1 AS is_total"),
        F.sum("revenue").alias("revenue"),
        F.sum("units").alias("units"),
    )
    # Rank the brand total ahead of its models, so each task only needs to emit the first few rows per brand.
    window = Window.partitionBy("brand").orderBy(
        F.desc("is_total"), F.desc("revenue"), "model"
    )
    ranked_df = rollup_df.filter("is_total OR model IS NOT NULL").withColumn(
        "rank", F.row_number().over(window)
    )
    revenue_share = percent(F.col("revenue"), F.first("revenue").over(window))
    top_df = (
        ranked_df.filter(F.col("rank") <= top_n + 1)
        .withColumn("share_pct", revenue_share)
        .filter("NOT is_total")
    )
    return top_df.selectExpr(
        "brand", "rank - 1 AS position", "model", "revenue", "units", "share_pct"
    )


def ranked_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each ``category`` per column and assign a ``position`` by descending frequency."""
    counts = value_counts(df, columns).withColumnRenamed("value", "category")
    return with_row_number(
        counts, [F.desc("row_count"), "category"], by=["column_name"]
    )


def pivot_revenue(
    sales: DataFrame, key: str, category: str, columns: Mapping[str, str]
) -> DataFrame:
    """Pivot revenue per ``key`` into one column per category value, with each column's share as ``<column>_pct``.

    ``columns`` maps output column names to category values; unmapped values are summed into ``other``.
    """
    pivot_col = F.col(category)
    conditions = {name: pivot_col == value for name, value in columns.items()} | {
        "other": ~pivot_col.isin(*columns.values())
    }
    aggregations = [
        total(F.when(condition, F.col("revenue"))).alias(name)
        for name, condition in conditions.items()
    ]
    pivoted_df = (
        sales.filter(F.isnotnull(key) & F.isnotnull(category))
        .groupBy(key)
        .agg(*aggregations)
    )
    row_total = sum(map(F.col, conditions))
    return pivoted_df.withColumns(
        {f"{name}_pct": percent(F.col(name), row_total) for name in conditions}
    )


def revenue_shares(
    totals_df: DataFrame, key: str, category: str, max_categories: int = 10_000
) -> DataFrame:
    """Expand materialized totals to every key and category combination, and add ``share_pct``.

    Missing combinations are zero-filled, and the shares for each key sum to 100. Every key gets one row
    per category, so exceeding ``max_categories`` raises an error.
    """
    category_rows = collect_bounded(
        totals_df.select(category).distinct(), max_categories, f"values of {category}"
    )
    categories = F.lit([row[0] for row in category_rows]).cast("array<string>")
    all_combinations = (
        totals_df.select(key).distinct().withColumn(category, F.explode(categories))
    )
    return (
        totals_df.unionByName(all_combinations, allowMissingColumns=True)
        .groupBy(key, category)
        .agg(
            total("transactions").alias("transactions"),
            total("revenue").alias("revenue"),
        )
        .withColumn(
            "share_pct",
            percent(F.col("revenue"), F.sum("revenue").over(Window.partitionBy(key))),
        )
    )
