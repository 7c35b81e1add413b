"""Purchasing behaviour features per channel. A channel is a (dealer, region) pair and represents one customer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import month_start
from forecourt.functions.measures import arg_max, total, has_multiple_values

CHANNEL_KEYS = ("dealer", "region")
HAS_CHANNEL_FILTER = "dealer IS NOT NULL AND region IS NOT NULL"

# Features used to compare channels.
BEHAVIOUR_FEATURES = (
    "total_revenue",
    "total_units",
    "num_transactions",
    "avg_unit_price",
    "avg_discount",
    "fuel_type_diversity",
    "avg_order_value",
)


def facet_totals(
    sales: DataFrame, group_cols: Sequence[str] = CHANNEL_KEYS, brands: bool = True
) -> DataFrame:
    """Aggregate each channel's sums and counts by fuel type (``is_fuel``) and, optionally, separately by brand.

    These additive metrics allow map-side partial aggregation regardless of channel size, and can be kept as
    streaming state. Distinct counts and the top fuel type are then derived by counting and comparing rows.
    ``group_cols`` may extend the channel keys with other columns, such as a year.
    """
    facets = ["fuel_type", "brand"] if brands else ["fuel_type"]
    return _aggregate_grouping_sets(
        sales.filter(HAS_CHANNEL_FILTER), [[*group_cols, facet] for facet in facets]
    )


def facet_and_month_totals(sales: DataFrame) -> DataFrame:
    """Compute ``facet_totals`` (including sales with no channel) and per-``month`` totals in a single scan."""
    with_month = sales.withColumn("month", month_start("sale_date"))
    return _aggregate_grouping_sets(
        with_month, [[*CHANNEL_KEYS, "fuel_type"], [*CHANNEL_KEYS, "brand"], ["month"]]
    )


def _aggregate_grouping_sets(
    sales: DataFrame, grouping_sets: list[list[str]]
) -> DataFrame:
    return sales.groupingSets(
        grouping_sets, *dict.fromkeys(sum(grouping_sets, []))
    ).agg(
        F.expr("grouping(fuel_type) = 0 AS is_fuel"),
        F.count("*").alias("transactions"),
        total("units_sold").alias("units"),
        total("revenue").alias("revenue"),
        F.expr("sum(double(unit_price)) AS price_sum"),
        F.count("unit_price").alias("price_count"),
        F.sum("discount_pct").alias("discount_sum"),
        F.count("discount_pct").alias("discount_count"),
    )


def facet_amounts(sales: DataFrame) -> DataFrame:
    """Return one row per sale with its contribution to the ``facet_totals`` of both its fuel type and its brand."""
    return sales.filter(HAS_CHANNEL_FILTER).selectExpr(
        *CHANNEL_KEYS,
        "fuel_type",
        "brand",
        "1L AS transactions",
        "coalesce(units_sold, 0) AS units",
        "coalesce(revenue, 0) AS revenue",
        "coalesce(double(unit_price), 0) AS price_sum",
        "bigint(unit_price IS NOT NULL) AS price_count",
        "coalesce(discount_pct, 0) AS discount_sum",
        "bigint(discount_pct IS NOT NULL) AS discount_count",
    )


def features_from_facets(
    facets: DataFrame, group_cols: Sequence[str] = CHANNEL_KEYS
) -> DataFrame:
    """Roll up ``facet_totals`` to one feature row per channel with at least one non-null fuel type."""

    def sum_fuel_rows(col_name: str) -> Column:
        return F.expr(f"sum(if(is_fuel, {col_name}, 0))")

    facet_cols = [
        col_name for col_name in ("fuel_type", "brand") if col_name in facets.columns
    ]
    channels = facets.groupBy(*group_cols).agg(
        sum_fuel_rows("revenue").alias("total_revenue"),
        sum_fuel_rows("units").alias("total_units"),
        sum_fuel_rows("transactions").alias("num_transactions"),
        F.try_divide(sum_fuel_rows("price_sum"), sum_fuel_rows("price_count")).alias(
            "avg_unit_price"
        ),
        F.try_divide(
            sum_fuel_rows("discount_sum"), sum_fuel_rows("discount_count")
        ).alias("avg_discount"),
        *[F.count(col_name).alias(f"{col_name}_diversity") for col_name in facet_cols],
        (sum_fuel_rows("revenue") / sum_fuel_rows("transactions")).alias(
            "avg_order_value"
        ),
        arg_max("fuel_type", "revenue").alias("top_fuel_type"),
    )
    return channels.filter("fuel_type_diversity > 0").withColumn(
        "customer", F.concat_ws(" - ", *CHANNEL_KEYS)
    )


def features(sales: DataFrame) -> DataFrame:
    """Compute volume, frequency, price, discount, product diversity and top fuel type features per channel."""
    return features_from_facets(facet_totals(sales))


def compute_behaviour_features(
    sales: DataFrame, group_cols: Sequence[str] = CHANNEL_KEYS
) -> DataFrame:
    """Compute only ``BEHAVIOUR_FEATURES``. They need no brand totals, which reduces shuffle size."""
    return features_from_facets(
        facet_totals(sales, group_cols, brands=False), group_cols
    ).select(*group_cols, *BEHAVIOUR_FEATURES)


def fit_discount_response(channels: DataFrame, group_col: str = "region") -> DataFrame:
    """Regress revenue on average discount per ``group_col`` of the ``features`` output, and report the correlation."""
    discount = F.col("avg_discount")
    revenue = F.col("total_revenue")
    covariance = F.covar_pop(discount, revenue)
    correlation = F.try_divide(
        covariance, F.stddev_pop(discount) * F.stddev_pop(revenue)
    )
    return (
        channels.filter(discount.isNotNull())
        .groupBy(group_col)
        .agg(
            F.count("*").alias("channels"),
            F.avg(discount).alias("mean_discount"),
            F.avg(revenue).alias("mean_revenue"),
            F.when(
                has_multiple_values(discount),
                F.try_divide(covariance, F.var_pop(discount)),
            ).alias("slope"),
            F.when(
                has_multiple_values(discount) & has_multiple_values(revenue),
                correlation,
            ).alias("correlation"),
        )
    )
