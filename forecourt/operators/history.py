"""Prepare historical sales for modelling and forecasting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import month_start
from forecourt.functions.hashing import percent_bucket
from forecourt.functions.measures import total
from forecourt.operators.duplicates import OCCURRENCE_COUNT_COL, deduplicate_with_counts
from forecourt.operators.missing import count_nulls_per_row

# Excludes returns, zero-unit sales and sales with a null amount. Zero-revenue giveaways are kept.
PLAUSIBLE_SALES_FILTER = "units_sold > 0 AND unit_price > 0 AND revenue >= 0"
MODELLING_FILTER = f"{PLAUSIBLE_SALES_FILTER} AND discount_pct IS NOT NULL"

TEST_PERCENT = 20


def filter_plausible_sales(sales: DataFrame) -> DataFrame:
    """Return deduplicated sales with plausible amounts. The filter is pushed down to the scan, before the shuffle."""
    return sales.filter(PLAUSIBLE_SALES_FILTER).distinct()


def with_train_test_split(
    sales: DataFrame, test_percent: int = TEST_PERCENT
) -> DataFrame:
    """Add a hash ``bucket`` and a ``split`` label: train, test, or null if the sale is unusable for modelling.

    Train/test assignment depends only on the sale ID, so it is stable as new sales are added.
    """
    split = F.when(F.col("bucket") < test_percent, "test").otherwise("train")
    return sales.withColumn("bucket", percent_bucket("sale_id")).withColumn(
        "split", F.when(F.expr(MODELLING_FILTER), split)
    )


def prepare_modelling_data(sales: DataFrame) -> DataFrame:
    """Filter to sales usable for modelling, deduplicate them and assign the train/test split."""
    return with_train_test_split(sales.filter(MODELLING_FILTER).distinct())


def profile_sales_history(sales: DataFrame) -> DataFrame:
    """Return a single-row profile with null, duplicate and implausible counts and the date range of valid sales."""
    is_valid = F.expr(PLAUSIBLE_SALES_FILTER)
    valid_sale_date = F.when(is_valid, F.col("sale_date"))
    occurrences = F.col(OCCURRENCE_COUNT_COL)
    return deduplicate_with_counts(sales).agg(
        total(occurrences).alias("input_rows"),
        total(
            occurrences * count_nulls_per_row(sales.drop(OCCURRENCE_COUNT_COL).columns)
        ).alias("missing_cells"),
        total(occurrences - 1).alias("duplicate_rows"),
        (F.count("*") - F.count_if(is_valid)).alias("failed_rows"),
        F.count_if(is_valid).alias("kept_rows"),
        F.min(valid_sale_date).alias("first_date"),
        F.max(valid_sale_date).alias("last_date"),
        F.count_distinct(month_start(valid_sale_date)).alias("months_with_sales"),
    )
