"""DuckDB reference SQL for the modelling data preparation queries."""

from forecourt.plans.cleaning_sql import render_per_column
from forecourt.sources.schemas import SALES_COLUMNS

_PLAUSIBLE = "SELECT DISTINCT * FROM vehicle_sales WHERE units_sold > 0 AND unit_price > 0 AND revenue >= 0"

MODELLING_ROWS = f"""
SELECT *, (('0x' || md5(sale_id)[:8])::BIGINT % 100)::INT AS bucket, if(bucket < 20, 'test', 'train') AS split
FROM ({_PLAUSIBLE}) WHERE discount_pct IS NOT NULL
"""

SALES_HISTORY_PROFILE = f"""
SELECT
    (SELECT count(*) FROM vehicle_sales) AS input_rows,
    (SELECT {render_per_column(SALES_COLUMNS, "count(*) - count(@)", " + ")} FROM vehicle_sales) AS missing_cells,
    (SELECT count(*) - count(DISTINCT sale) FROM vehicle_sales sale) AS duplicate_rows,
    (SELECT count(DISTINCT sale) FROM vehicle_sales sale) - count(*) AS failed_rows,
    count(*) AS kept_rows, min(sale_date) AS first_date, max(sale_date) AS last_date,
    count(DISTINCT date_trunc('month', sale_date)) AS months_with_sales
FROM ({_PLAUSIBLE})
"""

PLAUSIBLE_SALES = (
    f"SELECT *, date_trunc('month', sale_date)::DATE AS sale_month FROM ({_PLAUSIBLE})"
)

TRAIN_TEST_SPLIT = f"SELECT sale_id, bucket, split, revenue FROM ({MODELLING_ROWS})"

_CATEGORICAL_COLUMNS = ["brand", "fuel_type", "region", "dealer"]
_LEVELS = "SELECT DISTINCT '@' AS column_name, @ AS value FROM train"
_Z_SCORE = "(@ - (SELECT avg(@) FROM train)) / (SELECT coalesce(nullif(stddev_pop(@), 0), 1) FROM train)"
_FEATURE_INDEX_LOOKUP = "(SELECT slot FROM slots WHERE column_name = '@' AND value IS NOT DISTINCT FROM offer.@) AS @_slot"

ENCODED_QUOTES = f"""
WITH train AS (SELECT * FROM ({MODELLING_ROWS}) WHERE split = 'train'),
slots AS (
    SELECT *, (2 + row_number() OVER (ORDER BY list_position({_CATEGORICAL_COLUMNS}, column_name), value NULLS LAST))::INT AS slot
    FROM ({render_per_column(_CATEGORICAL_COLUMNS, _LEVELS, " UNION ALL ")})
)
SELECT quote_id, {render_per_column(["units_sold"], _Z_SCORE)} AS z_units, {render_per_column(["unit_price"], _Z_SCORE)} AS z_price,
    {render_per_column(["discount_pct"], _Z_SCORE)} AS z_discount, {render_per_column(_CATEGORICAL_COLUMNS, _FEATURE_INDEX_LOOKUP)},
    (SELECT 3 + count(*) FROM slots)::INT AS feature_count
FROM sale_quotes offer
"""
