"""DuckDB reference SQL for the dashboard queries."""

TOTALS = """
count(*) AS transactions, coalesce(sum(units_sold), 0)::BIGINT AS units, coalesce(sum(revenue), 0)::BIGINT AS revenue
"""


def region_kpis_sql(sales_table: str, amount_type: str) -> str:
    """Build the SQL for the overall and per-region KPIs of ``sales_table``."""
    return f"""
    WITH scoped AS (
        SELECT 'all' AS scope, * REPLACE ('All Regions' AS region) FROM {sales_table}
        UNION ALL SELECT 'region', * FROM {sales_table} WHERE region IS NOT NULL
    )
    SELECT scope, region, count(*) AS transactions, coalesce(sum(revenue), 0)::{amount_type} AS total_revenue,
        coalesce(sum(units_sold), 0)::{amount_type} AS total_units, total_revenue / transactions AS avg_order_value,
        (
            SELECT brand FROM scoped WHERE scope = own.scope AND region = own.region AND brand IS NOT NULL
            GROUP BY brand ORDER BY coalesce(sum(revenue), 0) DESC, brand LIMIT 1
        ) AS top_brand
    FROM scoped own GROUP BY scope, region
    """


REGION_KPIS = region_kpis_sql("vehicle_sales", "BIGINT")

SUMMARIES = f"""
WITH summed AS (
    SELECT dimension, dimension_value, {TOTALS}
    FROM (SELECT *, strftime(sale_date, '%Y-%m') AS month FROM vehicle_sales)
    UNPIVOT (dimension_value FOR dimension IN (month, brand, region, fuel_type))
    GROUP BY ALL
)
SELECT * EXCLUDE (units), (row_number() OVER (
    PARTITION BY dimension ORDER BY if(dimension = 'month', 0, revenue) DESC, dimension_value
))::INT AS position
FROM summed
"""

DENSE_MONTHLY_REVENUE = f"""
WITH monthly AS (
    SELECT date_trunc('month', sale_date) AS month, {TOTALS} FROM vehicle_sales WHERE sale_date IS NOT NULL GROUP BY 1
),
calendar AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM monthly)
SELECT last_day(month) AS month_end, coalesce(transactions, 0) AS transactions, coalesce(revenue, 0) AS revenue
FROM calendar LEFT JOIN monthly USING (month)
"""

DENSE_CHANNEL_MONTHS = f"""
WITH monthly AS (
    SELECT dealer, region, date_trunc('month', sale_date) AS month, {TOTALS} FROM vehicle_sales
    WHERE dealer IS NOT NULL AND region IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT dealer, region, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM monthly GROUP BY dealer, region
)
SELECT dealer, region, last_day(month) AS month_end, coalesce(transactions, 0) AS transactions,
    coalesce(units, 0) AS units, coalesce(revenue, 0) AS revenue
FROM calendar LEFT JOIN monthly USING (dealer, region, month)
"""

BEST_AND_WORST_MONTHS = f"""
WITH monthly AS (
    SELECT brand, region, date_trunc('month', sale_date)::DATE AS month, {TOTALS} FROM vehicle_sales
    WHERE brand IS NOT NULL AND region IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL
)
SELECT brand, region, count(*) AS months,
    first(month ORDER BY revenue DESC, month) AS peak_month, max(revenue) AS peak_revenue,
    first(month ORDER BY revenue, month) AS low_month, min(revenue) AS low_revenue
FROM monthly GROUP BY brand, region
"""

TOP_MODELS = f"""
WITH models AS (SELECT brand, model, {TOTALS} FROM vehicle_sales WHERE model IS NOT NULL GROUP BY ALL),
brands AS (SELECT brand, sum(revenue) AS brand_revenue FROM vehicle_sales GROUP BY brand)
SELECT brand, (row_number() OVER (PARTITION BY brand ORDER BY revenue DESC, model))::INT AS position, model,
    revenue, units, 100 * revenue / nullif(brand_revenue, 0) AS share_pct
FROM models JOIN brands USING (brand) QUALIFY position <= 3
"""

DEALER_KPIS = """
WITH dealers AS (
    SELECT dealer, count(*) AS transactions, coalesce(sum(revenue), 0)::BIGINT AS total_revenue,
        coalesce(sum(units_sold), 0)::BIGINT AS total_units, total_revenue / transactions AS avg_order_value,
        count(DISTINCT region) AS regions,
        (
            SELECT brand FROM vehicle_sales WHERE dealer = own.dealer AND brand IS NOT NULL
            GROUP BY brand ORDER BY coalesce(sum(revenue), 0) DESC, brand LIMIT 1
        ) AS top_brand
    FROM vehicle_sales own WHERE dealer IS NOT NULL GROUP BY dealer
)
SELECT *, row_number() OVER (ORDER BY total_revenue DESC, dealer) AS revenue_rank,
    100 * total_revenue / nullif(sum(total_revenue) OVER (), 0) AS share_pct
FROM dealers
"""

DEALER_FUEL_PIVOT = """
WITH wide AS (
    SELECT dealer,
        coalesce(sum(revenue) FILTER (fuel_type = 'Petrol'), 0)::BIGINT AS petrol,
        coalesce(sum(revenue) FILTER (fuel_type = 'Diesel'), 0)::BIGINT AS diesel,
        coalesce(sum(revenue) FILTER (fuel_type = 'CNG'), 0)::BIGINT AS cng,
        coalesce(sum(revenue) FILTER (fuel_type = 'Electric'), 0)::BIGINT AS electric,
        coalesce(sum(revenue) FILTER (fuel_type NOT IN ('Petrol', 'Diesel', 'CNG', 'Electric')), 0)::BIGINT AS other,
        nullif(sum(revenue), 0) / 100 AS one_percent
    FROM vehicle_sales WHERE dealer IS NOT NULL AND fuel_type IS NOT NULL GROUP BY dealer
)
SELECT * EXCLUDE (one_percent), petrol / one_percent AS petrol_pct, diesel / one_percent AS diesel_pct,
    cng / one_percent AS cng_pct, electric / one_percent AS electric_pct, other / one_percent AS other_pct
FROM wide
"""

VALUE_COUNTS = """
SELECT column_name, category, count(*) AS row_count,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) AS position
FROM vehicle_sales UNPIVOT (category FOR column_name IN (brand, model, fuel_type, region, dealer))
GROUP BY column_name, category
"""
