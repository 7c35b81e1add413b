"""DuckDB reference SQL for the segmentation queries that do not involve clustering."""

from forecourt.operators.channels import BEHAVIOUR_FEATURES
from forecourt.plans.cleaning_sql import render_per_column

CHANNEL_FEATURES = """
SELECT dealer, region, coalesce(sum(revenue), 0)::BIGINT AS total_revenue,
    coalesce(sum(units_sold), 0)::BIGINT AS total_units, count(*) AS num_transactions,
    avg(unit_price) AS avg_unit_price, avg(discount_pct) AS avg_discount,
    count(DISTINCT fuel_type) AS fuel_type_diversity, count(DISTINCT brand) AS brand_diversity,
    total_revenue / num_transactions AS avg_order_value,
    (
        SELECT fuel_type FROM vehicle_sales WHERE dealer = own.dealer AND region = own.region AND fuel_type IS NOT NULL
        GROUP BY fuel_type ORDER BY coalesce(sum(revenue), 0) DESC, fuel_type LIMIT 1
    ) AS top_fuel_type,
    dealer || ' - ' || region AS customer
FROM vehicle_sales own WHERE dealer IS NOT NULL AND region IS NOT NULL
GROUP BY dealer, region HAVING count(fuel_type) > 0
"""

_Z_SCORE = "coalesce((@ - avg(@) OVER ()) / nullif(stddev_pop(@) OVER (), 0), 0) AS z_@"

SCALED_FEATURES = f"SELECT dealer, region, {render_per_column(BEHAVIOUR_FEATURES, _Z_SCORE)} FROM ({CHANNEL_FEATURES})"

DISCOUNT_RESPONSE = f"""
SELECT region, count(*) AS channels, avg(avg_discount) AS mean_discount, avg(total_revenue) AS mean_revenue,
    if(count(DISTINCT avg_discount) > 1, regr_slope(total_revenue, avg_discount), NULL) AS slope,
    if(slope IS NOT NULL AND count(DISTINCT total_revenue) > 1, corr(total_revenue, avg_discount), NULL) AS correlation
FROM ({CHANNEL_FEATURES}) WHERE avg_discount IS NOT NULL GROUP BY region
"""

GROUP_PROFILE = f"""
WITH means AS (
    SELECT group_code, count(*) AS channels, {render_per_column(BEHAVIOUR_FEATURES, "avg(@) AS @")}
    FROM ({CHANNEL_FEATURES}) JOIN channel_groups USING (dealer, region)
    WHERE group_code IS NOT NULL GROUP BY group_code
)
SELECT group_code, (row_number() OVER (ORDER BY total_revenue DESC, group_code))::INT AS position,
    ['High-Value', 'Mid-Value', 'Low-Value'][position] AS value_label, * EXCLUDE (group_code)
FROM means
"""

GROUP_FUEL_SHARES = """
WITH grouped AS (
    SELECT * FROM vehicle_sales JOIN channel_groups USING (dealer, region)
    WHERE group_code IS NOT NULL AND fuel_type IS NOT NULL
),
grid AS (
    SELECT group_code, unnest((SELECT list(DISTINCT fuel_type) FROM grouped)) AS fuel_type
    FROM (SELECT DISTINCT group_code FROM grouped)
),
summed AS (
    SELECT group_code, fuel_type, count(sale_id) AS transactions, coalesce(sum(revenue), 0)::BIGINT AS revenue
    FROM grid LEFT JOIN grouped USING (group_code, fuel_type) GROUP BY ALL
)
SELECT *, 100 * revenue / nullif(sum(revenue) OVER (PARTITION BY group_code), 0) AS share_pct FROM summed
"""
