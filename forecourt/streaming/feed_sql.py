"""DuckDB reference queries for the final results of the feed's streaming jobs."""

from forecourt.plans.cleaning_sql import render_per_column
from forecourt.plans.dashboard_sql import TOTALS
from forecourt.plans.maintenance_sql import LATEST_MESSAGES
from forecourt.sources.schemas import SALES_COLUMNS

DISTINCT_MESSAGES = "SELECT DISTINCT * FROM sale_feed"

CURRENT_MONTHLY_REVENUE = f"""
SELECT date_trunc('month', sale_date)::DATE AS month, region, {TOTALS}
FROM {LATEST_MESSAGES} WHERE sale_date IS NOT NULL AND region IS NOT NULL GROUP BY ALL
"""

DAILY_FEED_QUALITY = f"""
SELECT sent_at::DATE AS sent_day, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
    {render_per_column(SALES_COLUMNS, "count(*) - count(@)", " + ")} AS missing_cells,
    100 * missing_cells / (11 * messages) AS missing_pct,
    count(*) FILTER (units_sold <= 0 OR unit_price <= 0 OR discount_pct < 0) AS invalid_messages,
    count(*) FILTER (sent_at::DATE - sale_date > 7) AS late_messages
FROM (SELECT *, count(*) AS copies FROM sale_feed GROUP BY ALL) GROUP BY 1
"""
