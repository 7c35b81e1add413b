"""DuckDB reference SQL for the maintenance queries."""

from forecourt.sources.schemas import SALES_COLUMNS

LATEST_MESSAGES = """(
    SELECT * FROM sale_feed QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY sent_at DESC, feed_id DESC) = 1
)"""

_VALUES_MATCH_CONDITION = " AND ".join(
    f"latest.{name} IS NOT DISTINCT FROM booked.{name}" for name in SALES_COLUMNS
)

MERGED_SALES = f"""
WITH booked AS (SELECT DISTINCT * FROM vehicle_sales), latest AS {LATEST_MESSAGES}
SELECT latest.* EXCLUDE (feed_id, sent_at), feed_id,
    CASE WHEN booked.sale_id IS NULL THEN 'inserted' WHEN {_VALUES_MATCH_CONDITION} THEN 'unchanged' ELSE 'updated' END
        AS change_kind
FROM latest LEFT JOIN booked ON latest.sale_id = booked.sale_id
UNION ALL SELECT *, NULL, 'unchanged' FROM booked ANTI JOIN latest USING (sale_id)
"""

MONTHS_BEFORE_AND_AFTER = f"""
WITH sides AS (
    SELECT DISTINCT true AS is_before, sale_id, sale_date, revenue FROM vehicle_sales
    UNION ALL SELECT false, sale_id, sale_date, revenue FROM ({MERGED_SALES})
)
SELECT coalesce(strftime(sale_date, '%Y-%m'), 'unknown') AS sale_month,
    count(*) FILTER (is_before) AS rows_before, count(*) FILTER (NOT is_before) AS rows_after,
    coalesce(sum(revenue) FILTER (is_before), 0)::BIGINT AS revenue_before,
    coalesce(sum(revenue) FILTER (NOT is_before), 0)::BIGINT AS revenue_after,
    bool_or(sale_id IN (SELECT sale_id FROM sale_feed)) AS touched
FROM sides GROUP BY 1
"""
