"""DuckDB reference SQL for the profiling queries."""

from forecourt.plans.cleaning_sql import (
    DAY_FIRST_FORMATS,
    SALES_EXPORT_SOURCE,
    STOCK_SOURCE,
    STOCK_AMOUNT_COLUMNS,
    STOCK_DATE_COLUMNS,
    STOCK_TEXT_COLUMNS,
    cells,
    commonest,
    render_per_column,
    normalize_text_sql,
    parse_date_sql,
    quality_snapshot_sql,
    strip,
    nullify_missing_markers_sql,
)
from forecourt.sources.schemas import SALES_AMOUNTS, SALES_CATEGORIES, SALES_COLUMNS

_SALES_TEXT_COLUMNS = ("sale_id", *SALES_CATEGORIES)
_STOCK_COLUMNS = (
    "stock_id",
    *STOCK_DATE_COLUMNS,
    *STOCK_TEXT_COLUMNS,
    *STOCK_AMOUNT_COLUMNS,
)

QUALITY_BY_TABLE = f"""
WITH booked AS (SELECT 'vehicle_sales' AS part, * FROM {nullify_missing_markers_sql("vehicle_sales", _SALES_TEXT_COLUMNS)}),
typed AS (SELECT 'vehicle_sales_raw' AS part, * FROM {SALES_EXPORT_SOURCE}),
stock AS (SELECT 'dealer_stock_raw' AS part, * FROM {STOCK_SOURCE})
SELECT part AS table_name, row_count, column_count, missing_cells, missing_pct, duplicate_rows, inconsistent_text, score
FROM (
    {quality_snapshot_sql("booked")} UNION ALL {quality_snapshot_sql("typed")}
    UNION ALL {quality_snapshot_sql("stock", _STOCK_COLUMNS, ("stock_id", *STOCK_TEXT_COLUMNS))}
)
"""

QUALITY_BY_DEALER = f"""
WITH keyed AS (SELECT {normalize_text_sql("dealer")} AS part, * FROM {SALES_EXPORT_SOURCE} WHERE dealer IS NOT NULL)
SELECT part AS dealer_key, row_count, missing_cells, duplicate_rows, inconsistent_text, exact_score AS score
FROM {quality_snapshot_sql("keyed")}
"""

_NULL_COUNT = f"SELECT '@' AS column_name, count(*) - count(@) AS missing, count(*) AS row_count FROM {SALES_EXPORT_SOURCE}"

COLUMNS_WITH_NULLS = f"""
SELECT column_name, missing, 100 * missing / row_count AS missing_pct,
    (row_number() OVER (ORDER BY missing, column_name))::INT AS position
FROM ({render_per_column(SALES_COLUMNS, _NULL_COUNT, " UNION ALL ")}) WHERE missing > 0
"""

DUPLICATE_ROWS = f"SELECT *, count(*) AS copies FROM {SALES_EXPORT_SOURCE} GROUP BY ALL HAVING copies > 1"

CONFLICTING_IDS = f"""
WITH compared AS (
    SELECT * REPLACE ({render_per_column(SALES_CATEGORIES, f"{normalize_text_sql('@')} AS @")}, {parse_date_sql("sale_date", DAY_FIRST_FORMATS)} AS sale_date)
    FROM {SALES_EXPORT_SOURCE}
)
SELECT sale_id, count(*) AS row_count, count(DISTINCT compared) AS versions,
    concat_ws(',', {render_per_column(SALES_COLUMNS, "if(count(DISTINCT [@]) > 1, '@', NULL)")}) AS differing_columns
FROM compared GROUP BY sale_id HAVING versions > 1
"""

TEXT_INCONSISTENCY = f"""
WITH judged AS (
    SELECT *, {normalize_text_sql("value")} AS folded, count(*) OVER (PARTITION BY column_name, value) AS as_written,
        count(*) OVER (PARTITION BY column_name, {normalize_text_sql("value")}) AS as_folded
    FROM {cells(SALES_EXPORT_SOURCE, _SALES_TEXT_COLUMNS)}
)
SELECT column_name, count(*) AS filled, count(*) FILTER (value <> {strip("value")}) AS padded,
    count(*) FILTER (as_written = 1 AND as_folded > 1) AS lone_variants, padded + lone_variants AS inconsistent,
    count(DISTINCT value) AS distinct_written, count(DISTINCT folded) AS distinct_folded
FROM judged GROUP BY column_name
"""

SPELLING_VARIANTS = f"""
WITH spellings AS (
    SELECT column_name, value AS spelling, {normalize_text_sql("value")} AS folded, count(*) AS row_count
    FROM {cells(SALES_EXPORT_SOURCE, SALES_CATEGORIES)} GROUP BY ALL
)
SELECT *, 100 * row_count / sum(row_count) OVER (PARTITION BY column_name, folded) AS share_pct,
    row_number() OVER (PARTITION BY column_name, folded ORDER BY row_count DESC, spelling) = 1 AS is_commonest
FROM spellings QUALIFY count(*) OVER (PARTITION BY column_name, folded) > 1
"""

DATE_FORMAT_PROFILE = f"""
WITH readings AS (
    SELECT sale_date, {parse_date_sql("sale_date", ["%Y-%m-%d"])} AS iso,
        {parse_date_sql("sale_date", ["%m-%d-%Y", "%m/%d/%Y"])} AS by_month,
        {parse_date_sql("sale_date", ["%d-%m-%Y", "%d/%m/%Y"])} AS by_day
    FROM {SALES_EXPORT_SOURCE}
)
SELECT
    CASE
        WHEN sale_date IS NULL THEN 'missing'
        WHEN iso IS NOT NULL THEN 'iso'
        WHEN by_month = by_day THEN 'same_either_way'
        WHEN by_month <> by_day THEN 'ambiguous'
        WHEN by_month IS NOT NULL THEN 'month_first_only'
        WHEN by_day IS NOT NULL THEN 'day_first_only'
        ELSE 'unparseable'
    END AS kind,
    count(*) AS row_count,
    min(coalesce(iso, by_month, by_day)) AS first_date, max(coalesce(iso, by_month, by_day)) AS last_date
FROM readings GROUP BY kind
"""

RULE_VIOLATIONS = f"""
WITH numbers AS (
    SELECT 'vehicle_sales' AS table_name, * FROM {cells("vehicle_sales", SALES_AMOUNTS)}
    UNION ALL SELECT 'vehicle_sales_raw', * FROM {cells(SALES_EXPORT_SOURCE, SALES_AMOUNTS)}
    UNION ALL SELECT 'dealer_stock_raw', * FROM {cells(STOCK_SOURCE, STOCK_AMOUNT_COLUMNS)}
),
rules AS (
    SELECT *, CASE
        WHEN table_name NOT IN ('vehicle_sales', 'vehicle_sales_raw', 'dealer_stock_raw') THEN 'no_table'
        WHEN NOT list_contains(
            if(table_name = 'dealer_stock_raw', {list(STOCK_AMOUNT_COLUMNS)}, {list(SALES_AMOUNTS)}), column_name
        ) THEN 'no_column'
        WHEN rule_name NOT IN ('positive', 'non_negative') THEN 'unknown_rule'
        ELSE 'checked'
    END AS status
    FROM validity_rules
),
judged AS (
    SELECT *, status = 'checked' AND (value < 0 OR value = 0 AND rule_name = 'positive') AS broken
    FROM rules LEFT JOIN numbers USING (table_name, column_name)
)
SELECT table_name, column_name, rule_name, status, if(status = 'checked', count(value), NULL) AS checked_values,
    if(status = 'checked', count(*) FILTER (broken), NULL) AS violations, min(value) FILTER (broken) AS worst_value
FROM judged GROUP BY table_name, column_name, rule_name, status
"""

_DATE_PREVIEW = (
    "SELECT '@', 'date', count(*) - count(@), NULL, NULL, NULL, NULL FROM stock"
)
_NUMBER_PREVIEW = "SELECT '@', 'numeric', count(*) - count(@), median(@::DOUBLE), NULL, NULL, NULL FROM stock"
_TEXT_PREVIEW = f"""
SELECT '@', 'categorical', count(*) - count(@), NULL, {commonest("stock", strip("@"))},
    avg(length({strip("@")})) AS mean, coalesce(mean >= 25, false)
FROM stock
"""

IMPUTATION_PREVIEW = f"""
WITH stock AS {STOCK_SOURCE}
SELECT * FROM (
    {render_per_column(STOCK_DATE_COLUMNS, _DATE_PREVIEW, " UNION ALL ")}
    UNION ALL {render_per_column(STOCK_AMOUNT_COLUMNS, _NUMBER_PREVIEW, " UNION ALL ")}
    UNION ALL {render_per_column(("stock_id", *STOCK_TEXT_COLUMNS), _TEXT_PREVIEW, " UNION ALL ")}
) AS preview(column_name, role, missing, median_value, mode_value, mean_length, free_text)
"""
