"""DuckDB reference query for the final result of the streaming sales cleaning job."""

from forecourt.plans.cleaning_sql import (
    SALES_EXPORT_SOURCE,
    REVENUE_FORMULA,
    SALES_INVALID_CONDITIONS,
    category_case_sql,
    commonest,
    render_per_column,
    round_half_even_sql,
    parse_date_sql,
    strip,
)
from forecourt.sources.schemas import SALES_CATEGORIES

_IMPUTED_NUMERIC_COLUMNS = ", ".join(
    f"coalesce(if({invalid_condition}, NULL, {name}::DOUBLE), (SELECT median({name}) FROM vehicle_sales)) AS {name}"
    for name, invalid_condition in SALES_INVALID_CONDITIONS.items()
)
_IMPUTED_TEXT_TEMPLATE = f"""
coalesce(@, (SELECT {category_case_sql(strip("fill"))} FROM (SELECT {commonest("vehicle_sales", "@")} AS fill))) AS @
"""

SALES_CLEANED_FROM_HISTORY = f"""
WITH standardized AS (
    SELECT DISTINCT * REPLACE (
        {render_per_column(SALES_CATEGORIES, f"{category_case_sql(strip('@'))} AS @")}, {parse_date_sql("sale_date")} AS sale_date
    ) FROM {SALES_EXPORT_SOURCE}
),
filled AS (SELECT * REPLACE ({_IMPUTED_NUMERIC_COLUMNS}, {render_per_column(SALES_CATEGORIES, _IMPUTED_TEXT_TEMPLATE)}) FROM standardized)
SELECT * REPLACE ({round_half_even_sql(REVENUE_FORMULA)} AS revenue) FROM filled
"""
