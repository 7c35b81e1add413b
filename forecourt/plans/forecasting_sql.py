"""DuckDB reference SQL for the forecasting queries."""

from forecourt.plans.cleaning_sql import DAY_FIRST_CLEANING_CTES

_LINEAR_FIT_EXPRS = """
count(*)::INT AS history_months, max(month) AS last_month,
if(count(*) > 1, regr_slope(revenue, t), 0) AS slope, avg(revenue) - slope * avg(t) AS intercept
"""
_FORECAST_EXPRS = """
horizon, (last_month + to_months(horizon))::DATE AS month, history_months, slope,
intercept + slope * (history_months - 1 + horizon) AS forecast_revenue
"""


def _plausible_sales_sql(sales_table: str) -> str:
    return f"""(
        SELECT DISTINCT *, 0 AS everything, date_trunc('month', sale_date)::DATE AS month FROM {sales_table}
        WHERE units_sold > 0 AND unit_price > 0 AND revenue >= 0 AND sale_date IS NOT NULL
    )"""


def _monthly_revenue_sql(series_keys: str, sales_table: str = "vehicle_sales") -> str:
    not_null_condition = " AND ".join(
        f"{key} IS NOT NULL" for key in series_keys.split(", ")
    )
    return f"""(
        SELECT {series_keys}, month, (row_number() OVER (PARTITION BY {series_keys} ORDER BY month) - 1)::INT AS t,
            sum(revenue)::BIGINT AS revenue
        FROM {_plausible_sales_sql(sales_table)} WHERE {not_null_condition} GROUP BY {series_keys}, month
    )"""


def _forecast_sql(series_keys: str, monthly_source: str) -> str:
    fit_sql = f"SELECT {series_keys}, {_LINEAR_FIT_EXPRS}, unnest([1, 2, 3]) AS horizon FROM {monthly_source} GROUP BY {series_keys}"
    return f"(SELECT {series_keys}, {_FORECAST_EXPRS} FROM ({fit_sql}))"


TOTAL_FORECAST = f"SELECT month, forecast_revenue FROM {_forecast_sql('everything', _monthly_revenue_sql('everything'))}"

TREND_FIT = f"""
WITH months AS {_monthly_revenue_sql("everything")}, line AS (SELECT everything, {_LINEAR_FIT_EXPRS} FROM months GROUP BY everything)
SELECT month, t, revenue, intercept + slope * t AS fitted, slope, intercept,
    if(count(DISTINCT revenue) OVER () > 1, regr_r2(revenue, t) OVER (), NULL) AS r2
FROM months JOIN line USING (everything)
"""

CHANNEL_FORECASTS = f"SELECT * FROM {_forecast_sql('dealer, region', _monthly_revenue_sql('dealer, region'))}"

DENSE_MODEL_FORECASTS = f"""
WITH months AS {_monthly_revenue_sql("brand, model, region")},
calendar AS (
    SELECT brand, model, region, min(month) AS first_month, unnest(
        generate_series(min(month), (SELECT max(month) FROM {_plausible_sales_sql("vehicle_sales")}), INTERVAL 1 MONTH)
    )::DATE AS month
    FROM months GROUP BY brand, model, region
),
dense AS (
    SELECT brand, model, region, month, date_diff('month', first_month, month) AS t, coalesce(revenue, 0) AS revenue
    FROM calendar LEFT JOIN months USING (brand, model, region, month)
)
SELECT * EXCLUDE (horizon, slope) FROM {_forecast_sql("brand, model, region", "dense")}
"""

DEALER_BACKTEST = f"""
WITH months AS (SELECT *, count(*) OVER (PARTITION BY dealer) AS n FROM {_monthly_revenue_sql("dealer")}),
lines AS (SELECT dealer, {_LINEAR_FIT_EXPRS} FROM months WHERE n >= 5 AND t < n - 3 GROUP BY dealer),
hidden AS (SELECT *, revenue - (intercept + slope * t) AS miss FROM months JOIN lines USING (dealer) WHERE t >= n - 3)
SELECT dealer, history_months AS train_months, sum(revenue)::BIGINT AS actual_total,
    sum(revenue - miss) AS forecast_total, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
    100 * avg(abs(miss) / nullif(revenue, 0)) AS mape
FROM hidden GROUP BY dealer, history_months
"""

CLEANED_REGION_FORECASTS = f"""
WITH {DAY_FIRST_CLEANING_CTES}
SELECT * EXCLUDE (horizon, slope) FROM {_forecast_sql("region", _monthly_revenue_sql("region", "cleaned"))}
"""
