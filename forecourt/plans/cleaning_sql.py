"""DuckDB SQL reference implementations of the cleaning queries."""

from collections.abc import Mapping, Sequence

from forecourt.sources.schemas import SALES_AMOUNTS, SALES_CATEGORIES, SALES_COLUMNS

STOCK_TEXT_COLUMNS = ("dealer", "model", "colour", "yard", "remarks")
STOCK_AMOUNT_COLUMNS = ("units_on_hand", "unit_cost", "stock_value")
STOCK_DATE_COLUMNS = ("arrival_date", "count_timestamp")

MONTH_FIRST_FORMATS = ("%Y-%m-%d", "%m-%d-%Y", "%m/%d/%Y", "%d-%m-%Y", "%d/%m/%Y")
DAY_FIRST_FORMATS = ("%Y-%m-%d", "%d-%m-%Y", "%d/%m/%Y", "%m-%d-%Y", "%m/%d/%Y")
REVENUE_FORMULA = "units_sold * unit_price * (1 - discount_pct / 100)"
SALES_INVALID_CONDITIONS = {
    "units_sold": "units_sold <= 0",
    "discount_pct": "discount_pct < 0",
    "unit_price": "unit_price <= 0",
}

_DATE_PATTERN = r"(\d{4}-\d\d-\d\d|\d\d-\d\d-\d{4}|\d\d/\d\d/\d{4})"


def render_per_column(
    columns: Sequence[str], template: str, separator: str = ", "
) -> str:
    """Render ``template`` once per column, replacing ``@`` with the column name."""
    return separator.join(template.replace("@", name) for name in columns)


def strip(expr: str) -> str:
    """Build SQL that trims leading and trailing whitespace."""
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def normalize_text_sql(expr: str) -> str:
    """Build SQL that trims and lowercases a string."""
    return f"lower({strip(expr)})"


def category_case_sql(expr: str) -> str:
    """Build SQL that capitalizes each sequence of letters, unless the string is a short acronym."""
    tokens = rf"regexp_extract_all({expr}, '\pL+|\PL+')"
    title_cased = f"array_to_string(list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:])), '')"
    return rf"if(length({expr}) <= 4 AND NOT regexp_matches({expr}, '\p{{Ll}}'), {expr}, {title_cased})"


def parse_date_sql(expr: str, formats: Sequence[str] = MONTH_FIRST_FORMATS) -> str:
    """Build SQL that parses a date using the first format that round-trips the trimmed string."""
    parsed = f"try_strptime({strip(expr)}, LAYOUT)"
    strict_parse = f"if(strftime({parsed}, LAYOUT) = {strip(expr)}, {parsed}, NULL)"
    return f"coalesce({', '.join(strict_parse.replace('LAYOUT', repr(fmt)) for fmt in formats)})::DATE"


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses a month-first date with an optional time."""
    matches_pattern = rf"regexp_full_match({strip(expr)}, '{_DATE_PATTERN}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')"
    time = f"coalesce(try_cast({strip(expr)}[12:] AS TIME), TIME '00:00:00')"
    return (
        f"if({matches_pattern}, {parse_date_sql(f'{strip(expr)}[:10]')} + {time}, NULL)"
    )


def round_half_even_sql(expr: str) -> str:
    """Build SQL that rounds to the nearest whole number, with ties to even."""
    return f"if(abs(({expr}) % 1) = 0.5, 2 * round(({expr}) / 2), round({expr}))"


def nullify_missing_markers_sql(
    table: str, texts: Sequence[str], double_columns: Sequence[str] = ()
) -> str:
    """Build a subquery that replaces NaN and the string ``nan`` with null."""
    replacements = [f"nullif({name}, 'nan') AS {name}" for name in texts]
    replacements += [
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in double_columns
    ]
    return f"(SELECT * REPLACE ({', '.join(replacements)}) FROM {table})"


def cells(table: str, columns: Sequence[str], keep: str = "") -> str:
    """Build a subquery that unpivots ``columns`` into ``column_name`` and ``value``, excluding nulls."""
    select_template = (
        f"SELECT {keep} '@' AS column_name, @ AS value FROM {table} WHERE @ IS NOT NULL"
    )
    return f"({render_per_column(columns, select_template, ' UNION ALL ')})"


def commonest(table: str, expr: str, condition: str = "true") -> str:
    """Build SQL for the mode of ``expr`` over rows matching ``condition``, defaulting to ``Unknown``."""
    values_query = (
        f"SELECT {expr} FROM {table} WHERE {expr} IS NOT NULL AND {condition}"
    )
    return f"coalesce(({values_query} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'Unknown')"


SALES_EXPORT_SOURCE = nullify_missing_markers_sql(
    "vehicle_sales_raw",
    ("sale_id", "sale_date", *SALES_CATEGORIES),
    ("unit_price", "discount_pct"),
)
STOCK_SOURCE = nullify_missing_markers_sql(
    "dealer_stock_raw",
    ("stock_id", *STOCK_DATE_COLUMNS, *STOCK_TEXT_COLUMNS),
    ("unit_cost", "stock_value"),
)

TITLE_CASE = f"if(avg(length(@)) OVER (PARTITION BY part) < 25, {category_case_sql('@')}, @) AS @"
MOST_FREQUENT_SPELLING = """(
    SELECT spelling FROM (SELECT @ AS spelling, count(*) AS cells FROM stripped WHERE @ <> '' GROUP BY 1)
    WHERE lower(spelling) = lower(own.@) ORDER BY cells DESC, spelling LIMIT 1
) AS @"""


def build_cleaning_ctes(
    source: str,
    part: str = "0",
    texts: Sequence[str] = SALES_CATEGORIES,
    numbers: Sequence[str] = SALES_AMOUNTS,
    spelling: str = TITLE_CASE,
    dates: str = f"{parse_date_sql('sale_date')} AS sale_date",
    invalid: Mapping[str, str] = SALES_INVALID_CONDITIONS,
    formula: str = f"{round_half_even_sql(REVENUE_FORMULA)} AS revenue",
) -> str:
    """Build the CTEs from ``loaded`` to ``cleaned``. Each partition, keyed by ``part``, is cleaned independently."""
    return f"""
    loaded AS (SELECT {part} AS part, * FROM {source}),
    distinct_rows AS (SELECT DISTINCT * FROM loaded),
    stripped AS (SELECT * REPLACE ({render_per_column(texts, f"{strip('@')} AS @")}) FROM distinct_rows),
    merged AS (SELECT DISTINCT * REPLACE ({render_per_column(texts, spelling)}, {dates}) FROM stripped own),
    valid AS (
        SELECT * REPLACE ({", ".join(f"if({is_invalid}, NULL, {name}) AS {name}" for name, is_invalid in invalid.items())})
        FROM merged
    ),
    filled AS (
        SELECT * REPLACE (
            {render_per_column(numbers, "coalesce(@::DOUBLE, median(@::DOUBLE) OVER (PARTITION BY part)) AS @")},
            {render_per_column(texts, f"coalesce(@, {commonest('valid other', 'other.@', 'other.part = own.part')}) AS @")}
        ) FROM valid own
    ),
    cleaned AS (SELECT * REPLACE ({formula}) FROM filled)
    """


def quality_snapshot_sql(
    table: str,
    columns: Sequence[str] = SALES_COLUMNS,
    texts: Sequence[str] = ("sale_id", *SALES_CATEGORIES),
) -> str:
    """Build a subquery that computes data quality metrics for each ``part`` of a table."""
    return f"""(
        WITH judged AS (
            SELECT part, (value <> {strip("value")})::INT + (
                count(*) OVER (PARTITION BY part, column_name, value) = 1
                AND count(*) OVER (PARTITION BY part, column_name, {normalize_text_sql("value")}) > 1
            )::INT AS findings
            FROM {cells(table, texts, keep="part,")}
        ),
        counts AS (
            SELECT part, count(*) AS row_count, {len(columns)} AS column_count,
                sum({render_per_column(columns, "(@ IS NULL)::INT", " + ")})::BIGINT AS missing_cells,
                count(*) - count(DISTINCT row({", ".join(columns)})) AS duplicate_rows,
                (SELECT coalesce(sum(findings), 0) FROM judged WHERE judged.part = own.part)::BIGINT
                    AS inconsistent_text
            FROM {table} own GROUP BY part
        )
        SELECT *, 100 * missing_cells / (column_count * row_count) AS exact_pct, round(exact_pct, 2) AS missing_pct,
            (100 * duplicate_rows + 20 * inconsistent_text) / row_count AS defects,
            greatest(0, 100 - 2 * exact_pct - defects) AS exact_score,
            greatest(0, round(100 - 2 * missing_pct - defects, 1)) AS score
        FROM counts
    )"""


SALES_CLEANING_CTES = build_cleaning_ctes(SALES_EXPORT_SOURCE)
DAY_FIRST_CLEANING_CTES = build_cleaning_ctes(
    SALES_EXPORT_SOURCE,
    spelling=MOST_FREQUENT_SPELLING,
    dates=f"{parse_date_sql('sale_date', DAY_FIRST_FORMATS)} AS sale_date",
)


def rule_violation_sql(table_name: str, column_name: str) -> str:
    rule = f"(SELECT rule_name FROM validity_rules WHERE table_name = '{table_name}' AND column_name = '{column_name}')"
    return f"coalesce(CASE {rule} WHEN 'positive' THEN {column_name} <= 0 WHEN 'non_negative' THEN {column_name} < 0 END, false)"


_STOCK_CLEANING_CTES = build_cleaning_ctes(
    STOCK_SOURCE,
    texts=STOCK_TEXT_COLUMNS,
    numbers=STOCK_AMOUNT_COLUMNS,
    dates=render_per_column(STOCK_DATE_COLUMNS, f"{parse_timestamp_sql('@')} AS @"),
    invalid={
        name: rule_violation_sql("dealer_stock_raw", name)
        for name in STOCK_AMOUNT_COLUMNS
    },
    formula=f"{round_half_even_sql('units_on_hand * unit_cost')} AS stock_value",
)

CLEANED_SALES = f"WITH {SALES_CLEANING_CTES} SELECT * EXCLUDE (part) FROM cleaned"
CLEANED_SALES_DAY_FIRST = (
    f"WITH {DAY_FIRST_CLEANING_CTES} SELECT * EXCLUDE (part) FROM cleaned"
)
CLEANED_SALES_WITH_MISSING_CATEGORY = f"""
WITH labelled AS (SELECT * REPLACE ({render_per_column(SALES_CATEGORIES, "coalesce(@, 'Nan') AS @")}) FROM {SALES_EXPORT_SOURCE}),
{build_cleaning_ctes("labelled")}
SELECT * EXCLUDE (part) FROM cleaned
"""
CLEANED_STOCK = f"WITH {_STOCK_CLEANING_CTES} SELECT * EXCLUDE (part) FROM cleaned"

_AUDIT_ENTRIES = [
    "'load' AS step, NULL AS column_name, count(*) AS affected, NULL AS fill_number, NULL AS fill_text FROM loaded",
    "'dedup_raw', NULL, (SELECT count(*) FROM loaded) - count(*), NULL, NULL FROM distinct_rows",
    *[
        f"'text', '{name}', if(avg(length({name})) < 25, count_if({name} <> {category_case_sql(name)}), 0), NULL, NULL "
        "FROM stripped"
        for name in SALES_CATEGORIES
    ],
    f"'dates', 'sale_date', count(sale_date) - count({parse_date_sql('sale_date')}), NULL, NULL FROM stripped",
    "'dedup_standardized', NULL, (SELECT count(*) FROM stripped) - count(*), NULL, NULL FROM merged",
    *[
        f"'invalid', '{name}', count_if({is_invalid}), NULL, NULL FROM merged"
        for name, is_invalid in SALES_INVALID_CONDITIONS.items()
    ],
    # The median of signed zeros may be -0.0; adding zero normalizes it to 0.0.
    *[
        f"'median', '{name}', count_if({name} IS NULL), median({name}) + 0, NULL FROM valid"
        for name in SALES_AMOUNTS
    ],
    *[
        f"'mode', '{name}', count_if({name} IS NULL), NULL, {commonest('valid', name)} FROM valid"
        for name in SALES_CATEGORIES
    ],
    f"'recompute', 'revenue', count_if(abs(revenue - {REVENUE_FORMULA}) > 1), NULL, NULL FROM filled",
]

AUDIT_LOG = f"""
WITH {SALES_CLEANING_CTES},
entries AS ({" UNION ALL ".join(f"SELECT {index} AS place, {entry}" for index, entry in enumerate(_AUDIT_ENTRIES))})
SELECT (row_number() OVER (ORDER BY place))::INT AS seq, step, column_name, affected::BIGINT AS affected,
    fill_number, fill_text,
    CASE step
        WHEN 'load' THEN format('Read {{}} rows', affected)
        WHEN 'dedup_raw' THEN format('Dropped {{}} repeated rows', affected)
        WHEN 'text' THEN format('Respelled {{}} values of ''{{}}''', affected, column_name)
        WHEN 'dates' THEN
            format('Read ''{{}}'' as dates; {{}} values were unreadable and became null', column_name, affected)
        WHEN 'dedup_standardized' THEN format('Dropped {{}} rows that standardising showed to be repeats', affected)
        WHEN 'invalid' THEN format('Turned {{}} impossible values of ''{{}}'' into null', affected, column_name)
        WHEN 'median' THEN
            format('Filled {{}} gaps in ''{{}}'' with its median, {{}}', affected, column_name, fill_number)
        WHEN 'mode' THEN
            format('Filled {{}} gaps in ''{{}}'' with its commonest value, ''{{}}''', affected, column_name, fill_text)
        ELSE format('Recomputed ''{{}}'', which corrected {{}} rows', column_name, affected)
    END AS message
FROM entries WHERE affected > 0 OR step IN ('load', 'dates')
"""

QUALITY_SUMMARY = f"""
WITH {SALES_CLEANING_CTES}
SELECT
    unnest(['Rows', 'Missing Cells', 'Missing %', 'Duplicate Rows', 'Inconsistent Text Entries', 'Data Quality Score'])
        AS metric,
    unnest([1, 2, 3, 4, 5, 6]) AS position,
    unnest([b.row_count, b.missing_cells, b.missing_pct, b.duplicate_rows, b.inconsistent_text, b.score])
        AS before_value,
    unnest([a.row_count, a.missing_cells, a.missing_pct, a.duplicate_rows, a.inconsistent_text, a.score])
        AS after_value
FROM {quality_snapshot_sql("loaded")} b JOIN {quality_snapshot_sql("cleaned")} a USING (part)
"""

CLEANING_IMPACT = f"""
WITH {SALES_CLEANING_CTES},
sides AS (
    SELECT true AS is_before, brand, revenue FROM loaded UNION ALL SELECT false, brand, revenue FROM cleaned
)
SELECT coalesce({normalize_text_sql("brand")}, '(missing)') AS brand_key,
    count(*) FILTER (is_before) AS rows_before, count(*) FILTER (NOT is_before) AS rows_after,
    coalesce(sum(revenue) FILTER (is_before), 0) AS revenue_before,
    coalesce(sum(revenue) FILTER (NOT is_before), 0) AS revenue_after,
    100 * (revenue_after - revenue_before) / nullif(revenue_before, 0) AS change_pct
FROM sides GROUP BY 1
"""

DISTINCT_EXPORT_ROWS = f"SELECT DISTINCT * FROM {SALES_EXPORT_SOURCE}"

MERGED_NEAR_DUPLICATES = f"""
WITH counted AS (SELECT *, 0 AS part, count(*) AS copies FROM {SALES_EXPORT_SOURCE} GROUP BY ALL),
stripped AS (SELECT * REPLACE ({render_per_column(SALES_CATEGORIES, f"{strip('@')} AS @")}) FROM counted),
standardized AS (
    SELECT * REPLACE ({render_per_column(SALES_CATEGORIES, TITLE_CASE)}, {parse_date_sql("sale_date")} AS sale_date) FROM stripped
)
SELECT * EXCLUDE (part, copies), sum(copies)::BIGINT AS source_rows FROM standardized GROUP BY ALL
"""

STANDARDIZED_STOCK_TEXT = f"""
SELECT stock_id, {render_per_column(STOCK_TEXT_COLUMNS, TITLE_CASE)}
FROM (SELECT stock_id, 0 AS part, {render_per_column(STOCK_TEXT_COLUMNS, f"{strip('@')} AS @")} FROM {STOCK_SOURCE})
"""

CANONICAL_SPELLINGS = f"""
WITH stripped AS (SELECT sale_id, {render_per_column(SALES_CATEGORIES, f"{strip('@')} AS @")} FROM {SALES_EXPORT_SOURCE})
SELECT sale_id, {render_per_column(SALES_CATEGORIES, MOST_FREQUENT_SPELLING)} FROM stripped own
"""

MONTH_AND_DAY_FIRST_DATES = f"""
SELECT sale_id, sale_date AS date_text, {parse_date_sql("sale_date")} AS month_first,
    {parse_date_sql("sale_date", DAY_FIRST_FORMATS)} AS day_first, sale_date IS NOT NULL AND month_first IS NULL AS unparsed
FROM {SALES_EXPORT_SOURCE}
"""

VALID_AMOUNTS = f"""
SELECT sale_id, {render_per_column(SALES_AMOUNTS, f"if({rule_violation_sql('vehicle_sales_raw', '@')}, NULL, @) AS @")},
    {render_per_column(SALES_AMOUNTS, f"{rule_violation_sql('vehicle_sales_raw', '@')}::INT", " + ")} AS nulled_values
FROM {SALES_EXPORT_SOURCE}
"""

MEDIAN_FILLED_AMOUNTS = f"""
SELECT sale_id, {render_per_column(SALES_AMOUNTS, "coalesce(@::DOUBLE, median(@::DOUBLE) OVER ()) AS @")},
    {render_per_column(SALES_AMOUNTS, "(@ IS NULL)::INT", " + ")} AS filled_values
FROM {SALES_EXPORT_SOURCE}
"""

MODE_FILLED_STOCK_TEXT = f"""
SELECT stock_id, {render_per_column(STOCK_TEXT_COLUMNS, f"coalesce(@, {commonest(STOCK_SOURCE, '@')}) AS @")},
    {render_per_column(STOCK_TEXT_COLUMNS, "(@ IS NULL)::INT", " + ")} AS filled_values
FROM {STOCK_SOURCE}
"""

RECOMPUTED_REVENUE = f"""
SELECT sale_id, booked_revenue, {round_half_even_sql("formula")} AS revenue,
    coalesce(abs(booked_revenue - formula) > 1, false) AS corrected
FROM (SELECT sale_id, revenue AS booked_revenue, {REVENUE_FORMULA} AS formula FROM {SALES_EXPORT_SOURCE})
"""
