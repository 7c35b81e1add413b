"""DuckDB reference SQL for the upload queries."""

from forecourt.plans.cleaning_sql import (
    STOCK_SOURCE,
    build_cleaning_ctes,
    render_per_column,
    quality_snapshot_sql,
)
from forecourt.plans.dashboard_sql import region_kpis_sql
from forecourt.sources.schemas import SALES_AMOUNTS, SALES_COLUMNS, SALES_HEADERS

_NULL_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '#N/A')"
_DECIMAL_PATTERN = r"'-?\d+(\.\d+)?'"
_EXPECTED_HEADERS = list(SALES_HEADERS.values())
_FIELDS_BY_HEADER = ", ".join(
    f"fields[list_position(names, '{header}')] AS {name}"
    for name, header in SALES_HEADERS.items()
)


def _split_fields_sql(line_expr: str) -> str:
    return f"""list_transform(
        regexp_extract_all(',' || {line_expr}, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
    )"""


_PARSED_LINES_CTES = f"""
headers AS (
    SELECT file_id, min(line_no) AS header_no, {_split_fields_sql("ltrim(arg_min(line_text, line_no), chr(65279))")} AS names
    FROM export_lines GROUP BY file_id
),
body AS (
    SELECT *, list_transform({_split_fields_sql("line_text")}, lambda field: if(field IN {_NULL_TOKENS}, NULL, field)) AS fields
    FROM export_lines JOIN headers USING (file_id) WHERE line_no > header_no
),
judged AS (
    SELECT *, CASE
        WHEN line_text = '' THEN 'empty'
        WHEN len(string_split(line_text, '"')) % 2 = 0 THEN 'bad_quotes'
        WHEN len(fields) <> len(names) THEN 'bad_field_count'
        WHEN {render_per_column(SALES_AMOUNTS, f"NOT regexp_full_match(@, {_DECIMAL_PATTERN})", " OR ")} THEN 'bad_number'
        ELSE 'loaded'
    END AS outcome
    FROM (SELECT *, {_FIELDS_BY_HEADER} FROM body)
),
accepted AS (
    SELECT * REPLACE ({render_per_column(SALES_AMOUNTS, "try_cast(@ AS DOUBLE) AS @")})
    FROM (SELECT file_id, line_no, {", ".join(SALES_COLUMNS)} FROM judged WHERE outcome = 'loaded')
)
"""

LOADED_SALES = f"WITH {_PARSED_LINES_CTES} SELECT * FROM accepted"

REJECTED_LINES = f"""
WITH {_PARSED_LINES_CTES} SELECT file_id, line_no, outcome AS reason, line_text FROM judged WHERE outcome LIKE 'bad%'
"""

FILE_MANIFEST = f"""
WITH {_PARSED_LINES_CTES},
contents AS (SELECT file_id, list(line_text ORDER BY line_no) AS content FROM export_lines GROUP BY file_id),
resent AS (SELECT file_id, nullif(min(file_id) OVER (PARTITION BY content), file_id) AS same_as_file FROM contents)
SELECT file_id, count(outcome) AS data_lines, count(*) FILTER (outcome = 'empty') AS empty_lines,
    count(*) FILTER (outcome = 'bad_quotes') AS bad_quotes,
    count(*) FILTER (outcome = 'bad_field_count') AS bad_field_count,
    count(*) FILTER (outcome = 'bad_number') AS bad_number, count(*) FILTER (outcome = 'loaded') AS loaded,
    len(list_filter({_EXPECTED_HEADERS}, lambda name: NOT list_contains(headers.names, name)))::INT AS absent_columns,
    len(list_filter(headers.names, lambda name: NOT list_contains({_EXPECTED_HEADERS}, name)))::INT AS unknown_columns,
    same_as_file
FROM headers JOIN resent USING (file_id) LEFT JOIN judged USING (file_id)
GROUP BY file_id, headers.names, same_as_file
"""

COLUMN_ROLES = rf"""
WITH {_PARSED_LINES_CTES},
declared AS (SELECT file_id, generate_subscripts(names, 1)::INT AS position, unnest(names) AS column_name FROM headers),
seen AS (
    SELECT file_id, line_no, generate_subscripts(fields, 1) AS position, unnest(fields) AS value
    FROM judged WHERE outcome IN ('loaded', 'bad_number')
)
SELECT file_id, position::INT AS position, column_name, count(value) AS filled, count(line_no) - filled AS missing,
    CASE
        WHEN filled = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(value, '-?\d+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(value, {_DECIMAL_PATTERN})) THEN 'decimal'
        ELSE 'text'
    END AS inferred_type,
    CASE
        WHEN regexp_matches(lower(column_name), 'date|dob|timestamp') THEN 'date'
        WHEN inferred_type = 'text' THEN 'categorical'
        ELSE 'numeric'
    END AS role
FROM declared LEFT JOIN seen USING (file_id, position) GROUP BY file_id, position, column_name
"""

EXPORTED_STOCK = f"SELECT * FROM {STOCK_SOURCE}"

STORED_TOTALS_BY_FILE = f"""
WITH {_PARSED_LINES_CTES}
SELECT file_id, count(*) AS loaded_rows, count(DISTINCT sale_id) AS distinct_sales,
    coalesce(sum(revenue), 0) AS total_revenue, max(line_no) AS last_line_no
FROM accepted GROUP BY file_id
"""

UPLOAD_KPIS = f"""
WITH {_PARSED_LINES_CTES}, {build_cleaning_ctes("(SELECT * EXCLUDE (file_id, line_no) FROM accepted WHERE sale_id IS NOT NULL)")}
SELECT * FROM ({region_kpis_sql("cleaned", "DOUBLE")})
"""

_QUALITY_METRICS_TEMPLATE = """
@.row_count AS rows_@, @.missing_cells AS missing_@, @.duplicate_rows AS duplicates_@,
@.inconsistent_text AS inconsistent_@, @.exact_score AS score_@
"""

QUALITY_BY_FILE = f"""
WITH {_PARSED_LINES_CTES}, {build_cleaning_ctes("(SELECT * EXCLUDE (line_no) FROM accepted WHERE sale_id IS NOT NULL)", part="file_id")}
SELECT part AS file_id, {render_per_column(["before", "after"], _QUALITY_METRICS_TEMPLATE)},
    (SELECT coalesce(sum(revenue), 0) FROM cleaned WHERE cleaned.part = after.part) AS revenue_after
FROM {quality_snapshot_sql("loaded")} AS before JOIN {quality_snapshot_sql("cleaned")} AS after USING (part)
"""
