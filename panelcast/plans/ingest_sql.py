"""DuckDB reference queries for the jobs in :mod:`panelcast.plans.ingest`."""

from panelcast.columns import COVARIATES
from panelcast.plans.features_sql import build_features_sql

_ID_PATTERN = "[0-9]{1,18}"
_AMOUNT_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
_BOOLEAN_PATTERN = "[Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee]"


def _required_field_check(index: int, pattern: str) -> str:
    return f"regexp_full_match(cells[{index}], '{pattern}')"


def _optional_field_check(index: int, pattern: str) -> str:
    return f"coalesce({_required_field_check(index, pattern)}, true)"


def _date_field_check(index: int) -> str:
    return f"{_required_field_check(index, '[0-9]{4}-[0-9]{2}-[0-9]{2}')} AND try_cast(cells[{index}] AS DATE) >= '0001-01-01'"


_HEADERS = """headers(file_name, header) AS (VALUES
    ('train.csv', 'Store,Dept,Date,Weekly_Sales,IsHoliday'),
    ('stores.csv', 'Store,Type,Size'),
    ('features.csv', 'Store,Date,Temperature,Fuel_Price,MarkDown1,MarkDown2,MarkDown3,MarkDown4,MarkDown5,'
                     || 'CPI,Unemployment,IsHoliday'))"""

_CLEANED = """[if(text LIKE '"%"', text[2:-2], text) FOR text IN [trim(raw, ' ') FOR raw IN string_split(line, ',')]]"""

_SPLIT = rf"""
    SELECT *, regexp_replace(line_text, '\r$', '') AS line,
           [if(cell IN ('', 'NA', 'NaN'), NULL, cell) FOR cell IN {_CLEANED}] AS cells
    FROM csv_lines"""

_TYPED = f"""sales_lines AS (
    SELECT line_id, try_cast(cells[1] AS BIGINT) AS store, try_cast(cells[2] AS BIGINT) AS dept,
           try_cast(cells[3] AS DATE) AS week_date, try_cast(cells[4] AS DOUBLE) AS weekly_sales,
           try_cast(cells[5] AS BOOLEAN) AS is_holiday
    FROM lines
    WHERE file_name = 'train.csv' AND line_no != 1 AND len(cells) = 5 AND {_required_field_check(1, _ID_PATTERN)}
      AND {_required_field_check(2, _ID_PATTERN)} AND {_date_field_check(3)} AND {_optional_field_check(4, _AMOUNT_PATTERN)} AND {_required_field_check(5, _BOOLEAN_PATTERN)}),
store_lines AS (
    SELECT line_id, try_cast(cells[1] AS BIGINT) AS store, cells[2] AS store_type,
           try_cast(cells[3] AS INTEGER) AS store_size
    FROM lines
    WHERE file_name = 'stores.csv' AND line_no != 1 AND len(cells) = 3 AND {_required_field_check(1, _ID_PATTERN)}
      AND {_optional_field_check(3, "[0-9]{1,9}")}),
covariate_lines AS (
    SELECT line_id, try_cast(cells[1] AS BIGINT) AS store, try_cast(cells[2] AS DATE) AS week_date,
           {", ".join(f"try_cast(cells[{index}] AS DOUBLE) AS {name}" for index, name in enumerate(COVARIATES, 3))},
           try_cast(cells[12] AS BOOLEAN) AS is_holiday
    FROM lines
    WHERE file_name = 'features.csv' AND line_no != 1 AND len(cells) = 12 AND {_required_field_check(1, _ID_PATTERN)} AND {_date_field_check(2)}
      AND {" AND ".join(_optional_field_check(index, _AMOUNT_PATTERN) for index in range(3, 12))} AND {_optional_field_check(12, _BOOLEAN_PATTERN)})"""

_LINES = f"lines AS ({_SPLIT}), {_TYPED}"

LOADED_SALES = f"WITH {_LINES} SELECT * EXCLUDE (line_id) FROM sales_lines"
LOADED_STORES = f"WITH {_LINES} SELECT * EXCLUDE (line_id) FROM store_lines"
LOADED_COVARIATES = f"WITH {_LINES} SELECT * EXCLUDE (line_id) FROM covariate_lines"

FILE_AUDIT = f"""
WITH {_LINES},
{_HEADERS},
good AS (
    SELECT line_id FROM sales_lines UNION SELECT line_id FROM store_lines UNION SELECT line_id FROM covariate_lines),
judged AS (
    SELECT *, CASE WHEN line_no = 1 THEN NULL
                   WHEN trim(line, ' ') = '' THEN 'blank'
                   WHEN len(cells) != len(string_split(header, ',')) THEN 'wrong_width'
                   WHEN line_id IN (SELECT line_id FROM good) THEN 'good'
                   ELSE 'bad_value' END AS verdict
    FROM lines JOIN headers USING (file_name))
SELECT export_id, file_name, bool_or(line_no = 1 AND line IN (header, chr(65279) || header)) AS header_ok,
       count(verdict) AS n_lines, count(*) FILTER (verdict = 'blank') AS n_blank,
       count(*) FILTER (verdict = 'wrong_width') AS n_wrong_width, count(*) FILTER (verdict = 'good') AS n_good,
       count(*) FILTER (verdict = 'bad_value') AS n_bad_value
FROM judged GROUP BY ALL"""

_CONFLICT_FREE_TABLES = """sales AS (
    FROM (SELECT DISTINCT * EXCLUDE (line_id) FROM sales_lines)
    QUALIFY count(*) OVER (PARTITION BY store, dept, week_date) = 1),
shops AS (FROM (SELECT DISTINCT * EXCLUDE (line_id) FROM store_lines) QUALIFY count(*) OVER (PARTITION BY store) = 1),
weeks AS (
    SELECT * EXCLUDE (is_holiday) FROM (SELECT DISTINCT * EXCLUDE (line_id) FROM covariate_lines)
    QUALIFY count(*) OVER (PARTITION BY store, week_date) = 1)"""

FEATURES_FROM_CSV = (
    f"WITH {_LINES}, {_CONFLICT_FREE_TABLES} {build_features_sql('sales')}"
)

MERGED_BY_HEADER = f"""
WITH split AS ({_SPLIT}), {_HEADERS},
first_lines AS (
    SELECT export_id, file_name, regexp_replace(any_value(line), '^' || chr(65279), '') AS line
    FROM split WHERE line_no = 1 GROUP BY export_id, file_name HAVING count(*) = 1),
files AS (
    SELECT export_id, file_name, {_CLEANED} AS titles, string_split(header, ',') AS wanted
    FROM first_lines JOIN headers USING (file_name)),
lines AS (
    SELECT line_id, file_name, line_no, [split.cells[list_position(titles, title)] FOR title IN wanted] AS cells
    FROM split JOIN files USING (export_id, file_name)
    WHERE len(split.cells) = len(titles)
      AND list_sort([title FOR title IN titles IF list_contains(wanted, title)]) = list_sort(wanted)),
{_TYPED}, {_CONFLICT_FREE_TABLES}
FROM sales LEFT JOIN shops USING (store) LEFT JOIN weeks USING (store, week_date)"""
