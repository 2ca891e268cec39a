"""DuckDB reference queries for the jobs in :mod:`panelcast.plans.features`."""

from panelcast.plans.shared_sql import (
    FILLED_MARKDOWNS,
    LAG_FIELDS,
    MARKDOWN_SUMMARY,
    ROLLING_FIELDS,
    SALES,
    SERIES_STAT_FIELDS,
    STORES,
    WEEKLY_COVARIATES,
)

_CALENDAR = """year(week_date)::INTEGER AS cal_year, month(week_date)::INTEGER AS cal_month,
    week(week_date)::INTEGER AS iso_week, dayofyear(week_date)::INTEGER AS day_of_year,
    quarter(week_date)::INTEGER AS cal_quarter,
    sin(2 * pi() * iso_week / 52) AS week_sin, cos(2 * pi() * iso_week / 52) AS week_cos,
    sin(2 * pi() * cal_month / 12) AS month_sin, cos(2 * pi() * cal_month / 12) AS month_cos"""

_HOLIDAYS = """if(holiday = 'super_bowl', 1, 0) AS is_super_bowl, if(holiday = 'labor_day', 1, 0) AS is_labor_day,
    if(holiday = 'thanksgiving', 1, 0) AS is_thanksgiving, if(holiday = 'christmas', 1, 0) AS is_christmas"""

_IMPUTED_ECONOMIC = ", ".join(
    f"coalesce(weeks.{name}, (SELECT median({name}) FROM sales JOIN weeks USING (store, week_date))) AS {name}"
    for name in ("cpi", "unemployment")
)

_NUMERIC = """* EXCLUDE (markdown1, markdown2, markdown3, markdown4, markdown5) REPLACE (
    store_type_a::INTEGER AS store_type_a, store_type_b::INTEGER AS store_type_b,
    store_type_c::INTEGER AS store_type_c)"""


def build_features_sql(source_table: str) -> str:
    """Build the 48-column SELECT over ``source_table``; the query must define ``sales``, ``shops`` and ``weeks``."""
    return f"""
    SELECT store, dept, week_date, weekly_sales, is_holiday::INTEGER AS is_holiday, store_size, temperature,
           fuel_price, {FILLED_MARKDOWNS}, {_IMPUTED_ECONOMIC}, {_CALENDAR}, {_HOLIDAYS}, {MARKDOWN_SUMMARY},
           store_type IS NOT DISTINCT FROM 'A' AS store_type_a, store_type IS NOT DISTINCT FROM 'B' AS store_type_b,
           store_type IS NOT DISTINCT FROM 'C' AS store_type_c, {SERIES_STAT_FIELDS}, {LAG_FIELDS}, {ROLLING_FIELDS}
    FROM {source_table}
    LEFT JOIN shops USING (store)
    LEFT JOIN weeks USING (store, week_date)
    LEFT JOIN holiday_weeks USING (week_date)"""


FEATURE_TABLE = (
    f"WITH {SALES}, {STORES}, {WEEKLY_COVARIATES} {build_features_sql('sales')}"
)

TRAINING_MATRIX = (
    f"SELECT {_NUMERIC} FROM ({FEATURE_TABLE}) WHERE weekly_sales IS NOT NULL"
)

NEXT_WEEK_INPUTS = f"""
WITH {SALES}, {STORES}, {WEEKLY_COVARIATES},
next_rows AS (
    SELECT DISTINCT store, dept, (SELECT max(week_date) + 7 FROM sales) AS week_date FROM sales),
extended AS (
    SELECT * FROM sales
    UNION ALL
    SELECT *, NULL, week_date IN (SELECT week_date FROM holiday_weeks) FROM next_rows)
SELECT * EXCLUDE (weekly_sales) FROM (SELECT {_NUMERIC} FROM ({build_features_sql("extended")}))
WHERE week_date > (SELECT max(week_date) FROM sales)"""

SALES_WITH_CONTEXT = f"""
WITH {SALES}, {WEEKLY_COVARIATES}
SELECT * FROM sales LEFT JOIN stores USING (store) LEFT JOIN weeks USING (store, week_date)"""

CALENDAR_AND_HOLIDAYS = f"""
WITH {SALES}
SELECT store, dept, week_date, {_CALENDAR}, is_holiday::INTEGER AS is_holiday, {_HOLIDAYS}
FROM sales LEFT JOIN holiday_weeks USING (week_date)"""

MARKDOWN_FEATURES = f"""
WITH {SALES}, {WEEKLY_COVARIATES}
SELECT store, dept, week_date, {FILLED_MARKDOWNS}, {MARKDOWN_SUMMARY}
FROM sales LEFT JOIN weeks USING (store, week_date)"""

STORE_TYPE_FLAGS = f"""
WITH {SALES},
typed AS (SELECT * FROM sales LEFT JOIN stores USING (store)),
with_levels AS (
    SELECT *, (SELECT coalesce(list(DISTINCT store_type ORDER BY store_type), []) FROM typed
               WHERE store_type IS NOT NULL) AS levels
    FROM typed)
SELECT store, dept, week_date, store_type AS type_level,
       [level IS NOT DISTINCT FROM store_type FOR level IN levels] AS type_flags
FROM with_levels"""

IMPUTED_ECONOMIC_INPUTS = f"""
WITH {SALES}, {WEEKLY_COVARIATES}
SELECT store, dept, week_date, {_IMPUTED_ECONOMIC},
       weeks.cpi IS NULL AS cpi_missing, weeks.unemployment IS NULL AS unemployment_missing
FROM sales LEFT JOIN weeks USING (store, week_date)"""
