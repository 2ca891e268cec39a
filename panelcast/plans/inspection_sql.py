"""DuckDB SQL equivalents of the jobs in :mod:`panelcast.plans.inspection`."""

from panelcast.columns import COVARIATES
from panelcast.operators.features import MODEL_INPUTS
from panelcast.plans.features_sql import FEATURE_TABLE, TRAINING_MATRIX
from panelcast.plans.ingest_sql import LOADED_COVARIATES, LOADED_SALES, LOADED_STORES
from panelcast.plans.shared_sql import SALES
from panelcast.sources.csv_layouts import CSV_LAYOUTS, CsvLayout

_RAW_COLUMNS = {
    "dept_sales": {
        "store": "bigint",
        "dept": "bigint",
        "week_date": "date",
        "weekly_sales": "double",
        "is_holiday": "boolean",
    },
    "stores": {"store": "bigint", "store_type": "string", "store_size": "int"},
    "covariates": {
        "store": "bigint",
        "week_date": "date",
        **dict.fromkeys(COVARIATES, "double"),
        "is_holiday": "boolean",
    },
}


def _column_profile_sql(table: str, position: int, column: str, data_type: str) -> str:
    is_numeric = data_type in ("bigint", "int", "double")
    numeric_expr = (
        f"nullif({column}::DOUBLE, 'NaN'::DOUBLE)" if is_numeric else "NULL::DOUBLE"
    )
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_position, '{data_type}' AS data_type,
           count(*) AS n_rows, count({"x" if is_numeric else column}) AS n_present, avg(x) AS mean_value,
           stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
           quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM (SELECT {column}, {numeric_expr} AS x FROM {table})"""


RAW_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table, position, *column)
    for table, columns in _RAW_COLUMNS.items()
    for position, column in enumerate(columns.items(), start=1)
)

FIRST_SALES_ROWS = (
    f"WITH {SALES} SELECT * FROM sales ORDER BY store, dept, week_date LIMIT 5"
)

# Row-level failure predicate and FROM clause for each data quality check.
_FAILURE_CONDITIONS = {
    "repeated_sales": "row_number() OVER (PARTITION BY store, dept, week_date) > 1 FROM dept_sales",
    "repeated_covariates": "row_number() OVER (PARTITION BY store, week_date) > 1 FROM covariates",
    "missing_label": "weekly_sales IS NULL FROM sales",
    "not_friday": "dayname(week_date) != 'Friday' FROM sales",
    "unknown_store": "store NOT IN (SELECT store FROM stores) FROM sales",
    "no_covariates": "flags.store IS NULL FROM sales LEFT JOIN flags USING (store, week_date)",
    "flag_conflict": "is_holiday != other_flag FROM sales LEFT JOIN flags USING (store, week_date)",
    "calendar_conflict": "is_holiday != (week_date IN (SELECT week_date FROM holiday_weeks)) FROM sales",
    "odd_store_type": "coalesce(store_type NOT IN ('A', 'B', 'C'), true) FROM stores",
    "store_without_sales": "store NOT IN (SELECT store FROM sales) FROM stores",
}

INPUT_CHECKS = f"""
WITH {SALES}, flags AS (SELECT DISTINCT store, week_date, is_holiday AS other_flag FROM covariates)
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, count(*) AS n_checked, count(*) FILTER (failed) AS n_failed
    FROM (SELECT {failure_sql}) examined(failed)"""
    for name, failure_sql in _FAILURE_CONDITIONS.items()
)

MISSING_FEATURE_VALUES = f"""
SELECT column_name, n_rows - n_present AS n_missing, n_rows, 48 AS n_columns
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM ({FEATURE_TABLE}))
UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
WHERE n_missing > 0"""

# Unpivot the training matrix to one row per record and feature, keeping the record's key and label.
INPUT_CELLS = f"""cells AS (
    SELECT row_store AS store, row_dept AS dept, week_date, weekly_sales, feature, x
    FROM (SELECT store AS row_store, dept AS row_dept, week_date, COLUMNS(* EXCLUDE (week_date))::DOUBLE
          FROM ({TRAINING_MATRIX}))
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (row_store, row_dept, week_date, weekly_sales)))))"""

_JOIN_ALL_INPUTS = f"RIGHT JOIN unnest({MODEL_INPUTS}) inputs(feature) USING (feature)"

SALES_CORRELATIONS = f"""
WITH {INPUT_CELLS}
SELECT feature, count(x) AS n_pairs,
       if(count(DISTINCT x) > 1 AND count(DISTINCT weekly_sales) FILTER (x IS NOT NULL) > 1,
          corr(x, weekly_sales), NULL) AS correlation
FROM cells {_JOIN_ALL_INPUTS} GROUP BY feature"""

INPUT_DRIFT = f"""
WITH {INPUT_CELLS},
periods AS (
    SELECT week_date, row_number() OVER (ORDER BY week_date DESC) <= count(*) OVER () // 6 AS recent
    FROM (SELECT DISTINCT week_date FROM cells))
SELECT feature, avg(if(x IS NULL, 1, 0)) FILTER (NOT recent) AS earlier_missing,
       avg(if(x IS NULL, 1, 0)) FILTER (recent) AS recent_missing,
       avg(x) FILTER (NOT recent) AS earlier_mean, avg(x) FILTER (recent) AS recent_mean,
       if(count(DISTINCT x) FILTER (NOT recent) > 1,
          (recent_mean - earlier_mean) / stddev_pop(x) FILTER (NOT recent), NULL) AS mean_shift
FROM cells JOIN periods USING (week_date) {_JOIN_ALL_INPUTS} GROUP BY feature"""


def _duplicate_counts_sql(layout: CsvLayout, column: str) -> str:
    table, key = layout.table, ", ".join(layout.key)
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
           (SELECT count(*) FROM csv_lines WHERE file_name = '{layout.file_name}' AND line_no != 1) - count(*) AS n_bad,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_copies,
           (SELECT count(*) FROM (
               SELECT 1 FROM (SELECT DISTINCT {key}, {column} AS cell FROM {table}) GROUP BY {key} HAVING count(*) > 1)
           ) AS n_conflicting_keys
    FROM {table}"""


CSV_PROFILE = f"""
WITH dept_sales AS MATERIALIZED ({LOADED_SALES}), stores AS MATERIALIZED ({LOADED_STORES}),
covariates AS MATERIALIZED ({LOADED_COVARIATES}),
repeats AS ({" UNION ALL ".join(_duplicate_counts_sql(layout, field.name) for layout in CSV_LAYOUTS for field in layout.cells)})
FROM ({RAW_PROFILE}) JOIN repeats USING (table_name, column_name)"""
