"""Common table expressions and column lists shared by the jobs' DuckDB queries."""

from panelcast.columns import COVARIATES, LAGS, MARKDOWNS, ROLLING_WINDOWS


def present(column: str) -> str:
    """Return SQL that replaces NaN with null in a double column."""
    return f"nullif({column}, 'NaN'::DOUBLE) AS {column}"


def round_half_even(value: str, decimals: int) -> str:
    return f"round_even(({value}) * 1e{decimals}, 0) / 1e{decimals}"


def fold_index_sql(position: str, count: str) -> str:
    """Return SQL for an item's fold index, given its zero-based position among ``count`` items."""
    return f"greatest(0, 5 - ({count} - 1 - ({position})) // ({count} // 6))::INTEGER"


SALES = f"sales AS (SELECT DISTINCT store, dept, week_date, {present('weekly_sales')}, is_holiday FROM dept_sales)"
LABELLED = "labelled AS (SELECT * FROM sales WHERE weekly_sales IS NOT NULL)"
STORES = "shops AS (SELECT * FROM stores)"
WEEKLY_COVARIATES = f"weeks AS (SELECT DISTINCT store, week_date, {', '.join(map(present, COVARIATES))} FROM covariates)"

DATE_FOLDS = f"""date_folds AS (
    SELECT week_date, (row_number() OVER (ORDER BY week_date) - 1)::INTEGER AS date_position,
           {fold_index_sql("row_number() OVER (ORDER BY week_date) - 1", "count(*) OVER ()")} AS fold
    FROM (SELECT DISTINCT week_date FROM labelled))"""

ROW_FOLDS = f"""row_folds AS (
    SELECT store, dept, week_date, row_number() OVER (ORDER BY store, dept, week_date) - 1 AS row_position,
           {fold_index_sql("row_number() OVER (ORDER BY store, dept, week_date) - 1", "count(*) OVER ()")} AS fold
    FROM labelled)"""

UPDATES = f"""updates AS (
    SELECT DISTINCT update_id, store, dept, week_date, {present("weekly_sales")}, is_holiday, received_at
    FROM sales_updates WHERE store IS NOT NULL AND dept IS NOT NULL AND week_date IS NOT NULL),
winners AS (
    SELECT * FROM updates
    QUALIFY row_number() OVER (PARTITION BY store, dept, week_date ORDER BY received_at DESC, update_id DESC) = 1)"""

UPDATED_SALES = """updated_sales AS (
    SELECT store, dept, week_date,
           if(update_id IS NULL, s.weekly_sales, w.weekly_sales) AS weekly_sales,
           coalesce(w.is_holiday, s.is_holiday) AS is_holiday, update_id,
           CASE WHEN update_id IS NULL THEN 'kept' WHEN s.is_holiday IS NULL THEN 'inserted' ELSE 'updated' END
               AS change_kind
    FROM sales s FULL JOIN winners w USING (store, dept, week_date))"""

BY_DATE = "PARTITION BY store, dept ORDER BY week_date"

LAG_FIELDS = ", ".join(
    f"lag(weekly_sales, {lag}) OVER ({BY_DATE}) AS sales_lag_{lag}w" for lag in LAGS
)

ROLLING_FIELDS = ", ".join(
    f"{agg_func}(weekly_sales) OVER ({BY_DATE} ROWS BETWEEN {size} PRECEDING AND 1 PRECEDING) "
    f"AS sales_roll_{stat}_{size}w"
    for size in ROLLING_WINDOWS
    for stat, agg_func in (("mean", "avg"), ("std", "stddev_samp"))
)

SERIES_STAT_FIELDS = """avg(weekly_sales) OVER (PARTITION BY store, dept) AS dept_mean_sales,
    stddev_samp(weekly_sales) OVER (PARTITION BY store, dept) AS dept_std_sales"""

FILLED_MARKDOWNS = ", ".join(
    f"coalesce(weeks.{name}, 0) AS {name}" for name in MARKDOWNS
)

MARKDOWN_SUMMARY = f"""{" + ".join(f"coalesce(weeks.{name}, 0)" for name in MARKDOWNS)} AS markdown_total,
    {" + ".join(f"if(weeks.{name} > 0, 1, 0)" for name in MARKDOWNS)} AS markdown_count,
    if(markdown_total > 0, 1, 0) AS markdown_active"""

_RMSE = "sqrt(avg(pow(prediction - weekly_sales, 2)))"
_MAE = "avg(abs(prediction - weekly_sales))"
_WMAE = "sum(abs(prediction - weekly_sales)) / nullif(sum(abs(weekly_sales)) FILTER (prediction IS NOT NULL), 0)"

MEASURES = f"{_RMSE} AS rmse, {_MAE} AS mae, {_WMAE} AS wmae"
ROUNDED_MEASURES = f"{round_half_even(_RMSE, 4)} AS rmse, {round_half_even(_MAE, 4)} AS mae, {round_half_even(_WMAE, 6)} AS wmae"
