"""DuckDB SQL equivalents of the jobs in :mod:`panelcast.plans.series`."""

from panelcast.columns import LAGS, ROLLING_WINDOWS
from panelcast.plans.shared_sql import (
    BY_DATE,
    LABELLED,
    LAG_FIELDS,
    MARKDOWN_SUMMARY,
    ROLLING_FIELDS,
    SALES,
    WEEKLY_COVARIATES,
)

LAGGED_SALES = (
    f"WITH {SALES} SELECT store, dept, week_date, weekly_sales, {LAG_FIELDS} FROM sales"
)

ROLLING_STATS = (
    f"WITH {SALES} SELECT store, dept, week_date, {ROLLING_FIELDS} FROM sales"
)

_FROM_PRIOR_SALES = "FROM sales e WHERE e.store = s.store AND e.dept = s.dept AND s.week_date - e.week_date"
_CALENDAR_LAGS = ", ".join(
    f"(SELECT weekly_sales {_FROM_PRIOR_SALES} = {7 * lag}) AS sales_lag_{lag}w"
    for lag in LAGS
)
_CALENDAR_WINDOWS = ", ".join(
    f"(SELECT {agg_func}(weekly_sales) {_FROM_PRIOR_SALES} BETWEEN 1 AND {7 * size}) AS sales_roll_{stat}_{size}w"
    for size in ROLLING_WINDOWS
    for stat, agg_func in (("mean", "avg"), ("std", "stddev_samp"))
)

CALENDAR_HISTORY = f"WITH {SALES} SELECT store, dept, week_date, {_CALENDAR_LAGS}, {_CALENDAR_WINDOWS} FROM sales s"

EXPANDING_STATS = f"""
WITH {SALES}
SELECT store, dept, week_date, count(weekly_sales) OVER earlier AS n_prior,
       avg(weekly_sales) OVER earlier AS prior_mean_sales, stddev_samp(weekly_sales) OVER earlier AS prior_std_sales
FROM sales WINDOW earlier AS ({BY_DATE} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

SERIES_SUMMARY = f"""
WITH {SALES}
SELECT store, dept, count(*) AS n_rows, count(weekly_sales) AS n_values, min(week_date) AS first_date,
       max(week_date) AS last_date, avg(weekly_sales) AS dept_mean_sales, stddev_samp(weekly_sales) AS dept_std_sales
FROM sales GROUP BY ALL"""

HOLDOUT_SERIES_STATS = f"""
WITH {SALES},
split AS (
    SELECT *, dense_rank() OVER (ORDER BY week_date DESC) <= count(DISTINCT week_date) OVER () // 6 AS in_holdout,
           if(in_holdout, NULL, weekly_sales) AS known
    FROM sales)
SELECT store, dept, week_date, count(known) OVER series AS n_train_values,
       avg(known) OVER series AS dept_mean_sales, stddev_samp(known) OVER series AS dept_std_sales
FROM split WINDOW series AS (PARTITION BY store, dept) QUALIFY in_holdout"""

GAPS = f"""
WITH {SALES}
SELECT store, dept, week_date AS date_before, lead(week_date) OVER ({BY_DATE}) AS date_after,
       ((date_after - date_before - 1) // 7)::INTEGER AS missing_weeks
FROM sales QUALIFY date_after - date_before > 7"""

SPIKES = f"""
WITH {SALES}
SELECT store, dept, week_date, weekly_sales, avg(weekly_sales) OVER previous AS usual_sales,
       (weekly_sales - usual_sales)
           / greatest(stddev_samp(weekly_sales) OVER previous, abs(usual_sales) / 100, 0.01) AS z_score
FROM sales
WINDOW previous AS ({BY_DATE} ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
QUALIFY NOT is_holiday AND count(weekly_sales) OVER previous > 6 AND abs(z_score) > 6"""

WEEKLY_GRID = f"""
WITH {SALES},
grid AS (
    SELECT store, dept, unnest(range(min(week_date), max(week_date), INTERVAL 7 DAY))::DATE AS week_date
    FROM sales GROUP BY store, dept)
SELECT store, dept, week_date, is_holiday IS NULL AS is_added, weekly_sales,
       last_value(weekly_sales IGNORE NULLS) OVER ({BY_DATE}) AS carried_sales
FROM sales FULL JOIN grid USING (store, dept, week_date)"""

NUMBERED_SALES = f"""
WITH {SALES} SELECT row_number() OVER (ORDER BY store, dept, week_date) - 1 AS row_position, * FROM sales"""

HOLIDAY_INDEX = f"""
WITH {SALES}, {LABELLED},
levels AS (
    SELECT store, dept, avg(weekly_sales) AS usual FROM labelled ANTI JOIN holiday_weeks USING (week_date)
    GROUP BY ALL)
SELECT dept, holiday, count(*) AS n_rows, sum(weekly_sales) AS holiday_sales, sum(usual) AS usual_sales,
       holiday_sales / nullif(usual_sales, 0) AS sales_index
FROM labelled JOIN holiday_weeks USING (week_date) JOIN levels USING (store, dept) GROUP BY dept, holiday"""

MARKDOWN_INDEX = f"""
WITH {SALES}, {LABELLED}, {WEEKLY_COVARIATES},
promoted AS (
    SELECT store, week_date, weekly_sales, avg(weekly_sales) OVER (PARTITION BY store, dept) AS usual,
           {MARKDOWN_SUMMARY}
    FROM labelled LEFT JOIN weeks USING (store, week_date))
SELECT store, markdown_count, count(*) AS n_rows, count(DISTINCT week_date) AS n_weeks,
       sum(weekly_sales) AS total_sales, sum(usual) AS usual_sales, total_sales / nullif(usual_sales, 0) AS sales_index
FROM promoted GROUP BY store, markdown_count"""
