"""DuckDB SQL equivalents of the jobs in :mod:`panelcast.plans.updates`."""

from panelcast.columns import LAGS, ROLLING_WINDOWS
from panelcast.plans.shared_sql import (
    BY_DATE,
    LAG_FIELDS,
    ROLLING_FIELDS,
    SALES,
    UPDATED_SALES,
    UPDATES,
)

MERGED_HISTORY = f"WITH {SALES}, {UPDATES}, {UPDATED_SALES} SELECT * FROM updated_sales"

REBUILT_FEATURES = f"""
SELECT store, dept, week_date, weekly_sales, {LAG_FIELDS}, {ROLLING_FIELDS} FROM ({MERGED_HISTORY})"""

REFRESHED_FEATURES = f"{REBUILT_FEATURES} QUALIFY count(update_id) OVER ({BY_DATE} ROWS 52 PRECEDING) > 0"

_POINT_IN_TIME_LAGS = ", ".join(
    f"max(amount) FILTER (age = {lag}) AS sales_lag_{lag}w" for lag in LAGS
)
_POINT_IN_TIME_ROLLING = ", ".join(
    f"{agg_func}(amount) FILTER (age <= {size}) AS sales_roll_{stat}_{size}w"
    for size in ROLLING_WINDOWS
    for stat, agg_func in (("mean", "avg"), ("std", "stddev_samp"))
)

POINT_IN_TIME_FEATURES = f"""
WITH {SALES}, {UPDATES}, {UPDATED_SALES},
targets AS (SELECT *, week_date - isodow(week_date)::INTEGER AS as_of_date FROM updated_sales),
statements AS (FROM sales UNION ALL BY NAME FROM updates),
known AS (
    SELECT t.store, t.dept, t.week_date, s.weekly_sales AS amount,
           dense_rank() OVER (PARTITION BY t.store, t.dept, t.week_date ORDER BY s.week_date DESC) AS age
    FROM targets t JOIN statements s ON s.store = t.store AND s.dept = t.dept AND s.week_date < t.week_date
    WHERE s.received_at IS NULL OR s.received_at < t.as_of_date
    QUALIFY row_number() OVER (
        PARTITION BY t.store, t.dept, t.week_date, s.week_date
        ORDER BY s.received_at DESC NULLS LAST, s.update_id DESC) = 1)
SELECT store, dept, week_date, as_of_date, weekly_sales, count(age) AS n_known, {_POINT_IN_TIME_LAGS}, {_POINT_IN_TIME_ROLLING}
FROM targets LEFT JOIN known USING (store, dept, week_date) GROUP BY ALL"""
