"""DuckDB reference queries for the jobs in :mod:`panelcast.plans.folds`."""

from panelcast.plans.inspection_sql import INPUT_CELLS
from panelcast.plans.shared_sql import (
    BY_DATE,
    DATE_FOLDS,
    LABELLED,
    MEASURES,
    ROUNDED_MEASURES,
    ROW_FOLDS,
    SALES,
)

FOLDS_BY_POSITION = f"WITH {SALES}, {LABELLED}, {ROW_FOLDS} SELECT * FROM row_folds"

FOLDS_BY_DATE = f"""
WITH {SALES}, {LABELLED}, {DATE_FOLDS}
SELECT store, dept, week_date, date_position, fold FROM labelled JOIN date_folds USING (week_date)"""

# Replicates each row of block ``fold`` once for every later fold that trains on it.
_LATER_FOLDS = "* REPLACE (unnest(range(fold + 1, 6))::INTEGER AS fold)"

LEAKAGE_AUDIT = f"""
WITH assigned AS (
    SELECT 'position' AS scheme, fold, store, dept, week_date FROM ({FOLDS_BY_POSITION})
    UNION ALL
    SELECT 'date', fold, store, dept, week_date FROM ({FOLDS_BY_DATE})),
training AS (SELECT {_LATER_FOLDS} FROM assigned),
totals AS (SELECT scheme, fold, count(*) AS n_train, max(week_date) AS last_train_date FROM training GROUP BY ALL),
known AS (SELECT DISTINCT scheme, fold, store, dept, true AS seen FROM training)
SELECT scheme, fold, n_train, count(*) AS n_scored, last_train_date, min(week_date) AS first_scored_date,
       count(*) FILTER (week_date <= last_train_date) AS n_not_later, count(*) FILTER (seen IS NULL) AS n_unseen
FROM assigned JOIN totals USING (scheme, fold) LEFT JOIN known USING (scheme, fold, store, dept)
GROUP BY ALL"""

FOLD_MEDIANS = f"""
WITH {INPUT_CELLS},
assigned AS (SELECT fold, feature, x FROM cells JOIN ({FOLDS_BY_POSITION}) USING (store, dept, week_date)),
learned AS (
    SELECT fold, feature, coalesce(median(x), 0) AS fill_value, count(*) - count(x) AS n_train_filled
    FROM (SELECT {_LATER_FOLDS} FROM assigned) GROUP BY ALL),
scored AS (SELECT fold, feature, count(*) - count(x) AS n_scored_filled FROM assigned GROUP BY ALL)
SELECT * FROM learned JOIN scored USING (fold, feature)"""

DEPARTMENT_MEAN_SCORES = f"""
WITH {SALES}, {LABELLED}, {ROW_FOLDS},
assigned AS (SELECT * FROM labelled JOIN row_folds USING (store, dept, week_date)),
training AS (SELECT {_LATER_FOLDS} FROM assigned),
overall AS (SELECT fold, count(*) AS n_train, avg(weekly_sales) AS overall_mean FROM training GROUP BY ALL),
departments AS (SELECT fold, dept, avg(weekly_sales) AS dept_mean FROM training GROUP BY ALL),
scored AS (
    SELECT *, coalesce(dept_mean, overall_mean) AS prediction
    FROM assigned JOIN overall USING (fold) LEFT JOIN departments USING (fold, dept))
SELECT fold, n_train, count(*) AS n_scored, {ROUNDED_MEASURES} FROM scored GROUP BY fold, n_train"""

BASELINE_SCORES = f"""
WITH {SALES}, {LABELLED}, {DATE_FOLDS},
naive AS (
    SELECT week_date, weekly_sales, lag(weekly_sales, 1) OVER ({BY_DATE}) AS lag_1,
           lag(weekly_sales, 52) OVER ({BY_DATE}) AS lag_52,
           avg(weekly_sales) OVER ({BY_DATE} ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS roll_mean_4
    FROM sales)
SELECT baseline, fold, count(*) AS n_rows, count(prediction) AS n_scored, {MEASURES}
FROM (FROM naive UNPIVOT INCLUDE NULLS (prediction FOR baseline IN (lag_1, lag_52, roll_mean_4)))
JOIN date_folds USING (week_date)
WHERE weekly_sales IS NOT NULL AND fold > 0 GROUP BY baseline, fold"""
