"""DuckDB SQL equivalents of the final outputs of the jobs in :mod:`panelcast.plans.streams`."""

from panelcast.plans.ingest_sql import LOADED_SALES
from panelcast.plans.shared_sql import (
    LAG_FIELDS,
    MARKDOWN_SUMMARY,
    MEASURES,
    ROLLING_FIELDS,
    SERIES_STAT_FIELDS,
    UPDATES,
    WEEKLY_COVARIATES,
)
from panelcast.plans.updates_sql import MERGED_HISTORY

DISTINCT_LOADED_SALES = f"SELECT DISTINCT * FROM ({LOADED_SALES})"

CURRENT_HISTORY = f"SELECT * EXCLUDE (change_kind) FROM ({MERGED_HISTORY})"

ENRICHED_UPDATES = f"""
WITH {UPDATES}, {WEEKLY_COVARIATES}
SELECT update_id, store, dept, week_date, weekly_sales, is_holiday, store_type, store_size, temperature, fuel_price,
       cpi, unemployment, holiday, {MARKDOWN_SUMMARY}
FROM updates
LEFT JOIN stores USING (store)
LEFT JOIN weeks USING (store, week_date)
LEFT JOIN holiday_weeks USING (week_date)"""

LATEST_SERIES_FEATURES = f"""
WITH history AS ({MERGED_HISTORY}),
extended AS (
    SELECT store, dept, week_date, weekly_sales FROM history
    UNION ALL BY NAME
    SELECT store, dept, max(week_date) + 7 AS week_date, count(*) AS n_rows, max(week_date) AS last_date
    FROM history GROUP BY store, dept HAVING count(update_id) > 0)
SELECT store, dept, n_rows, last_date, {SERIES_STAT_FIELDS}, {LAG_FIELDS}, {ROLLING_FIELDS}
FROM extended QUALIFY n_rows IS NOT NULL"""

WEEKLY_INTAKE = f"""
WITH {UPDATES}
SELECT * FROM (
    SELECT week_date, count(*) AS n_updates, count(*) FILTER (received_at::DATE - week_date > 7) AS n_late
    FROM updates GROUP BY week_date)
JOIN (
    SELECT week_date, count(*) AS n_series, count(*) - count(weekly_sales) AS n_missing,
           sum(weekly_sales) AS total_sales
    FROM winners GROUP BY week_date) USING (week_date)"""

WEEKLY_ACCURACY = f"""
WITH {UPDATES}
SELECT model_type, week_date, count(*) AS n_pairs, {MEASURES}
FROM (SELECT DISTINCT * FROM forecasts WHERE NOT isnan(prediction)) JOIN winners USING (store, dept, week_date)
WHERE weekly_sales IS NOT NULL GROUP BY model_type, week_date"""
