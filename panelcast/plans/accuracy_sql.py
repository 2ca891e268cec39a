"""DuckDB reference queries for the jobs in :mod:`panelcast.plans.accuracy`."""

from panelcast.plans.shared_sql import (
    LABELLED,
    MEASURES,
    ROUNDED_MEASURES,
    SALES,
    round_half_even,
)

PAIRS = f"""{SALES}, {LABELLED},
pairs AS (
    SELECT *, abs(prediction - weekly_sales) AS miss
    FROM (SELECT DISTINCT * FROM forecasts WHERE NOT isnan(prediction)) JOIN labelled USING (store, dept, week_date))"""

MODEL_ORDER = "CASE model_type WHEN 'ridge' THEN 1 WHEN 'gbm' THEN 2 WHEN 'gbm_wide' THEN 3 ELSE 4 END"

MODEL_ERRORS = f"WITH {PAIRS} SELECT model_type, count(*) AS n_pairs, {ROUNDED_MEASURES} FROM pairs GROUP BY 1"

HOLIDAY_WEIGHTED_ERRORS = f"""
WITH {PAIRS}
SELECT model_type, count(*) AS n_pairs, count(*) FILTER (is_holiday) AS n_holiday_pairs,
       sum(if(is_holiday, 5, 1) * miss) / sum(if(is_holiday, 5, 1)) AS holiday_wmae, avg(miss) AS mae
FROM pairs GROUP BY model_type"""

_SUMMARIES = ", ".join(
    f"{round_half_even(f'{agg_func}({metric})', 4)} AS cv_{stat}_{metric}"
    for metric in ("rmse", "mae", "wmae")
    for stat, agg_func in (("mean", "avg"), ("std", "stddev_pop"))
)

WEEKLY_ERROR_SUMMARY = f"""
WITH {PAIRS}
SELECT model_type, count(*) AS n_folds, {_SUMMARIES}
FROM (SELECT model_type, {ROUNDED_MEASURES} FROM pairs GROUP BY model_type, week_date) GROUP BY model_type"""

SEGMENT_ERRORS = f"""
WITH {PAIRS},
described AS (
    SELECT model_type, prediction, weekly_sales, coalesce(store_type, 'unknown') AS store_type,
           coalesce(holiday, 'none') AS holiday, strftime(week_date, '%Y-%m') AS month
    FROM pairs LEFT JOIN stores USING (store) LEFT JOIN holiday_weeks USING (week_date))
SELECT model_type, segment_kind, segment, count(*) AS n_pairs, avg(prediction - weekly_sales) AS bias, {MEASURES}
FROM described UNPIVOT (segment FOR segment_kind IN (store_type, holiday, month))
GROUP BY model_type, segment_kind, segment"""

WORST_SERIES = f"""
WITH {PAIRS},
series AS (
    SELECT model_type, store, dept, count(*) AS n_pairs, round(sum(miss), 2) AS abs_error FROM pairs GROUP BY ALL)
SELECT model_type,
       row_number() OVER (PARTITION BY model_type ORDER BY abs_error DESC, store, dept)::INTEGER AS error_rank,
       store, dept, n_pairs, abs_error,
       abs_error / nullif(sum(abs_error) OVER (PARTITION BY model_type), 0) AS error_share
FROM series QUALIFY error_rank <= 20"""

BEST_MODELS = f"""
WITH {PAIRS},
common AS (
    SELECT *, count(DISTINCT model_type) OVER (PARTITION BY store, dept) AS n_models FROM pairs
    QUALIFY count(*) OVER (PARTITION BY store, dept, week_date) = n_models)
SELECT store, dept, model_type, n_models, count(*) AS n_weeks, round(sum(miss), 2) AS abs_error,
       abs_error / nullif(sum(abs(weekly_sales)), 0) AS wmae
FROM common GROUP BY store, dept, model_type, n_models
QUALIFY row_number() OVER (PARTITION BY store, dept ORDER BY abs_error, {MODEL_ORDER}, model_type) = 1"""

_SUMS = "sum(prediction) AS prediction, sum(weekly_sales) AS weekly_sales FROM pairs GROUP BY model_type, week_date"

ROLLED_UP_ERRORS = f"""
WITH {PAIRS},
cells AS (
    SELECT model_type, 'store' AS sum_level, {_SUMS}, store
    UNION ALL SELECT model_type, 'dept', {_SUMS}, dept
    UNION ALL SELECT model_type, 'chain', {_SUMS})
SELECT model_type, sum_level, count(*) AS n_cells, {MEASURES} FROM cells GROUP BY model_type, sum_level"""

ERROR_BANDS = f"""
WITH {PAIRS},
periods AS (
    SELECT week_date, row_number() OVER (ORDER BY week_date DESC) <= count(*) OVER () // 6 AS later
    FROM (SELECT DISTINCT week_date FROM pairs)),
strays AS (
    SELECT model_type, later, (weekly_sales - prediction) / greatest(abs(prediction), 1) AS excess
    FROM pairs JOIN periods USING (week_date)),
bands AS (
    SELECT model_type, quantile_cont(excess, 0.05) AS lower_share, quantile_cont(excess, 0.95) AS upper_share
    FROM strays WHERE NOT later GROUP BY model_type)
SELECT model_type, lower_share, upper_share, count(*) AS n_later,
       avg((excess BETWEEN lower_share AND upper_share)::DOUBLE) AS later_coverage
FROM strays LEFT JOIN bands USING (model_type) WHERE later GROUP BY ALL"""
