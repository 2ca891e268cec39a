"""DuckDB SQL equivalents of the jobs in :mod:`panelcast.plans.runs`."""

from panelcast.functions.metrics import RUN_METRICS
from panelcast.plans.accuracy_sql import MODEL_ORDER


def _metric_sql(name: str) -> str:
    return f"""(SELECT any_value(metric_value) FROM run_metrics m
                WHERE m.run_id = r.run_id AND metric_name = '{name}' AND NOT isnan(metric_value)) AS {name}"""


_PARAMS = """settings AS (
    SELECT DISTINCT run_id, entry.param_name, entry.param_value
    FROM (SELECT run_id, unnest(params) AS entry FROM model_runs)
    WHERE entry.param_name IS NOT NULL AND entry.param_value IS NOT NULL)"""

_FINISHED = f"finished AS (SELECT *, {_metric_sql('cv_mean_wmae')} FROM model_runs r WHERE run_status = 'FINISHED')"

RUN_RESULTS = f"""
WITH {_PARAMS}
SELECT run_id, job_id, experiment_id, model_type, run_status,
       coalesce((SELECT list_sort(list(DISTINCT param_name || '=' || param_value)) FROM settings s
                 WHERE s.run_id = r.run_id), []) AS settings,
       {", ".join(map(_metric_sql, RUN_METRICS))}
FROM model_runs r"""

REGISTERED_BEST_RUNS = f"""
WITH {_FINISHED},
winners AS (
    SELECT *, count(*) OVER job AS n_candidates FROM finished WINDOW job AS (PARTITION BY experiment_id, job_id)
    QUALIFY row_number() OVER (job ORDER BY coalesce(cv_mean_wmae, 999), {MODEL_ORDER}, run_id) = 1)
SELECT experiment_id, job_id, run_id, model_type, cv_mean_wmae, n_candidates,
       row_number() OVER (PARTITION BY experiment_id ORDER BY started_at, run_id) AS registered_version
FROM winners"""

SCORES_BY_PARAM = f"""
WITH {_PARAMS}, {_FINISHED}
SELECT model_type, param_name, param_value, count(*) AS n_runs, avg(cv_mean_wmae) AS mean_score,
       min(cv_mean_wmae) AS best_score, first(run_id ORDER BY cv_mean_wmae, run_id) AS best_run_id
FROM finished JOIN settings USING (run_id) WHERE cv_mean_wmae IS NOT NULL GROUP BY ALL"""

FAILURES_BY_MODEL = """
SELECT model_type, count(*) AS n_runs, count(*) FILTER (run_status = 'FAILED') AS n_failed,
       count(*) FILTER (attempt > 1) AS n_retries,
       count(*) FILTER (attempt > 1 AND run_status = 'FINISHED') AS n_recovered,
       avg(epoch(ended_at - started_at)) FILTER (run_status = 'FINISHED') AS mean_seconds
FROM model_runs GROUP BY model_type"""
