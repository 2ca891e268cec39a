"""Reporting and model registration jobs based on the training run log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.folders import resolve_output_folder
from panelcast.sources.sinks import materialize
from panelcast.sources.stored_table import StoredTable
from panelcast.sources.tables import read_table
from panelcast.tracking.registry import Registry
from panelcast.tracking.reports import (
    JOB,
    best_runs,
    compare_settings,
    reliability,
    run_results,
)


def run_results_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the run log into a results table keyed by ``run_id``."""
    table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output_dir, 'run-results')}/run_results",
        ["run_id"],
    )
    table.write(run_results(*_read_run_log(spark, data_dir)))
    return table.read()


def register_best_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register each weekly job's best run as its experiment's next model version, and return those runs.

    Each job is registered only once. If a better run arrives later, it is returned with a null version.
    """
    best_runs_df = materialize(best_runs(*_read_run_log(spark, data_dir)))
    registry = Registry(
        spark, f"{resolve_output_folder(spark, output_dir, 'registry')}/registry"
    )
    registry.register_winners(
        best_runs_df, F.expr("concat('experiment-', experiment_id)")
    )
    return best_runs_df.drop("started_at").join(
        registry.versions().drop("model_name"), [*JOB, "run_id"], "left"
    )


def compare_run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models and hyperparameters by cross-validation score across all finished runs."""
    return compare_settings(*_read_run_log(spark, data_dir))


def run_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize training failures, retry outcomes and run duration per model type."""
    return reliability(read_table(spark, data_dir, "model_runs"))


def _read_run_log(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "model_runs"), read_table(
        spark, data_dir, "run_metrics"
    )
