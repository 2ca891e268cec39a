"""Streaming jobs that process all available input and then stop.

When rerun with the same ``output_dir``, each job resumes from its checkpoint and processes only new files.
To run a job continuously, call ``start`` on its class in :mod:`panelcast.streaming`.
"""

from pyspark.sql import DataFrame, SparkSession

from panelcast.models.matrices import stored_features
from panelcast.models.persistence import load_model, save_model
from panelcast.models.ridge import Ridge
from panelcast.operators.series import summarize_series
from panelcast.sources.csv_files import get_archived_lines, stream_lines
from panelcast.sources.csv_layouts import SALES_CSV
from panelcast.sources.folders import (
    resolve_output_folder,
    find_last_match,
    publish_json,
    read_json,
)
from panelcast.sources.sinks import write_table
from panelcast.sources.tables import (
    SalesInputs,
    has_table,
    read_holidays,
    read_inputs,
    read_table,
    stream_table,
)
from panelcast.streaming.ingest import CsvLoader, HistoryUpserter, UpdateEnricher
from panelcast.streaming.series import SeriesFeatures, SeriesScorer
from panelcast.streaming.totals import ForecastAccuracy, WeeklyIntake
from panelcast.tracking.run_log import new_id


def stream_load_sales_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest sales CSVs from the data folder or its archive, deduplicating redelivered rows."""
    if has_table(spark, data_dir, "csv_lines"):
        lines = get_archived_lines(
            stream_table(spark, data_dir, "csv_lines"), SALES_CSV
        ).drop("line_text")
    else:
        lines = stream_lines(spark, data_dir, SALES_CSV)
    return CsvLoader(
        lines, SALES_CSV, resolve_output_folder(spark, output_dir, "sales")
    ).catch_up()


def stream_upsert_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the update stream into the sales history table, handling out-of-order updates."""
    sales = read_table(spark, data_dir, "dept_sales")
    return HistoryUpserter(
        _read_update_stream(spark, data_dir),
        sales,
        resolve_output_folder(spark, output_dir, "history"),
    ).catch_up()


def stream_enrich_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich incoming updates with store, covariate, markdown and holiday data."""
    lookup_tables = [
        read_table(spark, data_dir, name) for name in ("stores", "covariates")
    ]
    folder = resolve_output_folder(spark, output_dir, "enriched-updates")
    return UpdateEnricher(
        _read_update_stream(spark, data_dir),
        *lookup_tables,
        read_holidays(spark, data_dir),
        folder,
    ).catch_up()


def stream_series_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each updated series' latest lags, rolling statistics, mean and standard deviation for scoring."""
    folder = resolve_output_folder(spark, output_dir, "series-features")
    return SeriesFeatures(
        _read_update_stream(spark, data_dir),
        read_table(spark, data_dir, "dept_sales"),
        folder,
    ).catch_up()


def stream_weekly_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track data completeness and late arrivals per sales week to help decide when to retrain."""
    return WeeklyIntake(
        _read_update_stream(spark, data_dir),
        resolve_output_folder(spark, output_dir, "intake"),
    ).catch_up()


def stream_forecast_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join streaming forecasts with actual sales and maintain weekly accuracy metrics per model."""
    forecasts = stream_table(spark, data_dir, "forecasts")
    return ForecastAccuracy(
        forecasts,
        _read_update_stream(spark, data_dir),
        resolve_output_folder(spark, output_dir, "accuracy"),
    ).catch_up()


def stream_score_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh a series' next-week forecast whenever its sales change.

    The first call trains the ridge model on the history without updates and saves it; later calls reuse it.
    """
    folder = resolve_output_folder(spark, output_dir, "forecasts")
    inputs = read_inputs(spark, data_dir)
    medians_file = find_last_match(
        spark, f"{folder}/trained/*/medians.json"
    ) or _train_scorer(inputs, folder)
    artifact_dir = medians_file.rpartition("/")[0]
    return SeriesScorer(
        _read_update_stream(spark, data_dir),
        inputs,
        model=load_model(spark, f"{artifact_dir}/model"),
        series_stats=spark.read.parquet(f"{artifact_dir}/series_stats"),
        medians=read_json(spark, medians_file),
        folder=folder,
    ).catch_up()


def _train_scorer(inputs: SalesInputs, folder: str) -> str:
    """Fit and save the scoring artifacts. Return the path of the medians file, written last as a commit marker."""
    spark = inputs.sales.sparkSession
    artifact_dir = f"{folder}/trained/{new_id()}"
    features, medians = stored_features(inputs)
    save_model(spark, Ridge().fit(features), f"{artifact_dir}/model")
    write_table(summarize_series(features), f"{artifact_dir}/series_stats")
    publish_json(spark, f"{artifact_dir}/medians.json", medians)
    return f"{artifact_dir}/medians.json"


def _read_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "sales_updates")
