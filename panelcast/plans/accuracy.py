"""Jobs that evaluate the logged forecasts against actual sales."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.metrics import rounded_metrics
from panelcast.operators import accuracy
from panelcast.operators.folds import before_holdout
from panelcast.operators.sketches import estimate_error_quantiles
from panelcast.sources.sinks import materialize
from panelcast.sources.tables import read_holidays, read_table


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and WMAE for each model."""
    return accuracy.measure_accuracy(
        _read_forecast_pairs(spark, data_dir), ["model_type"]
    ).withColumns(rounded_metrics())


def holiday_weighted_mae(
    spark: SparkSession, data_dir: str, holiday_weight: float = accuracy.HOLIDAY_WEIGHT
) -> DataFrame:
    """Compute each model's mean absolute error with extra weight on holiday weeks."""
    return accuracy.holiday_accuracy(
        _read_forecast_pairs(spark, data_dir), holiday_weight
    )


def weekly_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each model's error metrics across forecast weeks."""
    return accuracy.weekly_summary(_read_forecast_pairs(spark, data_dir))


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's error and bias by store type, holiday and month."""
    stores = read_table(spark, data_dir, "stores")
    holidays = read_holidays(spark, data_dir)
    return accuracy.accuracy_by_segment(
        _read_forecast_pairs(spark, data_dir), stores, holidays
    )


def worst_forecast_series(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Find the series that contribute most to each model's absolute error."""
    return accuracy.worst_series(_read_forecast_pairs(spark, data_dir), count)


def best_model_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most accurate model for each series, comparing models on the same weeks."""
    return accuracy.best_models(_read_forecast_pairs(spark, data_dir))


def rolled_up_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure accuracy at the aggregation levels used for planning: store, department and chain."""
    return accuracy.rolled_up_accuracy(_read_forecast_pairs(spark, data_dir))


def forecast_error_bands(
    spark: SparkSession, data_dir: str, coverage: float = 0.9
) -> DataFrame:
    """Fit a prediction interval from each model's errors, and evaluate its coverage on the holdout weeks."""
    pairs = materialize(_read_forecast_pairs(spark, data_dir))
    return accuracy.evaluate_prediction_intervals(
        pairs, before_holdout(pairs), coverage
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the absolute error by model and week."""
    return estimate_error_quantiles(_read_forecast_pairs(spark, data_dir))


def _read_forecast_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts = read_table(spark, data_dir, "forecasts")
    sales = read_table(spark, data_dir, "dept_sales")
    return accuracy.join_actuals(forecasts, sales)
