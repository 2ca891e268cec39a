"""Accuracy reports for logged forecasts, computed on the forecast-actual *pairs* from :func:`join_actuals`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.columns import DATE, KEY, PREDICTION, SALES, SERIES
from panelcast.functions.metrics import (
    forecast_error,
    error_metrics,
    cv_summary_metrics,
    model_order,
    rounded_metrics,
    weighted_mae,
)
from panelcast.operators.context import join_holidays, join_stores
from panelcast.operators.quantiles import exact_quantiles
from panelcast.operators.series import labelled
from panelcast.sources.sinks import materialize

HOLIDAY_WEIGHT = 5.0


def join_actuals(forecasts_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Return one row per prediction with known actual sales. Both inputs are deduplicated.

    Forecasts cover a small part of the history, so the other weeks are filtered out before any shuffle.
    """
    predictions_df = forecasts_df.filter(F.col(PREDICTION).isNotNull()).dropDuplicates(
        [*KEY, "model_type"]
    )
    # Safe to broadcast: one row per distinct date, regardless of the number of forecasts.
    forecast_dates_df = F.broadcast(forecasts_df.select(DATE).distinct())
    actuals_df = (
        labelled(sales_df)
        .join(forecast_dates_df, DATE, "left_semi")
        .dropDuplicates(KEY)
    )
    return predictions_df.join(actuals_df, KEY)


def measure_accuracy(pairs_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_pairs`` and the three unrounded error metrics per group."""
    return pairs_df.groupBy(*by).agg(F.count("*").alias("n_pairs"), *error_metrics())


def holiday_accuracy(
    pairs_df: DataFrame, holiday_weight: float = HOLIDAY_WEIGHT
) -> DataFrame:
    """Compute each model's MAE, both unweighted and with holiday weeks weighted by ``holiday_weight``."""
    weight = F.when(F.col("is_holiday"), float(holiday_weight)).otherwise(1.0)
    return pairs_df.groupBy("model_type").agg(
        F.count("*").alias("n_pairs"),
        F.count_if("is_holiday").alias("n_holiday_pairs"),
        weighted_mae(weight).alias("holiday_wmae"),
        F.avg(F.abs(forecast_error())).alias("mae"),
    )


def weekly_summary(pairs_df: DataFrame) -> DataFrame:
    """Summarize the mean and spread of each model's metrics, treating each forecast week as a fold."""
    weekly_metrics_df = measure_accuracy(pairs_df, ["model_type", DATE]).withColumns(
        rounded_metrics()
    )
    return weekly_metrics_df.groupBy("model_type").agg(
        F.count("*").alias("n_folds"), *cv_summary_metrics()
    )


def accuracy_by_segment(
    pairs_df: DataFrame, stores_df: DataFrame, holidays_df: DataFrame
) -> DataFrame:
    """Compute each model's bias and error by store type, by holiday and by month in a single pass."""
    segments_expr = f"""stack(3,
        'store_type', coalesce(store_type, 'unknown'),
        'holiday', coalesce(holiday, 'none'),
        'month', left(string({DATE}), 7)
    ) AS (segment_kind, segment)"""
    return (
        join_holidays(join_stores(pairs_df, stores_df), holidays_df)
        .selectExpr("model_type", SALES, PREDICTION, segments_expr)
        .groupBy("model_type", "segment_kind", "segment")
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg(forecast_error()).alias("bias"),
            *error_metrics(),
        )
    )


def worst_series(pairs_df: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each model's ``top_n`` series by total absolute error, with their shares of the model's error.

    Spark applies the rank limit in each task before the shuffle, so no task receives all of a model's rows.
    """
    errors_df = pairs_df.groupBy("model_type", *SERIES).agg(
        F.count("*").alias("n_pairs"),
        F.round(F.sum(F.abs(forecast_error())), 2).alias("abs_error"),
    )
    # Referencing n_pairs here lets both branches reuse the same shuffle, so the pairs are computed only once.
    totals_df = (
        errors_df.filter("n_pairs > 0")
        .groupBy("model_type")
        .agg(F.sum("abs_error").alias("model_error"))
    )
    rank_window = Window.partitionBy("model_type").orderBy(F.desc("abs_error"), *SERIES)
    return (
        errors_df.select(
            "model_type",
            F.row_number().over(rank_window).alias("error_rank"),
            *errors_df.columns[1:],
        )
        .filter(F.col("error_rank") <= top_n)
        .join(totals_df, "model_type")
        .withColumn("error_share", F.try_divide("abs_error", "model_error"))
        .drop("model_error")
    )


def best_models(pairs_df: DataFrame) -> DataFrame:
    """Select the most accurate model per series, comparing only the weeks that all of its models predicted."""
    series_window = Window.partitionBy(*SERIES)
    common_weeks_df = (
        pairs_df.withColumn(
            "n_models", F.dense_rank().over(series_window.orderBy("model_type"))
        )
        .withColumn("n_models", F.max("n_models").over(series_window).cast("bigint"))
        .withColumn("n_present", F.count("*").over(Window.partitionBy(*KEY)))
        .filter("n_present = n_models")
    )
    candidates_df = common_weeks_df.groupBy(*SERIES, "model_type", "n_models").agg(
        F.count("*").alias("n_weeks"),
        F.round(F.sum(F.abs(forecast_error())), 2).alias("abs_error"),
        F.sum(F.abs(SALES)).alias("volume"),
    )
    rank_window = series_window.orderBy(
        "abs_error", model_order(F.col("model_type")), "model_type"
    )
    return (
        candidates_df.withColumn("place", F.row_number().over(rank_window))
        .filter("place = 1")
        .withColumn("wmae", F.try_divide("abs_error", "volume"))
        .drop("place", "volume")
    )


def rolled_up_accuracy(pairs_df: DataFrame) -> DataFrame:
    """Compute each model's error after summing weekly forecasts at the store, department and chain levels."""
    keys = ["model_type", DATE]
    level = (
        F.when(F.grouping("store") == 0, "store")
        .when(F.grouping("dept") == 0, "dept")
        .otherwise("chain")
    )
    rollup_df = pairs_df.groupingSets(
        [[*keys, "store"], [*keys, "dept"], keys], *keys, *SERIES
    ).agg(
        level.alias("sum_level"),
        F.sum(SALES).alias(SALES),
        F.sum(PREDICTION).alias(PREDICTION),
    )
    return rollup_df.groupBy("model_type", "sum_level").agg(
        F.count("*").alias("n_cells"), *error_metrics()
    )


def evaluate_prediction_intervals(
    pairs_df: DataFrame, is_calibration: Column, coverage: float
) -> DataFrame:
    """Calibrate each model's prediction interval to ``coverage`` on earlier rows and measure it on later rows.

    ``is_calibration`` selects the earlier rows. The bounds are fractions of ``max(abs(prediction), 1)``.
    ``pairs_df`` is read three times, so it should be materialized.
    """
    if not 0 < coverage < 1:
        raise ValueError(f"The coverage must lie between 0 and 1, not {coverage}.")
    pairs_df = pairs_df.withColumn(
        "excess", -forecast_error() / F.greatest(F.abs(PREDICTION), F.lit(1.0))
    )
    probabilities = [(1 - coverage) / 2, (1 + coverage) / 2]
    intervals_df = (
        exact_quantiles(
            pairs_df.filter(is_calibration),
            ["excess"],
            probabilities,
            by=["model_type"],
        )
        .groupBy("model_type")
        .agg(
            F.min("quantile").alias("lower_share"),
            F.max("quantile").alias("upper_share"),
        )
    )
    is_covered = F.col("excess").between(F.col("lower_share"), F.col("upper_share"))
    return (
        pairs_df.filter(~is_calibration)
        .join(materialize(intervals_df), "model_type", "left")
        .groupBy(F.struct("model_type", "lower_share", "upper_share").alias("band"))
        .agg(
            F.count("*").alias("n_later"),
            F.avg(is_covered.cast("double")).alias("later_coverage"),
        )
        .select("band.*", "n_later", "later_coverage")
    )
