"""Error metrics as aggregate expressions, and the rules for ranking models by them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.columns import MODEL_TYPES, PREDICTION, SALES

# Decimal places reported for each metric and for cross-validation summaries.
DECIMALS = {"rmse": 4, "mae": 4, "wmae": 6}
SUMMARY_DECIMALS = 4
# Replaces null scores when ranking models.
WORST_SCORE = 999.0

METRIC_NAMES = list(DECIMALS)
CV_METRIC_NAMES = [
    f"cv_{statistic}_{metric}"
    for metric in METRIC_NAMES
    for statistic in ("mean", "std")
]
RUN_METRICS = [*CV_METRIC_NAMES, *(f"train_{metric}" for metric in METRIC_NAMES)]


def forecast_error(prediction_col: str = PREDICTION) -> Column:
    """Return prediction minus actual sales, which is positive when the forecast is too high."""
    return F.col(prediction_col) - F.col(SALES)


def rmse(prediction_col: str = PREDICTION) -> Column:
    error = forecast_error(prediction_col)
    return F.sqrt(F.avg(error * error))


def error_metrics() -> list[Column]:
    """Compute ``rmse``, ``mae`` and ``wmae`` over rows where both sales and prediction are non-null.

    ``wmae`` is total absolute error divided by total absolute sales, or null if the denominator is zero. It
    gives holidays no extra weight; use :func:`weighted_mae` for that.
    """
    abs_error = F.abs(forecast_error())
    total_abs_sales = F.sum(F.when(abs_error.isNotNull(), F.abs(SALES)))
    return [
        rmse().alias("rmse"),
        F.avg(abs_error).alias("mae"),
        F.try_divide(F.sum(abs_error), total_abs_sales).alias("wmae"),
    ]


def weighted_mae(weight: Column) -> Column:
    abs_error = F.abs(forecast_error())
    return F.try_divide(
        F.sum(weight * abs_error), F.sum(F.when(abs_error.isNotNull(), weight))
    )


def rounded_metrics() -> dict[str, Column]:
    """Round the ``rmse``, ``mae`` and ``wmae`` columns to their reporting precision."""
    return {
        name: round_half_even(F.col(name), decimals)
        for name, decimals in DECIMALS.items()
    }


def cv_summary_metrics() -> list[Column]:
    """Compute each metric's unweighted mean and population standard deviation. Expects one row per fold."""
    return [
        round_half_even(agg_func(metric), SUMMARY_DECIMALS).alias(
            f"cv_{statistic}_{metric}"
        )
        for metric in METRIC_NAMES
        for statistic, agg_func in (("mean", F.avg), ("std", F.stddev_pop))
    ]


def round_half_even(value: Column, decimals: int) -> Column:
    return F.rint(value * 10**decimals) / 10**decimals


def ranking_score(score: Column) -> Column:
    return F.coalesce(score, F.lit(WORST_SCORE))


def model_order(model_type: Column) -> Column:
    """Return a sort key: 1, 2, 3 for the known model types, simplest first, and 4 for any other."""
    position = F.array_position(F.lit(list(MODEL_TYPES)), model_type)
    return F.when(position > 0, position).otherwise(len(MODEL_TYPES) + 1).cast("int")
