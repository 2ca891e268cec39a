"""Naive forecast baselines for benchmarking trained models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.columns import PREDICTION, SALES
from panelcast.functions.metrics import error_metrics
from panelcast.operators.folds import Folds
from panelcast.operators.series import labelled, lag_fields, rolling_fields

# Each baseline predicts with one feature: the previous sales, sales 52 rows earlier, or a rolling mean.
BASELINES = {
    "lag_1": "sales_lag_1w",
    "lag_52": "sales_lag_52w",
    "roll_mean_4": "sales_roll_mean_4w",
}


def score_baselines(sales_df: DataFrame, folds: Folds) -> DataFrame:
    """Return the total and scored row counts, and the error metrics on the scored rows, per baseline and fold."""
    prediction_cols = [
        F.col(feature).alias(name) for name, feature in BASELINES.items()
    ]
    return (
        labelled(sales_df.withColumns(lag_fields() | rolling_fields()))
        .select(folds.block().alias("fold"), SALES, *prediction_cols)
        .filter("fold > 0")
        .unpivot(["fold", SALES], list(BASELINES), "baseline", PREDICTION)
        .groupBy("baseline", "fold")
        .agg(
            F.count("*").alias("n_rows"),
            F.count(PREDICTION).alias("n_scored"),
            *error_metrics()
        )
    )
