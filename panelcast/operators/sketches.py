"""Single-pass estimates from mergeable sketches, for when exact quantiles or counts are too expensive."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.columns import DATE, SERIES
from panelcast.functions.metrics import forecast_error
from panelcast.operators.profiling import QUARTILES, aggregate_per_column
from panelcast.operators.series import labelled

# Approximate quantiles have a relative rank error of at most 1/ACCURACY.
ACCURACY = 2_500
# Distinct counts are exact up to 2**14 values; above that, the standard error is 0.8%.
THETA_LG_NOM_ENTRIES = 14
ERROR_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_quartiles(
    df: DataFrame, columns: Sequence[str], accuracy: int = ACCURACY
) -> DataFrame:
    """Return each column's approximate quartiles with its exact non-null count, min and max."""
    return aggregate_per_column(
        df,
        columns,
        F.count("value").alias("n_values"),
        F.min("value").alias("min_value"),
        *_approx_quantile_columns(F.col("value"), QUARTILES, accuracy),
        F.max("value").alias("max_value"),
    ).fillna({"n_values": 0})


def estimate_fill_values(
    df: DataFrame, columns: Sequence[str], accuracy: int = ACCURACY
) -> DataFrame:
    """Return each column's non-null and null counts, and an approximate median for imputation (0 if it has no values).

    The approximate median is always an observed value, so it is also valid for integer columns.
    """
    report = aggregate_per_column(
        df,
        columns,
        F.count("value").alias("n_values"),
        F.count_if(F.isnull("value")).alias("n_filled"),
        F.percentile_approx("value", 0.5, accuracy).alias("fill_value"),
    )
    return report.withColumnRenamed("column_name", "feature").fillna(0)


def estimate_error_quantiles(
    forecast_pairs: DataFrame, accuracy: int = ACCURACY
) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of the absolute error, per model and week."""
    abs_error = F.abs(forecast_error())
    return forecast_pairs.groupBy("model_type", DATE).agg(
        F.count("*").alias("n_pairs"),
        *_approx_quantile_columns(abs_error, ERROR_QUANTILES, accuracy),
        F.max(abs_error).alias("max_error"),
    )


def estimate_coverage(
    sales: DataFrame, lg_nom_entries: int = THETA_LG_NOM_ENTRIES
) -> DataFrame:
    """Estimate the distinct stores and series with sales per month, and the cumulative distinct series count.

    Theta sketches keep the smallest hashes of a set, so duplicates and row order do not affect
    the estimates. The cumulative count merges one sketch per month.
    """
    monthly_sketches = (
        labelled(sales)
        .groupBy(F.trunc(DATE, "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.theta_sketch_agg("store", lg_nom_entries).alias("stores"),
            F.theta_sketch_agg(F.xxhash64(*SERIES), lg_nom_entries).alias("series"),
        )
    )
    cumulative_window = Window.orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return monthly_sketches.select(
        "month_start",
        "n_rows",
        F.theta_sketch_estimate("stores").alias("n_stores"),
        F.theta_sketch_estimate("series").alias("n_series"),
        F.theta_sketch_estimate(
            F.theta_union_agg("series", lg_nom_entries).over(cumulative_window)
        ).alias("n_series_so_far"),
    )


def _approx_quantile_columns(
    value: Column, shares: Mapping[str, float], accuracy: int
) -> list[Column]:
    """Compute all quantiles from a single sketch so that they are monotonic."""
    quantiles = F.percentile_approx(value, list(shares.values()), accuracy)
    return [quantiles[index].alias(name) for index, name in enumerate(shares)]
