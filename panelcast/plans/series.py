"""Time series jobs on the sales history of each store and department."""

from pyspark.sql import Column, DataFrame, SparkSession

from panelcast.columns import KEY, SALES, SALES_COLUMNS
from panelcast.operators import series
from panelcast.operators.folds import before_holdout
from panelcast.operators.ordering import range_partition, with_row_position
from panelcast.operators.sales_index import (
    compute_holiday_index,
    compute_markdown_index,
)
from panelcast.sources.folders import resolve_output_folder, new_edition
from panelcast.sources.sinks import write_table
from panelcast.sources.stored_table import StoredTable
from panelcast.sources.tables import read_holidays, read_sales, read_series, read_table


def sales_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add sales lags of 1, 2, 4, 8, 12 and 52 rows within each series."""
    return read_series(spark, data_dir).withColumns(series.lag_fields())


def rolling_sales_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' rolling mean and standard deviation over the previous 4, 8 and 12 rows."""
    return _compute_series_fields(spark, data_dir, series.rolling_fields())


def calendar_week_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and rolling statistics using calendar-week offsets rather than row offsets."""
    return series.build_calendar_history_features(read_series(spark, data_dir))


def expanding_series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' expanding mean and standard deviation, excluding the current row."""
    return _compute_series_fields(spark, data_dir, series.expanding_fields())


def series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the date range, mean and standard deviation of each series."""
    return series.summarize_series(read_sales(spark, data_dir))


def series_stats_fit_apply(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and save each series' training-period mean and standard deviation, and apply them to the holdout."""
    sales = read_sales(spark, data_dir)
    is_training = before_holdout(sales)
    table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output_dir, 'series-stats')}/series_stats",
    )
    train_stats = table.replace(series.summarize_series(sales.filter(is_training)))
    return series.apply_series_stats(
        sales.filter(~is_training).select(KEY), train_stats
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each series, which cause row-based lags to differ from calendar-week lags."""
    return series.find_gaps(read_series(spark, data_dir, values=()))


def sales_spikes(
    spark: SparkSession, data_dir: str, deviations: float = 6.0
) -> DataFrame:
    """Detect non-holiday sales outliers that could distort a series' lag features."""
    return series.find_spikes(
        read_series(spark, data_dir, [SALES, "is_holiday"]), deviations
    )


def fill_weekly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert rows for each series' missing weeks so that row offsets match week offsets."""
    return series.fill_weekly_grid(read_series(spark, data_dir))


def export_sorted_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the sales history with row numbers as plain Parquet files, globally sorted in file name order.

    Each call writes a new version under ``output_dir``.
    """
    numbered_sales, _ = with_row_position(read_sales(spark, data_dir), KEY)
    sorted_sales = range_partition(
        numbered_sales, ["row_position"]
    ).sortWithinPartitions("row_position")
    with new_edition(
        spark, resolve_output_folder(spark, output_dir, "sorted-sales")
    ) as folder:
        return write_table(
            sorted_sales.select("row_position", *SALES_COLUMNS),
            f"{folder}/sorted_sales",
        )


def holiday_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sales index per department and holiday, relative to non-holiday weeks."""
    return compute_holiday_index(
        read_sales(spark, data_dir), read_holidays(spark, data_dir)
    )


def markdown_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's sales index by number of active markdowns."""
    return compute_markdown_index(
        read_series(spark, data_dir), read_table(spark, data_dir, "covariates")
    )


def _compute_series_fields(
    spark: SparkSession, data_dir: str, fields: dict[str, Column]
) -> DataFrame:
    return read_series(spark, data_dir).withColumns(fields).select(*KEY, *fields)
