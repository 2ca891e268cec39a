"""Time series features for sales. All operators expect one row per store, department and week.

The row-based windows share the same partitioning and ordering, so any combination of them costs one
shuffle and one sort. Offsets are in rows, not weeks: date gaps are ignored, and rows with null sales
still count. :func:`build_calendar_history_features` and :func:`fill_weekly_grid` use calendar weeks instead.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast.columns import (
    DATE,
    KEY,
    LAGS,
    ROLLING_WINDOWS,
    SALES,
    SERIES,
    SERIES_STATS,
    lag_name,
    rolling_column_names,
)
from panelcast.functions.recent_sales import RECENT_SALES
from panelcast.operators.histories import with_series_stats
from panelcast.operators.weeks import pack_weeks

# Maximum lookback, in rows, of the default lag and rolling features.
MAX_LOOKBACK = max(*LAGS, *ROLLING_WINDOWS)


def series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES).orderBy(DATE)


def labelled(df: DataFrame) -> DataFrame:
    """Return the rows with non-null sales."""
    return df.filter(F.col(SALES).isNotNull())


def lag_fields(lags: Sequence[int] = LAGS) -> dict[str, Column]:
    """Build a lagged sales column for each row offset in ``lags``."""
    window = series_window()
    return {lag_name(lag): F.lag(SALES, lag).over(window) for lag in lags}


def rolling_fields(window_sizes: Sequence[int] = ROLLING_WINDOWS) -> dict[str, Column]:
    """Build the rolling mean and sample stddev of sales for each window size, excluding the current row."""
    window = series_window()
    return _rolling_stats(window_sizes, lambda size: window.rowsBetween(-size, -1))


def expanding_fields() -> dict[str, Column]:
    """Build the expanding count, mean and sample stddev of each series' sales, excluding the current row."""
    prior_window = series_window().rowsBetween(Window.unboundedPreceding, -1)
    return {
        "n_prior": F.count(SALES).over(prior_window),
        **_mean_and_std(
            ("prior_mean_sales", "prior_std_sales"), F.col(SALES), prior_window
        ),
    }


def build_calendar_history_features(
    sales: DataFrame,
    lags: Sequence[int] = LAGS,
    window_sizes: Sequence[int] = ROLLING_WINDOWS,
) -> DataFrame:
    """Compute lag and rolling features per key in calendar weeks, so a lag of 52 is last year even after a gap."""
    day_window = Window.partitionBy(*SERIES).orderBy("day")
    fields = {
        **{
            lag_name(lag): F.max(SALES).over(
                day_window.rangeBetween(-7 * lag, -7 * lag)
            )
            for lag in lags
        },
        **_rolling_stats(
            window_sizes, lambda size: day_window.rangeBetween(-7 * size, -1)
        ),
    }
    return (
        sales.withColumn("day", F.unix_date(DATE))
        .withColumns(fields)
        .select(*KEY, *fields)
    )


def summarize_series(sales: DataFrame) -> DataFrame:
    """Return each series' row and non-null counts, date range, and sales mean and sample stddev."""
    return sales.groupBy(*SERIES).agg(*_summary_aggregates())


def apply_series_stats(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Join statistics from :func:`summarize_series` onto ``df``. Unseen series get a zero count and null statistics."""
    train_stats = summary.select(
        *SERIES, F.col("n_values").alias("n_train_values"), *SERIES_STATS
    )
    return df.join(train_stats, SERIES, "left").fillna({"n_train_values": 0})


def collect_series_tails(sales: DataFrame, length: int = MAX_LOOKBACK) -> DataFrame:
    """Return the :func:`summarize_series` columns plus an array of each series' last ``length`` sales, newest first."""
    return extract_packed_tails(pack_weeks(sales, SERIES, [SALES]), length)


def extract_packed_tails(
    packed_series: DataFrame, length: int = MAX_LOOKBACK
) -> DataFrame:
    """Compute :func:`collect_series_tails` for input already packed into one row per series."""
    newest_first = packed_series.select(
        *SERIES, *(F.reverse(name).alias(name) for name in (DATE, SALES))
    )
    return with_series_stats(newest_first, {tuple(SERIES_STATS): None}).selectExpr(
        *SERIES,
        f"bigint(size({DATE})) AS n_rows",
        f"bigint(size(array_compact({SALES}))) AS n_values",
        f"array_min({DATE}) AS first_date",
        f"array_max({DATE}) AS last_date",
        *SERIES_STATS,
        f"slice({SALES}, 1, {length}) AS {RECENT_SALES}",
    )


def find_gaps(sales: DataFrame) -> DataFrame:
    """Return one row for each pair of consecutive dates in a series that are more than a week apart."""
    date_before = F.lag(DATE).over(series_window()).alias("date_before")
    date_pairs = sales.select(*SERIES, date_before, F.col(DATE).alias("date_after"))
    gap_days = F.datediff("date_after", "date_before")
    return date_pairs.filter(gap_days > 7).withColumn(
        "missing_weeks", F.floor((gap_days - 1) / 7).cast("int")
    )


def find_spikes(
    sales: DataFrame, z_threshold: float, window_size: int = max(ROLLING_WINDOWS)
) -> DataFrame:
    """Return the non-holiday weeks whose absolute sales z-score against the preceding rows exceeds ``z_threshold``.

    A row is evaluated only if over half of the preceding ``window_size`` rows have sales. The standard deviation
    is floored at 1% of the absolute mean and at one cent, so spikes after constant sales are also detected.
    """
    floored_std = F.greatest("spread", F.abs("usual_sales") / 100, F.lit(0.01))
    prior_window = series_window().rowsBetween(-window_size, -1)
    return (
        sales.withColumns(
            _mean_and_std(("usual_sales", "spread"), F.col(SALES), prior_window)
        )
        .withColumn("n_previous", F.count(SALES).over(prior_window))
        .withColumn("z_score", (F.col(SALES) - F.col("usual_sales")) / floored_std)
        .filter(
            ~F.col("is_holiday")
            & (F.col("n_previous") > window_size / 2)
            & (F.abs("z_score") > z_threshold)
        )
        .select(*KEY, SALES, "usual_sales", "z_score")
    )


def fill_weekly_grid(sales: DataFrame) -> DataFrame:
    """Insert each series' missing weeks, aligned to its first date, and forward-fill sales into ``carried_sales``.

    Each row is exploded into the missing weeks up to the next row, which avoids a calendar join.
    """
    cumulative_window = series_window().rowsBetween(Window.unboundedPreceding, 0)
    offset_days = F.datediff(DATE, F.first(DATE).over(cumulative_window)) % 7
    spans = sales.withColumns(
        {
            "carried_sales": F.last(SALES, ignorenulls=True).over(cumulative_window),
            "gap_start": F.date_add(DATE, 7 - offset_days),
            "gap_end": F.date_sub(F.lead(DATE).over(series_window()), 1),
        }
    )
    n_missing_weeks = F.expr(
        "IF(gap_start <= gap_end, int(datediff(gap_end, gap_start) DIV 7) + 1, 0)"
    )
    is_added = F.col("step") > 0
    return spans.withColumn(
        "step", F.explode(F.sequence(F.lit(0), n_missing_weeks))
    ).select(
        *SERIES,
        F.when(is_added, F.date_add("gap_start", (F.col("step") - 1) * 7))
        .otherwise(F.col(DATE))
        .alias(DATE),
        is_added.alias("is_added"),
        F.when(~is_added, F.col(SALES)).alias(SALES),
        "carried_sales",
    )


def _summary_aggregates() -> list[Column]:
    mean_name, std_name = SERIES_STATS
    return [
        F.count("*").alias("n_rows"),
        F.count(SALES).alias("n_values"),
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        F.avg(SALES).alias(mean_name),
        F.stddev_samp(SALES).alias(std_name),
    ]


def _rolling_stats(
    window_sizes: Sequence[int], build_frame: Callable[[int], WindowSpec]
) -> dict[str, Column]:
    columns = {}
    for size in window_sizes:
        columns |= _mean_and_std(
            rolling_column_names(size), F.col(SALES), build_frame(size)
        )
    return columns


def _mean_and_std(
    names: Sequence[str], value: Column, frame: WindowSpec
) -> dict[str, Column]:
    mean_name, std_name = names
    return {
        mean_name: F.avg(value).over(frame),
        std_name: F.stddev_samp(value).over(frame),
    }
