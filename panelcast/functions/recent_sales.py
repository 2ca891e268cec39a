"""Lag and rolling features for a series' next row, computed from an array of recent sales, newest first."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.columns import LAGS, ROLLING_WINDOWS, lag_name, rolling_column_names

RECENT_SALES = "recent_sales"


def next_row_history_features(
    lags: Sequence[int] = LAGS, windows: Sequence[int] = ROLLING_WINDOWS
) -> dict[str, Column]:
    """Compute the next row's lag and rolling features from ``RECENT_SALES``, matching the window functions."""
    features = {lag_name(lag): F.get(RECENT_SALES, lag - 1) for lag in lags}
    for window_size in windows:
        values_sql = f"array_compact(slice({RECENT_SALES}, 1, {window_size}))"
        mean_sql = f"try_divide(aggregate({values_sql}, 0D, (total, x) -> total + x), size({values_sql}))"
        sum_squares_sql = f"""aggregate(
            {values_sql},
            named_struct('mean', {mean_sql}, 'total', 0D),
            (s, x) -> named_struct('mean', s.mean, 'total', s.total + (x - s.mean) * (x - s.mean))
        ).total"""
        mean_name, std_name = rolling_column_names(window_size)
        features[mean_name] = F.expr(mean_sql)
        features[std_name] = F.expr(
            f"CASE WHEN size({values_sql}) > 1 THEN sqrt({sum_squares_sql} / (size({values_sql}) - 1)) END"
        )
    return features
