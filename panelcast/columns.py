"""Column names and default feature settings for the sales panel.

A *series* is the weekly history of one department in one store. After deduplication its length is
bounded by the number of weeks, so it is the only group that operators may load entirely into one task.
Groups by store, department, week or model can be arbitrarily large.
"""

SERIES = ["store", "dept"]
DATE = "week_date"
KEY = [*SERIES, DATE]
STORE_WEEK = ["store", DATE]
SALES = "weekly_sales"
PREDICTION = "prediction"
SALES_COLUMNS = [*KEY, SALES, "is_holiday"]

MARKDOWNS = ["markdown1", "markdown2", "markdown3", "markdown4", "markdown5"]
ECONOMIC = ["cpi", "unemployment"]
COVARIATES = ["temperature", "fuel_price", *MARKDOWNS, *ECONOMIC]
SERIES_STATS = ["dept_mean_sales", "dept_std_sales"]

STORE_TYPES = ("A", "B", "C")
LAGS = (1, 2, 4, 8, 12, 52)
ROLLING_WINDOWS = (4, 8, 12)

# Ordered by increasing complexity; accuracy ties are broken in favor of the simpler model.
MODEL_TYPES = ("ridge", "gbm", "gbm_wide")


def lag_name(lag: int) -> str:
    return f"sales_lag_{lag}w"


def rolling_column_names(window_size: int) -> tuple[str, str]:
    """Return the rolling mean and standard deviation column names for a window size."""
    return f"sales_roll_mean_{window_size}w", f"sales_roll_std_{window_size}w"


LAG_COLUMNS = [lag_name(lag) for lag in LAGS]
ROLLING_COLUMNS = [
    name for size in ROLLING_WINDOWS for name in rolling_column_names(size)
]
