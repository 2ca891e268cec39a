"""Model inputs and forecasts for weeks that have not happened yet.

These operators work on the *tails* made by :func:`panelcast.operators.series.series_tails`: one row
per series, with its statistics and its latest sales.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.columns import (
    DATE,
    KEY,
    LAG_COLUMNS,
    PREDICTION,
    ROLLING_COLUMNS,
    SERIES,
    SERIES_STATS,
)
from panelcast.functions.recent_sales import RECENT_SALES, next_row_history_features
from panelcast.operators.features import (
    MODEL_INPUTS,
    add_week_features,
    fill_missing,
    join_week_context,
    numeric_features,
)
from panelcast.operators.ordering import allow_skew_join
from panelcast.operators.series import extract_packed_tails, collect_series_tails
from panelcast.sources.tables import SalesInputs

# The inputs that depend on nothing but the store and the week.
_WEEK_INPUTS = [
    name
    for name in MODEL_INPUTS
    if name not in (*SERIES, *SERIES_STATS, *LAG_COLUMNS, *ROLLING_COLUMNS)
]


def latest_date(sales: DataFrame) -> date | None:
    return sales.agg(F.max(DATE)).first()[0]


def upcoming_inputs(
    tails: DataFrame, inputs: SalesInputs, medians: Mapping[str, float]
) -> DataFrame:
    """The model inputs of one more row per series, for the ``week_date`` that each tail carries."""
    return _build_model_inputs(_with_next_row_history(tails), inputs, medians)


def next_week_inputs(inputs: SalesInputs, medians: Mapping[str, float]) -> DataFrame:
    """The model inputs of every series for the week after the latest in the history."""
    next_week = F.date_add(F.lit(latest_date(inputs.sales)), 7)
    return upcoming_inputs(
        collect_series_tails(inputs.distinct_sales()).withColumn(DATE, next_week),
        inputs,
        medians,
    )


def packed_next_week_inputs(
    series: DataFrame, inputs: SalesInputs, medians: Mapping[str, float]
) -> DataFrame:
    """The :func:`next_week_inputs` of stored series, whose weeks need no second shuffle."""
    next_week = F.date_add(
        F.lit(latest_date(series.select(F.array_max(DATE).alias(DATE)))), 7
    )
    # A store that is listed twice has its series twice.
    histories = _with_next_row_history(extract_packed_tails(series)).select(
        *SERIES, *SERIES_STATS, *LAG_COLUMNS, *ROLLING_COLUMNS
    )
    return _build_model_inputs(
        histories.distinct().withColumn(DATE, next_week), inputs, medians
    )


def forecast_ahead(
    model: Transformer, inputs: SalesInputs, medians: Mapping[str, float], weeks: int
) -> DataFrame:
    """Forecast every series ``weeks`` ahead, feeding each prediction into the next week's lags and windows.

    A series stays one row that carries its store's coming weeks, so the steps add no shuffle and no job.
    """
    if weeks < 1:
        raise ValueError(f"A forecast must cover at least one week, not {weeks}.")
    last_date = F.lit(latest_date(inputs.sales))
    dates = F.array(
        *(F.date_add(last_date, 7 * horizon) for horizon in range(1, weeks + 1))
    )
    store_weeks = (
        inputs.sales.select("store").distinct().withColumn(DATE, F.explode(dates))
    )
    outlook = (
        _with_week_inputs(store_weeks, inputs, medians)
        .groupBy("store")
        .agg(
            F.sort_array(F.collect_list(F.struct(DATE, *_WEEK_INPUTS))).alias("outlook")
        )
    )

    carried = [*SERIES, *SERIES_STATS, "outlook"]
    history = [
        column.alias(name) for name, column in next_row_history_features().items()
    ]
    state = collect_series_tails(inputs.distinct_sales()).join(
        allow_skew_join(outlook), "store"
    )
    for step in range(weeks):
        week = state.select(
            *carried, RECENT_SALES, F.inline(F.slice("outlook", step + 1, 1)), *history
        )
        state = model.transform(week).select(
            *carried,
            F.array_prepend(RECENT_SALES, F.col(PREDICTION)).alias(RECENT_SALES),
        )

    steps = state.select(
        *SERIES,
        F.posexplode(F.reverse(F.slice(RECENT_SALES, 1, weeks))).alias(
            "step", PREDICTION
        ),
    )
    horizon = F.col("step") + 1
    return steps.select(
        *SERIES,
        horizon.alias("horizon"),
        F.date_add(last_date, horizon * 7).alias(DATE),
        PREDICTION,
    )


def _with_next_row_history(tails: DataFrame) -> DataFrame:
    return tails.withColumns(next_row_history_features()).drop(RECENT_SALES)


def _build_model_inputs(
    histories: DataFrame, inputs: SalesInputs, medians: Mapping[str, float]
) -> DataFrame:
    rows = _with_week_inputs(histories, inputs, medians)
    return rows.select(*KEY, *(name for name in MODEL_INPUTS if name not in SERIES))


def _with_week_inputs(
    rows: DataFrame, inputs: SalesInputs, medians: Mapping[str, float]
) -> DataFrame:
    """No store has flagged a future week yet, so the calendar decides whether it is a holiday."""
    context = join_week_context(rows, inputs).withColumn(
        "is_holiday", F.col("holiday").isNotNull()
    )
    return numeric_features(fill_missing(add_week_features(context), medians))
