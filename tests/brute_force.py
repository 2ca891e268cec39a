"""Simple single-machine reference implementations of the ridge model and its features."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from panelcast.columns import (
    DATE,
    ECONOMIC,
    KEY,
    LAGS,
    ROLLING_WINDOWS,
    SALES,
    SERIES,
    SERIES_STATS,
)
from panelcast.operators.features import MODEL_INPUTS
from panelcast.plans import features_sql, shared_sql
from tests.support import run_sql


@dataclass
class PlainRidge:
    fill: pd.Series
    center: pd.Series
    scale: pd.Series
    coefficients: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, df: pd.DataFrame, alpha: float = 1.0, inputs: list[str] = MODEL_INPUTS
    ) -> "PlainRidge":
        """Fit by least squares, augmenting the design matrix with one L2 penalty row per feature."""
        fill = df[inputs].astype(float).median().fillna(0)
        imputed = df[inputs].astype(float).fillna(fill)
        has_variance = imputed.nunique() > 1
        center = imputed.mean().where(has_variance, imputed.max())
        scale = imputed.std(ddof=0).where(has_variance, 1.0)
        design = np.vstack(
            [(imputed - center) / scale, np.sqrt(alpha) * np.eye(len(inputs))]
        )
        label = np.concatenate([df[SALES] - df[SALES].mean(), np.zeros(len(inputs))])
        return cls(
            fill,
            center,
            scale,
            np.linalg.lstsq(design, label)[0] * has_variance.to_numpy(),
            df[SALES].mean(),
        )

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        imputed = df[self.fill.index].astype(float).fillna(self.fill)
        return (
            (imputed - self.center) / self.scale
        ).to_numpy() @ self.coefficients + self.intercept


def compute_error_metrics(
    actual: pd.Series, prediction: np.ndarray | float
) -> dict[str, float]:
    abs_err = (actual - prediction).abs()
    return {
        "rmse": np.sqrt((abs_err**2).mean()),
        "mae": abs_err.mean(),
        "wmae": abs_err.sum() / actual.abs().sum(),
    }


def build_training_matrix(data_dir: str, **overrides) -> pd.DataFrame:
    return (
        run_sql(data_dir, features_sql.TRAINING_MATRIX, **overrides)
        .to_pandas()
        .sort_values(KEY, ignore_index=True)
    )


def split_position_fold(
    df: pd.DataFrame, fold: int
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split the sorted matrix into a fold's training and validation rows; fold 0 uses all rows for both."""
    fold_size = len(df) // 6
    start = len(df) - (6 - fold) * fold_size
    return (df[:start], df[start : start + fold_size]) if fold else (df, df)


def build_unimputed_matrix(data_dir: str) -> pd.DataFrame:
    df = build_training_matrix(data_dir)
    missing_flags = df[KEY].merge(
        run_sql(data_dir, features_sql.IMPUTED_ECONOMIC_INPUTS).to_pandas(), how="left"
    )
    return df.assign(
        **{name: df[name].mask(missing_flags[f"{name}_missing"]) for name in ECONOMIC}
    )


def split_date_fold(
    unimputed_df: pd.DataFrame, fold: int
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return a walk-forward fold's training and validation rows, with series statistics from the training rows."""
    train_dates, validation_dates = split_position_fold(
        pd.Series(sorted(set(unimputed_df[DATE]))), fold
    )
    stats = (
        unimputed_df[unimputed_df[DATE].isin(train_dates)]
        .groupby(SERIES)[SALES]
        .agg(["mean", "std"])
    )
    df = unimputed_df.drop(columns=SERIES_STATS).join(
        stats.set_axis(SERIES_STATS, axis=1), on=SERIES
    )
    return df[df[DATE].isin(train_dates)], df[df[DATE].isin(validation_dates)]


def build_future_inputs(
    data_dir: str, history: pd.DataFrame, keys: pd.DataFrame
) -> pd.DataFrame:
    """Build one future feature row per key, with lags from ``history`` and sales statistics from ``data_dir``."""
    values = ", ".join(
        f"({store}, {dept}, DATE '{day}')"
        for store, dept, day in keys[KEY].itertuples(index=False)
    )
    query = f"""
        WITH {shared_sql.SALES}, {shared_sql.STORES}, {shared_sql.WEEKLY_COVARIATES},
        future AS (
            SELECT *, NULL::DOUBLE AS weekly_sales, week_date IN (SELECT week_date FROM holiday_weeks) AS is_holiday
            FROM (VALUES {values}) keys(store, dept, week_date))
        {features_sql.build_features_sql("future")}"""
    df = run_sql(data_dir, query).to_pandas().set_index(SERIES)
    df[SERIES_STATS] = (
        build_training_matrix(data_dir).groupby(SERIES)[SERIES_STATS].first()
    )
    for series, amounts in (
        history.merge(keys[SERIES]).sort_values(KEY).groupby(SERIES)[SALES]
    ):
        for lag in LAGS:
            df.loc[series, f"sales_lag_{lag}w"] = (
                amounts.iloc[-lag] if lag <= len(amounts) else np.nan
            )
        for window in ROLLING_WINDOWS:
            df.loc[series, f"sales_roll_mean_{window}w"] = amounts.tail(window).mean()
            df.loc[series, f"sales_roll_std_{window}w"] = amounts.tail(window).std()
    return df.reset_index()
