"""Ridge regression jobs: preprocessing, coefficients, backtesting, tuning, ablation and forecasting."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import KEY, PREDICTION, SALES
from panelcast.models.cross_validation import predict_folds
from panelcast.models.matrices import (
    feature_rows,
    holdout_series,
    packed_features,
    stored_matrix,
    unfilled_matrix,
    walk_forward_matrix,
    whole_matrix,
)
from panelcast.models.persistence import load_model, save_model
from panelcast.models.preparation import Standardizer
from panelcast.models.ridge import Ridge
from panelcast.models.ridge_studies import ablate_groups, search_alpha
from panelcast.models.store_ridge import fit_store_models, predict_by_store
from panelcast.operators.features import INPUT_GROUPS, MODEL_INPUTS
from panelcast.operators.folds import N_SPLITS, before_holdout
from panelcast.operators.forecast import forecast_ahead, packed_next_week_inputs
from panelcast.sources.folders import resolve_output_folder, new_edition
from panelcast.sources.sinks import COMPACT_WRITE_OPTIONS, write_table
from panelcast.sources.tables import read_inputs

QUARTER_WEEKS = 13


def standardize_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute and standardize all features using training-period statistics, and save the fitted scaler.

    Each call writes a new version under ``output_dir``.
    """
    matrix = stored_matrix(read_inputs(spark, data_dir))
    is_training = before_holdout(matrix)
    scaler = Standardizer(MODEL_INPUTS).fit(matrix.filter(is_training))
    with new_edition(
        spark, resolve_output_folder(spark, output_dir, "scaling")
    ) as folder:
        save_model(spark, scaler, f"{folder}/scaling")
    scaled_cols = [f"z_{name}" for name in MODEL_INPUTS]
    return scaler.transform(matrix).select(
        *KEY, (~is_training).alias("in_holdout"), *scaled_cols
    )


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ridge model on all rows and return its coefficients with their preprocessing parameters."""
    return (
        Ridge()
        .fit_all(whole_matrix(packed_features(read_inputs(spark, data_dir))))
        .describe(spark)
    )


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the ridge model, then reload it and write a prediction for every row.

    Each call writes a new version under ``output_dir``.
    """
    packed = packed_features(read_inputs(spark, data_dir))
    with new_edition(
        spark, resolve_output_folder(spark, output_dir, "scoring")
    ) as folder:
        save_model(spark, Ridge().fit_all(whole_matrix(packed)), f"{folder}/model")
        predictions = load_model(spark, f"{folder}/model").transform(
            feature_rows(packed)
        )
        return write_table(
            predictions.select(*KEY, SALES, PREDICTION),
            f"{folder}/predictions",
            COMPACT_WRITE_OPTIONS,
        )


def ridge_walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a five-fold, one-step-ahead backtest, training each fold's model on earlier dates only."""
    matrix = walk_forward_matrix(read_inputs(spark, data_dir), as_bytes=())
    models = Ridge().fit_folds(matrix, matrix.folds.numbers)
    return predict_folds(models, matrix, [*KEY, SALES]).select(
        *KEY, "fold", SALES, PREDICTION
    )


def ridge_alpha_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the ridge regularization strength using walk-forward validation."""
    return search_alpha(walk_forward_matrix(read_inputs(spark, data_dir)))


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature group's importance by refitting the last walk-forward fold without it."""
    return ablate_groups(
        walk_forward_matrix(read_inputs(spark, data_dir), only_folds=[N_SPLITS]),
        N_SPLITS,
    )


def ridge_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one ridge model per store on the training period and predict that store's holdout weeks."""
    series, is_training = holdout_series(read_inputs(spark, data_dir))
    models = fit_store_models(
        series, unpack=lambda packed: unfilled_matrix(packed).filter(is_training)
    )
    holdout = unfilled_matrix(series).filter(~is_training)
    return predict_by_store(holdout, models).select(*KEY, "n_train", SALES, PREDICTION)


def recursive_forecast(
    spark: SparkSession, data_dir: str, weeks: int = QUARTER_WEEKS
) -> DataFrame:
    """Recursively forecast each series ``weeks`` ahead with the ridge model, feeding predictions back as inputs."""
    inputs = read_inputs(spark, data_dir)
    packed = packed_features(inputs)
    model = Ridge().fit_all(whole_matrix(packed))
    return forecast_ahead(
        model, inputs.with_distinct_sales(feature_rows(packed)), packed.fill, weeks
    )


def explain_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series' next-week forecast into feature group contributions relative to the mean."""
    inputs = read_inputs(spark, data_dir)
    packed = packed_features(inputs)
    next_week_features = packed_next_week_inputs(packed.series, inputs, packed.fill)
    return (
        Ridge()
        .fit_all(whole_matrix(packed))
        .explain(next_week_features, INPUT_GROUPS, KEY)
    )
