"""Tests comparing the linear model jobs with a NumPy reference implementation."""

from datetime import timedelta

import pandas as pd
import pytest

from panelcast.columns import DATE, KEY, SALES, SERIES
from panelcast.models.matrices import holdout_matrix
from panelcast.models.persistence import load_model
from panelcast.models.store_ridge import fit_store_models, predict_by_store
from panelcast.operators.features import FEATURE_GROUPS, INPUT_GROUPS, MODEL_INPUTS
from panelcast.plans import features_sql, linear, streams, updates_sql
from panelcast.sources.folders import find_latest_edition
from panelcast.sources.tables import read_inputs
from tests import brute_force
from tests.brute_force import PlainRidge, split_date_fold, compute_error_metrics
from tests.support import assert_same_rows, run_sql

TOLERANCES = {"rel": 1e-7, "near_zero": 1e-4}


@pytest.fixture(scope="module")
def data_dir(awkward_dir):
    return awkward_dir


@pytest.fixture(scope="module")
def matrix(data_dir):
    return brute_force.build_training_matrix(data_dir)


@pytest.fixture(scope="module")
def unfilled(data_dir):
    return brute_force.build_unimputed_matrix(data_dir)


def test_coefficients(spark, data_dir, matrix):
    model = PlainRidge.fit(matrix)
    expected = pd.DataFrame(
        {
            "feature": [*MODEL_INPUTS, "intercept"],
            "fill_value": [*model.fill, None],
            "center_value": [*model.center, None],
            "scale_value": [*model.scale, None],
            "coefficient": [*model.coefficients, model.intercept],
        }
    )
    assert_same_rows(linear.ridge_coefficients(spark, data_dir), expected, **TOLERANCES)


def test_standardization_is_fitted_on_training_dates_only(
    spark, data_dir, matrix, tmp_path
):
    dates = sorted(set(matrix[DATE]))
    in_holdout = matrix[DATE] >= dates[-(len(dates) // 6)]
    model = PlainRidge.fit(matrix[~in_holdout])
    standardized = (
        matrix[MODEL_INPUTS].astype(float).fillna(model.fill) - model.center
    ) / model.scale
    expected = (
        matrix[KEY].assign(in_holdout=in_holdout).join(standardized.add_prefix("z_"))
    )

    assert_same_rows(
        linear.standardize_inputs(spark, data_dir, str(tmp_path)), expected
    )
    (scaler,) = load_model(
        spark, f"{find_latest_edition(spark, str(tmp_path))}/scaling"
    ).stages
    assert scaler.getInputCols() == MODEL_INPUTS
    assert scaler.getOrDefault("scales") == pytest.approx(list(model.scale))


def test_saved_model_scores_labeled_and_unlabeled_rows(spark, data_dir, matrix):
    features = run_sql(data_dir, features_sql.FEATURE_TABLE).to_pandas()
    expected = features[[*KEY, SALES]].assign(
        prediction=PlainRidge.fit(matrix).predict(features)
    )
    assert expected[SALES].isna().any()
    assert_same_rows(
        linear.score_with_saved_model(spark, data_dir), expected, **TOLERANCES
    )


def test_walk_forward_backtest(spark, data_dir, unfilled):
    expected_parts = []
    for fold in range(1, 6):
        training, holdout = split_date_fold(unfilled, fold)
        prediction = PlainRidge.fit(training).predict(holdout)
        expected_parts.append(
            holdout[KEY].assign(
                fold=fold, weekly_sales=holdout[SALES], prediction=prediction
            )
        )
    assert_same_rows(
        linear.ridge_walk_forward_backtest(spark, data_dir),
        pd.concat(expected_parts),
        **TOLERANCES,
    )


def test_alpha_search(spark, data_dir, unfilled):
    metrics = [
        {
            "alpha_exponent": exponent,
            **compute_error_metrics(
                holdout[SALES],
                PlainRidge.fit(training, 10.0**exponent).predict(holdout),
            ),
        }
        for training, holdout in (
            split_date_fold(unfilled, fold) for fold in range(1, 6)
        )
        for exponent in range(-2, 7)
    ]
    means = pd.DataFrame(metrics).groupby("alpha_exponent").mean().add_prefix("mean_")
    expected = means.assign(
        is_best=means.index == means.mean_wmae.round(4).idxmin()
    ).reset_index()
    assert_same_rows(linear.ridge_alpha_search(spark, data_dir), expected, **TOLERANCES)


def test_group_ablation(spark, data_dir, unfilled):
    training, holdout = split_date_fold(unfilled, 5)
    rows = []
    for group, dropped_cols in {"none": [], **FEATURE_GROUPS}.items():
        input_cols = [name for name in MODEL_INPUTS if name not in dropped_cols]
        metrics = compute_error_metrics(
            holdout[SALES], PlainRidge.fit(training, inputs=input_cols).predict(holdout)
        )
        rows.append(
            {
                "dropped_group": group,
                "n_features": len(input_cols),
                "n_scored": len(holdout),
                **metrics,
            }
        )
    assert [row["n_features"] for row in rows] == [41, 32, 36, 38, 37, 39, 35, 35]
    assert_same_rows(
        linear.feature_group_ablation(spark, data_dir), pd.DataFrame(rows), **TOLERANCES
    )


def test_one_model_per_store(spark, data_dir, unfilled):
    training, holdout = split_date_fold(unfilled, 5)
    expected_parts = []
    for store, store_holdout in holdout.groupby("store"):
        store_training = training[training.store == store]
        prediction = (
            PlainRidge.fit(store_training).predict(store_holdout)
            if len(store_training)
            else float("nan")
        )
        expected_parts.append(
            store_holdout[KEY].assign(
                n_train=len(store_training),
                weekly_sales=store_holdout[SALES],
                prediction=prediction,
            )
        )
    assert_same_rows(
        linear.ridge_per_store(spark, data_dir), pd.concat(expected_parts), **TOLERANCES
    )

    matrix_df, is_training = holdout_matrix(read_inputs(spark, data_dir))
    models_with_large_stores = fit_store_models(
        matrix_df.where(is_training), one_task_rows=60
    )
    predictions_df = predict_by_store(
        matrix_df.where(~is_training), models_with_large_stores
    )
    assert_same_rows(
        predictions_df.select(*expected_parts[0].columns),
        pd.concat(expected_parts),
        **TOLERANCES,
    )


def test_recursive_forecast_uses_earlier_predictions_as_inputs(spark, data_dir, matrix):
    model = PlainRidge.fit(matrix)
    history = run_sql(data_dir, features_sql.FEATURE_TABLE).to_pandas()[[*KEY, SALES]]
    series_keys = history[SERIES].drop_duplicates()
    last_date = history[DATE].max()
    expected_parts = []
    for horizon in range(1, 14):
        keys = series_keys.assign(week_date=last_date + timedelta(weeks=horizon))
        features = brute_force.build_future_inputs(data_dir, history, keys)
        expected_parts.append(
            features[SERIES].assign(
                horizon=horizon,
                week_date=features[DATE],
                prediction=model.predict(features),
            )
        )
        history = pd.concat(
            [history, features[KEY].assign(weekly_sales=expected_parts[-1].prediction)]
        )
    assert_same_rows(
        linear.recursive_forecast(spark, data_dir),
        pd.concat(expected_parts),
        **TOLERANCES,
    )


def test_streaming_updates_refresh_next_week_forecast(spark, data_dir, matrix):
    history = run_sql(data_dir, updates_sql.MERGED_HISTORY).to_pandas()
    updated_series = history.merge(
        history.loc[history.update_id.notna(), SERIES].drop_duplicates()
    )
    keys = (
        updated_series.groupby(SERIES)[DATE].max() + timedelta(weeks=1)
    ).reset_index()
    features = brute_force.build_future_inputs(data_dir, history, keys)
    expected = features[KEY].assign(prediction=PlainRidge.fit(matrix).predict(features))
    assert_same_rows(
        streams.stream_score_updates(spark, data_dir), expected, **TOLERANCES
    )


def test_feature_group_effects_sum_to_forecast(spark, data_dir, matrix):
    model = PlainRidge.fit(matrix)
    next_week_inputs = run_sql(data_dir, features_sql.NEXT_WEEK_INPUTS).to_pandas()
    imputed = next_week_inputs[MODEL_INPUTS].astype(float).fillna(model.fill)
    effects = (imputed - model.center) / model.scale * model.coefficients
    group_effects = {
        f"{group}_effect": effects[list(names)].sum(axis=1)
        for group, names in INPUT_GROUPS.items()
    }
    expected = next_week_inputs[KEY].assign(
        base_sales=model.intercept,
        **group_effects,
        prediction=model.predict(next_week_inputs),
    )
    assert sorted(name for names in INPUT_GROUPS.values() for name in names) == sorted(
        MODEL_INPUTS
    )
    assert_same_rows(linear.explain_forecasts(spark, data_dir), expected, **TOLERANCES)
