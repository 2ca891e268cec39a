"""Tests for boosted trees: splits against brute-force search, leaves against sequential boosting, and accuracy."""

import csv
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor

from panelcast.columns import PREDICTION, SALES
from panelcast.models import trees as tree_models
from panelcast.models.boosting import TreeSettings
from panelcast.models.folded import FoldedMatrix
from panelcast.models.persistence import load_model, save_model
from panelcast.models.trees import GBM, GBM_WIDE, BoostedTrees
from panelcast.operators.folds import Folds
from tests import brute_force

FEATURE_COLUMNS = ["level", "season", "sparse", "rare", "constant", "empty"]
NO_SUBSAMPLING_SETTINGS = TreeSettings(
    n_estimators=23, max_depth=3, learning_rate=0.12, row_share=1.0, min_leaf_rows=15
)


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    """Generate sales that depend on a long-tailed level, a rare flag, and whether a feature is missing."""
    rng, n_rows = np.random.default_rng(3), 6000
    level = rng.lognormal(3, 1, n_rows)
    season = rng.integers(1, 13, n_rows)
    is_missing = rng.random(n_rows) < 0.2
    rare_flag = (rng.random(n_rows) < 0.01).astype(int)
    return pd.DataFrame(
        {
            "id": np.arange(n_rows),
            "level": level,
            "season": season,
            "sparse": np.where(is_missing, np.nan, rng.normal(size=n_rows)),
            "rare": rare_flag,
            "constant": 7.0,
            "empty": np.nan,
            SALES: level * (1 + (season > 10))
            + 60 * is_missing
            + 200 * rare_flag
            + rng.normal(0, 3, n_rows),
        }
    )


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(pa.Table.from_pandas(rows))


@pytest.fixture(scope="module")
def model(table):
    return BoostedTrees(
        replace(NO_SUBSAMPLING_SETTINGS, keep_missing=True), FEATURE_COLUMNS
    ).fit(table.where("id < 5000"))


def collect_predictions(model, table) -> np.ndarray:
    return (
        model.transform(table)
        .orderBy("id")
        .select(PREDICTION)
        .toArrow()[PREDICTION]
        .to_numpy()
    )


def squared_error(residuals) -> float:
    return (
        float(np.square(residuals - np.mean(residuals)).sum())
        if len(residuals)
        else 0.0
    )


def test_leaf_values_and_gains_match_sequential_boosting(spark, rows, table, model):
    train_pdf = rows[:5000]
    splits = model.splits(spark).toPandas()
    expected = np.full(len(train_pdf), train_pdf[SALES].mean())
    assert splits.tree.nunique() == NO_SUBSAMPLING_SETTINGS.n_estimators
    for tree_index, tree_splits in splits.groupby("tree"):
        residuals = train_pdf[SALES] - expected
        node_ids = np.zeros(len(train_pdf), int)
        splits_by_node = {split.node: split for split in tree_splits.itertuples()}
        for parent_id in range(2**NO_SUBSAMPLING_SETTINGS.max_depth - 1):
            node_mask = node_ids == parent_id
            right_mask = False
            if split := splits_by_node.get(parent_id):
                feature_values = train_pdf[split.feature]
                right_mask = np.where(
                    feature_values.isna(),
                    split.missing_right,
                    feature_values > split.threshold,
                )
                child_residuals = (
                    residuals[node_mask & right_mask],
                    residuals[node_mask & ~right_mask],
                )
                assert (
                    min(map(len, child_residuals))
                    >= NO_SUBSAMPLING_SETTINGS.min_leaf_rows
                )
                gain = squared_error(residuals[node_mask]) - sum(
                    map(squared_error, child_residuals)
                )
                assert split.gain == pytest.approx(gain, rel=1e-4, abs=1e-3)
            node_ids = np.where(node_mask, 2 * parent_id + 1 + right_mask, node_ids)
        expected += (
            NO_SUBSAMPLING_SETTINGS.learning_rate if tree_index else 1
        ) * residuals.groupby(node_ids).transform("mean").to_numpy()
    np.testing.assert_allclose(
        collect_predictions(model, table)[:5000], expected, atol=1e-3
    )


def test_each_stump_selects_best_split_for_current_residuals(spark):
    rng = np.random.default_rng(0)
    feature_columns = [f"x{n}" for n in range(10)]
    features = pd.DataFrame(rng.integers(4, size=(2000, 10)), columns=feature_columns)
    residuals = features @ np.linspace(10, 10.09, 10)
    df = spark.createDataFrame(
        pa.Table.from_pandas(features.assign(**{SALES: residuals}))
    )
    stumps = (
        BoostedTrees(TreeSettings(10, max_depth=1, row_share=1.0), feature_columns)
        .fit(df)
        .splits(spark)
        .collect()
    )
    for stump in stumps:
        split_masks = {
            (name, threshold): features[name] > threshold
            for name in feature_columns
            for threshold in range(3)
        }
        best_split = min(
            split_masks,
            key=lambda split: sum(
                squared_error(group)
                for _, group in residuals.groupby(split_masks[split])
            ),
        )
        assert (stump.feature, stump.threshold) == best_split
        residuals -= (0.05 if stump.tree else 1) * residuals.groupby(
            split_masks[best_split]
        ).transform("mean")
    assert len({stump.feature for stump in stumps}) > 5


def test_predictions_are_invariant_to_large_feature_offset(table):
    shifted_df = table.withColumns(
        {name: table[name] + 1_000_000 for name in FEATURE_COLUMNS}
    )
    booster = BoostedTrees(TreeSettings(n_estimators=5, max_depth=3), FEATURE_COLUMNS)
    np.testing.assert_allclose(
        collect_predictions(booster.fit(shifted_df), shifted_df),
        collect_predictions(booster.fit(table), table),
    )


def test_holdout_rmse_is_no_worse_than_mllib(rows, table, model):
    """Fill nulls with an out-of-range sentinel so that MLlib can also distinguish missing values."""
    filled_df = table.fillna(-99.0)
    gbt = GBTRegressor(
        labelCol=SALES,
        maxIter=23,
        maxDepth=3,
        stepSize=0.06,
        minInstancesPerNode=15,
        maxBins=64,
    )
    mllib_pipeline = Pipeline(
        stages=[VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features"), gbt]
    )
    predictions = collect_predictions(model, table)
    mllib_predictions = collect_predictions(
        mllib_pipeline.fit(filled_df.where("id < 5000").coalesce(1)), filled_df
    )
    actual = rows[SALES][5000:]
    assert (
        brute_force.compute_error_metrics(actual, predictions[5000:])["rmse"]
        <= brute_force.compute_error_metrics(actual, mllib_predictions[5000:])["rmse"]
    )


def test_save_and_load_preserves_predictions(spark, table, model, tmp_path):
    save_model(spark, model, f"{tmp_path}/model")
    assert np.array_equal(
        collect_predictions(load_model(spark, f"{tmp_path}/model"), table),
        collect_predictions(model, table),
    )


def test_final_staged_error_matches_full_model_error(rows, table, model):
    error_curve = model.staged_errors(table).orderBy("n_trees").toPandas()
    assert error_curve.n_trees.tolist() == list(range(1, 24))
    assert set(error_curve.n_rows) == {len(rows)}
    assert error_curve.rmse.iloc[-1] == pytest.approx(
        brute_force.compute_error_metrics(
            rows[SALES], collect_predictions(model, table)
        )["rmse"]
    )


def test_fit_depends_only_on_training_rows_and_seed(table):
    subsampling_settings = TreeSettings(n_estimators=6, max_depth=2, input_share=0.8)
    fold_models = BoostedTrees(subsampling_settings, FEATURE_COLUMNS).fit_folds(
        FoldedMatrix(table, Folds(("id",), ((2000,), (4000,)))), [1, 2]
    )
    train_df = table.where("id < 2000").repartition(3)
    standalone_model, reseeded_model = (
        BoostedTrees(replace(subsampling_settings, seed=seed), FEATURE_COLUMNS).fit(
            train_df
        )
        for seed in (42, 43)
    )
    np.testing.assert_allclose(
        collect_predictions(fold_models[1], table),
        collect_predictions(standalone_model, table),
        rtol=1e-13,
    )
    assert not np.allclose(
        collect_predictions(standalone_model, table),
        collect_predictions(reseeded_model, table),
        rtol=1e-6,
    )


def test_multi_task_fit_matches_single_task_fit(table, monkeypatch):
    booster = BoostedTrees(
        replace(NO_SUBSAMPLING_SETTINGS, n_estimators=2), FEATURE_COLUMNS
    )
    single_task_predictions = collect_predictions(booster.fit(table), table)
    monkeypatch.setattr(tree_models, "_MAX_TASK_ROWS", 300)
    np.testing.assert_allclose(
        collect_predictions(booster.fit(table), table),
        single_task_predictions,
        rtol=1e-12,
    )


def test_rejects_empty_input_and_invalid_settings(table):
    with pytest.raises(ValueError, match="no rows"):
        BoostedTrees(GBM_WIDE, FEATURE_COLUMNS).fit(table.limit(0))
    for invalid_setting in (
        {"n_estimators": 0},
        {"max_depth": 11},
        {"row_share": 0},
        {"max_bins": 256},
    ):
        with pytest.raises(ValueError, match=next(iter(invalid_setting))):
            replace(GBM, **invalid_setting)
