"""Tests for the Spark jobs that boosting submits and the histograms its tasks return."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np

from panelcast.columns import SALES
from panelcast.models.boosting import TreeSettings
from panelcast.models.folded import FoldedMatrix
from panelcast.models.forest import Forest
from panelcast.models.histograms import Block
from panelcast.models.trees import BoostedTrees
from panelcast.operators.folds import Folds
from tests.support import settings


def test_folds_share_one_job_per_tree_level_and_clean_up_checkpoints(spark):
    df = spark.range(900).selectExpr("id", "id % 30 AS x", f"sin(id % 30) AS {SALES}")
    matrix = FoldedMatrix(df, Folds(("id",), ((300,), (600,))))
    sc = spark.sparkContext

    def count_fit_jobs(n_trees: int) -> int:
        sc.setLocalProperty("spark.jobGroup.id", f"{n_trees} trees")
        try:
            BoostedTrees(
                TreeSettings(n_trees, max_depth=2, keep_missing=True), ["x"]
            ).fit_folds(matrix, [0, 1, 2])
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(f"{n_trees} trees"))

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        baseline_jobs = count_fit_jobs(2)
        checkpoint_dir = Path(urlparse(sc.getCheckpointDir()).path)
        checkpoints = set(checkpoint_dir.glob("rdd-*"))
        assert count_fit_jobs(7) - baseline_jobs == 5 * 2
    assert set(checkpoint_dir.glob("rdd-*")) == checkpoints


def test_bundled_feature_histograms_match_bincount():
    rng = np.random.default_rng(5)
    binned = rng.integers(6, size=(7, 20_000)).astype(np.int16)
    labels = rng.normal(size=20_000)
    block = Block.of(0, -3, 6, binned, labels).redrawn(0.8, 42)
    assert len(block.codes) == 3

    tree = Forest.without_splits(1, 2)
    tree.columns[0, 0], tree.cuts[0, 0] = 4, 1
    right_mask = block.drawn & (binned[4] > 1) & (binned[4] < 5)
    ((counts, sums),) = block.histograms(tree, 1, [1])
    np.testing.assert_array_equal(
        counts, [np.bincount(bins, minlength=6) for bins in binned[:, right_mask]]
    )
    np.testing.assert_allclose(
        sums,
        [np.bincount(bins, labels[right_mask], 6) for bins in binned[:, right_mask]],
    )


def test_leaf_assignment_tolerates_float_rounding_error(spark):
    df = spark.range(100).selectExpr(
        "IF(id < 50, 0.3D, 0.7D) AS x", f"IF(id < 50, 0D, 8D) AS {SALES}"
    )
    model = BoostedTrees(TreeSettings(1, max_depth=1, keep_missing=True), ["x"]).fit(df)
    assert model.transform(spark.sql("SELECT 0.1D + 0.2D AS x")).first().prediction == 0
