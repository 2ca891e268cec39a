"""A ``pyspark.ml`` estimator and model for gradient-boosted regression trees."""

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from panelcast.columns import DATE, PREDICTION, SALES
from panelcast.models.boosting import TreeSettings, fit_boosted_forests
from panelcast.models.cells import Chunk, Scan, fill_nan, to_feature_array, make_scan
from panelcast.models.folded import FoldedMatrix, LabelStats
from panelcast.models.forest import LAST_BIN, Forest, with_missing_low_and_high
from panelcast.models.preparation import (
    HasImputationParams,
    FoldEstimator,
    HasLabelStats,
)
from panelcast.operators.features import MODEL_INPUTS
from panelcast.operators.reshape import as_array
from panelcast.session import run_in_parallel

GBM = TreeSettings(n_estimators=300, max_depth=5)
GBM_WIDE = TreeSettings(
    n_estimators=500,
    max_depth=6,
    input_share=0.8,
    min_leaf_rows=20,
    keep_missing=True,
    importance="splits",
)

# Below this row count, task startup and shuffle overhead outweigh the computation.
_MIN_TASK_ROWS = 25_000
# A task holds all its binned rows in memory while packing them, at about 100 bytes per row.
_MAX_TASK_ROWS = 1_000_000
_ROUNDING_TOLERANCE = 1e-13


class BoostedTreesModel(HasImputationParams, HasLabelStats):
    """Fitted trees and their preprocessing. A NaN fill value leaves that input's nulls for the trees to handle."""

    start = Param(
        Params._dummy(),
        "start",
        "the prediction before any tree",
        TypeConverters.toFloat,
    )
    numTrees = Param(
        Params._dummy(), "numTrees", "the number of trees", TypeConverters.toInt
    )
    nodes = Param(
        Params._dummy(),
        "nodes",
        "the arrays of the forest, flattened",
        TypeConverters.toList,
    )

    def forest(self) -> Forest:
        return Forest.of_lists(
            self.getOrDefault(self.numTrees), self.getOrDefault(self.nodes)
        )

    def prediction(self) -> Column:
        base_score = self.getOrDefault(self.start)
        predict_per_tree = self._steps()

        @F.arrow_udf("double")
        def predict(inputs: pa.Array) -> pa.Array:
            return pa.array(sum(predict_per_tree(to_feature_array(inputs)), base_score))

        return predict(as_array(self.getInputCols()))

    def predictions(self, scan: Scan, keep: StructType) -> DataFrame:
        """Return the ``keep`` columns and ``prediction`` for the scanned rows."""
        base_score = self.getOrDefault(self.start)
        predict_per_tree = self._steps()
        names = [*keep.names, PREDICTION]

        def predict(chunks: Iterator[Chunk]) -> Iterator[pa.RecordBatch]:
            for _, features, passthrough in chunks:
                yield pa.record_batch(
                    [*passthrough, sum(predict_per_tree(features), base_score)],
                    names=names,
                )

        schema = StructType([*keep, StructField(PREDICTION, DoubleType())])
        return scan(self.getInputCols(), predict, schema.toDDL(), keep.names)

    def staged_errors(self, source: DataFrame | Scan) -> DataFrame:
        """Compute ``rmse`` and ``n_rows`` after each boosting iteration (``n_trees``) in a single scan."""
        base_score = self.getOrDefault(self.start)
        predict_per_tree = self._steps()

        def sum_squared_errors(chunks: Iterator[Chunk]) -> Iterator[pa.RecordBatch]:
            for _, data, _ in chunks:
                residuals = data[-1] - base_score
                sse = [
                    np.square(residuals - tree_sum).sum()
                    for tree_sum in accumulate(predict_per_tree(data[:-1]))
                ]
                yield pa.record_batch({"n_rows": [len(residuals)], "squares": [sse]})

        scan = make_scan(source) if isinstance(source, DataFrame) else source
        return (
            scan(
                [*self.getInputCols(), SALES],
                sum_squared_errors,
                "n_rows bigint, squares array<double>",
            )
            .select("n_rows", F.posexplode("squares").alias("tree", "squares"))
            .groupBy((F.col("tree") + 1).alias("n_trees"))
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.sqrt(F.sum("squares") / F.sum("n_rows")).alias("rmse"),
            )
        )

    def splits(self, spark: SparkSession) -> DataFrame:
        """Return one row per split: ``tree``, ``node``, ``feature``, ``threshold``, ``missing_right`` and ``gain``."""
        forest = self.forest()
        names = np.array(self.getInputCols())
        tree, node = np.nonzero(forest.cuts < np.inf)
        missing_right, input_indices = np.divmod(forest.columns[tree, node], len(names))
        splits = {
            "tree": tree,
            "node": node,
            "feature": pa.array(names[input_indices], pa.string()),
            "threshold": forest.cuts[tree, node],
            "missing_right": missing_right > 0,
            "gain": forest.gains[tree, node],
        }
        return spark.createDataFrame(pa.table(splits))

    def _steps(self) -> Callable[[np.ndarray], Iterator[np.ndarray]]:
        """Return an executor-side function that yields each tree's contribution to the predictions for a batch."""
        forest = self.forest()
        fill_values = self.getOrDefault(self.fillValues)
        return lambda cells: forest.steps(
            with_missing_low_and_high(fill_nan(cells, fill_values))
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(PREDICTION, self.prediction())


class _Binning(NamedTuple):
    """Fill values and bin edges for one fit. Bin b of an input covers the interval (edge b - 1, edge b]."""

    fill: list[float]
    edges: np.ndarray
    missing_bin: int

    def encode(self, cells: np.ndarray) -> pa.ListArray:
        """Convert a batch of feature values to a list of bin indices per row."""
        cells = fill_nan(cells, self.fill)
        bins = np.array(
            list(map(np.searchsorted, self.edges[:, : self.missing_bin - 1], cells)),
            np.int16,
        )
        bins[np.isnan(cells)] = self.missing_bin
        return pa.FixedSizeListArray.from_arrays(bins.T.ravel(), len(bins)).cast(
            pa.list_(pa.int16())
        )

    def decode(self, forest: Forest) -> Forest:
        """Convert the forest's split thresholds from bin indices to feature values."""
        return forest._replace(
            cuts=self.edges[forest.columns % len(self.edges), forest.cuts]
        )


class BoostedTrees(FoldEstimator):
    """Fits a :class:`BoostedTreesModel` to labelled rows; see :mod:`panelcast.models.boosting` for the algorithm."""

    def __init__(
        self, tree_settings: TreeSettings, inputs: Sequence[str] = MODEL_INPUTS
    ):
        super().__init__(inputs)
        self.trees = tree_settings

    def settings(self) -> dict[str, object]:
        return {
            **asdict(self.trees),
            "imputer_strategy": "none" if self.trees.keep_missing else "median",
        }

    def fit_folds(
        self, matrix: FoldedMatrix, folds: Sequence[int]
    ) -> dict[int, BoostedTreesModel]:
        """Fit one model per fold, sharing the binning and median scans and the training jobs across folds."""
        label_stats = matrix.training_labels(folds)
        binnings = self._learn_binnings(matrix, folds)
        binned_dfs = [
            self._binned(matrix, fold, binnings[fold], label_stats[fold])
            for fold in folds
        ]
        forests = fit_boosted_forests(
            binned_dfs, [label_stats[fold].n_rows for fold in folds], self.trees
        )
        return {
            fold: BoostedTreesModel(
                inputCols=self.getInputCols(),
                fillValues=binnings[fold].fill,
                start=label_stats[fold].offset,
                numTrees=self.trees.n_estimators,
                nodes=binnings[fold].decode(forest).to_lists(),
                trainingRows=label_stats[fold].n_rows,
                trainingMean=label_stats[fold].mean,
            )
            for fold, forest in zip(folds, forests, strict=True)
        }

    def _learn_binnings(
        self, matrix: FoldedMatrix, folds: Sequence[int]
    ) -> dict[int, _Binning]:
        inputs = self.getInputCols()
        make_nan_fill_values = partial(dict.fromkeys, folds, [math.nan] * len(inputs))
        upper_bounds, fill_values_by_fold = run_in_parallel(
            matrix.rows.sparkSession,
            [
                partial(matrix.range_tops, inputs, folds, self.trees.max_bins - 1),
                (
                    make_nan_fill_values
                    if self.trees.keep_missing
                    else partial(matrix.medians, inputs, folds)
                ),
            ],
        )
        binnings = {}
        for fold, fill_values in fill_values_by_fold.items():
            # The last value bin has no upper bound. A split above it separates missing values from all others.
            padded = (
                [-np.inf, *bounds[:-1], *[sys.float_info.max] * LAST_BIN]
                for bounds in upper_bounds[fold]
            )
            edges = np.array([[*bounds[:LAST_BIN], np.inf] for bounds in padded])
            # Edges are training values. Add a tolerance so that rounding cannot push a recomputed value past its edge.
            is_fractional = edges != np.floor(edges)
            edges[is_fractional] += np.abs(edges[is_fractional]) * _ROUNDING_TOLERANCE
            binnings[fold] = _Binning(fill_values, edges, self.trees.missing_bin)
        return binnings

    def _binned(
        self, matrix: FoldedMatrix, fold: int, binning: _Binning, labels: LabelStats
    ) -> DataFrame:
        date_dtypes = {
            name: dtype for name, dtype in matrix.rows.dtypes if name == DATE
        }
        dtypes = {"label": "double", "bins": "array<smallint>", **date_dtypes}

        def encode(chunks: Iterator[Chunk]) -> Iterator[pa.RecordBatch]:
            for _, data, dates in chunks:
                yield pa.record_batch(
                    [data[-1] - labels.offset, binning.encode(data[:-1]), *dates],
                    names=list(dtypes),
                )

        schema = ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items())
        binned_df = matrix.training_scan(fold)(
            [*self.getInputCols(), SALES], encode, schema, list(date_dtypes)
        )
        # Rows are sampled by position. Partition and sort by content hash so the trees do not depend on file layout.
        row_hash = F.xxhash64(*dtypes).alias("lot")
        n_cores = binned_df.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(
            min(n_cores, labels.n_rows // _MIN_TASK_ROWS),
            math.ceil(labels.n_rows / _MAX_TASK_ROWS),
        )
        return (
            binned_df.select("label", "bins", row_hash)
            .repartition(n_tasks, "lot")
            .sortWithinPartitions("lot")
        )


def learning_curve(
    model: BoostedTreesModel, training: DataFrame | Scan, holdout: DataFrame | Scan
) -> DataFrame:
    """Return the training and holdout RMSE after each boosting iteration, flagging the lowest holdout RMSE."""
    train_errors_df = model.staged_errors(training).toDF(
        "n_trees", "n_train", "train_rmse"
    )
    holdout_errors_df = model.staged_errors(holdout).toDF(
        "n_trees", "n_holdout", "holdout_rmse"
    )
    # An unpartitioned window is safe here because there is only one row per tree.
    is_best = F.row_number().over(Window.orderBy("holdout_rmse", "n_trees")) == 1
    return train_errors_df.join(holdout_errors_df, "n_trees").select(
        "n_trees",
        "n_train",
        "n_holdout",
        "train_rmse",
        "holdout_rmse",
        is_best.alias("is_best"),
    )
