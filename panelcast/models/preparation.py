"""Impute and scale model inputs using statistics learned from the training data."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.models.folded import FoldedMatrix
from panelcast.operators.folds import REFIT
from panelcast.operators.reshape import melt
from panelcast.operators.series import labelled
from panelcast.session import run_in_parallel
from panelcast.sources.tables import create_local_dataframe


class FoldEstimator(Estimator, HasInputCols):
    """An estimator that fits several folds at once, sharing scans of the matrix between them."""

    def __init__(self, inputs: Sequence[str]):
        super().__init__()
        self._set(inputCols=list(inputs))

    @abstractmethod
    def fit_folds(self, matrix: FoldedMatrix, folds: Sequence[int]) -> dict[int, Model]:
        """Fit one model per fold, using only that fold's training rows."""

    def fit_all(self, matrix: FoldedMatrix) -> Model:
        """Fit a model on all rows of the matrix."""
        return self.fit_folds(matrix, [REFIT])[REFIT]

    def _fit(self, dataset: DataFrame) -> Model:
        return self.fit_all(FoldedMatrix(labelled(dataset)))


class HasImputationParams(
    Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """A fitted stage with ordered input columns and their null fill values, persisted through its params."""

    fillValues = Param(
        Params._dummy(),
        "fillValues",
        "what replaces each input's nulls",
        TypeConverters.toListFloat,
    )

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _filled(self) -> list[str]:
        fill_values = zip(
            self.getInputCols(), self.getOrDefault(self.fillValues), strict=True
        )
        return [
            f"coalesce(double(`{name}`), {sql_double(fill_value)})"
            for name, fill_value in fill_values
        ]


class HasLabelStats(Params):
    """Mixin that stores the training label count and mean, avoiding an extra scan during scoring."""

    trainingRows = Param(
        Params._dummy(),
        "trainingRows",
        "the number of training rows",
        TypeConverters.toInt,
    )
    trainingMean = Param(
        Params._dummy(),
        "trainingMean",
        "the mean training label",
        TypeConverters.toFloat,
    )

    def training_labels(self) -> tuple[int, float]:
        return self.getOrDefault(self.trainingRows), self.getOrDefault(
            self.trainingMean
        )


class HasScalingParams(HasImputationParams):
    """A fitted stage that also stores the mean and standard deviation of each imputed input."""

    centers = Param(
        Params._dummy(),
        "centers",
        "each input's training mean",
        TypeConverters.toListFloat,
    )
    scales = Param(
        Params._dummy(), "scales", "each input's divisor", TypeConverters.toListFloat
    )

    def _centered(self) -> list[str]:
        centers = zip(self._filled(), self.getOrDefault(self.centers), strict=True)
        return [f"({expr} - {sql_double(center)})" for expr, center in centers]


class StandardizerModel(HasScalingParams):
    """Adds a standardized ``z_<input>`` column for each input."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        inputs = zip(
            self.getInputCols(),
            self._centered(),
            self.getOrDefault(self.scales),
            strict=True,
        )
        scaled_exprs = [
            f"{expr} / {sql_double(scale)} AS `z_{name}`"
            for name, expr, scale in inputs
        ]
        return dataset.selectExpr("*", *scaled_exprs)


class Standardizer(FoldEstimator):
    """Computes exact medians, then the mean and population standard deviation of the imputed inputs.

    Spark's ``Imputer`` does not interpolate the median, and ``StandardScaler`` uses the sample standard deviation.
    """

    def fit_folds(
        self, matrix: FoldedMatrix, folds: Sequence[int]
    ) -> dict[int, StandardizerModel]:
        inputs = self.getInputCols()
        return {
            fold: StandardizerModel(
                inputCols=inputs,
                fillValues=stats.fill,
                centers=stats.center,
                scales=stats.scale,
            )
            for fold, stats in matrix.filled_moments(inputs, folds).items()
        }


def summarize_imputation(matrix: FoldedMatrix, inputs: Sequence[str]) -> DataFrame:
    """Return the median fill value and the counts of imputed training and scored rows, per fold and input."""
    spark = matrix.rows.sparkSession
    folds = matrix.folds
    melted_df = melt(matrix.rows.withColumn("block", folds.block()), inputs, ["block"])
    null_counts_df = (
        melted_df.filter(F.isnull("value")).groupBy("block", "column_index").count()
    )
    medians, counts = run_in_parallel(
        spark, [lambda: matrix.medians(inputs, folds.numbers), null_counts_df.collect]
    )
    null_counts = {(block, index): count for block, index, count in counts}

    def count_nulls(blocks: Sequence[int], index: int) -> int:
        return sum(null_counts.get((block, index), 0) for block in blocks)

    rows = [
        (
            fold,
            name,
            medians[fold][index],
            count_nulls(range(fold), index),
            count_nulls([fold], index),
        )
        for fold in folds.numbers
        for index, name in enumerate(inputs)
    ]
    schema = "fold int, feature string, fill_value double, n_train_filled bigint, n_scored_filled bigint"
    return create_local_dataframe(spark, rows, schema)


def sql_double(value: float) -> str:
    """Format ``value`` as a SQL double expression without losing precision."""
    return f"double('{float(value)!r}')"
