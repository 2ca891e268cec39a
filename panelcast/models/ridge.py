"""Ridge regression on median-imputed, standardized inputs, used as the linear baseline.

It minimizes the *sum* of squared errors plus ``alpha`` times the sum of squared coefficients, and
leaves the intercept unpenalized. The closed-form solution is computed from the moments of the training data.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import PREDICTION, SALES
from panelcast.models.cells import Chunk
from panelcast.models.folded import FoldedMatrix
from panelcast.models.moments import Moments
from panelcast.models.preparation import (
    FoldEstimator,
    HasLabelStats,
    HasScalingParams,
    sql_double,
)
from panelcast.operators.features import MODEL_INPUTS
from panelcast.operators.folds import REFIT
from panelcast.sources.tables import create_local_dataframe

ALPHA = 1.0


class RidgeModel(HasScalingParams, HasLabelStats):
    """A fitted linear model, including its preprocessing, that predicts with a single column expression."""

    coefficients = Param(
        Params._dummy(),
        "coefficients",
        "each standardized input's weight",
        TypeConverters.toListFloat,
    )
    intercept = Param(
        Params._dummy(), "intercept", "the mean training label", TypeConverters.toFloat
    )

    def prediction(self) -> Column:
        return F.expr(
            " + ".join(
                [
                    sql_double(self.getOrDefault(self.intercept)),
                    *self._effects().values(),
                ]
            )
        )

    def explain(
        self, df: DataFrame, groups: Mapping[str, Sequence[str]], keep: Sequence[str]
    ) -> DataFrame:
        """Return the ``keep`` columns, ``base_sales``, each feature group's contribution, and ``prediction``."""
        effects = self._effects()
        group_exprs = {
            group: " + ".join(effects[name] for name in names)
            for group, names in groups.items()
        }
        effect_cols = (
            F.expr(expr).alias(f"{group}_effect") for group, expr in group_exprs.items()
        )
        base_col = F.lit(self.getOrDefault(self.intercept)).alias("base_sales")
        return df.select(
            *keep, base_col, *effect_cols, self.prediction().alias(PREDICTION)
        )

    def terms(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Return the fill values, the centers, the weights of the centered inputs, and the intercept."""
        fill_values, centers, scales, coefficients = (
            np.array(values) for values in self._per_input()
        )
        return (
            fill_values,
            centers,
            coefficients / scales,
            self.getOrDefault(self.intercept),
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per input with its preprocessing parameters and coefficient, plus an intercept row."""
        intercept = ("intercept", None, None, None, self.getOrDefault(self.intercept))
        schema = "feature string, fill_value double, center_value double, scale_value double, coefficient double"
        return create_local_dataframe(
            spark,
            [*zip(self.getInputCols(), *self._per_input(), strict=True), intercept],
            schema,
        )

    def _effects(self) -> dict[str, str]:
        """Return a SQL expression for each input's contribution to the prediction, relative to the intercept."""
        _, _, weights, _ = self.terms()
        inputs = zip(self.getInputCols(), self._centered(), weights, strict=True)
        return {name: f"{expr} * {sql_double(weight)}" for name, expr, weight in inputs}

    def _per_input(self) -> list[list[float]]:
        return [
            self.getOrDefault(param)
            for param in (self.fillValues, self.centers, self.scales, self.coefficients)
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(PREDICTION, self.prediction())


@dataclass(frozen=True)
class RidgeProblem:
    """The moments of one training set, with the inputs first and the label last. Solving requires no data scan."""

    inputs: Sequence[str]
    moments: Moments

    def solve(self, alpha: float = ALPHA, without: Sequence[str] = ()) -> RidgeModel:
        """Fit a model with penalty ``alpha``, excluding the inputs named in ``without``."""
        if alpha <= 0:
            raise ValueError(f"The penalty must be positive, not {alpha}.")
        input_indices = [
            index for index, name in enumerate(self.inputs) if name not in without
        ]
        moments = self.moments.take([*input_indices, len(self.inputs)])
        return RidgeModel(
            inputCols=[self.inputs[index] for index in input_indices],
            fillValues=moments.fill[:-1],
            centers=moments.center[:-1],
            scales=moments.scale[:-1],
            coefficients=moments.ridge_coefficients(alpha),
            intercept=moments.center[-1],
            trainingRows=moments.n_rows,
            trainingMean=moments.center[-1],
        )


def build_ridge_problems(
    matrix: FoldedMatrix, inputs: Sequence[str], folds: Sequence[int]
) -> dict[int, RidgeProblem]:
    return {
        fold: RidgeProblem(inputs, stats)
        for fold, stats in matrix.filled_moments([*inputs, SALES], folds).items()
    }


class Ridge(FoldEstimator):
    """Fits a :class:`RidgeModel` to labelled rows."""

    alpha = Param(
        Params._dummy(), "alpha", "the weight of the penalty", TypeConverters.toFloat
    )

    def __init__(self, inputs: Sequence[str] = MODEL_INPUTS, alpha: float = ALPHA):
        super().__init__(inputs)
        self._set(alpha=alpha)

    def settings(self) -> dict[str, object]:
        return {"alpha": self.getOrDefault(self.alpha), "imputer_strategy": "median"}

    def fit_folds(
        self, matrix: FoldedMatrix, folds: Sequence[int]
    ) -> dict[int, RidgeModel]:
        problems = build_ridge_problems(matrix, self.getInputCols(), folds)
        return {
            fold: problem.solve(self.getOrDefault(self.alpha))
            for fold, problem in problems.items()
        }


def predict_variants(
    matrix: FoldedMatrix,
    variants: Mapping[int, Sequence[RidgeModel]],
    keep: Sequence[str],
) -> DataFrame:
    """Predict each fold's rows with each of that fold's models, in one scan of the matrix.

    Returns the ``keep`` columns, ``fold``, ``variant`` (the model's index in its list) and ``prediction``.
    Uses NumPy because column expressions for dozens of models would exceed the JVM's compilation size limit.
    """
    # Group models with identical inputs and preprocessing (e.g. differing only in penalty) to preprocess once.
    scorers: dict[tuple, list[tuple]] = {}
    for fold, models in variants.items():
        for variant, model in enumerate(models):
            fill_values, centers, weights, intercept = model.terms()
            preprocessing_key = map(
                tuple,
                (matrix.columns_of(model.getInputCols(), fold), fill_values, centers),
            )
            scorers.setdefault((fold, *preprocessing_key), []).append(
                (variant, weights, intercept)
            )
    keep = list(keep)
    input_cols = sorted({name for _, columns, *_ in scorers for name in columns})
    output_cols = [*keep, "fold", "variant", PREDICTION]

    def predict(chunks: Iterator[Chunk]) -> Iterator[pa.RecordBatch]:
        for blocks, features, passthrough in chunks:
            for (fold, columns, fill_values, centers), models in scorers.items():
                row_indices = np.flatnonzero((fold == REFIT) | (blocks == fold))
                if not len(row_indices):
                    continue
                inputs = _centered(
                    [features[input_cols.index(name)] for name in columns],
                    row_indices,
                    fill_values,
                    centers,
                )
                fold_passthrough = [column.take(row_indices) for column in passthrough]
                for variant, weights, intercept in models:
                    ids = [
                        np.full(len(row_indices), value, np.int32)
                        for value in (fold, variant)
                    ]
                    yield pa.record_batch(
                        [*fold_passthrough, *ids, weights @ inputs + intercept],
                        names=output_cols,
                    )

    schema = f"{matrix.rows.select(keep).schema.toDDL()}, fold int, variant int, {PREDICTION} double"
    return matrix.scan(scored=list(variants))(input_cols, predict, schema, keep)


def _centered(
    features: list[np.ndarray],
    row_indices: np.ndarray,
    fill_values: Sequence[float],
    centers: Sequence[float],
) -> np.ndarray:
    """Impute and center the selected rows, one feature at a time for CPU cache locality."""
    inputs = np.empty((len(features), len(row_indices)))
    for centered, values, fill_value, center in zip(
        inputs, features, fill_values, centers, strict=True
    ):
        np.subtract(
            values if len(row_indices) == len(values) else values.take(row_indices),
            center,
            out=centered,
        )
        centered[np.isnan(centered)] = fill_value - center
    return inputs
