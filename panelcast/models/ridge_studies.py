"""Compare variants of the ridge model using a single fit and a single scoring pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.columns import SALES
from panelcast.functions.metrics import (
    METRIC_NAMES,
    SUMMARY_DECIMALS,
    error_metrics,
    ranking_score,
    round_half_even,
)
from panelcast.models.folded import FoldedMatrix
from panelcast.models.ridge import RidgeModel, predict_variants, build_ridge_problems
from panelcast.operators.features import FEATURE_GROUPS, MODEL_INPUTS

ALPHA_EXPONENTS = range(-2, 7)


def search_alpha(
    matrix: FoldedMatrix,
    exponents: Sequence[int] = ALPHA_EXPONENTS,
    inputs: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Average the fold errors for each penalty ``10 ** exponent`` and flag the best. Ties go to the lowest penalty."""
    problems = build_ridge_problems(matrix, inputs, matrix.folds.numbers)
    variants = {
        fold: [problem.solve(10.0**exponent) for exponent in exponents]
        for fold, problem in problems.items()
    }
    rank_window = Window.orderBy(
        ranking_score(round_half_even(F.col("mean_wmae"), SUMMARY_DECIMALS)),
        "alpha_exponent",
    )
    return (
        _score_variants(matrix, variants)
        .groupBy(F.lit(list(exponents))[F.col("variant")].alias("alpha_exponent"))
        .agg(*(F.avg(name).alias(f"mean_{name}") for name in METRIC_NAMES))
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )


def ablate_groups(
    matrix: FoldedMatrix,
    fold: int,
    groups: Mapping[str, Sequence[str]] = FEATURE_GROUPS,
    inputs: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Return one fold's errors with all inputs (``dropped_group`` is "none") and with each group dropped in turn."""
    problem = build_ridge_problems(matrix, inputs, [fold])[fold]
    models = {
        name: problem.solve(without=dropped)
        for name, dropped in {"none": (), **groups}.items()
    }
    variant = F.col("variant")
    return _score_variants(matrix, {fold: list(models.values())}).select(
        F.lit(list(models))[variant].alias("dropped_group"),
        F.lit([len(model.getInputCols()) for model in models.values()])[variant].alias(
            "n_features"
        ),
        "n_scored",
        *METRIC_NAMES,
    )


def _score_variants(
    matrix: FoldedMatrix, variants: Mapping[int, Sequence[RidgeModel]]
) -> DataFrame:
    """Compute error metrics for each fold's models, indexed by ``variant``, on that fold's rows."""
    predictions_df = predict_variants(matrix, variants, [SALES])
    return predictions_df.groupBy("fold", "variant").agg(
        F.count("*").alias("n_scored"), *error_metrics()
    )
