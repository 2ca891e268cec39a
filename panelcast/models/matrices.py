"""Build the materialized matrices used for model training."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import COVARIATES, SERIES_STATS
from panelcast.models.folded import FoldedMatrix, fold_column
from panelcast.models.packed import PackedRows
from panelcast.operators.features import (
    MODEL_INPUTS,
    feature_table,
    fill_missing,
    numeric_features,
    series_medians,
    stored_series,
    training_matrix,
    unfilled_features,
)
from panelcast.operators.folds import (
    N_SPLITS,
    REFIT,
    earlier_than,
    folds_by_date,
    folds_by_position,
    holdout_start,
)
from panelcast.operators.series import labelled
from panelcast.sources.sinks import COMPACT_WRITE_OPTIONS
from panelcast.sources.stored_table import StoredTable
from panelcast.sources.tables import SalesInputs


def write_training_matrix(inputs: SalesInputs, path: str) -> DataFrame:
    """Write the training matrix under ``path``, followed by its row and feature counts, and return the matrix."""
    spark = inputs.sales.sparkSession
    df = StoredTable(spark, f"{path}/matrix", options=COMPACT_WRITE_OPTIONS).replace(
        training_matrix(feature_table(inputs))
    )
    shape_df = df.agg(
        F.count("*").alias("n_samples"), F.lit(len(MODEL_INPUTS)).alias("n_features")
    )
    StoredTable(spark, f"{path}/shape").replace(shape_df)
    return df


def read_training_matrix(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the matrix written by :func:`write_training_matrix`, or return None if the write did not complete."""
    return (
        StoredTable(spark, f"{path}/matrix").read()
        if StoredTable(spark, f"{path}/shape").exists()
        else None
    )


def stored_features(inputs: SalesInputs) -> tuple[DataFrame, dict[str, float]]:
    """Return the numeric features of all rows, labelled or not, and the medians used to impute economic features.

    Only the series are materialized. Each scan derives the features it needs from them without a shuffle.
    """
    packed = packed_features(inputs, as_bytes=())
    return feature_rows(packed), dict(packed.fill)


def packed_features(
    inputs: SalesInputs, as_bytes: Sequence[str] = COVARIATES
) -> PackedRows:
    """Return the materialized series with the medians used to impute economic features."""
    unimputed = PackedRows(stored_series(inputs, as_bytes=as_bytes))
    return replace(unimputed, fill=series_medians(unimputed.series))


def feature_rows(packed: PackedRows) -> DataFrame:
    """Return the numeric features for every row of the series, labelled or not."""
    return fill_missing(numeric_features(unfilled_features(packed.series)), packed.fill)


def whole_matrix(packed: PackedRows) -> FoldedMatrix:
    """Build the training matrix without folds."""
    return FoldedMatrix(labelled(feature_rows(packed)), packed=packed)


def stored_matrix(inputs: SalesInputs) -> DataFrame:
    """Build the training matrix from materialized series, for jobs that scan it repeatedly."""
    features_df, _ = stored_features(inputs)
    return labelled(features_df)


def positional_matrix(inputs: SalesInputs, n_splits: int = N_SPLITS) -> FoldedMatrix:
    """Build the training matrix with folds split by row position."""
    matrix = whole_matrix(packed_features(inputs))
    return replace(matrix, folds=folds_by_position(matrix.rows, n_splits))


def walk_forward_matrix(
    inputs: SalesInputs,
    n_splits: int = N_SPLITS,
    only_folds: Sequence[int] | None = None,
    as_bytes: Sequence[str] = COVARIATES,
) -> FoldedMatrix:
    """Build the training matrix with folds split by date and no look-ahead leakage.

    Each fold computes its series statistics from its own training dates, and nulls in economic features are left
    to be imputed with the fold's medians. If ``as_bytes`` is empty, reading the rows needs no Python workers.
    """
    folds = folds_by_date(labelled(inputs.sales), n_splits)
    stat_cutoffs = {
        tuple(fold_column(name, fold) for name in SERIES_STATS): (
            None if fold == REFIT else folds.starts[fold - 1][0]
        )
        for fold in only_folds or folds.numbers
    }
    packed = PackedRows(stored_series(inputs, stat_cutoffs, as_bytes))
    return FoldedMatrix(unfilled_matrix(packed.series), folds, packed)


def holdout_matrix(inputs: SalesInputs) -> tuple[DataFrame, Column]:
    """Return the matrix for the last walk-forward fold and the predicate that selects its training rows.

    The remaining rows form the holdout set, which is empty if there are fewer than six dates.
    """
    series_df, is_training = holdout_series(inputs)
    return unfilled_matrix(series_df), is_training


def holdout_series(inputs: SalesInputs) -> tuple[DataFrame, Column]:
    """Like :func:`holdout_matrix`, but keep the series packed, for jobs that need to shuffle them."""
    start = holdout_start(labelled(inputs.sales))
    return stored_series(inputs, {tuple(SERIES_STATS): start}), earlier_than(start)


def unfilled_matrix(series_df: DataFrame) -> DataFrame:
    """Build the training matrix from materialized series, leaving economic features for the model to median-impute."""
    return training_matrix(unfilled_features(series_df))
