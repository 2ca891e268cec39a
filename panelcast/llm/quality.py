"""Document quality scoring with a Bradley-Terry ranking model and a corpus quantile threshold.

A document's raw score (``merit``) is a weighted sum of its text features. The probability that one document
is preferred to another is the logistic function of their score difference. Pairwise preferences therefore
identify scores only up to an additive constant, so the threshold is chosen separately on the whole corpus.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.quality_features import text_features
from panelcast.llm.texts import make_text_udf
from panelcast.sources.tables import create_local_dataframe

# Knots at these training quantiles allow non-monotonic effects, so both extremes of a feature can be penalized.
_KNOT_QUANTILES = (0.2, 0.4, 0.6, 0.8)
# Scores are clipped and quantized, which bounds the histogram size and makes its quantiles exact.
_MAX_MERIT, _MERIT_STEP = 64.0, 2.0**-10


class Ranker(NamedTuple):
    """Piecewise linear scoring model with per-feature knots and one weight per segment."""

    knots: np.ndarray
    weights: np.ndarray

    def merits(self, texts: pa.LargeBinaryArray) -> pa.Array:
        scores = np.clip(
            _piecewise_linear_basis(text_features(texts), self.knots) @ self.weights,
            -_MAX_MERIT,
            _MAX_MERIT,
        )
        return pa.array(np.round(scores / _MERIT_STEP) * _MERIT_STEP)


class QualityThreshold(NamedTuple):
    """Minimum accepted score (``merit``) and the fraction of the corpus that it rejects (``quantile``)."""

    merit: float
    quantile: float


def preferences_from_labels(
    labels: DataFrame, max_labels: int = 8000, pairs_per_doc: int = 6, seed: int = 0
) -> DataFrame:
    """Build (``better_id``, ``worse_id``) preference pairs from rows of ``doc_id`` and ``quality`` (1 or 0).

    Samples at most ``max_labels`` documents, up to half from each class, and randomly pairs each with the
    other class at least ``pairs_per_doc`` times. The result is empty if either class is missing.
    """
    shuffled_labels = _resolve_labels(labels).orderBy(F.xxhash64(F.lit(seed), "doc_id"))
    positive_ids, negative_ids = (
        [
            row.doc_id
            for row in shuffled_labels.filter(F.col("quality") == label).take(
                max_labels // 2
            )
        ]
        for label in (1, 0)
    )
    rng = np.random.default_rng(seed)
    n_pairs = (
        pairs_per_doc * max(len(positive_ids), len(negative_ids))
        if positive_ids and negative_ids
        else 0
    )
    id_columns = (
        rng.permutation(np.resize(ids, n_pairs)).tolist()
        for ids in (positive_ids, negative_ids)
    )
    return create_local_dataframe(
        labels.sparkSession,
        zip(*id_columns, strict=True),
        "better_id bigint, worse_id bigint",
    )


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 50_000,
    penalty: float = 1e-4,
) -> Ranker | None:
    """Fit a ranker by minimizing logistic loss on the feature differences of (``better_id``, ``worse_id``) pairs.

    Samples at most ``max_pairs`` pairs and computes their document features in Spark. Pairs with a null or
    unknown id are skipped; returns None if none remain. Rows with the same ``doc_id`` are deduplicated by
    keeping the lexicographically smallest feature vector.
    """
    pairs = preferences.select("better_id", "worse_id").dropna()
    pairs = pairs.orderBy(F.xxhash64("better_id", "worse_id")).take(max_pairs)
    ids_df = create_local_dataframe(
        docs.sparkSession,
        {(doc_id,) for pair in pairs for doc_id in pair},
        "doc_id bigint",
    )
    features_udf = make_text_udf(
        lambda texts: pa.array(list(text_features(texts))), "array<double>"
    )
    features_df = docs.join(F.broadcast(ids_df), "doc_id", "semi").select(
        "doc_id", features_udf("text").alias("features")
    )
    feature_rows = sorted(
        features_df.groupBy("doc_id").agg(F.min("features")).collect()
    )
    doc_index = {doc_id: i for i, (doc_id, _) in enumerate(feature_rows)}
    index_pairs = [
        (doc_index[better], doc_index[worse])
        for better, worse in pairs
        if better in doc_index and worse in doc_index
    ]
    if not index_pairs:
        return None
    features = np.array([values for _, values in feature_rows])
    knots = np.quantile(features, (0, *_KNOT_QUANTILES, 1), axis=0)
    basis = _piecewise_linear_basis(features, knots)
    better_idx, worse_idx = np.array(index_pairs).T
    return Ranker(
        knots, _fit_pairwise_logistic(basis[better_idx] - basis[worse_idx], penalty)
    )


def merit(ranker: Ranker | None, text_col: str = "text") -> Column:
    """Score each document from its full text alone. Nulls are treated as empty; without a ranker, all scores are 0."""
    return (
        F.lit(0.0)
        if ranker is None
        else make_text_udf(ranker.merits, "double")(text_col)
    )


def threshold_at_quantile(scores_df: DataFrame, quantile: float) -> QualityThreshold:
    """Return the ``merit`` threshold that rejects the given fraction of rows, or fewer to avoid splitting ties."""
    if not 0 <= quantile <= 1:
        raise ValueError(f"The share to reject must be from 0 to 1, not {quantile}.")
    scores, counts = _histogram(scores_df, F.count("*"))
    if not len(scores):
        return QualityThreshold(0.0, 0.0)
    fraction_below = np.append(0, np.cumsum(counts)) / counts.sum()
    idx = np.searchsorted(fraction_below, quantile, "right") - 1
    return QualityThreshold(
        float(np.append(scores, scores[-1] + 1)[idx]), float(fraction_below[idx])
    )


def fit_rejection_quantile(scores_df: DataFrame, labels: DataFrame) -> float:
    """Return the corpus-wide ``merit`` quantile whose threshold misclassifies the fewest labelled documents.

    The threshold is the midpoint of two adjacent labelled scores; ties go to the lowest threshold. Returns 0
    unless the labelled documents include both classes and at least two distinct scores.
    """
    joined_df = scores_df.select("doc_id", "merit").join(
        _resolve_labels(labels), "doc_id", "left"
    )
    class_counts = (F.count_if(F.col("quality") == label) for label in (1, 0))
    scores, counts, positives, negatives = _histogram(
        joined_df, F.count("*"), *class_counts
    )
    labelled_bins = np.flatnonzero(positives + negatives)
    if not (positives.any() and negatives.any() and len(labelled_bins) > 1):
        return 0.0
    errors = (np.cumsum(positives) + negatives.sum() - np.cumsum(negatives))[
        labelled_bins[:-1]
    ]
    best_idx = errors.argmin()
    threshold = scores[labelled_bins[best_idx : best_idx + 2]].mean()
    return float(counts[scores < threshold].sum() / counts.sum())


def quality_score(raw_score: Column, threshold: QualityThreshold) -> Column:
    """Return the probability that a document is preferred to one at the threshold. Values >= 0.5 are accepted."""
    return 1 / (1 + F.exp(threshold.merit - raw_score))


def _resolve_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate labels by ``doc_id``, dropping nulls and non-binary values. Conflicts resolve to 0."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))


def _histogram(scores_df: DataFrame, *count_exprs: Column) -> np.ndarray:
    """Return the sorted distinct scores and their counts, collecting at most one row per quantized score."""
    score_bin = (
        F.round(
            F.greatest(F.least("merit", F.lit(_MAX_MERIT)), F.lit(-_MAX_MERIT))
            / _MERIT_STEP
        )
        * _MERIT_STEP
    )
    rows = (
        scores_df.filter(F.isnotnull("merit"))
        .groupBy(score_bin)
        .agg(*count_exprs)
        .collect()
    )
    return np.array(sorted(rows), float).reshape(-1, 1 + len(count_exprs)).T


def _piecewise_linear_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Expand each feature into one clipped linear term per knot interval, scaled by the feature's full range."""
    scale = np.where(knots[-1] > knots[0], knots[-1] - knots[0], 1)
    return (
        (np.clip(features[:, None], knots[:-1], knots[1:]) - knots[:-1]) / scale
    ).reshape(len(features), -1)


def _fit_pairwise_logistic(differences: np.ndarray, penalty: float) -> np.ndarray:
    """Minimize ``mean(log(1 + exp(-differences @ w))) + penalty / 2 * w @ w`` using Newton's method."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).mean()
            + penalty / 2 * weights @ weights
        )

    n_pairs, n_features = differences.shape
    weights, step = np.zeros(n_features), np.ones(n_features)
    while np.abs(step).max() > 1e-6:
        error_prob = 0.5 - 0.5 * np.tanh(differences @ weights / 2)
        gradient = penalty * weights - error_prob @ differences / n_pairs
        hessian = (
            differences.T * (error_prob * (1 - error_prob))
        ) @ differences / n_pairs + penalty * np.eye(n_features)
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights
