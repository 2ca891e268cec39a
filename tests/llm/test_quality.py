"""Tests for the pairwise ranker on held-out documents and the quantile threshold on hand-computed examples."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelcast.llm import jobs, quality
from panelcast.llm.corpus import SCHEMAS
from panelcast.llm.quality_features import text_features
from panelcast.llm.texts import as_bytes
from panelcast.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    held_out,
    generate_text,
    read_texts,
    create_texts_df,
    with_extra_columns,
    write_corpus_table,
    write_texts,
)


def create_quality_scores_df(spark, scores):
    return create_local_dataframe(
        spark, enumerate(scores), "doc_id bigint, merit double"
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = as_bytes(
        pa.array([*EDGE_CASE_TEXTS, "a b a b a b", "a b", "b b", generate_text(1, 300)])
    )
    batch_features = text_features(texts)
    assert np.array_equal(
        batch_features,
        np.vstack([text_features(texts[n : n + 1]) for n in range(len(texts))]),
    )
    assert not batch_features[:2].any()
    assert batch_features[len(EDGE_CASE_TEXTS), -4:] == pytest.approx(
        [0, 4 / 6, 3 / 6, 2 / 6]
    )


def test_pairwise_logistic_fit_recovers_log_odds():
    differences = np.array([[1.0], [1.0], [1.0], [-1.0]])
    assert quality._fit_pairwise_logistic(differences, penalty=1e-12) == pytest.approx(
        [np.log(3)]
    )


def test_flipped_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    flipped_labels = [
        (doc_id, 1 - label if held_out(doc_id) else label)
        for doc_id, label in true_labels.items()
    ]
    write_corpus_table(
        tmp_path,
        "labels",
        [*flipped_labels, *flipped_labels[:5], (None, 1), (3, None), (10**9, 0)],
    )
    texts = [
        *(text for _, text in sorted(read_texts(sample_dir).items())),
        *EDGE_CASE_TEXTS,
        generate_text(1, 400_000),
    ]
    actual = sorted(jobs.quality_scores(spark, write_texts(tmp_path, texts)).collect())
    assert [(row.doc_id, row.held_out) for row in actual] == [
        (n, held_out(n)) for n in range(len(texts))
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )
    assert actual[texts.index(None)].score == actual[texts.index("")].score
    for label in (0, 1):
        assert (
            np.mean(
                [
                    actual[n].predicted == label
                    for n in true_labels
                    if held_out(n) and true_labels[n] == label
                ]
            )
            > 0.9
        )


def test_ranker_learns_graded_ranking_from_pairwise_preferences(spark):
    rng = random.Random(1)
    noise_rates = [rng.random() for _ in range(200)]
    texts = [
        " ".join(
            "###" if rng.random() < noise_rate else word
            for word in generate_text(n, 300).split()
        )
        for n, noise_rate in enumerate(noise_rates)
    ]
    pairs = [
        sorted(rng.sample(range(150), 2), key=noise_rates.__getitem__)
        for _ in range(600)
    ]
    docs = with_extra_columns(create_texts_df(spark, texts), "features")
    preferences = create_local_dataframe(
        spark, [*pairs, (1, None), (2, 999)], "better_id bigint, worse_id bigint"
    )
    ranker = quality.fit_ranker(docs, preferences)
    scores = [
        row[0]
        for row in docs.filter("doc_id >= 150")
        .orderBy("doc_id")
        .select(quality.merit(ranker))
        .collect()
    ]
    assert np.corrcoef(scores, noise_rates[150:])[0, 1] < -0.97


@pytest.mark.parametrize(
    "share, cut", [(0, (1, 0)), (0.3, (2, 0.2)), (0.6, (3, 0.6)), (1, (5, 1))]
)
def test_quantile_threshold_does_not_split_tied_scores(spark, share, cut):
    assert (
        quality.threshold_at_quantile(
            create_quality_scores_df(spark, [2.0, 1.0, 2.0, 3.0, 4.0, None]), share
        )
        == cut
    )


def test_quantile_threshold_rejects_exact_count_despite_float_rounding(spark):
    assert quality.threshold_at_quantile(
        create_quality_scores_df(spark, [n / 4 for n in range(100)]), 0.29
    ) == (29 / 4, 0.29)


@pytest.mark.parametrize("share", [-0.1, 1.1, float("nan")])
def test_invalid_quantile_raises(spark, share):
    with pytest.raises(ValueError, match="from 0 to 1"):
        quality.threshold_at_quantile(create_quality_scores_df(spark, [1.0]), share)


def test_rejection_quantile_is_fitted_from_labels_over_all_documents(spark):
    scores = create_quality_scores_df(spark, [1.0, 2.0, 3.0, 4.0, 7.0, 8.0, 9.0, 9.0])
    labels = create_local_dataframe(
        spark, [(0, 0), (2, 0), (2, 1), (5, 1), (6, 1), (7, 0)], SCHEMAS["labels"]
    )
    assert quality.fit_rejection_quantile(scores, labels) == 0.5
    assert quality.threshold_at_quantile(scores, 0.5) == (7, 0.5)


def test_explicit_reject_share_overrides_fitted_quantile(spark, sample_dir):
    actual = jobs.quality_scores(spark, sample_dir, reject_share=0.75).collect()
    assert 0.72 <= np.mean([row.predicted == 0 for row in actual]) <= 0.75


def test_accepts_all_documents_with_single_class_labels(spark, tmp_path):
    write_corpus_table(tmp_path, "labels", [(0, 1), (1, 1)])
    actual = jobs.quality_scores(
        spark, write_texts(tmp_path, EDGE_CASE_TEXTS)
    ).collect()
    assert [(row.score, row.predicted) for row in actual] == [(0.5, 1)] * len(
        EDGE_CASE_TEXTS
    )
