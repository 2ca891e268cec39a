"""Test the GRU's gradients against finite differences and its language ID accuracy on held-out documents."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from panelcast.llm import jobs
from panelcast.llm.gru import ByteGRU
from panelcast.llm.language import (
    fit_language_model,
    filter_by_language,
    with_language,
    with_language_spans,
)
from panelcast.sources.tables import create_local_dataframe
from tests.llm.support import (
    SYLLABLES,
    held_out,
    generate_text,
    create_texts_df,
    with_extra_columns,
    write_corpus_table,
)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(generate_text(n, 60, lang), lang) for n in range(40) for lang in SYLLABLES]
    invalid_rows = [(None, "xx"), ("123", "yy"), ("words", None)]
    return create_local_dataframe(
        spark, [*rows, *rows[:3], *invalid_rows], "text string, lang string"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(with_extra_columns(labelled, "rank"), steps=80)


def test_backpropagation_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGRU(
        *(weights.astype(float) for weights in ByteGRU.initial(3, 4, 2, rng))
    )
    windows = rng.integers(4, size=(5, 7), dtype=np.uint8)
    classes = rng.integers(3, size=5)
    mask = np.arange(7) < rng.integers(1, 8, (5, 1))

    def compute_loss() -> float:
        return -np.log(
            network.probabilities(windows)[:, classes, np.arange(5)].T[mask]
        ).mean()

    for weights, gradient in zip(
        network, network.gradients(windows, classes, mask), strict=True
    ):
        perturbation = 1e-6 * rng.normal(size=weights.shape)
        weights += perturbation
        loss_plus = compute_loss()
        weights -= 2 * perturbation
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-5
        )
        weights += perturbation


def test_gru_is_bidirectional():
    network = ByteGRU.initial(2, 4, 2, np.random.default_rng(0))
    probabilities = network.probabilities(np.array([[1, 2, 3], [1, 9, 3]], np.uint8))
    assert (probabilities[..., 0] != probabilities[..., 1]).all()


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    mislabelled = [
        (row | {"lang": "lie"} if held_out(row["doc_id"]) else row).values()
        for row in docs
    ]
    data_dir = write_corpus_table(tmp_path, "documents", mislabelled)
    result = {row.doc_id: row for row in jobs.language_id(spark, data_dir).collect()}
    assert all(
        row.held_out == held_out(doc_id) and 0 <= row.score <= 1
        for doc_id, row in result.items()
    )
    assert (
        np.mean(
            [
                result[row["doc_id"]].lang_pred == row["lang"]
                for row in docs
                if held_out(row["doc_id"])
            ]
        )
        > 0.95
    )


def test_handles_edge_case_and_very_long_texts(spark, model):
    mostly_german = f"{generate_text(1, 2000, 'fr')} {generate_text(2, 60_000, 'de')}"
    docs = with_extra_columns(
        create_texts_df(spark, [None, "", " \n", "12 + 3 🙂", mostly_german, "語"]),
        "lang_pred",
    )
    *undetermined_rows, long_row, unseen_row = (
        with_language(docs, model).orderBy("doc_id").collect()
    )
    assert model.languages == ("de", "en", "fr")
    assert {(row.lang_pred, row.lang_score, row.size) for row in undetermined_rows} == {
        ("und", 0.0, "clutter")
    }
    assert (
        long_row.lang_pred == "de"
        and 0.85 < long_row.lang_score < 0.98
        and unseen_row.lang_pred in model.languages
    )


def test_spans_segment_mixed_language_text(spark, model):
    english = generate_text(7, 100, "en")
    german = generate_text(8, 100, "de")
    mixed, empty = (
        with_language_spans(create_texts_df(spark, [english + german, None]), model)
        .orderBy("doc_id")
        .collect()
    )
    labels = [
        span.lang
        for span in mixed.lang_spans
        for _ in range(span.start_byte, span.end_byte)
    ]
    assert (
        np.mean(
            np.array(labels) == ["en"] * len(english) + ["de"] * len(german.encode())
        )
        > 0.93
    )
    assert empty.lang_spans == []


def test_filter_drops_undetermined_mixed_and_excluded_languages(spark, model):
    monolingual = [generate_text(9, 100, lang) for lang in ("en", "de", "fr")]
    docs = with_extra_columns(
        create_texts_df(
            spark,
            [*monolingual, " ".join(text[:500] for text in monolingual), "42", None],
        ),
        "lang_score",
    )
    assert filter_by_language(docs, model).collect() == docs.collect()[:3]
    assert [
        row.doc_id for row in filter_by_language(docs, model, ("de",)).collect()
    ] == [1]


def test_capped_training_sample_is_independent_of_partitioning(labelled):
    first, second = (
        fit_language_model(labelled.repartition(n), max_documents=30, steps=2)
        for n in (1, 5)
    )
    assert all(map(np.array_equal, first.network, second.network))


def test_model_without_labels_predicts_undetermined(spark, labelled):
    model = fit_language_model(labelled.filter("lang IS NULL"))
    docs = create_texts_df(spark, ["words", "1"])
    assert {row.lang_pred for row in with_language(docs, model).collect()} == {"und"}
    assert filter_by_language(docs, model).collect() == [(0, "words")]
