"""Tests for each corpus pipeline stage, and for every job on an empty corpus."""

import zlib
from collections import Counter
from itertools import batched
from pathlib import Path

import pytest

import corpus_pipeline
from panelcast.cli import discover_jobs as jobs_of
from panelcast.llm import jobs
from panelcast.llm.corpus import SCHEMAS, read_corpus_table
from panelcast.sources.folders import find_latest_edition
from panelcast.sources.sinks import materialize
from tests.llm.support import (
    SYLLABLES,
    pack_token_ids,
    reference_token_ids,
    generate_text,
    with_extra_columns,
    replace_words,
    write_corpus_table,
)
from tests.llm.test_packing import assert_gapless

CLEAN = range(120)
JUNK = range(200, 230)
COPIES = range(300, 310)
MIXED = 400


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus with junk, duplicates, a trilingual document, and nulls in every column."""
    directory = tmp_path_factory.mktemp("corpus")
    langs = list(SYLLABLES)
    clean = [
        (n, generate_text(n, 150 + 5 * n if n else 9000, langs[n % 3]), langs[n % 3])
        for n in CLEAN
    ]
    junk = [
        (
            n,
            generate_text(n, 100).replace(" ", "$$$ ") if n % 2 else "buy now " * n,
            "en",
        )
        for n in JUNK
    ]
    duplicates = [
        (n, replace_words(clean[5][1], *[n - 300] * (n % 2)), "fr") for n in COPIES
    ]
    mixed = (MIXED, " ".join(generate_text(1, 200, lang)[:900] for lang in langs), None)
    texts = [
        *clean,
        clean[7],
        *junk,
        *duplicates,
        mixed,
        (401, None, "en"),
        (402, "", None),
        (None, generate_text(999, 300), None),
    ]
    rows = [
        (n, text, lang, lang and f"site-{lang}", text and len(text) or None)
        for n, text, lang in texts
    ]
    write_corpus_table(
        directory, "labels", [*((n, 1) for n in CLEAN), *((n, 0) for n in JUNK)]
    )
    return write_corpus_table(directory, "documents", rows)


@pytest.fixture(scope="module")
def stages(spark, corpus_dir) -> dict[str, list]:
    docs = with_extra_columns(
        read_corpus_table(spark, corpus_dir, "documents"),
        "lang_pred",
        "shuffle_key",
        "offset",
    )
    results = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
        results[name] = docs.collect()
    return results


@pytest.fixture(scope="module")
def pieces(spark, corpus_dir):
    return corpus_pipeline.run(spark, corpus_dir)


def ids(rows: list) -> set:
    return {row.doc_id for row in rows}


def test_each_filter_drops_targeted_documents_and_keeps_clean_ones(stages):
    assert ids(stages["quality"]) - {401, 402} == {*CLEAN, *COPIES, MIXED, None}
    assert ids(stages["language"]) == {*CLEAN, *COPIES, None}
    assert Counter(row.doc_id for row in stages["near_dedup"]) == Counter(
        [*CLEAN, None]
    )


def test_stages_preserve_row_values_and_columns(stages):
    stage_names = ["input", "quality", "language", "near_dedup", "mix"]
    for upstream, downstream in zip(stage_names, stage_names[1:]):
        assert set(stages[downstream]) <= set(stages[upstream])
        assert stages[downstream][0].__fields__ == stages[upstream][0].__fields__


def test_packs_all_mix_rows_including_upsampled_duplicates(stages):
    assert max(Counter(stages["mix"]).values()) > 1
    expected = Counter(
        (row.doc_id, pack_token_ids(piece), zlib.crc32(pack_token_ids(piece)))
        for row in stages["mix"]
        for piece in batched([*reference_token_ids(row.text), 1], 4096)
    )
    assert (
        Counter((piece.doc_id, piece.ids, piece.ids_crc32) for piece in stages["pack"])
        == expected
    )
    assert_gapless(stages["pack"], 4096)


def test_end_to_end_run_matches_stage_by_stage_output(pieces, stages):
    assert Counter(piece[:5] for piece in pieces.collect()) == Counter(
        piece[:5] for piece in stages["pack"]
    )


def test_written_sequences_unpack_to_original_pieces(
    spark, corpus_dir, pieces, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "run", lambda *_: pieces)
    corpus_pipeline.write_sequences(spark, corpus_dir, str(tmp_path))
    actual = Counter(
        (doc_id, row.ids[4 * start : 4 * end])
        for row in spark.read.parquet(
            f"{find_latest_edition(spark, str(tmp_path))}/sequences"
        ).collect()
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], 4096], strict=True
        )
    )
    assert actual == Counter((piece.doc_id, piece.ids) for piece in pieces.collect())


def test_run_deletes_intermediate_results_and_keeps_input(
    spark, corpus_dir, monkeypatch
):
    input_paths = []

    def record_input_path(spark, docs, sf_dir):
        input_paths.append(Path(docs.inputFiles()[0].removeprefix("file:")))
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("note", record_input_path)] * 3)
    assert (
        corpus_pipeline.run(spark, corpus_dir).count()
        == read_corpus_table(spark, corpus_dir, "documents").count()
    )
    assert [path.exists() for path in input_paths] == [True, False, False]


@pytest.mark.parametrize(
    "job",
    [*jobs_of([jobs]).values(), corpus_pipeline.run],
    ids=lambda job: job.__name__,
)
def test_empty_tables_produce_empty_result(spark, tmp_path, job):
    for name in SCHEMAS:
        write_corpus_table(tmp_path, name, [])
    assert job(spark, str(tmp_path)).collect() == []
