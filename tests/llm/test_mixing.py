"""Test Poisson resampling against the analytic distribution, and source mixes against their target shares."""

import math
import re
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelcast.llm import jobs
from panelcast.llm.corpus import read_corpus_table
from panelcast.llm.mixing import mix_sources, poisson_quantile, repetition_rates
from panelcast.sources.tables import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, with_extra_columns, write_corpus_table
from tests.test_scaling import get_query_plan


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = (
        "CASE WHEN id < 16000 THEN 'web' WHEN id < 20000 THEN 'books' END AS source"
    )
    return spark.range(21_000).selectExpr(
        "id AS doc_id", "'ten chars.' AS text", source_expr
    )


def reference_poisson_quantile(mean: float, probability: float) -> int:
    pmf = (math.exp(n * math.log(mean) - mean - math.lgamma(n + 1)) for n in count())
    return (
        next(n for n, cdf in enumerate(accumulate(pmf)) if cdf > probability)
        if mean
        else 0
    )


def test_poisson_quantile_matches_reference_including_large_means(spark):
    cases = [
        (mean, p)
        for mean in (0.0, 1e-4, 0.6, 1.0, 7.5, 99.0, 5000.0)
        for p in (1e-9, 0.2, 0.5, 0.93, 1 - 1e-7)
    ]
    result = create_local_dataframe(spark, cases, "mean double, p double").select(
        poisson_quantile(F.col("mean"), F.col("p"))
    )
    assert [row[0] for row in result.collect()] == [
        reference_poisson_quantile(*case) for case in cases
    ]


def test_temperature_two_weights_sources_by_square_root_of_size(docs):
    rates = {
        row.source: (row.target_share, row.repeat_rate)
        for row in repetition_rates(docs).collect()
    }
    expected = {"web": (4 / 7, 0.75), "books": (2 / 7, 1.5), None: (1 / 7, 3.0)}
    assert rates == {
        source: pytest.approx(values) for source, values in expected.items()
    }


def test_mix_matches_weights_with_poisson_counts_and_global_shuffle(docs):
    rates = repetition_rates(docs, {"web": 1, "books": 3, "absent": 5}, epochs=2)
    mixed = (
        mix_sources(docs, rates).withColumn("task", F.spark_partition_id()).toPandas()
    )
    assert dict(Counter(mixed.source)) == pytest.approx(
        {"web": 10_500, "books": 31_500}, rel=0.03
    )
    books = (
        mixed[mixed.source == "books"]
        .groupby("doc_id")
        .copy_index.agg(["size", "max", "nunique"])
    )
    assert books["size"].var() == pytest.approx(31_500 / 4000, rel=0.1)
    assert books["size"].equals(books["nunique"]) and books["size"].equals(
        books["max"] + 1
    )
    assert mixed.shuffle_key.is_monotonic_increasing
    assert (
        abs(mixed.doc_id.autocorr()) < 0.02
        and mixed.task.value_counts().max() < 1.1 * len(mixed) / 8
    )


def test_mix_depends_on_seed_but_not_partitioning(docs):
    rates = repetition_rates(docs, epochs=0.1)
    baseline = mix_sources(docs, rates).collect()
    assert (
        baseline
        == mix_sources(docs.repartition(5), rates).collect()
        != mix_sources(docs, rates, seed=1).collect()
    )


def test_samples_edge_case_rows_and_preserves_extra_columns(spark):
    rows = [
        *((None, text, None) for text in EDGE_CASE_TEXTS),
        (1, "twice", "web"),
        (1, "twice", "web"),
    ]
    docs = with_extra_columns(
        create_local_dataframe(
            spark, rows, "doc_id bigint, text string, source string"
        ),
        "copy_index",
        "weight",
    )
    mixed = mix_sources(
        docs, repetition_rates(docs, epochs=30, size=F.lit(None))
    ).collect()
    assert {row[:3] for row in mixed} == set(rows) and {
        row.identity for row in mixed
    } == {"clutter"}
    assert set(
        Counter(row.copy_index for row in mixed if row.doc_id == 1).values()
    ) == {2}


def test_raises_when_no_source_has_positive_weight_unless_input_is_empty(docs):
    with pytest.raises(ValueError, match="no share"):
        repetition_rates(docs, {"Web": 1, "books": 0})
    assert repetition_rates(docs.limit(0), {"Web": 1}).collect() == []


def test_job_matches_character_shares_from_weights_file(spark, tmp_path):
    rows = [
        (n, "x" * size, "en", name, size)
        for n, (name, size) in enumerate([("web", 10), ("books", 40)] * 2000)
    ]
    weights_path = tmp_path / "weights.json"
    weights_path.write_text('{"web": 3, "books": 1}')
    mixed = jobs.source_mix(
        spark,
        write_corpus_table(tmp_path, "documents", rows),
        weights_file=str(weights_path),
    )
    chars_by_source = dict(mixed.groupBy("source").sum("n_chars").collect())
    assert chars_by_source == pytest.approx({"web": 75_000, "books": 25_000}, rel=0.1)


def test_job_uses_text_length_when_n_chars_is_null_or_stale(spark, tmp_path):
    cases = [("x" * 16, "web", None), ("x" * 4, "books", 4), (None, "lost", 900)]
    rows = [
        (n, text, "en", source, n_chars)
        for n, (text, source, n_chars) in enumerate(cases * 50)
    ]
    data_dir = write_corpus_table(tmp_path, "documents", rows)
    mixed = jobs.source_mix(spark, data_dir).collect()
    assert {row.source: row.repeat_rate for row in mixed} == pytest.approx(
        {"web": 0.75, "books": 1.5, "lost": 3.0}
    )
    pipeline_rows = corpus_pipeline.mix(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    ).collect()
    assert [row.doc_id for row in pipeline_rows] == [row.doc_id for row in mixed]


def test_job_plan_has_single_shuffle_and_no_python_udfs(spark, sample_dir):
    plan = get_query_plan(jobs.source_mix(spark, sample_dir))
    assert len(re.findall(r"\bExchange\b", plan)) == 1 and not re.search(
        "Python|Arrow|Pandas|NestedLoop", plan
    )
