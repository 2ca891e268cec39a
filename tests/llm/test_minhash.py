"""Test MinHash duplicate groups and connected components against brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import jobs, minhash
from panelcast.llm.components import connected_components
from panelcast.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    near_duplicate_groups,
    possible_partners,
)
from panelcast.llm.neighborhoods import verified_components
from panelcast.llm.texts import as_bytes
from panelcast.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_edges,
    is_similar,
    reference_connected_components,
    generate_text,
    read_texts,
    shingles,
    create_texts_df,
    with_extra_columns,
    replace_words,
    write_texts,
)


def reference_duplicate_groups(texts: list, width: int) -> list[tuple]:
    shingle_sets = {i: shingles(text, width) for i, text in enumerate(texts)}
    components = reference_connected_components(
        shingle_sets, brute_force_edges(shingle_sets, is_similar)
    )
    return [
        (i, len(shingle_sets[i]), components[i], components[i] == i)
        for i in shingle_sets
    ]


def numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(-100, 100), 200)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(500, 800)), (5000, 5000)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)
    ] * 2
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(
        create_local_dataframe(spark, edges, "id bigint, other bigint")
    ).collect()
    assert sorted(result) == sorted(
        (node, min_id) for node, min_id in expected.items() if node != min_id
    )


def test_duplicate_groups_match_brute_force(spark, sample_dir, tmp_path):
    long_text = generate_text(5, 50_000)
    threshold_texts = [
        numbered_words(*bounds) for bounds in ((0, 13), (0, 11), (100, 122), (100, 118))
    ]
    short_texts = [
        "a b c",
        "A  B\tc\n",
        "a b",
        "a b c d",
        "É",
        "é",
        "a a a a",
        "a a a a a a",
        "a a a",
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *short_texts,
        *threshold_texts,
        *read_texts(sample_dir).values(),
        long_text,
        long_text + " end",
    ]
    result = sorted(
        jobs.minhash_duplicates(spark, write_texts(tmp_path, texts)).collect()
    )
    assert result == reference_duplicate_groups(texts, 4)
    assert [result[texts.index(text)].kept for text in threshold_texts] == [
        True,
        False,
        True,
        True,
    ]


def test_splitting_oversized_buckets_preserves_groups(spark):
    """Tiny blocks split a cluster whose pairwise similarities fall just above and just below the threshold."""
    rng = random.Random(2)
    original = generate_text(1, 100)
    borderline = [
        replace_words(original, *rng.sample(range(5, 95, 6), 2)) for _ in range(45)
    ]
    near_duplicates = [
        replace_words(generate_text(2, 300), position) for position in range(40)
    ]
    sliding_windows = [numbered_words(start, start + 100) for start in range(0, 200, 8)]
    shared_prefix_texts = [
        f"{generate_text(3, 120)} {generate_text(100 + n, 25)}" for n in range(20)
    ]
    texts = rng.sample(
        [*borderline, *near_duplicates, *sliding_windows, *shared_prefix_texts], 130
    )
    result = near_duplicate_groups(create_texts_df(spark, texts), MinHash(block_rows=4))
    assert sorted(result.collect()) == reference_duplicate_groups(texts, 5)


def test_prefilter_prunes_texts_that_only_share_a_passage(spark):
    """Two thirds of the texts are 85% shared passage, which puts them just below the similarity threshold.

    Texts 0 and 1 each have a near duplicate, but only text 1's is still in a separate component.
    """
    texts = [
        f"{generate_text(1, 170)} {generate_text(100 + n, 30 if n % 3 else 90)}"
        for n in range(60)
    ]
    texts += [replace_words(texts[0], 200), replace_words(texts[1], 5, 50, 100, 150)]
    rows = [(n, 0 if n == 60 else n, text) for n, text in enumerate(texts)]
    members = create_local_dataframe(
        spark, rows, "id bigint, component bigint, text string"
    )
    assert possible_partners(members.filter("id < 61"), MinHash()).collect() == []
    candidate_ids = {row.id for row in possible_partners(members, MinHash()).collect()}
    assert {1, 61} <= candidate_ids and not candidate_ids & set(range(0, 61, 3))


def test_jaccard_verifier_prunes_dissimilar_pairs():
    texts = [f"{generate_text(1, 170)} {generate_text(100 + n, 50)}" for n in range(50)]
    texts = pa.array([*texts, replace_words(texts[7], 200)])
    tile = pa.table(
        {
            "text": texts,
            "half_keys": MinHash().signatures(as_bytes(texts)).field("half_keys"),
        }
    )
    verifier = minhash._JaccardVerifier(MinHash(), tile)
    assert np.argwhere(
        np.tril([verifier.candidates(item) for item in range(51)], -1)
    ).tolist() == [[50, 7]]


def test_prefilter_excludes_unmatched_rows_of_oversized_bucket_from_tiles(spark):
    rows_seen = spark.sparkContext.accumulator(0)

    class ModuloVerifier:
        def __init__(self, tile: pa.Table):
            rows_seen.add(len(tile))
            self.is_alike = tile["id"].to_numpy() % 100 == 50

        def candidates(self, item: int) -> np.ndarray:
            return self.is_alike & self.is_alike[item]

        def confirms(self, item: int, other: int) -> bool:
            return True

    members = spark.range(2000).selectExpr("id", "0L AS leader", "10 AS n_bytes")
    result = verified_components(
        members, ModuloVerifier, 50, lambda df: df.filter("id % 50 = 0").select("id")
    )
    assert sorted(result.collect()) == [(node, 50) for node in range(150, 2000, 100)]
    assert rows_seen.value < 2 * 2000


def test_connects_large_group_with_bounded_tiles_and_linear_comparisons(spark):
    n_comparisons = spark.sparkContext.accumulator(0)

    class SingleOutlierVerifier:
        def __init__(self, tile: pa.Table):
            if len(tile) > 250:
                raise MemoryError("The tile is too large.")
            self.ids = tile["id"].to_pylist()

        def candidates(self, item: int) -> np.ndarray:
            return np.ones(len(self.ids), bool)

        def confirms(self, item: int, other: int) -> bool:
            n_comparisons.add(1)
            return 77 not in (self.ids[item], self.ids[other])

    members = spark.range(5000).selectExpr("id", "0L AS leader", "10 AS n_bytes")
    result = verified_components(
        members, SingleOutlierVerifier, block_rows=100
    ).collect()
    assert sorted(result) == [(node, 0) for node in range(1, 5000) if node != 77]
    assert n_comparisons.value < 3 * 5000


@pytest.mark.parametrize("similarity", [0.3, 0.5, 0.8])
def test_collision_rate_matches_theoretical_recall(similarity):
    lsh = MinHash(shingle_words=1)
    offset = round(50 * (1 - similarity))
    starts = range(0, 100_000, 100)
    pairs = [
        numbered_words(start + shift, start + shift + 100 - offset)
        for start in starts
        for shift in (0, offset)
    ]
    keys = np.array(
        lsh.signatures(as_bytes(pa.array(pairs))).field("half_keys").to_pylist()
    )
    is_candidate = (keys[::2] == keys[1::2]).sum(axis=1) >= 2
    assert is_candidate.mean() == pytest.approx(lsh.recall(similarity), abs=0.04)


def test_handles_duplicate_and_null_ids_and_preserves_extra_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (5, text),
        (6, replace_words(text, 9)),
        (7, "one text"),
        (7, "another"),
    ]
    null_rows = [(8, None), (9, None), (None, text), (None, text), (None, None)]
    docs = with_extra_columns(
        create_local_dataframe(spark, [*rows, *null_rows], "doc_id bigint, text string")
    )
    groups = (
        near_duplicate_groups(docs)
        .orderBy("doc_id")
        .select("doc_id", "component_id", "kept")
        .collect()
    )
    assert groups == [
        *[(None, None, True)] * 2,
        (5, 5, True),
        (6, 5, False),
        (7, 7, True),
        (8, 8, True),
        (9, 9, True),
    ]
    deduplicated = drop_near_duplicates(
        docs.select("text", "version", "doc_id", "kept")
    ).orderBy("doc_id")
    assert deduplicated.columns == ["text", "version", "doc_id", "kept"]
    assert [row[1:] for row in deduplicated.collect()] == [
        ("clutter", n, "clutter") for n in (None, None, 5, 7, 8, 9)
    ]
