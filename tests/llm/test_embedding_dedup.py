"""Test embedding duplicate groups and edge counts against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import jobs
from panelcast.llm.corpus import SCHEMAS
from panelcast.llm.embedding_dedup import StableHash, near_duplicate_vectors
from panelcast.sources.tables import create_local_dataframe
from tests.llm.support import (
    brute_force_edges,
    reference_connected_components,
    with_extra_columns,
    write_corpus_table,
)

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, math.inf],
]


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    normalized = {
        vec_id: (label, np.array(vector) / math.hypot(*vector))
        for vec_id, vector, label in rows
        if label is not None
        and not any(vector is invalid for invalid in INVALID_EMBEDDINGS)
    }
    edges = brute_force_edges(
        normalized,
        lambda a, b: a[0] == b[0] and len(a[1]) == len(b[1]) and a[1] @ b[1] >= 0.98,
    )
    components = reference_connected_components((row[0] for row in rows), edges)
    degrees = Counter(vec_id for edge in edges for vec_id in edge)
    return [
        (vec_id, degrees[vec_id], min_id, vec_id == min_id)
        for vec_id, min_id in sorted(components.items())
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return embedding rows: a near-threshold cluster, a chain on the unit circle, duplicates and edge cases."""
    rng = np.random.default_rng(4)
    center = rng.normal(size=16)
    cluster = center / np.linalg.norm(center) + rng.normal(0, 0.042, (120, 16))
    circle = [[math.cos(angle), math.sin(angle)] for angle in np.arange(0, 3, 0.15)]
    vectors = [
        *cluster.tolist(),
        *[cluster[0].tolist()] * 100,
        *rng.normal(size=(50, 16)).tolist(),
        *circle,
    ]
    labelled = [
        (vector, 1)
        for vector in [
            *vectors,
            *INVALID_EMBEDDINGS * 2,
            [1e-200, 0.0],
            [1e200, 1e199],
            [-1.0, 0.0],
        ]
    ]
    labelled += [(cluster[0].tolist(), label) for label in (2, 2, 3, None, None)]
    return [
        (int(vec_id), *row)
        for vec_id, row in zip(rng.permutation(len(labelled)), labelled, strict=True)
    ]


def test_edge_counts_and_groups_match_brute_force(spark, rows, tmp_path):
    result = jobs.embedding_duplicates(
        spark, write_corpus_table(tmp_path, "embeddings", rows)
    )
    assert sorted(result.collect()) == reference_duplicate_groups(rows)


def test_small_tiles_and_duplicate_rows_do_not_change_groups(spark, rows):
    vectors = create_local_dataframe(
        spark, [*rows, *rows[:9], (None, rows[0][1], 1)], SCHEMAS["embeddings"]
    )
    result = near_duplicate_vectors(
        with_extra_columns(vectors, "scope"), StableHash(block_rows=16)
    )
    assert result.orderBy("vec_id").collect() == [
        (None, 0, None, True),
        *reference_duplicate_groups(rows),
    ]


def test_compares_all_vectors_when_no_scope_is_given(spark):
    vectors = create_local_dataframe(
        spark, [(1, [1.0, 0.0]), (2, [5.0, 0.1])], "vec_id int, embedding array<float>"
    )
    assert sorted(near_duplicate_vectors(vectors, within=None).collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]


def test_lsh_meets_target_recall_with_few_false_positives():
    planes = np.linalg.qr(np.random.default_rng(0).normal(size=(3000, 64, 2))).Q
    base, orthogonal = planes[..., 0], planes[..., 1]
    lsh = StableHash(recall=0.9)
    scopes = pa.array([0] * 3000)
    base_keys, near_keys, far_keys = (
        np.array(lsh.buckets(pa.array(vectors.tolist()), scopes).to_pylist())
        for vectors in (
            base,
            0.98 * base + math.sqrt(1 - 0.98**2) * orthogonal,
            orthogonal,
        )
    )
    assert (base_keys == near_keys).any(axis=1).mean() == pytest.approx(0.91, abs=0.03)
    assert (base_keys == far_keys).any(axis=1).mean() < 0.002


@pytest.mark.parametrize("n_vectors", [0, 10**4, 10**7, 10**10])
def test_lsh_preserves_recall_and_bounds_false_positives_as_corpus_grows(n_vectors):
    lsh = StableHash().for_size(n_vectors)
    assert n_vectors * lsh.n_tables * lsh.collision_chance(0.0) < 20

    base, orthogonal = np.linalg.qr(
        np.random.default_rng(1).standard_normal((1000, 32, 2))
    ).Q.transpose(2, 0, 1)
    vectors = pa.array(
        [*base, *(0.98 * base + (1 - 0.98**2) ** 0.5 * orthogonal), *orthogonal]
    )
    keys = lsh.buckets(vectors, pa.array([0] * 3000)).flatten().to_numpy()
    base_keys, near_keys, far_keys = keys.reshape(3, 1000, -1)
    assert (base_keys == near_keys).mean() == pytest.approx(
        lsh.collision_chance(0.98), rel=0.1
    )
    assert (base_keys == near_keys).any(axis=1).mean() > 0.995 and (
        base_keys == far_keys
    ).any(axis=1).mean() < 0.005
