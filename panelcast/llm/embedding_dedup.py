"""Near-duplicate detection for embeddings using Euclidean p-stable LSH, verified by exact cosine similarity.

For unit vectors, a cosine similarity of ``c`` corresponds to a distance of ``sqrt(2 - 2c)``. Each hash projects a
vector onto a Gaussian direction and quantizes the result into cells, so nearby vectors tend to share a cell. Each
hash table combines several such cells into one bucket key.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.corpus import deduplicate_by_id
from panelcast.llm.neighborhoods import (
    group_into_tiles,
    tile_pair_mask,
    build_neighborhoods,
)
from panelcast.sources.sinks import materialize

_TILE_RESULT_SCHEMA = "id bigint, other bigint, n_links bigint"
# Estimated cost of co-locating two vectors for comparison, measured in shuffled keys.
_KEYS_PER_CHECK = 16


@dataclass(frozen=True)
class StableHash:
    """LSH settings for matching vectors with a cosine similarity of at least ``threshold``.

    ``cell_width`` is in units of the distance at the threshold. The number of tables is chosen so that a pair
    exactly at the threshold is found with probability ``recall``; closer pairs are more likely to be found. More
    ``projections`` per table give smaller buckets but require more tables; :meth:`for_size` tunes this trade-off.
    """

    threshold: float = 0.98
    recall: float = 0.9999
    projections: int = 10
    cell_width: float = 4.5
    block_rows: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not (-1 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie strictly between -1 and 1, and the recall between 0 and 1."
            )

    @property
    def n_tables(self) -> int:
        return math.ceil(
            math.log1p(-self.recall)
            / math.log1p(-self.collision_chance(self.threshold))
        )

    def collision_chance(self, cosine: float) -> float:
        """Return the per-table collision probability of two vectors (Datar, Immorlica, Indyk and Mirrokni, 2004)."""
        width = self.cell_width * math.sqrt((1 - self.threshold) / (1 - cosine))
        same_cell_prob = (
            math.erf(width / math.sqrt(2))
            + math.sqrt(2 / math.pi) * math.expm1(-(width**2) / 2) / width
        )
        return same_cell_prob**self.projections

    def for_size(self, n_vectors: int) -> "StableHash":
        """Return settings tuned for ``n_vectors``, adding projections while that lowers the estimated cost.

        With a fixed projection count, false positives per bucket would grow linearly with corpus size. The target
        recall is unchanged.
        """

        def estimate_cost(settings: StableHash) -> float:
            return settings.n_tables * (
                1 + _KEYS_PER_CHECK * n_vectors * settings.collision_chance(0.0)
            )

        candidate = replace(self, projections=self.projections + 1)
        return (
            candidate.for_size(n_vectors)
            if estimate_cost(candidate) < estimate_cost(self)
            else self
        )

    def buckets(self, vectors: pa.ListArray, scope_hashes: pa.Array) -> pa.ListArray:
        """Return each vector's bucket key in every table. Vectors with different ``scope_hashes`` share no buckets."""
        keys = np.zeros((len(vectors), self.n_tables), np.int64)
        width = self.cell_width * math.sqrt(2 - 2 * self.threshold)
        dimensions = pc.list_value_length(vectors).to_numpy()
        for dimension in np.unique(dimensions):
            row_idx = np.flatnonzero(dimensions == dimension)
            unit_vectors = _l2_normalize(vectors.take(row_idx))
            rng = np.random.default_rng([self.seed, dimension])
            for table_idx in range(self.n_tables):
                directions = rng.standard_normal((dimension, self.projections))
                cells = np.floor(
                    unit_vectors @ directions / width + rng.random(self.projections)
                ).astype(np.int64)
                keys[row_idx, table_idx] = cells @ rng.integers(
                    2**63, size=self.projections
                ) + rng.integers(2**63)
        keys ^= scope_hashes.to_numpy()[:, None]
        return pa.FixedSizeListArray.from_arrays(keys.ravel(), self.n_tables).cast(
            pa.list_(pa.int64())
        )


def near_duplicate_vectors(
    vectors_df: DataFrame,
    settings: StableHash = StableHash(),
    within: str | None = "label",
) -> DataFrame:
    """Cluster near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each.

    ``n_links`` is the number of matches, and ``component_id`` is the lowest id in the connected component.

    Vectors are compared in double precision, and only if they have the same dimension and the same value in
    the ``within`` column, if given. Exact duplicates are collapsed first and weighted by their count. Bucket
    sizes are not capped: exact match counts require quadratic work within a cluster of distinct near duplicates.
    That work is split into bounded-size tiles, and the pairs are never materialized. The LSH settings are tuned
    for the largest comparison group.

    A vector has no matches if it is null, empty or zero, contains a null or non-finite element, or has a null in
    ``within``. Rows sharing an id are deduplicated to the one with the lowest hash. Rows with a null id have no
    matches: each distinct one is kept, with a null component. Empty input returns no rows, and other columns
    are ignored.
    """
    df = vectors_df.select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.col("embedding").cast("array<double>").alias("vector"),
        (F.col(within) if within else F.lit(0)).alias("scope"),
    )
    df = materialize(
        deduplicate_by_id(df.withColumn("version", F.xxhash64("scope", "vector")))
    )
    is_valid = (
        F.isnotnull("id") & F.isnotnull("scope") & _is_finite_nonzero(F.col("vector"))
    )
    (max_scope_size,) = (
        df.filter(F.isnotnull("scope"))
        .groupBy("scope")
        .count()
        .agg(F.max("count"))
        .first()
    )
    settings = settings.for_size(max_scope_size or 0)

    @F.arrow_udf("array<bigint>")
    def compute_bucket_keys(vectors: pa.Array, scope_hashes: pa.Array) -> pa.Array:
        return settings.buckets(vectors, scope_hashes)

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_tile(settings.threshold, tile)

    distinct_df = materialize(
        df.filter(is_valid)
        .groupBy("scope", "vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("space", F.xxhash64("scope", F.size("vector")))
        .withColumn("keys", compute_bucket_keys("vector", "space"))
    )
    members_df = build_neighborhoods(
        distinct_df.select("id", F.explode("keys").alias("bucket"))
    )
    members_df = materialize(
        members_df.join(distinct_df.drop("scope"), "id").withColumn(
            "n_bytes", 8 * F.size("vector")
        )
    )
    matches_df = materialize(
        group_into_tiles(members_df, settings.block_rows).applyInArrow(
            compare_tile, _TILE_RESULT_SCHEMA
        )
    )

    components_df = (
        distinct_df.join(
            matches_df.groupBy("id").agg(F.sum("n_links").alias("n_links")),
            "id",
            "left",
        )
        .join(connected_components(matches_df), "id", "left")
        .selectExpr(
            "scope",
            "vector",
            "copies - 1 + nvl(n_links, 0) AS n_links",
            "nvl(component, id) AS component_id",
        )
    )
    valid_df = (
        df.filter(is_valid)
        .join(components_df, ["scope", "vector"])
        .select("id", "n_links", "component_id")
    )
    invalid_df = df.filter(~is_valid).selectExpr("id", "0L", "id")
    return valid_df.union(invalid_df).selectExpr(
        "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return (is_finite & F.exists(vector, lambda value: value != 0)).eqNullSafe(True)


def _l2_normalize(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension, first dividing by the maximum absolute value to avoid overflow."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compare_tile(threshold: float, tile: pa.Table) -> pa.Table:
    """Return the match count and lowest connected id for each vector with a match in the tile."""
    tile = tile.sort_by("id").combine_chunks()
    ids, copies, spaces = (tile[name].to_numpy() for name in ("id", "copies", "space"))
    is_similar = np.zeros((len(tile), len(tile)), bool)
    # A tile contains more than one space (scope and dimension) only if 64-bit keys collide.
    for space in np.unique(spaces):
        row_idx = np.flatnonzero(spaces == space)
        unit_vectors = _l2_normalize(tile["vector"].chunk(0).take(row_idx))
        is_similar[np.ix_(row_idx, row_idx)] = (
            unit_vectors @ unit_vectors.T >= threshold
        )
    left, right = _filter_owned_pairs(
        tile, *np.nonzero(is_similar & tile_pair_mask(tile["block"].to_numpy()))
    )
    n_links = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    result = {
        "id": ids,
        "other": ids[_local_connected_components(len(tile), left, right)],
        "n_links": n_links.astype(np.int64),
    }
    return pa.table(result).filter(n_links > 0)


def _filter_owned_pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep pairs whose first shared bucket is in this neighborhood, to avoid double counting across neighborhoods."""
    keys = tile["keys"].chunk(0).flatten().to_numpy().reshape(len(tile), -1).T
    is_local = np.isin(keys, tile["buckets"].chunk(0).flatten().to_numpy())
    is_owned = np.zeros(len(left), bool)
    pending = np.arange(len(left))
    for table_keys, is_local_key in zip(keys, is_local, strict=True):
        if not len(pending):
            break
        same_bucket = table_keys[left[pending]] == table_keys[right[pending]]
        is_owned[pending[same_bucket]] = is_local_key[left[pending[same_bucket]]]
        pending = pending[~same_bucket]
    return left[is_owned], right[is_owned]


def _local_connected_components(
    n_rows: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest row index in each tile row's connected component, treating the pairs as edges."""
    roots = np.arange(n_rows)
    while not np.array_equal(roots[left], roots[right]):
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
