"""Build verified links from hash buckets without enumerating every pair in a bucket.

Similar items share most of their buckets. All buckets with the same minimum id, their *leader*, are
therefore merged into one *neighborhood*, so an item is shuffled once per neighborhood rather than once per
bucket. Any two items that share a bucket also share a neighborhood.

Large neighborhoods are hash-partitioned into blocks of bounded size, and each task compares one *tile* of one
or two blocks at a time. A task emits only the links of a spanning forest for its tile.
"""

from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.operators.ordering import allow_skew_join
from panelcast.sources.sinks import materialize

_BLOCK_BYTES = 4 << 20
# Prefiltering a member costs about as much as replicating it to this many tiles.
_SCREENING_TILES = 4
_LINK_SCHEMA = "id bigint, other bigint"


class PairVerifier(Protocol):
    """Verify candidate pairs within one tile, identifying items by row index."""

    def candidates(self, row: int) -> np.ndarray:
        """Return a mask of the rows that share a bucket with ``row`` and qualify for exact verification."""

    def confirms(self, row: int, other_row: int) -> bool:
        """Return whether the pair passes exact verification."""


def build_neighborhoods(entries: DataFrame) -> DataFrame:
    """Aggregate (``id``, ``bucket``) rows into the ``buckets`` shared by each ``leader`` and ``id``.

    A leader is a member of its own neighborhood. Items that share no bucket are dropped.
    """
    leaders = (
        entries.groupBy("bucket")
        .agg(F.min("id").alias("leader"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    with_leader = entries.join(allow_skew_join(leaders.drop("size")), "bucket")
    return with_leader.groupBy("leader", "id").agg(
        F.collect_list("bucket").alias("buckets")
    )


def group_into_tiles(members: DataFrame, block_rows: int) -> GroupedData:
    """Group members into tiles so that :func:`tile_pair_mask` selects each pair in a neighborhood exactly once.

    ``members`` must be materialized and have ``leader``, ``id``, ``n_bytes`` and any columns the comparison needs.
    """
    with_n_blocks = members.join(
        _oversized_neighborhoods(members, block_rows), "leader", "left"
    ).fillna(1, "n_blocks")
    return _pair_blocks(
        with_n_blocks.withColumn("block", _assign_block("n_blocks")), F.col("n_blocks")
    )


def tile_pair_mask(blocks: np.ndarray) -> np.ndarray:
    """Return a mask of the row pairs to compare: cross-block pairs, or all pairs for a single-block tile."""
    cross_block = blocks[:, None] != blocks
    return np.tril(cross_block if cross_block.any() else ~cross_block, -1)


def verified_components(
    members: DataFrame,
    verifier_factory: Callable[[pa.Table], PairVerifier],
    block_rows: int,
    prefilter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Compute :func:`connected_components` over all verified pairs that share a bucket.

    ``members`` must have ``leader``, ``id``, ``n_bytes`` and any columns the verifier needs. The first pass
    compares the members of each block with each other and with their leader, which connects a duplicate group
    of any size in linear time. In multi-block neighborhoods, a second pass compares the members outside the
    largest component with all other members.

    If the second pass would need many tiles, ``prefilter`` first receives the members with their ``component`` and
    returns each ``id`` that could still link to another component. A pair is therefore skipped only if it is
    already connected or provably not a match.
    """
    members = materialize(members)
    oversized = _oversized_neighborhoods(members, block_rows)

    def find_links(tile: pa.Table) -> pa.Table:
        return _spanning_links(tile, verifier_factory(tile))

    all_blocks = F.sequence(F.lit(0).cast("bigint"), F.col("n_blocks") - 1)
    blocks = F.when(F.col("id") == F.col("leader"), all_blocks).otherwise(
        F.array(_assign_block("n_blocks"))
    )
    with_block = (
        members.join(oversized, "leader", "left")
        .fillna(1, "n_blocks")
        .withColumn("block", F.explode(blocks))
    )
    links = _repartition_and_group(
        with_block.withColumn("component", F.col("id")), "block"
    ).applyInArrow(find_links, _LINK_SCHEMA)
    components = connected_components(links)
    if oversized.isEmpty():
        return components

    labeled_members = members.join(oversized, "leader", "semi").join(
        components, "id", "left"
    )
    labeled_members = materialize(
        labeled_members.withColumn("component", F.coalesce("component", "id"))
    )
    multi_component = materialize(
        _multi_component_neighborhoods(labeled_members, block_rows)
    )
    if multi_component.isEmpty():
        return components
    expensive_leaders = multi_component.filter(
        F.col("stray_blocks") > _SCREENING_TILES
    ).select("leader")
    if prefilter and not expensive_leaders.isEmpty():
        to_prefilter = labeled_members.join(expensive_leaders, "leader", "semi")
        candidates = to_prefilter.join(
            prefilter(to_prefilter.dropDuplicates(["id"])), "id", "semi"
        )
        labeled_members = materialize(
            labeled_members.join(expensive_leaders, "leader", "anti").unionByName(
                candidates
            )
        )
        multi_component = materialize(
            _multi_component_neighborhoods(labeled_members, block_rows)
        )
    outside_largest = F.col("component") != F.col("largest")
    block = F.when(outside_largest, _assign_block("stray_blocks")).otherwise(
        F.col("stray_blocks") + _assign_block("settled_blocks")
    )
    n_partners = F.col("stray_blocks") + F.when(
        outside_largest, F.col("settled_blocks")
    ).otherwise(0)
    tiles = _pair_blocks(
        labeled_members.join(multi_component, "leader").withColumn("block", block),
        n_partners,
    )
    return connected_components(
        tiles.applyInArrow(find_links, _LINK_SCHEMA).union(components)
    )


def _effective_bytes(block_rows: int) -> Column:
    """Sum member sizes in bytes, with a per-row minimum so that ``block_rows`` small rows fill a block."""
    return F.sum(F.greatest(F.col("n_bytes"), F.lit(_BLOCK_BYTES // block_rows)))


def _assign_block(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(n_blocks_col))


def _oversized_neighborhoods(members: DataFrame, block_rows: int) -> DataFrame:
    """Return the neighborhoods that need more than one block, with their ``n_blocks``."""
    sizes = members.groupBy("leader").agg(
        F.ceil(_effective_bytes(block_rows) / _BLOCK_BYTES).alias("n_blocks")
    )
    return materialize(sizes.filter("n_blocks > 1"))


def _multi_component_neighborhoods(
    labeled_members: DataFrame, block_rows: int
) -> DataFrame:
    """Return each multi-component neighborhood's ``largest`` component and the block counts for it and the rest."""
    return (
        labeled_members.groupBy("leader", "component")
        .agg(_effective_bytes(block_rows).alias("load"))
        .groupBy("leader")
        .agg(
            F.max(F.struct("load", "component"))["component"].alias("largest"),
            F.ceil(F.max("load") / _BLOCK_BYTES).alias("settled_blocks"),
            F.ceil((F.sum("load") - F.max("load")) / _BLOCK_BYTES).alias(
                "stray_blocks"
            ),
        )
        .filter("stray_blocks > 0")
    )


def _pair_blocks(members: DataFrame, n_partners: Column) -> GroupedData:
    """Replicate each member to the tiles that pair its block with each of the first ``n_partners`` blocks."""
    paired = members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    tile_keys = {
        "low_block": F.least("block", "partner"),
        "high_block": F.greatest("block", "partner"),
    }
    return _repartition_and_group(paired.withColumns(tile_keys), *tile_keys)


def _repartition_and_group(members: DataFrame, *tile_cols: str) -> GroupedData:
    """Repartition and group by tile. Spark would otherwise reuse join partitions, which hold whole neighborhoods."""
    return members.repartition("leader", *tile_cols).groupBy("leader", *tile_cols)


def _spanning_links(tile: pa.Table, verifier: PairVerifier) -> pa.Table:
    """Return a tile's verified links, skipping pairs that are already connected."""
    components = tile["component"].to_numpy().copy()
    links = []
    for row, pair_mask in enumerate(tile_pair_mask(tile["block"].to_numpy())):
        for other_row in np.flatnonzero(
            pair_mask & (components != components[row]) & verifier.candidates(row)
        ):
            low, high = sorted((components[row], components[other_row]))
            if low != high and verifier.confirms(row, other_row):
                components[components == high] = low
                links.append((high, row))
    # Link each merged component directly to the smallest id it was merged with.
    merged_ids, rows = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"id": merged_ids, "other": components[rows]})
