"""Exact quantiles that scale to any number of rows.

Spark's ``percentile`` collects all distinct values of a group in one task. This module builds a
coarse histogram instead, which map-side aggregation makes cheap. The counts identify the bucket
containing each target rank, and only those buckets are refined into smaller ones, until each rank
resolves to a single value. The input rows are scanned twice and never shuffled, and the number of
buckets that one task sorts per group and column is bounded regardless of the data distribution.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.reshape import column_name, melt
from panelcast.sources.sinks import materialize

# Values are bucketed by rounding to this many significant bits; a double has 53.
_COARSE_BITS = 8
_FINER_BITS = 16
_DOUBLE_PRECISION_BITS = 53
COARSE_FACTOR = 2 ** (_DOUBLE_PRECISION_BITS - _COARSE_BITS) + 1
# Larger values are clamped into this bucket so that rounding cannot overflow.
MAX_BUCKET_VALUE = 1e290
# Maximum number of values that one task sorts directly.
SORT_LIMIT = 2**22


class ExpandingGroups(NamedTuple):
    """Expanding-window groups: a row whose integer ``column`` is n belongs to every group from n to ``last``."""

    column: str
    last: int


def exact_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    shares: Sequence[float],
    *,
    by: Sequence[str] = (),
    expanding: ExpandingGroups | None = None,
    weight: str | None = None,
    interpolate: bool = True,
    sort_limit: int = SORT_LIMIT,
    counted: DataFrame | None = None,
    values_in: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Compute linearly interpolated quantiles of each column's non-null values, per group.

    Returns the grouping columns, ``column_name``, ``share`` (the quantile probability), ``n_values`` and
    ``quantile``. A column with no values in a group produces no row.

    ``by`` columns must not be null. ``weight`` names a column of frequency weights. Buckets of up to
    ``sort_limit`` values are sorted directly. If ``interpolate`` is false, a quantile between two values
    takes the lower one. ``rows`` is scanned twice, so it should be materialized.

    ``counted`` replaces the first scan with a precomputed histogram: the grouping columns, ``column_index``,
    and the ``n``, ``low`` and ``high`` of each coarse bucket. ``values_in`` replaces the second scan: given
    ranges as ``column_index``, ``low`` and ``high``, it returns each ``value`` in any of them with its grouping
    columns, ``column_index`` and count ``n``. Both may supply partial aggregates split over any number of rows.
    """
    expanding_columns = [expanding.column] if expanding else []
    group = [*by, *expanding_columns, "column_index"]
    id_columns = [
        *by,
        *expanding_columns,
        (F.col(weight) if weight else F.lit(1)).alias("n"),
    ]

    def melt_and_bucket(indexes: Sequence[int]) -> DataFrame:
        melted = melt(rows, [columns[index] for index in indexes], id_columns).filter(
            "value IS NOT NULL"
        )
        original_index = F.expr(f"array({', '.join(map(str, indexes))})[column_index]")
        return melted.withColumns(
            {"column_index": original_index, "bucket": _bucket(_COARSE_BITS)}
        )

    bits = _COARSE_BITS
    bucket_path = ["bucket"]
    candidates = None
    resolved = []
    if counted is None:
        coarse_counts = _count_buckets(
            melt_and_bucket(range(len(columns))), [*group, *bucket_path], expanding
        )
    else:
        partial_counts = counted.withColumn("value", F.col("low")).withColumn(
            "bucket", _bucket(bits)
        )
        coarse_counts = _expand_counts(
            _merge_counts(partial_counts, [*group, *bucket_path]), expanding
        )
    buckets = _add_cumulative_counts(coarse_counts, group, "bucket")
    rank_buckets = _locate_rank_buckets(_add_target_ranks(buckets, group, shares))
    while bits < _DOUBLE_PRECISION_BITS:
        rank_buckets = materialize(rank_buckets)
        unresolved = rank_buckets.filter("low < high")
        max_count, unresolved_indexes = unresolved.selectExpr(
            "max(n)", "sort_array(collect_set(column_index))"
        ).first()
        if not unresolved_indexes:
            break
        resolved.append(rank_buckets.filter("low = high"))
        target_ranks = unresolved.drop("n", "low", "high", "below")

        if candidates is None and values_in:
            candidates = values_in(
                unresolved.select("column_index", "low", "high")
            ).withColumn("bucket", _bucket(bits))
        elif candidates is None:
            candidates = melt_and_bucket(unresolved_indexes)
        # A single bigint join key is the cheapest to look up. The exact joins below drop any hash collisions.
        join_key = F.xxhash64(*by, "column_index", *bucket_path)
        hashes = target_ranks.select(join_key.alias("wanted"))
        # Without groups, the column and quantile counts bound the lookup, so broadcast it whatever size Spark estimates.
        candidates = candidates.join(
            hashes if by else F.broadcast(hashes),
            join_key == F.col("wanted"),
            "left_semi",
        )
        bits = (
            _DOUBLE_PRECISION_BITS
            if max_count <= sort_limit
            else min(bits + _FINER_BITS, _DOUBLE_PRECISION_BITS)
        )
        if bits < _DOUBLE_PRECISION_BITS:
            candidates = materialize(
                candidates.groupBy(*group, *bucket_path, "value").agg(
                    F.sum("n").alias("n")
                )
            )

        parent_key = [*group, *bucket_path]
        bucket = f"bucket_{bits}"
        bucket_path = [*bucket_path, bucket]
        candidates = candidates.withColumn(bucket, _bucket(bits))
        counts = _count_buckets(candidates, [*parent_key, bucket], expanding)
        if expanding:
            counts = counts.join(target_ranks, parent_key, "left_semi")
        rank_buckets = _locate_rank_buckets(
            _add_cumulative_counts(counts, parent_key, bucket).join(
                target_ranks, parent_key
            )
        )

    quantile_key = [*group, "share", "n_values", "fraction"]
    bounds = reduce(
        DataFrame.union,
        (df.selectExpr(*quantile_key, "low") for df in [*resolved, rank_buckets]),
    )
    # Interpolate from the nearer bound to minimize rounding error.
    interpolation_sql = """CASE WHEN low = high THEN low
        WHEN fraction < 0.5 THEN low + fraction * (high - low)
        ELSE high - (1 - fraction) * (high - low) END"""
    quantile = F.expr(interpolation_sql if interpolate else "low").alias("quantile")
    return (
        bounds.groupBy(*quantile_key)
        .agg(F.min("low").alias("low"), F.max("low").alias("high"))
        .select(
            *by,
            *expanding_columns,
            column_name(columns).alias("column_name"),
            "share",
            "n_values",
            quantile,
        )
    )


def compute_exact_medians(
    rows: DataFrame, columns: Sequence[str], weight: str | None = None
) -> dict[str, float]:
    """Return each column's exact median, omitting columns with no non-null values."""
    medians = exact_quantiles(rows, columns, [0.5], weight=weight)
    return {row.column_name: row.quantile for row in medians.collect()}


def quantile_ranges(
    rows: DataFrame,
    columns: Sequence[str],
    n_ranges: int,
    expanding: ExpandingGroups,
    **scans,
) -> DataFrame:
    """Split each column into up to ``n_ranges`` quantile bins and return their sorted upper bounds as ``tops``.

    Bins follow the t-digest arcsine scale and hold fewer values towards both ends, preserving resolution
    in long tails. Binning depends only on rank, not on magnitude or input row order.
    ``scans`` forwards ``counted`` and ``values_in`` to :func:`exact_quantiles`.
    """
    probabilities = [
        (1 - math.cos(math.pi * step / (n_ranges - 1))) / 2 for step in range(n_ranges)
    ]
    return (
        exact_quantiles(
            rows,
            columns,
            probabilities,
            expanding=expanding,
            interpolate=False,
            **scans,
        )
        .groupBy(expanding.column, "column_name")
        .agg(F.sort_array(F.collect_set("quantile")).alias("tops"))
    )


def _bucket(bits: int) -> Column:
    """Return the bucket ID of ``value`` rounded to ``bits`` significant bits.

    Veltkamp splitting rounds a double to that precision in three operations. The result's low bits
    are zero, which makes a poor hash table key, so it is hashed; xxhash64 is collision-free on eight bytes.
    """
    if bits == _DOUBLE_PRECISION_BITS:
        return F.xxhash64("value")
    clamped = f"greatest(least(value, {MAX_BUCKET_VALUE}D), -{MAX_BUCKET_VALUE}D)"
    scaled = f"{clamped} * {2 ** (_DOUBLE_PRECISION_BITS - bits) + 1}D"
    return F.expr(f"xxhash64({scaled} - ({scaled} - {clamped}))")


def _count_buckets(
    cells: DataFrame, key: list[str], expanding: ExpandingGroups | None
) -> DataFrame:
    """Compute each bucket's count ``n``, minimum ``low`` and maximum ``high``."""
    counts = cells.groupBy(*key).agg(
        *map(F.expr, ("sum(n) AS n", "min(value) AS low", "max(value) AS high"))
    )
    return _expand_counts(counts, expanding)


def _merge_counts(counts: DataFrame, key: list[str]) -> DataFrame:
    """Merge partial counts into one row per bucket."""
    return counts.groupBy(*key).agg(
        *map(F.expr, ("sum(n) AS n", "min(low) AS low", "max(high) AS high"))
    )


def _expand_counts(counts: DataFrame, expanding: ExpandingGroups | None) -> DataFrame:
    """Replicate bucket counts across expanding groups, which avoids replicating the input rows."""
    if not expanding:
        return counts
    return counts.withColumn(
        expanding.column,
        F.expr(f"explode(sequence({expanding.column}, {expanding.last}))"),
    )


def _add_cumulative_counts(
    counts: DataFrame, parent_key: list[str], bucket: str
) -> DataFrame:
    """Return one row per bucket, with ``below`` counting the values in lower buckets of the same parent."""
    cumulative_window = (
        Window.partitionBy(*parent_key)
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    buckets = _merge_counts(counts.repartition(*parent_key), [*parent_key, bucket])
    return buckets.withColumn("below", F.sum("n").over(cumulative_window) - F.col("n"))


def _locate_rank_buckets(ranks: DataFrame) -> DataFrame:
    """Keep the bucket containing each rank and convert the rank to an offset within that bucket."""
    return ranks.withColumn("rank", F.expr("rank - below")).filter(
        "rank >= 0 AND rank < n"
    )


def _add_target_ranks(
    buckets: DataFrame, group: list[str], shares: Sequence[float]
) -> DataFrame:
    """Pair each bucket with the two zero-based ranks that bracket each quantile of its group."""
    position = "share * (n_values - 1)"
    return (
        buckets.withColumn("n_values", F.sum("n").over(Window.partitionBy(*group)))
        .withColumn("share", F.explode(F.lit([float(prob) for prob in shares])))
        .selectExpr(
            "*",
            f"{position} - floor({position}) AS fraction",
            f"explode(array(floor({position}), ceil({position}))) AS rank",
        )
    )
