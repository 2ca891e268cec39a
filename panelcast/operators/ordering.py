"""Global ordering and row numbering without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from panelcast.sources.sinks import materialize
from panelcast.sources.tables import create_local_dataframe

# Spark pads part file numbers to five digits; with more files, file name order would not match row order.
MAX_RANGES = 100_000
# Number of low bits in which monotonically_increasing_id stores the row index within a partition.
_ROW_INDEX_BITS = 33


def range_partition(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition into ascending ranges of roughly equal size. A large store spans multiple partitions."""
    if int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) > MAX_RANGES:
        return df.repartitionByRange(MAX_RANGES, *columns)
    return df.repartitionByRange(*columns)


def with_row_position(
    df: DataFrame, order_cols: Sequence[str], weight_col: str | None = None
) -> tuple[DataFrame, int]:
    """Return ``df`` with a zero-based ``row_position``, and the total row count. ``order_cols`` must be a unique key.

    With ``weight_col``, each row counts as that many rows and gets the position of the first. A position is the
    row's offset within its partition plus the sizes of all earlier partitions. The partitions are materialized
    so that their sizes remain valid if an executor is lost. One count per partition is collected to the driver.
    """
    weight = F.col(weight_col) if weight_col else F.lit(1)
    partitioned = (
        range_partition(df, order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("range", F.spark_partition_id())
    )
    if weight_col:
        cumulative_window = (
            Window.partitionBy("range")
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        local_position = F.sum(weight).over(cumulative_window) - weight
    else:
        local_position = F.monotonically_increasing_id() % 2**_ROW_INDEX_BITS
    indexed = materialize(partitioned.withColumn("row_position", local_position))
    sizes = dict(indexed.groupBy("range").agg(F.sum(weight)).collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    global_position = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[range] + row_position"
    )
    return (
        indexed.withColumn("row_position", global_position).drop("range"),
        offsets[-1],
    )


def with_group_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a per-group ``row_number`` for groups too large for a single task. Group keys must not be null."""
    indexed, _ = with_row_position(df, [*group_cols, *order_cols])
    group_starts = indexed.groupBy(*group_cols).agg(
        F.min("row_position").alias("group_start")
    )
    return (
        indexed.join(materialize(group_starts), list(group_cols))
        .withColumn(output_col, F.expr("row_position - group_start + 1"))
        .drop("row_position", "group_start")
    )


def allow_skew_join(lookup: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it on its grouping key to a potentially skewed table.

    Adaptive query execution splits a hot key only if both sides of the join read directly from a shuffle.
    Without the hint, the aggregate would run in the join's stage and keep the hot key in a single task.

    If the key may have very low cardinality, materialize the aggregate instead. Spark then knows its size up front,
    whereas a broadcast join chosen after the shuffle would run in at most one task per distinct key.
    """
    return lookup.hint("rebalance")


def get_first_distinct_rows(
    df: DataFrame, key_cols: Sequence[str], limit: int, page_rows: int = 32
) -> DataFrame:
    """Return the first ``limit`` rows in key order, deduplicated by key, without a shuffle.

    Each task returns only its top ``page_rows`` rows. If duplicates leave too few distinct keys, the next scan
    resumes after the page's last key (keyset pagination), so at most ``limit`` scans are needed.
    """
    rows_by_key: dict[tuple, Row] = {}
    remaining = df
    while len(rows_by_key) < limit:
        page = remaining.orderBy(*key_cols).take(page_rows)
        rows_by_key |= {tuple(row[name] for name in key_cols): row for row in page}
        if len(page) < page_rows:
            break
        remaining = df.filter(
            F.struct(*key_cols)
            > F.struct(*(F.lit(page[-1][name]).alias(name) for name in key_cols))
        )
    return create_local_dataframe(
        df.sparkSession, list(rows_by_key.values())[:limit], df.schema
    )
