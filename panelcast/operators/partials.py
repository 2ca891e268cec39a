"""Tree aggregation for array-valued state: compute partial aggregates per partition, then merge them level by level."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAN_IN = 32


def tree_aggregate(
    df: DataFrame,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    merge: Callable[[pa.Table], pa.Table],
    schema: str,
    key_cols: Sequence[str],
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Reduce ``df`` to few enough partial aggregates per key for a single task to finalize.

    ``aggregate_partition`` turns a partition into partial aggregates with the given ``schema``, and ``merge``
    combines several partials of the same key into one. Input rows are never shuffled, so a key may span any
    number of partitions, and no task merges partials from more than ``fan_in`` upstream tasks.
    """

    def merge_group(group: pa.Table) -> pa.Table:
        return merge(group).append_column("part", group["part"][:1])

    partials = df.mapInArrow(aggregate_partition, schema).withColumn(
        "part", F.spark_partition_id()
    )
    n_partitions = df.rdd.getNumPartitions()
    while n_partitions > fan_in:
        n_partitions = -(-n_partitions // fan_in)
        grouped = partials.withColumn("part", F.col("part") % n_partitions).groupBy(
            *key_cols, "part"
        )
        partials = grouped.applyInArrow(merge_group, f"{schema}, part int")
    return partials.drop("part")
