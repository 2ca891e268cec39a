"""Writers for results and intermediate tables. Existing files are never overwritten."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from panelcast.sources.folders import ScratchFolder

# Writer options for large tables of doubles: dictionary encoding would hide repetition that zstd can compress.
COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}


def write_table(
    rows: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` to a new Parquet table and return a DataFrame that reads from it."""
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared folder for reuse without recomputation.

    Unlike a cache, the copy survives executor loss, and later scans benefit from column pruning, predicate
    pushdown and size statistics that Spark uses to choose join strategies.
    """
    return write_table(rows, ScratchFolder(rows.sparkSession).table_path, options)
