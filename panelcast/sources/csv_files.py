"""Raw CSV ingestion: read a data folder, separate valid and invalid lines, and audit files.

A data folder contains ``train.csv``, ``stores.csv`` and ``features.csv``, directly or in one subfolder
per delivery. Each may be a single file or a Spark-style directory of part files.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from panelcast.sources.csv_layouts import (
    CSV_LAYOUTS,
    CsvLayout,
    is_blank,
    strip_carriage_return,
)
from panelcast.sources.folders import find_last_match
from panelcast.sources.sinks import materialize


def find_files(spark: SparkSession, csv_dir: str, layout: CsvLayout) -> list[str]:
    """Return the paths and glob patterns under ``csv_dir`` that match files for the layout."""
    paths = [
        f"{csv_dir}/{pattern}"
        for pattern in _places(layout)
        if find_last_match(spark, f"{csv_dir}/{pattern}")
    ]
    if not paths:
        raise FileNotFoundError(
            f"Neither {csv_dir} nor a folder in it holds {layout.file_name}."
        )
    return paths


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the paths recursively, returning each ``line`` with its ``source_file``."""
    return _lines(spark.read, list(paths))


def read_numbered_lines(
    spark: SparkSession, paths: Sequence[str], predicate: Column | None = None
) -> DataFrame:
    """Read lines like :func:`read_lines`, adding a one-based ``line_no`` and optionally filtering by ``predicate``.

    Large files are read in splits, so a line's number is its position in its split plus the line counts of the
    file's preceding splits. Row IDs are materialized because a rescan on fewer executors could split differently.
    """
    split_start = F.col("_metadata.file_block_start").alias("block")
    row_id = F.monotonically_increasing_id().alias("place")
    lines = _lines(spark.read, list(paths), split_start, row_id)
    lines = materialize(
        lines
        if predicate is None
        else lines.withColumn("line", F.when(predicate, F.col("line")))
    )
    split_stats = lines.groupBy("source_file", "block").agg(
        F.count("*").alias("size"), F.max("place").alias("last_place")
    )
    offset = F.sum("size").over(
        Window.partitionBy("source_file").orderBy("block")
    ) - F.col("last_place")
    split_offsets = materialize(
        split_stats.select("source_file", "block", offset.alias("shift"))
    )
    lines_with_offsets = lines.filter("line IS NOT NULL").join(
        split_offsets, ["source_file", "block"]
    )
    return lines_with_offsets.selectExpr(
        "source_file", "place + shift AS line_no", "line"
    )


def stream_lines(
    spark: SparkSession, csv_dir: str, layout: CsvLayout, files_per_batch: int = 1000
) -> DataFrame:
    """Stream lines from the layout's files as they arrive in ``csv_dir``."""
    path_glob = f"{csv_dir}/{{{','.join(_places(layout))}}}"
    return _lines(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch), path_glob
    )


def archived_files(csv_lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Filter the archive table to the layout's files and add a ``line`` column with the carriage return stripped."""
    lines = csv_lines.filter(F.col("file_name") == layout.file_name)
    return lines.withColumn("line", strip_carriage_return(F.col("line_text")))


def get_archived_lines(csv_lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return the lines from :func:`archived_files`, skipping the first line of each export."""
    return archived_files(csv_lines, layout).filter("line_no != 1")


def parse_valid_rows(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse valid lines into typed rows. Headers always fail validation, so they may appear anywhere or be absent."""
    line = F.col("line")
    return lines.filter(layout.is_good(line)).select(layout.values(line))


def bad_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return the lines rejected by :func:`parse_valid_rows`, each with a rejection ``reason``."""
    line = F.col("line")
    return lines.filter(~layout.is_good(line)).withColumn("reason", layout.fault(line))


def differs(column: str) -> Column:
    """Return an aggregate that is true if the column has multiple distinct values, counting null as a value."""
    return F.expr(
        f"(min({column}) < max({column}) OR count({column}) NOT IN (0, count(*))) IS TRUE"
    )


def deduplicate_and_flag_conflicts(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate by key, setting ``conflict`` where duplicates disagree. Values are valid only if it is false."""
    value_cols = [name for name in df.columns if name not in key_cols]
    has_conflict = F.array_contains(F.array(*map(differs, value_cols)), True).alias(
        "conflict"
    )
    return df.groupBy(*key_cols).agg(
        *(F.min(name).alias(name) for name in value_cols), has_conflict
    )


def unpack_exports(
    csv_lines: DataFrame,
    layout: CsvLayout,
    csv_dir: str,
    preserve_headers: bool = False,
    lines_per_part: int = 1_000_000,
) -> None:
    """Restore the layout's files from the archive table into a data folder.

    Each export is hash-partitioned into part files of about ``lines_per_part`` lines, so large exports are
    written in parallel. Each part starts with the standard header or, with ``preserve_headers``, the export's
    first line. The preserved header is blank unless the export has exactly one row with ``line_no = 1``.
    """
    lines = archived_files(csv_lines, layout)
    source_header = F.expr(
        "IF(count_if(line_no = 1) = 1, max(IF(line_no = 1, line_text, NULL)), '')"
    )
    header = (source_header if preserve_headers else F.lit(layout.header)).alias(
        "header"
    )
    exports = materialize(
        lines.groupBy("export_id").agg(
            F.ceil(F.count("*") / lines_per_part).alias("n_parts"), header
        )
    )
    header_lines = exports.selectExpr(
        "export_id", "explode(sequence(0, n_parts - 1)) AS part", "header AS line_text"
    )
    data_lines = lines.filter("line_no != 1").join(exports, "export_id")
    data_lines = data_lines.selectExpr(
        "export_id",
        "pmod(xxhash64(line_id), n_parts) AS part",
        "line_text",
        "line_no",
        "line_id",
    )
    partition_cols = ["export_id", "part"]
    (
        header_lines.unionByName(data_lines, allowMissingColumns=True)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, F.asc_nulls_first("line_no"), "line_id")
        .select(*partition_cols, "line_text")
        .write.partitionBy(partition_cols)
        .text(f"{csv_dir}/{layout.file_name}", lineSep="\n")
    )


def audit_files(lines: DataFrame, file_id_col: str) -> DataFrame:
    """Validate each file's header and count its remaining lines by validation status.

    ``lines`` must have ``file_name``, ``line_no`` and ``line``; ``file_id_col`` distinguishes files with the same name.
    """

    def check_by_layout(predicate: Callable[[CsvLayout, Column], Column]) -> Column:
        file_name = F.col("file_name")
        return F.coalesce(
            *(
                F.when(file_name == layout.file_name, predicate(layout, F.col("line")))
                for layout in CSV_LAYOUTS
            )
        )

    line_status = (
        F.when(
            F.col("line_no") == 1,
            F.when(check_by_layout(CsvLayout.is_header), "header"),
        )
        .when(is_blank(F.col("line")), "blank")
        .when(check_by_layout(CsvLayout.is_good), "good")
        .when(check_by_layout(CsvLayout.has_wrong_width), "wrong_width")
        .otherwise("bad_value")
    )
    statuses = ("blank", "wrong_width", "good", "bad_value")
    return (
        lines.withColumn("verdict", line_status)
        .groupBy(file_id_col, "file_name")
        .agg(
            (F.count_if(F.col("verdict") == "header") > 0).alias("header_ok"),
            F.count_if(F.col("line_no") != 1).alias("n_lines"),
            *(
                F.count_if(F.col("verdict") == status).alias(f"n_{status}")
                for status in statuses
            ),
        )
    )


def _places(layout: CsvLayout) -> list[str]:
    return [layout.file_name, f"*/{layout.file_name}"]


def _lines(
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
    *extra_cols: Column,
) -> DataFrame:
    raw_lines = reader.schema("value string").text(
        paths, lineSep="\n", recursiveFileLookup=True
    )
    line = strip_carriage_return(F.col("value")).alias("line")
    return raw_lines.select(
        F.col("_metadata.file_path").alias("source_file"), line, *extra_cols
    )
