"""Load CSV deliveries into stored tables and quarantine rejected records.

A data folder holds its deliveries either as plain files or archived in the ``csv_lines`` table.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import run_in_parallel
from panelcast.sources import csv_files
from panelcast.sources.csv_headers import read_by_header
from panelcast.sources.csv_layouts import CSV_LAYOUTS, CsvLayout
from panelcast.sources.folders import ScratchFolder
from panelcast.sources.sinks import materialize
from panelcast.sources.stored_table import StoredTable
from panelcast.sources.tables import (
    SalesInputs,
    has_table,
    read_holidays,
    read_inputs,
    read_table,
)


def load_inputs(spark: SparkSession, data_dir: str, folder: str) -> SalesInputs:
    """Read the typed tables in ``data_dir``, falling back to loading its CSV files into ``folder``."""
    if has_table(spark, data_dir, "dept_sales"):
        return read_inputs(spark, data_dir)
    return load_csv_inputs(spark, data_dir, folder)


def load_csv_inputs(spark: SparkSession, data_dir: str, folder: str) -> SalesInputs:
    """Load all three CSV file types, quarantining every row of a key that has conflicting values."""

    def load_table(layout: CsvLayout) -> DataFrame:
        return _quarantine_conflicts(
            load_csv(spark, data_dir, layout, folder), layout, folder
        )

    tables = run_in_parallel(
        spark, [partial(load_table, layout) for layout in CSV_LAYOUTS]
    )
    return SalesInputs(*tables, read_holidays(spark, data_dir), sales_are_distinct=True)


def load_csv(
    spark: SparkSession, data_dir: str, layout: CsvLayout, folder: str
) -> DataFrame:
    """Load one file type into a typed table, keeping duplicates, and quarantine invalid lines with a reason."""

    def write_valid_rows() -> DataFrame:
        lines = csv_files.read_lines(spark, resolve_csv_paths(spark, data_dir, layout))
        return StoredTable(spark, f"{folder}/{layout.table}").replace(
            csv_files.parse_valid_rows(lines, layout)
        )

    def quarantine_rejected_lines() -> None:
        _quarantine(
            rejected_lines(spark, data_dir, layout), folder, f"{layout.table}_lines"
        )

    parsed_df, _ = run_in_parallel(spark, [write_valid_rows, quarantine_rejected_lines])
    return parsed_df


def load_by_header(
    spark: SparkSession, paths: Sequence[str], layout: CsvLayout, folder: str
) -> DataFrame:
    """Read files by header and return one row per key. Quarantine rejected files, invalid lines and key conflicts."""
    read_result = read_by_header(spark, paths, layout)
    deduplicated_df, *_ = run_in_parallel(
        spark,
        [
            lambda: _quarantine_conflicts(
                materialize(read_result.rows), layout, folder
            ),
            partial(
                _quarantine, read_result.bad_lines, folder, f"{layout.table}_lines"
            ),
            partial(
                _quarantine, read_result.refused_files, folder, f"{layout.table}_files"
            ),
        ],
    )
    return deduplicated_df


def delivered_lines(
    spark: SparkSession, data_dir: str, layout: CsvLayout, only: Column | None = None
) -> DataFrame:
    """Return each ``line`` of a file type with its ``source_file`` and ``line_no``, optionally filtered by ``only``."""
    if not has_table(spark, data_dir, "csv_lines"):
        return csv_files.read_numbered_lines(
            spark, csv_files.find_files(spark, data_dir, layout), only
        )
    archived_df = csv_files.archived_files(
        read_table(spark, data_dir, "csv_lines"), layout
    )
    lines = archived_df.select(
        F.concat_ws("/", "export_id", "file_name").alias("source_file"),
        "line_no",
        "line",
    )
    return lines if only is None else lines.filter(only)


def rejected_lines(spark: SparkSession, data_dir: str, layout: CsvLayout) -> DataFrame:
    """Return the lines that fail validation with their ``reason``, excluding the first line of each file."""
    line = F.col("line")
    invalid_lines = delivered_lines(spark, data_dir, layout, only=~layout.is_good(line))
    return invalid_lines.filter("line_no != 1").withColumn("reason", layout.fault(line))


def resolve_csv_paths(
    spark: SparkSession, data_dir: str, layout: CsvLayout, own_headers: bool = False
) -> list[str]:
    """Return the paths for one file type, unpacking archived files to a scratch folder kept until application exit."""
    if not has_table(spark, data_dir, "csv_lines"):
        return csv_files.find_files(spark, data_dir, layout)
    scratch_path = ScratchFolder(spark).table_path
    csv_files.unpack_exports(
        read_table(spark, data_dir, "csv_lines"), layout, scratch_path, own_headers
    )
    return csv_files.find_files(spark, scratch_path, layout)


def _quarantine_conflicts(rows: DataFrame, layout: CsvLayout, folder: str) -> DataFrame:
    key = list(layout.key)
    flagged = materialize(csv_files.deduplicate_and_flag_conflicts(rows, key))
    conflicts = rows.join(flagged.filter("conflict"), key, "left_semi").withColumn(
        "reason", F.lit("conflicting_key")
    )
    _quarantine(conflicts, folder, f"{layout.table}_conflicts")
    return flagged.filter("NOT conflict").drop("conflict")


def _quarantine(rows: DataFrame, folder: str, name: str) -> None:
    StoredTable(rows.sparkSession, f"{folder}/quarantine/{name}").replace(rows)
