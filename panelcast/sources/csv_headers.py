"""Read CSV files with any column order by matching the column names in each file's header."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.csv_files import parse_valid_rows, read_numbered_lines
from panelcast.sources.csv_layouts import CsvLayout, cleaned, is_blank
from panelcast.sources.sinks import materialize


class HeaderReadResult(NamedTuple):
    """Parsed ``rows`` and ``bad_lines`` from files with valid headers, plus ``refused_files`` with invalid ones."""

    rows: DataFrame
    bad_lines: DataFrame
    refused_files: DataFrame


def read_by_header(
    spark: SparkSession, paths: Sequence[str], layout: CsvLayout
) -> HeaderReadResult:
    """Read all files at or under ``paths``, regardless of file name.

    A file is accepted if its header contains each layout column exactly once; extra columns are ignored.
    Otherwise the whole file is rejected and its ``missing`` and ``repeated`` columns are reported. Each line's
    fields are reordered to match the layout, then validated with the same rules as a file read by position.
    """
    lines = read_numbered_lines(spark, paths)
    headers_df = materialize(_find_columns(lines.filter("line_no = 1"), layout))
    has_valid_header = F.size("missing") + F.size("repeated") == 0

    fields = F.split("raw_line", ",")
    reordered_line = F.concat_ws(
        ",",
        *(F.get(fields, F.get("places", index)) for index in range(len(layout.cells)))
    )
    data_lines = (
        lines.filter("line_no != 1")
        .withColumnRenamed("line", "raw_line")
        .join(headers_df.filter(has_valid_header), "source_file")
        .withColumn(
            "line",
            F.when(F.size(fields) == F.col("width"), reordered_line).otherwise(""),
        )
    )
    reason = (
        F.when(is_blank(F.col("raw_line")), "blank")
        .when(F.size(fields) != F.col("width"), "wrong_width")
        .otherwise(layout.fault(F.col("line")))
    )
    invalid_lines = data_lines.filter(~layout.is_good(F.col("line")))
    return HeaderReadResult(
        parse_valid_rows(data_lines, layout),
        invalid_lines.select(
            "source_file",
            "line_no",
            F.col("raw_line").alias("line"),
            reason.alias("reason"),
        ),
        headers_df.filter(~has_valid_header).select(
            "source_file", "missing", "repeated"
        ),
    )


def _find_columns(header_lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return each file's column count, zero-based layout column positions, and missing or duplicate columns."""
    actual = F.transform(F.split("line", ","), cleaned)
    expected = F.lit([column.title for column in layout.cells])
    return header_lines.select(
        "source_file",
        F.size(actual).alias("width"),
        F.transform(
            expected, lambda name: F.array_position(actual, name).cast("int") - 1
        ).alias("places"),
        F.array_except(expected, actual).alias("missing"),
        F.filter(
            expected,
            lambda name: F.size(F.array_remove(actual, name)) < F.size(actual) - 1,
        ).alias("repeated"),
    )
