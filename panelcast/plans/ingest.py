"""Jobs that ingest raw CSV files."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.context import merge_context
from panelcast.operators.features import feature_table
from panelcast.session import run_in_parallel
from panelcast.sources.csv_files import archived_files, audit_files
from panelcast.sources.csv_layouts import (
    COVARIATES_CSV,
    CSV_LAYOUTS,
    SALES_CSV,
    STORES_CSV,
    CsvLayout,
)
from panelcast.sources.deliveries import (
    resolve_csv_paths,
    delivered_lines,
    load_by_header,
    load_csv,
    load_csv_inputs,
    rejected_lines,
)
from panelcast.sources.folders import resolve_output_folder, new_edition
from panelcast.sources.sinks import write_table
from panelcast.sources.stored_table import StoredTable
from panelcast.sources.tables import has_table, read_table


def audit_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file against its schema before loading; a header with reordered columns is invalid.

    Archived files are identified by ``export_id``, plain files by ``source_file``.
    """
    if has_table(spark, data_dir, "csv_lines"):
        archive = read_table(spark, data_dir, "csv_lines")
        return audit_files(
            _union_csv_lines(partial(archived_files, archive)), "export_id"
        )
    return audit_files(
        _union_csv_lines(partial(delivered_lines, spark, data_dir)), "source_file"
    )


def load_sales_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the sales files into a typed table, and quarantine malformed lines."""
    return load_csv(
        spark, data_dir, SALES_CSV, resolve_output_folder(spark, output_dir, "sales")
    )


def load_stores_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the store files into a typed table, and quarantine malformed lines."""
    return load_csv(
        spark, data_dir, STORES_CSV, resolve_output_folder(spark, output_dir, "stores")
    )


def load_covariates_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the covariate files into a typed table, and quarantine malformed lines."""
    return load_csv(
        spark,
        data_dir,
        COVARIATES_CSV,
        resolve_output_folder(spark, output_dir, "covariates"),
    )


def count_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines rejected by the loaders, by file type and reason."""
    rejected_df = _union_csv_lines(partial(rejected_lines, spark, data_dir))
    return rejected_df.groupBy("file_name", "reason").agg(F.count("*").alias("n_lines"))


def merge_csv_by_header(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    sales_path: str | None = None,
    stores_path: str | None = None,
    covariates_path: str | None = None,
) -> DataFrame:
    """Load sales, stores and covariates by the column names in each file's header, and join them.

    Each source is read from its own path (a file with any name, or a folder), falling back to ``data_dir``.
    Files with missing or duplicate columns, malformed lines and conflicting keys are recorded in the quarantine.
    """
    folder = resolve_output_folder(spark, output_dir, "merged")

    def load_source(layout: CsvLayout, path: str | None) -> DataFrame:
        paths = (
            [path]
            if path
            else resolve_csv_paths(spark, data_dir, layout, own_headers=True)
        )
        return load_by_header(spark, paths, layout, folder)

    sources = zip(CSV_LAYOUTS, (sales_path, stores_path, covariates_path), strict=True)
    return merge_context(
        *run_in_parallel(spark, [partial(load_source, *source) for source in sources])
    )


def import_csv_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the CSV files into a folder of typed tables for all other jobs to read, and return their row counts.

    Each call writes a new version under ``output_dir``, and downstream jobs read the latest complete version.
    """
    folder = resolve_output_folder(spark, output_dir, "tables")
    inputs = load_csv_inputs(spark, data_dir, f"{folder}/loading")
    tables = {
        "dept_sales": inputs.sales,
        "stores": inputs.stores,
        "covariates": inputs.covariates,
        "holiday_weeks": inputs.holidays,
    }
    with new_edition(spark, folder) as version_dir:
        written = {
            name: write_table(df, f"{version_dir}/{name}.parquet")
            for name, df in tables.items()
        }
    counts = [
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
        for name, df in written.items()
    ]
    return reduce(DataFrame.union, counts)


def build_features_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the feature table from the three CSV sources. A rerun overwrites the whole table."""
    folder = resolve_output_folder(spark, output_dir, "features")
    return StoredTable(spark, f"{folder}/features").replace(
        feature_table(load_csv_inputs(spark, data_dir, folder))
    )


def _union_csv_lines(reader: Callable[[CsvLayout], DataFrame]) -> DataFrame:
    """Union the lines of all three CSV layouts, tagging each line with its layout's ``file_name``."""
    return reduce(
        DataFrame.union,
        (
            reader(layout).withColumn("file_name", F.lit(layout.file_name))
            for layout in CSV_LAYOUTS
        ),
    )
