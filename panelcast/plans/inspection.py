"""Jobs that inspect data before training: profiling, validation, feature screening and drift detection."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import COVARIATES, KEY, SALES
from panelcast.models.matrices import stored_matrix
from panelcast.operators.features import (
    MODEL_INPUTS,
    feature_table,
    fill_missing,
    training_matrix,
    with_stored_sales,
)
from panelcast.operators.folds import before_holdout
from panelcast.operators.ordering import get_first_distinct_rows
from panelcast.operators.profiling import (
    count_duplicates_and_conflicts,
    describe,
    compute_input_drift,
    summarize_missing_values,
    compute_sales_correlations,
)
from panelcast.operators.series import labelled
from panelcast.operators.sketches import (
    estimate_coverage,
    estimate_fill_values,
    estimate_quartiles,
)
from panelcast.operators.validation import find_violations, summarize_checks
from panelcast.session import run_in_parallel
from panelcast.sources.csv_layouts import CSV_LAYOUTS, CsvLayout
from panelcast.sources.deliveries import (
    delivered_lines,
    load_csv,
    load_csv_inputs,
    load_inputs,
)
from panelcast.sources.folders import resolve_output_folder
from panelcast.sources.sinks import COMPACT_WRITE_OPTIONS
from panelcast.sources.stored_table import StoredTable
from panelcast.sources.tables import SalesInputs, has_table, read_inputs, read_table

log = logging.getLogger(__name__)


def inspect_raw_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each column of the three raw tables, falling back to CSV files, and report their first five rows."""
    folder = resolve_output_folder(spark, output_dir, "inspection")

    def profile_source(layout: CsvLayout) -> DataFrame:
        if has_table(spark, data_dir, layout.table):
            return _profile_table(
                read_table(spark, data_dir, layout.table), layout, folder
            )
        return _profile_table(load_csv(spark, data_dir, layout, folder), layout, folder)

    return reduce(
        DataFrame.union,
        run_in_parallel(
            spark, [partial(profile_source, layout) for layout in CSV_LAYOUTS]
        ),
    )


def inspect_csv_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feature_report: bool = False,
) -> DataFrame:
    """Profile the raw CSV files, including the malformed lines, duplicates and conflicts that an import drops.

    Writes the first five rows of each table, and a list of files with unexpected headers, to ``output_dir``.
    With ``feature_report``, also writes a missing-value summary of the feature table built from the files.
    """
    folder = resolve_output_folder(spark, output_dir, "inspection")

    def profile_source(layout: CsvLayout) -> DataFrame:
        df = load_csv(spark, data_dir, layout, folder)
        _report_headers(delivered_lines(spark, data_dir, layout), layout, folder)
        n_rejected = (
            StoredTable(spark, f"{folder}/quarantine/{layout.table}_lines")
            .read()
            .count()
        )
        profile = _profile_table(df, layout, folder).withColumn(
            "n_bad", F.lit(n_rejected).cast("bigint")
        )
        duplicate_counts = count_duplicates_and_conflicts(df, layout.key)
        return profile.join(duplicate_counts, "column_name").select(
            *profile.columns, *duplicate_counts.columns[1:]
        )

    profiles = run_in_parallel(
        spark, [partial(profile_source, layout) for layout in CSV_LAYOUTS]
    )
    if feature_report:
        missing_summary = _report_features(
            load_csv_inputs(spark, data_dir, folder), folder
        )
        StoredTable(spark, f"{folder}/feature_report").replace(missing_summary)
    return reduce(DataFrame.union, profiles)


def preview_sales_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` distinct sales rows in key order."""
    return get_first_distinct_rows(
        read_table(spark, data_dir, "dept_sales"), KEY, count
    )


def validate_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ten data quality checks on the feature job's inputs, write the failing keys, and return their counts."""
    inputs = read_inputs(spark, data_dir)
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir, 'validation')}/offenders"
    )
    return summarize_checks(inputs, table.replace(find_violations(inputs)))


def feature_table_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the feature table from typed tables or CSV files, report its first rows, and count its remaining nulls."""
    folder = resolve_output_folder(spark, output_dir, "feature-report")
    return _report_features(load_inputs(spark, data_dir, folder), folder)


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the features by their correlation with sales."""
    return compute_sales_correlations(
        training_matrix(feature_table(read_inputs(spark, data_dir))), MODEL_INPUTS
    )


def input_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature drift and missing values in the holdout period (the last sixth of the dates)."""
    inputs = read_inputs(spark, data_dir)
    return compute_input_drift(
        training_matrix(feature_table(inputs)),
        MODEL_INPUTS,
        before_holdout(labelled(inputs.sales)),
    )


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of sales and of every covariate, in one pass over each table."""
    sales_quartiles = estimate_quartiles(
        read_table(spark, data_dir, "dept_sales"), [SALES]
    )
    return sales_quartiles.union(
        estimate_quartiles(read_table(spark, data_dir, "covariates"), COVARIATES)
    )


def approx_input_medians(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training matrix with nulls imputed by approximate medians, and return those medians."""
    folder = resolve_output_folder(spark, output_dir, "filled-matrix")
    matrix = stored_matrix(read_inputs(spark, data_dir))
    medians_df = StoredTable(spark, f"{folder}/fill_values").replace(
        estimate_fill_values(matrix, MODEL_INPUTS)
    )
    fill_values = dict(
        medians_df.filter("n_filled > 0").select("feature", "fill_value").collect()
    )
    StoredTable(spark, f"{folder}/matrix", options=COMPACT_WRITE_OPTIONS).replace(
        fill_missing(matrix, fill_values)
    )
    return medians_df


def approx_panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct counts of stores and series with sales, and the cumulative distinct series count."""
    return estimate_coverage(read_table(spark, data_dir, "dept_sales"))


def _profile_table(df: DataFrame, layout: CsvLayout, folder: str) -> DataFrame:
    _report_sample(df.orderBy(*layout.key).limit(5), folder, layout.table)
    return describe(df).select(F.lit(layout.table).alias("table_name"), "*")


def _report_features(inputs: SalesInputs, folder: str) -> DataFrame:
    inputs = with_stored_sales(inputs)
    features = feature_table(inputs)
    # Spark pushes the series predicate below the feature computation, so the sample is built from only a few rows.
    keys = inputs.sales.orderBy(KEY).take(3)
    series_filter = F.col("store").isin([key.store for key in keys]) & F.col(
        "dept"
    ).isin([key.dept for key in keys])
    _report_sample(
        features.filter(series_filter).orderBy(KEY).limit(3), folder, "features"
    )
    return summarize_missing_values(features)


def _report_headers(lines: DataFrame, layout: CsvLayout, folder: str) -> None:
    """Record the files that lack the expected header, since loading them by position may swap columns."""
    header = F.when(F.col("line_no") == 1, F.col("line"))
    files = lines.groupBy("source_file").agg(
        F.max(header).alias("header"), F.max(layout.is_header(header)).alias("ok")
    )
    table = StoredTable(
        lines.sparkSession, f"{folder}/unexpected_headers/{layout.table}"
    )
    if count := table.replace(files.filter("ok IS NOT TRUE").drop("ok")).count():
        log.warning(
            "%d file(s) named %s lack the expected header; see %s",
            count,
            layout.file_name,
            table.folder,
        )


def _report_sample(sample_df: DataFrame, folder: str, table_name: str) -> None:
    """Write the sample rows with all their columns, and log them."""
    stored_df = StoredTable(
        sample_df.sparkSession, f"{folder}/first_{table_name}"
    ).replace(sample_df)
    lines = [
        ", ".join(map(str, values))
        for values in [stored_df.columns, *stored_df.collect()]
    ]
    log.info("The columns and first rows of %s:\n%s", table_name, "\n".join(lines))
