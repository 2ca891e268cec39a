"""Tests for jobs that read a directory of raw CSV files, through the Python API and the CLI."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from panelcast import cli
from panelcast.plans import features_sql, ingest, ingest_sql, inspection, inspection_sql
from panelcast.sources.csv_files import read_numbered_lines
from panelcast.sources.csv_layouts import CSV_LAYOUTS
from panelcast.sources.stored_table import StoredTable
from panelcast.sources.tables import read_table
from tests import brute_force
from tests.awkward_chain import SALES_HEADER
from tests.support import assert_same_rows, friday, read_rows, run_sql, settings


@pytest.fixture(scope="module")
def csv_dir(sample_dir, tmp_path_factory) -> str:
    """Export the three main sample tables as CSV files, without a holiday calendar."""
    directory = tmp_path_factory.mktemp("csv")
    for layout in CSV_LAYOUTS:
        pdf = read_rows(sample_dir, layout.table).to_pandas(integer_object_nulls=True)
        pdf.to_csv(
            directory / layout.file_name,
            header=layout.header.split(","),
            index=False,
            na_rep="NA",
        )
    return str(directory)


def test_tables_round_trip_through_csv(spark, sample_dir, csv_dir, tmp_path):
    row_counts = dict(ingest.import_csv_folder(spark, csv_dir, str(tmp_path)).collect())
    for layout in CSV_LAYOUTS:
        original = read_table(spark, sample_dir, layout.table).distinct().toArrow()
        assert_same_rows(
            read_table(spark, str(tmp_path), layout.table), original, rel=0, near_zero=0
        )
        assert row_counts[layout.table] == original.num_rows


def test_feature_table_build_is_idempotent(spark, sample_dir, csv_dir, tmp_path):
    for _ in range(2):
        ingest.build_features_from_csv(spark, csv_dir, str(tmp_path))
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/features").read(),
        run_sql(sample_dir, features_sql.FEATURE_TABLE),
    )


def test_every_line_is_loaded_or_quarantined_with_reason(spark, tmp_path):
    # Synthetic, deliberately malformed lines.
    reasons = {
        SALES_HEADER: "header",
        " ": "blank",
        "1,2,2010-01-01,3": "wrong_width",
        "x,2,2010-01-01,3,true": "bad_store",
        "1,2,2010-02-30,3,true": "bad_week_date",
        "1,2,2010-01-01,3e2,true": "bad_weekly_sales",
        "1,2,2010-01-01,3,": "bad_is_holiday",
    }
    (tmp_path / "train.csv").write_bytes(
        "\r\n".join([SALES_HEADER, *reasons, '1, "2" ,2010-01-01,NaN,TRUE']).encode()
    )
    assert ingest.load_sales_csv(spark, str(tmp_path), f"{tmp_path}/out").collect() == [
        (1, 2, friday(0), None, True)
    ]
    quarantine = (
        StoredTable(spark, f"{tmp_path}/out/quarantine/dept_sales_lines")
        .read()
        .collect()
    )
    assert sorted((row.line_no, (row.line, row.reason)) for row in quarantine) == list(
        enumerate(reasons.items(), 2)
    )
    assert {Path(row.source_file).name for row in quarantine} == {"train.csv"}


def test_missing_file_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="stores.csv"):
        ingest.load_stores_csv(spark, str(tmp_path))


def test_quarantines_all_rows_with_conflicting_keys(spark, awkward_dir, tmp_path):
    ingest.import_csv_folder(spark, awkward_dir, str(tmp_path))
    conflicts = (
        StoredTable(spark, f"{tmp_path}/loading/quarantine/stores_conflicts")
        .read()
        .orderBy("store_size")
    )
    assert conflicts.collect() == [
        (2, "B", None, "conflicting_key"),
        (2, "B", 5, "conflicting_key"),
    ]


def test_rejected_line_counts_reconcile_with_audit(spark, awkward_dir):
    audit = (
        run_sql(awkward_dir, ingest_sql.FILE_AUDIT)
        .to_pandas()
        .groupby("file_name")
        .sum()
    )
    rejected = ingest.count_rejected_lines(spark, awkward_dir).toPandas()
    assert (
        rejected.groupby("file_name").n_lines.sum().to_dict()
        == (audit.n_lines - audit.n_good).to_dict()
    )


def test_rejected_line_counts_reconcile_with_quarantine(spark, awkward_dir, tmp_path):
    ingest.import_csv_folder(spark, awkward_dir, str(tmp_path))
    quarantined = Counter(
        (layout.file_name, row.reason)
        for layout in CSV_LAYOUTS
        for row in StoredTable(
            spark, f"{tmp_path}/loading/quarantine/{layout.table}_lines"
        )
        .read()
        .collect()
    )
    assert {
        row[:2]: row.n_lines
        for row in ingest.count_rejected_lines(spark, awkward_dir).collect()
    } == quarantined


def test_line_numbers_are_correct_across_file_splits(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("\n".join(map(str, range(1, 3001))))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines = (
            read_numbered_lines(spark, [str(tmp_path)])
            .where("line NOT LIKE '%7'")
            .collect()
        )
    assert len(lines) == 5400 and all(row.line_no == int(row.line) for row in lines)


def test_csv_profiles_match_source_table_profiles(spark, sample_dir, csv_dir):
    assert_same_rows(
        inspection.inspect_raw_tables(spark, csv_dir),
        run_sql(sample_dir, inspection_sql.RAW_PROFILE),
    )
    expected_missing = run_sql(sample_dir, inspection_sql.MISSING_FEATURE_VALUES)
    assert_same_rows(inspection.feature_table_report(spark, csv_dir), expected_missing)


@pytest.fixture
def reordered_dir(tmp_path) -> str:
    """Write three synthetic CSVs. The sales file has swapped key columns, a duplicate, a key conflict and a malformed line."""
    sales_lines = ["2,1,2010-01-01,5,false"] * 2 + [
        "2,1,2010-01-08,6,false",
        "2,1,2010-01-08,,false",
        "2,1",
    ]
    (directory := tmp_path / "delivery").mkdir()
    (directory / "train.csv").write_text(
        "\n".join(["Dept,Store,Date,Weekly_Sales,IsHoliday", *sales_lines])
    )
    (directory / "stores.csv").write_text("Store,Type,Size\n1,A,70\n")
    (directory / "features.csv").write_text(CSV_LAYOUTS[2].header)
    return str(directory)


def test_reports_reordered_header_in_csv_directory(spark, reordered_dir, tmp_path):
    audit = ingest.audit_csv_files(spark, reordered_dir).select(
        "file_name", "header_ok", "n_lines", "n_good"
    )
    expected = [
        ("features.csv", True, 0, 0),
        ("stores.csv", True, 1, 1),
        ("train.csv", False, 5, 4),
    ]
    assert sorted(audit.collect()) == expected
    assert ingest.count_rejected_lines(spark, reordered_dir).collect() == [
        ("train.csv", "wrong_width", 1)
    ]

    profile = inspection.inspect_csv_folder(
        spark, reordered_dir, str(tmp_path), feature_report=True
    )
    sales_stats = profile.where("column_name = 'weekly_sales'").first()
    assert (
        sales_stats.n_rows,
        sales_stats.n_present,
        sales_stats.p50,
        *sales_stats[-3:],
    ) == (4, 3, 5.0, 1, 1, 1)
    (unexpected,) = (
        StoredTable(spark, f"{tmp_path}/unexpected_headers/dept_sales").read().collect()
    )
    assert unexpected.header.startswith(
        "Dept,Store"
    ) and unexpected.source_file.endswith("delivery/train.csv")
    assert StoredTable(spark, f"{tmp_path}/feature_report").read().first().n_rows == 1


def test_resolves_columns_from_each_file_header(spark, reordered_dir, tmp_path):
    (stores_dir := tmp_path / "shops").mkdir()
    north_lines = [
        '\N{BYTE ORDER MARK}Size,Note, "Type" ,Store',
        "90,new,B,1",
        "5,B,2",
        "big,,C,3",
    ]
    (stores_dir / "north.txt").write_text("\r\n".join(north_lines))
    (stores_dir / "south.txt").write_text("Store,Store,type,Size\n1,1,C,10\n")
    merged = ingest.merge_csv_by_header(
        spark, reordered_dir, str(tmp_path), stores_path=str(stores_dir)
    )
    assert [row[:7] for row in merged.collect()] == [
        (1, 2, friday(0), 5.0, False, "B", 90)
    ]

    def read_quarantine(name: str) -> list[tuple]:
        rows = StoredTable(spark, f"{tmp_path}/quarantine/{name}").read().collect()
        return sorted((row[1:] for row in rows), key=str)

    assert read_quarantine("stores_files") == [(["Type"], ["Store"])]
    assert read_quarantine("stores_lines") == [
        (3, "5,B,2", "wrong_width"),
        (4, "big,,C,3", "bad_store_size"),
    ]
    assert len(read_quarantine("dept_sales_conflicts")) == 2


def test_second_import_overwrites_first(spark, awkward_dir, reordered_dir, tmp_path):
    for source_dir in (awkward_dir, reordered_dir):
        ingest.import_csv_folder(spark, source_dir, f"{tmp_path}/tables")
    assert read_table(spark, f"{tmp_path}/tables", "stores").collect() == [(1, "A", 70)]


def test_trains_model_from_cli(spark, sample_dir, csv_dir, tmp_path, capsys):
    options = [
        "--models",
        "ridge",
        "--no-register",
        "--output-dir",
        f"{tmp_path}/runs",
        "--save",
        f"{tmp_path}/result",
    ]
    cli.main(["train-and-compare-models", csv_dir, *options])
    (row,) = pq.read_table(tmp_path / "result").to_pylist()
    n_samples = len(brute_force.build_training_matrix(sample_dir))
    assert (row["model_type"], row["n_samples"], row["registered_version"]) == (
        "ridge",
        n_samples,
        None,
    )
    assert "cv_mean_wmae" in capsys.readouterr().out


def test_every_command_requires_only_data_directory():
    parser = cli.build_parser()
    for name, job in cli.discover_jobs().items():
        assert parser.parse_args([name, "folder"]).job is job
        assert job.__code__.co_argcount - len(job.__defaults__ or ()) == 2
