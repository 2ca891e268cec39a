"""Tests for the files written by batch scoring."""

import pyarrow.parquet as pq

from panelcast.plans.linear import score_with_saved_model


def test_predictions_use_zstd_compression(spark, awkward_dir, tmp_path):
    score_with_saved_model(spark, awkward_dir, str(tmp_path))
    file_metadata = map(pq.read_metadata, tmp_path.glob("*/predictions/*.parquet"))
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {"ZSTD"}
