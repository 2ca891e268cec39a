"""Tests for how tracked runs serialize the covariates that their tasks read on every scan."""

from panelcast.columns import COVARIATES
from panelcast.models.matrices import positional_matrix, stored_matrix
from panelcast.sources.tables import read_inputs
from tests.support import assert_same_rows


def test_covariates_round_trip_through_binary_columns(spark, awkward_dir):
    inputs = read_inputs(spark, awkward_dir)
    matrix = positional_matrix(inputs)
    stored_df = spark.read.parquet(*matrix.rows.inputFiles())
    assert [name for name, dtype in stored_df.dtypes if dtype == "binary"] == COVARIATES
    assert_same_rows(matrix.rows, stored_matrix(inputs).toArrow(), rel=0, near_zero=0)
