"""Tests for fitting per-store models on rows that are shuffled in packed form."""

import pytest

from panelcast.columns import SALES
from panelcast.models.store_ridge import fit_store_models
from tests.support import settings


def test_store_models_fit_all_packed_rows_across_arrow_batches(spark):
    packed_df = spark.range(60).selectExpr(
        "least(id % 20, 17) AS store", "sequence(1, 5) AS weeks"
    )

    def explode_weeks(df):
        return df.selectExpr("store", "explode(weeks) AS x").selectExpr(
            "*", f"double(store * x) AS {SALES}"
        )

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        models = (
            fit_store_models(packed_df, ["x"], one_task_rows=20, unpack=explode_weeks)
            .orderBy("store")
            .collect()
        )
    assert [(model.store, model.n_train) for model in models] == list(
        enumerate([15] * 17 + [45])
    )
    for model in models:
        assert model.weights == pytest.approx(
            [model.store * model.n_train / (model.n_train + 1)]
        )
