"""Tests for how boosting caches training data between Spark jobs."""

from panelcast.columns import SALES
from panelcast.models import boosting
from panelcast.models.trees import BoostedTrees


def test_blocks_are_cached_deserialized_with_disk_spill(spark, monkeypatch):
    original_grow, storage_levels = boosting._grow, []

    def grow_spy(blocks, *args):
        storage_levels.append(blocks.getStorageLevel())
        return original_grow(blocks, *args)

    monkeypatch.setattr(boosting, "_grow", grow_spy)
    df = spark.range(100).selectExpr("id % 5 AS x", f"sin(id % 5) AS {SALES}")
    BoostedTrees(boosting.TreeSettings(2, max_depth=1, keep_missing=True), ["x"]).fit(
        df
    )
    assert [(level.deserialized, level.useDisk) for level in storage_levels] == [
        (True, True)
    ] * 2
