"""Tests for Python worker garbage collection overhead between tree levels in boosting."""

import gc

from panelcast.models import boosting


def test_gc_after_tree_level_skips_imported_modules(spark):
    def check_gc_scans_module(blocks):
        list(boosting._sum_partition_histograms({}, blocks))
        yield any(obj is vars(boosting) for obj in gc.get_objects())

    assert spark.sparkContext.parallelize([], 1).mapPartitions(
        check_gc_scans_module
    ).collect() == [False]
