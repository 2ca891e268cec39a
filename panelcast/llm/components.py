"""Distributed connected components over an edge table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.sources.sinks import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges between ``id`` and ``other``, return each ``id`` with its lowest reachable id as ``component``.

    That root id has no output row. Edges point from higher to lower ids, and a node's parent is the lowest node
    it points to. Each iteration reattaches a node's other edges to its parent and the node to its grandparent,
    which preserves connectivity and roughly halves path lengths, until every component is a star. To handle
    skew, high-degree nodes only go through partial aggregations and joins that Spark can split. Each iteration
    is materialized in the shared directory.
    """
    edges_df = edges_df.filter("id != other").selectExpr(
        "greatest(id, other) AS id", "least(id, other) AS other"
    )
    while True:
        edges_df = materialize(edges_df.distinct())
        parents_df = materialize(
            edges_df.groupBy("id").agg(
                F.min("other").alias("parent"), F.count("*").alias("n_links")
            )
        )
        grandparents_df = parents_df.selectExpr("id AS parent", "parent AS grandparent")
        ancestors_df = parents_df.join(grandparents_df, "parent", "left")
        if ancestors_df.filter("n_links > 1 OR grandparent IS NOT NULL").count() == 0:
            return parents_df.selectExpr("id", "parent AS component")
        reattached_df = (
            edges_df.join(parents_df.filter("n_links > 1"), "id")
            .filter("other != parent")
            .select("other", "parent")
        )
        edges_df = ancestors_df.selectExpr(
            "id", "coalesce(grandparent, parent) AS other"
        ).union(reattached_df)
