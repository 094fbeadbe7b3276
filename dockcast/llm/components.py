"""Connected components of a graph that may have very busy nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest connected node for every node of ``edges`` (a, b): id, component.

    Each round takes the smallest label among a node's neighbours and then the
    label of that label, so long chains shorten by half. Only sums over keys and
    joins are used; a node's neighbours never meet in one place.
    """
    both = stored(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "id"), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("id", "b"), "b").groupBy("a").agg(F.min("component").alias("near"))
                .withColumnRenamed("a", "id"))
        lower = labels.join(near, "id").withColumn("next", F.least("component", "near"))
        roots = labels.select(F.col("id").alias("next"), F.col("component").alias("root"))
        labels = stored(lower.join(roots, "next", "left")
                        .select("id", F.least("next", F.coalesce("root", "next")).alias("component"),
                                (F.least("next", F.coalesce("root", "next")) < F.col("component")).alias("moved")), "labels")
        done = labels.filter("moved").isEmpty()
        labels = labels.drop("moved")
        if done:
            return labels


def joined(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """What :func:`components` returns after more ``edges`` were found, from the ``labels`` before.

    Known components count as single nodes, so only what the new edges connect
    is worked on.
    """
    ends = edges.select("a", "b")
    for side in ("a", "b"):
        known = labels.withColumnRenamed("id", side)
        ends = ends.join(known, side, "left").withColumn(side, F.coalesce("component", side)).drop("component")
    between = components(ends.filter("a <> b"))
    moved = labels.join(between.select(F.col("id").alias("component"), F.col("component").alias("root")), "component", "left")
    new = between.join(labels.select("id"), "id", "left_anti")
    return stored(moved.select("id", F.coalesce("root", "component").alias("component")).unionByName(new), "labels")
