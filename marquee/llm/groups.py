"""Connected groups of linked documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import shared_dir


def to_roots(up: DataFrame) -> DataFrame:
    """Pointers ``(node, low)`` moved on to the ends of their chains, in steps that double."""
    while True:
        further = up.toDF("low", "lower")
        up = (up.join(further, "low", "left")
              .select("node", F.coalesce("lower", "low").alias("low"), F.col("lower").isNotNull().alias("moved")).checkpoint())
        done, up = up.where("moved").isEmpty(), up.select("node", "low")
        if done:
            return up


def connected(links: DataFrame) -> DataFrame:
    """``(id, group)`` for every id in ``links(a, b)``; the group is its smallest id.

    Each round points every node at its smallest neighbour, follows the pointers
    to their ends and shrinks the links to those between the ends, so a chain
    takes steps that grow with the logarithm of its length and hot nodes only
    meet partial minima.
    """
    shared_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    labels = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("group", F.col("id")).checkpoint()
    while not edges.isEmpty():
        ends = edges.select(F.col("b").alias("node"), F.col("a").alias("low"))
        both = ends.union(edges.select(F.col("a").alias("node"), F.col("a").alias("low")))
        up = to_roots(both.groupBy("node").agg(F.min("low").alias("low")).where("low < node").checkpoint())
        labels = (labels.join(up, labels["group"] == up["node"], "left")
                  .select("id", F.coalesce("low", "group").alias("group")).checkpoint())
        left, right = up.toDF("a", "la"), up.toDF("b", "lb")
        moved = edges.join(left, "a", "left").join(right, "b", "left").select(F.coalesce("la", "a").alias("x"), F.coalesce("lb", "b").alias("y"))
        edges = moved.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct().checkpoint()
    return labels
