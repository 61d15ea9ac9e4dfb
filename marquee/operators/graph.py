"""Iterative graph algorithms over edge DataFrames.

For components all left nodes with one smallest neighbour are taken as one, which changes no
component; rounds go over the distinct links that remain, far fewer than the edges
where many nodes share neighbours.  The small per-node state
is checkpointed into the shared checkpoint folder every round, so lineage
stays short and a lost executor only repeats the current round.
Iteration stops on an exact condition (no label changed) or when the
distribution moves less than a tolerance, never on a fixed round count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.shared_users import SharedUsers
from marquee.session import shared_dir


def bipartite_components(edges: DataFrame, left: str, right: str, right_nodes: DataFrame | None = None):
    """Connected components of a bipartite graph, labelled by their smallest right-side id.

    Returns ``(left_labels, right_labels)`` DataFrames of ``(node, label)``.
    ``right_nodes`` adds right-side nodes without edges (each its own component).
    """
    shared_dir(edges.sparkSession)
    e = edges.select(left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull())
    firsts = e.groupBy(left).agg(F.min(right).alias("_first")).checkpoint()
    links = e.join(firsts, left).select("_first", right).distinct().checkpoint()
    first_lab = links.select("_first").distinct().withColumn("label", F.col("_first")).checkpoint()
    while True:
        right_lab = links.join(first_lab, "_first").groupBy(right).agg(F.min("label").alias("label")).checkpoint()
        new_lab = links.join(right_lab, right).groupBy("_first").agg(F.min("label").alias("label")).checkpoint()
        changed = (new_lab.join(first_lab.withColumnRenamed("label", "old"), "_first")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        first_lab = new_lab
        if changed == 0:
            break
    left_lab = firsts.join(first_lab, "_first").select(left, "label")
    if right_nodes is not None:
        isolated = (right_nodes.select(right).where(F.col(right).isNotNull()).distinct()
                    .join(right_lab, right, "left_anti").withColumn("label", F.col(right)))
        right_lab = right_lab.unionByName(isolated)
    return left_lab, right_lab


def corating_pagerank(pairs: DataFrame, user: str, item: str, damping: float = 0.85,
                      tol: float = 1e-10) -> DataFrame:
    """PageRank of items over the graph linking items rated by the same users.

    The weight of a -> b is the number of users rating both; a walker at a
    moves to b with probability w(a, b) / W(a), and an item without links
    jumps uniformly.  Pairs of items are never materialised: with x = r / W,
    the mass reaching b is sum over b's users u of (sum of x over u's items) - x(b),
    which each round takes from the packed pairs (see :mod:`marquee.operators.shared_users`).
    Returns ``(item, rank)``, ranks summing to 1.
    """
    relation = SharedUsers(pairs, user, item)
    none = pairs.sparkSession.range(1).select(F.col("id").alias(item))
    links = relation.totals(none, F.lit(0), lambda total, n: n - 1.0).withColumnRenamed("total", "w")
    raters = relation.totals(none, F.lit(0), lambda total, n: n / n).withColumnRenamed("total", "nu")
    items = links.join(raters, item).checkpoint()
    n_items = items.count()
    rank = items.withColumn("r", F.lit(1.0 / n_items)).checkpoint()
    while True:
        x = rank.select(item, "w", "nu", "r", F.when(F.col("w") > 0, F.col("r") / F.col("w")).otherwise(0.0).alias("x"))
        dangling = rank.where(F.col("w") == 0).select(F.coalesce(F.sum("r"), F.lit(0.0))).scalar()
        moved = F.col("total") - F.col("nu") * F.col("x")
        new = (x.join(relation.totals(x, "x"), item)
               .select(item, "w", "nu", "r", ((1 - damping) / n_items + damping * (moved + dangling / n_items)).alias("r_new")))
        new = new.checkpoint()
        delta = new.select(F.sum(F.abs(F.col("r_new") - F.col("r")))).first()[0]
        rank = new.select(item, "w", "nu", F.col("r_new").alias("r"))
        if delta < tol:
            break
    relation.release()
    return rank.select(item, F.col("r").alias("rank"))
