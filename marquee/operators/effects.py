"""Additive effects of two sides of a relation, such as accounts and movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.shared_users import SharedUsers

# Of the first residual; slow directions of the system leave an error some hundred times as large.
TOLERANCE = 1e-14


def item_effects(pairs: DataFrame, value: str, user: str, item: str, damping: float = 5.0) -> DataFrame:
    """``(item, n, effect)`` of the least-squares fit ``value = a(user) + effect(item)`` with both effects damped.

    Minimises the squared errors over ``pairs``, one row per user and item,
    plus ``damping`` times the squares of all effects.  The users' effects follow
    from the items', which leaves one linear system with a row per item; it is
    solved by conjugate gradients.  Every step sends the items' current values
    to the packed pairs and gets sums by item back (see :mod:`marquee.operators.shared_users`).
    """
    by_user = Window.partitionBy("u")
    relation = SharedUsers(pairs.select(F.col(user).alias("u"), F.col(item).alias("i")), "u", "i")
    rows = pairs.select(F.col(user).alias("u"), F.col(item).alias("i"), F.col(value).alias("y"))
    start = (rows.withColumn("share", F.sum("y").over(by_user) / (F.count("*").over(by_user) + damping))
             .groupBy("i").agg(F.sum("share").alias("share"), F.sum("y").alias("own"), F.count("*").alias("n")))
    state = start.select("i", "n", F.lit(0.0).alias("x"), (F.col("own") - F.col("share")).alias("r"), (F.col("n") + damping).alias("d"))
    state = state.withColumn("p", F.col("r") / F.col("d")).checkpoint()
    first = left = state.agg(F.sum(F.col("r") * F.col("p"))).first()[0] or 0.0
    while left > TOLERANCE ** 2 * first:
        image = relation.totals(state, "p", lambda total, n: total / (n + damping)).withColumnRenamed("total", "share")
        state = state.join(image, "i").withColumn("q", F.col("d") * F.col("p") - F.col("share")).drop("share").checkpoint()
        step = left / state.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        r = F.col("r") - step * F.col("q")
        after = state.agg(F.sum(r * r / F.col("d"))).first()[0]
        state = state.select("i", "n", (F.col("x") + step * F.col("p")).alias("x"), r.alias("r"), "d",
                             (r / F.col("d") + after / left * F.col("p")).alias("p"))
        left = after
    relation.release()
    return state.select(F.col("i").alias(item), "n", F.col("x").alias("effect"))
