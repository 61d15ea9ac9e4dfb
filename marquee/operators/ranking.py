"""Sorts, global top-k, per-group top-k and running aggregates over ordered groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(metric, tie) -> list[Column]:
    metrics = [metric] if isinstance(metric, (str, Column)) else list(metric)
    ties = [tie] if isinstance(tie, (str, Column)) else list(tie or [])
    cols = [F.desc_nulls_last(m) if isinstance(m, str) else m for m in metrics]
    cols += [F.asc_nulls_first(t) if isinstance(t, str) else t for t in ties]
    return cols


def sort_by_metric(df: DataFrame, metric, tie) -> DataFrame:
    """Descending on the metric, ascending on the tie-break; tied rows all kept."""
    return df.orderBy(*_order(metric, tie))


def top_k(df: DataFrame, metric, tie, k: int) -> DataFrame:
    """The first k rows overall; planned as a bounded per-partition top-k and one merge."""
    return sort_by_metric(df, metric, tie).limit(k)


def top_k_per_group(df: DataFrame, keys, metric, tie, k: int, rank_col: str = "rank") -> DataFrame:
    """At most k rows per group, ranked 1..k, ties cut by the tie-break.

    Spark plans the rank filter as a per-partition group limit before the
    shuffle, so a large group is cut to k rows early.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(metric, tie))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def running_totals_over_keys(stats: DataFrame, key: str, category: str, sums, carry=()) -> DataFrame:
    """Running totals per category across the ordered values of ``key``.

    For each key value K present and each category with any row at a key
    <= K, the sums of ``sums`` over those rows, so a category carries forward
    into later keys that have no row of it.  ``carry`` columns travel with
    their key.  ``stats`` is an aggregate whose distinct keys are few
    (segments, not rows): the sorted list of keys is a scalar subquery,
    gathered by a partial aggregation in every task and one merge of the
    small sets, and each row is repeated for every key at or after its own.
    """
    sums = list(sums)
    seg = F.struct(F.col(key).alias("_key"), *[F.col(c) for c in carry]).alias("_seg")
    keyed = stats.select(seg, category, *sums)
    # The sums keep the subquery's columns equal to those used below, so that both read one shuffle of ``stats``.
    every_key = keyed.select(F.struct(F.array_sort(F.collect_set("_seg")).alias("keys"), F.count(category).alias("n"),
                                      *[F.sum(c).alias(c) for c in sums])).scalar()
    spread = (keyed.withColumn("_all", every_key["keys"])
              .select(F.explode(F.filter("_all", lambda k: k["_key"] >= F.col("_seg")["_key"])).alias("_seg"),
                      category, *sums))
    totals = spread.groupBy("_seg", category).agg(*[F.sum(c).alias(c) for c in sums])
    return totals.select(F.col("_seg._key").alias(key), *[F.col(f"_seg.{c}").alias(c) for c in carry],
                         category, *sums)


def running_avg(stats: DataFrame, category: str, order: str, sum_col: str, count_col: str, carry=()) -> DataFrame:
    """Cumulative mean per category across the ordered values of ``order``, carrying
    categories forward into later values that have no row of them (``run_avg``)."""
    running = running_totals_over_keys(stats, order, category, [sum_col, count_col], carry)
    return running.withColumn("run_avg", F.col(sum_col) / F.col(count_col))
