"""Bounded-memory summaries: distinct-count sketches, quantile summaries and
frequent items.

Distinct counts use Spark's HyperLogLog sketch aggregates, whose sketches are
binary columns that can be stored and merged later (per month, then for all
time).  Quantiles use Spark's Greenwald-Khanna summaries.  Frequent items use
a Misra-Gries summary per partition, built over Arrow batches, merged by
DataFrame aggregation.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# HyperLogLog precision: relative standard error is about 1.04 / sqrt(2**lg_k).
DISTINCT_LG_K = 14


def distinct_sketch(col, lg_k: int = DISTINCT_LG_K) -> Column:
    """Aggregate: a mergeable HyperLogLog sketch of the distinct values of ``col``."""
    return F.hll_sketch_agg(col, lg_k)


def sketch_estimate(sketch) -> Column:
    return F.hll_sketch_estimate(sketch)


def approx_distinct_per_key(df: DataFrame, keys, col: str, name: str, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct values of ``col`` per key."""
    return df.groupBy(*keys).agg(sketch_estimate(distinct_sketch(col, lg_k)).alias(name))


def quantiles_per_key(df: DataFrame, keys, col: str, probs: dict[str, float], accuracy: int = 1000) -> DataFrame:
    """Approximate quantiles per key, each a value of ``col`` whose rank is
    within ``n / accuracy`` of the exact rank."""
    qs = list(probs.values())
    out = df.groupBy(*keys).agg(F.percentile_approx(col, qs, accuracy).alias("_q"))
    return out.select(*keys, *[F.get("_q", i).alias(name) for i, name in enumerate(probs)])


def _misra_gries(col: str, counters: int):
    """Per-partition Misra-Gries summary over Arrow batches.

    Emits (item, count, decrement, rows) rows; ``decrement`` is the total
    amount subtracted from every counter, so count + decrement never
    undercounts an item and overcounts by at most rows / (counters + 1).
    A final row with a null item carries the totals of an empty summary.
    """
    def summarize(batches):
        kept = pd.Series(dtype="int64")
        decrement = 0
        rows = 0
        for pdf in batches:
            values = pdf[col].dropna()
            rows += len(values)
            kept = kept.add(values.value_counts(), fill_value=0).astype("int64")
            if len(kept) > counters:
                cut = int(kept.nlargest(counters + 1).iloc[-1])
                kept = kept - cut
                kept = kept[kept > 0]
                decrement += cut
        out = pd.DataFrame({"item": kept.index.astype("int64"), "count": kept.values.astype("int64")})
        out["decrement"] = decrement
        out["rows"] = rows
        out["carrier"] = False
        yield out
        yield pd.DataFrame({"item": pd.array([None], dtype="Int64"), "count": [0], "decrement": [decrement],
                            "rows": [rows], "carrier": [True]})
    return summarize


SUMMARY_SCHEMA = T.StructType([
    T.StructField("item", T.LongType()), T.StructField("count", T.LongType()),
    T.StructField("decrement", T.LongType()), T.StructField("rows", T.LongType()),
    T.StructField("carrier", T.BooleanType()),
])


def heavy_hitters(df: DataFrame, col: str, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Items holding at least ``share`` of the non-null values of a bigint column.

    Returns ``(item, n_est)``: every item with at least share*N rows, possibly
    items with at least (share - error)*N, no others; ``n_est`` never
    undercounts and overcounts by at most error*N.  Each task keeps
    ceil(1/error) counters; the summaries, not the rows, are shuffled.
    """
    counters = math.ceil(1 / error)
    summaries = df.select(col).where(F.col(col).isNotNull()).mapInPandas(
        _misra_gries(col, counters), SUMMARY_SCHEMA)
    totals = summaries.where("carrier").agg(F.sum("rows").alias("n"), F.sum("decrement").alias("d"))
    n_rows = totals.select("n").scalar()
    slack = totals.select("d").scalar()
    estimates = (summaries.where(~F.col("carrier")).groupBy("item").agg(F.sum("count").alias("c"))
                 .select("item", (F.col("c") + slack).alias("n_est")))
    return estimates.where(F.col("n_est") >= F.lit(share) * n_rows)
