"""Nearest vectors by inner product over balanced posting lists.

Centroids are fitted on a bounded sample.  Every vector joins the lists of its
nearest centroid and of others almost as near, so that vectors on a boundary
are found from either side.  A query looks up centroids in a neighbour graph
held in memory and searches the nearest lists.  How many is measured: a bounded
set of queries is compared with the whole table, and the number grows until their
lists hold the wanted share of the true neighbours.  Queries whose lists hold
fewer than ``k`` other ids search further ones.  Long lists are cut into blocks of bounded size, searched by separate
tasks.  One more coordinate makes the greatest inner product the least distance.

Vectors that are null, zero, of another length than most or that hold null or
non-finite components take no part.  Rows with equal ids count as separate
vectors except that a vector never finds its own id.  Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import shared_dir

SAMPLE, PER_LIST, MOST_LISTS, BLOCK = 20_000, 1000, 4096, 4000
REPLICA_RATIO, REPLICAS, TRIED, RECALL = 1.05, 3, 100, 0.99


class Centroids:
    """Centroids with links to their nearest neighbours."""

    def __init__(self, sample: np.ndarray, lists: int):
        rng = np.random.default_rng(7)
        self.at = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)].astype(np.float64)
        for _ in range(8):
            nearest = np.concatenate([self.distances(sample[i:i + 1000]).argmin(1) for i in range(0, len(sample), 1000)])
            for i in range(len(self.at)):
                if (own := nearest == i).any():
                    self.at[i] = sample[own].mean(0)
        self.links = np.concatenate([self.distances(self.at[i:i + 1000]).argsort(1)[:, :16] for i in range(0, len(self.at), 1000)])
        self.entries = np.arange(0, len(self.at), max(1, len(self.at) // 64))

    def distances(self, x: np.ndarray) -> np.ndarray:
        return ((x ** 2).sum(1)[:, None] + (self.at ** 2).sum(1) - 2 * x @ self.at.T).clip(0)

    def search(self, x: np.ndarray, most: int, ratio: float) -> list[list[int]]:
        """For each vector the nearest centroids within the ratio, by walking the graph from fixed entries."""
        out = []
        for v in x:
            known = dict(zip(self.entries.tolist(), ((self.at[self.entries] - v) ** 2).sum(1).tolist()))
            opened: set[int] = set()
            while todo := [i for i in sorted(known, key=known.get)[:most] if i not in opened]:
                opened.update(todo)
                new = [i for i in np.unique(self.links[todo]).tolist() if i not in known]
                known.update(zip(new, ((self.at[new] - v) ** 2).sum(1).tolist()))
            best = sorted(known, key=known.get)[:most]
            out.append([i for i in best if known[i] <= ratio ** 2 * known[best[0]] + 1e-12])
        return out

    def to_search(self, x: np.ndarray, most: int, held: np.ndarray, k: int) -> list[list[int]]:
        """For each vector the nearest ``most`` lists, and more until they hold over ``k`` of the ids counted in ``held``."""
        if most >= len(self.at):
            return [list(range(len(self.at)))] * len(x)
        out = self.search(x, most, np.inf)
        for i, found in enumerate(out):
            if held[found].sum() <= k:
                order = self.distances(x[i:i + 1])[0].argsort()
                enough = np.searchsorted(held[order].cumsum(), k, "right") + 1
                out[i] = sorted({*found, *order[:enough].tolist()})
        return out


def best(queries: np.ndarray, own: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int):
    """For each query the rows of ``x`` with its ``k`` best distinct ids other than its own, and their scores."""
    repeated = len(np.unique(ids)) < len(ids)
    for start in range(0, len(queries), 500):
        scores = queries[start:start + 500] @ x.T
        scores[own[start:start + 500, None] == ids] = -np.inf
        for s in scores:
            at = np.arange(len(s)) if repeated or len(s) <= k else np.flatnonzero(s >= np.partition(s, -k)[-k])
            at = at[np.lexsort((ids[at], -s[at]))]
            if repeated:
                at = at[np.sort(np.unique(ids[at], return_index=True)[1])]
            at = at[np.isfinite(s[at])][:k]
            yield at, s[at]


def lists_needed(placed: DataFrame, tried: pd.DataFrame, flat, centroids: Centroids, held: np.ndarray, k: int) -> int:
    """The number of lists to search for ``RECALL`` of the true neighbours of the tried queries, found by comparing them with all rows."""
    asking, queries = tried.id.to_numpy(), np.stack(tried.v)

    def compare(batches):
        for b in batches:
            if len(b):
                for q, (at, scores) in zip(asking, best(queries, asking, np.stack(b.v), b.id.to_numpy(), k)):
                    yield pd.DataFrame({"query_id": q, "vec_id": b.id.to_numpy()[at], "score": scores, "lists": b.lists.to_numpy()[at]})

    near = placed.select("id", "v", "lists").mapInPandas(compare, "query_id long, vec_id long, score double, lists array<int>")
    near = near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"), F.max_by("lists", "score").alias("lists"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "lists").toPandas()
    searched = 1
    while searched < len(centroids.at):
        own = dict(zip(asking, map(set, centroids.to_search(flat(tried.v), searched, held, k))))
        if sum(not own[q].isdisjoint(lists) for q, lists in zip(near.query_id, near.lists)) >= RECALL * len(near):
            break
        searched += 1 + searched // 8
    return searched


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)`` for every row that ``is_query`` selects, against all rows."""
    spark = vectors.sparkSession
    shared_dir(spark)
    schema = "query_id long, vec_id long, score double"
    v = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), is_query.alias("asks"))
    good = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    v = v.where(F.col("id").isNotNull() & F.col("v").isNotNull() & good).withColumn("size", F.size("v"))
    usual = v.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    v = v.where(F.col("size") == usual["size"]).withColumn("norm2", F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    longest = v.agg(F.max("norm2")).first()[0]
    sample = v.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v", "norm2").toPandas()
    lifted = lambda x, norm2: np.column_stack([np.stack(x), np.sqrt(np.maximum(longest - norm2, 0))])
    lists = int(np.clip(usual["count"] // PER_LIST, 8, MOST_LISTS))
    centroids = spark.sparkContext.broadcast(Centroids(lifted(sample.v, sample.norm2), lists))

    def place(batches):
        for b in batches:
            b["lists"] = centroids.value.search(lifted(b.v, b.norm2), REPLICAS, REPLICA_RATIO) if len(b) else []
            yield b[["id", "v", "asks", "lists"]]

    placed = v.select("id", "v", "norm2", "asks").mapInPandas(place, "id long, v array<double>, asks boolean, lists array<int>").checkpoint()
    # Each id counts in one list, so that the sum over lists is never more than the ids they hold.
    homes = placed.groupBy("id").agg(F.min(F.col("lists")[0]).alias("list")).groupBy("list").count().toPandas()
    held = np.bincount(homes["list"], homes["count"], len(centroids.value.at))
    flat = lambda x: np.column_stack([np.stack(x), np.zeros(len(x))])
    tried = placed.where("asks").orderBy(F.xxhash64("id"), "id").limit(TRIED).select("id", "v").toPandas().drop_duplicates("id")
    searched = lists_needed(placed, tried, flat, centroids.value, held, k) if len(tried) else 1

    def ask(batches):
        for b in batches:
            b["lists"] = centroids.value.to_search(flat(b.v), searched, held, k) if len(b) else []
            yield b[["id", "v", "lists"]]

    posted = placed.select("id", "v", F.explode("lists").alias("list"))
    asked = placed.where("asks").select("id", "v").mapInPandas(ask, "id long, v array<double>, lists array<int>").select("id", "v", F.explode("lists").alias("list"))

    def blocks(rows: DataFrame) -> DataFrame:
        return rows.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n"))

    sizes = blocks(posted).withColumnRenamed("n", "nv").join(blocks(asked).withColumnRenamed("n", "nq"), "list")
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    # New columns on both sides, so that the two groupings don't share any.
    fresh = [F.expr(f"{c} + 0").alias(c) for c in ("list", "bv", "bq")] + [F.col("id").alias("id"), F.col("v").alias("v")]
    left = posted.join(sizes, "list").withColumn("bv", own("nv")).withColumn("bq", every("nq")).select(*fresh)
    right = asked.join(sizes, "list").withColumn("bq", own("nq")).withColumn("bv", every("nv")).select(*fresh)

    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, asking = rows.id.to_numpy(), queries.id.to_numpy()
        found = list(best(np.stack(queries.v), asking, np.stack(rows.v), ids, k))
        return pd.DataFrame({"query_id": np.repeat(asking, [len(at) for at, _ in found]), "vec_id": ids[np.concatenate([at for at, _ in found])],
                             "score": np.concatenate([s for _, s in found])})

    found = left.groupBy("list", "bv", "bq").cogroup(right.groupBy("list", "bv", "bq")).applyInPandas(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
