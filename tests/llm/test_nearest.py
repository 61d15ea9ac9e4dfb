import os

import numpy as np
from pyspark.sql import functions as F

from marquee.llm import nearest


def test_recall_against_brute_force(spark):
    df = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.1/embeddings.parquet")
    odd = spark.createDataFrame([(-20, None), (-40, [0.0] * 64), (-60, [float("nan")] * 64), (-80, [1.0])], "vec_id long, embedding array<float>")
    rows = nearest.nearest(df.select("vec_id", "embedding").union(odd), F.col("vec_id") % 20 == 0).toPandas()
    all_rows = df.toPandas()
    x, ids = np.stack(all_rows.embedding).astype(float), all_rows.vec_id.to_numpy()
    hits = total = 0
    for q, got in rows.groupby("query_id"):
        s = x @ x[ids == q][0]
        s[ids == q] = -np.inf
        want = ids[np.lexsort((ids, -s))[:20]]
        hits, total = hits + len(set(want) & set(got.vec_id)), total + 20
        assert sorted(got["rank"]) == list(range(1, 21))
    print("recall", hits / total)
    assert rows.query_id.nunique() == (ids % 20 == 0).sum() and hits / total >= 0.9


def test_recall_where_most_lists_are_left_out(spark, monkeypatch):
    monkeypatch.setattr(nearest, "PER_LIST", 40)
    x = np.random.default_rng(3).normal(size=(12_000, 12))
    df = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    rows = nearest.nearest(df, F.col("vec_id") % 40 == 7).toPandas()
    hits = 0
    for q, got in rows.groupby("query_id"):
        s = x @ x[q]
        s[q] = -np.inf
        hits += len(set(np.argsort(-s)[:20]) & set(got.vec_id))
    print("recall", hits / 6000)
    assert len(rows) == 6000 and hits / 6000 >= 0.9


def test_few_vectors_find_all_others(spark):
    df = spark.createDataFrame([(i, [float(i == j) for j in range(6)]) for i in range(6)] + [(0, [1.0] + [0.0] * 5)], "vec_id long, embedding array<double>")
    rows = nearest.nearest(df, F.lit(True)).toPandas()
    assert {q: sorted(got.vec_id) for q, got in rows.groupby("query_id")} == {q: [i for i in range(6) if i != q] for q in range(6)}
