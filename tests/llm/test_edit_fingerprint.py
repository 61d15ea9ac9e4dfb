import random

from pyspark.sql import functions as F

from marquee.llm import edit_fingerprint as edit


def test_few_edits_keep_the_fingerprint(spark):
    rng = random.Random(1)
    text = lambda n: "".join(rng.choice("abcdefghij klmnop") for _ in range(n))
    rows = []
    for i in range(40):
        a = text(rng.choice([200, 1000, 5000]))
        k = len(a) // 2
        rows.append((i, a, a[:k] + "XY" + a[k + 1:], text(len(a))))
    rows += [(40, None, "", ""), (41, "é", "é", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, near string, far string")
    made = edit.add_fingerprints(df, {"text": "a", "near": "b", "far": "c"}, ["doc_id"])
    got = made.select("doc_id", edit.likeness(F.col("a"), F.col("b")).alias("near"), edit.likeness(F.col("a"), F.col("c")).alias("far")).toPandas()
    assert (got.near[40:] == 1).all() and got.near[:40].mean() > 0.8 and got.far[:40].mean() < 0.35
    both = df.select("doc_id", "text").union(df.select(F.col("doc_id") + 100, "near")).where("doc_id % 100 < 40")
    assert edit.near_texts(both).where("b = a + 100").count() >= 36
