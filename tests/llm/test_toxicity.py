import os

from marquee.llm import toxicity


def test_ranks_held_out_documents(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    out = toxicity.score_documents(docs, labels)
    rows = out.where("held_out").join(labels.where("toxic is not null"), "doc_id").toPandas()
    ranks = rows.score.rank()
    toxic = rows.toxic == 1
    area = (ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert area > 0.85
    assert rows.predicted[toxic].mean() > 0.8 and rows.predicted[~toxic].mean() < 0.02


def test_null_empty_and_unlabelled(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "word " * 100_000, "y")], "doc_id long, text string, words string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    rows = toxicity.score_documents(docs, labels).collect()
    assert len(rows) == 3 and all(0 <= r.score <= 1 for r in rows)
