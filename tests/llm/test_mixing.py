from pyspark.sql import functions as F

from marquee.llm import mixing


def test_marginals_meet_their_targets(spark):
    rows = [(i, "word " * (1 + i % 9) + ("| x" if i % 5 == 0 else ""), "en" if i % 3 else "de", f"s{i % 7 % 4}", i) for i in range(6000)]
    df = spark.createDataFrame(rows + [(6000, None, None, None, 1)], "doc_id long, text string, lang string, source string, tokens int")
    cells = mixing.rake(df, budget=0.5, flatten=0.5, rounds=20).toPandas()
    cells["keep"] = cells.tokens * cells.mix_share
    assert cells.mix_share.between(0, 1).all()
    for name in mixing.CELL:
        by = cells.groupby(name)[["tokens", "keep"]].sum()
        want = by.tokens ** 0.5 / (by.tokens ** 0.5).sum() * by.tokens.sum() * 0.5
        free = by.keep < 0.95 * by.tokens
        assert ((by.keep - want).abs() < 0.1 * want)[free].all()
    kept = mixing.mix(df)
    assert kept.columns == df.columns and 5000 < kept.count() < 5800


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert mixing.mix(empty).count() == 0


def test_own_columns_survive_clashing_names(spark):
    df = spark.range(200).selectExpr("id doc_id", "'a b' text", "'en' lang", "if(id % 2 = 0, null, '') source", "id mix_source", "-id mix_share", "'x' row")
    kept = mixing.mix(df)
    assert kept.columns == df.columns
    assert kept.subtract(df).count() == 0 and 100 < kept.count() < 200
    assert mixing.rake(df).count() == 2
