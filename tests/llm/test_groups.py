import random

from marquee.llm.groups import connected


def test_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(300)] + [(2000, i) for i in range(1000, 1050)] + [(5000, 5000)]
    random.Random(1).shuffle(links)
    got = dict(connected(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(301)} | {i: 1000 for i in [*range(1000, 1050), 2000]}
