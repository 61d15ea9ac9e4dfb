"""Column functions: field splitting, number parsing, age bands, genres, titles, calendar.

The lines, titles and values below are made up for the test, some malformed on purpose.
"""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions import (
    age_band, epoch_month, genre_pieces, genre_set, parse_double, parse_long,
    split_fields,
)


def split_dropping_trailing_empties(text: str, sep: str) -> list[str]:
    """Plain-Python model: cut left to right at each separator, drop empty fields at the end."""
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_split_fields_cases(spark):
    cases = {"1::2::5::9": 4, "1::2::5::": 3, "1::2::5::9::": 4, "1::2::5::9::::": 4, "1::2::::9": 4,
             "::2::5::9": 4, "1::2::5:::": 4, "1::2::5::9::x": 5, "": 0}
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: r.n for r in df.select("line", F.size(split_fields("line")).alias("n")).collect()}
    assert got == cases
    last = df.where(F.col("line") == "1::2::5:::").select(F.get(split_fields("line"), 3)).first()[0]
    assert last == ":"


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=":a| ", max_size=12), min_size=1, max_size=25))
def test_split_fields_matches_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    rows = df.select("line", split_fields("line").alias("c"), split_fields("line", "|").alias("p")).collect()
    for r in rows:
        assert r.c == split_dropping_trailing_empties(r.line, "::"), r.line
        assert r.p == split_dropping_trailing_empties(r.line, "|"), r.line


def test_parse_numbers(spark):
    df = spark.createDataFrame([(" 12 ",), ("1.5",), ("",), ("+7",), ("x",), ("99999999999999999999",), (None,)],
                               "s string")
    got = [(r.l, r.d) for r in df.select(parse_long("s").alias("l"), parse_double("s").alias("d")).collect()]
    assert got == [(12, 12.0), (None, 1.5), (None, None), (7, 7.0), (None, None), (None, 1e20), (None, None)]


def test_age_band_bounds(spark):
    df = spark.createDataFrame([(a,) for a in [None, 1, 17, 18, 35, 36, 50, 51, 56]], "age int")
    got = [r[0] for r in df.select(age_band("age")).collect()]
    assert got == [None, None, None, "18-35", "18-35", "36-50", "36-50", "50+", "50+"]


def test_genre_pieces(spark):
    df = spark.createDataFrame([(g,) for g in ["A|B", "A|", "A||B", "|", "A|A", None, "", " Drama | War"]],
                               "genres string")
    got = [r[0] for r in df.select(genre_pieces("genres")).collect()]
    assert got == [["A", "B"], ["A"], ["A", "", "B"], [], ["A", "A"], [], [], [" Drama ", " War"]]
    got = [r[0] for r in df.select(genre_set("genres")).collect()]
    assert got[4] == ["A"] and got[7] == ["Drama", "War"] and got[2] == ["A", "B"]


def test_epoch_month_is_utc(spark):
    df = spark.createDataFrame([(946684799,), (946684800,), (-1,)], "ts bigint")
    got = [r[0] for r in df.select(epoch_month("ts")).collect()]
    assert got == [dt.date(1999, 12, 1), dt.date(2000, 1, 1), dt.date(1969, 12, 1)]
