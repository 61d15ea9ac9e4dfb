"""Row-level operators over split text records and dimension rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import ADULT_AGE, genre_pieces
from marquee.functions.text import PARSERS


def filter_field_count(df: DataFrame, fields: str, n: int) -> DataFrame:
    """Keep records whose field array has exactly ``n`` fields; others are dropped silently."""
    return df.where(F.size(fields) == n)


def project_fields(df: DataFrame, fields: str, positions: dict[str, int], keep=()) -> DataFrame:
    """Pick, reorder and name fields by 0-based position; missing positions give null."""
    return df.select(*keep, *[F.get(F.col(fields), i).alias(name) for name, i in positions.items()])


def parse_numbers(df: DataFrame, types: dict[str, str], on_error: str = "fail") -> DataFrame:
    """Convert text columns to ``bigint``, ``int`` or ``double`` after trimming spaces.

    ``on_error='fail'`` raises on text that does not parse (a null stays
    null); ``'drop'`` drops such rows instead.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")
    out = df
    bad = None
    for name, kind in types.items():
        parsed = PARSERS[kind](F.col(name))
        broken = F.col(name).isNotNull() & parsed.isNull()
        if on_error == "fail":
            parsed = F.when(broken, F.raise_error(F.concat(F.lit(f"not a {kind} in {name}: "), F.col(name)))
                            ).otherwise(parsed)
        else:
            bad = broken if bad is None else bad | broken
        out = out.withColumn(f"_parsed_{name}", parsed)
    if bad is not None:
        out = out.where(~bad)
    for name in types:
        out = out.withColumn(name, F.col(f"_parsed_{name}")).drop(f"_parsed_{name}")
    return out


def explode_genres(df: DataFrame, col: str = "genres", out: str = "genre") -> DataFrame:
    """One row per genre piece of each row: a rating counts in full towards each piece."""
    return df.withColumn(out, F.explode(genre_pieces(col))).drop(col)


def filter_adults(users: DataFrame, min_age: int = ADULT_AGE) -> DataFrame:
    """Users of at least ``min_age``; a null age is not adult."""
    return users.where(F.col("age") >= min_age)
