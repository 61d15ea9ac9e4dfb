"""Text sinks in the export's line layouts, and staged intermediate tables.

Text has no quoting or escaping, so a value containing the separator, an
empty last field, or the word ``null`` cannot round-trip exactly; nulls are
written as ``null`` and read back as NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import format_record


def _text(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit("null"))


def tab_lines(df: DataFrame, key, values, sep: str = "::") -> DataFrame:
    """``key<TAB>v1::v2...`` lines as a one-column ``value`` DataFrame."""
    return df.select(F.concat_ws("\t", _text(key), format_record(values, sep)).alias("value"))


def sink_tab_text(df: DataFrame, path: str, key, values, sep: str = "::",
                  order=None, mode: str = "errorifexists") -> None:
    """Write ``key<TAB>v1::v2`` lines; fails if ``path`` exists.

    With ``order`` the (small) result is written as one file in that order.
    """
    if order is not None:
        lines = tab_lines(df.orderBy(*order), key, values, sep).coalesce(1)
    else:
        lines = tab_lines(df, key, values, sep)
    lines.write.mode(mode).text(path)


def sink_delimited_text(df: DataFrame, path: str, cols=None, sep: str = "::",
                        mode: str = "errorifexists") -> None:
    """Write all (or the given) columns as ``sep``-joined lines."""
    cols = list(cols or df.columns)
    df.select(format_record(cols, sep).alias("value")).write.mode(mode).text(path)


def sink_single_sorted_file(df: DataFrame, path: str, keys, values, sep: str = "::",
                            mode: str = "errorifexists") -> None:
    """Write a small report as one file, lines in byte order of their joined key."""
    key = format_record(keys, sep)
    (df.select(key.alias("_key"), format_record(list(keys) + list(values), sep).alias("value"))
       .repartition(1).sortWithinPartitions("_key").select("value")
       .write.mode(mode).text(path))


def _field_pattern(n: int, free: int, sep: str) -> str:
    esc = re.escape(sep)
    groups = ["(.*)" if i == free else "(.*?)" for i in range(n)]
    return "(?s)^" + esc.join(groups) + "$"


def parse_delimited(lines: DataFrame, schema: T.StructType, sep: str = "::",
                    free: int | None = None, col: str = "value") -> DataFrame:
    """Parse ``sep``-joined lines into typed columns; ``null`` reads back as NULL.

    ``free`` names the one field that may itself contain the separator (by
    default the last one).
    """
    n = len(schema.fields)
    free = n - 1 if free is None else free
    pattern = _field_pattern(n, free, sep)
    # Most lines can be cut in one way only; the pattern decides the others.
    text, cut = F.col("_text"), F.col("_cut")
    one_way = (F.size(cut) == n) & ~F.substring(text, -1, 1).isin(*"\n\r\u0085\u2028\u2029")
    if len(sep) > 1:
        one_way &= ~F.contains(text, F.lit(sep + sep[0])) if set(sep) == {sep[0]} else F.lit(False)
    matched = F.array(*[F.regexp_extract(text, pattern, i + 1) for i in range(n)])
    fields = F.when(one_way, F.array(cut)).when(text.rlike(pattern), F.array(matched)).otherwise(F.array())
    out = []
    for i, field in enumerate(schema.fields):
        raw = F.get(F.col("_fields"), i)
        value = F.when(raw != "null", raw)
        if not isinstance(field.dataType, T.StringType):
            value = F.trim(value).cast(field.dataType)
        out.append(value.alias(field.name))
    cuts = lines.select(F.col(col).alias("_text"), F.split(F.col(col), re.escape(sep), -1).alias("_cut"))
    return cuts.select(F.explode(fields).alias("_fields")).select(*out)


def read_delimited_text(spark: SparkSession, path: str, schema: T.StructType,
                        sep: str = "::", free: int | None = None) -> DataFrame:
    return parse_delimited(spark.read.text(path), schema, sep, free)


def read_tab_text(spark: SparkSession, path: str, schema: T.StructType,
                  sep: str = "::", free: int | None = None) -> DataFrame:
    """Read ``key<TAB>v1::v2`` lines; the first schema field is the key."""
    raw = spark.read.text(path)
    key_field, value_fields = schema.fields[0], T.StructType(schema.fields[1:])
    split = raw.select(F.split(F.col("value"), "\t", 2).alias("_kv"))
    keyed = split.select(F.get("_kv", 0).alias("_key"), F.get("_kv", 1).alias("value"))
    values_free = (len(value_fields.fields) - 1) if free is None else free
    pattern = _field_pattern(len(value_fields.fields), values_free, sep)
    cols = [F.when(F.col("_key") != "null", F.col("_key")).cast(key_field.dataType).alias(key_field.name)]
    for i, field in enumerate(value_fields.fields):
        raw_v = F.regexp_extract(F.col("value"), pattern, i + 1)
        v = F.when(raw_v != "null", raw_v)
        if not isinstance(field.dataType, T.StringType):
            v = v.cast(field.dataType)
        cols.append(v.alias(field.name))
    return keyed.select(*cols)


def staged_dataset(df: DataFrame, path: str, sep: str = "::", free: int | None = None) -> DataFrame:
    """Save a full intermediate table as delimited text and read it back for later steps.

    The written folder is the durable hand-off between steps: later steps
    depend on the files, not on the lineage that produced them.
    """
    sink_delimited_text(df, path, df.columns, sep)
    return read_delimited_text(df.sparkSession, path, df.schema, sep, free)
