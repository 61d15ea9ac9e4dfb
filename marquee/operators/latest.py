"""Latest version per key: one winning row per key by an ordering, chosen in a
single aggregation (partial per partition, final after one shuffle)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_least(*cols) -> list[Column]:
    """Ordering fields that rank a null value below every non-null value."""
    out = []
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        out += [c.isNotNull(), c]
    return out


def latest_per_key(df: DataFrame, keys, order: list[Column], payload=None,
                   count_as: str | None = None) -> DataFrame:
    """For each key, the payload of the row with the greatest ``order``.

    ``count_as`` adds the number of rows of the key.
    """
    payload = [c for c in (payload or df.columns) if c not in keys]
    aggs = [F.max_by(F.struct(*payload), F.struct(*order)).alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col("_best")[c].alias(c) for c in payload],
                      *([count_as] if count_as else []))


def upsert_by_key(table: DataFrame, updates: DataFrame, keys, version: list[str], columns,
                  table_order: list[str] | None = None, source_col: str = "source",
                  table_source: str = "table", update_source: Column | None = None) -> DataFrame:
    """Apply updates onto a table, one current row per key.

    A key with updates takes the update with the greatest ``version``;
    otherwise the table row with the greatest ``table_order`` (by default
    its columns).  Both sides meet in one aggregation, so the merge costs a
    single shuffle of the table and the updates together.
    """
    columns = list(columns)
    table_order = list(table_order or columns)
    src = update_source if update_source is not None else F.lit("update")
    from_updates = updates.select(
        *keys, F.struct(F.lit(1).alias("_p"), *[F.col(v).alias(f"_v{i}") for i, v in enumerate(version)],
                        *[F.col(c).alias(f"_t{i}") for i, c in enumerate(table_order)]).alias("_order"),
        F.struct(*columns, src.alias(source_col)).alias("_row"))
    from_table = table.select(
        *keys, F.struct(F.lit(0).alias("_p"), *[F.lit(None).cast(updates.schema[v].dataType).alias(f"_v{i}")
                          for i, v in enumerate(version)],
                        *[F.col(c).alias(f"_t{i}") for i, c in enumerate(table_order)]).alias("_order"),
        F.struct(*columns, F.lit(table_source).alias(source_col)).alias("_row"))
    merged = from_updates.unionByName(from_table).groupBy(*keys).agg(F.max_by("_row", "_order").alias("_row"))
    return merged.select(*keys, "_row.*")
