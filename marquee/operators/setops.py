"""Set operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tagged(named_dfs: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """``UNION ALL`` of tables with different columns, each row labelled with its origin."""
    out = None
    for name, df in named_dfs.items():
        tagged = df.withColumn(tag, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out
