"""Parquet tables with one row per key that are updated in place of being rewritten.

Rows are spread over buckets by a hash of their key.  An update writes the new
content of the buckets it touches as one version, next to the older ones; for each bucket the
latest version counts.  Writing a version again replaces only that version, and an update
reads only versions before its own, so a repeated update changes nothing.  Versions that are no longer read
stay until whoever owns the table deletes them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.session import shared_dir
from marquee.sources.warehouse import read_if_exists

_PLACE = re.compile(r"/version=(\d+)/bucket=(\d+)/[^/]*$")


class KeyedTable:
    """The table at ``path``; ``buckets`` is fixed when it is first written, for about 100 MB each."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str], buckets: int = 16):
        self.spark, self.path, self.keys, self.buckets = spark, path, keys, buckets
        self.columns = StructType.fromDDL(schema).names
        self.stored = StructType.fromDDL(f"{schema}, in_use boolean, version bigint, bucket int")

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int").alias("bucket")

    def latest(self, before: int | None = None) -> dict[int, int]:
        """The version that counts for each bucket, of all or of those before one."""
        table = read_if_exists(self.spark, self.path, self.stored)
        found: dict[int, int] = {}
        for file in table.inputFiles() if table is not None else []:
            version, bucket = map(int, _PLACE.search(file).groups())
            if before is None or version < before:
                found[bucket] = max(version, found.get(bucket, -1))
        return found

    def read(self, before: int | None = None, buckets: Iterable[int] | None = None) -> DataFrame:
        """The current rows, or those before a version; of all buckets or some."""
        by_version = defaultdict(list)
        for bucket, version in self.latest(before).items():
            if buckets is None or bucket in buckets:
                by_version[version].append(bucket)
        if not by_version:
            return self.spark.createDataFrame([], self.stored).select(*self.columns)
        current = [(F.col("version") == version) & F.col("bucket").isin(held) for version, held in by_version.items()]
        table = self.spark.read.schema(self.stored).parquet(self.path)
        return table.where(reduce(Column.__or__, current)).where("in_use").select(*self.columns)

    def write(self, rows: DataFrame, version: int, buckets: list[int]) -> None:
        """Make ``rows`` the whole content of ``buckets``; a row not in use marks each, so that an emptied bucket is seen."""
        marks = self.spark.createDataFrame([(b,) for b in buckets], "bucket int").withColumn("in_use", F.lit(False))
        held = rows.select(*self.columns, self.bucket(), F.lit(True).alias("in_use"))
        (held.unionByName(marks, allowMissingColumns=True).hint("rebalance", "bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("bucket")
         .parquet(f"{self.path}/version={version}"))

    def update(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], version: int) -> list[int]:
        """Apply ``merge(current rows, changes)`` to the buckets of the changed keys; returns these buckets."""
        touched = [r.bucket for r in changes.select(self.bucket()).distinct().collect()]
        if touched:
            self.write(merge(self.read(version, touched), changes), version, touched)
        return touched

    def publish(self, rows: DataFrame) -> list[int]:
        """Make the table hold exactly ``rows``, writing only the buckets that differ; returns these buckets."""
        shared_dir(self.spark)
        rows = rows.select(*self.columns).checkpoint()
        row = F.xxhash64(*[F.struct(F.col(c).isNull(), c) for c in self.columns])

        def contents(df: DataFrame, name: str) -> DataFrame:
            digest = F.struct(F.count("*"), F.bit_xor(row), F.sum(row.cast("decimal(38,0)")))
            return df.groupBy(self.bucket()).agg(digest.alias(name))

        both = contents(rows, "new").join(contents(self.read(), "old"), "bucket", "full")
        changed = [r.bucket for r in both.where(~F.col("new").eqNullSafe(F.col("old"))).select("bucket").collect()]
        if changed:
            version = max(self.latest().values(), default=-1) + 1
            self.write(rows.where(self.bucket().isin(changed)), version, changed)
        return changed
