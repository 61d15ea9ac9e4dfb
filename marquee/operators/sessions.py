"""Gap-based sessions: a new session starts where the gap to the previous event
of the same key exceeds a threshold.

A plain window per key would send all of one key's rows to one task, and one
account may hold a large share of all rows.  Rows are therefore windowed per
(key, time chunk); a small per-key window over the chunk summaries then decides
whether each chunk's first row continues the previous chunk's session, and
numbers the sessions.  Only chunk summaries are ever ordered per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def session_numbers(df: DataFrame, key: str, time_col: str, gap, chunk_size, tie=()) -> DataFrame:
    """Adds ``session_no``: 1-based number of each row's session within its key.

    ``time_col`` is numeric; ``gap`` and ``chunk_size`` are in its unit.
    A gap exactly equal to ``gap`` continues a session.  ``tie`` columns
    order rows with equal times, so every window sees one order.
    """
    t = F.col("_t")
    rows = df.withColumn("_t", F.col(time_col)).withColumn("_chunk", F.floor(t / chunk_size))
    in_chunk = Window.partitionBy(key, "_chunk").orderBy("_t", *tie)
    rows = rows.withColumn("_start", F.coalesce((t - F.lag(t).over(in_chunk)) > gap, F.lit(False)).cast("int"))
    rows = rows.withColumn("_starts_upto", F.sum("_start").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    chunks = (rows.groupBy(key, "_chunk")
              .agg(F.min(t).alias("_first"), F.max(t).alias("_last"), F.sum("_start").alias("_inner")))
    per_key = Window.partitionBy(key).orderBy("_chunk")
    opens = F.coalesce((F.col("_first") - F.lag("_last").over(per_key)) > gap, F.lit(True)).cast("int")
    chunks = chunks.withColumn("_opens", opens).withColumn(
        "_before", F.coalesce(F.sum(F.col("_opens") + F.col("_inner")).over(
            per_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (rows.join(chunks.select(key, "_chunk", "_opens", "_before"), [key, "_chunk"])
            .withColumn("session_no", F.col("_before") + F.col("_opens") + F.col("_starts_upto"))
            .drop("_t", "_chunk", "_start", "_starts_upto", "_opens", "_before"))


def gap_sessions(df: DataFrame, key: str, time_col: str, gap, chunk_size, item: str) -> DataFrame:
    """One row per session: first and last time, rows and distinct non-null items."""
    numbered = session_numbers(df, key, time_col, gap, chunk_size, tie=[item])
    return (numbered.groupBy(key, "session_no")
            .agg(F.min(time_col).alias("session_start"), F.max(time_col).alias("session_end"),
                 F.count(F.lit(1)).alias("n_rows"), F.count_distinct(item).alias("n_items")))
