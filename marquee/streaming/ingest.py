"""Deduplicating ingestion of the rating event stream into an event table.

Each micro-batch keeps the first delivery (earliest ingest_time) of every
event id it holds and drops ids the table already has.  Event ids grow with
time, and every write is sorted by id, so looking up the batch's id range
lets Parquet min/max statistics skip nearly all stored files.  Appends are
committed atomically and a replayed batch finds its own rows already there,
so restarts neither lose nor duplicate events.

The table is partitioned by the UTC date of event_time and is itself a
stream source for the downstream jobs, which therefore see each event once.
Heartbeat records pass through as control rows; :func:`read_event_table`
leaves them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import utc_date
from marquee.schemas import RATING_EVENTS
from marquee.sources.warehouse import read_if_exists
from marquee.streaming.source import append_by_date, event_stream, real_events, run_available

EVENT_TABLE = T.StructType(RATING_EVENTS.fields + [T.StructField("event_date", T.DateType())])


def first_deliveries(batch: DataFrame) -> DataFrame:
    """The earliest delivery of each event id in a batch (heartbeats kept)."""
    first = Window.partitionBy("event_id").orderBy("ingest_time")
    return (batch.withColumn("_n", F.row_number().over(first))
            .where((F.col("_n") == 1) | F.col("event_id").isNull()).drop("_n")
            .withColumn("event_date", utc_date("event_time")))


def not_yet_stored(spark: SparkSession, rows: DataFrame, table_dir: str, schema=EVENT_TABLE,
                   id_source: DataFrame | None = None) -> DataFrame:
    """Rows whose event id the table does not hold, reading only stored ids in the rows' id range.

    The range is that of ``id_source``, if given: rows from which ``rows`` follow at some cost.
    """
    table = read_if_exists(spark, table_dir, schema)
    if table is None:
        return rows
    low, high = (id_source or rows).agg(F.min("event_id"), F.max("event_id")).first()
    if low is None:
        return rows
    stored = table.where(F.col("event_id").between(low, high)).select("event_id")
    return rows.join(stored, "event_id", "left_anti")


def ingest_rating_events(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int = 1):
    """Append each event of the stream once to the event table; returns the finished query."""
    def store(batch: DataFrame, batch_id: int) -> None:
        append_by_date(not_yet_stored(spark, first_deliveries(batch), table_dir, id_source=batch), table_dir)

    writer = event_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(store)
    return run_available(writer, checkpoint_dir)


def read_event_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return real_events(spark.read.schema(EVENT_TABLE).parquet(table_dir)).drop("event_date")
