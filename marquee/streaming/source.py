"""The event stream source and small helpers shared by the stream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schemas import RATING_EVENTS

HEARTBEAT = "heartbeat"


def event_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Stream of rating events from the files of a folder, oldest files first; None takes all new files at once."""
    reader = spark.readStream.schema(RATING_EVENTS).option("recursiveFileLookup", "true")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def real_events(df: DataFrame) -> DataFrame:
    """Drops heartbeat records."""
    return df.where(F.col("action") != HEARTBEAT)


def run_available(writer, checkpoint_dir: str):
    """Start a stream writer on everything available now, wait for it, and return the query."""
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def append_by_date(rows: DataFrame, table_dir: str) -> None:
    """Append events to a table partitioned by ``event_date``, each file sorted by event id.

    The rows of a day are brought together first, as otherwise every task writes a file for every day.
    """
    (rows.hint("rebalance", "event_date").sortWithinPartitions("event_date", "event_id")
     .write.mode("append").partitionBy("event_date").parquet(table_dir))


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id``, replacing only that partition.

    Replaying a batch after a failure rewrites the same partition, so the
    write is idempotent.
    """
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))
