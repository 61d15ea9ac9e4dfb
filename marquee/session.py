"""Session settings and the shared work folder.

Jobs that write intermediate tables, stream checkpoints or lineage checkpoints
put them under the folder the cluster names in ``spark.checkpoint.dir``; a
folder on a shared filesystem survives the loss of any executor.
"""

from __future__ import annotations

import gc
import math
import tempfile
import uuid

from pyspark.sql import SparkSession

# Target bytes per task: scan splits and post-shuffle partitions.
PARTITION_BYTES = 128 * 1024 * 1024

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
    "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def shuffle_partitions_for(input_bytes: int, expansion: float = 2.0,
                           partition_bytes: int = 4 * PARTITION_BYTES, cap: int = 100_000) -> int:
    """Shuffle partitions for jobs over ``input_bytes`` of compressed Parquet.

    Decompressed, joined and exploded rows take about ``expansion`` times the
    input; a full-size shuffle gets about ``partition_bytes`` per partition,
    which sorts with bounded spill.  The count is capped because map tasks
    times reduce partitions is the number of shuffle blocks the cluster
    tracks; past the cap partitions grow instead.  Most shuffles here carry
    partial aggregates far smaller than the input, and adaptive execution
    coalesces the partitions that turn out small.
    """
    return min(cap, max(200, math.ceil(input_bytes * expansion / partition_bytes)))


def scan_split_bytes(input_bytes: int) -> int:
    """Scan split size: 128 MiB, or 512 MiB past a terabyte to keep the task count moderate."""
    return PARTITION_BYTES if input_bytes < 2 ** 40 else 4 * PARTITION_BYTES


def build_session(master: str | None = None, app_name: str = "marquee",
                  conf: dict[str, str] | None = None, input_bytes: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``input_bytes``, the size of the tables a job reads, sizes the shuffle
    partitions (see :func:`shuffle_partitions_for`); settings in ``conf`` win.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sized = {}
    if input_bytes:
        parts = str(shuffle_partitions_for(input_bytes))
        sized = {"spark.sql.shuffle.partitions": parts,
                 "spark.sql.adaptive.coalescePartitions.initialPartitionNum": parts,
                 "spark.sql.files.maxPartitionBytes": str(scan_split_bytes(input_bytes))}
    for key, value in {**DEFAULT_CONF, **sized, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    Only a local-mode session without a configured folder gets a fresh folder
    of its own; a cluster session without one is a configuration error, since
    a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="marquee-")
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.

    It does so once the driver's JVM has collected the plans that used them, which a
    driver with memory to spare may put off for half an hour.  Jobs of many
    large steps call this after a checkpoint, so that their disk use does not add up.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
