"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the library relies on: UTC rendering of event times, adaptive
# execution so shuffle partition counts follow the data size, and batches of
# bounded size wherever long texts go to Python.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


# State store for streaming aggregates: RocksDB keeps state off the JVM heap,
# so a large keyword vocabulary does not grow executor memory. The provider is
# fixed by a query's first checkpoint, so it is set before any query starts.
STREAM_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# State of streams that count a few groups over many short triggers. Every trigger
# commits each of its state partitions, which takes far longer than counting; rows
# are counted before they are shuffled, so one partition holds any number of them.
# Checkpoint files are renamed by the plain file system, since the other way starts a
# process for each on local disks. Expressions are not compiled: the watermark is part of
# them, so each trigger would compile them anew, for a few rows.
SMALL_STATE_CONF = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
    "spark.sql.streaming.checkpointFileManagerClass":
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the queries started inside; each keeps those it was started with."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def configure_streams(spark: SparkSession) -> SparkSession:
    """Apply :data:`STREAM_CONF` for new streaming queries (not for ones resuming old checkpoints)."""
    configure(spark)
    for key, value in STREAM_CONF.items():
        spark.conf.set(key, value)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library expects to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write tables, stream checkpoints or lineage cuts put them under
    this folder so they survive the loss of any executor. It must be set by
    whoever builds the session; the library never invents a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store or a mounted volume) before running jobs that write"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path under the checkpoint root, unique to this call."""
    return "/".join([checkpoint_root(spark), *parts, uuid.uuid4().hex])
