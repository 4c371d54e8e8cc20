"""Session helpers: a configured SparkSession and the shared scratch location."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "moodlens",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """Return a SparkSession configured for this library.

    ``checkpoint_dir`` is a folder that every node can reach, for intermediate
    tables, stream checkpoints and saved models.

    UTC session time, adaptive execution with partition coalescing and
    skew-join splitting, stream state in RocksDB (per-post state outgrows
    executor memory at scale), and the UI off.

    Coalescing may go down to 64 KiB partitions: text scoring after the
    per-post shuffle costs CPU far beyond its bytes, so a small input should
    still spread over every core. Large inputs are unaffected; their
    partitions reach the advisory size first.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false"))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or one in the session's warehouse.

    Jobs keep stream checkpoints, saved models and intermediate tables under
    it, so that they survive the loss of an executor. Every node can reach
    either place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/intermediate").rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint root, for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet under the checkpoint root and read it back.

    Several later steps can read the result without computing it again, and a
    lost executor costs no more than another read.
    """
    spark = frame.sparkSession
    path = fresh_location(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize(df):
    """Write ``df`` under the checkpoint root and return a frame that reads it back.

    For small derived tables (class counts, a report) that several branches
    of a plan read: they are computed once, and the lineage is cut, so a
    lost executor re-reads the saved table instead of recomputing the scan
    behind it.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)
