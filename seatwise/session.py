"""Session settings and the shared folder for stored tables and checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the plans are written for. AQE coalesces the shuffle partitions to
# the data actually produced and splits skewed join partitions; the partition
# count is the ceiling for the largest stage (the raw vote scan).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, shuffle_partitions: int = 200,
                  extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings; the master comes from the
    environment unless given."""
    builder = SparkSession.builder.appName("seatwise")
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stored tallies, stream checkpoints and lineage cuts go below it, so that
    every executor sees them and they survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for stored "
            "tables and checkpoints")
    return path.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/seatwise/{job}/{uuid.uuid4().hex}"
