"""Session settings the jobs rely on and the shared storage folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Run in UTC so timestamps render and collect as UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def shared_root(spark: SparkSession, root: str | None, name: str) -> str:
    """Resolve a storage root: the given one, else a folder under the checkpoint dir.

    Jobs that write layers need a location every executor can reach.  A
    caller normally passes it; when it does not, the folder the cluster
    configured for checkpoints is used, so nothing lands on a node-local disk.
    """
    if root:
        return root.rstrip("/")
    base = checkpoint_dir(spark)
    if not base:
        raise ValueError(
            f"no storage root given for {name!r} and spark.checkpoint.dir is unset"
        )
    return f"{base.rstrip('/')}/sensorlake/{name}"
