"""Spark session settings and the shared work folder.

Jobs that write tables (published registers, quarantine, stream state) place
them under the cluster's shared checkpoint folder, named by the session setting
``spark.checkpoint.dir``. The folder is read from the session, never assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Settings the reports rely on: AQE re-plans joins and partition counts from
# measured sizes, also for persisted intermediates such as a dashboard page
# (otherwise a cached plan keeps the partition count of its last shuffle), and
# timestamps are read in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str = "regwatch",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the reports rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the context's checkpoint folder when only that is set, and
    fails when neither is: writing to a machine-local folder would lose data
    when an executor is lost.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set; set it to a folder every executor can reach"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/regwatch/{name}-{uuid.uuid4().hex[:12]}"


def remove_work(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made in the same run, on whatever file system holds it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
