"""Session settings and the shared work folder.

Jobs that write intermediate tables (bronze, silver, quarantine, exports) put them under the
folder named by ``spark.checkpoint.dir``, which on a cluster must be shared storage. Only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps and adaptive execution (runtime broadcast of
# small join sides, skew-join splitting, partition coalescing).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Landing folders hold one document each. By default each would be listed by a task of its own, and
    # every task sends kilobytes of metrics to the driver.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def build_session(master: str = "local[*]", app_name: str = "vidpulse", **extra: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**SESSION_SETTINGS, "spark.ui.enabled": "false", **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``; a temporary one only in local mode."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="vidpulse-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def spark_job(fn):
    """Mark a ``(spark, root, ...)`` job: it runs with the settings above (UTC dates, AQE).

    Snapshot days, capture times and publish periods are defined in UTC, so a job never depends
    on the caller's session time zone.
    """

    @functools.wraps(fn)
    def run(spark: SparkSession, *args, **kwargs):
        apply_settings(spark)
        return fn(spark, *args, **kwargs)

    return run
