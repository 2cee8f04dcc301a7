"""Session helpers: a tuned local session for development and shared-folder lookups."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "spark.geoslice.outputRoot"


def build_session(master: str | None = None, app_name: str = "geoslice",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    AQE stays on so that joins against small derived tables become broadcasts at
    run time and skewed shuffle partitions are split; the UI is off because the
    jobs are batch jobs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if driver_memory is None and master and master.startswith("local"):
        # In local mode the driver JVM runs every task; give it room for joins and sorts.
        driver_memory = "12g"
    if driver_memory:
        conf["spark.driver.memory"] = driver_memory
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A ``fallback`` is installed only when the session has none (tests).  A
    local-mode session without one gets a fresh temporary folder, since its one
    machine is the whole cluster; any other session without the setting is an
    error, because a machine-local folder is not visible to other executors.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if fallback is None and spark.sparkContext.master.startswith("local"):
            fallback = tempfile.mkdtemp(prefix="geoslice-checkpoint-")
        if fallback is None:
            raise RuntimeError("spark.checkpoint.dir is not set; iterative jobs need a shared folder")
        configured = fallback
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs when the caller gives none.

    ``spark.geoslice.outputRoot`` wins; otherwise a fresh folder among the
    checkpoint data, which lives on storage every executor can reach.
    """
    configured = spark.conf.get(OUTPUT_ROOT_CONF, None)
    base = configured or checkpoint_dir(spark).rstrip("/") + "/geoslice-output"
    return os.path.join(base, "run-" + uuid.uuid4().hex[:12])
