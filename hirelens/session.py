"""SparkSession construction with the settings the jobs are written for."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time; the UI stays off because
# the jobs are batch programs with no interactive user.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Whole documents reach Python in Arrow batches; keep a batch to a few
    # megabytes per worker.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "hirelens",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with :data:`DEFAULT_CONF` plus ``conf`` applied.

    ``master`` is left to ``spark-submit`` when None, so the same code runs
    locally and on a cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, for the state and files of jobs.

    It is ``spark.checkpoint.dir`` or the context's checkpoint directory. A local session
    without either gets a temporary folder; on a cluster that would not do, so a missing
    setting is an error there.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = tempfile.mkdtemp(prefix="hirelens-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder
