"""Shared storage and group sizes for the multi-stage operators."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP_BYTES = 64_000_000
"""Text that one grouped task takes at most, on average."""


def shared_folder(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``, the folder that the driver and all executors share.

    A local session without that setting gets a temporary folder; on a cluster
    a missing setting is an error, since a machine's own folder would not do.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = tempfile.mkdtemp(prefix="hirelens-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    This cuts the lineage: a lost executor costs a read of the files, not a new
    run of what made them. The files stay, because the returned frame is lazy.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def group_count(texts: DataFrame, column: str = "text") -> int:
    """Number of groups to deal ``texts`` into so that each holds a bounded amount of text."""
    size = texts.agg(F.sum(F.octet_length(column))).first()[0] or 0
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(2 * partitions, size // GROUP_BYTES + 1)
