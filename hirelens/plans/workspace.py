"""Folders for the files a job writes when the caller names none.

Jobs write under the shared checkpoint folder of the cluster
(``spark.checkpoint.dir``), each run in a fresh sub-folder, so that reruns
never collide and every executor can reach the files. Nothing here deletes
anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from hirelens.session import checkpoint_root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/hirelens/{job}/{uuid.uuid4().hex}"
