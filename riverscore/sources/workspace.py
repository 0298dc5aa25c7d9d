"""Where jobs keep their state: under the cluster's shared checkpoint folder.

The folder comes from the session (``spark.checkpoint.dir``, or the
checkpoint directory set on the SparkContext).  Only when neither is set
and the session runs in local mode, as in a test, a fresh local folder is
created and set; on a cluster a machine-local folder would not be shared,
so an unset folder is an error there.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="riverscore-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def job_root(spark: SparkSession, data_dir: str, job: str) -> str:
    """A stable folder for one job over one input folder."""
    tag = hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/riverscore/{tag}/{job}"
