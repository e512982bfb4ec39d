"""Spark session helpers.

The library never picks storage for itself: lineage is cut with
``DataFrame.checkpoint()`` into the folder named by ``spark.checkpoint.dir``
(set by the cluster), and jobs that write take their output paths as
arguments.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Session settings every job assumes: UTC wall clock (landed timestamps carry
# no zone), adaptive execution for skewed joins and partition coalescing.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tidemark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session (``spark.checkpoint.dir``).

    On a cluster an unset folder is an error: a machine-local fallback would
    break as soon as an executor is lost.  A local-mode session (one
    machine, e.g. a notebook or a test) gets a fresh temporary folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path and spark.sparkContext.master.startswith("local"):
            path = tempfile.mkdtemp(prefix="tidemark-checkpoints-")
            spark.conf.set("spark.checkpoint.dir", path)
        if path:
            spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder")
    return path
