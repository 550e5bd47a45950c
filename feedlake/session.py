"""Session helpers: the shared working folder and settings for single writes.

Jobs that cut lineage or stage tables write under the shared folder the cluster
names in ``spark.checkpoint.dir``.  When a session has none (a local run or a
test), one is created once per process and set on the session.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up for ``DataFrame.checkpoint``."""
    d = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not d:
        d = tempfile.mkdtemp(prefix="feedlake-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s (set it on a cluster)", d)
        try:
            spark.conf.set(CHECKPOINT_CONF, d)
        except Exception:  # core settings may be read-only at run time; the context setting below suffices
            pass
        spark.sparkContext.setCheckpointDir(d)
        return d
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where this process found it, unless it is installed on the executors."""
    root, env = str(Path(__file__).resolve().parent.parent), spark.sparkContext.environment
    if root not in env.get("PYTHONPATH", "").split(os.pathsep):
        env["PYTHONPATH"] = os.pathsep.join(filter(None, [env.get("PYTHONPATH"), root]))


@contextmanager
def open_files(spark: SparkSession, n: int = 64):
    """Let write tasks keep ``n`` partitions' files open at once, so that they needn't sort their rows first."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, n)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
