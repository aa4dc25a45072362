"""Spark session setup and the shared work folder."""

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for the trade jobs. Adaptive execution re-plans at run time:
# it coalesces small shuffle partitions, splits skewed join partitions and
# turns joins into broadcasts only once the measured size of a side is small.
# Batch shuffles start wide, for line-level data at cluster scale, and are
# coalesced by size, so the small aggregate shuffles of the reports end up as a
# handful of partitions. Stateful streams never coalesce: they keep
# ``spark.sql.shuffle.partitions`` state partitions for good, and their state is
# a row per report group.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "2048",
    "spark.sql.shuffle.partitions": "16",
    # Checkpointed intermediate results are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "mercator", master: str = None, conf: dict = None) -> SparkSession:
    """Create a session with the job defaults, ``conf`` overriding them.

    When a session is already running (a notebook, a test suite, a job that
    calls another), it is returned with its own settings; only ``conf`` is
    applied to it.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        for key, value in (conf or {}).items():
            active.conf.set(key, value)
        ensure_checkpoint_dir(active)
        return active
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, shared by all executors.

    It comes from ``spark.checkpoint.dir``. Only a local session without one
    gets a fresh folder of its own; a cluster session without one is an error,
    since a machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="mercator-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run's outputs and streaming state, under the checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), "mercator", purpose, uuid.uuid4().hex)
