"""Spark session settings and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the results depend on, applied to every session a job runs in: UTC
# so dates derived from timestamps do not move with the host, dynamic
# partition overwrite so a partitioned replace touches only its partitions,
# and Arrow so results and inputs convert to and from pandas the same way
# (a null inside an array becomes NaN) whichever session runs the job.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Settings the plans are designed for, set when this package builds a session:
# AQE so shuffle partitions are coalesced and skewed join partitions are split
# at run time.  Jobs do not force them on a session they are given, so a
# cluster's own tuning stays in effect.
RECOMMENDED_CONF = {
    **REQUIRED_CONF,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "barwise",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the results depend on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stored tables, stream checkpoints and lineage cuts all live below it, so on a
    cluster it must be a shared file system path, and it is read from the
    session.  Only a single-machine (``local``) session without the setting gets
    a fresh folder of its own, since there every task sees the same disk.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path and sc.master.startswith("local"):
            path = tempfile.mkdtemp(prefix="barwise-ckpt-")
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before "
            "running jobs that store tables or checkpoint streams")
    return path.rstrip("/")


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the job settings and resolve the checkpoint folder; every job calls it."""
    apply_job_conf(spark)
    checkpoint_dir(spark)
    return spark


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return "/".join([checkpoint_dir(spark), "barwise", *parts])


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path below the shared checkpoint folder."""
    return work_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")


def job_path(spark: SparkSession, name: str, source: str) -> str:
    """The stored-table path of job ``name`` for one input folder.

    Tables built from different inputs never share a path, so merges and
    partition overwrites of one input cannot mix with another's rows.
    """
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, "tables", f"{name}-{tag}")


def ship_code() -> None:
    """Let Python workers run this package's functions without installing it.

    Functions of the package are serialised by value, so a grouped pandas step
    works on executors that only have PySpark, pandas and NumPy.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["barwise"])
