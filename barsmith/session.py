"""Session construction and shared-folder helpers."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "barsmith",
                  conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the settings the operators assume (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster's shared folder for checkpoints and written tables, if one is configured."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a local one only when none is configured.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as is;
    the local fallback exists for single-machine runs and tests.
    """
    value = shared_dir(spark)
    if not value:
        if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is None:
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        value = tempfile.mkdtemp(prefix="barsmith-ckpt-")
        spark.conf.set("spark.checkpoint.dir", value)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint folder for tables a job writes for itself."""
    return os.path.join(ensure_checkpoint_dir(spark), *parts)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per SparkContext).

    Operators with Python UDFs refer to functions of this package. On a cluster the
    package is installed on the executors (or passed with ``--py-files``); in local
    mode, where workers may start from another folder, a zip of it is added with
    ``addPyFile``.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED or not sc.master.startswith("local"):
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="barsmith-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "barsmith"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
