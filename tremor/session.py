"""Session defaults and the shared working folder for checkpoints and stream state."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tremor",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Jobs never depend on the session time zone for their results, but UTC makes
    printed timestamps match the data.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local-mode session with no such setting gets a fresh folder under the
    system temp directory; on a cluster the setting is required, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) "
                           "before running jobs that keep state")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tremor-ckpt-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tremor`` importable in local-mode Python workers (for pandas UDFs), once per application.

    In local mode the package is zipped and added with ``addPyFile``, as
    ``--py-files`` would. On a cluster the package is part of the deployment
    (``--py-files`` or an installed environment), so nothing is written here.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="tremor-pyfiles-")
    archive = shutil.make_archive(os.path.join(out_dir, "tremor"), "zip", os.path.dirname(pkg_dir), "tremor")
    sc.addPyFile(archive)
    _SHIPPED.add(app)
