"""Session helpers: the shared work folder and a session for command-line runs.

Intermediate tables (checkpoints, stream progress, job outputs) live under the
folder the cluster names in ``spark.checkpoint.dir``; it must be on storage all
executors share. Only a local-mode session without that setting gets a fresh
scratch folder, so a lost executor on a cluster never loses lineage that was cut
to a machine-local disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_LOCAL_SCRATCH: dict[str, str] = {}
_SHIPPED: set[str] = set()


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, from ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_SCRATCH:
        _LOCAL_SCRATCH[app] = tempfile.mkdtemp(prefix="demandgrid-")
        spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_SCRATCH[app], "checkpoints"))
    return _LOCAL_SCRATCH[app]


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the work folder; ``fresh=True`` adds a unique leaf for this run."""
    path = os.path.join(work_root(spark), "demandgrid", *parts)
    if fresh:
        path = os.path.join(path, uuid.uuid4().hex)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: the context must know the shared folder."""
    work_root(spark)


def build_session(app_name: str = "demandgrid", master: str | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off, for command-line runs."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of every executor.

    Steps that run Python on the executors (workbook decoding, per-series
    model fitting, streaming state) need the package there. It is zipped once
    per application on the driver and added with ``addPyFile``, which copies it
    to each executor, including ones that join later.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="demandgrid-pkg-"), "demandgrid.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
