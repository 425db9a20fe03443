"""Session settings the jobs rely on, and where jobs keep their written tables."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

# Settings every job expects: UTC dates, runtime re-planning, Arrow transfer to pandas.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Partition values such as run ids stay text.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}

OUTPUT_ROOT_CONF = "spark.tickerscope.outputRoot"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on local Python workers.

    On a cluster the package is deployed with the job (``spark-submit --py-files
    tickerscope.zip`` or an installed wheel), so nothing is shipped. In local mode the
    package is zipped once per application and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="tickerscope-pkg-"), "tickerscope.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs depend on (dates are taken in UTC) and
    make the package available to Python workers."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    ship_package(spark)
    checkpoint_dir(spark)
    return spark


def build_session(app_name: str = "tickerscope", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the job settings; the web UI stays off."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    On a cluster the setting is required. A local session without it (a single
    machine, as in development) gets a fresh scratch folder for this application.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
        path = tempfile.mkdtemp(prefix="run-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``spark.tickerscope.outputRoot`` when set, otherwise a ``tickerscope`` folder under
    ``spark.checkpoint.dir``, which on a cluster is shared storage. Both are the same for
    every application, so that a later one finds what an earlier one wrote.
    """
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root
    return os.path.join(spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark),
                        "tickerscope")
