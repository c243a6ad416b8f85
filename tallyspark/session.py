"""Session helpers: recommended settings, and shared folders for checkpoints and job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "tallyspark.output.dir"
SALT_CONF = "tallyspark.pii.salt"
# Salt used by the report functions when the session names none (documented demo value).
DEMO_SALT = "test-salt"

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # JVM case mapping: same results for the job's text rules, about 4x faster initcap.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tallyspark", **conf) -> SparkSession:
    """A session with the settings the job is tested with (UTC, AQE on, ANSI on, no UI)."""
    b = SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """A folder every executor can reach, for checkpoints and derived tables.

    Uses ``spark.checkpoint.dir`` as the cluster names it. Only a local session without that
    setting gets a fresh private temporary folder (set as its checkpoint folder).
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyspark-ckpt-"))
    return spark.sparkContext.getCheckpointDir()


def export_dir(spark: SparkSession, name: str) -> str:
    """The folder of an export that each run replaces.

    Under ``tallyspark.output.dir`` when set, else under the shared checkpoint folder.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or shared_dir(spark)
    return f"{base.rstrip('/')}/{name}"


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a report that keeps state or intermediate tables."""
    return f"{export_dir(spark, name)}-{uuid.uuid4().hex[:12]}"


def session_salt(spark: SparkSession) -> str:
    """The masking salt named by ``tallyspark.pii.salt``, else the documented demo salt."""
    return spark.conf.get(SALT_CONF, None) or DEMO_SALT


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executors' Python workers (once per Spark context).

    Python functions that run inside tasks (the workbook decoder, state functions) are pickled
    by reference, so the workers need the package: it is zipped and added with ``addPyFile``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="tallyspark-pkg-"), "tallyspark.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, names in os.walk(pkg_dir):
            for n in names:
                if n.endswith((".py", ".sql")):
                    full = os.path.join(folder, n)
                    z.write(full, os.path.relpath(full, root))
    sc.addPyFile(out)
    _SHIPPED.add(key)
