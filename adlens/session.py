"""Session settings and the shared work folder.

Jobs that cut lineage or keep state write under the folder the cluster names
in ``spark.checkpoint.dir``. It is read from the session; only a local
session without it gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (running aggregates, seen lines) kept off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "adlens", **conf: str) -> SparkSession:
    """A session with adaptive execution, skew-join splitting and UTC wall clock."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set on the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="adlens-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's tables, under the shared work area.

    The area is ``spark.adlens.workDir`` when set, else the checkpoint folder.
    """
    root = spark.conf.get("spark.adlens.workDir", None) or checkpoint_dir(spark)
    return f"{root.rstrip('/')}/adlens-{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make the ``adlens`` package importable in Python workers.

    Code that runs Python on executors (key-value publishing, grouped pandas
    functions, streaming state functions) needs it. The package is zipped
    once per session into the shared checkpoint folder and added with
    ``addPyFile``, as ``--py-files`` would.
    """
    import os
    import zipfile

    import adlens

    if spark.conf.get("spark.adlens.packageShipped", "false") == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(adlens.__file__))
    target = checkpoint_dir(spark)
    if target.startswith("file:"):
        target = target[len("file:"):]
    local_root = target if "://" not in target else tempfile.mkdtemp(prefix="adlens-pkg-")
    zip_path = os.path.join(local_root, f"adlens-{uuid.uuid4().hex[:8]}.zip")
    os.makedirs(local_root, exist_ok=True)
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(pkg_dir):
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(zip_path)
    spark.conf.set("spark.adlens.packageShipped", "true")
