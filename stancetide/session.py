"""Session settings and the shared folder for written tables and checkpoints.

Jobs that persist state (snapshot tables, stream checkpoints, tables written
to cut lineage) place it under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage visible to every
executor.  Only a session in local mode may do without it, and then gets a
temporary folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    Only a local-mode session, whose executors share the driver's disk, may
    run without one: it then gets a new folder of its own, set once.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stancetide-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/stancetide/{job}/{uuid.uuid4().hex}"


def builder(app: str = "stancetide", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings the engine's jobs assume.

    UTC session time, adaptive query execution (partition coalescing and
    skew-join splitting), Arrow transfer for the few Python steps, and the
    RocksDB state store, so streaming state (landed-copy keys within the
    de-duplication delay, running totals) lives off the JVM heap and is
    checkpointed incrementally.
    """
    b = (
        SparkSession.builder.appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    return b.master(master) if master else b


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors before a Python-side step.

    Spark distributes files added with ``addPyFile`` to every executor's
    Python path; a deployment that installs the package on all nodes does not
    need this, and it runs once per Spark application either way.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import os
    import tempfile
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    fd, archive = tempfile.mkstemp(prefix="stancetide-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(pkg_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
