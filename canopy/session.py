"""Spark session and shared-folder helpers."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(app_name: str = "canopy", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the UI off."""
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only when it is unset in a local session a fresh local folder is taken, and a
    cluster without the setting is refused; the context's checkpoint directory is set as well so that
    ``DataFrame.checkpoint()`` works.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        existing = sc.getCheckpointDir()
        if not existing and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = existing.rsplit("/", 1)[0] if existing else tempfile.mkdtemp(prefix="canopy-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def shared_dir(spark: SparkSession, name: str) -> str:
    """A folder for derived tables inside the shared checkpoint folder.

    ``canopy.warehouse.dir`` wins when set; otherwise a sub-folder of the
    checkpoint folder is used, so every executor can read and write it.
    """
    root = spark.conf.get("canopy.warehouse.dir", None)
    if not root:
        root = checkpoint_root(spark) + "/canopy-warehouse"
    return root.rstrip("/") + "/" + name
