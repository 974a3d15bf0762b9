"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "auditlens", **conf: str) -> SparkSession:
    """A session with adaptive execution and UTC, for command-line runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def accept_repeated_keys(spark: SparkSession) -> None:
    """Lets JSON objects that give a key twice be read, with the last value.

    Services do write such requests. Refusing them would hide whom a grant went
    to. Everything that reads trail tables or files calls this.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there. The setting must name storage every
    executor can reach; it is never invented on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, object store)"
        )
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for one job's written tables."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


_LOCAL_FALLBACK: dict[int, str] = {}


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a local-mode session without that setting (a laptop or a test), a
    temporary folder is registered with the SparkContext instead; the
    setting itself cannot change at runtime. On a cluster the setting is
    required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        if not sc.master.startswith("local"):
            return checkpoint_root(spark)
        key = id(sc)
        if key not in _LOCAL_FALLBACK:
            import tempfile

            _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="auditlens-checkpoints-")
        root = _LOCAL_FALLBACK[key]
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the checkpoint root for one run's written tables."""
    return f"{ensure_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
