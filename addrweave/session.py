"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution with partition coalescing and skew splitting,
# Arrow transfer for the few vectorised Python helpers. All are Spark defaults except Arrow.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Sub-folder of the warehouse used for intermediate tables when the cluster names no checkpoint folder.
FALLBACK_SUBDIR = "_addrweave_checkpoints"


def build_session(master: str = "local[*]", app: str = "addrweave", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings and the UI off."""
    b = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and ``checkpoint()``.

    Read from ``spark.checkpoint.dir``, else from the context's checkpoint folder. Where the session names
    neither, a sub-folder of its warehouse is used; a cluster whose warehouse is on a local disk has no
    folder that all executors see, which is an error.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder and (own := context.getCheckpointDir()):
        # Spark adds a folder of its own to the one it was given.
        folder = own.rpartition("/")[0]
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{FALLBACK_SUBDIR}"
        if folder.startswith(("file:", "/")) and not context.master.startswith("local"):
            raise ValueError("name a folder that all executors share in spark.checkpoint.dir")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """The configured shared folder; only where none is configured, ``fallback`` becomes it."""
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(fallback)
    return shared_dir(spark)


def run_dir(spark: SparkSession, name: str, run: str | None = None) -> str:
    """Folder of one run of job ``name`` under the shared folder: a fresh one, or that of the named ``run``.

    A job called again with the same ``run`` finds what it wrote before and continues from there.
    """
    return f"{shared_dir(spark)}/addrweave/{name}-{run or uuid.uuid4().hex[:12]}"
