"""Session settings and shared storage locations.

The library never creates a session behind the caller's back: jobs receive a
``SparkSession``. ``build_session`` is a convenience for scripts and tests with
the settings these jobs are tuned for.

Jobs that must write (datasets, quarantines, streaming checkpoints, merged
tables) write below one *shared* folder: the folder the cluster names in
``spark.checkpoint.dir``. It is read from the session, never invented here, so a
job running on a cluster lands its files on the shared file system.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around: adaptive execution (runtime partition
# coalescing, skew-join splitting, runtime broadcast only for sides that are
# measured small), UTC wall clock, Arrow for the few Python stages.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    # rows may be large (API pages, documents): without this, a Python worker holds 10,000 of them at once
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # remove reliable checkpoints once nothing refers to them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app: str = "shopscope", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this library's written state.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder when
    one was set with ``setCheckpointDir``). Raises when neither is set, because a
    machine-local default would break on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder "
            "before running jobs that write state"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` only when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.sparkContext.setCheckpointDir(fallback)
        spark.conf.set("spark.checkpoint.dir", fallback)
        root = fallback
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


# Version of the layout of written state; part of every state path, so state
# written by an older layout is never merged with a newer one.
STATE_LAYOUT = "5"


def source_tag(*paths: str, spark: SparkSession | None = None) -> str:
    """Short stable tag for a set of inputs, so state of different inputs never mixes.

    With a session, the tag also covers each path's size and modification time
    (read through Hadoop's file system, so it works for any storage), so
    replaced input files get fresh state instead of a stale checkpoint.
    """
    parts = []
    for p in paths:
        parts.append(p if "://" in p else os.path.abspath(p))
        if spark is not None:
            parts.append(_fingerprint(spark, p))
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]


def _fingerprint(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return "absent"
    summary = fs.getContentSummary(hpath)
    status = fs.getFileStatus(hpath)
    return f"{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything lies at ``path``, in any storage; an error while looking is raised."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def work_path(spark: SparkSession, job: str, *parts: str) -> str:
    """A path below the shared folder for one job's written state."""
    return "/".join([shared_root(spark), "shopscope", f"layout{STATE_LAYOUT}", job, *parts])


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result is read twice and must be identical both times (for
    example positions assigned from a sort), and before iterative loops. A
    reliable checkpoint survives executor loss, unlike cached blocks.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd-checkpoints")
    return df.checkpoint(eager=True)
