"""Session settings and the shared work folder of the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Duplicate JSON member names resolve to the
# last one, as a streaming JSON reader does, instead of failing the parse.
JOB_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_SETTINGS` to a session and return it."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "birdstream",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session for running the jobs outside a managed cluster.

    AQE stays on so shuffle partitions coalesce and skewed joins split at run
    time; the web UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir``.  Only a local-mode session without
    that setting gets a fresh private folder, the same for the whole
    application.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context = spark.sparkContext
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    if context.applicationId not in _LOCAL_DIRS:
        _LOCAL_DIRS[context.applicationId] = tempfile.mkdtemp(prefix="birdstream-")
    return _LOCAL_DIRS[context.applicationId]


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under :func:`shared_dir` for one run of one job."""
    return f"{shared_dir(spark)}/birdstream/{job}/{uuid.uuid4().hex}"


def is_local_path(path: str) -> bool:
    """True for plain paths on this machine's file system."""
    return path.startswith("/") or path.startswith("file:") or not (":" in path.split("/")[0])


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for use with the os module."""
    return path[len("file:"):] if path.startswith("file:") else path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop file system."""
    if is_local_path(path):
        return os.path.exists(local_path(path))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on any Hadoop file system."""
    if is_local_path(path):
        return os.path.isfile(local_path(path))
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.exists(hpath) and system.getFileStatus(hpath).isFile()


def finished_attempts(spark: SparkSession, path: str, column: str) -> list[tuple[int, str]]:
    """Number and folder of every finished write to a ``column=N`` folder under ``path``.

    Spark puts a ``_SUCCESS`` file into an ``attempt=...`` folder when all of
    its files are there; folders without one are left by lost attempts.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{column}=*/attempt=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    folders = sorted((status.getPath().getParent() for status in found or []), key=lambda p: p.toString(), reverse=True)
    return [(int(p.getParent().getName().split("=", 1)[1]), p.toString()) for p in folders]


def finished_writes(spark: SparkSession, path: str, column: str) -> dict[int, str]:
    """The folder of one finished write for each ``column=N`` folder under ``path``."""
    return dict(finished_attempts(spark, path, column))
