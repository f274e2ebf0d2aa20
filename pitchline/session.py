"""Where jobs keep the tables, models and stream progress they write.

Written state must live on storage every executor can reach. The session's
``spark.checkpoint.dir`` names that shared folder on a cluster; the
``pitchline.work.dir`` setting overrides it. Only a local session without
either setting gets a fresh folder of its own.
"""

from __future__ import annotations

import atexit
import hashlib
import os
import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

WORK_DIR_CONF = "pitchline.work.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set only if it is unset on a local master."""
    conf = spark.sparkContext.getConf()
    current = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage that all executors can reach"
        )
    path = tempfile.mkdtemp(prefix="pitchline-checkpoints-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def work_dir(spark: SparkSession) -> str:
    """Root folder for the tables, models and stream state this package writes."""
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit
    base = checkpoint_dir(spark)
    path = os.path.join(base.rstrip("/"), "pitchline")
    spark.conf.set(WORK_DIR_CONF, path)
    return path


def work_path(spark: SparkSession, *parts: str) -> str:
    return os.path.join(work_dir(spark), *parts)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any storage that Spark reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


_cleanup = threading.Lock()
#: How many statements now run with the setting, and what it was before the first.
_cleaning: list[str | None] = []


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Statements started inside lose their shuffle files as soon as they end.

    Otherwise the files stay until the driver happens to collect its garbage,
    and a job of many steps holds those of all its steps on disk at once.
    """
    with _cleanup:
        _cleaning.append(_cleaning[0] if _cleaning else spark.conf.get(SHUFFLE_CLEANUP_CONF, None))
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _cleanup:
            before = _cleaning.pop()
            if not _cleaning and before is None:
                spark.conf.unset(SHUFFLE_CLEANUP_CONF)
            elif not _cleaning:
                spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


_run_folders: dict[str, str] = {}


def run_path(spark: SparkSession, name: str) -> str:
    """A new path for intermediate data, gone once this process ends.

    All such paths of a session share one folder that the session makes for
    itself, so removing it touches nothing else.
    """
    application = spark.sparkContext.applicationId
    if application not in _run_folders:
        folder = work_path(spark, "runs", uuid.uuid4().hex)
        files = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        system = files.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        _run_folders[application] = folder
        atexit.register(_remove, system, files)
    return os.path.join(_run_folders[application], f"{name}-{uuid.uuid4().hex[:12]}")


def _remove(system, folder) -> None:
    try:
        system.delete(folder, True)
    except Exception:  # the JVM may have ended first; what it left is only disk space
        pass


def source_tag(base_dir: str) -> str:
    """Short stable tag of an input folder, so outputs of different inputs never mix."""
    is_uri = re.match(r"[a-zA-Z][a-zA-Z0-9+.-]*:", base_dir)
    return hashlib.sha1((base_dir if is_uri else os.path.abspath(base_dir)).rstrip("/").encode()).hexdigest()[:12]
