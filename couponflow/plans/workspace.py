"""Where jobs write their outputs: under the cluster's shared checkpoint folder.

Jobs that write tables, CSV files, models or streaming progress place them under
``spark.checkpoint.dir``, the folder every executor can reach.  The setting is
read from the session (or the folder the application set for RDD checkpoints).
Only a local-mode session (one machine, where every task sees the same disk)
without either uses a per-user folder under the system temporary folder; a
cluster session without it is refused rather than falling back to a
machine-local folder.
"""

from __future__ import annotations

import getpass
import hashlib
import os
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Lets Spark delete a query's shuffle files when it ends, not when the driver next collects garbage.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Writes within it leave no shuffle files behind."""
    before = spark.conf.get(CLEAN_UP, None)
    spark.conf.set(CLEAN_UP, "true")
    try:
        yield
    finally:
        spark.conf.unset(CLEAN_UP) if before is None else spark.conf.set(CLEAN_UP, before)


def local_root() -> str:
    """The folder a local-mode session uses when no checkpoint folder is set: one per user,
    kept across sessions so saved models and streaming progress outlive a restart."""
    return os.path.join(tempfile.gettempdir(), f"couponflow-{getpass.getuser()}")


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def checkpoint_root(spark: SparkSession) -> str:
    """The folder under which jobs write.

    ``spark.checkpoint.dir`` when set, else the folder the application set for
    RDD checkpoints, else (local mode only) :func:`local_root`.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    chosen = sc.getCheckpointDir()
    if chosen and not _strip_scheme(chosen).startswith(local_root()):
        return chosen
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set: set it to a folder shared by all executors")
    os.makedirs(local_root(), exist_ok=True)
    return local_root()


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD checkpoints at the configured folder when not done yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(checkpoint_root(spark), "rdd"))


def _fingerprint(path: str) -> str:
    """A path with, where it is a local file or folder, its size and modification time."""
    full = os.path.abspath(path)
    try:
        st = os.stat(full)
        return f"{full}:{st.st_size}:{st.st_mtime_ns}"
    except OSError:
        return full


def input_key(*paths: str) -> str:
    """Short stable key for a set of inputs, so outputs of different inputs never mix."""
    h = hashlib.sha1("|".join(_fingerprint(p) for p in paths).encode()).hexdigest()
    return h[:12]


def files_key(*tables: DataFrame) -> str:
    """Short key for the files that ``tables`` are read from, in any store Spark reads: it changes with
    a file's path, size or modification time and with a table's columns."""
    parts = []
    for table in tables:
        file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        count, mixed = table.select(file.alias("file")).distinct().agg(F.count("file"), F.bit_xor("file")).first()
        parts.append(f"{table.columns}:{count}:{mixed}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]


def new_run(parent: str) -> str:
    """A fresh, never reused child folder of ``parent``; names sort by creation time."""
    return os.path.join(parent, f"run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def stable_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder that is the same for every run of ``job`` over the same inputs."""
    return os.path.join(checkpoint_root(spark), "couponflow", job, input_key(*inputs))


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return os.path.join(checkpoint_root(spark), "couponflow", job, "run-" + uuid.uuid4().hex[:12])
