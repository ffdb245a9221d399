"""Output tables for streaming upserts, kept as changes.

A table is a folder of versions ``v-<batch>-<kind>-<suffix>``, one for each
micro-batch.  A ``part`` version holds only the rows that its batch changed; every
:data:`WHOLE_EVERY`-th one is ``whole`` and holds the complete table, so a reader
opens a bounded number of versions and takes the newest row of each key.

A version counts once its ``_SUCCESS`` marker is written, so a reader never sees
a half-written one, and a replayed batch (after a restart) finds its version
complete and skips it.  Old versions are left in place for the caller's
retention policy, which must keep the newest whole version and all after it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Versions from one complete copy of a table to the next.
WHOLE_EVERY = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def size(spark: SparkSession, folder: str) -> int:
    """Bytes of all files in ``folder``."""
    jvm, fs = _fs(spark, folder)
    return fs.getContentSummary(jvm.org.apache.hadoop.fs.Path(folder)).getLength()


def complete_versions(spark: SparkSession, table_dir: str) -> list[tuple[int, str]]:
    """(batch id, folder) of every complete version, oldest first."""
    jvm, fs = _fs(spark, table_dir)
    root = jvm.org.apache.hadoop.fs.Path(table_dir)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v-"):
            marker = jvm.org.apache.hadoop.fs.Path(os.path.join(table_dir, name, "_SUCCESS"))
            if fs.exists(marker):
                out.append((int(name.split("-")[1]), os.path.join(table_dir, name)))
    return sorted(out)


def _since_whole(versions: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """The newest whole version and the parts after it."""
    whole = [i for i, (_, path) in enumerate(versions) if os.path.basename(path).split("-")[2] == "whole"]
    return versions[whole[-1] :] if whole else versions


def _newest(versions: list[tuple[int, DataFrame]], keys: list[str]) -> DataFrame:
    """For each key, its row in the latest version that has one."""
    if len(versions) == 1:
        return versions[0][1]
    rows = None
    for batch, df in versions:
        part = df.select(*keys, F.struct(F.lit(batch).alias("batch"), F.struct("*").alias("row")).alias("latest"))
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy(*keys).agg(F.max("latest").alias("latest")).select("latest.row.*")


def read_current(spark: SparkSession, table_dir: str, keys: list[str], schema: str) -> DataFrame:
    """The table after its newest complete version; before any, an empty table of ``schema``."""
    versions = _since_whole(complete_versions(spark, table_dir))
    if not versions:
        return spark.createDataFrame([], schema)
    return _newest([(batch, spark.read.parquet(path)) for batch, path in versions], keys)


def upsert(changed: DataFrame, table_dir: str, keys: list[str], batch_id: int) -> None:
    """Write the version of ``batch_id``, whose ``changed`` rows replace earlier ones of their keys.

    ``changed`` holds at most one row per key; a NULL in a key is a value like
    any other.  Does nothing when the version of ``batch_id`` is already complete.
    """
    spark = changed.sparkSession
    versions = complete_versions(spark, table_dir)
    if any(b == batch_id for b, _ in versions):
        return
    earlier = _since_whole([v for v in versions if v[0] < batch_id])
    kind = "part" if len(earlier) % WHOLE_EVERY else "whole"
    if kind == "whole":
        changed = _newest([*[(b, spark.read.parquet(p)) for b, p in earlier], (batch_id, changed)], keys)
    changed.write.parquet(os.path.join(table_dir, f"v-{batch_id:012d}-{kind}-{uuid.uuid4().hex[:8]}"))
