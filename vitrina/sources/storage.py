"""Writing tables so that a stopped job never leaves a broken table.

* Partitioned tables (bronze) are rewritten only in the partitions a batch
  touches: the new partitions are first written to a staging folder, then
  swapped in with a dynamic partition overwrite.  Readers ignore the staging
  folder (its name starts with `_`), and rerunning the batch is idempotent.
* Versioned tables (silver, reports) are written whole to a new version
  folder; a version counts only once its `_SUCCESS` marker exists, so readers
  always see the last complete version.

Scratch and staging space lives on shared storage: under the table itself,
or under the session's `spark.checkpoint.dir`.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


# Marks a staged copy whose partitions are all in the table.
_APPLIED = "_APPLIED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def has_rows_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds any data file or partition folder
    (names starting with `_` or `.` are bookkeeping and do not count)."""
    return any(not n.startswith(("_", ".")) for n in _children(spark, path))


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set")
    return root


def _swap_in(spark: SparkSession, staging: str, path: str, partition_col: str) -> None:
    (spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    fs, done = _fs(spark, f"{staging}/{_APPLIED}")
    fs.create(done, True).close()


def finish_swaps(spark: SparkSession, path: str, partition_col: str) -> int:
    """Complete the partition swaps that a stopped run left half done.

    Call it before reading a table that `overwrite_partitions` writes.  A swap
    deletes each old partition before it moves the new one in, so a stop can
    leave a partition missing; its staged copy is whole and is swapped in
    again, oldest first.  Staged copies without a commit marker were never
    swapped in and stay as they are.  Returns the number of swaps completed.
    """
    root, finished = f"{path.rstrip('/')}/_staging", 0
    for name in sorted(_children(spark, root)):
        staging = f"{root}/{name}"
        if exists(spark, f"{staging}/_SUCCESS") and not exists(spark, f"{staging}/{_APPLIED}"):
            _swap_in(spark, staging, path, partition_col)
            finished += 1
    return finished


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace exactly the `partition_col` partitions present in `df`."""
    spark = df.sparkSession
    staging = f"{path.rstrip('/')}/_staging/{time.time_ns():020d}-{uuid.uuid4().hex}"
    df.write.mode("overwrite").partitionBy(partition_col).parquet(staging)
    if has_rows_folder(spark, staging):
        _swap_in(spark, staging, path, partition_col)
    delete_own(spark, staging)


def completed_versions(spark: SparkSession, root: str) -> list[str]:
    """Names of the complete versions under `root`, in ascending order."""
    names = sorted(n for n in _children(spark, root) if "=" in n and not n.startswith("_"))
    return [n for n in names if exists(spark, f"{root.rstrip('/')}/{n}/_SUCCESS")]


def latest_version_path(spark: SparkSession, root: str) -> str | None:
    versions = completed_versions(spark, root)
    return f"{root.rstrip('/')}/{versions[-1]}" if versions else None


def publish_version(df: DataFrame, root: str, name: str) -> str:
    """Write `df` as version `name` (a `key=value` folder) under `root`."""
    path = f"{root.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    In a local session without `spark.checkpoint.dir`, a `_checkpoints` folder
    under the warehouse directory is configured instead.  On a cluster that
    folder may be local to one machine, so an unset folder is an error there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    root = f"{warehouse.rstrip('/')}/_checkpoints"
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's intermediate tables on shared storage."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{purpose}/{uuid.uuid4().hex}"
