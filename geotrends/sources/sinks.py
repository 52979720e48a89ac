"""Table sinks and the shared work folder."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write their tables and checkpoints under.

    This is the session's checkpoint folder, which ``spark.checkpoint.dir``
    names.  A session that runs inside one process gets a new temporary
    folder where none is set; on a cluster that would scatter a table over
    the machines' own disks, so there a missing setting is an error.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="run-"))
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A folder under :func:`work_root`."""
    return "/".join([work_root(spark), *[p.strip("/") for p in parts]])


def job_root(spark: SparkSession, job: str, *sources: str) -> str:
    """The folder of a job over given sources, the same on every run."""
    digest = hashlib.sha1("|".join(sources).encode()).hexdigest()[:12]
    return work_path(spark, "geotrends", f"{job}-{digest}")


def run_folder(spark: SparkSession, job: str, *sources: str) -> str:
    """A new folder for one run of a job, so that runs never write over what another one returned."""
    return f"{job_root(spark, job, *sources)}/{uuid.uuid4().hex}"


def move_path(spark: SparkSession, path: str, to: str) -> None:
    """Give a folder the caller created in this run its final, unused place."""
    jvm = spark.sparkContext._jvm
    old, new = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(to)
    fs = old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"{path} can't be moved to {to}")


def materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` and return it read back, cutting its lineage.

    Later uses read the written rows instead of recomputing the plan, and a
    lost executor costs a re-read rather than a rerun of the whole plan.
    """
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Publish ``df`` as Parquet at ``path``, replacing the previous version whole.

    Where a version exists, the new one is first computed and written in full
    beside the work folder's other data, so that a job that fails leaves the
    old rows as they were; replacing them is then a plain copy.
    """
    spark, staging = df.sparkSession, None
    if path_exists(spark, path):
        staging = work_path(spark, f"publish-{uuid.uuid4().hex}")
        df = materialize(df, staging)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if staging:
        remove_path(spark, staging)


def publish_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` with :func:`write_table` and return the table read back."""
    write_table(df, path, partition_by)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file rather than a folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete ``path`` recursively; only for folders the caller created in this run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def rewrite_partitions(df: DataFrame, path: str, partition_by: list[str], staging: str,
                       cluster_by: list[str] | None = None, in_ranges: bool = False) -> None:
    """Replace the partitions of ``path`` that ``df`` covers, leaving the others.

    ``df`` may be computed from ``path`` itself: it is first written to the
    ``staging`` folder (a new folder, made and removed here), which cuts
    its lineage, and then copied in with dynamic partition overwrite.  Where
    there is no table yet, the folder itself becomes the table.  Rows
    are range-partitioned on the partition columns (then ``cluster_by``)
    first, so each task writes a contiguous slice and the file
    count stays near the task count plus the partition count; with ``in_ranges``
    they are so already.

    A job that stops during the copy can leave a partition removed but not yet
    replaced.  Its rows are then still in ``staging``: call
    :func:`finish_rewrite` with the same folders before reading ``path`` again.
    """
    spark = df.sparkSession
    writer = (df if in_ranges else df.repartitionByRange(*partition_by, *(cluster_by or []))).write.mode("overwrite")
    (writer if path_exists(spark, path) else writer.partitionBy(*partition_by)).parquet(staging)
    _copy_partitions(spark, staging, path, partition_by, cluster_by)
    remove_path(df.sparkSession, staging)


def _copy_partitions(spark: SparkSession, staging: str, path: str, partition_by: list[str],
                     cluster_by: list[str] | None) -> None:
    """Copy in staged rows, whose files hold contiguous slices; without a table there, they were staged as one."""
    if not path_exists(spark, path):
        move_path(spark, staging, path)
        return
    (spark.read.parquet(staging).sortWithinPartitions(*partition_by, *(cluster_by or [])).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))


def finish_rewrite(spark: SparkSession, path: str, partition_by: list[str], staging: str,
                   cluster_by: list[str] | None = None) -> None:
    """Copy in what an interrupted :func:`rewrite_partitions` left complete in ``staging``, if anything."""
    if path_exists(spark, f"{staging}/_SUCCESS"):
        _copy_partitions(spark, staging, path, partition_by, cluster_by)
