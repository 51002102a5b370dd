"""Where jobs keep intermediate tables and streaming checkpoints.

Intermediate tables go under the shared folder the cluster names in
``spark.checkpoint.dir``, so an executor lost mid-job costs only a recompute of
its tasks and never the staged data. Only a local session may fall back to a
fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder). When
    neither is set and the session runs in local mode, a new temporary folder
    is taken and registered; on a cluster a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="roadprep-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the checkpoint folder that no other run uses."""
    return f"{checkpoint_root(spark)}/roadprep/{name}-{uuid.uuid4().hex[:12]}"


class Workspace:
    """The staged tables of one job, in a folder of their own that ``close`` removes.

    Staging cuts the lineage: later steps that read a result several times (a
    learned statistic and its application, say) scan the table instead of
    recomputing shuffles upstream. What a job returns must not read its
    workspace once that is closed.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folder = scratch_path(spark, "workspace")
        self.tables = 0

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet into the workspace and read it back."""
        self.tables += 1
        path = f"{self.folder}/{self.tables}-{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def close(self) -> None:
        fs, folder = _filesystem(self.spark, self.folder)
        fs.delete(folder, True)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    For a result that outlives its job; the table stays until the checkpoint folder is cleared.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the checkpoint folder until no plan refers to it.

    Spark removes the files itself where ``spark.cleaner.referenceTracking.cleanCheckpoints``
    is on.
    """
    context = df.sparkSession.sparkContext
    root = checkpoint_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()


def _filesystem(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, target = _filesystem(spark, path)
    return fs.exists(target)


def _marker(spark: SparkSession, path: str):
    """The empty file beside an output folder that says a job of this library writes there."""
    fs, target = _filesystem(spark, path.rstrip("/"))
    return fs, target, spark._jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}.roadprep")


def claim_output(spark: SparkSession, path: str) -> None:
    """Mark ``path`` as an output of this library, before anything is written there.

    The mark outlasts a stopped write, so a rerun replaces what that left behind,
    whether or not the cluster writes ``_SUCCESS`` files. A folder that exists
    with neither is something else and is never replaced.
    """
    fs, target, marker = _marker(spark, path)
    if fs.exists(marker):
        return
    finished = spark._jvm.org.apache.hadoop.fs.Path(target, "_SUCCESS")
    if fs.exists(target) and not fs.exists(finished):
        raise ValueError(f"refusing to replace {path}: it is not an earlier output of this library")
    fs.mkdirs(target.getParent())
    fs.create(marker, True).close()


def replace_output(writer: DataFrameWriter, df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` with ``writer`` (its configured DataFrameWriter) over ``path``, whole."""
    claim_output(df.sparkSession, path)
    writer.mode("overwrite").format(fmt).save(path)


def latest_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The table that the last :func:`write_version` to ``path`` committed, or None."""
    fs, log = _filesystem(spark, f"{path}/_committed")
    names = sorted(status.getPath().getName() for status in fs.listStatus(log)) if fs.exists(log) else []
    return spark.read.parquet(f"{path}/{names[-1]}") if names else None


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the new version of the table at ``path`` and return it.

    Each version has a folder of its own; an empty file of the same name then commits it. A
    write that stops leaves the version before it current, and ``df`` may read that one.
    Earlier versions stay until the owner of the folder removes them. One job at a time may
    write.
    """
    spark = df.sparkSession
    fs, log = _filesystem(spark, f"{path}/_committed")
    done = len(fs.listStatus(log)) if fs.exists(log) else 0
    name = f"{done + 1:08d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(f"{path}/{name}")
    fs.create(spark._jvm.org.apache.hadoop.fs.Path(log, name), False).close()
    return spark.read.parquet(f"{path}/{name}")
