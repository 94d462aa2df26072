"""Where jobs keep the tables they write.

Tables live under the shared folder the cluster names in ``spark.checkpoint.dir``,
so every executor sees them and they survive the loss of any one machine.  Each
:class:`Workspace` is a fresh sub-folder, so runs never collide.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    When the session names none and runs in local mode (tests, a laptop), a
    fresh local folder is set as the checkpoint folder.  On a cluster an unset
    folder is an error: a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="txnlake-"))
    return sc.getCheckpointDir().rstrip("/")


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query run inside as soon as it ends."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def pin(df: DataFrame, codec: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage: later steps read the stored rows, so they see the
    same values even after executor loss, and the optimiser works on a short
    plan.  Parquet is columnar and compressed, so the copy is small and later
    scans read only the columns they need.  Nothing needs the shuffle files behind a
    stored table, so they don't stay on the executors' disks.  ``codec`` names another
    Parquet compression than the session's, for copies as large as their input.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/pinned/{uuid.uuid4().hex}"
    with _shuffles_removed(spark):
        df.write.parquet(path, compression=codec)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


class Workspace:
    """A folder of named tables and stream checkpoints for one run."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        base = (root or shared_root(spark)).rstrip("/")
        self.root = f"{base}/txnlake-{uuid.uuid4().hex[:12]}"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.table(name))
