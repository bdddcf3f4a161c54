"""Writing and reading Parquet tables: whole replacement, partition replacement,
versioned tables and row-count audits.

Every path here is given by the caller or derived from the session's shared
checkpoint folder (``spark.checkpoint.dir``), which a cluster points at
storage that every executor can reach.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A local session without one gets a fresh temporary folder; a session on a
    cluster must name storage that every executor can reach.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="checkpoints-")
        spark.sparkContext.setCheckpointDir(folder)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return folder.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path for ``name`` under the shared checkpoint folder."""
    return f"{shared_folder(spark)}/ledgerlens/{name}-{uuid.uuid4().hex[:12]}"


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path`` whole."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``path`` present in ``df``; others stay.

    Uses dynamic partition overwrite, so the files of a partition change only
    when the whole job commits.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table in the shared folder and read back.

    Later steps read the table instead of computing ``df`` again, also after
    an executor is lost, and plan with its real size.  A job may keep several
    such tables at once, so they are compressed more than Parquet is by default.
    """
    path = work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def tables_stamp(spark: SparkSession, paths: list[str]) -> str:
    """A short text that changes when one of the tables at ``paths`` is written anew or grows.

    It stands for each table's modification time, size and number of files.
    """
    facts = []
    for path in paths:
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        size = fs.getContentSummary(hpath)
        facts.append(f"{path} {fs.getFileStatus(hpath).getModificationTime()} {size.getLength()} {size.getFileCount()}")
    return hashlib.sha256("\n".join(facts).encode()).hexdigest()[:16]


def partition_values(spark: SparkSession, path: str, column: str) -> set[str]:
    """Values of partition ``column`` committed at ``path``, from the names of its folders.

    A write moves a partition's folder here when it commits, so a folder that a
    stopped write left behind has none.
    """
    if not path_exists(spark, path):
        return set()
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return {name.partition("=")[2] for name in names if name.startswith(f"{column}=")}


def count_rows(spark: SparkSession, path: str) -> int:
    """Rows of the table written at ``path`` (counts the stored table, not its plan)."""
    return spark.read.parquet(path).count()


class VersionedTable:
    """A table stored as numbered versions under one root; readers see the newest.

    A new version is written next to the current one and becomes current only
    after its write commits, so a job may read the current version while it
    writes the next one and a failed write leaves the current version intact.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        if not path_exists(self.spark, self.root):
            return []
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        out = []
        for st in fs.listStatus(hpath):
            name = st.getPath().getName()
            m = re.fullmatch(r"v=(\d+)", name)
            if m and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(m.group(1)))
        return sorted(out)

    def current_path(self) -> str | None:
        v = self.versions()
        return f"{self.root}/v={v[-1]}" if v else None

    def read(self) -> DataFrame | None:
        p = self.current_path()
        return self.spark.read.parquet(p) if p else None

    def write_next(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        v = self.versions()
        nxt = (v[-1] + 1) if v else 0
        path = f"{self.root}/v={nxt}"
        replace_table(df, path, partition_by)
        return path
