"""Session-level helpers: the shared work folder and size-checked broadcast joins."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a derived side may have and still be broadcast to every task.
# Sides above it are joined with a shuffle join, where adaptive execution splits skewed keys.
BROADCAST_ROW_LIMIT = 1_000_000
# Rows that one task sorts or groups, where a job sets the number of tasks by the size of its tables.
ROWS_PER_TASK = 500_000


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir; every job writes its tables below it.

    A session on a cluster must name it.  A local-mode session (one machine) that
    names none gets a fresh folder in the system temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared root."""
    return f"{shared_root(spark)}/ledgerlake/{job}/{uuid.uuid4().hex}"


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when df has at most max_rows rows; stops counting once the bound is passed."""
    return df.limit(max_rows + 1).count() <= max_rows


def parts_for(*frames: DataFrame, rows: int = ROWS_PER_TASK) -> int:
    """Number of parts in which the rows of all frames together come to about rows each, so that tasks don't grow with the tables."""
    return max(1, -(-sum(df.count() for df in frames) // rows))


def checked_join(big: DataFrame, small: DataFrame, on, how: str = "inner",
                 max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join big with small, broadcasting small only when its row count is proven under max_rows.

    Otherwise a shuffle join is used; adaptive skew handling splits any hot key of big.
    """
    if fits_broadcast(small, max_rows):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def stored_table(df: DataFrame, job: str) -> DataFrame:
    """df as written to a fresh folder of the shared root: worked out once, and kept if executors are lost."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession, job: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function like stored_table whose copies are removed at the end.

    After a failure they stay, since one may be the only whole copy of a table that was being replaced.
    """
    folder = run_folder(spark, job)

    def keep(df: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    yield keep
    made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when path exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
