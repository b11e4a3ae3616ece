"""Tables and files that an operator keeps in the shared folder during its run."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from ledgerlake.session import run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """df written below the shared folder and read again: worked out once, and safe if an executor is lost."""
    path = run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(path: str):
    """Arrow file system and plain path of a local path or a URI such as file:, hdfs: or s3:."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))
