"""Store a table so that searches on either of two columns read few of its files."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.session import stored_table

FILE = "file_no"


def numbered(df: DataFrame, *order: str) -> DataFrame:
    """df with at, each row's place in the given order from 0, found by sorting ranges and adding up their sizes."""
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_serial", F.monotonically_increasing_id())
    rows = stored_table(ordered.withColumn("_part", F.shiftright("_serial", 33)), "ordered_rows")
    parts = rows.groupBy("_part").agg(F.min("_serial").alias("_start"), F.count("*").alias("_n"))
    # One row a partition, so a window over all of them is small.
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    return rows.join(F.broadcast(parts.withColumn("_before", before)), "_part") \
        .withColumn("at", F.col("_serial") - F.col("_start") + F.col("_before")).drop("_part", "_serial", "_start", "_n", "_before")


def store_for_two_keys(df: DataFrame, first: str, second: str, path: str, files: int) -> DataFrame:
    """Write all rows of df in equally large files below path; per file its rows and the range of both columns.

    Rows are cut into strips by the first column, and each strip into files by the second.  Of n
    files a value of either column needs about the square root of n.  A value that many rows share
    is spread over neighbouring files.  With fewer rows than files each row has its own.
    """
    rows = df.count()
    files = max(1, min(files, rows))
    strips = isqrt(files)
    slot = F.floor(F.col("at") * files / F.lit(max(rows, 1)))
    strip = F.floor(slot * strips / files)
    by_first = numbered(df, first, second).withColumn("_strip", strip).drop("at")
    placed = numbered(by_first, "_strip", second, first).withColumn(FILE, slot.cast("int") + 1).drop("at", "_strip")
    placed.repartitionById(files, F.col(FILE) - 1).sortWithinPartitions(first, second).write.partitionBy(FILE).parquet(path)
    stored = df.sparkSession.read.schema(f"{FILE} int, {', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in df.schema)}").parquet(path)
    return stored.groupBy(FILE).agg(F.count("*").alias("rows"), *(f(c).alias(f"{kind}_{name}") for name, c in (("first", first), ("second", second))
                                                                  for kind, f in (("min", F.min), ("max", F.max))))


def read_matching(spark: SparkSession, path: str, ranges: DataFrame, column: str, side: str, value: int) -> DataFrame:
    """Rows of the table at path with a value in the column of a side (first or second), from only the files whose range holds it."""
    held = ranges.where(F.lit(value).between(F.col(f"min_{side}"), F.col(f"max_{side}"))).select(FILE).collect()
    return spark.read.parquet(path).where(F.col(FILE).isin([row[FILE] for row in held]) & (F.col(column) == value)).drop(FILE)
