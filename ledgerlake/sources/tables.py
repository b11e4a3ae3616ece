"""Read the bank tables from a folder of Parquet files with their fixed runtime schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.specs import BANK_TABLES, BY_NAME, TableSpec

# Name of the column that carries delivery order: (file name, row index within the file).
DELIVERY = "_delivery"


def table_path(root: str, spec: TableSpec) -> str:
    return f"{root.rstrip('/')}/{spec.stem}.parquet"


def read_table(spark: SparkSession, root: str, spec: TableSpec | str) -> DataFrame:
    """Read one table with its declared runtime schema (never inferred).

    Fails at once with PATH_NOT_FOUND when the table is missing, before any job runs.
    """
    if isinstance(spec, str):
        spec = BY_NAME[spec]
    return spark.read.schema(spec.schema).parquet(table_path(root, spec))


def read_bank(spark: SparkSession, root: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Read the listed tables (all seven by default), resolving every one before returning."""
    specs = [BY_NAME[n] for n in names] if names else list(BANK_TABLES)
    return {spec.name: read_table(spark, root, spec) for spec in specs}


def file_order() -> Column:
    """File name of a row, with the number of a part file padded so that text order is number order."""
    name = F.col("_metadata.file_name")
    number = F.regexp_extract(name, r"^part-(\d+)", 1)
    return F.when(number == "", name).otherwise(
        F.concat(F.lit("part-"), F.lpad(number, 20, "0"), F.regexp_replace(name, r"^part-\d+", "")))


def with_delivery_order(df: DataFrame) -> DataFrame:
    """Add the delivery position of each row: its file name and row index within that file.

    A later row of a file is a later delivery; files are ordered by name, part files by number.  The value
    comes from the file itself, so it does not depend on partitioning or task retries.
    """
    return df.withColumn(
        DELIVERY,
        F.struct(file_order().alias("file"),
                 F.col("_metadata.row_index").alias("row")),
    )


def read_delivered(spark: SparkSession, root: str, spec: TableSpec | str) -> DataFrame:
    """Read a table with its delivery order column."""
    return with_delivery_order(read_table(spark, root, spec))
