"""Ingest one table spread over many single-file (SQLite) databases.

Spark's binary file reader fetches the files, so they may lie on any storage that Spark reads, and
packs them into tasks by size.  A task opens each database in memory, as a copy that can't change
the file, and streams its rows out as Arrow batches.  Only a database of over 2 GB, more than one
Spark value holds, is opened at its own path, which must then be mounted on the executors.
Declared SQLite types map to Spark types by SQLite's affinity rules: INT to bigint, REAL, FLOA or
DOUB to double, everything else to string.  This module must be importable on the executors.
"""

from __future__ import annotations

import re
import sqlite3
from collections.abc import Callable, Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

# Bytes of the largest database that is passed to a task as one value.
LARGEST_VALUE = 2_000_000_000
BATCH_ROWS = 65_536
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*\Z")
_ARROW = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}


def _affinity(declared: str):
    t = (declared or "").upper()
    if "INT" in t:
        return LongType()
    if any(k in t for k in ("REAL", "FLOA", "DOUB")):
        return DoubleType()
    return StringType()


def open_copy(content: bytes) -> sqlite3.Connection:
    """A database in memory with the given file content."""
    image = bytearray(content)
    image[18:20] = b"\x01\x01"  # a copy in memory can't keep the write-ahead log that these bytes may ask for
    con = sqlite3.connect(":memory:")
    con.deserialize(image)
    return con


def open_mounted(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{quote(urlsplit(path).path if path.startswith('file:') else path)}?mode=ro", uri=True)


def _quoted(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _row_reader(table: str, schema: StructType, connect: Callable) -> Callable:
    """Task code that turns database files into the rows of their table."""
    arrow = pa.schema([(f.name, _ARROW[f.dataType.simpleString()]) for f in schema.fields])
    columns = ", ".join(f"CAST({_quoted(f.name)} AS TEXT)" if isinstance(f.dataType, StringType) else _quoted(f.name) for f in schema.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0):
                con = connect(file.as_py())
                try:
                    cursor = con.execute(f"SELECT {columns} FROM {_quoted(table)}")
                    while rows := cursor.fetchmany(BATCH_ROWS):
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), arrow.types)], schema=arrow)
                finally:
                    con.close()

    return run


def _column_reader(table: str, connect: Callable) -> Callable:
    """Task code that lists the columns of a table, in order, with their declared types."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0):
                con = connect(file.as_py())
                info = con.execute(f"PRAGMA table_info({_quoted(table)})").fetchall()
                con.close()
                yield pa.RecordBatch.from_pydict({"name": [i[1] for i in info], "declared": [i[2] for i in info]},
                                                 pa.schema([("name", pa.string()), ("declared", pa.string())]))

    return run


def read_database_files(spark: SparkSession, path: str, table: str, largest_value: int = LARGEST_VALUE) -> DataFrame:
    """All rows of table across every database file at path: a folder, a glob, or several with commas between.

    The columns are those of the smallest file.  Tasks get files of up to spark.sql.files.maxPartitionBytes
    together; a larger file has a task of its own.
    """
    if not _NAME.match(table):
        raise ValueError(f"not a plain table name: {table!r}")
    files = spark.read.format("binaryFile").load([p.strip() for p in path.split(",")])
    least, most = files.where("length > 0").agg(F.min("length"), F.max("length")).first()
    if least is None:
        raise FileNotFoundError(f"no database files at {path}")

    # Limits on the length are applied before a file is fetched.
    fetched = (files.where(F.col("length").between(1, largest_value)).select("content"), open_copy)
    mounted = (files.where(F.col("length") > largest_value).select("path"), open_mounted)
    smallest, connect = fetched if least <= largest_value else mounted
    if connect is open_copy:
        smallest = files.where(F.col("length") == least).select("content")
    info = smallest.limit(1).mapInArrow(_column_reader(table, connect), "name string, declared string").collect()
    if not info:
        raise ValueError(f"table {table} not found in the smallest file at {path}")
    schema = StructType([StructField(name, _affinity(declared), True) for name, declared in info])

    parts = [part for part, needed in ((fetched, least <= largest_value), (mounted, most > largest_value)) if needed]
    tables = [found.mapInArrow(_row_reader(table, schema, connect), schema) for found, connect in parts]
    return tables[0] if len(tables) == 1 else tables[0].union(tables[1])
