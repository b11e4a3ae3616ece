"""Content-addressed web archive: each payload stored once, each record's exact header beside it.

An archive is a folder with two Parquet tables.  payloads(digest, payload) holds every distinct
payload once under its SHA-256.  headers(header, digest) holds, for each record, the exact bytes of
its WARC and HTTP headers.  A join on the digest gives back the original records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT_BYTES = 100
CRAWL_DATE = "2025-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(key: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(">"))


def _header(key: Column, url: Column, digest: Column, size: Column, first: Column, date: str) -> Column:
    """Header bytes of one record; first is the key of the record that holds the payload, or null."""
    target = F.replace(F.replace(F.coalesce(url, F.lit("about:blank")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    size.cast("string"), F.lit("\r\n\r\n"))
    revisit = F.concat(F.lit(f"WARC-Type: revisit\r\nWARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: "),
                       _record_id(first), F.lit("\r\n"))
    block = F.length(http) + F.when(first.isNull(), size).otherwise(0)
    return F.concat(
        F.lit("WARC/1.1\r\n"), F.when(first.isNull(), F.lit("WARC-Type: response\r\n")).otherwise(revisit),
        F.lit("WARC-Record-ID: "), _record_id(key), F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), target,
        F.lit("\r\nWARC-Payload-Digest: sha256:"), digest,
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), block.cast("string"),
        F.lit("\r\n\r\n"), http).cast("binary")


def write_archive(pages: DataFrame, path: str, key: str = "page_id", payload: str = "html", date: str = CRAWL_DATE) -> None:
    """Store pages(key, url, payload) as an archive in the new folder path.

    Of the records with equal payloads of at least 100 bytes, the one with the smallest key is the
    response and the others are revisits that refer to it.  A null payload is an empty one.  Rows
    that repeat the smallest key are responses too; a null key is larger than any other.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    records = pages.select(F.col(key).alias("key"), F.col("url"), body.alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256))
    (records.select("digest", "payload").dropDuplicates(["digest"])
     .write.option("compression", "zstd").parquet(f"{path}/payloads"))

    small = records.select("key", "url", "digest", F.length("payload").alias("size"))
    holders = small.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest") \
        .agg(F.min("key").alias("holder"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    first = F.when(~F.col("key").eqNullSafe(F.col("holder")), F.col("holder"))
    (small.join(holders, "digest", "left")
     .select(_header(F.col("key"), F.col("url"), F.col("digest"), F.col("size"), first, date).alias("header"), "digest")
     .write.option("compression", "zstd").parquet(f"{path}/headers"))


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """record_key, record_type, refers_to (record keys as text), digest and header of every record."""
    def field(name: str, value: str) -> Column:
        found = F.regexp_extract(F.col("header").cast("string"), rf"\r\n{name}: {value}\r\n", 1)
        return F.when(found != "", found)

    return spark.read.parquet(f"{path}/headers").select(
        field("WARC-Record-ID", "<urn:record:([^>\r]*)>").alias("record_key"),
        field("WARC-Type", "([a-z]+)").alias("record_type"),
        field("WARC-Refers-To", "<urn:record:([^>\r]*)>").alias("refers_to"),
        field("WARC-Payload-Digest", "sha256:([0-9a-f]+)").alias("digest"), "header")


def read_payload_facts(spark: SparkSession, path: str) -> DataFrame:
    """digest and size of every stored payload, both worked out anew; a damaged payload stops the job."""
    stored = spark.read.parquet(f"{path}/payloads")
    actual = F.sha2("payload", 256)
    checked = F.when(actual == F.col("digest"), actual).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("string"))
    return stored.select(checked.alias("digest"), F.length("payload").cast("long").alias("payload_bytes"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """record_key and the exact bytes of every record: header, payload unless a revisit, end mark."""
    payloads = spark.read.parquet(f"{path}/payloads")
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return read_headers(spark, path).join(payloads, "digest").select(
        "record_key", F.concat("header", body, F.lit(b"\r\n\r\n")).alias("record"))
