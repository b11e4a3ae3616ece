"""Keep every version of a row with the days on which it holds, and look up the version of a given time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.merge import DEFAULT_RANGE_WIDTH, RANGE, overwrite_ranges, with_range
from ledgerlake.session import path_exists


def apply_delivery(spark: SparkSession, path: str, rows: DataFrame, key: str, day: date, width: int = DEFAULT_RANGE_WIDTH) -> None:
    """Start a new version at path for each row that is new or differs from its latest version.

    Deliveries come in the order of their days.  valid_from is the day a version starts and valid_to the
    day the next one does, which it doesn't include; null while there is none.  Only key ranges that the
    delivery touches are rewritten.  Applying the last delivery again changes nothing.
    """
    start = F.lit(day.isoformat()).cast("date")
    new = with_range(rows, key, width).withColumn("valid_from", start).withColumn("valid_to", F.lit(None).cast("date"))
    if path_exists(spark, path):
        stored = spark.read.parquet(path).join(new.select(RANGE).distinct(), RANGE, "left_semi").select(*new.columns)
        values = F.struct(*(c for c in rows.columns if c != key))
        latest = stored.where("valid_to IS NULL").select(F.col(key).alias("_key"), values.alias("_was"))
        changed = new.join(latest, F.col(key) == F.col("_key"), "left").where(F.col("_was").isNull() | ~values.eqNullSafe(F.col("_was"))).select(*new.columns)
        ends = changed.select(F.col(key).alias("_key"))
        old = stored.join(ends, F.col(key) == F.col("_key"), "left") \
            .withColumn("valid_to", F.when(F.col("_key").isNotNull() & F.col("valid_to").isNull(), start).otherwise(F.col("valid_to")))
        new = old.select(*new.columns).unionByName(changed)
    overwrite_ranges(new.checkpoint(), path)


def with_version_at(events: DataFrame, versions: DataFrame, key: Column, at: Column, version_key: str, value: str) -> DataFrame:
    """events with then (value of the key's version that holds at a time), since (its first day) and now (value of the last version).

    Versions of a key are few and are joined as one row, so each event stays one row, and a key with very
    many events can be split over tasks.
    """
    held = versions.groupBy(F.col(version_key).alias("_key")).agg(
        F.array_sort(F.collect_list(F.struct("valid_from", F.col(value).alias("value")))).alias("_versions"))
    begun = F.filter("_versions", lambda v: v["valid_from"] <= F.to_date(at))
    current = F.get(begun, F.size(begun) - 1)
    return events.join(held, key == F.col("_key"), "left").withColumn("then", current["value"]).withColumn("since", current["valid_from"]) \
        .withColumn("now", F.get("_versions", F.size("_versions") - 1)["value"]).drop("_key", "_versions")
