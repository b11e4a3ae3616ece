"""Small tables with hand-written answers for cases that the sample tables lack."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlake.functions import temporal, text
from ledgerlake.operators.integrity import duplicate_tax_ids_normalized
from ledgerlake.operators.summaries import cut_in_ranges, late_arrival_profile
from ledgerlake.sources.tables import DELIVERY, with_delivery_order


def test_text_with_a_final_newline_is_no_date_time_or_mask(spark):
    row = spark.createDataFrame([("1990-01-01\n", "2025-01-01T10:00:00\n", "**** **** **** 1234\n")], "d string, t string, m string")
    assert tuple(row.select(temporal.parse_iso_date(F.col("d")), temporal.parse_event_time(F.col("t")),
                            text.is_masked(F.col("m"))).first()) == (None, None, False)


def test_accents_of_their_own_are_dropped(spark):
    assert spark.range(1).select(text.fold_accents(F.lit("Débito"))).first()[0] == "debito"


def test_part_files_are_ordered_by_number(spark, tmp_path):
    for number, value in (("99999", "old"), ("100000", "new")):
        folder = str(tmp_path / number)
        spark.createDataFrame([(value,)], "v string").coalesce(1).write.parquet(folder)
        part = next((tmp_path / number).glob("part-*"))
        (tmp_path / "all").mkdir(exist_ok=True)
        (tmp_path / "all" / f"part-{number}-x.parquet").write_bytes(part.read_bytes())
    rows = with_delivery_order(spark.read.parquet(str(tmp_path / "all")))
    assert rows.orderBy(F.desc(DELIVERY)).first()["v"] == "new"


def _delivered(spark, rows):
    return spark.createDataFrame(rows, "k long, v double, n long").select(
        "k", "v", F.struct(F.lit("f").alias("file"), F.col("n").alias("row")).alias(DELIVERY))


def test_one_far_id_leaves_the_others_spread(spark):
    ids = spark.range(1000).union(spark.createDataFrame([(10**15,)], "id long"))
    sizes = {r["b"]: (r["n"], r["low"]) for r in cut_in_ranges(ids, "id", 4).groupBy("b").agg(F.count("*").alias("n"), F.min("id").alias("low")).collect()}
    assert len(sizes) == 4 and max(n for n, _ in sizes.values()) < 500
    assert [low for _, (_, low) in sorted(sizes.items())] == sorted(low for _, low in sizes.values())


def test_lateness_across_buckets(spark):
    rows = [(1, "2025-01-05T00:00:00"), (2, "2025-01-03T00:00:00"), (3, "2025-01-04T00:00:00"), (10**12, "2025-01-01T00:00:00"), (4, "no time")]
    profile = late_arrival_profile(spark.createDataFrame(rows, "Transacao_ID long, Data_Hora string"), rows_per_bucket=1)
    assert sorted(tuple(r) for r in profile.collect()) == [(0, 1, 0.25), (1, 1, 0.25), (2, 1, 0.25), (4, 1, 0.25)]


def test_ids_of_repeated_tax_numbers(spark):
    """The tax numbers are made up."""
    people = spark.createDataFrame([(3, "111.222"), (1, "111222"), (3, "111222"), (2, "999"), (4, None)], "Cliente_ID long, CPF string")
    assert [tuple(r) for r in duplicate_tax_ids_normalized(people).collect()] == [("111222", 3, 1, [1, 3])]
