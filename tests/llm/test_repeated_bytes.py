"""Removal of repeated byte strings against a brute-force version, on small and odd texts made up for the tests."""

from __future__ import annotations

import random

import pytest

from ledgerlake.llm import repeated_bytes


def texts() -> list[tuple]:
    """Copies with edits, passages inside other texts, runs of one letter, nulls, short texts and characters of several bytes."""
    rng = random.Random(4)
    base = ["".join(rng.choices("abcdé ß\n", k=rng.choice((5, 90, 260, 700)))) for _ in range(25)]
    rows = []
    for i, text in enumerate(base):
        rows.append((3 * i, text))
        edited = list(text)
        for at in rng.sample(range(len(edited)), rng.randint(0, min(3, len(edited)))):
            edited[at] = "X"
        rows.append((3 * i + 1, rng.choice(base)[:rng.randint(0, 120)] + "".join(edited)))
    return [*rows, (900, "a" * 300), (901, "ab" * 150), (902, None), (903, ""), (904, base[0] * 3), (None, base[3] + "end")]


def by_hand(rows: list[tuple], length: int) -> dict:
    seen, result = set(), {}
    for key, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone.update(range(i, i + length))
            seen.add(data[i:i + length])
        result[key] = (len(data), bytes(b for i, b in enumerate(data) if i not in gone), len(gone))
    return result


@pytest.mark.parametrize(("length", "partitions"), [(100, 4), (12, 1), (37, 40)])
def test_equals_brute_force(spark, monkeypatch, length, partitions):
    """Short stretches and many partitions put repeats at the edges of both."""
    monkeypatch.setattr(repeated_bytes, "STRETCH", 256)
    monkeypatch.setattr(repeated_bytes, "STRINGS", 7)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    docs = spark.createDataFrame(texts(), "doc_id long, text string").repartition(5)
    result = repeated_bytes.remove_repeated_bytes(docs, length).collect()
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert {row.doc_id: (row.n_bytes, bytes(row.kept_bytes), sum(s["last"] - s["first"] for s in row.removed)) for row in result} == by_hand(texts(), length)
    assert all(a["last"] < b["first"] for row in result for a, b in zip(row.removed, row.removed[1:]))


def test_repeated_rows_and_clashing_names(spark):
    text = "one text that is long enough to be compared " * 2
    docs = spark.createDataFrame([(1, text, "x"), (1, text, "y"), (2, text, "z")], "doc_id long, text string, place string")
    result = repeated_bytes.remove_repeated_bytes(docs, 60).collect()
    assert sorted((row.doc_id, row.place, len(row.kept_bytes) > 0) for row in result) == [(1, "x", True), (1, "y", True), (2, "z", False)]
    assert repeated_bytes.remove_repeated_bytes(docs.limit(0)).count() == 0
