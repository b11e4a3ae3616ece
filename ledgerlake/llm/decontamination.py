"""Find passages of benchmark texts in documents and take them, or their documents, out.

The word windows of the benchmark go to every task as a sorted table of hashes.  Tasks scan the
windows of whole texts against it and verify each hit word by word.  A benchmark of more texts than
BLOCK_ITEMS, or of more characters than BLOCK_CHARACTERS, is cut into blocks, each sent on its own, so
that what is broadcast stays bounded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlake.llm.storage import stored

WINDOW = 10
BLOCK_ITEMS = 50_000
BLOCK_CHARACTERS = 50_000_000
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
# Lower-cases A-Z and turns every ASCII character but letters and digits into a blank.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
HITS = "struct<n_words:bigint,spans:array<struct<first:bigint,last:bigint>>,items:array<string>>"


def folded_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(FOLD).split()


class WindowTable:
    """Distinct windows of the benchmark texts, looked up by hash and then compared word by word."""

    def __init__(self, items: list[tuple[str, str | None]], width: int):
        self.width, self.numbers = width, {}
        rows: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in folded_words(text)]
            size = min(width, len(ids))
            for i in range(len(ids) - size + 1 if size else 0):
                rows.setdefault(tuple(ids[i:i + size]), set()).add(item)
        self.weights = np.random.default_rng(7).integers(1, 2**63, width, dtype=np.uint64) | np.uint64(1)
        self.tables = []
        for size in sorted({len(r) for r in rows}):
            same = [r for r in rows if len(r) == size]
            grams = np.array(same, dtype=np.uint64)
            hashes = (grams * self.weights[:size]).sum(axis=1, dtype=np.uint64)
            order = np.argsort(hashes, kind="stable")
            self.tables.append((size, hashes[order], grams[order], [sorted(rows[same[i]]) for i in order]))

    def find(self, text: str | None) -> dict:
        """Word count, merged spans of hit words and the items whose windows occur."""
        found = folded_words(text)
        ids = np.fromiter(map(self.numbers.get, found, repeat(0)), dtype=np.uint64, count=len(found))
        unknown = np.concatenate(([0], np.cumsum(ids == 0)))
        starts, ends, items = [], [], set()
        for size, hashes, grams, names in self.tables:
            at = np.flatnonzero(unknown[size:] == unknown[:-size]) if len(ids) >= size else ()
            if not len(at):
                continue
            windows = ids[at[:, None] + np.arange(size)]
            codes = (windows * self.weights[:size]).sum(axis=1, dtype=np.uint64)
            low, high = np.searchsorted(hashes, codes, "left"), np.searchsorted(hashes, codes, "right")
            for i in np.flatnonzero(low < high):
                for j in range(low[i], high[i]):
                    if (grams[j] == windows[i]).all():
                        starts.append(int(at[i]))
                        ends.append(int(at[i]) + size)
                        items.update(names[j])
        spans: list[dict] = []
        for first, last in sorted(zip(starts, ends)):
            if spans and first <= spans[-1]["last"]:
                spans[-1]["last"] = max(last, spans[-1]["last"])
            else:
                spans.append({"first": first, "last": last})
        return {"n_words": len(found), "spans": spans, "items": sorted(items)}


def _finder(spark, items: list[tuple[str, str | None]], width: int):
    table = spark.sparkContext.broadcast(WindowTable(items, width))

    @F.pandas_udf(HITS)
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([table.value.find(t) for t in batch], columns=["n_words", "spans", "items"])

    return find


def covered(spans: Column) -> Column:
    """Number of words in the union of spans."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(F.sort_array(spans), start, lambda done, s: F.struct(
        (done["n"] + F.greatest(F.lit(0).cast("long"), s["last"] - F.greatest(s["first"], done["upto"]))).alias("n"),
        F.greatest(done["upto"], s["last"]).alias("upto")), lambda done: done["n"])


def joined(spans: Column) -> Column:
    """Spans in order, with those that overlap or touch made one."""
    def add(done: Column, s: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["first"].alias("first"), F.greatest(last["last"], s["last"]).alias("last"))
        return F.when(s["first"] <= last["last"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(s)))

    return F.aggregate(F.sort_array(spans), F.array().cast("array<struct<first:bigint,last:bigint>>"), add)


@F.pandas_udf(StringType())
def _without(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def cut(text: str | None, runs: list[dict]) -> str | None:
        if text is None or not len(runs):
            return text
        words = [m.span() for m in WORD.finditer(text)]
        ends = [0, *(words[run["last"] - 1][1] for run in runs)]
        return "".join(text[a:b] for a, b in zip(ends, [*(words[run["first"]][0] for run in runs), len(text)]))

    return pd.Series([cut(t, s) for t, s in zip(texts, spans)], dtype=object)


def remove_passages(found: DataFrame, text: str = "text", leak: str = "leak") -> DataFrame:
    """found, as find_benchmark_passages returns it, with each text cut: from the first to the last word of every span.

    What stands before and after a span stays as it is.  Texts without spans, and null texts, don't change.
    """
    return found.withColumn(text, _without(F.col(text), F.col(f"{leak}.spans")))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                            to: str = "leak", width: int = WINDOW, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """docs with struct column to: n_words, spans of hit words (first, end), and the sorted items.

    Words are runs of letters, digits and non-ASCII characters, without regard to the case of A-Z.
    A benchmark text of fewer words than width is one window.  Null and empty texts have no words
    and match nothing.  Items that share an id count as one; a null id reads as an empty string.
    A column named like the new one is replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(text).alias("body"))
    size = items.agg(F.count("*").alias("items"), F.coalesce(F.sum(F.length("body")), F.lit(0)).alias("characters")).first()
    blocks = max(1, -(-size["items"] // block_items), -(-size["characters"] // BLOCK_CHARACTERS))
    if blocks == 1:
        return docs.withColumn(to, _finder(spark, [tuple(r) for r in items.collect()], width)(F.col(text)))

    # One pass for each block, keyed on the text; documents without a hit drop out at once.
    passes = []
    for n in range(blocks):
        block = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "body"), F.lit(blocks)) == n).collect()]
        hits = docs.select(F.col(text).alias("body")).withColumn("hit", _finder(spark, block, width)(F.col("body")))
        passes.append(stored(hits.where(F.size("hit.spans") > 0).select(F.sha2("body", 256).alias("leak_key"), "hit").distinct(), "leaks"))
    found = passes[0]
    for more in passes[1:]:
        found = found.union(more)
    merged = found.groupBy("leak_key").agg(joined(F.flatten(F.collect_list("hit.spans"))).alias("leak_spans"),
                                           F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit.items")))).alias("leak_items"))
    counted = docs.withColumn("leak_key", F.sha2(F.col(text), 256)).withColumn("leak_none", _finder(spark, [], width)(F.col(text)))
    return counted.join(merged, "leak_key", "left").withColumn(to, F.struct(
        F.col("leak_none.n_words").alias("n_words"), F.coalesce("leak_spans", "leak_none.spans").alias("spans"),
        F.coalesce("leak_items", "leak_none.items").alias("items"))).drop("leak_key", "leak_none", "leak_spans", "leak_items")
