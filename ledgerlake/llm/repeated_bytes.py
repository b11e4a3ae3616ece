"""Removal of byte strings that already stand earlier in the corpus, found by prefix doubling.

A position's rank says which other positions start with the same bytes.  The rank of 2n bytes is
the pair of ranks of n bytes at the position and n bytes on.  Up to 64 bytes ranks are fingerprints,
doubled inside the tasks that read the texts.  From 32 bytes on Spark sorts the pairs, and only
positions whose rank isn't unique go on to the next length, until the full length is reached.

Sorting every position would take many times the corpus.  So the first rounds sort one row for a
block of adjacent windows.  Of 69 adjacent windows of 100 bytes all hold the same 32 bytes, of 37 the
same 64, of 5 the same 96.  The block is placed by the window's own least-ranked 32 bytes, so equal
windows lie in equal places of their blocks, wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored
from ledgerlake.session import fits_broadcast

LENGTH = 100
# Bytes of text whose ranks a task works out at once; keeps the arrays in the processor's cache.
STRETCH = 1 << 15
# Listed strings whose ranks a task works out at once.
STRINGS = 256
LISTED_DOCUMENTS = 1_000_000
# place and mark name a document; span holds a block's first window, number of windows and the way to its anchor.
ROW = "core long, whole long, place long, mark int, span long"
NAMES = [part.split()[0] for part in ROW.split(", ")]
JUDGED = ROW + ", late boolean"
BYTE_RANKS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Fingerprints of pairs of ranks."""
    x = a * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x += b
    return x


def lengths(length: int) -> list[int]:
    """Bytes compared in each round: the first is a power of two, then they double up to the full length."""
    steps = [1 << max(1, (length // 3).bit_length() - 1)]
    while steps[-1] < length - 4:
        steps.append(min(2 * steps[-1], length - 4))
    return [*steps, length]


class Ranks:
    """Ranks of all positions of a piece of text, for each power of two up to the full length."""

    def __init__(self, data: np.ndarray, length: int):
        self.length, self.doubled = length, {1: BYTE_RANKS[data]}
        n = 1
        while 2 * n <= length:
            self.doubled[2 * n] = pair(self.doubled[n][:-n], self.doubled[n][n:])
            n *= 2

    def at(self, places: np.ndarray, n: int) -> np.ndarray:
        """Ranks of the n bytes at places, from two overlapping parts where n is no power of two."""
        part = 1 << (n.bit_length() - 1)
        ranks = self.doubled[part]
        return ranks[places] if part == n else pair(ranks[places], ranks[places + (n - part)])

    def of_blocks(self, anchor: np.ndarray, first: np.ndarray, windows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """core and whole of blocks of windows: ranks of the n bytes that all of them hold, and of everything they hold."""
        block = (anchor - first) // (self.length + 1 - n)
        core = pair(self.at(anchor - block * (self.length + 1 - n), n), block.astype(np.uint64))
        shape = (windows * (self.length + 1) + anchor - first).astype(np.uint64)
        whole = pair(pair(shape, self.at(first, self.length)), self.at(first + windows - 1, self.length))
        return core.view(np.int64), whole.view(np.int64)


def packed(first: np.ndarray, windows: np.ndarray, lead: np.ndarray) -> np.ndarray:
    return first << 32 | windows << 16 | lead


def least_in_reach(ranks: np.ndarray, reach: int) -> np.ndarray:
    """Place of the least rank among each reach adjacent ones, the leftmost of equal ones."""
    bits = np.uint64(len(ranks).bit_length())
    least = (ranks >> bits << bits) | np.arange(len(ranks), dtype=np.uint64)
    n = 1
    while n < reach:
        step = min(n, reach - n)
        least, n = np.minimum(least[:-step], least[step:]), n + step
    return (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def edges(changed: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate(([True], changed)))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts of a column, joined, and the n + 1 offsets that cut them; null texts are empty."""
    whole = column.fill_null(b"").cast(pa.large_binary())
    _, offsets, data = whole.buffers()
    cuts = np.frombuffer(offsets, np.int64)[whole.offset:whole.offset + len(whole) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8))[cuts[0]:cuts[-1]], cuts - cuts[0]


def all_blocks(length: int):
    """Task code: one row for each block of windows of each text."""
    n = lengths(length)[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, cuts = text_bytes(batch["body"])
            place, mark = np.asarray(batch["place"]), np.asarray(batch["mark"])
            for start in range(0, len(data) - length + 1, STRETCH):
                ranks = Ranks(data[start:start + STRETCH + length - 1], length)
                anchor = least_in_reach(ranks.doubled[n], length + 1 - n)
                # A window belongs to the document it starts in, and counts if it ends there too.
                from_doc, to_doc = np.searchsorted(cuts, (start, start + len(anchor) - 1), side="right")
                begins = np.maximum(cuts[from_doc - 1:to_doc] - start, 0)
                ends = np.minimum(cuts[from_doc:to_doc + 1] - start - length + 1, len(anchor))
                new = np.concatenate(([True], anchor[1:] != anchor[:-1]))
                new[begins[begins < len(anchor)]] = True
                new[np.maximum(ends, 0)[ends < len(anchor)]] = True
                first = np.flatnonzero(new)
                windows = np.diff(np.append(first, len(anchor)))
                doc = np.searchsorted(begins, first, side="right") - 1
                fits = first < ends[doc]
                first, windows, doc = first[fits], windows[fits], doc[fits]
                core, whole = ranks.of_blocks(anchor[first], first, windows, n)
                own = doc + from_doc - 1
                span = packed(first + start - cuts[own], windows, anchor[first] - first)
                yield pa.RecordBatch.from_arrays([*map(pa.array, (core, whole, place[own], mark[own], span))], NAMES)

    return run


def smaller_blocks(length: int, n: int):
    """Task code: cut blocks, given with the bytes around their anchors, into blocks whose windows share n bytes."""
    step = length + 1 - n

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, cuts = text_bytes(batch["string"])
        span, begin = np.asarray(batch["span"]), np.asarray(batch["begin"])
        first, windows, lead = span >> 32, span >> 16 & 0xFFFF, span & 0xFFFF
        low, high = (lead - windows + 1) // step, lead // step
        parts = high - low + 1
        of = np.repeat(np.arange(len(span)), parts)
        block = low[of] + np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)
        far = np.minimum((block + 1) * step - 1, lead[of])
        near = np.maximum(block * step, (lead - windows + 1)[of])
        anchor = (first + lead)[of]
        held = anchor + (cuts[:-1] - begin)[of]
        core, whole = Ranks(data, length).of_blocks(held, held - far, far - near + 1, n)
        columns = core, whole, np.asarray(batch["place"])[of], np.asarray(batch["mark"])[of], packed(anchor - far, far - near + 1, far)
        return pa.RecordBatch.from_arrays([*map(pa.array, columns)], NAMES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, STRINGS):
                yield cut(batch.slice(start, STRINGS))

    return run


def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task code over sorted rows: which are late, because an equal one stands before, and which stay open.

    The first row of equal ones is open if another row shares its core, and is dropped if none does.
    At both ends of a partition the neighbours aren't known, so the first row and the last first one
    stay open.  One row is held back until the next one with another rank comes.
    """
    held, held_new = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = {name: np.asarray(batch[name]) for name in NAMES}
        if held is not None:
            rows = {name: np.concatenate((held[name], rows[name])) for name in NAMES}
        differs = {name: rows[name][1:] != rows[name][:-1] for name in NAMES}
        new_core = np.concatenate(([held_new], differs["core"]))
        new = np.concatenate(([True], differs["core"] | differs["whole"]))
        late = ~new
        late[1:] &= differs["place"] | differs["mark"] | differs["span"]
        heads = np.flatnonzero(new)
        alone = new_core[heads[:-1]] & new_core[heads[1:]]
        given = np.sort(np.concatenate((np.flatnonzero(late), heads[:-1][~alone])))
        held, held_new = {name: rows[name][heads[-1:]] for name in NAMES}, bool(new_core[heads[-1]])
        yield pa.RecordBatch.from_arrays([*(pa.array(rows[name][given]) for name in NAMES), pa.array(late[given])], [*NAMES, "late"])
    if held is not None:
        yield pa.RecordBatch.from_arrays([*(pa.array(held[name]) for name in NAMES), pa.array([False])], [*NAMES, "late"])


def ranked(rows: DataFrame) -> DataFrame:
    """rows sorted by their pair of ranks and then by place, and judged; equal pairs may span many tasks."""
    return stored(rows.repartitionByRange(*NAMES).sortWithinPartitions(*NAMES).mapInArrow(judge, JUDGED), "ranked")


def with_lists(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """docs(place, mark, body) that listed(place, mark, ...) names, with its columns; only their texts are shuffled."""
    keys = listed.select("place", "mark")
    if fits_broadcast(keys, LISTED_DOCUMENTS):
        docs = docs.join(F.broadcast(keys), ["place", "mark"], "left_semi")
    return docs.join(listed, ["place", "mark"])


def first_of(span: str) -> Column:
    return F.shiftright(span, 32).cast("int")


def windows_of(span: str) -> Column:
    return F.shiftright(span, 16).bitwiseAND(0xFFFF).cast("int")


def anchor_of(span: str) -> Column:
    return (F.shiftright(span, 32) + F.col(span).bitwiseAND(0xFFFF)).cast("int")


def open_strings(texts: DataFrame, judged: DataFrame, length: int) -> DataFrame:
    """place, mark, anchor, begin and string: the bytes of all windows of each block that is still open."""
    blocks = judged.where("not late").groupBy("place", "mark").agg(F.collect_list("span").alias("spans"))

    def string(span: Column) -> Column:
        begin = F.shiftright(span, 32).cast("int")
        size = F.shiftright(span, 16).bitwiseAND(0xFFFF).cast("int") + (length - 1)
        return F.struct(span.alias("block"), begin.alias("begin"), F.substring("body", begin + 1, size).alias("string"))

    rows = with_lists(texts, stored(blocks, "open_blocks")).select("place", "mark", F.explode(F.transform("spans", string)).alias("s"))
    return stored(rows.select("place", "mark", "s.*").withColumn("anchor", anchor_of("block")).drop("block"), "open_strings")


def repeated_ranges(texts: DataFrame, length: int) -> DataFrame:
    """place, mark and span: runs of windows of texts(place, mark, body) that stand earlier."""
    judged = ranked(texts.mapInArrow(all_blocks(length), ROW))
    late = judged.where("late")
    strings = open_strings(texts, judged, length)
    for n in lengths(length)[1:]:
        blocks = judged.where("not late").select("place", "mark", "span", anchor_of("span").alias("anchor"))
        # Blocks cut where a stretch of text ends share an anchor, but not their windows.
        inside = (first_of("span") >= F.col("begin")) & (first_of("span") + windows_of("span") + length - 1 <= F.col("begin") + F.length("string"))
        judged = ranked(blocks.join(strings, ["place", "mark", "anchor"]).where(inside).mapInArrow(smaller_blocks(length, n), ROW))
        late = late.union(judged.where("late"))
    # After the last round only rows at the ends of partitions are open, two a partition at most.
    ends = judged.where("not late")
    before = ends.groupBy("core", "whole").agg(F.min(F.struct("place", "mark", "span")).alias("before"))
    late = late.union(ends.join(before, ["core", "whole"]).where(F.struct("place", "mark", "span") > F.col("before")).select(*judged.columns))
    return late.select("place", "mark", "span")


def cut_out(length: int):
    """Arrow function: a text's remaining bytes and the removed runs, from its repeated windows."""

    @F.pandas_udf("kept binary, spans array<struct<first: int, last: int>>")
    def cut(body: pd.Series, firsts: pd.Series, windows: pd.Series) -> pd.DataFrame:
        kept, spans = [], []
        for data, first, count in zip(body, firsts, windows):
            order = np.argsort(first, kind="stable")
            start = np.asarray(first, np.int64)[order]
            end = np.maximum.accumulate(start + np.asarray(count, np.int64)[order] + length - 1)
            begin = edges(start[1:] > end[:-1])
            start, end = start[begin], end[np.append(begin[1:], len(end)) - 1]
            kept.append(b"".join(data[a:b] for a, b in zip([0, *end], [*start, len(data)])))
            spans.append([{"first": int(a), "last": int(b)} for a, b in zip(start, end)])
        return pd.DataFrame({"kept": kept, "spans": spans})

    return cut


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """docs with n_bytes, removed (spans in bytes, end exclusive) and kept_bytes.

    Removed is each byte of the UTF-8 text that lies in a string of the given length which starts
    earlier: in a document with a smaller key, or earlier in the same one.  Strings may overlap, never
    cross documents, and are judged on the texts as given.  The cut may fall inside a character, so what
    is left are bytes.  key is an integer; null keys come last.  Rows that repeat a key follow a hash
    of their text; rows that repeat key and text are one document and get the same result.  A null
    text is empty.  Columns named like the new ones are replaced.
    """
    place = F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1))
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    texts = docs.select(place.alias("place"), F.hash(F.col(text)).alias("mark"), body.alias("body")).where(F.length("body") >= length)
    ranges = stored(repeated_ranges(texts, length).groupBy("place", "mark")
                    .agg(F.collect_list(first_of("span")).alias("firsts"), F.collect_list(windows_of("span")).alias("counts")), "repeated_ranges")

    others = [c for c in docs.columns if c not in ("n_bytes", "removed", "kept_bytes")]
    held = docs.select(F.struct(*others).alias("row"), place.alias("place"), F.hash(F.col(text)).alias("mark"), body.alias("body"))

    def shown(df: DataFrame, spans: Column, kept: Column) -> DataFrame:
        return df.select("row.*", F.length("body").cast("long").alias("n_bytes"), spans.alias("removed"), kept.alias("kept_bytes"))

    none = F.array().cast("array<struct<first: int, last: int>>")
    cut = with_lists(held, ranges).withColumn("cut", cut_out(length)("body", "firsts", "counts"))
    keys = ranges.select("place", "mark")
    rest = held.join(F.broadcast(keys) if fits_broadcast(keys, LISTED_DOCUMENTS) else keys, ["place", "mark"], "left_anti")
    return shown(cut, F.col("cut.spans"), F.col("cut.kept")).union(shown(rest, none, F.col("body")))
