"""Remove passages that an earlier document already holds.

Every run of 13 words holds one whole block of a document that is cut into blocks of 7 words.  So
two texts that share such a run are found by anchors: the blocks of all documents are indexed, and
every rolling run of 7 words probes the index.  From the anchors that occur more than once, hits are
extended: the 13-word runs around them are compared over all documents, and each run that also
starts in a document with a smaller id is removed.  Overlapping runs make up the whole repeat.

Hashes travel packed: one row holds the hashes of many documents that belong to one slice of the
hash range.  A task reads the index rows of a slice first and then lets the probes stream past, so
its memory depends on the number of different blocks, not on how often one of them is repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored
from ledgerlake.llm.word_runs import RunHasher, joined_words
from ledgerlake.session import fits_broadcast

RUN = 13
BLOCK = (RUN + 1) // 2
CHUNK_RUNS = 1 << 20
# A slice of the hash range gets the hashes of about so much text; each slice is one task.
SLICE_BYTES, LEAST_SLICES = 64 << 20, 16
NO_ID = 2**63 - 1
# Most keys (8 bytes each) that are sent to every executor.
BROADCAST_KEYS = 5_000_000

PACKED = "slice int, kind int, keys binary, ids binary, counts binary, codes binary"
HITS = "row_key long, slice int, places binary"


def _rows(schema: str, columns: list[list]) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])


def slice_of(codes: np.ndarray, slices: int) -> np.ndarray:
    return ((codes >> np.uint64(32)) % np.uint64(slices)).astype(np.int64)


def pack(keys: list[int], ids: list[int], codes: list[np.ndarray], slices: int, kind: int, width: str) -> list[tuple]:
    """One row for each slice: its codes in text order, and what their reader needs of their documents.

    Probes carry document keys; the second step (of 8-byte codes) compares document ids too.
    """
    flat = np.concatenate(codes)
    if not len(flat):
        return []
    owner = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
    part = slice_of(flat, slices)
    order = np.argsort(part, kind="stable")
    part, owner, flat = part[order], owner[order], flat[order].astype(width)
    key_array, id_array = np.array(keys, np.int64), np.array(ids, np.int64)
    rows = []
    bounds = np.concatenate(([0], np.flatnonzero(np.diff(part)) + 1, [len(part)]))
    for a, b in zip(bounds[:-1], bounds[1:]):
        if kind == 0 and width == AnchorIndex.width:
            rows.append((int(part[a]), kind, b"", b"", b"", np.unique(flat[a:b]).tobytes()))
            continue
        own = owner[a:b]
        first = np.concatenate(([0], np.flatnonzero(np.diff(own)) + 1))
        counts = np.diff(np.concatenate((first, [b - a]))).astype(np.uint32)
        rows.append((int(part[a]), kind, key_array[own[first]].tobytes() if kind else b"",
                     id_array[own[first]].tobytes() if width == FirstHolders.width else b"", counts.tobytes(), flat[a:b].tobytes()))
    return rows


def _unpack(row: dict, width: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys, ids, places within the document's codes of this slice, and codes; what the row lacks is empty."""
    counts = np.frombuffer(row["counts"], np.uint32).astype(np.int64)
    places = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    keys, ids = (np.repeat(x, counts) if len(x) else x for x in (np.frombuffer(row[n], np.int64) for n in ("keys", "ids")))
    return keys, ids, places, np.frombuffer(row["codes"], width)


def _hit_rows(part: int, keys: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(keys, kind="stable")
    keys, places = keys[order], places[order].astype(np.uint32)
    first = np.concatenate(([0], np.flatnonzero(np.diff(keys)) + 1)) if len(keys) else np.zeros(0, int)
    return _rows(HITS, [keys[first].tolist(), [part] * len(first), [p.tobytes() for p in np.split(places, first[1:])] if len(first) else []])


class AnchorIndex:
    """Blocks of one slice; tells which probes hit a block that occurs more than once."""

    width = "<u4"

    def __init__(self) -> None:
        self.blocks: list[np.ndarray] = []
        self.known = None

    def add(self, ids: np.ndarray, codes: np.ndarray) -> None:
        self.blocks.append(np.unique(codes))
        if len(self.blocks) > 32:
            self.blocks = [np.unique(np.concatenate(self.blocks))]

    def probe(self, keys: np.ndarray, ids: np.ndarray, places: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.known is None:
            self.known = np.unique(np.concatenate([*self.blocks, np.zeros(0, np.uint32)]))
            self.state = np.zeros(len(self.known), np.uint8)  # 0 not met, 1 met once, 2 more often
            self.first = np.zeros((len(self.known), 2), np.int64)
        if not len(self.known):
            return keys[:0], places[:0]
        at = np.minimum(np.searchsorted(self.known, codes), len(self.known) - 1)
        hit = np.flatnonzero(self.known[at] == codes)
        at = at[hit]
        blocks, first, counts = np.unique(at, return_index=True, return_counts=True)
        late = blocks[self.state[blocks] == 1]  # their first place hasn't been told yet
        waiting = self.first[late]
        fresh = (self.state[blocks] == 0) & (counts == 1)
        self.first[blocks[fresh]] = np.stack((keys[hit[first[fresh]]], places[hit[first[fresh]]]), axis=1)
        self.state[blocks] = np.where(fresh, 1, 2)
        told = hit[self.state[at] == 2]
        return np.concatenate((waiting[:, 0], keys[told])), np.concatenate((waiting[:, 1], places[told]))


class FirstHolders:
    """Smallest document id of each 13-word run of one slice; tells which probes come later."""

    width = "<u8"

    def __init__(self) -> None:
        self.runs, self.holders, self.known = [], [], None

    def _merge(self) -> tuple[np.ndarray, np.ndarray]:
        runs, holders = np.concatenate([*self.runs, np.zeros(0, np.uint64)]), np.concatenate([*self.holders, np.zeros(0, np.int64)])
        order = np.lexsort((holders, runs))
        runs, first = np.unique(runs[order], return_index=True)
        return runs, holders[order][first]

    def add(self, ids: np.ndarray, codes: np.ndarray) -> None:
        self.runs.append(codes)
        self.holders.append(ids)
        if len(self.runs) > 32:
            runs, holders = self._merge()
            self.runs, self.holders = [runs], [holders]

    def probe(self, keys: np.ndarray, ids: np.ndarray, places: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.known is None:
            self.known = self._merge()
        runs, holders = self.known
        later = holders[np.searchsorted(runs, codes)] < ids
        return keys[later], places[later]


def _look_up(packed: DataFrame, slices: int, index: type) -> DataFrame:
    """Bring the rows of each slice together, index rows first, and return row_key, slice and places of hits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, None
        for batch in batches:
            for n in range(batch.num_rows):
                row = {name: batch.column(i)[n].as_py() for i, name in enumerate(batch.schema.names)}
                if row["slice"] != part:
                    part, held = row["slice"], index()
                keys, ids, places, codes = _unpack(row, index.width)
                if row["kind"] == 0:
                    held.add(ids, codes)
                else:
                    found = held.probe(keys, ids, places, codes)
                    if len(found[0]):
                        yield _hit_rows(part, *found)

    return packed.repartitionById(slices, "slice").sortWithinPartitions("slice", "kind").mapInArrow(run, HITS)


def _packer(runs_of: Callable, slices: int, width: str) -> Callable:
    """Task code that packs what runs_of(hasher, row) gives: index codes and probe codes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RunHasher()
        keys, ids, index, probes, size = [], [], [], [], 0

        def packed():
            rows = pack(keys, ids, index, slices, 0, width) + pack(keys, ids, probes, slices, 1, width) if keys else []
            for i in range(0, len(rows), 64):
                yield _rows(PACKED, [list(c) for c in zip(*rows[i:i + 64])])

        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(batch.num_columns))):
                blocks, rolling = runs_of(hasher, *row)
                if len(rolling):
                    keys.append(row[0])
                    ids.append(row[1])
                    index.append(blocks)
                    probes.append(rolling)
                    size += len(rolling)
                if size >= CHUNK_RUNS:
                    yield from packed()
                    keys, ids, index, probes, size = [], [], [], [], 0
        yield from packed()

    return run


def _blocks_and_runs(hasher: RunHasher, key: int, doc: int, text: str | None) -> tuple[np.ndarray, np.ndarray]:
    words = joined_words(text, fold_case=False)
    runs = hasher(words, BLOCK) if words.count(b" ") + 1 >= RUN else np.zeros(0, np.uint64)
    return runs[::BLOCK], runs


def places_in_text(codes: np.ndarray, slices: int, hits: list[dict]) -> np.ndarray:
    """Marks the runs of a text, of the given codes, that hits names by slice and place."""
    marked = np.zeros(len(codes), bool)
    if hits:
        part = slice_of(codes, slices)
        order = np.argsort(part, kind="stable")
        sizes = np.bincount(part, minlength=slices)
        starts = np.cumsum(sizes) - sizes
        for hit in hits:
            marked[order[starts[hit["slice"]] + np.frombuffer(hit["places"], np.uint32).astype(np.int64)]] = True
    return marked


def widen(marked: np.ndarray, before: int, after: int, size: int) -> np.ndarray:
    """Marks all of size places from before a marked one to after it."""
    steps = np.zeros(size + 1, np.int64)
    at = np.flatnonzero(marked)
    np.add.at(steps, np.maximum(at - before, 0), 1)
    np.add.at(steps, np.minimum(at + after + 1, size), -1)
    return np.cumsum(steps[:-1]) > 0


def _candidates(hasher: RunHasher, slices: int, text: str | None, anchors: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all 13-word runs, and which of them hold a repeated anchor."""
    words = joined_words(text, fold_case=False)
    runs = hasher(words, RUN)
    return runs, widen(places_in_text(hasher(words, BLOCK), slices, anchors), RUN - BLOCK, 0, len(runs))


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, n_words, n_removed and kept_text (the words left, joined by one space) of every row.

    A run of 13 words is removed if the same run starts in a row with a smaller key.  Null and empty
    texts have no words.  Rows with equal keys don't count as earlier than each other; null keys
    come last and keep to themselves in the same way.  Runs are compared by 64-bit hashes.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    slices = max(LEAST_SLICES, -(-size // SLICE_BYTES))
    rows = docs.select(F.xxhash64(F.col(key), F.col(text)).alias("row_key"), F.coalesce(F.col(key), F.lit(NO_ID)).cast("long").alias("id"),
                       F.col(text).alias("text"))

    def grouped(hits: DataFrame) -> DataFrame:
        return hits.groupBy("row_key").agg(F.collect_list(F.struct("slice", "places")).alias("hits"))

    anchors = stored(grouped(_look_up(rows.mapInArrow(_packer(_blocks_and_runs, slices, "<u4"), PACKED), slices, AnchorIndex)), "anchors")
    keyed = docs.select(F.col(key).alias("key"), F.xxhash64(F.col(key), F.col(text)).alias("row_key"), F.col(text).alias("text"))
    # Most texts have no repeated anchor; while the keys of the others fit in memory, those texts aren't shuffled.
    some = anchors.select("row_key")
    some = F.broadcast(some) if fits_broadcast(some, BROADCAST_KEYS) else some
    met = stored(keyed.join(some, "row_key", "left_semi").join(anchors.hint("merge"), "row_key"), "anchored_texts")

    def suspects(hasher: RunHasher, row_key: int, doc: int, body: str | None, hits: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        runs, near = _candidates(hasher, slices, body, hits)
        return runs[near], runs[near]

    near = met.select("row_key", F.coalesce("key", F.lit(NO_ID)).cast("long").alias("id"), "text", "hits")
    later = grouped(_look_up(near.mapInArrow(_packer(suspects, slices, "<u8"), PACKED), slices, FirstHolders)) \
        .withColumnRenamed("hits", "later")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RunHasher()
        for batch in batches:
            out = []
            for place, body, hits, repeats in zip(*(batch.column(i).to_pylist() for i in range(4))):
                words = joined_words(body, fold_case=False)
                n = removed = words.count(b" ") + 1 if words else 0
                if repeats:
                    runs, near = _candidates(hasher, slices, body, hits)
                    at = np.flatnonzero(near)[places_in_text(runs[near], slices, repeats)]
                    starts = np.zeros(len(runs), bool)
                    starts[at] = True
                    gone = widen(starts, 0, RUN - 1, n)
                    words = b" ".join(w for w, g in zip(words.split(b" "), gone) if not g)
                    removed = int(gone.sum())
                out.append((place, n, removed if repeats else 0, words.decode("utf-8")))
            yield _rows("place string, n_words long, n_removed long, kept_text string", [list(c) for c in zip(*out)] or [[]] * 4)

    place = F.to_json(F.struct(F.col("key").alias("k")))
    none = F.lit(None).cast("array<struct<slice:int,places:binary>>")
    texts = keyed.join(some, "row_key", "left_anti").select(place.alias("place"), "text", none.alias("hits"), none.alias("later")).union(
        met.join(later, "row_key", "left").select(place, "text", "hits", "later"))
    kind = docs.schema[key].dataType.simpleString()
    return texts.mapInArrow(cut, "place string, n_words long, n_removed long, kept_text string").select(
        F.from_json("place", f"k {kind}")["k"].alias(key), "n_words", "n_removed", "kept_text")
