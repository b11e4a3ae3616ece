"""Token files: one independent zstandard frame for each document, and a seek table at the end.

A file holds, in order: the frames, each with a document's ids as little-endian unsigned 32-bit
integers; a skippable frame with the documents' keys as compressed JSON; and a skippable frame with
the seek table of the zstandard seekable format (compressed size, size and checksum of each frame).
A plain zstandard reader gets all ids of the file; a reader of some documents reads only their frames.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterator, Sequence
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.storage import file_system

KEYS_MAGIC, TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
FRAME = np.dtype([("packed", "<u4"), ("size", "<u4"), ("check", "<u4")])
CACHED_WORDS = 1_000_000
BATCH_CHARS = 1 << 21
# Byte-level models write each byte as one visible sign: itself if it is visible, else the next from 256 on.
HIDDEN_BYTES = [*range(33), *range(127, 161), 173]
BYTE_SIGNS = {byte: 256 + n for n, byte in enumerate(HIDDEN_BYTES)}


class WordEncoder:
    """Encodes texts as the tokenizer does, but each distinct word only once for each worker process.

    It holds for tokenizers that ignore case, split texts into runs of letters, digits and other signs,
    and encode each run on its own by a model of byte signs.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self.tokenizer_json, self.end = tokenizer_json, struct.pack("<I", end_id)
        self.tokenizer, self.known = None, {"": b""}

    def __call__(self, texts: Sequence[str | None]) -> list[bytes]:
        if self.tokenizer is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            self.tokenizer = Tokenizer.from_str(self.tokenizer_json)
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        full = len(self.known) > CACHED_WORDS  # frequent words are met early, so later ones aren't kept
        new = set().union(*split).difference(self.known)
        parts = self._learn(new)
        encoded = [b"".join(map(self.known.__getitem__, s)) + self.end for s in split]
        for word in new.union(parts) if full else ():
            del self.known[word]
        return encoded

    def _learn(self, new: set[str]) -> list[str]:
        """Encode new words, and return the parts of them that are known from now on too.

        Letters are encoded in lower case, apart from the ASCII punctuation behind them.
        """
        known, model, parts, others = self.known, self.tokenizer.model, [], []
        for word in new:
            core = word.rstrip(punctuation)
            lower = core.lower()
            if not (core.isalpha() and lower.isalpha() and lower.islower() and is_normalized("NFC", core)) or "Σ" in core:
                others.append(word)
                continue
            ids = known.get(lower)
            if ids is None:
                coded = [token.id for token in model.tokenize(lower.encode().decode("latin-1").translate(BYTE_SIGNS))]
                ids = known[lower] = struct.pack(f"<{len(coded)}I", *coded)
                parts.append(lower)
            if len(core) < len(word):
                end = word[len(core):]
                if end not in known:
                    self._encode([end])
                    parts.append(end)
                ids += known[end]
            known[word] = ids
        self._encode(others)
        return parts

    def _encode(self, words: list[str]) -> None:
        for word, coded in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[word] = struct.pack(f"<{len(coded.ids)}I", *coded.ids)


def write_shard(path: str, documents: Iterator[tuple[object, bytes]]) -> tuple[int, int]:
    """Write one file and return its numbers of documents and ids; it appears under its name when whole."""
    system, plain = file_system(path)
    pack, keys, frames = zstandard.ZstdCompressor(level=3), [], []
    part = f"{plain}.{os.getpid()}.part"
    with system.open_output_stream(part) as out:
        for key, ids in documents:
            packed = pack.compress(ids)
            out.write(packed)
            keys.append(key)
            frames.append((len(packed), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        names = pack.compress(json.dumps(keys).encode())
        table = np.array(frames, dtype=FRAME).tobytes() + struct.pack("<IBI", len(frames), 0x80, FOOTER_MAGIC)
        out.write(struct.pack("<II", KEYS_MAGIC, len(names)) + names + struct.pack("<II", TABLE_MAGIC, len(table)) + table)
    system.move(part, plain)
    return len(frames), sum(f[1] for f in frames) // 4


class TokenShard:
    """Reads the documents asked for from one token file."""

    def __init__(self, path: str):
        system, plain = file_system(path)
        self.file = system.open_input_file(plain)
        end = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != FOOTER_MAGIC:
            raise ValueError(f"{path} isn't a token file")
        self.frames = np.frombuffer(self.file.read_at(count * FRAME.itemsize, end - 9 - count * FRAME.itemsize), dtype=FRAME)
        self.starts = np.concatenate(([0], np.cumsum(self.frames["packed"], dtype=np.int64)))
        _, size = struct.unpack("<II", self.file.read_at(8, int(self.starts[-1])))
        self.keys = json.loads(zstandard.ZstdDecompressor().decompress(self.file.read_at(size, int(self.starts[-1]) + 8)))

    def __len__(self) -> int:
        return len(self.frames)

    def ids(self, n: int) -> np.ndarray:
        """Ids of the n-th document; only its frame is read."""
        frame = self.frames[n]
        raw = zstandard.ZstdDecompressor().decompress(self.file.read_at(int(frame["packed"]), int(self.starts[n])))
        if len(raw) != frame["size"] or xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != frame["check"]:
            raise ValueError(f"document {n} is damaged")
        return np.frombuffer(raw, dtype="<u4")


def write_token_files(docs: DataFrame, tokenizer: str, out: str, end_id: int = 1, key: str = "doc_id", text: str = "text",
                      order: Column | None = None) -> DataFrame:
    """Encode docs(key, text) into token files below folder out, in ascending order of the key or of the given order.

    tokenizer is the path of a tokenizers JSON file on the driver.  Returns shard, path, n_docs and
    n_ids of each file; shard numbers follow that order.  end_id closes every document.
    Null and empty texts have just that id.  Nulls of the order come first; rows that repeat a key are all written.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as f:
        encoder = spark.sparkContext.broadcast(WordEncoder(f.read(), end_id))
    system, plain = file_system(out)
    system.create_dir(plain, recursive=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def documents():
            for batch in batches:
                keys, texts = batch["key"].tolist(), batch["text"].tolist()
                first = chars = 0
                for last, t in enumerate(texts, 1):
                    chars += len(t or "")
                    if chars >= BATCH_CHARS or last == len(texts):
                        yield from zip(keys[first:last], encoder.value(texts[first:last]))
                        first, chars = last, 0

        shard, rows = TaskContext.get().partitionId(), documents()
        for row in rows:
            path = f"{out}/part-{shard:07d}.ids.zst"
            yield pd.DataFrame([(shard, path, *write_shard(path, _with(row, rows)))], columns=["shard", "path", "n_docs", "n_ids"])

    place = F.col(key) if order is None else order
    ordered = docs.select(F.to_json(F.struct(F.col(key).alias("k"))).alias("key"), place.alias("place"), F.col(text).alias("text")) \
        .repartitionByRange("place").sortWithinPartitions("place", F.xxhash64("text")).select("key", "text")
    files = f"{out}/_shards"
    ordered.mapInPandas(write, "shard long, path string, n_docs long, n_ids long").write.parquet(files)
    return spark.read.schema("shard long, path string, n_docs long, n_ids long").parquet(files)


def _with(first, rest):
    yield first
    yield from rest


def read_token_facts(spark: SparkSession, shards: DataFrame, key_type: str = "long") -> DataFrame:
    """key, start, n_tokens and ids_crc32 of every document, read back from the files of shards.

    start counts the ids of all documents before it.  One task reads one file at a time.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, before in zip(batch["path"], batch["before"]):
                shard = TokenShard(path)
                counts = shard.frames["size"].astype(np.int64) // 4
                yield pd.DataFrame({"key": shard.keys, "start": int(before) + np.cumsum(counts) - counts, "n_tokens": counts,
                                    "ids_crc32": [zlib.crc32(shard.ids(n)) for n in range(len(shard))]})

    listed = shards.orderBy("shard").select("path", "n_ids").toPandas()  # one row for each file
    listed["before"] = listed["n_ids"].cumsum() - listed["n_ids"]
    files = spark.createDataFrame(listed[["path", "before"]], "path string, before long").repartition(max(1, len(listed)))
    return files.mapInPandas(read, "key string, start long, n_tokens long, ids_crc32 long").select(
        F.from_json("key", f"k {key_type}")["k"].alias("key"), "start", "n_tokens", "ids_crc32")
