"""Alignment of two tokenizers over the same texts, and how firmly their tokens belong together in the corpus.

Where tokens of both end at the same byte, the text is cut into groups.  Every token points to the
token farthest to the right that it overlaps.  Pointers are followed twice as far in each step, for all
tokens at once, until each one points to the last token of its group.

Neither tokenizer joins text across a single space between two words, so groups don't either.  Each
distinct word is aligned once in a task, and documents are put together from their words.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored
from ledgerlake.session import BROADCAST_ROW_LIMIT

WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")
WHITE = [chr(c) for c in range(0x3001) if chr(c).isspace()]
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters of text that a task aligns at once, and distinct words that it remembers.
PIECE = 1 << 20
# New words that are encoded as one text.
TOGETHER = 256
REMEMBERED = 1 << 18
ID_BITS = 20
FACTS = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"


def cut_words(text: str) -> list[str]:
    """Words of a text, cut at single spaces between them."""
    if len(text.split()) == 1 + sum(map(text.count, WHITE)):  # all white space is single and inside
        return text.split(" ")
    return WORD_BREAK.split(text)


class ByteTokenizer:
    """Byte-level BPE from a tokenizers file: token ids of a text, and the bytes of each id."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            held = json.load(file)
        special = {token["content"] for token in held["added_tokens"]}
        # Printable bytes stand for themselves, the others in order for the characters from 256 on.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(byte_of[c] for c in token): n for token, n in held["model"]["vocab"].items() if token not in special}
        self.bytes_of = {n: token for token, n in ranks.items()}
        self.sizes = np.array([len(self.bytes_of.get(n, b"")) for n in range(max(self.bytes_of) + 1)])
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(" " + text)


class PieceTokenizer:
    """BPE with byte fallback from a sentencepiece model, which puts a space before each text."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(n) for n in range(self.model.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("the model has pieces of several words, so words can't be aligned one by one")
        self.bytes_of = {n: bytes([int(name[3:5], 16)]) if self.model.is_byte(n) else name.replace("▁", " ").encode()
                         for n, name in enumerate(names)}
        self.sizes = np.array([len(token) for token in self.bytes_of.values()])

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


def encode_words(side: ByteTokenizer | PieceTokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words in a row, and each word's number of them; 0 if they don't give back its bytes."""
    ids, counts = [], []

    def encode(part: list[str]) -> None:
        text = " ".join(part)
        found = side.encode(text)
        pieces = [side.bytes_of[n] for n in found]
        if b"".join(pieces) == b" " + text.encode():
            ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
            word_ends = np.cumsum([len(word.encode()) + 1 for word in part])
            ids.append(np.array(found, np.int64))
            counts.append(np.diff(np.searchsorted(ends, word_ends, side="right"), prepend=0))
        elif len(part) > 1:
            encode(part[:len(part) // 2])
            encode(part[len(part) // 2:])
        else:
            counts.append(np.zeros(1, np.int64))

    start = 0
    for i, word in enumerate(words):
        # A word with white space at its ends would join its neighbour.
        if word != word.strip():
            if start < i:
                encode(words[start:i])
            encode([word])
            start = i + 1
        elif i + 1 - start == TOGETHER:
            encode(words[start:i + 1])
            start = i + 1
    if start < len(words):
        encode(words[start:])
    return np.concatenate([*ids, np.zeros(0, np.int64)]), np.concatenate(counts)


def last_of_group(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the tokens of both sides the last A token of their group, from the rising ends of all tokens."""
    over_b = np.searchsorted(ends_b, ends_a)
    to = np.concatenate((np.where(ends_b[over_b] > ends_a, len(ends_a) + over_b, np.arange(len(ends_a))), np.searchsorted(ends_a, ends_b)))
    while True:
        farther = to[to]
        if np.array_equal(farther, to):
            return to[:len(ends_a)], to[len(ends_a):]
        to = farther


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in rising order and the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    begin = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[begin], np.add.reduceat(counts[order], begin)


def spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items of the given sizes: the item of each element, and the element's number in it."""
    of = np.repeat(np.arange(len(sizes)), sizes)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class Words:
    """Aligned words: token, group and link counts, the groups as text, and distinct pairs of linked ids."""

    def __init__(self, a: ByteTokenizer, b: PieceTokenizer):
        self.a, self.b = a, b
        ids = range(max(len(a.sizes), len(b.sizes)))
        self.written_ids = [f"{n}{mark}" for mark in ",|;" for n in ids]
        self.forget()

    def forget(self) -> None:
        self.number, self.groups = {}, []
        self.facts = np.zeros((0, 5), np.int64)
        self.begin, self.pairs, self.times = np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, words: list[str]) -> None:
        """Align new words; one whose tokens don't give back its bytes is marked and has no tokens."""
        encoded = [encode_words(side, words) for side in (self.a, self.b)]
        good = np.logical_and(*(counts > 0 for _, counts in encoded))
        sides = []
        for (ids, counts), side in zip(encoded, (self.a, self.b)):
            ids, of = ids[np.repeat(good, counts)], np.repeat(np.arange(len(words)), np.where(good, counts, 0))
            sides.append((ids, of, np.cumsum(side.sizes[ids])))
        (ids_a, word_a, ends_a), (ids_b, word_b, ends_b) = sides
        last_a, last_b = last_of_group(ends_a, ends_b) if len(ids_a) else (ids_a, ids_b)
        lasts = np.unique(last_a)
        group_a, group_b = np.searchsorted(lasts, last_a), np.searchsorted(lasts, last_b)

        # Equal ids of a group are counted, not listed, so long groups don't give all pairs of their tokens.
        id_mask = (1 << ID_BITS) - 1
        key_a, count_a = summed(group_a << ID_BITS | ids_a, np.ones(len(ids_a), np.int64))
        key_b, count_b = summed(group_b << ID_BITS | ids_b, np.ones(len(ids_b), np.int64))
        first_b = np.searchsorted(key_b >> ID_BITS, np.arange(len(lasts) + 1))
        left, step = spread(np.diff(first_b)[key_a >> ID_BITS])
        right = first_b[key_a[left] >> ID_BITS] + step
        pair = (key_a[left] & id_mask) << ID_BITS | key_b[right] & id_mask
        links = count_a[left] * count_b[right]
        word_of_group = word_a[lasts]
        order = np.lexsort((pair, word_of_group[key_a[left] >> ID_BITS]))
        word, pair, links = word_of_group[key_a[left] >> ID_BITS][order], pair[order], links[order]
        begin = np.flatnonzero(np.concatenate(([True], (word[1:] != word[:-1]) | (pair[1:] != pair[:-1])))) if len(word) else word
        word, pair, times = word[begin], pair[begin], np.add.reduceat(links, begin) if len(begin) else links

        def per_word(of: np.ndarray, counts: np.ndarray | None = None) -> np.ndarray:
            return np.bincount(of, counts, len(words)).astype(np.int64)

        facts = np.stack((per_word(word_a), per_word(word_b), per_word(word_of_group), per_word(word, times), ~good), 1)
        self.groups += self.written(ids_a, group_a, ids_b, group_b, per_word(word_a) + per_word(word_b))
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        self.begin = np.concatenate((self.begin, self.begin[-1] + np.cumsum(per_word(word))))
        self.facts, self.pairs, self.times = np.concatenate((self.facts, facts)), np.concatenate((self.pairs, pair)), np.concatenate((self.times, times))

    def written(self, ids_a: np.ndarray, group_a: np.ndarray, ids_b: np.ndarray, group_b: np.ndarray, sizes: np.ndarray) -> list[str]:
        """Each word's groups as text: A ids, a bar, B ids, and a semicolon between groups."""
        place = np.concatenate((2 * group_a, 2 * group_b + 1))
        order = np.argsort(place, kind="stable")
        place = place[order]
        after = np.append(place[1:], -1)
        marks = np.where(after == place, 0, np.where(place % 2 == 0, 1, 2))
        shown = np.concatenate((ids_a, ids_b))[order] + marks * (len(self.written_ids) // 3)
        tokens = list(map(self.written_ids.__getitem__, shown.tolist()))
        ends = np.cumsum(sizes).tolist()
        return ["".join(tokens[a:b])[:-1] for a, b in zip([0, *ends], ends)]

    def documents(self, texts: list[str]) -> pa.StructArray:
        """Facts of whole texts, from those of their words."""
        cut = [cut_words(text) if text else [] for text in texts]
        if len(self.number) > REMEMBERED:
            self.forget()
        new = set(chain.from_iterable(cut)).difference(self.number)
        if new:
            self.learn(list(new))
        sizes = np.array([len(words) for words in cut])
        numbers = np.fromiter(map(self.number.__getitem__, chain.from_iterable(cut)), np.int64, sizes.sum())
        doc = np.repeat(np.arange(len(texts)), sizes)
        bad = np.bincount(doc, self.facts[numbers, 4], len(texts)) > 0
        numbers, doc, sizes = numbers[~bad[doc]], doc[~bad[doc]], np.where(bad, 0, sizes)

        facts = [np.bincount(doc, self.facts[numbers, i], len(texts)).astype(np.int64) for i in range(4)]
        ends, held = np.cumsum(sizes).tolist(), numbers.tolist()
        groups = [";".join(map(self.groups.__getitem__, held[a:b])) for a, b in zip([0, *ends], ends)]

        words, often = summed(doc * len(self.number) + numbers, np.ones(len(doc), np.int64))
        doc, numbers = np.divmod(words, len(self.number)) if len(words) else (words, words)
        of, step = spread(self.begin[numbers + 1] - self.begin[numbers])
        at = self.begin[numbers[of]] + step
        keys, times = summed(doc[of] << 2 * ID_BITS | self.pairs[at], often[of] * self.times[at])
        offsets = pa.array(np.searchsorted(keys >> 2 * ID_BITS, np.arange(len(texts) + 1)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(values)) for values in (keys & (1 << 2 * ID_BITS) - 1, times)]
        return pa.StructArray.from_arrays([*map(pa.array, facts), pa.array(groups, pa.string()), *lists],
                                          ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])


def aligner(byte_tokenizer: str, piece_model: str):
    """Arrow function from texts to their alignment."""

    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = Words(ByteTokenizer(byte_tokenizer), PieceTokenizer(piece_model))
        for batch in batches:
            texts = batch.fill_null("").to_pylist()
            size = np.cumsum([len(text) for text in texts]) // PIECE
            cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(texts)]
            # Each part goes out at once, so a task never holds the results of a whole batch.
            for a, b in zip(cuts, cuts[1:]):
                yield words.documents(texts[a:b])

    return F.arrow_udf(align, FACTS.replace(" ", ": ").replace(",:", ",").join(("struct<", ">")))


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str, text: str = "text", to: str = "alignment") -> DataFrame:
    """docs with a struct: tokens of A and B, groups, links, the groups as text, and distinct linked pairs with their links.

    byte_tokenizer (A) is the path of a byte-level BPE file and piece_model (B) of a BPE model with byte
    fallback; both must lie there on every machine.  A reads the text after a space, as B puts one there.
    Text that looks like a special token is plain text.  Two tokens are linked if they share a group.  A pair is
    A's id times 2^20 plus B's.  A null or empty text has no tokens, nor has one whose tokens
    don't give back its bytes.  A column named like the new one is replaced.
    """
    return docs.withColumn(to, aligner(byte_tokenizer, piece_model)(F.col(text)))


def pair_counts(linked: DataFrame) -> DataFrame:
    """pair, n (the documents that link it) and best (no other pair of its A id has a higher n), of linked(pairs)."""
    counts = stored(linked.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pair_counts")
    token = F.shiftright("pair", ID_BITS)
    most = counts.groupBy(token.alias("token")).agg(F.max("n").alias("most"))
    return stored(counts.join(most, token == F.col("token")).select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "pair_counts")


def frequent_from(counts: DataFrame, rows: int) -> int:
    """Least power of two such that at most so many pairs reach that count."""
    held = dict(counts.groupBy(F.floor(F.log2("n")).alias("power")).count().collect())
    power = max(held, default=0) + 1
    while power > 0 and held.get(power - 1, 0) <= rows:
        power, rows = power - 1, rows - held.get(power - 1, 0)
    return 1 << power


def score_links(aligned: DataFrame, alignment: str = "alignment", rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """aligned with n_best and count_sum instead of the alignment's pairs.

    n_best counts the links whose pair is the most frequent one of its A id in the corpus, ties included;
    count_sum adds up the counts of all links.  The most frequent pairs, a bounded number, go to every task.
    Links of the others are few and are shuffled.  Columns of that name are replaced.
    """
    kept = [c for c in aligned.columns if c not in (alignment, "n_best", "count_sum")]
    held = stored(aligned.select(F.monotonically_increasing_id().alias("serial"), F.struct(*kept).alias("row"),
                                 F.col(f"{alignment}.pairs").alias("pairs"), F.col(f"{alignment}.times").alias("times")), "linked_tokens")
    counts = pair_counts(held)
    least = frequent_from(counts, rows)
    links = held.select("serial", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("serial", F.col("link.pairs").alias("pair"), "link.times")
    found = links.join(F.broadcast(counts.where(F.col("n") >= least)), "pair", "left")
    if least > 1:
        rare = links.join(F.broadcast(counts.where(F.col("n") >= least).select("pair")), "pair", "left_anti").join(counts.where(F.col("n") < least), "pair")
        found = found.where("n IS NOT NULL").unionByName(rare)

    def total(counted: Column) -> Column:
        return F.sum(F.col("times") * counted)

    sums = found.groupBy("serial").agg(total(F.col("best").cast("long")).alias("n_best"), total(F.col("n")).alias("count_sum"))
    return held.select("serial", "row").join(sums, "serial", "left") \
        .select("row.*", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")))
