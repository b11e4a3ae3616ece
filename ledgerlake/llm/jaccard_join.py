"""Join documents whose sets of 5-word shingles overlap by three quarters, and group what is linked.

Documents with equal sets are one class from the start.  All shingles have one global order, the
rarest first.  Two similar sets share a shingle among the first quarter of both, so each set is
routed by the shingles of its first quarter that other sets hold too.  Most sets have none: a text
with more than a quarter of shingles of its own has no partner.

Sets that meet on a route are stored as prefix trees of their shingles.  A set walks down a tree
once: shared beginnings are counted once, and a branch ends where even a full match of what
remains, in the longest set below it, couldn't reach the limit.  Each set first meets the one that
shares most of its routes.  On routes where not all is linked then, all sets of different groups meet.

Comparisons are exact, but for 64-bit hashes in place of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.storage import stored
from ledgerlake.llm.word_runs import RunHasher, joined_words, mix
from ledgerlake.session import checked_join

SHINGLE = 5
PERCENT = 75
TREE_SETS = 64
# Shingles that one task counts, and characters of the texts that are handled together.
SLICE_SHINGLES, LEAST_SLICES = 1 << 22, 16
CHUNK_TEXT = 1 << 21
# Documents, and shingles, in a block of a busy route.
TILE, TILE_SHINGLES = 1024, 1 << 20
NO_ID = 2**63 - 1


def shingles(hasher: RunHasher, text: str | None, width: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of the runs of width words; a shorter text is one run, an empty one none."""
    words = joined_words(text, fold_case=True)
    return np.unique(hasher(words, min(width, words.count(b" ") + 1))) if words else np.zeros(0, np.uint64)


class PrefixTree:
    """Sets of ordered shingles, stored so that sets with a common beginning share it."""

    def __init__(self, sets: list[np.ndarray], depth: int = 0, names: list[int] | None = None):
        names = list(range(len(sets))) if names is None else names
        first, upto = sets[names[0]], min(len(sets[n]) for n in names)
        self.shortest, self.longest = upto, max(len(sets[n]) for n in names)
        for n in names[1:]:
            differs = np.flatnonzero(sets[n][depth:upto] != first[depth:upto])
            upto = depth + int(differs[0]) if len(differs) else upto
        self.shared, self.depth = first[depth:upto], upto
        self.ending = [n for n in names if len(sets[n]) == upto]
        branches: dict[int, list[int]] = {}
        for n in names:
            if len(sets[n]) > upto:
                branches.setdefault(int(sets[n][upto]), []).append(n)
        self.names = np.array(names)
        self.branches = [PrefixTree(sets, upto, b) if len(b) > 1 else Leaf(sets[b[0]], upto, b[0]) for b in branches.values()]

    def walk(self, own: np.ndarray, wanted: np.ndarray, found: int = 0) -> Iterator[tuple[int, int]]:
        """Number of each wanted set that may be similar to own, with its overlap."""
        if not wanted[self.names].any():
            return
        found += overlap(own, self.shared)
        left = len(own) - (int(np.searchsorted(own, self.shared[-1], "right")) if len(self.shared) else 0)
        if similar(found + min(self.longest - self.depth, left), len(own), self.shortest):
            yield from ((n, found) for n in self.ending if wanted[n])
            for branch in self.branches:
                yield from branch.walk(own, wanted, found)


class Leaf:
    """The rest of a single set."""

    def __init__(self, grams: np.ndarray, depth: int, name: int):
        self.rest, self.name = grams[depth:], name

    def walk(self, own: np.ndarray, wanted: np.ndarray, found: int) -> Iterator[tuple[int, int]]:
        if wanted[self.name]:
            yield self.name, found + overlap(own, self.rest)


def overlap(own: np.ndarray, part: np.ndarray) -> int:
    return int((own[np.minimum(np.searchsorted(own, part), len(own) - 1)] == part).sum()) if len(part) else 0


def similar(shared: int, a: int, b: int) -> bool:
    """Whether sets of a and b shingles with that many shared ones reach the limit."""
    return 100 * shared >= PERCENT * (a + b - shared)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = RunHasher()
    for batch in batches:
        sizes, sums, mixes = [], [], []
        for text in batch.column(1).to_pylist():
            grams = shingles(hasher, text)
            sizes.append(len(grams))
            sums.append(int(grams.sum(dtype=np.uint64).view(np.int64)))
            mixes.append(int(mix(grams ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *(pa.array(c, pa.int64()) for c in (sizes, sums, mixes))],
                                         ["row_key", "id", "n_shingles", "sum", "mix"])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (row_key, text) packed into rows of many texts, each under a number of its own."""
    chunk, keys, texts, size = TaskContext.get().partitionId() << 32, [], [], 0

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([chunk], pa.int64()), pa.array([keys], pa.list_(pa.int64())), pa.array([texts], pa.list_(pa.string()))],
                                          ["chunk", "keys", "texts"])

    for batch in batches:
        for key, text in zip(*(c.to_pylist() for c in batch.columns)):
            keys.append(key)
            texts.append(text)
            size += len(text)
            if size >= CHUNK_TEXT:
                yield packed()
                chunk, keys, texts, size = chunk + 1, [], [], 0
    if keys:
        yield packed()


def chunk_codes(hasher: RunHasher, texts: list[str], slices: int) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Size of each text's set, the shingles of all sets, and np.unique of their codes.

    A code is the shingle's slice and its lower half.  Rarely do two shingles share a code; then
    both count as more frequent than they are, in all texts alike.
    """
    sets = [shingles(hasher, t) for t in texts]
    flat = np.concatenate(sets)
    codes = ((flat >> np.uint64(32)) % np.uint64(slices) << np.uint64(32)) | (flat & np.uint64(2**32 - 1))
    return np.array([len(s) for s in sets]), flat, np.unique(codes, return_inverse=True, return_counts=True)


def _deal_codes(slices: int):
    """Task code that sends the codes of each chunk to their slices, each with its number of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RunHasher()
        for batch in batches:
            for chunk, texts in zip(batch.column("chunk").to_pylist(), batch.column("texts")):
                codes, _, counts = chunk_codes(hasher, texts.as_py(), slices)[2]
                part = (codes >> np.uint64(32)).astype(np.int32)
                cuts = np.flatnonzero(np.diff(part)) + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[np.concatenate(([0], cuts))]), pa.array([chunk] * (len(cuts) + 1), pa.int64()),
                     *(pa.array([c.tobytes() for c in np.split(column.astype(np.uint32), cuts)], pa.binary()) for column in (codes, counts))],
                    ["slice", "chunk", "codes", "counts"])

    return run


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of each row replaced by those of the whole corpus, from rows in order of slice."""
    def summed(part: int, chunks: list[int], codes: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        same = np.unique(np.concatenate(codes), return_inverse=True)[1]
        total = np.minimum(np.bincount(same, np.concatenate(counts)), 2**32 - 1).astype(np.uint32)[same]
        held = np.split(total, np.cumsum([len(c) for c in codes])[:-1])
        return pa.RecordBatch.from_arrays([pa.array([part] * len(chunks), pa.int32()), pa.array(chunks, pa.int64()), pa.array([h.tobytes() for h in held], pa.binary())],
                                          ["slice", "chunk", "held"])

    part, rows = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if rows and row[0] != part:
                yield summed(part, *zip(*rows))
                rows = []
            part = row[0]
            rows.append((row[1], np.frombuffer(row[2], np.uint32), np.frombuffer(row[3], np.uint32)))
    if rows:
        yield summed(part, *zip(*rows))


def _route(slices: int):
    """Task code that gives the routes of each set: what it shares with others of its rarest shingles.

    A partner holds at least PERCENT of the set, so it can't lack more than the rest, and one more
    shingle makes sure that the rarest common one is among them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RunHasher()
        for batch in batches:
            for keys, texts, counts in zip(*(batch.column(n) for n in ("keys", "texts", "counts"))):
                sizes, flat, (_, same, _) = chunk_codes(hasher, texts.as_py(), slices)
                held = np.concatenate([np.frombuffer(c["held"], np.uint32) for c in sorted(counts.as_py(), key=lambda c: c["slice"])])[same]
                owner = np.repeat(np.arange(len(sizes)), sizes)
                order = np.lexsort((flat, held, owner))
                place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                spare = sizes + (-PERCENT * sizes // 100)
                chosen = order[(place <= spare[owner]) & (held[order] > 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(flat[chosen].view(np.int64)), pa.array(np.array(keys.as_py(), np.int64)[owner[chosen]]), pa.array(sizes[owner[chosen]])],
                    ["route", "class", "n"])

    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = RunHasher()
    for batch in batches:
        grams = [shingles(hasher, t).tobytes() for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(grams, pa.binary())], ["row_key", "grams"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the documents a and their candidates b, from rows (a, tree, b, grams) in this order.

    The row where b is null holds the set of a itself and comes first.
    """
    def linked(a: int, own: np.ndarray, names: list[int], sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        found = PrefixTree(sets).walk(own, np.ones(len(sets), bool))
        return ((a, names[n]) for n, shared in found if similar(shared, len(own), len(sets[n])))

    group, own, names, sets = None, None, [], []
    for batch in batches:
        found = []
        for a, tree, b, grams in zip(*(c.to_pylist() for c in batch.columns)):
            if (a, tree) != group:
                if sets:
                    found += linked(group[0], own, names, sets)
                group, names, sets = (a, tree), [], []
            if b is None:
                own = np.frombuffer(grams, np.uint64)
            else:
                names.append(b)
                sets.append(np.frombuffer(grams, np.uint64))
        yield _links(found)
    if sets:
        yield _links(list(linked(group[0], own, names, sets)))


def tile_links(names: list[int], parts: list[int], blocks: list[int], earlier: list[list[int]], sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a tile, where sets of the same part are connected already.

    In a tile of two blocks, only sets of different blocks are compared.  Sets that share one of their
    earlier routes were compared there.  Trees hold all sets but
    those of the largest part, and every set walks down the trees.
    """
    parts, blocks, sizes = np.unique(parts, return_inverse=True)[1], np.array(blocks), np.array([len(s) for s in sets])
    inside = parts != np.bincount(parts).argmax()
    stored_sets = sorted(np.flatnonzero(inside).tolist(), key=lambda n: sets[n][:4].tolist())
    trees = [PrefixTree(sets, 0, stored_sets[i:i + TREE_SETS]) for i in range(0, len(stored_sets), TREE_SETS)]
    owner, met = np.repeat(np.arange(len(sets)), [len(e) for e in earlier]), np.unique(np.concatenate([np.array(e, np.int64) for e in earlier]), return_inverse=True)[1]
    ends, own_route = np.cumsum([0] + [len(e) for e in earlier]), np.zeros(len(met), bool)
    two, place, found = len(np.unique(blocks)) > 1, np.arange(len(sets)), []
    for i, own in enumerate(sets):
        wanted = inside & (parts != parts[i]) & (100 * np.minimum(sizes, sizes[i]) >= PERCENT * np.maximum(sizes, sizes[i]))
        if inside[i]:
            wanted &= place < i
        if two:
            wanted &= blocks != blocks[i]
        if not wanted.any():
            continue
        own_route[met[ends[i]:ends[i + 1]]] = True
        wanted[owner[own_route[met]]] = False
        own_route[met[ends[i]:ends[i + 1]]] = False
        for tree in trees:
            for n, shared in tree.walk(own, wanted):
                if wanted[n] and similar(shared, sizes[i], sizes[n]):
                    found.append((names[n], names[i]))
                    wanted[parts == parts[n]] = False
                    parts[parts == parts[n]] = parts[i]
    return found


def _join_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """tile_links of each tile, from rows (tile, class, part, block, earlier, grams) in order of tile."""
    tile, rows = None, []
    for batch in batches:
        found = []
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if rows and row[0] != tile:
                found += tile_links(*map(list, zip(*rows)))
                rows = []
            tile = row[0]
            rows.append((*row[1:5], np.frombuffer(row[5], np.uint64)))
        yield _links(found)
    if rows:
        yield _links(tile_links(*map(list, zip(*rows))))


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])


def shingle_sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """row_key and grams of the texts(row_key, text) whose key is wanted."""
    return stored(checked_join(texts.select("row_key", "text"), wanted, "row_key", "left_semi").mapInArrow(_sets, "row_key long, grams binary")
                  .dropDuplicates(["row_key"]), "shingle_sets")


def find_routes(texts: DataFrame, shingle_count: int) -> DataFrame:
    """route, class and n (size of the set) for each set of texts(row_key, text) and each of its routes.

    Texts are worked on in chunks.  The codes of a chunk are counted slice by slice over the whole
    corpus, and the counts come back in the order in which the chunk's codes were sent.  A shingle
    that is everywhere is one code for each chunk.
    """
    slices = max(LEAST_SLICES, -(-shingle_count // SLICE_SHINGLES))
    chunks = stored(texts.mapInArrow(_chunks, "chunk long, keys array<long>, texts array<string>"), "text_chunks")
    codes = chunks.select("chunk", "texts").mapInArrow(_deal_codes(slices), "slice int, chunk long, codes binary, counts binary")
    counts = (codes.repartitionById(slices, "slice").sortWithinPartitions("slice").mapInArrow(_count_texts, "slice int, chunk long, held binary")
              .groupBy("chunk").agg(F.collect_list(F.struct("slice", "held")).alias("counts")))
    return stored(chunks.join(counts, "chunk").select("keys", "texts", "counts").mapInArrow(_route(slices), "route long, class long, n long").distinct(), "routes")


def verified_links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The distinct pairs(a, b) that are similar, by the texts(row_key, text) of both.

    Candidates of one document are dealt out to trees of about TREE_SETS sets, so a document with
    many of them doesn't end up in one task.
    """
    pairs = stored(pairs, "pairs")
    sets = shingle_sets(texts, pairs.select(F.col("a").alias("row_key")).union(pairs.select("b")).distinct())
    trees = pairs.groupBy("a").agg(F.ceil(F.count("*") / TREE_SETS).cast("int").alias("trees"))
    dealt = pairs.join(trees, "a").select("a", F.pmod(F.xxhash64("b"), F.col("trees")).cast("int").alias("tree"), "b", F.col("b").alias("row_key"))
    own = trees.select("a", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)).alias("tree"), F.lit(None).cast("long").alias("b"),
                       F.col("a").alias("row_key"))
    return stored(dealt.union(own).join(sets, "row_key").select("a", "tree", "b", "grams").repartition("a", "tree")
                  .sortWithinPartitions("a", "tree", F.col("b").asc_nulls_first()).mapInArrow(_verify, "a long, b long"), "links")


def links_across(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links that connect similar sets of different parts, from members(route, class, part, n).

    A busy route is cut into blocks, and each two blocks meet in a tile of their own.
    """
    mixed = members.groupBy("route").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("sets"), F.sum("n").alias("shingles")) \
        .where("low <> high").select("route", F.greatest(F.ceil(F.col("sets") / TILE), F.ceil(F.col("shingles") / TILE_SHINGLES)).cast("int").alias("blocks"))
    apart = stored(members.join(mixed, "route").withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")), "apart")
    routes = apart.groupBy("class").agg(F.collect_list("route").alias("routes"))
    sets = shingle_sets(texts, routes.select(F.col("class").alias("row_key"))).join(routes.withColumnRenamed("class", "row_key"), "row_key")
    tiles = apart.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select(F.xxhash64("route", F.least("block", "with"), F.greatest("block", "with")).alias("tile"), "route", "class", "part", "block")
    return stored(tiles.join(sets, F.col("class") == F.col("row_key"))
                  .select("tile", "class", "part", "block", F.filter("routes", lambda r: r < F.col("route")).alias("earlier"), "grams")
                  .repartition("tile").sortWithinPartitions("tile").mapInArrow(_join_tiles, "a long, b long").distinct(), "links")


def group_similar(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, n_shingles and component_id (the smallest key that links reach) of every row.

    Words are runs without ASCII white space, A-Z in lower case.  A text of fewer than five words is
    one shingle; null and empty texts have none and are linked with nothing.  Each row is a document,
    also if its key repeats.  A null key is larger than all others, so component_id is null only
    where nothing but rows with null keys is linked.
    """
    def real(column: str, name: str) -> Column:
        return F.when(F.col(column) != NO_ID, F.col(column)).alias(name)

    return _groups(docs, key, text).select(real("id", key), "n_shingles", real("first.id", "component_id"))


def keep_one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """docs with only the row of the smallest key from each group of similar texts.

    Texts without words are no group and stay, but of rows that repeat key and text one stays.
    """
    firsts = _groups(docs, key, text).select(F.col("first.row_key").alias("group_row")).distinct()
    marked = docs.withColumn("group_row", F.xxhash64(F.col(key), F.col(text)))
    return marked.join(firsts, "group_row", "left_semi").dropDuplicates(["group_row"]).drop("group_row")


def _groups(docs: DataFrame, key: str, text: str) -> DataFrame:
    """id, row_key, n_shingles and first (id and row_key of the group's first row) of every row."""
    texts = docs.select(F.xxhash64(F.col(key), F.col(text)).alias("row_key"), F.col(text).alias("text"),
                        F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("id"))
    known = stored(texts.mapInArrow(_describe, "row_key long, id long, n_shingles long, sum long, mix long"), "shingle_facts")

    # Equal sets are one class, named after the row with its smallest key.
    same = ["n_shingles", "sum", "mix"]
    firsts = known.where("n_shingles > 0").groupBy(*same).agg(F.min(F.struct("id", "row_key")).alias("first"))
    classes = stored(firsts.select(*same, F.col("first.id").alias("smallest"), F.col("first.row_key").alias("class")), "shingle_classes")
    distinct = checked_join(texts.select("row_key", "text"), classes.select(F.col("class").alias("row_key")), "row_key", "left_semi")
    routes = find_routes(distinct, classes.agg(F.sum("n_shingles")).first()[0] or 0)

    # Routes of the same sets count as one, with their number as its weight.
    met = (routes.groupBy("route").agg(F.count("*").alias("sets"), F.bit_xor(F.xxhash64("class")).alias("who"), F.min("class").alias("hub"))
           .where("sets > 1").groupBy("sets", "who", "hub").agg(F.min("route").alias("route"), F.count("*").alias("weight")))
    together = stored(routes.join(met.select("route", "hub", "weight"), "route"), "shared_routes")
    best = (together.where("class <> hub").groupBy("class", "hub").agg(F.sum("weight").alias("weight")).groupBy("class")
            .agg(F.max(F.struct("weight", "hub")).alias("best")))
    links = verified_links(best.select(F.col("best.hub").alias("a"), F.col("class").alias("b")), texts)
    labels = connected_components(links)
    members = together.join(labels, F.col("class") == F.col("id"), "left").select("route", "class", F.coalesce("component", "class").alias("part"), "n")
    more = links_across(members, texts)
    if not more.isEmpty():
        labels = connected_components(links.union(more))

    grouped = classes.join(labels, F.col("class") == F.col("id"), "left").withColumn("part", F.coalesce("component", "class"))
    firsts = grouped.groupBy("part").agg(F.min(F.struct(F.col("smallest").alias("id"), F.col("class").alias("row_key"))).alias("first"))
    return (known.select("id", "row_key", *same).join(grouped.join(firsts, "part").select(*same, "first"), same, "left")
            .select("id", "row_key", "n_shingles", F.coalesce("first", F.struct("id", "row_key")).alias("first")))
