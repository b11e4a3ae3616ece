"""Merkle trees over a dataset's records: one root for each group, one over all, and a proof for every record.

A tree hashes every 8 neighbours into a parent until one node is left.  Records are dealt into aligned
blocks of 512, and a block keeps each level of its nodes as one string of digests of equal width.
Fixed-width substrings of a level give the inputs of its parents, and the parts on both sides of a node
are its siblings.  The nodes on top of the blocks form the next table of records, and so on up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored

FAN_OUT = 8
LEVELS = 3
BLOCK = FAN_OUT ** LEVELS
DIGEST = 64
PATH = "array<struct<left: string, right: string>>"


def record_digest(*values: Column) -> Column:
    """Digest of a record's values: each as its length in bytes, a colon and the value, or - if it is null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)), 256)


def numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """nodes(tree, ...) with at, their place in their tree by the given order, and total, the tree's nodes.

    Sorted ranges are counted one by one, so a large tree is never gathered in one task.
    """
    rows = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("serial", F.monotonically_increasing_id()).withColumn("part", F.shiftright("serial", 33)), "sorted_nodes")
    tree = Window.partitionBy("tree")
    counts = (rows.groupBy("tree", "part").agg(F.min("serial").alias("start"), F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(tree.orderBy("part")) - F.col("n")).withColumn("total", F.sum("n").over(tree)))
    return rows.join(counts, ["tree", "part"]).withColumn("at", F.col("serial") - F.col("start") + F.col("before")) \
        .drop("serial", "part", "start", "n", "before")


def parents(level: Column) -> Column:
    """The next level of a block: digests of every 8 neighbours; the last ones may be fewer."""
    width = FAN_OUT * DIGEST
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / width).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * width + 1, F.lit(width)), 256)), "").cast("binary")


def siblings(level: Column, at: Column) -> Column:
    """What stands left and right of a node among its parent's inputs."""
    own = at % FAN_OUT
    left = F.substring(level, (at - own) * DIGEST + 1, own * DIGEST)
    right = F.substring(level, (at + 1) * DIGEST + 1, (FAN_OUT - 1 - own) * DIGEST)
    return F.struct(left.cast("string").alias("left"), right.cast("string").alias("right"))


def climb(nodes: DataFrame, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """tree, item, digest and path of nodes(tree, at, total, digest, item), with what crown adds to the trees' tops.

    crown gets tree and digest of each tree's top and returns tree, path (what follows above) and more.
    """
    blocks = nodes.groupBy("tree", "total", F.floor(F.col("at") / BLOCK).alias("block")) \
        .agg(F.array_sort(F.collect_list(F.struct("at", "digest", "item"))).alias("members"))
    blocks = blocks.withColumn("level0", F.array_join(F.transform("members", lambda m: m["digest"]), "").cast("binary"))
    for n in range(LEVELS):
        blocks = blocks.withColumn(f"level{n + 1}", F.when(F.col("total") > FAN_OUT ** n, parents(F.col(f"level{n}"))).otherwise(F.col(f"level{n}")))
    blocks = stored(blocks, "digest_levels")

    tops = blocks.select("tree", F.col("block").alias("at"), F.ceil(F.col("total") / BLOCK).alias("total"),
                         F.col(f"level{LEVELS}").cast("string").alias("digest"), F.col("block").alias("item"))
    if tops.where("total > 1").isEmpty():
        above = crown(tops.select("tree", "digest")).withColumnRenamed("path", "above").withColumn("block", F.lit(0).cast("long"))
    else:
        above = climb(tops, crown).withColumnsRenamed({"path": "above", "item": "block"}).drop("digest")

    def path(at: Column) -> Column:
        steps = (F.when(F.col("total") > FAN_OUT ** n, siblings(F.col(f"level{n}"), F.floor(at / FAN_OUT ** n).cast("int"))) for n in range(LEVELS))
        return F.concat(F.array_compact(F.array(*steps)), F.col("above"))

    # Paths are made last, as they are longer than what they are made of.
    shown = F.transform("members", lambda m, at: F.struct(m["item"].alias("item"), m["digest"].alias("digest"), path(at).alias("path")))
    more = [c for c in above.columns if c not in ("tree", "block", "above")]
    return blocks.join(above, ["tree", "block"]).select("tree", *more, F.explode(shown).alias("node")).select("tree", "node.*", *more)


def no_path() -> Column:
    return F.array().cast(PATH)


def prove_records(records: DataFrame, group: str, key: str, digest: str) -> DataFrame:
    """records with subroot (of their group's tree), root (of the tree over all subroots) and path.

    In its group's tree a record stands by its key, null first, and records that repeat a key by their digest.
    Groups stand in the order of their names' bytes, null first.  A tree of one record is the record's
    digest.  path holds the siblings on the way to the root; fold_path follows it.  Columns named like
    the new ones are replaced.  An empty table has no root.
    """
    kept = [c for c in records.columns if c not in ("subroot", "root", "path")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    nodes = numbered(records.select(tree.alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"), F.struct(*kept).alias("item")), "key", "digest")

    def crown(subroots: DataFrame) -> DataFrame:
        one = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", F.struct(F.col("tree").alias("name")).alias("item"))
        top = climb(numbered(one, "name"), lambda root: root.select("tree", no_path().alias("path"), F.col("digest").alias("root")))
        return top.select(F.col("item.name").alias("tree"), F.col("digest").alias("subroot"), "root", "path")

    return climb(nodes.drop("key"), crown).select("item.*", "subroot", "root", "path")


def fold_path(digest: Column, path: Column) -> Column:
    """Root that follows from a record's digest and its path; the record is unchanged if it equals the known root."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """Digest of all siblings of a path, from the record up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
