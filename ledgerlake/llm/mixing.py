"""Mix sources to target weights by repeating each document a Poisson-distributed number of times.

A source's target share of the text, over its present share, is the mean number of copies of its
documents.  A hash of document and seed picks the quantile, so a rerun gives the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored
from ledgerlake.session import checked_join

# A larger mean is drawn as the sum of several Poisson draws of at most this mean.
PART_MEAN = 16.0
TABLE_LENGTH = 80


def poisson_table(mean: Column) -> Column:
    """Cumulative chances of 0, 1, 2, ... copies for a mean of up to PART_MEAN."""
    start = F.struct(F.exp(-mean).alias("chance"), F.array(F.exp(-mean)).alias("sums"))

    def step(so_far: Column, k: Column) -> Column:
        chance = so_far["chance"] * mean / k
        return F.struct(chance.alias("chance"), F.concat(so_far["sums"], F.array(F.element_at(so_far["sums"], -1) + chance)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(TABLE_LENGTH)), start, step, lambda done: done["sums"])


def even_draw(seed: int, *keys: Column) -> Column:
    """Number from 0 up to 1 that depends on seed and keys alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(float(1 << 53))


def tempered_weights(docs: DataFrame, exponent: float, source: str = "source", text: str = "text") -> DataFrame:
    """source and weight, in proportion to the source's characters to the power exponent."""
    return docs.groupBy(F.col(source).alias("source")) \
        .agg(F.pow(F.sum(F.length(F.coalesce(F.col(text), F.lit("")))).cast("double"), exponent).alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame, seed: int = 0, total: float = 1.0, key: str = "doc_id",
                source: str = "source", text: str = "text", to: str = "copy") -> DataFrame:
    """docs repeated towards weights(source, weight), in random order, with the number of each copy.

    The expected text is total times that of docs.  Each source is measured in characters over all
    its documents.  Sources without a weight, or of weight 0 or less, are left out; a null source is
    a source of its own.  Rows that repeat key and text get the same number of copies.  A column
    named like the new one is replaced.
    """
    sizes = stored(docs.groupBy(F.col(source).alias("mix_source"))
                   .agg(F.sum(F.length(F.coalesce(F.col(text), F.lit("")))).cast("double").alias("mix_size")), "source_sizes")
    wanted = weights.where("weight > 0").groupBy(F.col("source").alias("mix_wanted")).agg(F.sum("weight").alias("mix_weight"))
    shares = stored(sizes.join(wanted, F.col("mix_source").eqNullSafe(F.col("mix_wanted"))), "source_shares")
    all_text = sizes.agg(F.sum("mix_size")).first()[0] or 0.0
    all_weights = shares.agg(F.sum("mix_weight")).first()[0] or 1.0
    mean = F.when(F.col("mix_size") > 0, F.col("mix_weight") * (total * all_text / all_weights) / F.col("mix_size")).otherwise(1.0)
    rates = (shares.withColumn("mix_mean", mean)
             .withColumn("mix_parts", F.ceil(F.col("mix_mean") / PART_MEAN).cast("int"))
             .withColumn("mix_table", poisson_table(F.col("mix_mean") / F.col("mix_parts")))
             .select("mix_source", "mix_parts", "mix_table"))

    one = [F.col("mix_key"), F.col("mix_text")]
    draws = F.transform(F.sequence(F.lit(1), F.col("mix_parts")), lambda part: even_draw(seed, *one, part))
    copies = F.aggregate("mix_draws", F.lit(0), lambda done, draw: done + F.size(F.filter("mix_table", lambda chance: chance <= draw)))
    packed = docs.select(F.struct(*(c for c in docs.columns if c != to)).alias("mix_row"), F.col(source).alias("mix_of"),
                         F.col(key).alias("mix_key"), F.xxhash64(F.col(text)).alias("mix_text"))
    numbered = (checked_join(packed, rates, F.col("mix_of").eqNullSafe(F.col("mix_source")))
                .withColumn("mix_draws", draws).withColumn("mix_copies", copies).where("mix_copies > 0")
                .withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies")))))
    place = F.xxhash64(F.lit(seed + 1), *one, F.col("mix_copy"))
    return numbered.select("mix_row", "mix_copy", place.alias("mix_place")).repartition(F.col("mix_place")) \
        .sortWithinPartitions("mix_place").select("mix_row.*", F.col("mix_copy").alias(to))
