"""Connected components of a table of links, by spreading the smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """id and component (the smallest id that its links reach) of every id in links(a, b).

    Each round takes the smallest label among an id's neighbours, then the label's own label, so
    long chains shrink quickly.  A round's labels are written to the shared folder, which keeps
    the plan short and survives lost executors.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
                    .select("id", F.least("id", "near").alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near"))
        spread = labels.join(near, F.col("id") == F.col("a")).select("id", F.least("component", "near").alias("next"), "component")
        own = labels.select(F.col("id").alias("label"), F.col("component").alias("label_of"))
        jumped = stored(spread.join(own, F.col("next") == F.col("label"), "left")
                        .select("id", F.least("next", F.coalesce("label_of", "next")).alias("next"), "component"), "labels")
        labels = jumped.select("id", F.col("next").alias("component"))
        if jumped.where("next <> component").isEmpty():
            return labels
