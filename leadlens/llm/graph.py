"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``: the smallest node it reaches.

    Each round hangs the larger neighbours of every node on the smallest one
    and then the smaller ones likewise, so long chains shorten by a factor and
    a node with very many neighbours only ever meets them in a partial
    minimum and a splittable join.  Rows with a null end are no links.
    """
    links = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionAll(least.select("a", F.col("low").alias("b"))))
        after = written(small.where("a != b").distinct(), "links")
        # Every node hangs on one root, and no root hangs on another node.
        state = after.agg(F.count("*").alias("links"), F.countDistinct("a").alias("nodes")).first()
        hanging = after.join(after.select(F.col("a").alias("b")).distinct(), "b", "left_semi").isEmpty()
        links = after
        if state["links"] == state["nodes"] and hanging:
            break
    return (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
