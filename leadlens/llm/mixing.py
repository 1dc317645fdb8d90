"""Mixing sources to target weights with a limit on repetition.

Every source gets a share of the mixture by its weight.  No source may be read
more than ``epochs`` times: those that would be are clamped there, and what they
leave is shared out again by weight, until all targets are feasible.  A source's
target is then met by whole repetitions of all its documents and one more copy of
some: those first in a seeded hash order, up to the words still missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.llm.tables import documents, written

BUCKETS = 1 << 14


def water_filled(sizes: list[int], weights: list[float], total: float, epochs: float) -> list[float]:
    """Shares of ``total`` by weight, none above ``epochs`` times its size, the excess reshared.

    >>> water_filled([10, 100], [1, 1], 110, 3)
    [30.0, 80.0]
    """
    targets = [0.0] * len(sizes)
    open_, left = [i for i, n in enumerate(sizes) if n > 0], float(total)
    while open_:
        weight = sum(weights[i] for i in open_)
        over = [i for i in open_ if left * weights[i] / weight > epochs * sizes[i]]
        for i in over or open_:
            targets[i] = float(epochs * sizes[i]) if over else left * weights[i] / weight
        if not over:
            break
        left -= sum(targets[i] for i in over)
        open_ = [i for i in open_ if i not in over]
    return targets


def mixed_sources(rows: DataFrame, weights: tuple[float, ...] = (5, 2, 1), epochs: int = 3, seed: int = 17) -> DataFrame:
    """``rows`` (with ``source``, a long ``size`` and a row id ``key``) plus ``source_size, target, copies``.

    Sources in code-point order, null last, take ``weights`` in turn and share the
    sum of all sizes.  ``copies`` is how often the mixture reads the row, from 0 to
    ``epochs``; it depends on the seed, the keys and the sizes alone.  ``rows``
    should be stored, as it is read several times.  The number of distinct sources
    must fit the driver.  Columns named ``source_size``, ``target`` or ``copies`` are
    replaced, all others are kept.
    """
    kept = rows.drop("source_size", "target", "copies")
    rows = kept.select("source", "key", "size", F.struct(*kept.columns).alias("rest"))
    order = F.xxhash64(F.lit(seed), "key")
    placed = rows.withColumns({"order_": order, "bucket_": F.shiftrightunsigned(order, 50).cast("int")})
    sources = placed.groupBy("source").agg(F.sum("size").alias("n")).collect()
    sources.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    sizes = [r["n"] or 0 for r in sources]
    targets = water_filled(sizes, [weights[i % len(weights)] for i in range(len(sizes))], sum(sizes), epochs)
    plan = []
    for row, size, target in zip(sources, sizes, targets):
        whole = min(epochs, int(target // size)) if size else 1
        plan.append((row["source"], size, target, whole, target - whole * size))
    spark = rows.sparkSession
    plan = spark.createDataFrame(plan, "source_ string, source_size long, target double, whole int, missing double")
    # The running size by bucket finds the bucket in which a source's missing words are reached ...
    sums = placed.groupBy("source", "bucket_").agg(F.sum("size").alias("n"))
    running = F.sum("n").over(Window.partitionBy("source").orderBy("bucket_"))
    reached = (sums.withColumn("before", running - F.col("n")).join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("source_")))
               .where("before <= missing").groupBy("source_").agg(F.max(F.struct("bucket_", "before")).alias("last")))
    plan = plan.join(reached.withColumnRenamed("source_", "s"), F.col("source_").eqNullSafe(F.col("s")), "left").select(
        plan["*"], F.coalesce("last.bucket_", F.lit(-1)).alias("border"), F.coalesce("last.before", F.lit(0)).alias("before"))
    joined = placed.join(F.broadcast(written(plan, "mixture")), F.col("source").eqNullSafe(F.col("source_")))
    # ... and only that bucket's rows are put in order.
    at = F.col("bucket_") == F.col("border")
    inside = F.sum("size").over(Window.partitionBy("source").orderBy("order_", "key").rowsBetween(Window.unboundedPreceding, 0))
    half = F.col("before") + F.col("inside") - F.col("size") / 2
    border = joined.where(at).withColumn("inside", inside).withColumn("more", (half < F.col("missing")).cast("int")).drop("inside")
    rest = joined.where(~at).withColumn("more", (F.col("bucket_") < F.col("border")).cast("int"))
    return rest.unionByName(border).withColumn("copies", F.least(F.col("whole") + F.col("more"), F.lit(epochs))).select(
        "rest.*", "source_size", "target", "copies")


def word_count(text: str = "text"):
    """Words of a text column as a long; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a 5 : 2 : 1 mixture of the sources reads."""
    rows = written(documents(spark, root).select("doc_id", F.col("doc_id").alias("key"), "source", word_count().alias("size")), "sizes")
    return mixed_sources(rows).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
