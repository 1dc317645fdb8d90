"""Cutting a table into shards of near equal size by a distributed histogram sort.

Rows are ordered by a key and then a tie-breaker.  The shards' borders start as the
whole key range; each round counts the exact sizes below evenly spaced probes
inside every open range and keeps the slice in which the wanted size is reached,
until a border is within tolerance.  Borders fall between keys, so rows of one key
stay together; only a key larger than the tolerance is cut, by the tie-breaker.
Then the rows move once.  The driver holds a few numbers for each border.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.tables import documents, written

PROBES = 1 << 10
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
Border = tuple[int, int]


def _refine(rows: DataFrame, column: str, targets: dict[int, float], below: dict[int, int],
            tolerance: float, uneven: float) -> dict[int, tuple[int, float, int]]:
    """For each target, the value of ``column`` below which about that size lies: ``(value, error, size below)``.

    ``below`` holds what lies under the whole range.  A value may miss its target
    by more than ``tolerance`` only when a single value holds the difference; it then
    lies at the nearer end of that value if this misses by ``uneven`` at most, or else before it.
    """
    ranges = {t: (LOWEST, HIGHEST, below[t]) for t in targets}
    done: dict[int, tuple[int, float, int]] = {}
    while ranges:
        spans = {(low, high): max(1, -(-(high - low + 1) // PROBES)) for low, high, _ in ranges.values()}
        counts: dict = {}
        slices = F.array(*(F.when(F.col(column).between(low, high), F.struct(
            F.lit(low).alias("low"), F.lit(high).alias("high"),
            F.floor((F.col(column).cast("decimal(20)") - F.lit(low)) / F.lit(step)).cast("int").alias("slice")))
            for (low, high), step in spans.items()))
        for row in (rows.select("size", F.explode(F.array_compact(slices)).alias("at"))
                    .groupBy("at").agg(F.sum("size").alias("size")).collect()):
            counts.setdefault((row["at"]["low"], row["at"]["high"]), {})[row["at"]["slice"]] = row["size"]
        for t, (low, high, under) in list(ranges.items()):
            step, total = spans[low, high], under
            for slice_, size in sorted(counts.get((low, high), {}).items()):
                if total + size >= targets[t]:
                    break
                total += size
            else:
                slice_, size = PROBES, 0
            first = low + slice_ * step
            if slice_ == PROBES or targets[t] - total <= tolerance:
                done[t] = (min(first, HIGHEST), targets[t] - total, total)
            elif total + size - targets[t] <= tolerance and first + step <= HIGHEST:
                done[t] = (first + step, targets[t] - total - size, total + size)
            elif step == 1:
                after = total + size - targets[t]
                if after < min(targets[t] - total, uneven) and first < HIGHEST:
                    done[t] = (first + 1, -after, total + size)
                else:
                    done[t] = (first, targets[t] - total, total)
            else:
                ranges[t] = (first, min(first + step - 1, high), total)
                continue
            del ranges[t]
    return done


def shard_borders(rows: DataFrame, shards: int, tolerance: float = 0.02, uneven: float = 0.05) -> list[Border]:
    """``shards - 1`` borders ``(key, tie)`` of ``rows(key, tie, size)``; a shard's rows lie from one border up to the next.

    Each border is within ``tolerance`` of a mean shard's size if it can lie between
    two keys there, or else at the nearest end of a key within ``uneven``.  Only where a
    key is too large for that do its rows part, at a tie-breaker.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    allowed, most = tolerance * total / shards, uneven * total / shards
    targets = {s: total * s / shards for s in range(1, shards)}
    keys = _refine(rows, "key", targets, dict.fromkeys(targets, 0), allowed, most)
    borders = {s: (key, LOWEST) for s, (key, _, _) in keys.items()}
    for key in {key for key, error, _ in keys.values() if abs(error) > most}:
        inside = {s: targets[s] for s, (k, error, _) in keys.items() if k == key and abs(error) > most}
        ties = _refine(rows.where(F.col("key") == key), "tie", inside, {s: keys[s][2] for s in inside}, allowed, most)
        borders |= {s: (key, tie) for s, (tie, _, _) in ties.items()}
    return [borders[s] for s in sorted(borders)]


def shard_of(key: Column, tie: Column, borders: list[Border]) -> Column:
    """The shard that a row belongs to: how many borders lie at or below it."""
    return sum((((key > k) | ((key == k) & (tie >= t))).cast("int") for k, t in borders), F.lit(0))


def sharded(rows: DataFrame, shards: int = 16, tolerance: float = 0.02) -> DataFrame:
    """``rows`` (with longs ``key, tie, size``) plus ``shard`` and ``slot``, the place in the shard from 0 on.

    Shards hold near equal sums of ``size``, and rows of one key stay together unless
    they make up more than about a tenth of a shard.  Within a shard, rows are dealt in
    hashed order, so equal texts do not follow each other.  ``rows`` should be a
    stored table, as it is read several times.  Null keys and ties count as the
    lowest; columns named ``shard`` or ``slot`` are replaced, all others are kept.
    """
    lowest = F.lit(LOWEST)
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    plain = rows.select(F.coalesce("key", lowest).alias("key"), F.coalesce("tie", lowest).alias("tie"),
                        F.coalesce("size", F.lit(0)).alias("size"), F.struct(*kept).alias("rest"))
    borders = shard_borders(plain, shards, tolerance)
    buckets = 16 + rows.count() // (shards * 100_000)
    placed = plain.select("rest", "key", "tie", shard_of(F.col("key"), F.col("tie"), borders).alias("shard"),
                          F.pmod(F.xxhash64("tie", "key"), F.lit(buckets)).alias("bucket"))
    counts = placed.groupBy("shard", "bucket").count()
    before = counts.selectExpr("shard", "bucket", """sum(count) OVER (PARTITION BY shard ORDER BY bucket) - count AS before""")
    ranked = placed.selectExpr("*", "row_number() OVER (PARTITION BY shard, bucket ORDER BY key, tie) - 1 AS place")
    return ranked.join(before, ["shard", "bucket"]).select("rest.*", "shard", (F.col("before") + F.col("place")).alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes.

    Equal texts stay together unless they make up more than about a tenth of a shard.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(documents(spark, root).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("key"), F.col("doc_id").alias("tie")), "sizes")
    return sharded(rows).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                F.lit(None).cast("int").alias("grown_shard"))
