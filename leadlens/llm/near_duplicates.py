"""Near-duplicate documents: groups linked by the overlap of their word shingles.

1. Each text becomes its set of distinct ``shingle``-word hashes and a signature
   of 64 min-hashes cut to 16 bits.  Texts with equal sets form one class.
2. A multi-index Hamming join finds all classes whose signatures differ in at
   most ``D`` places: the signature is cut into chunks so that one of them has at
   most one difference, and each chunk is keyed once with each place left out.
   ``D`` is set so that two linked texts miss it once in 10,000 at most.
3. Classes that share a key, directly or through others, form a cluster.  Inside
   a cluster the full sets are compared, so every reported link is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.graph import components
from leadlens.llm.tables import documents, tasks, written
from leadlens.llm.words import Words, hashed_words, mixed

PLACES = 64
MISSES = 1e-4
BLOCK_SHINGLES = 2_000_000
COPIED_MEMBERS = 2_000_000  # 40 MB of ids and clusters
_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, (PLACES, 2), dtype=np.uint64) | np.uint64(1)


def most_differences(percent: int, places: int = PLACES, misses: float = MISSES) -> int:
    """The signature distance that a pair with ``percent`` % overlap exceeds with a chance of ``misses`` at most."""
    p, tail, d = 1 - percent / 100, 1.0, -1
    while tail > misses:
        d += 1
        tail -= math.comb(places, d) * p**d * (1 - p) ** (places - d)
    return d


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, by row, and where each row's begin."""
    hashes, at = words.windows(size)
    rows = words.row_of(at)
    counts = np.diff(words.bounds)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):  # the whole sequence is the only shingle
        whole = [mixed(np.array([hash((int(n), *words.hashes[a:a + n].tolist())) & (2**64 - 1)], np.uint64))[0]
                 for a, n in zip(words.bounds[short], counts[short])]
        hashes, rows = np.append(hashes, np.array(whole, np.uint64)), np.append(rows, short)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    hashes, rows = hashes[new], rows[new]
    return hashes, np.searchsorted(rows, np.arange(words.rows + 1))


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column("text"), lower=True):
                sets, bounds = shingle_sets(words, size)
                n = np.diff(bounds)
                full = np.flatnonzero(n)
                marks = np.zeros((words.rows, PLACES), np.uint16)
                ids = np.zeros((2, words.rows), np.uint64)
                if len(full):
                    for k, (a, b) in enumerate(_SEEDS):
                        low = np.minimum.reduceat((sets ^ b) * a, bounds[full])
                        marks[full, k] = (mixed(low) >> np.uint64(48)).astype(np.uint16)
                    ids[0, full] = np.add.reduceat(mixed(sets), bounds[full])
                    ids[1, full] = np.add.reduceat(mixed(sets ^ _SEEDS[0, 0]), bounds[full])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(words.first, words.rows), pa.array(n.astype(np.int64)),
                     *(pa.array(x.view(np.int64)) for x in ids), pa.array([m.tobytes() for m in marks], pa.binary())],
                    ["id", "n_shingles", "set_a", "set_b", "signature"])
    return run


def _keys(differences: int):
    chunks = np.array_split(np.arange(PLACES), differences // 2 + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            marks = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16)
            marks = marks.reshape(-1, PLACES).astype(np.uint64)
            keys = np.empty((len(marks), PLACES), np.uint64)
            for chunk in chunks:
                for left_out in chunk:
                    key = np.full(len(marks), left_out, np.uint64)
                    for place in chunk[chunk != left_out]:
                        key = mixed(key * _SEEDS[0, 1] + marks[:, place])
                    keys[:, left_out] = key
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)),
                 pa.array(np.repeat(batch.column("id").to_numpy(), PLACES))], ["key", "id"])
    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column("text"), lower=True):
                sets, bounds = shingle_sets(words, size)
                rows = slice(words.first, words.first + words.rows)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c)[rows] for c in ("id", "cluster", "blocks")),
                     pa.array([sets[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                    ["id", "cluster", "blocks", "shingles"])
    return run


def linked(sets: list[np.ndarray], percent: int, probes: np.ndarray | None = None) -> np.ndarray:
    """For each set, the first index of its component under ``percent`` % overlap.

    A few sets are compared with all others; then only those outside the largest
    component found are, since any link between two components has an end there.
    ``probes`` names the sets to compare instead.
    """
    n = len(sets)
    root = np.arange(n)
    sizes = np.fromiter(map(len, sets), np.int64, n)
    owner = np.repeat(np.arange(n), sizes)
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    _, begins, inverse, counts = np.unique(flat, return_index=True, return_inverse=True, return_counts=True)
    begins = np.cumsum(counts) - counts
    holders = owner[order]
    ends = np.cumsum(sizes)

    def compare(x: int) -> None:
        terms = inverse[ends[x] - sizes[x]:ends[x]]
        terms = terms[counts[terms] > 1]
        if not len(terms):
            return
        lengths = counts[terms]
        at = np.arange(lengths.sum()) + np.repeat(begins[terms] - (np.cumsum(lengths) - lengths), lengths)
        shared = np.bincount(holders[at], minlength=n)
        near = np.unique(root[np.flatnonzero(100 * shared >= percent * (sizes[x] + sizes - shared))])
        near = near[near != root[x]]
        if len(near):
            near = np.append(near, root[x])
            root[np.isin(root, near)] = near.min()

    if probes is not None:
        for x in probes:
            compare(x)
        return root
    for x in range(min(n, 8)):
        compare(x)
    largest = np.bincount(root).argmax()
    for x in range(min(n, 8), n):
        if root[x] != root[largest]:
            compare(x)
    return root


def _links(percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, rows in group.groupby("cluster", sort=False):
            rows = rows.sort_values(["probe", "id"], ascending=[False, True]).drop_duplicates("id")
            ids = rows["id"].to_numpy()
            probes = np.flatnonzero(rows["probe"].to_numpy()) if rows["probe"].any() else None
            root = linked([np.frombuffer(x, np.uint64) for x in rows["shingles"]], percent, probes)
            found.append(pd.DataFrame({"a": ids, "b": ids[root]}))
        return pd.concat(found)
    return run


def _text_links(size: int, percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        sets = []
        for words in hashed_words(pa.array(group["text"], pa.large_string()), lower=True):
            shingles, bounds = shingle_sets(words, size)
            sets += [shingles[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
        return _links(percent)(group.drop(columns="text").assign(shingles=sets, probe=False))
    return run


def _beside_texts(members: DataFrame) -> DataFrame:
    """``members`` for a join with whole texts: copied to every task while that moves less than the texts would.

    Beyond ``COPIED_MEMBERS`` rows both sides are shuffled instead.
    """
    return F.broadcast(members) if members.count() <= COPIED_MEMBERS else members


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text",
                    shingle: int = 5, percent: int = 80) -> DataFrame:
    """``id, n_shingles, component`` for every row of ``docs``.

    Two texts are linked when their sets of ``shingle``-word sequences (A-Z read
    as a-z; a shorter text is one sequence) share at least ``percent`` % of their
    union; ``component`` is the smallest id reachable over links, the row's own
    id included.  A text that is null or has no words is linked with nothing.
    ``id`` must be a long; a null id gets a null component and links with nothing;
    rows that repeat an id count as one document with several texts and share a
    component.  Other columns are ignored and may have any name.
    """
    source = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    sketches = written(source.mapInArrow(
        _sketch(shingle), "id long, n_shingles long, set_a long, set_b long, signature binary"), "sketches")
    known = sketches.where("n_shingles > 0 and id is not null")
    same = ["n_shingles", "set_a", "set_b"]
    classes = written(known.groupBy(*same).agg(F.min(F.struct("id", "signature")).alias("first"))
                      .select(*same, "first.*"), "classes")

    keys = classes.select("id", "signature").mapInArrow(_keys(most_differences(percent)), "key long, id long")
    shared = (keys.groupBy("key").agg(F.min("id").alias("b"), F.max("id").alias("last"))
              .where("b < last").select("key", "b"))
    clusters = components(keys.join(shared, "key").select(F.col("id").alias("a"), "b"))
    links = _exact_links(source, classes, clusters, shingle, percent)

    copies = known.join(classes.withColumnRenamed("id", "first"), same).select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = components(links.unionAll(copies))
    return (sketches.join(groups, sketches["id"] == groups["node"], "left")
            .select("id", "n_shingles", F.coalesce("root", "id").alias("component")))


def _exact_links(source: DataFrame, classes: DataFrame, clusters: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``(a, b)``: links that connect the same classes as all exact links do."""
    members = classes.join(clusters, classes["id"] == clusters["node"]).select("id", "n_shingles", F.col("root").alias("cluster"))
    members = written(members, "members")
    weights = members.groupBy("cluster").agg(F.sum("n_shingles").alias("weight")).select(
        "cluster", F.ceil(F.col("weight") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = written(members.join(weights, "cluster").select("id", "cluster", "blocks"), "placed-members")
    texts = source.where("id is not null").join(_beside_texts(members), "id")

    # Clusters that fit one task, many to a task; each larger one in blocks that share its first members.
    # Texts travel to the task that compares them: packed, they take less room than their sets.
    packs = 4 * tasks(source)
    small = texts.where("blocks <= 1").select(F.pmod(F.xxhash64("cluster"), F.lit(packs)).alias("pack"), "cluster", "id", "text")
    schema, columns = "a long, b long", ["pack", "cluster", "id", "shingles", "probe"]
    links = small.groupBy("pack").applyInPandas(_text_links(shingle, percent), schema)
    if members.where("blocks > 1").isEmpty():
        return links
    large = written(texts.where("blocks > 1").mapInArrow(
        _full_sets(shingle), "id long, cluster long, blocks int, shingles binary"), "sets")
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    pivots = large.groupBy("cluster").agg(F.min("id").alias("id"))
    everywhere = large.join(pivots, ["cluster", "id"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = large.withColumn("block", block).unionByName(everywhere)
    pack = F.xxhash64("cluster", "block")
    first = written(dealt.withColumns({"pack": pack, "probe": F.lit(False)}).select(columns)
                    .groupBy("pack").applyInPandas(_links(percent), schema), "block-links")
    # Any link still missing has an end outside the cluster's largest component: compare those with every block.
    found = components(first)
    placed = large.join(found, large["id"] == found["node"], "left").select(large["*"], F.coalesce("root", "id").alias("root"))
    largest = (placed.groupBy("cluster", "root").count().groupBy("cluster")
               .agg(F.max(F.struct("count", "root")).alias("top")).select("cluster", F.col("top.root").alias("top")))
    rest = placed.join(largest, "cluster").where("root != top").drop("root", "top").withColumn("part", block)
    parts = rest.select("cluster", "part").distinct()
    probes = rest.withColumns({"block": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)), "probe": F.lit(True)})
    against = large.withColumns({"block": block, "probe": F.lit(False)}).join(parts, "cluster")
    second = (probes.unionByName(against).withColumn("pack", F.xxhash64("cluster", "block", "part"))
              .select(columns).groupBy("pack").applyInPandas(_links(percent), schema))
    return links.unionAll(first).unionAll(second)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, 85 % overlap; the first of a group is kept."""
    return near_duplicates(documents(spark, root), shingle=3, percent=85).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"))
