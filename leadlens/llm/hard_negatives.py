"""Hard negatives for contrastive training, from exact integer inner products.

Vectors are scaled to whole numbers.  The rows to search are biased to be non-negative
and several of them are packed into one wide number per component, each in a field of
bits of its own.  One multiplication by an anchor's component thus serves them all, and
the fields of the sum are their exact products.  Wide numbers are the 53-bit whole
numbers of a double, so that a matrix product computes them.

Anchors meet all rows block by block: a task holds one block of each at a time and
returns only every anchor's best rows in that block.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.llm.tables import written

BLOCK_ROWS = 32_768
CHUNK_ROWS = 1_024
CELLS = 4 << 20  # products held at once
LARGEST = 1 << 24
FOUND = "anchor_id long, positive_id long, positive_score long, other_id long, score long"


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of the integer rows of two matrices, ``len(anchors)`` x ``len(rows)``."""
    low_a, low_r = int(anchors.min(initial=0)), int(rows.min(initial=0))
    a, r = anchors - low_a, rows - low_r
    bits = max(1, (int(a.max(initial=0)) * int(r.max(initial=0)) * a.shape[1]).bit_length())
    number, room = (np.float64, 53) if bits <= 53 else (np.int64, 63)
    fields = max(1, room // bits)
    step = -(-len(r) // fields)
    wide = np.zeros((step, r.shape[1]), number)
    for j in range(fields):
        part = r[j * step:(j + 1) * step]
        wide[:len(part)] += part.astype(number) * number(1 << bits * j)
    sums = (a.astype(number) @ wide.T).astype(np.int64)
    unpacked = np.concatenate([sums >> bits * j & (1 << bits) - 1 for j in range(fields)], axis=1)[:, :len(r)]
    return unpacked + low_a * r.sum(axis=1) + (low_r * a.sum(axis=1) + low_a * low_r * a.shape[1])[:, None]


def _matrix(column: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Scaled whole components, short vectors filled with 0, and which rows are finite throughout."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    inside = np.arange(sizes.max(initial=0)) < sizes[:, None]
    full = np.zeros(inside.shape)
    full[inside] = values
    finite = np.isfinite(full).all(axis=1)
    full[~finite] = 0
    return np.clip(np.floor(full * scale), -LARGEST, LARGEST).astype(np.int64), finite


def _blocks(rows: DataFrame, most: int, scale: int) -> tuple[DataFrame, int]:
    """``rows(id, label, vector, positives)`` as packed blocks of about ``most`` rows, and their number."""
    spark = rows.sparkSession
    n = rows.count()
    blocks = max(1, -(-n // most), min(spark.sparkContext.defaultParallelism, n // CHUNK_ROWS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            values, finite = _matrix(batch.column("vector"), scale)
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False)[finite] for c in ("id", "label"))
            positives = [p for p, keep in zip(batch.column("positives").to_pylist(), finite) if keep]
            parts.append((ids, labels, values[finite], positives))
        if parts:
            width = max(v.shape[1] for _, _, v, _ in parts)
            ids, labels = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
            values = np.concatenate([np.pad(v, ((0, 0), (0, width - v.shape[1]))) for _, _, v, _ in parts])
            order = np.argsort(ids)
            if np.abs(values).max(initial=0) < 1 << 15:
                values = values.astype(np.int16)
            positives = [p for part in parts for p in part[3]]
            block = pickle.dumps((ids[order], labels[order], values[order], [positives[i] for i in order]))
            yield pa.RecordBatch.from_pydict({"number": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                              "block": pa.array([block], pa.large_binary())})

    packed = rows.repartition(blocks).mapInArrow(pack, "number int, block binary")
    return written(packed, "vector-blocks"), blocks


def _ordered(scores: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Columns and scores of the chosen cells, best first within each row, and where the rows begin."""
    row, column = np.nonzero(chosen)
    found = scores[row, column]
    order = np.lexsort((column, -found, row))
    return column[order], found[order], np.searchsorted(row, np.arange(len(scores) + 1))


def _positives(anchors: tuple, rows: tuple, most: int) -> Iterator[tuple]:
    """Every anchor's best rows of its own label in one block."""
    ids, labels, values, _ = anchors
    for label in np.intersect1d(labels, rows[1]):
        here, there = np.flatnonzero(labels == label), np.flatnonzero(rows[1] == label)
        step = max(1, CELLS // len(there))
        for some in (here[i:i + step] for i in range(0, len(here), step)):
            scores = packed_products(values[some], rows[2][there])
            other = rows[0][there] != ids[some][:, None]
            if len(there) > most + 1:  # one more than wanted, as the anchor may be among them
                other &= scores >= np.partition(scores, -most - 1, axis=1)[:, -most - 1, None]
            column, found, starts = _ordered(scores, other)
            at = starts[:-1, None] + np.arange(most)
            row, place = np.nonzero(at < starts[1:, None])
            at = at[row, place]
            yield ids[some][row], np.full(len(at), -1), np.zeros(len(at), np.int64), rows[0][there][column[at]], found[at]


def _negatives(anchors: tuple, rows: tuple, most: int, least: int, highest: int) -> Iterator[tuple]:
    """The best rows of other labels within the range that each positive of an anchor sets, in one block."""
    ids, labels, values, positives = anchors
    step = max(1, CELLS // max(1, len(rows[0])))
    for first in range(0, len(ids), step):
        some = slice(first, first + step)
        scores = packed_products(values[some], rows[2])
        other = rows[1] != labels[some][:, None]
        for k in range(max(map(len, positives[some]), default=0)):
            having = np.array([i for i, p in enumerate(positives[some]) if len(p) > k])
            positive = np.array([positives[some][i][k]["id"] for i in having])
            score = [positives[some][i][k]["score"] for i in having]
            low = np.array([-(-least * s // 100) for s in score])[:, None]
            high = np.array([highest * s // 100 for s in score])[:, None]
            held = scores[having]
            column, found, starts = _ordered(held, other[having] & (held >= low) & (held <= high))
            at = starts[:-1, None] + np.arange(most)
            row, place = np.nonzero(at < starts[1:, None])
            at = at[row, place]
            yield ids[some][having][row], positive[row], np.array(score)[row], rows[0][column[at]], found[at]


def _search(chunks: DataFrame, blocks: DataFrame, n: int, find: Callable[[tuple, tuple], Iterator[tuple]]) -> DataFrame:
    """``find`` applied to every chunk of anchors with every one of the ``n`` blocks of rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in FOUND.split(", ")]
        for batch in batches:
            for chunk, block in zip(*batch.columns):
                anchors, rows = pickle.loads(chunk.as_buffer()), pickle.loads(block.as_buffer())
                width = max(anchors[2].shape[1], rows[2].shape[1])
                anchors, rows = ((i, l, np.pad(v.astype(np.int64), ((0, 0), (0, width - v.shape[1]))), p)
                                 for i, l, v, p in (anchors, rows))
                for columns in find(anchors, rows):
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    everywhere = chunks.select(F.col("block").alias("chunk"), F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("number"))
    return everywhere.join(blocks, "number").select("chunk", "block").mapInArrow(run, FOUND)


def hard_negatives(vectors: DataFrame, anchor: Column, id: str = "vec_id", vector: str = "embedding",
                   label: str = "label", positives: int = 5, negatives: int = 10, least: int = 30,
                   highest: int = 90, scale: int = 256) -> DataFrame:
    """The highest-scoring rows of other labels that score clearly less than an anchor's positives.

    A component ``x`` counts as ``floor(scale * x)``, and a score is the inner product of
    two rows.  Rows for which ``anchor`` holds are anchors.  An anchor's positives are the
    ``positives`` best other rows of its label.  For each, the ``negatives`` best rows of other
    labels are returned whose score is ``least`` to ``highest`` percent of the positive's.
    Higher scores come first, equal ones by smaller id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``,
    with fewer rows where fewer exist and none for an empty table.  Rows with a null id,
    label, vector or component take no part, nor do those with a component that is not
    finite.  Of rows that share an id one counts, the least by label and vector.  Vectors of
    different lengths are compared over the components that both have.  Scaled components are
    held within 2**24.  ``id`` and ``label`` must be whole numbers; other columns are ignored.
    """
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                          F.col(vector).alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor")).dropna()
    if rows.select(F.count("*") > F.count_distinct("id")).first()[0]:
        rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("r")).select("id", "r.*")
    none = F.lit(None).cast("array<struct<id:long,score:long>>").alias("positives")
    blocks, n = _blocks(rows.select("id", "label", "vector", none), BLOCK_ROWS, scale)
    anchors = rows.where("anchor").select("id", "label", "vector")

    chunks, _ = _blocks(anchors.select("*", none), CHUNK_ROWS, scale)
    order = [F.desc("score"), F.asc("other_id")]
    best = (_search(chunks, blocks, n, lambda a, r: _positives(a, r, positives))
            .withColumn("place", F.row_number().over(Window.partitionBy("anchor_id").orderBy(*order)))
            .where(F.col("place") <= positives)
            .groupBy(F.col("anchor_id").alias("id"))
            .agg(F.collect_list(F.struct(F.col("other_id").alias("id"), "score")).alias("positives")))

    chunks, _ = _blocks(written(anchors.join(best, "id"), "anchors"), CHUNK_ROWS, scale)
    ranks = Window.partitionBy("anchor_id", "positive_id").orderBy(*order)
    return (_search(chunks, blocks, n, lambda a, r: _negatives(a, r, negatives, least, highest))
            .withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
