"""Removing passages that already stand earlier in the corpus.

A passage is ``window`` consecutive words.  Hashing every window of a large
corpus would move several times its size, so a difference cover picks the
positions to hash: for any two places in two texts there is an offset below the
period at which both are covered.  Two equal windows therefore share a shorter
*anchor* that is hashed in both.  Only where an anchor is shared is the match
extended: the windows around it are hashed whole and traced to their first place.

Hashes meet in tasks by their value.  Before they travel, each batch settles its
own repeats and sends every hash once, so a passage that a third of all
documents share arrives once per batch, not once per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.tables import documents, tasks, written
from leadlens.llm.words import Words, hashed_words, mixed

# Perfect difference sets: every remainder is a difference of two members.
COVERS = {3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18), 57: (0, 1, 3, 13, 32, 36, 43, 52)}
MARKS = 2_000_000
PART_BYTES = 128 << 20  # text whose hashes meet in one task
PLACE = ["id", "key"]
PACKED = "part long, known boolean, hashes binary, ids binary, keys binary, places binary"
Marks = tuple[np.ndarray, np.ndarray]


def cover(window: int) -> tuple[int, tuple[int, ...]]:
    """Period and covered remainders for matches of ``window`` words; anchors keep a third of the window or more."""
    period = max((p for p in COVERS if 3 * p <= 2 * window + 2), default=1)
    return period, COVERS.get(period, (0,))


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each run ``bounds[i]:bounds[i + 1]`` of ``values`` as one binary value.

    All first bytes of a run come first, then all second ones and so on: in sorted or small
    numbers most of these are equal, and compression removes them.
    """
    size = values.itemsize
    data = np.ascontiguousarray(values).view(np.uint8).reshape(-1, size)
    planes = [data[a:b].T.tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
    return pa.array(planes, pa.binary())


def unpacked(column: pd.Series, kind: type) -> np.ndarray:
    """The numbers of some :func:`packed` runs, one run after the other."""
    size = np.dtype(kind).itemsize
    parts = [np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(size, -1).T).view(kind).ravel() for x in column]
    return np.concatenate([np.empty(0, kind), *parts])


def runs(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal rows of sorted ``columns`` begin, and the end."""
    n = len(columns[0])
    new = np.ones(n, bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.append(np.flatnonzero(new), n)


def _repeats(hashes: np.ndarray, ids: np.ndarray, keys: np.ndarray, places: np.ndarray, later: bool) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of repeated hashes' places (``later``: but for the first one), and of every hash's first place.

    Equal places, which repeated rows send, count once.
    """
    order = np.lexsort((places, keys, ids, hashes))
    order = order[runs(*(x[order] for x in (hashes, ids, keys, places)))[:-1]]
    begins = runs(hashes[order])
    counts = np.diff(begins)
    again = np.repeat(counts > 1, counts)
    if later:
        again[begins[:-1]] = False
    return order[again], order[begins[:-1]]


def _parcels(to: np.ndarray, known: bool, hashes: np.ndarray, ids: np.ndarray, keys: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """One row for every part in ``to``, holding what is sent there in the order of its documents."""
    order = np.lexsort((places, keys, ids, to))
    to = to[order]
    bounds = runs(to) if len(to) else np.zeros(1, np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(to[bounds[:-1]], pa.int64()), pa.array(np.full(len(bounds) - 1, known)),
         *(packed(x[order], bounds) if len(x) else pa.array([b""] * (len(bounds) - 1), pa.binary()) for x in (hashes, ids, keys, places))],
        ["part", "known", "hashes", "ids", "keys", "places"])


def _home(ids: np.ndarray, parts: int) -> np.ndarray:
    """The part where a document's places are gathered."""
    return (mixed(ids.view(np.uint64)) >> np.uint64(33)).astype(np.int64) % parts


def _send(marks: Callable[[Words, pa.RecordBatch], Marks], parts: int, later: bool):
    """Each hash once to its part; places already settled go straight to their document's."""
    def flush(rows: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        hashes, ids, keys, places = (np.concatenate(x) for x in zip(*rows))
        if not len(hashes):
            return
        settled, firsts = _repeats(hashes, ids, keys, places, later)
        yield _parcels(_home(ids[settled], parts), True, hashes[:0], ids[settled], keys[settled], places[settled])
        yield _parcels((hashes[firsts] >> np.uint64(33)).astype(np.int64) % parts, False, *(x[firsts] for x in (hashes, ids, keys, places)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, waiting = [], 0
        for batch in batches:
            ids, keys = batch.column("id").to_numpy(), batch.column("key").to_numpy()
            for words in hashed_words(batch.column("text")):
                hashes, at = marks(words, batch)
                row = words.row_of(at)
                rows.append((hashes, ids[words.first + row], keys[words.first + row], (at - words.bounds[row]).astype(np.int32)))
                waiting += len(hashes)
                if waiting >= MARKS:
                    yield from flush(rows)
                    rows, waiting = [], 0
        if rows:
            yield from flush(rows)
    return run


def _settle(parts: int, later: bool):
    """The places of hashes that other rows sent too, each for its document's part."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        if group["known"].iloc[0]:
            return group
        columns = [unpacked(group[c], t) for c, t in (("hashes", np.uint64), ("ids", np.int64), ("keys", np.int64), ("places", np.int32))]
        hashes, ids, keys, places = columns
        at = _repeats(hashes, ids, keys, places, later)[0]
        return _parcels(_home(ids[at], parts), True, hashes[:0], ids[at], keys[at], places[at]).to_pandas()
    return run


def _gathered(group: pd.DataFrame) -> pd.DataFrame:
    """One row for every document, with all its places."""
    ids, keys, places = (unpacked(group[c], t) for c, t in (("ids", np.int64), ("keys", np.int64), ("places", np.int32)))
    order = np.lexsort((places, keys, ids))
    ids, keys, places = ids[order], keys[order], places[order]
    bounds = runs(ids, keys) if len(ids) else np.zeros(1, np.int64)
    return pd.DataFrame({"id": ids[bounds[:-1]], "key": keys[bounds[:-1]],
                         "places": [places[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]})


def repeated(rows: DataFrame, marks: Callable[[Words, pa.RecordBatch], Marks], parts: int, later: bool) -> DataFrame:
    """``id, key, places``: word positions whose mark occurs elsewhere too (``later``: earlier)."""
    sent = rows.mapInArrow(_send(marks, parts, later), PACKED)
    met = sent.groupBy("known", "part").applyInPandas(_settle(parts, later), PACKED)
    return met.groupBy("part").applyInPandas(_gathered, "id long, key long, places binary")


def _anchors(window: int) -> Callable[[Words, pa.RecordBatch], Marks]:
    period, members = cover(window)
    covered = np.isin(np.arange(period), members)

    def marks(words: Words, _: pa.RecordBatch) -> Marks:
        hashes, at = words.windows(window - period + 1)
        take = covered[(at - words.bounds[words.row_of(at)]) % period]
        return hashes[take], at[take]
    return marks


def _marked(words: Words, batch: pa.RecordBatch, before: int, after: int) -> np.ndarray:
    """Words within ``before`` words ahead of and ``after`` words behind the first word of a place found."""
    n = len(words.hashes)
    edges = np.zeros(n + 1, np.int64)
    for row, places in enumerate(batch.column("places")[words.first:words.first + words.rows].to_pylist()):
        if places:
            at = np.frombuffer(places, np.int32) + words.bounds[row]
            np.add.at(edges, np.maximum(at - before, words.bounds[row]), 1)
            np.add.at(edges, np.minimum(at + after, words.bounds[row + 1]), -1)
    return np.cumsum(edges[:n]) > 0


def _extended(window: int) -> Callable[[Words, pa.RecordBatch], Marks]:
    period, _ = cover(window)

    def marks(words: Words, batch: pa.RecordBatch) -> Marks:
        hashes, at = words.windows(window)
        take = _marked(words, batch, period - 1, 1)[at]
        return hashes[take], at[take]
    return marks


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column("text")):
                rows = slice(words.first, words.first + words.rows)
                gone = _marked(words, batch, 0, window)
                removed = np.diff(np.append(0, np.cumsum(gone))[words.bounds])
                texts = batch.column("text")[rows].to_pylist()
                data = words.data.tobytes()
                for row in np.flatnonzero(removed):
                    at = np.arange(*words.bounds[row:row + 2])[~gone[words.bounds[row]:words.bounds[row + 1]]]
                    texts[row] = b" ".join([data[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]).decode()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("rest")[rows], pa.array(texts, pa.string()),
                     pa.array(np.diff(words.bounds)), pa.array(removed)], ["rest", "text", "n_words", "n_removed"])
    return run


def remove_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = 20) -> DataFrame:
    """``docs`` without the words of passages that start earlier, plus ``n_words`` and ``n_removed``.

    A word goes if it lies in ``window`` consecutive words of its document that
    also start earlier: in a document of smaller ``id`` or before in the same one.
    All windows are judged on the texts as given.  A text that loses words keeps
    the others joined by single spaces; any other text stays as it is, null too.

    ``id`` is a long; equal ids are ordered by a hash of their texts, and rows that
    repeat both id and text count as one document.  Rows with a null id come last,
    each as a document of its own, in the order in which they are read.  Columns
    already named ``n_words`` or ``n_removed`` are replaced.
    """
    rest = [F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(docs.columns) if c != text]
    named = docs.select(F.col(id).alias("id"), F.xxhash64(F.col(text)).alias("key"), F.col(text).alias("text"), F.struct(*rest).alias("rest"))
    size = docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    parts = max(tasks(docs), size // PART_BYTES)
    unnamed = written(named.where("id IS NULL").withColumns({"id": F.lit(2**63 - 1), "key": F.monotonically_increasing_id()}), "unnamed")
    if not unnamed.isEmpty():
        named = named.where("id IS NOT NULL").unionAll(unnamed)
    # Ids that cannot be null and equal columns let both joins below use one shuffle of the texts.
    rows = named.withColumn("id", F.coalesce("id", F.lit(2**63 - 1))).withColumn("key", F.coalesce("key", F.lit(0)))
    anchors = repeated(rows.select("id", "key", "text"), _anchors(window), parts, later=False)
    windows = repeated(rows.join(anchors, PLACE), _extended(window), parts, later=True)
    kind = docs.select(F.struct(*rest)).schema[0].dataType.simpleString()
    cut = rows.join(windows, PLACE, "left").select("rest", "text", "places").mapInArrow(
        _cut(window), f"rest {kind}, text string, n_words long, n_removed long")
    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    return cut.select(*(F.col("text" if c == text else f"rest.c{docs.columns.index(c)}").alias(c) for c in names), "n_words", "n_removed")


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many a repeated 20-word passage took, and a digest of the words kept."""
    cut = remove_repeated_passages(documents(spark, root).select("doc_id", "text"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
