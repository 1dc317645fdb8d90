"""Scoring texts with a Katz back-off model of word pairs.

Counts of pairs and of single words are discounted by Good and Turing's estimate.
What that frees is given to the words not seen after a history, in proportion to
their own probability, by a weight that makes the probabilities after each history
sum to one.  Words outside the training texts count together as one unknown word.
A pair seen in training has its own probability; any other falls back to its
word's and the weight of what stands before.

Texts are stored once as slices of numbered words.  A slice sends each distinct
word and pair to the part of the model that holds it, with its own count, and gets
back the count in all slices.  So a word or pair that every text has costs one
entry for each slice, and no part of the model is ever copied to all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.tables import documents, written
from leadlens.llm.words import STEP, hashed_words, mixed

BEGIN, END = 1, 2
DISCOUNTED = 5
SLICE_BYTES = 4 << 20
PART_TOKENS = 2 << 20  # a part of the model holds about as many entries at most
WORDS, PAIRS, HISTORIES = range(3)
QUESTIONS = "kind int, part long, slice long, keys binary, amounts binary"
ANSWERS = "kind int, part long, slice long, answers binary, sizes array<long>"


def _packed(values: np.ndarray) -> bytes:
    """Compressed bytes, those of equal weight together, as the high ones are mostly alike."""
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + (pa.compress(raw, codec="zstd", asbytes=True) if raw else b"")


def _unpacked(data: bytes, dtype: type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    raw = pa.decompress(data[8:], size, codec="zstd", asbytes=True) if size else b""
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def _joined(columns: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.concatenate([np.empty(0, dtype), *(_unpacked(x, dtype) for x in columns.to_pylist())])


@dataclass
class Grams:
    """Distinct words or pairs of a slice by ascending key, and which of them each token is."""

    keys: np.ndarray
    taught: np.ndarray  # occurrences in training texts
    at: np.ndarray
    first: np.ndarray   # a token of each


class Slice:
    """Tokens of some texts: ``row`` and ``word`` of each, and the ``before`` it stands after."""

    def __init__(self, stored: dict) -> None:
        self.hashes = np.append(_unpacked(stored["vocabulary"], np.uint64), np.uint64(BEGIN))
        self.word = _unpacked(stored["tokens"], np.uint32).astype(np.int64)
        lengths = _unpacked(stored["lengths"], np.int64)
        self.row = np.repeat(np.arange(len(lengths)), lengths)
        self.trains = _unpacked(stored["trains"], np.uint8)[self.row]
        self.before = np.roll(self.word, 1)
        self.before[np.cumsum(lengths) - lengths] = len(self.hashes) - 1

    def grams(self, kind: int) -> Grams:
        local = self.word if kind == WORDS else self.before * len(self.hashes) + self.word
        _, first, at = np.unique(local, return_index=True, return_inverse=True)
        keys = self.hashes[self.word[first]]
        if kind == PAIRS:
            keys = mixed(self.hashes[self.before[first]] * STEP + keys)
        order = np.argsort(keys, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        at = place[at]
        return Grams(keys[order], np.bincount(at, self.trains, len(order)), at, first[order])


def _slices(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of about ``size`` bytes as one row; every text ends with a token of its own."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        trains = batch.column("trains").to_numpy(zero_copy_only=False).astype(np.uint8)
        for words in hashed_words(batch.column("text"), lower=True, most=size):
            tokens = np.insert(words.hashes, words.bounds[1:], np.uint64(END))
            vocabulary, token, uses = np.unique(tokens, return_inverse=True, return_counts=True)
            order = np.argsort(-uses, kind="stable")
            rank = np.empty(len(order), np.uint32)
            rank[order] = np.arange(len(order))
            rows = slice(words.first, words.first + words.rows)
            packed = (_packed(x) for x in (trains[rows], np.diff(words.bounds) + 1, vocabulary[order], rank[token]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([len(tokens)]), pa.ListArray.from_arrays([0, words.rows], batch.column("id")[rows]),
                 *(pa.array([x], pa.binary()) for x in packed)],
                ["slice", "n_tokens", "ids", "trains", "lengths", "vocabulary", "tokens"])
            number += 1


def _questions(kind: int, number: int, keys: np.ndarray, amounts: np.ndarray, parts: int) -> Iterator[dict]:
    """One row for each part of the model that holds some of the ascending ``keys``."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    begins = np.flatnonzero(np.diff(part, prepend=-1))
    for a, b in zip(begins.tolist(), [*begins[1:].tolist(), len(keys)]):
        yield {"kind": kind, "part": int(part[a]), "slice": number, "keys": _packed(np.diff(keys[a:b], prepend=np.uint64(0))),
               "amounts": _packed(amounts[a:b].ravel())}


def _asked(parts: int) -> Callable:
    schema = pa.schema([("kind", pa.int32()), ("part", pa.int64()), ("slice", pa.int64()), ("keys", pa.binary()), ("amounts", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                stored = batch.slice(at, 1).to_pylist()[0]
                texts = Slice(stored)
                for kind in (WORDS, PAIRS):
                    grams = texts.grams(kind)
                    questions = _questions(kind, stored["slice"], grams.keys, grams.taught.astype(np.int64), parts)
                    yield pa.RecordBatch.from_pylist(list(questions), schema)
    return run


def _answered(group: pa.Table) -> pa.Table:
    """Totals over all slices for every key asked, in the order asked.

    Counts come doubled, plus one for the slice that speaks for the key.  ``sizes``,
    once a part, holds how many keys have each count up to 7 or more, and their sum.
    Histories get the log10 weight of the words not seen after them.
    """
    kind = group["kind"][0].as_py()
    asked = [np.cumsum(_unpacked(x, np.uint64), dtype=np.uint64) for x in group["keys"].to_pylist()]
    ends = np.cumsum([len(x) for x in asked])[:-1]
    _, first, at = np.unique(np.concatenate(asked), return_index=True, return_inverse=True)
    sizes = None
    if kind == HISTORIES:
        seen, alone = _joined(group["amounts"], np.float64).reshape(-1, 2).T
        answers = np.log10((1 - np.bincount(at, seen)) / (1 - np.bincount(at, alone)))[at]
    else:
        totals = np.bincount(at, _joined(group["amounts"], np.int64)).astype(np.int64)
        sizes = [*np.bincount(np.minimum(totals, DISCOUNTED + 2), minlength=DISCOUNTED + 3).tolist(), int(totals.sum())]
        answers = 2 * totals[at]
        answers[first] += 1
    return pa.table({"kind": group["kind"], "part": group["part"], "slice": group["slice"],
                     "answers": pa.array([_packed(x) for x in np.split(answers, ends)], pa.binary()),
                     "sizes": pa.array([sizes] + [None] * (len(group) - 1), pa.list_(pa.int64()))})


def discounts(counts: dict[int, int]) -> dict[int, float]:
    """Katz's factors for counts 1 to 5 from the number of entries with each count.

    Where too few entries make the estimate useless, half a count is taken off.
    """
    common = (DISCOUNTED + 1) * counts.get(DISCOUNTED + 1, 0) / max(1, counts.get(1, 0))
    factors = {}
    for r in range(1, DISCOUNTED + 1):
        ratio = (r + 1) * counts.get(r + 1, 0) / (r * max(1, counts.get(r, 0)))
        factor = (ratio - common) / (1 - common) if common < 1 else 0
        factors[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return factors


class Model:
    """What all texts share: discounted counts, the number of training tokens and of distinct words."""

    def __init__(self, sizes: dict[int, list[int]]) -> None:
        words, pairs = (sizes.get(kind, [0] * (DISCOUNTED + 4)) for kind in (WORDS, PAIRS))
        self.tokens, self.distinct = words[-1], sum(words[1:-1])
        self.kept = {kind: np.array([0.0, *(r * f for r, f in discounts(dict(enumerate(counts[:-2]))).items())])
                     for kind, counts in ((WORDS, words), (PAIRS, pairs))}
        taken = sum((r - self.kept[WORDS][r]) * words[r] for r in range(1, DISCOUNTED + 1))
        self.unknown = (taken + 1) / (self.tokens + 1)

    def discounted(self, kind: int, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > DISCOUNTED, counts, self.kept[kind][np.minimum(counts, DISCOUNTED)])


def _scored(model: Model, parts: int) -> Callable:
    """A slice's sums for each text, without the weights of histories, and the questions for those."""
    def run(stored: pa.Table, answers: pa.Table) -> pa.Table:
        row = stored.drop_columns("ids").to_pylist()[0]
        texts, answers = Slice(row), answers.sort_by("part")
        kinds = answers["kind"].to_numpy()
        words, pairs = texts.grams(WORDS), texts.grams(PAIRS)
        c, n = (_joined(answers["answers"].filter(pa.array(kinds == k)), np.int64) for k in (WORDS, PAIRS))
        c, n, speaks = c >> 1, n >> 1, (n & 1).astype(bool)
        alone = np.where(c > 0, model.discounted(WORDS, c) / (model.tokens + 1), model.unknown)
        # A history occurs as often as its word; a text's beginning as often as an end.
        count = np.zeros(len(texts.hashes), np.int64)
        count[texts.word[words.first]] = c
        count[-1] = c[words.keys == END][0]
        before, p = texts.before[pairs.first], alone[words.at[pairs.first]]
        q = model.discounted(PAIRS, n) / (count[before] + 1)
        seen = n > 0
        score = np.log10(np.where(seen, q, p))
        known, base = c > 0, np.log10((c + 1) / (model.tokens + model.distinct + 1))
        sums = [np.bincount(texts.row, x) for x in (None, known[words.at], base[words.at], score[pairs.at])]

        taught, free = seen & speaks, np.flatnonzero(~seen[pairs.at])
        amounts = np.stack([np.bincount(before[taught], x[taught], len(texts.hashes)) for x in (q, p)], axis=1)
        used = np.unique(np.concatenate([before[taught], texts.before[free]]))
        used = used[np.argsort(texts.hashes[used])]
        place = np.zeros(len(texts.hashes), np.int64)
        place[used] = np.arange(len(used))
        rows = [{"slice": row["slice"], "sums": _packed(np.concatenate(sums).astype(float)),
                 "free": _packed(np.concatenate([texts.row[free], place[texts.before[free]]]))},
                *_questions(HISTORIES, row["slice"], texts.hashes[used], amounts[used], parts)]
        none = pa.nulls(len(rows) - 1, stored["ids"].type)
        columns = {f: pa.array([r.get(f) for r in rows], t) for f, t in (
            ("kind", pa.int32()), ("part", pa.int64()), ("slice", pa.int64()), ("keys", pa.binary()), ("amounts", pa.binary()),
            ("sums", pa.binary()), ("free", pa.binary()))}
        return pa.table(columns | {"ids": pa.chunked_array([*stored["ids"].chunks, none])})
    return run


def _finished(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Add the weights of the histories after which a word was not seen."""
    weights = _joined(answers.sort_by("part")["answers"], np.float64)
    tokens, known, base, score = _unpacked(texts["sums"][0].as_py(), np.float64).reshape(4, -1)
    row, history = _unpacked(texts["free"][0].as_py(), np.int64).reshape(2, -1)
    score = score + np.bincount(row, weights[history], len(score))
    return pa.table({"id": texts["ids"].combine_chunks().flatten(), "n_tokens": tokens.astype(np.int64), "n_known": known.astype(np.int64),
                     "base_score": base, "score": score})


def text_scores(docs: DataFrame, trains: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``, also where ids repeat or are null.

    Texts for which ``trains`` holds teach the model.  Tokens are the words, A-Z read
    as a-z, and one end.  ``score`` is the text's log10 probability; ``base_score``
    that under single words with one added to each count.  A null or empty text is
    its end alone.
    """
    key = docs.schema[id].dataType.simpleString()
    rows = docs.select(F.col(id).alias("id"), F.coalesce(trains, F.lit(False)).alias("trains"), F.col(text).alias("text"))
    slices = written(rows.mapInArrow(partial(_slices, SLICE_BYTES), f"slice long, n_tokens long, ids array<{key}>, trains binary, lengths binary, "
                                              "vocabulary binary, tokens binary"), "text-slices")
    parts = math.ceil((slices.agg(F.sum("n_tokens")).first()[0] or 1) / PART_TOKENS)
    questions = slices.select("slice", "trains", "lengths", "vocabulary", "tokens").mapInArrow(_asked(parts), QUESTIONS)
    counts = written(questions.groupBy("kind", "part").applyInArrow(_answered, ANSWERS), "gram-counts")
    sizes: dict[int, list[int]] = {}
    for r in counts.select("kind", F.posexplode("sizes")).groupBy("kind", "pos").agg(F.sum("col").alias("n")).orderBy("pos").collect():
        sizes.setdefault(r.kind, []).append(r.n)
    model = Model(sizes)
    scored = written(slices.groupBy("slice").cogroup(counts.drop("sizes").groupBy("slice")).applyInArrow(
        _scored(model, parts), f"{QUESTIONS}, sums binary, free binary, ids array<{key}>"), "text-sums")
    weights = scored.where("kind is not null").select("kind", "part", "slice", "keys", "amounts").groupBy("kind", "part").applyInArrow(
        _answered, ANSWERS)
    return scored.where("kind is null").select("slice", "sums", "free", "ids").groupBy("slice").cogroup(weights.groupBy("slice")).applyInArrow(
        _finished, f"id {key}, n_tokens long, n_known long, base_score double, score double").select(
        F.col("id").alias(id), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents; a seventh of them, chosen by a checksum of the id, is held out of training, and rows without an id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(True))
    scores = text_scores(documents(spark, root).select("doc_id", "text"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
