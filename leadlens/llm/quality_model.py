"""A byte-level convolutional network that scores text quality.

The network sees a text as bytes.  Filters of 16 bytes slide over the whole text in
steps of 8, so neighbouring chunks overlap.  In every section of 512 bytes each
filter keeps its strongest response; the mean over all sections feeds a logistic
output.  A long text is thus judged by all of its parts and not by one odd line.

The network is trained with NumPy on a bounded, balanced sample of labelled texts
and is a few kilobytes large; scoring streams over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.tables import documents
from leadlens.llm.words import text_slices

WIDTH, STEP, SECTION = 16, 8, 64
FILTERS = 24
SCORE_BYTES = 1 << 19
HELD_SECTIONS = 1024


def _byte_vectors() -> np.ndarray:
    """Eight fixed features of each byte's kind and eight random ones that tell bytes apart."""
    b = np.arange(256)
    letter = ((b | 32) >= 97) & ((b | 32) <= 122)
    kinds = [letter & (b >= 97), letter & (b < 97), (b >= 48) & (b <= 57), b == 32, b == 10, np.isin(b, list(b".,;:'\"-")),
             (b > 32) & (b < 127) & ~letter & ~((b >= 48) & (b <= 57)), b > 127]
    table = np.hstack([np.stack(kinds, 1), np.random.default_rng(3).normal(0, 0.5, (256, 8))]).astype(np.float32)
    table[0] = 0
    return table


VECTORS = _byte_vectors()


def _padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some texts, each padded to whole sections, and the sections by text.

    A text starts one step into its first section, so the last chunk of the text before ends in padding.
    """
    sizes = np.diff(offsets)
    sections = -(-(sizes + STEP) // (SECTION * STEP))
    begins = np.cumsum(sections) - sections
    padded = np.zeros(sections.sum() * SECTION * STEP + STEP, np.uint8)
    for begin, first, last in zip((begins * SECTION * STEP + STEP).tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
        padded[begin:begin + last - first] = data[first:last]
    return padded, np.append(begins, sections.sum())


def _chunks(padded: np.ndarray) -> np.ndarray:
    """Overlapping chunks of padded bytes as rows of features."""
    features = VECTORS[padded]
    return np.lib.stride_tricks.as_strided(features, (len(padded) // STEP - 1, WIDTH * features.shape[1]),
                                           (STEP * features.strides[0], features.strides[1]), writeable=False)


@dataclass
class ByteNetwork:
    """Filters, their offsets, and the weights of the output; the last weight is its offset."""

    filters: np.ndarray
    offsets: np.ndarray
    output: np.ndarray

    def _pooled(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        padded, bounds = _padded(data, offsets)
        strongest, peaks = (np.empty((bounds[-1], FILTERS), t) for t in (np.int64, np.float32))
        for first in range(0, bounds[-1], HELD_SECTIONS):  # features take 64 times the room of their bytes
            held = slice(first, min(first + HELD_SECTIONS, bounds[-1]))
            chunks = _chunks(padded[held.start * SECTION * STEP:held.stop * SECTION * STEP + STEP])
            responses = (chunks @ self.filters).reshape(-1, SECTION, FILTERS)
            strongest[held] = responses.argmax(1)
            peaks[held] = np.tanh(np.take_along_axis(responses, strongest[held][:, None], 1)[:, 0] + self.offsets)
        means = np.add.reduceat(peaks, bounds[:-1]) / np.diff(bounds)[:, None]
        return padded, bounds, strongest, peaks, means

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of good quality for each text ``data[offsets[i]:offsets[i + 1]]``."""
        means = self._pooled(data, offsets)[-1]
        return 1 / (1 + np.exp(-(means @ self.output[:-1] + self.output[-1]).astype(np.float64)))

    def gradients(self, data: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss, in the order of the fields."""
        padded, bounds, strongest, peaks, means = self._pooled(data, offsets)
        error = (1 / (1 + np.exp(-(means @ self.output[:-1] + self.output[-1]))) - labels) / len(labels)
        output = np.append(error @ means, error.sum())
        count = np.diff(bounds)
        back = np.repeat(error / count, count)[:, None] * self.output[:-1] * (1 - peaks**2)
        begins = (strongest + np.arange(len(peaks))[:, None] * SECTION) * STEP
        filters = np.stack([back[:, f] @ VECTORS[padded[begins[:, f, None] + np.arange(WIDTH)]].reshape(len(peaks), -1)
                            for f in range(FILTERS)], 1)
        return [filters, back.sum(0), output]


def train(texts: list[bytes], labels: list[int], epochs: int = 12, batch: int = 32, seed: int = 5) -> ByteNetwork:
    """Fit a network by Adam; both labels weigh as they occur in ``labels``."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork(rng.normal(0, 0.08, (WIDTH * VECTORS.shape[1], FILTERS)).astype(np.float32),
                      np.zeros(FILTERS, np.float32), rng.normal(0, 0.1, FILTERS + 1).astype(np.float32))
    values = [net.filters, net.offsets, net.output]
    first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for epoch in range(epochs if texts else 0):
        order = rng.permutation(len(texts))
        for begin in range(0, len(order), batch):
            chosen = order[begin:begin + batch]
            parts = [texts[i] for i in chosen]
            data = np.frombuffer(b"".join(parts), np.uint8)
            offsets = np.cumsum([0, *map(len, parts)])
            step += 1
            rate = 0.01 * (1 - epoch / epochs)
            for v, g, a, b in zip(values, net.gradients(data, offsets, np.array([labels[i] for i in chosen])), first, second):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                v -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    return net


def _score(net: ByteNetwork):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text"), SCORE_BYTES):
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(row, len(offsets) - 1),
                                                  pa.array(net.scores(data, offsets))], ["id", "score"])
    return run


def training_texts(docs: DataFrame, labels: DataFrame, sample: int, id: str = "doc_id", text: str = "text") -> list[tuple[bytes, int]]:
    """Texts of at most ``sample`` labelled ids of each quality, chosen by a hash of the id, with their quality.

    Ids are chosen from the labels alone, so only the chosen texts are ever moved.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col(id).alias("id"), "quality").dropna().distinct()
    chosen = {r["id"]: r["quality"] for q in (0, 1) for r in known.where(F.col("quality") == q)
              .orderBy(F.xxhash64("id"), "id").limit(sample).collect()}
    rows = docs.where(F.col(id).isin(list(chosen))).select(F.col(id).alias("id"), F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8").alias("t"))
    return sorted((bytes(r["t"]), chosen[r["id"]]) for r in rows.collect())


def quality_scores(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", sample: int = 2000) -> DataFrame:
    """``id`` and ``score``, the probability that a text is good, for every row of ``docs``.

    ``labels`` holds ``id`` and ``quality`` (1: good, 0: bad).  The texts of at most
    ``sample`` ids of each label train the network on the driver; null labels and ids
    without a text are ignored, and without any labels scores say nothing.  Null texts are
    scored as empty ones.
    """
    rows = training_texts(docs, labels, sample, id, text)
    net = train([t for t, _ in rows], [q for _, q in rows])
    key = docs.schema[id].dataType.simpleString()
    return (docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
            .mapInArrow(_score(net), f"id {key}, score double").withColumnRenamed("id", id))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents; a fifth of them, chosen by a checksum of the id, never trains the network."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    scores = quality_scores(documents(spark, root).select("doc_id", "text"), labels.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
