"""Encoding text into the pieces of a SentencePiece BPE model, and decoding it.

Pieces never reach across a space that follows another character, so each batch is
cut there and every distinct part is encoded once.  All parts together are indexed
by a suffix array; binary search finds the range of suffixes that begin with each
piece, so all places of all pieces are known at once.  These edges, filed by
position, are then relaxed in the model's order: in every part the best joinable
neighbours are joined until none are left.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from leadlens.llm.tables import documents

SPACE = "▁"
PARTS = re.compile(" *[^ ]+| +")
SLICE_CHARS = 1_000_000
INDEX_CHARS = 400_000
KNOWN_PARTS = 600_000
NONE = np.iinfo(np.int32).max
END = "\x01"


class _Numbers(dict):
    """Numbers keys in the order of their first look-up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class PieceModel:
    """The vocabulary of a BPE model with byte fallback, read from its file's content."""

    def __init__(self, content: bytes):
        model = SentencePieceProcessor(model_proto=content)
        ids = range(model.get_piece_size())
        byte_ids = [i for i in ids if model.is_byte(i)]
        if len(byte_ids) != 256:
            raise ValueError("the model must fall back to bytes")
        self.byte_ids = np.array(byte_ids)
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.pieces = np.array([model.id_to_piece(i).replace(SPACE, " ") for i in plain])
        if any(" " in p.lstrip(" ") for p in self.pieces):
            raise ValueError("pieces must not hold a space after another character")
        self.ids = np.array(plain)
        self.lengths = np.char.str_len(self.pieces)
        self.longest = int(self.lengths.max())
        # Joining goes by falling score; equal scores share a rank.
        scores = -np.array([model.get_score(i) for i in plain])
        self.ranks = np.unique(scores, return_inverse=True)[1]
        self.bytes = [b""] * len(ids)
        for i, piece in zip(plain, self.pieces.tolist()):
            self.bytes[i] = piece.encode()
        for value, i in enumerate(byte_ids):
            self.bytes[i] = bytes([value])
        self._forget()

    def _forget(self) -> None:
        """Drop the parts encoded so far; they only save encoding them again."""
        self.numbers, self.coded, self.sizes = _Numbers(), np.empty(0, np.int32), np.empty(0, np.int64)

    def _edges(self, text: str) -> np.ndarray:
        """``[position, length]``: the index of the piece that stands there, or ``NONE``."""
        codes = np.frombuffer((text + END * self.longest).encode("utf-32-le", "surrogatepass"), np.uint32)
        n = len(text)
        alphabet, rank = np.unique(codes, return_inverse=True)
        bits, width = int(len(alphabet)).bit_length(), 1
        key = rank.astype(np.int64) + 1
        while width < 62 // bits and width < self.longest:  # as many characters as fit one number
            key <<= bits
            key[:-width] |= rank[width:] + 1
            width += 1
        while width < self.longest:  # then rank suffixes by twice as many each time
            rank = np.unique(key, return_inverse=True)[1]
            key = rank * (len(rank) + 1)
            key[:-width] += rank[width:] + 1
            width *= 2
        order = np.argsort(key[:n])
        suffixes = np.lib.stride_tricks.sliding_window_view(codes, self.longest)[order].view(f"<U{self.longest}").ravel()
        first = np.searchsorted(suffixes, self.pieces)
        last = np.searchsorted(suffixes, np.char.add(self.pieces, chr(0x10FFFF)).astype(f"U{self.longest + 1}"))
        edges = np.full((n, self.longest + 1), NONE, np.int32)
        counts = last - first
        piece = np.repeat(np.arange(len(counts)), counts)
        at = np.arange(len(piece)) + np.repeat(first - (np.cumsum(counts) - counts), counts)
        edges[order[at], self.lengths[piece]] = piece
        return edges

    def encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all parts in turn, and where each part's begin."""
        text = END.join(parts) + END
        edges = self._edges(text)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        owner = np.repeat(np.arange(len(parts)), sizes)
        start = np.arange(len(owner)) + owner
        length = np.ones(len(owner), np.int64)
        done: list[tuple[np.ndarray, ...]] = []
        while len(owner):
            both = np.minimum(length[:-1] + length[1:], self.longest)
            piece = edges[start[:-1], both]
            can = (owner[:-1] == owner[1:]) & (piece != NONE) & (length[:-1] + length[1:] <= self.longest)
            rank = np.full(len(owner), NONE, np.int64)
            rank[:-1][can] = self.ranks[piece[can]]
            begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, begins), np.diff(np.append(begins, len(owner))))
            ended = best == NONE
            if ended.any():
                done.append((owner[ended], start[ended], length[ended]))
                owner, start, length, rank, best = (x[~ended] for x in (owner, start, length, rank, best))
                if not len(owner):
                    break
            join = rank == best
            # Of neighbours that overlap, every other one joins, from the left.
            at = np.arange(len(join))
            run = np.maximum.accumulate(np.where(join & ~np.append(False, join[:-1]), at, 0))
            join &= (at - run) % 2 == 0
            length[join] += length[1:][join[:-1]]
            stays = ~np.append(False, join[:-1])
            owner, start, length = owner[stays], start[stays], length[stays]
        owner, start, length = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(start)
        owner, start, length = owner[order], start[order], length[order]
        piece = edges[start, length]
        ids = np.where(piece == NONE, -1, self.ids[np.where(piece == NONE, 0, piece)])
        unknown = np.flatnonzero(ids < 0)
        if len(unknown):  # single characters outside the vocabulary become bytes
            raw = [text[i].encode() for i in start[unknown].tolist()]
            repeats = np.ones(len(ids), np.int64)
            repeats[unknown] = [len(r) for r in raw]
            ids, owner = np.repeat(ids, repeats), np.repeat(owner, repeats)
            ids[ids < 0] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        return ids.astype(np.int32), np.searchsorted(owner, np.arange(len(parts) + 1))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in turn, and where each text's begin."""
        if len(self.numbers) > KNOWN_PARTS:
            self._forget()
        numbers, known, counts, words = self.numbers, len(self.numbers), [], []
        for text in texts:
            found = PARTS.findall(" " + text.replace(SPACE, " ")) if text else []
            counts.append(len(found))
            words.append(np.fromiter(map(numbers.__getitem__, found), np.int64, len(found)))
        if len(numbers) > known:
            parts = list(islice(numbers, known, None))
            groups = np.cumsum([len(p) for p in parts]) // INDEX_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(parts)]
            coded = [self.encode_parts(parts[a:b]) for a, b in zip(cuts, cuts[1:])]
            self.coded = np.concatenate([self.coded, *(c[0] for c in coded)])
            self.sizes = np.concatenate([self.sizes, *(np.diff(c[1]) for c in coded)])
        begins, word = np.cumsum(self.sizes) - self.sizes, np.concatenate([np.empty(0, np.int64), *words])
        n = self.sizes[word]
        ends = np.append(0, np.cumsum(n))
        at = np.arange(ends[-1]) + np.repeat(begins[word] - ends[:-1], n)
        return self.coded[at], ends[np.append(0, np.cumsum(counts, dtype=np.int64))]

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids, without the space that encoding puts first."""
        text = b"".join(map(self.bytes.__getitem__, ids)).decode(errors="replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=1)
def _model(content: bytes) -> PieceModel:
    """One model for all batches that a Python worker encodes."""
    return PieceModel(content)


def _encode(content: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(content)
        for batch in batches:
            column, row = batch.column("text"), 0
            sizes = np.cumsum(column.fill_null("").cast(pa.large_string()).to_pandas().str.len().to_numpy()) // SLICE_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(column)] if len(column) else [0]
            for row, stop in zip(cuts, cuts[1:]):
                texts = [t or "" for t in column[row:stop].to_pylist()]
                ids, bounds = model.encode(texts)
                every = ids.tolist()
                exact = [model.decode(every[a:b]) == t for t, a, b in zip(texts, bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("rest")[row:stop], pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
                     pa.array(np.diff(bounds)), pa.array(exact)], ["rest", "pieces", "n_pieces", "exact"])
    return run


def encoded(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """``docs`` with ``pieces`` (ids), ``n_pieces`` and ``exact`` instead of the text.

    ``model`` is the path of a SentencePiece BPE model with byte fallback; its
    content travels with the tasks.  A null or empty text has no pieces.  ``exact``
    tells that decoding gives the text back; only the character U+2581, which
    stands for a space, prevents it.  Columns with the new names are replaced.
    """
    with open(model, "rb") as file:
        content = file.read()
    names = [c for c in docs.columns if c not in (text, "pieces", "n_pieces", "exact")]
    rest = F.struct(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)), F.lit(True).alias("row"))
    rows = docs.select(rest.alias("rest"), F.col(text).alias("text"))
    kind = rows.schema["rest"].dataType.simpleString()
    return rows.mapInArrow(_encode(content), f"rest {kind}, pieces array<int>, n_pieces long, exact boolean").select(
        *(F.col(f"rest.c{i}").alias(c) for i, c in enumerate(names)), "pieces", "n_pieces", "exact")


def default_model() -> str:
    """The 32,000-piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    return encoded(documents(spark, root).select("doc_id", "text"), default_model())
