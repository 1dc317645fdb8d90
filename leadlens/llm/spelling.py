"""Groups of spelling variants: words one edit apart, tied to the most used one.

A word is a point whose coordinates count its letters.  One inserted letter raises one
count, and one replaced letter raises one and lowers another.  For every length a k-d tree
splits the words by their counts; words of the same length and of one letter less search
it, entering only boxes that one such change can reach.  The order of letters is compared
in the leaves.

A tree over a bounded sample deals the words of each length out to cells that tasks search
on their own.  The sample shapes the cells only: each word reaches every cell that may
hold a near one, so results are exact with any sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.tables import written

LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CELL_WORDS = 20_000
SAMPLE_WORDS = 200_000
LEAF_WORDS = 12

Tree = tuple | np.ndarray  # (letter, least, below, above), or the points of a leaf


def word_counts(texts: DataFrame, text: str = "text") -> DataFrame:
    """``word, n``: how often each run of letters stands in all texts, with A-Z read as a-z."""
    runs = F.regexp_extract_all(F.translate(text, CAPITALS, CAPITALS.lower()), F.lit(LETTERS), F.lit(0))
    return texts.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def _codes(words: np.ndarray, length: int) -> np.ndarray:
    """Code points of equally long words, one row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length)


def _letter_counts(codes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """How often each of the sorted ``letters`` stands in each word; others go to a last column."""
    place = np.searchsorted(letters, codes)
    place[letters[np.minimum(place, len(letters) - 1)] != codes] = len(letters)
    width = len(letters) + 1
    cells = place + np.arange(len(codes))[:, None] * width
    return np.bincount(cells.ravel(), minlength=len(codes) * width).reshape(-1, width).astype(np.int32)


def _grown(points: np.ndarray, most: int) -> Tree:
    """A k-d tree with at most ``most`` points a leaf; equal points stay together."""
    root: list = [None]
    stack = [(np.arange(len(points)), root, 0)]
    while stack:
        rows, parent, side = stack.pop()
        held = points[rows]
        if len(rows) > most and held.var(axis=0).max() > 0:
            letter = int(held.var(axis=0).argmax())
            counts = held[:, letter]
            least = max(int(np.median(counts)), int(counts.min()) + 1)
            node = [letter, least, None, None]
            stack += [(rows[counts < least], node, 2), (rows[counts >= least], node, 3)]
        else:
            node = rows
        parent[side] = node
    return root[0]


def _reached(tree: Tree, points: np.ndarray, more: int, fewer: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Leaves that points reach with up to ``more`` letters added and ``fewer`` taken away.

    Yields the leaf, the rows of such points, and which of them lie in its box unchanged.
    """
    n = len(points)
    stack = [(tree, np.arange(n), np.full(n, more), np.full(n, fewer))]
    while stack:
        node, rows, up, down = stack.pop()
        if not len(rows):
            continue
        if isinstance(node, np.ndarray):
            yield node, rows, (up == more) & (down == fewer)
            continue
        letter, least, below, above = node
        counts = points[rows, letter]
        rise, fall = np.maximum(least - counts, 0), np.maximum(counts - least + 1, 0)
        ok = rise <= up
        stack.append((above, rows[ok], (up - rise)[ok], down[ok]))
        ok = fall <= down
        stack.append((below, rows[ok], up[ok], (down - fall)[ok]))


def _links(words: np.ndarray, length: int, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(any word, word at home)`` that one edit turns into each other; those at home have ``length`` letters."""
    sizes = np.array([len(w) for w in words])
    same, short = np.flatnonzero(sizes == length), np.flatnonzero(sizes == length - 1)
    at_home = np.flatnonzero(home)
    codes, shorter, targets = _codes(words[same], length), _codes(words[short], length - 1), _codes(words[at_home], length)
    letters = np.unique(targets)
    tree = _grown(_letter_counts(targets, letters), LEAF_WORDS)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for leaf, rows, _ in _reached(tree, _letter_counts(codes, letters), 1, 1):
        i, j = np.nonzero((codes[rows, None] != targets[leaf]).sum(axis=2) == 1)
        found.append((same[rows[i]], at_home[leaf[j]]))
    for leaf, rows, _ in _reached(tree, _letter_counts(shorter, letters), 1, 0):
        left = shorter[rows, None] == targets[leaf][:, :-1]
        right = shorter[rows, None] == targets[leaf][:, 1:]
        kept = np.logical_and.accumulate(left, axis=2).sum(axis=2) + np.logical_and.accumulate(right[:, :, ::-1], axis=2).sum(axis=2)
        i, j = np.nonzero(kept >= length - 1)
        found.append((short[rows[i]], at_home[leaf[j]]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _searched(cell: pd.DataFrame) -> pd.DataFrame:
    """Per word of a cell: the number of near words found in it, and the most used of them."""
    words, n, home = cell["word"].to_numpy(object), cell["n"].to_numpy(), cell["home"].to_numpy(bool)
    length = int(cell["length"].iloc[0])
    a, b = _links(words, length, home)
    shorter = np.array([len(w) < length for w in words])[a]
    # Words of one length find each other from both sides, a shorter one only from its own.
    a, b = np.concatenate([a, b[shorter]]), np.concatenate([b, a[shorter]])
    order = np.lexsort((np.unique(words, return_inverse=True)[1], -n))
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    best = np.full(len(words), len(words))
    np.minimum.at(best, a, rank[b])
    near = np.bincount(a, minlength=len(words))
    out = np.flatnonzero(home | (near > 0))
    linked = near[out] > 0
    chosen = order[np.where(linked, best[out], 0)]
    return pd.DataFrame({"word": words[out], "n": n[out], "n_near": near[out],
                         "near": np.where(linked, words[chosen], None), "near_n": np.where(linked, n[chosen], 0)})


def _dealt(vocabulary: DataFrame) -> DataFrame:
    """``word, n, length, cell, home``: every word at home in its own cell and sent to all that may hold a near one."""
    sizes = {r["length"]: r["words"] for r in vocabulary.groupBy(F.length("word").alias("length"))
             .agg(F.count("*").alias("words")).collect()}
    part = -(-sum(sizes.values()) // SAMPLE_WORDS)
    large = [length for length, words in sizes.items() if words > CELL_WORDS]
    sample: dict[int, list[str]] = {length: [] for length in large}
    if large:
        for r in vocabulary.where(F.length("word").isin(large) & (F.pmod(F.xxhash64("word"), F.lit(part)) == 0)).select("word").collect():
            sample[len(r["word"])].append(r["word"])
    trees = {}
    for length, words in sample.items():
        if words:
            codes = _codes(np.array(sorted(words), object), length)
            letters = np.unique(codes)
            trees[length] = letters, _grown(_letter_counts(codes, letters), max(1, CELL_WORDS * len(words) // sizes[length]))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = batch["word"].str.len().to_numpy()
            for length in np.unique(lengths):
                rows = batch[lengths == length]
                for target, fewer in (length, 1), (length + 1, 0):
                    if target in trees:
                        letters, tree = trees[target]
                        points = _letter_counts(_codes(rows["word"].to_numpy(object), length), letters)
                        for leaf, at, inside in _reached(tree, points, 1, fewer):
                            yield rows.iloc[at].assign(length=target, cell=int(leaf[0]), home=inside & (target == length))
                    elif target in sizes:
                        yield rows.assign(length=target, cell=0, home=target == length)

    return vocabulary.mapInPandas(deal, "word string, n long, length int, cell int, home boolean")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms of ``forms(word, form)`` lead in the end."""
    links = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = written(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")), "roots")
        links = after.select("word", "root")
        if after.where("moved").isEmpty():
            return links


def spelling_variants(texts: DataFrame, text: str = "text", shortest: int = 5, rarest: int = 3, times: int = 2) -> DataFrame:
    """Every word of ``texts`` with the near word that it is likely a variant of.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z read as a-z, of at
    least ``shortest`` letters and ``rarest`` uses.  Two are near if one inserted, deleted or
    replaced letter makes them equal.  A word's ``form`` is its most used near word, the
    smallest in code-point order of equals, if that is used at least ``times`` (2 or more) as
    often; its ``root`` is where forms lead in the end.

    Returns ``word, form, root, n, n_near, form_n``; a word without a form is its own root and
    has nulls.  Null and empty texts have no words, repeated rows count each time, other
    columns are ignored, and an empty table gives an empty result.
    """
    if times < 2:
        raise ValueError("times must be at least 2, so that forms never lead in a circle")
    vocabulary = written(word_counts(texts, text).where((F.length("word") >= shortest) & (F.col("n") >= rarest)), "vocabulary")
    found = _dealt(vocabulary).groupBy("length", "cell").applyInPandas(
        _searched, "word string, n long, n_near long, near string, near_n long")
    # The least of (-uses, word) is the most used near word, the smallest of equals.
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    merged = found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    near_n = -F.col("best.less")
    has_form = near_n >= times * F.col("n")
    words = written(merged.select("word", "n", "n_near", F.when(has_form, F.col("best.near")).alias("form"),
                                  F.when(has_form, near_n).alias("form_n")), "near-words")
    return words.join(_roots(words.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
