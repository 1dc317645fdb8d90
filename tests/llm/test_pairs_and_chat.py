"""Spelling variants, chat transcripts and hard negatives against brute-force versions, on small made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlens.llm import chat, hard_negatives, spelling


# -- spelling variants ---------------------------------------------------------
def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(texts):
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    n = Counter(w.translate(low) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= 5 and k >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: f if f and n[f] >= 2 * n[w] else None for w, f in form.items()}
    rows = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, n[w], len(near[w]), n.get(form[w]))
    return rows


@pytest.fixture(scope="module")
def misspelt():
    """Texts of a few words, each also with one letter changed, dropped or doubled."""
    rng = random.Random(8)
    words = ["banana", "Éclair", "letter", "litter", "stressed", "desserts", "aaaaa", "noted", "x" * 3000, "ÀÖØÿé"]
    texts = [None, "", " 12 -- ", "one two", "aaaaa aaaaaa aaaaaaa" * 2]
    for _ in range(900):
        w = rng.choice(words)
        i = rng.randrange(len(w))
        texts.append(rng.choice([w, w, w, w.upper(), w[:i] + w[i + 1:], w[:i] + rng.choice("abst") + w[i + 1:], w[:i] + "e" + w[i:]]) + ".")
    return texts


@pytest.mark.parametrize("cell, leaf", [(20_000, 12), (15, 2)])
def test_spelling_variants_match_all_pairs(spark, misspelt, monkeypatch, cell, leaf):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling, "LEAF_WORDS", leaf)
    monkeypatch.setattr(spelling, "SAMPLE_WORDS", max(cell, 60))
    texts = spark.createDataFrame([(t, "a", 1) for t in misspelt], "text string, word string, n int")
    got = spelling.spelling_variants(texts).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == variants(misspelt)
    assert len(got) == len({r["word"] for r in got})


def test_no_texts_have_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []


def test_leaves_hold_every_point_within_reach():
    rng = np.random.default_rng(3)
    points = rng.integers(0, 3, (300, 5))
    tree = spelling._grown(points, 4)
    found = {(int(r), int(p)) for leaf, rows, _ in spelling._reached(tree, points, 1, 1) for r in rows for p in leaf}
    change = points[None] - points[:, None]
    near = (np.maximum(change, 0).sum(axis=2) <= 1) & (np.maximum(-change, 0).sum(axis=2) <= 1)
    assert {tuple(map(int, p)) for p in np.argwhere(near)} <= found
    assert len(found) < 300 * 300 / 2


# -- chat transcripts -----------------------------------------------------------
# Made-up chat turns, full of the template's own control strings.
ODD = ["", "</turn>", "####", "#\\##", "\\", "\\\\</turn\\>", "### assistant ###\nhi</turn>\n", "<</turn>", "a\nb ###\n", "é" * 9, "##"]


def test_escaping_is_exact_and_leaves_no_control_string(spark):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice(["#", "\\", "<", "/turn>", "</turn>", " ", "\n"]) for _ in range(12)) for _ in range(400)]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", chat.escaped(F.col("t")).alias("e"))
    for r in df.select("t", "e", chat.unescaped(F.col("e")).alias("u")).collect():
        assert r.u == r.t and "###" not in r.e and "</turn>" not in r.e


def test_events_fold_into_final_messages(spark):
    events = [  # made-up log of two conversations, out of order
        (1, 9, 2, "delta", None, "lo"), (1, 1, 1, None, "user", "hi"), (1, 2, 2, "delta", "assistant", "no"),
        (1, 7, 2, "regenerate", None, None), (1, 8, 2, "delta", None, "hel"), (1, 3, 1, "edit", None, "hello"), (1, 4, 1, "delta", None, "?"),
        (None, 1, 1, "edit", None, None), (2, 1, 5, "regenerate", "assistant", "a"), (2, 1, 5, "regenerate", "assistant", "a")]
    df = spark.createDataFrame([(*e, "x") for e in events], "conv_id long, seq long, turn long, kind string, role string, text string, event string")
    got = {(r.conv_id, r.turn): (r.role, r.text) for r in chat.final_messages(df).collect()}
    assert got == {(1, 1): ("user", "hello?"), (1, 2): ("assistant", "hello"), (None, 1): (None, ""), (2, 5): ("assistant", "a")}


def test_transcripts_read_back_exactly(spark):
    rows = [(i % 4 if i % 4 else None, i if i % 5 else None, [None, "user", "assistant", "a ###\nb"][i % 3 if i % 7 else 3], t)
            for i, t in enumerate([*ODD, None, "long " * 100_000, *ODD])]
    df = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, segments int")
    out = chat.rendered(df).select("conv_id", "segments", chat.turns_of(chat.transcript(F.col("segments"))).alias("turns")).collect()
    assert len(out) == 4
    for r in out:
        want = sorted((-1 if n is None else n, role or "", text or "") for c, n, role, text in rows if c == r.conv_id)
        assert [tuple(t) for t in r.turns] == [t[1:] for t in want]
        assert sum(s.loss for s in r.segments) == sum(role == "assistant" for _, role, _ in want)
    assert chat.transcript_summary(chat.rendered(df.limit(0))).collect() == []


# -- hard negatives -------------------------------------------------------------
@pytest.mark.parametrize("size", [1, 90, 40_000, 1 << 24])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(size)
    a, b = rng.integers(-size, size, (7, 33)), rng.integers(-size, size, (50, 33))
    assert (hard_negatives.packed_products(a, b) == a @ b.T).all()


def mined(rows):
    """The same search over all pairs."""
    kept = {}
    for i, v, label in sorted((r for r in rows if None not in r), key=lambda r: (r[0], r[2], r[1])):
        if i not in kept and None not in v and all(map(math.isfinite, v)):
            kept[i] = label, [math.floor(256 * x) for x in v]
    out = []
    for a, (label, v) in kept.items():
        if a % 10:
            continue
        score = {i: sum(x * y for x, y in zip(v, w)) for i, (_, w) in kept.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if kept[i][0] == label and i != a][:5]:
            found = [i for i in order if kept[i][0] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:10]
            out += [(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(found)]
    return sorted(out)


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(i, [round(rng.gauss(0.2, 0.4), 2) for _ in range(6)], rng.randrange(3)) for i in range(300)]
    rows += [(i, [0.5] * 6, i % 3) for i in range(300, 360)]  # equal vectors: ties everywhere
    rows += [(400, None, 1), (410, [0.1] * 6, None), (None, [0.1] * 6, 1), (420, [math.nan] + [0.1] * 5, 1),
             (430, [None] + [0.1] * 5, 1), (440, [math.inf] * 6, 2), (450, [0.5, 0.5], 1), (460, [], 1), rows[0], (20, [9.0] * 6, 2)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, score string")
    anchors = F.col("vec_id") % 10 == 0
    assert sorted(map(tuple, hard_negatives.hard_negatives(df, anchors).collect())) == mined(rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "CHUNK_ROWS", 9)
    assert sorted(map(tuple, hard_negatives.hard_negatives(df, anchors).collect())) == mined(rows)
    assert hard_negatives.hard_negatives(df.limit(0), anchors).collect() == []
