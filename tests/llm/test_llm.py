"""Operators on training text against brute-force versions, on small made-up rows.

The rows hold nulls, empty and very long texts, ties, repeats and foreign columns.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from leadlens.llm import (fingerprints, language_model, main_text, mixing, near_duplicates, pieces, quality_model,
                          quality_rules, repeated_passages, shards)
from conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string, key string"


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)
    vocabulary = [a + b for a in ("ba", "Do", "ké", "lu", "the") for b in ("", "n", "ra", "st.", "mi")]
    texts: list[str | None] = [None, "", " \n\t ", "one", "One", "two words", "x" * 5000]
    base = [rng.choice(vocabulary) + str(rng.randrange(40)) for _ in range(120)]
    for k in range(14):  # near copies of one text, some only linked through others
        words = list(base)
        for _ in range(k // 2):
            words[rng.randrange(120)] = f"new{rng.randrange(999)}"
        texts.append(" ".join(words))
    texts += [" ".join(base)] * 4
    texts += [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(1, 90))) + "\n" + " ".join(base[30:60]) for _ in range(12)]
    texts += ["buy now\n" * 30 + "### |", "\n".join(["same line here"] * 4 + ["other"]), " ".join(base * 40)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 - 5, t, ["en", None][i % 5 == 4], ["a", "b", None][i % 3], "extra", "extra") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, id="doc_id"):
    return {r[id]: r for r in df.collect()}


def test_near_duplicates_match_all_pairs(docs, empty):
    sets = {}
    for r in docs.collect():
        w = WORD.findall((r.text or "").lower())
        sets[r.doc_id] = frozenset(zip(w, w[1:], w[2:])) if len(w) > 2 else frozenset([tuple(w)] if w else [])
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = by_id(near_duplicates.near_duplicates(docs, shingle=3, percent=85), "id")
    assert {i: (r.n_shingles, r.component) for i, r in got.items()} == {i: (len(sets[i]), root[i]) for i in sets}
    assert len(set(root.values())) < len(root) - 5
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_links_of_a_cluster_in_blocks(docs, monkeypatch):
    whole = by_id(near_duplicates.near_duplicates(docs, shingle=3, percent=85), "id")
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)
    assert by_id(near_duplicates.near_duplicates(docs, shingle=3, percent=85), "id") == whole


def test_repeated_passages_match_a_scan(docs, empty):
    seen, want = set(), {}
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        w = WORD.findall(r.text or "")
        gone = set()
        for k in range(len(w) - 19):
            if tuple(w[k:k + 20]) in seen:
                gone.update(range(k, k + 20))
            seen.add(tuple(w[k:k + 20]))
        want[r.doc_id] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone) if gone else r.text)
    got = by_id(repeated_passages.remove_repeated_passages(docs))
    assert {i: (r.n_words, r.n_removed, r.text) for i, r in got.items()} == want
    assert all(r.key == "extra" for r in got.values())
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_first_of_repeated_rows_keeps_its_passages(spark):
    text, other = (" ".join(f"{w}{i}" for i in range(30)) for w in "ab")
    rows = [(1, text), (1, text), (2, text), (None, other), (None, other), (None, text)]
    for parts in (1, 6):
        got = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)).collect()
        assert Counter((r.doc_id, r.text) for r in got) == Counter([(1, text), (1, text), (2, ""), (None, other), (None, ""), (None, "")])


@pytest.mark.parametrize("period, members", repeated_passages.COVERS.items())
def test_covers_hold_every_difference(period, members):
    assert {(a - b) % period for a in members for b in members} == set(range(period))


def test_quality_counts_and_guarantee(spark, docs, empty):
    got = by_id(quality_rules.text_measures(docs))
    for r in docs.collect():
        text = r.text or ""
        w = WORD.findall(text)
        windows = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        covered = {j for k in range(len(w) - 4) if windows[tuple(w[k:k + 5])] > 1 for j in range(k, k + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert [got[r.doc_id][c] for c in quality_rules.BASE] == [
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)]
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(i, good if i % 10 else good + " |" * 30, "en", None, "", "") for i in range(3000)]
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(3000)], "doc_id long, quality int")
    verdicts = by_id(quality_rules.apply_rules(quality_rules.text_measures(spark.createDataFrame(rows, SCHEMA)), labels))
    assert all(r.kept == (i % 10 > 0) for i, r in verdicts.items())
    assert quality_rules.apply_rules(quality_rules.text_measures(empty), labels).count() == 0


def test_binomial_tail_is_exact():
    want = sum(math.comb(50, k) * 0.1**k * 0.9 ** (50 - k) for k in range(4))
    assert math.isclose(quality_rules.binomial_tail(3, 50, 0.1), want)


def test_shards_are_even_and_complete(spark, empty):
    rng = random.Random(1)
    rows = [(rng.randrange(300) if i % 3 else 7, i, rng.randrange(1, 90)) for i in range(4000)] + [(None, None, None)]
    table = spark.createDataFrame(rows, "key long, tie long, size long")
    got = shards.sharded(table, 8).collect()
    sizes, slots = Counter(), defaultdict(list)
    for r in got:
        sizes[r.shard] += r["size"] or 0
        slots[r.shard].append(r.slot)
    mean = sum(sizes.values()) / 8
    assert len(got) == len(rows) and all(abs(sizes[s] - mean) <= 0.05 * mean for s in range(8))
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert shards.sharded(table.limit(0), 8).count() == 0


def test_shards_keep_equal_texts_together(spark, tmp_path):
    """Groups of 8 % of a shard stay whole; one text that fills a third of the table is cut."""
    rng = random.Random(3)
    groups = [f"text {g} " * 20 for g in range(200)]
    texts = [g for g in groups for _ in range(10)] + [None, ""]
    for name, extra in (("even", []), ("hot", ["hot text " * 20] * 1000)):
        rows = list(enumerate(rng.sample(texts + extra, len(texts + extra))))
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        got = shards.document_shards(spark, f"{tmp_path}/{name}").collect()
        text, found, sizes, slots = dict(rows), defaultdict(set), Counter(), defaultdict(list)
        for r in got:
            assert (r["size"], r.text_crc32) == (len(text[r.doc_id] or "") + 1, zlib.crc32((text[r.doc_id] or "").encode()))
            found[text[r.doc_id]].add(r.shard)
            sizes[r.shard] += r["size"]
            slots[r.shard].append(r.slot)
        mean = sum(sizes.values()) / 16
        assert len(got) == len(rows) and all(abs(sizes[s] - mean) <= 0.1 * mean for s in range(16))
        assert all(sorted(v) == list(range(len(v))) for v in slots.values())
        assert all(len(found[g]) == 1 for g in groups) and (not extra or len(found[extra[0]]) > 4)


def test_columns_of_any_name_are_kept(spark):
    names = ["before", "place", "bucket", "missing", "whole", "bucket_", "order_", "source_", "border", "last", "inside", "more", "n", "rest", "low"]
    table = spark.createDataFrame([(i, i, 5, "ab"[i % 2], *range(i, i + len(names))) for i in range(60)],
                                  "key long, tie long, size long, source string, " + ", ".join(f"`{n}` long" for n in names))
    for got in (shards.sharded(table, 3), mixing.mixed_sources(table)):
        assert sorted(got.select(table.columns).collect()) == sorted(table.collect())


def test_mixed_words_reach_the_shares_of_their_sources(spark, tmp_path):
    """The whole job against shares found by trying every set of sources that stop at three times their size."""
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * rng.randrange(40)) or None, [None, "é", "Z", "a", "tiny"][min(4, i % 60) if i % 60 < 5 else i % 3]) for i in range(3000)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    weight = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), [5, 2, 1, 5, 2]))
    for full in sorted((frozenset(s for k, s in enumerate(sizes) if n >> k & 1) for n in range(1 << len(sizes))), key=len):
        left, open_ = sum(sizes.values()) - 3 * sum(sizes[s] for s in full), sum(w for s, w in weight.items() if s not in full)
        want = {s: 3 * sizes[s] if s in full else left * weight[s] / max(1, open_) for s in sizes}
        if all((left * weight[s] > 3 * sizes[s] * open_) == (s in full) for s in sizes):
            break
    taken, source_of = Counter(), {i: s for i, _, s in rows}
    for r in (got := mixing.mixed_documents(spark, str(tmp_path)).collect()):
        source = source_of[r.doc_id]
        assert r.taken <= 3 * r["size"] and r.source_size == sizes[source] and math.isclose(r.target, want[source])
        taken[source] += r.taken
    assert len(got) == len(rows) and all(abs(taken[s] - want[s]) <= 40 for s in sizes)


def test_mixture_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, [None, "a", "b", "c"][min(3, i % 9)], rng.randrange(0, 50)) for i in range(3000)]
    got = mixing.mixed_sources(spark.createDataFrame(rows, "key long, source string, size long")).collect()
    taken, target = Counter(), {}
    for r in got:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r["size"]
        target[r.source] = r.target
    assert len(got) == 3000 and math.isclose(sum(target.values()), sum(r[2] for r in rows))
    assert all(abs(taken[s] - target[s]) <= 50 for s in target)
    assert mixing.water_filled([10, 100], [1, 1], 110, 3) == [30.0, 80.0]
    assert mixing.mixed_sources(spark.createDataFrame([], "key long, source string, size long")).count() == 0


def test_pieces_equal_the_library_and_decode(docs, empty):
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=pieces.default_model())
    got = by_id(pieces.encoded(docs, pieces.default_model()))
    for r in docs.collect():
        assert got[r.doc_id].pieces == library.encode(r.text or "") and got[r.doc_id].exact == (r.text is not None or True)
    assert pieces.encoded(empty, pieces.default_model()).count() == 0


def test_fingerprints_share_long_passages(spark, docs):
    text = " ".join(f"w{i}" for i in range(60))
    rows = spark.createDataFrame([(1, text), (2, "other start " + text[:80]), (3, text), (4, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in fingerprints.winnowed(rows, "text", "f").withColumn("h", fingerprints.hashes(F.col("f")))
           .withColumn("p", fingerprints.places(F.col("f"))).collect()}
    assert got[1].f == got[3].f and got[4].f == [] and set(got[1].h) & set(got[2].h)
    assert got[1].p == sorted(got[1].p) and max(b - a for a, b in zip(got[1].p, got[1].p[1:])) <= 8
    assert fingerprints.winnowed(docs, "text", "f").count() == docs.count()


def test_next_rows_form_one_ring(docs):
    ids = sorted(r.doc_id for r in docs.collect())
    got = by_id(fingerprints.following(docs.select("doc_id"), "doc_id"))
    assert {i: r.next_id for i, r in got.items()} == dict(zip(ids, ids[1:] + ids[:1]))


def back_off_model(texts):
    """``(single, pair)``: probabilities of a word and of a word after another, counted plainly from tokenized ``texts``."""
    words = Counter(w for t in texts for w in t)
    pairs = Counter(p for t in texts for p in zip([None, *t], t))
    histories = Counter()
    for (before, _), n in pairs.items():
        histories[before] += n

    def kept(counts):
        factors = language_model.discounts(Counter(counts.values()))
        return {k: n * factors.get(n, 1) for k, n in counts.items()}
    p = {w: d / (sum(words.values()) + 1) for w, d in kept(words).items()}
    q = {(b, w): d / (histories[b] + 1) for (b, w), d in kept(pairs).items()}
    after = defaultdict(list)
    for b, w in q:
        after[b].append(w)
    weight = {b: (1 - sum(q[b, w] for w in ws)) / (1 - sum(p[w] for w in ws)) for b, ws in after.items()}
    unknown = 1 - sum(p.values())
    return words, lambda w: p.get(w, unknown), lambda b, w: q.get((b, w), weight.get(b, 1) * p.get(w, unknown))


@pytest.mark.parametrize("slice_bytes, part_tokens", [(4 << 20, 2 << 20), (600, 500)])
def test_text_scores_match_a_plain_back_off_model(spark, tmp_path, empty, monkeypatch, slice_bytes, part_tokens):
    monkeypatch.setattr(language_model, "PART_TOKENS", part_tokens)
    monkeypatch.setattr(language_model, "SLICE_BYTES", slice_bytes)
    texts = made_up_texts()
    ids = [None, 7, 7, *range(10, 7 + len(texts))]
    spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").coalesce(2).write.parquet(f"{tmp_path}/documents.parquet")
    tokens = [[*WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)})), "\n"] for t in texts]
    held_out = [i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i in ids]
    words, single, after = back_off_model([t for i, t, out in zip(ids, tokens, held_out) if i is not None and not out])
    for before in (None, "the", "never seen"):
        assert math.isclose(sum(after(before, w) for w in words) + after(before, "never seen"), 1, rel_tol=1e-9)
    total = sum(words.values())
    want = sorted((i or -1, len(t), sum(w in words for w in t), total,
                   round(sum(math.log10((words[w] + 1) / (total + len(words) + 1)) for w in t), 6),
                   round(sum(math.log10(after(b, w)) for b, w in zip([None, *t], t)), 6)) for i, t in zip(ids, tokens))
    got = sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6), round(r.score, 6))
                 for r in language_model.document_scores(spark, str(tmp_path)).collect())
    assert all(np.allclose(g, w, rtol=0, atol=2e-6) for g, w in zip(got, want, strict=True))
    assert language_model.text_scores(empty, F.lit(True)).count() == 0


def test_network_gradients_and_scores(docs):
    texts, labels = [b"good words stand here, " * 9, b"### $$$ !!! " * 20] * 20, [1, 0] * 20
    net = quality_model.train(texts, labels, epochs=6)
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    assert ((net.scores(data, offsets) > 0.5) == np.array(labels, bool)).all()
    scores = quality_model.quality_scores(docs, docs.withColumn("quality", F.lit(1)).limit(0)).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)


def test_main_text_of_unmarked_and_marked_pages(spark):
    page = ("<body><div class='top'><p>Site name</p></div><div class='menu'><a>Home</a></div><div class='x'><h2>Title {0} &amp; more</h2>"
            "<p>First <b>bold</b>\n text {0} goes on for a while.<p>Second<br>paragraph {0}.<ul><li>one {0}<li>two</ul>"
            "<div class='comments'><p>reader says {0}</p></div></div><form>Search</form><footer>end</footer>")
    rows = [(i, "http://a.example/1", page.format(i)) for i in range(6)] + [(6, None, None), (7, "x", ""), (8, "http://b.example/", "<p>a<p>b &lt;")]
    got = by_id(main_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    assert got[3].text == "Title 3 & more\nFirst bold text 3 goes on for a while.\nSecond paragraph 3.\none 3\ntwo"
    assert [got[i].text for i in (6, 7, 8)] == ["", "", "a\nb <"]


def test_scores_do_not_depend_on_neighbours():
    texts = [b"", b"x" * 504, b"### $$$", b"", b"good words " * 93, b"y" * 512, b"Another text"]
    net = quality_model.train([b"good words stand here, " * 9, b"### $$$ !!! " * 20] * 20, [1, 0] * 20, epochs=2)

    def scores(parts):
        return net.scores(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)]))
    assert np.allclose(scores(texts), [scores([t])[0] for t in texts], rtol=0, atol=1e-6)


def page_lines(spark, pages):
    """Main texts of one host's pages, read by one task."""
    rows = spark.createDataFrame([(i, "http://a.example/", html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    return [r.text.split("\n") for r in main_text.main_texts(rows.coalesce(1)).orderBy("page_id").collect()]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text_keeps_short_parts_beside_a_long_one(spark, tag):
    page = "<div class='top'>Site name</div><{0}><h1>Title {1}</h1><div class='entry'><p>{2}</p></div></{0}>"
    bodies = [f"long text {i} " * 60 + "end" for i in range(6)]
    assert page_lines(spark, [page.format(tag, i, b) for i, b in enumerate(bodies)]) == [[f"Title {i}", b] for i, b in enumerate(bodies)]


def test_main_text_aligns_pages_that_have_one_more_part(spark):
    page = "{}<h1>Title {}</h1><div>{}</div><h2>About</h2><section>Site name</section>"
    bodies = [f"long text {i} " * 9 + "end" for i in range(8)]
    more = "<div>Read this first</div><section>Only here</section>"
    assert page_lines(spark, [page.format(more * (i == 5), i, b) for i, b in enumerate(bodies)]) == [
        ["Read this first", "Only here"] * (i == 5) + [f"Title {i}", b] for i, b in enumerate(bodies)]


@pytest.mark.parametrize("first", [None, "<p>Moved</p>", "<table><tr><td>Other type</table>"])
def test_main_text_finds_the_template_whatever_page_comes_first(spark, first):
    pages = [first] + [f"<div class='top'>Site name</div><h1>Title {i}</h1><p>text {i} goes on for a while</p>" for i in range(6)]
    assert page_lines(spark, pages)[1:] == [[f"Title {i}", f"text {i} goes on for a while"] for i in range(6)]


@pytest.mark.parametrize("end", ["<div>© a.example {0} words {0}</div>", "<div><p>Words of the day {0}</p></div>"])
@pytest.mark.parametrize("article", ["<article><h1>Title {0}</h1><p>{1}</p></article>", "<h1>Title {0}</h1><p>{1}</p>",
                                     "<div class='has-sidebar'><h1>Title {0}</h1><div><p>{1}</p></div></div>"])
def test_main_text_leaves_out_unmarked_parts_whose_text_varies(spark, article, end):
    page = "<ul><li><a>Item {0}</a><li><a>Other {0}</a></ul><div>Buy {0} now</div>" + article + end
    bodies = [f"long text {i} " * 60 + "end" for i in range(8)]
    assert page_lines(spark, [page.format(i, b) for i, b in enumerate(bodies)]) == [[f"Title {i}", b] for i, b in enumerate(bodies)]


def test_main_text_finds_articles_in_elements_marked_as_something_else(spark):
    page = "<nav><a>Item {0}</a></nav><form class='comments'><h1>Title {0}</h1><p>{1}</p></form><footer>About {0}</footer>"
    bodies = [f"long text {i} " * 60 + "end" for i in range(8)]
    assert page_lines(spark, [page.format(i, b) for i, b in enumerate(bodies)]) == [[f"Title {i}", b] for i, b in enumerate(bodies)]


@pytest.mark.parametrize("tag", ["div", "nav", "span"])
def test_main_text_reads_deeply_nested_pages(spark, tag):
    assert page_lines(spark, [f"<{tag}>" * 5000 + "menu" + f"</{tag}>" * 5000 + "<p>text</p>"])[0][-1].endswith("text")


def test_pipeline_stages_keep_rows_without_an_id_of_their_own(spark):
    texts = [" ".join(f"{w}{i}" for i in range(30)) for w in "abcdef"]
    ids = [None, None, 7, 7, 7, 8]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in zip(ids + [7, None], texts + [texts[5], texts[2]])],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.distinct_documents(spark, docs, "")
    assert sorted(r.text for r in got.collect()) == sorted(texts) and got.where("doc_id IS NULL").count() == 2
    assert sorted(r.text for r in corpus_pipeline.mixture(spark, docs, "").collect()) == sorted(texts + [texts[5], texts[2]])


def test_pipeline_stages_keep_their_columns(spark):
    root = data_dir("sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    before = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, root)
        assert after.columns == docs.columns and dict(after.dtypes) == dict(docs.dtypes)
        before = after
    encoded = corpus_pipeline.STAGES[-1][1](spark, before, root)
    assert encoded.where("exact").count() == before.count() > 0
    digest = hashlib.sha256("".join(sorted(r.text for r in before.collect())).encode()).hexdigest()
    assert len(digest) == 64


def test_gradients_match_finite_differences():
    texts = [b"good words stand here, " * 60, b"### $$$ !!! ", b"", b"some 12 mixed WORDS\n" * 31]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    labels = np.array([1, 0, 0, 1])
    net = quality_model.train(texts, labels.tolist(), epochs=1)
    net.filters, net.offsets, net.output = (v.astype(np.float64) for v in (net.filters, net.offsets, net.output))

    def loss():
        p = net.scores(data, offsets)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))
    rng = np.random.default_rng(1)
    for values, gradient in zip((net.filters, net.offsets, net.output), net.gradients(data, offsets, labels)):
        for at in rng.integers(0, values.size, 8):
            before = values.flat[at]
            values.flat[at] = before + 1e-3
            up = loss()
            values.flat[at] = before - 1e-3
            down = loss()
            values.flat[at] = before
            assert (up - down) / 2e-3 == pytest.approx(gradient.flat[at], abs=2e-4)


def test_training_texts_are_chosen_by_their_labels(spark, docs):
    labels = spark.createDataFrame([(i * 3 - 5, int(i < 20)) for i in range(60)] + [(None, 1), (-5, None), (9999, 0)], "doc_id long, quality int")
    few = quality_model.training_texts(docs, labels, 8)
    assert few == quality_model.training_texts(docs.repartition(5), labels.repartition(3), 8)
    assert sum(q for _, q in few) == 8 and len(few) <= 16
    everything = quality_model.training_texts(docs, labels, 100)
    assert len(everything) == docs.where("doc_id < 175").count()


@pytest.mark.parametrize("names", ["site has-sidebar", "content no-sidebar", "post comments-open", "left-side story", "share-price report"])
def test_classes_that_only_mention_outside_parts_keep_articles(spark, names):
    pages = [f"<body><div class='{names}'><h1>Title {i}</h1><p>Text {i} of the article.</p></div><div class='site-footer'>end {i}</div>"
             f"<div class='ad-slot'>buy {i}</div></body>" for i in range(5)]
    assert page_lines(spark, pages) == [[f"Title {i}", f"Text {i} of the article."] for i in range(5)]


def test_deeply_nested_pages_are_read(spark):
    pages = ["<div>" * 5000 + f"<p>deep {i}</p><script>x</script>" + "</div>" * 5000 for i in range(3)]
    assert page_lines(spark, pages) == [[f"deep {i}"] for i in range(3)]


def test_every_row_is_fingerprinted_once(spark, tmp_path):
    """Repeated and null ids through the whole job, against the same rows with ids of their own."""
    texts = ["one two three four five six", None, "b " * 40, "c d e f g h", ""]
    for name, ids in (("odd", [7, 7, 7, None, 9]), ("plain", [0, 1, 2, 4, 3])):
        (spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
         .withColumns({"lang": F.lit("en"), "source": F.lit("a"), "n_chars": F.length("text").cast("long")}).write.parquet(f"{tmp_path}/{name}/documents.parquet"))
    odd, plain = (fingerprints.fingerprint_robustness(spark, f"{tmp_path}/{name}").collect() for name in ("odd", "plain"))
    assert Counter(r.doc_id for r in odd) == Counter([7, 7, 7, None, 9])
    assert Counter(r.fingerprint for r in odd) == Counter(r.fingerprint for r in plain)
