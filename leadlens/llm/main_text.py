"""The main text of web pages, found by inducing a wrapper for every host.

Pages of one host come from few templates.  Their DOM trees are aligned by simple
tree matching; runs of like siblings count as one node, since lists and paragraphs
vary in number.  Each task grows one tree, the wrapper, for every host from all pages
it reads, and the wrappers of a host are aligned with each other in the same way.

The slot with most varying prose shows where a host keeps its articles.  Slots around
it that nearly all pages have are template if they hold mainly links or if they are
short and stand before the headline or after the article, whatever their text; so is
text that stays the same on nearly all pages.  Every page is then aligned with its
host's wrapper and gives all its text but for the template.  Elements and classes that
say what they are, as ``nav`` or ``ad-slot``, are left out as well, unless the wrapper
shows that the articles are in there.  Spark sums the texts in each slot, so no task or
group ever holds a host.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from functools import partial
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.tables import written

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
# Elements whose text is no text of the page, and those that say to be no part of an article.
UNREAD = frozenset("head script style noscript template button select textarea iframe object svg canvas".split())
OUTSIDE = frozenset("nav footer aside form dialog menu".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset("p ul ol li dl dt dd table tbody tr td th pre blockquote figure figcaption".split())
# A class or id that says what an element is: 'site-footer' and 'ad-slot', but not 'has-sidebar' or 'comments-open'.
OUTSIDE_NAMES = re.compile(
    r"(?!(?:has|is|no|with|without)[_-])side|(?!(?:has|is|no|with|without)[_-])(?:\w+[_-])*"
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|newsletter|subscribe|sidebar|menu|nav\w*|"
    r"breadcrumbs?|pagination|footer|masthead|share|social|related|recommended|comments?|replies|disqus|login|signup)"
    r"(?:[_-](?:area|bar|block|box|container|form|inner|items?|links?|list|section|slot|unit|widget|wrap|wrapper))*", re.I)
OUTSIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LISTS = frozenset("ul ol dl table tbody thead select".split())
SPACES = re.compile(r"\s+")
LEAST_PAGES, USUAL = 4, 0.8
# Least share of links in a menu, largest share of a part beside the article, and largest share of prose outside a wrongly marked one.
LINKED, SHORT, LITTLE = 0.5, 0.1, 0.05
MODELS, LARGEST = 2_000, 1_000
DEEPEST = 150


class Node:
    """An element: its label, whether it is unread or marked as outside the article, and its children, elements or strings."""

    __slots__ = ("tag", "label", "unread", "outside", "children")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".strip()
        self.tag = tag
        self.label = f"{tag}.{(attributes.get('class') or '').strip()}" if attributes.get("class") else tag
        self.unread = tag in UNREAD or "hidden" in attributes
        self.outside = (tag in OUTSIDE or attributes.get("role") in OUTSIDE_ROLES
                        or (tag not in ("html", "body", "article", "main") and any(map(OUTSIDE_NAMES.fullmatch, names.split()))))
        self.children: list[Node | str] = []


class _Builder(HTMLParser):
    """Builds a tree as browsers do for the usual omissions: unclosed paragraphs, items, cells and inline tags."""

    def __init__(self, marks: bool):
        super().__init__(convert_charrefs=True)
        self.marks = marks
        self.root = Node("html", {})
        self.open = [self.root]

    def _close(self, tags: set[str], stop: frozenset[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in stop:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag not in INLINE and tag not in VOID or tag == "hr":
            self._close({"p"}, frozenset(("td", "th", "button", "object")))
        if tag in CLOSED_BY:
            self._close(CLOSED_BY[tag], LISTS)
        if tag == "header" and any(n.tag in ("article", "main") for n in self.open):
            tag = "div"  # an article's own header is part of it
        node = Node(tag, dict(attrs))
        node.outside = self.marks and (node.outside or tag == "header")
        if len(self.open) > DEEPEST and tag not in VOID:
            if not (node.outside or node.unread):
                self.open.append(self.open[-1])  # like browsers, read what is nested too deep as part of what holds it
                return
            node.unread = True
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag, "header"} if tag == "header" else {tag},
                    frozenset() if tag not in INLINE and tag != "p" else frozenset(("article", "main", "div", "section", "td", "li", "body")))

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)


def parse(html: str, marks: bool = True) -> Node:
    """The element tree of a page; malformed markup is read as far as it goes.

    Without ``marks`` no element counts as marked as outside the article.
    """
    builder = _Builder(marks)
    builder.feed(html)
    builder.close()
    return builder.root


def blocks(node: Node, dropped: frozenset[int] = frozenset()) -> list[str]:
    """Texts of the blocks in ``node`` in page order, without ``dropped`` nodes and those marked as outside."""
    found, line = [], []

    def end() -> None:
        text = SPACES.sub(" ", "".join(line)).strip()
        if text:
            found.append(text)
        line.clear()

    stack: list[Node | str | None] = node.children[::-1]
    while stack:
        item = stack.pop()
        if item is None:
            end()
        elif isinstance(item, str):
            line.append(item)
        elif item.tag == "br":
            line.append(" ")
        elif not (item.unread or item.outside or id(item) in dropped):
            if item.tag not in INLINE and item.tag not in VOID:
                end()
                stack.append(None)
            stack.extend(reversed(item.children))
    end()
    return found


def link_chars(node: Node, dropped: frozenset[int] = frozenset()) -> int:
    """Characters of the links in ``node`` without ``dropped`` nodes."""
    found, stack = 0, [node]
    while stack:
        item = stack.pop()
        if item.tag == "a":
            found += sum(map(len, blocks(item, dropped)))
        else:
            stack += [c for c in item.children if isinstance(c, Node) and not c.unread and id(c) not in dropped]
    return found


class Shape:
    """A run of like siblings as one node of the tree to align."""

    __slots__ = ("label", "nodes", "parts")

    def __init__(self, label: str, nodes: list[Node]):
        self.label, self.nodes = label, nodes
        runs: list[tuple[str, list[Node]]] = []
        for child in (c for n in nodes for c in n.children if isinstance(c, Node)):
            if child.unread or child.tag in INLINE or child.tag in VOID:
                continue
            label = f"-{child.label}" if child.outside else child.label
            if runs and runs[-1][0] == label:
                runs[-1][1].append(child)
            else:
                runs.append((label, [child]))
        self.parts = [Shape(*run) for run in runs]

    def below(self) -> frozenset[int]:
        """Ids of the elements that belong to the parts."""
        return frozenset(id(n) for part in self.parts for n in part.nodes)

    @property
    def text(self) -> str:
        """The run's own text, without that of its parts."""
        parts = self.below()
        return "\n".join(line for n in self.nodes for line in blocks(n, parts))

    @property
    def links(self) -> int:
        """How many characters of the run's own text are links."""
        parts = self.below()
        return sum(link_chars(n, parts) for n in self.nodes)

    def clear(self) -> None:
        """Take the run's own text off the page; that of its parts stays."""
        parts = self.below()
        for n in self.nodes:
            n.children = [c for c in n.children if id(c) in parts]


def matching(a: Slot | Shape, b: Slot | Shape) -> tuple[int, list[tuple]]:
    """The largest order-keeping match of two trees whose roots match, and its pairs."""
    if a.label != b.label:
        return 0, []
    m, n = len(a.parts), len(b.parts)
    best = [[(0, None)] * (n + 1) for _ in range(m + 1)]
    for i in range(1, m + 1):
        for j in range(1, n + 1):
            size, pairs = matching(a.parts[i - 1], b.parts[j - 1])
            best[i][j] = max((best[i - 1][j - 1][0] + size, pairs), (best[i - 1][j][0], None), (best[i][j - 1][0], None), key=lambda x: x[0])
    pairs, i, j = [(a, b)], m, n
    while i and j:
        if best[i][j][1]:
            pairs += best[i][j][1]
            i, j = i - 1, j - 1
        elif best[i][j][0] == best[i - 1][j][0]:
            i -= 1
        else:
            j -= 1
    return best[m][n][0] + 1, pairs


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


class Slot:
    """A node of a wrapper: one place on the pages of a host."""

    __slots__ = ("label", "number", "trees", "parts")

    def __init__(self, label: str, number: int):
        self.label, self.number, self.trees = label, number, 0
        self.parts: list[Slot] = []

    def walk(self, depth: int = 0) -> Iterator[tuple[int, Slot]]:
        """This slot and all below it in page order, with their depths."""
        yield depth, self
        for part in self.parts:
            yield from part.walk(depth + 1)


class Wrapper:
    """The common tree of a host's pages, grown by what each further tree has and it has not.

    Beyond ``LARGEST`` slots the rarest go.  Text in no slot is never template.
    """

    def __init__(self):
        self.root, self.size, self.numbers = Slot("html", 0), 1, count(1)

    def add(self, tree: Slot | Shape) -> list[tuple[Slot, Slot | Shape]]:
        """Align ``tree``, insert its other nodes, and give the slot of each node."""
        if self.size > LARGEST:
            self._thin()
        pairs = matching(self.root, tree)[1]
        slots = {id(node): slot for slot, node in pairs}
        for slot, node in pairs:  # grows by the nodes inserted
            slot.trees += 1
            at = 0
            for part in node.parts:
                if id(part) in slots:
                    at = slot.parts.index(slots[id(part)]) + 1
                else:
                    slot.parts.insert(at, Slot(part.label, next(self.numbers)))
                    pairs.append((slot.parts[at], part))
                    self.size, at = self.size + 1, at + 1
        return pairs

    def _thin(self) -> None:
        least = 1
        while self.size > LARGEST // 2:
            least *= 2
            for _, slot in list(self.root.walk()):
                slot.parts = [p for p in slot.parts if p.trees >= least]
            self.size = sum(1 for _ in self.root.walk())


def planted(slots: Iterable[tuple[int, str, int]]) -> Slot:
    """The tree whose ``(depth, label, number)`` in page order are given."""
    path: list[Slot] = []
    for depth, label, number in slots:
        del path[depth:]
        slot = Slot(label, number)
        if path:
            path[-1].parts.append(slot)
        path.append(slot)
    return path[0]


FOUND = pa.schema([("host", pa.string()), ("wrapper", pa.int64()), ("slot", pa.int64()), ("text", pa.int64()), ("pages", pa.int64()),
                   ("chars", pa.int64()), ("links", pa.int64()), ("depths", pa.list_(pa.int32())), ("labels", pa.list_(pa.string())), ("numbers", pa.list_(pa.int64()))])


def _induce(batches: Iterator[pa.RecordBatch], marks: bool) -> Iterator[pa.RecordBatch]:
    """A wrapper for each host among a task's pages, and the digests and lengths of the texts in its slots."""
    names = count(TaskContext.get().partitionId() << 32)
    wrappers: dict[str, tuple[int, Wrapper]] = {}

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(FOUND), FOUND)], schema=FOUND)

    def trees() -> pa.RecordBatch:
        rows = []
        for host, (name, wrapper) in wrappers.items():
            depths, slots = zip(*wrapper.root.walk())
            rows.append((host, name, None, None, None, None, None, depths, [s.label for s in slots], [s.number for s in slots]))
        return packed(rows)

    for batch in batches:
        votes: Counter = Counter()
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            if not html:
                continue
            if host not in wrappers:
                if len(wrappers) >= MODELS:
                    yield trees()
                    wrappers.clear()
                wrappers[host] = next(names), Wrapper()
            name, wrapper = wrappers[host]
            for slot, node in wrapper.add(Shape("html", [parse(html, marks)])):
                text = node.text
                votes[host, name, slot.number, _digest(text), len(text), node.links] += 1
        yield packed([(*key, n, n * chars, n * links, None, None, None) for (*key, chars, links), n in votes.items()])
    yield trees()


def _joined(group: pd.DataFrame) -> pd.DataFrame:
    """One wrapper from those that tasks induced for a host: the slot of each of theirs, its depth and its label."""
    whole, found = Wrapper(), []
    for row in group.sort_values("wrapper").itertuples():
        found += [(row.wrapper, theirs.number, slot) for slot, theirs in whole.add(planted(zip(row.depths, row.labels, row.numbers)))]
    places = {id(slot): (at, depth) for at, (depth, slot) in enumerate(whole.root.walk())}
    rows = [(wrapper, number, *places[id(slot)], slot.label) for wrapper, number, slot in found if id(slot) in places]
    return pd.DataFrame(rows, columns=["wrapper", "slot", "place", "depth", "label"])


class Template(NamedTuple):
    """What a host's pages share: its wrapper, by slot the digest of text to leave out, and slots to leave out whole.

    ``around`` are short parts around the article, of at most ``longest`` characters;
    ``articles`` are marked as outside the article but hold it.
    """

    root: Slot
    texts: dict[int, int]
    menus: frozenset[int] = frozenset()
    around: frozenset[int] = frozenset()
    longest: float = 0
    articles: frozenset[int] = frozenset()


def template_of(slots: list[dict]) -> Template:
    """Judge the slots of a host.

    An article's own lines stay even if they recur, and so does everything on a host
    where more text is constant than not, as when all of its pages are copies.
    """
    slots = sorted(slots, key=lambda s: s["place"])
    root = planted((s["depth"], s["label"], s["place"]) for s in slots)
    n = len(slots)
    tags = [s["label"].lstrip("-").split(".")[0] for s in slots]
    above, path = [-1] * n, []
    for i, s in enumerate(slots):
        del path[s["depth"]:]
        above[i] = path[-1] if path else -1
        path.append(i)
    marked = [s["label"].startswith("-") for s in slots]
    for i in range(1, n):
        marked[i] |= marked[above[i]]
    plain = [s for i, s in enumerate(slots) if not marked[i]]
    if 2 * sum(s["chars"] for s in plain if s["constant"]) >= sum(s["chars"] for s in plain) > 0:
        return Template(root, {})

    def lineage(i: int) -> list[int]:
        found = [i]
        while above[found[-1]] >= 0:
            found.append(above[found[-1]])
        return found

    prose = [0 if s["constant"] else s["chars"] - s["links"] for s in slots]
    unmarked = sum(p for p, m in zip(prose, marked) if not m)
    misled = unmarked < LITTLE * sum(prose)
    most = max(range(n), key=lambda i: prose[i] if misled or not marked[i] else -1)
    if slots[most]["pages"] < LEAST_PAGES or not prose[most]:
        return Template(root, {})
    holders = lineage(most)
    articles = frozenset(slots[i]["place"] for i in holders if slots[i]["label"].startswith("-"))

    end, chars, links, headings = list(range(1, n + 1)), [s["chars"] for s in slots], [s["links"] for s in slots], [t in HEADINGS for t in tags]
    for i in range(n - 1, 0, -1):
        up = above[i]
        end[up] = max(end[up], end[i])
        chars[up], links[up], headings[up] = chars[up] + chars[i], links[up] + links[i], headings[up] or headings[i]
    named = [i for i in holders if tags[i] in ("article", "main")]
    whole = named[-1] if named else next(i for i in holders if tags[i] not in PARAGRAPHS)
    first, last = whole, end[whole]
    if tags[whole] in ("html", "body"):  # the article has no element of its own: it goes from its first paragraph to its last
        parts = [i for i in range(n) if above[i] == whole and (tags[i] in PARAGRAPHS and 2 * links[i] < chars[i] or i in holders)]
        first, last = parts[0], end[parts[-1]]
    longest = SHORT * sum(prose[first:last]) / slots[most]["pages"]

    menus, around, texts, i = set(), set(), {}, 1
    while i < n:
        beside = (end[i] <= first or i >= last) and slots[i]["pages"] >= USUAL * slots[most]["pages"]
        if first <= i < last:
            i = last
        elif beside and chars[i] and links[i] >= LINKED * chars[i]:
            menus.add(slots[i]["place"])
            i = end[i]
        elif beside and chars[i] <= longest * slots[i]["pages"] and (i >= last or any(headings[i + 1:last]) and not headings[i]):
            around.add(slots[i]["place"])
            i = end[i]
        else:
            i += 1
    for i, s in enumerate(slots):
        if s["constant"] and s["chars"] and not any(tags[j] in ("article", "main") for j in lineage(i)):
            texts[s["place"]] = s["text"]
    return Template(root, texts, frozenset(menus), frozenset(around), longest, articles)


def _strip(page: Node, host: Template) -> None:
    """Take a host's template off one of its pages."""
    for slot, node in matching(host.root, Shape("html", [page]))[1]:
        if slot.number in host.articles:
            for n in node.nodes:
                n.outside = False
        if slot.number in host.menus or slot.number in host.around:
            chars = sum(len(line) for n in node.nodes for line in blocks(n))
            if chars <= host.longest or slot.number in host.menus and sum(map(link_chars, node.nodes)) >= LINKED * chars:
                for n in node.nodes:
                    n.children = []
        elif slot.number in host.texts and _digest(node.text) == host.texts[slot.number]:
            node.clear()


def _extract(batches: Iterator[pa.RecordBatch], marks: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, hosts = [], {}
        for row, (host, html) in enumerate(zip(batch.column("host").to_pylist(), batch.column("html").to_pylist())):
            page = parse(html or "", marks)
            if html:
                if host not in hosts:
                    hosts[host] = template_of(batch.column("slots")[row].as_py())
                _strip(page, hosts[host])
            texts.append("\n".join(blocks(page)))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])


def main_texts(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html", marks: bool = True) -> DataFrame:
    """``id, url, text`` for every page: its main text, one line for each block.

    Character references are decoded and white space inside a block is one space.
    Only the host's template and, with ``marks``, elements marked as menus, forms and
    the like are left out.  Null or empty pages have an empty text; pages without a host
    in their URL count as one host.  Hosts of fewer than four pages have no template.
    Other columns are ignored.
    """
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"),
                        F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[^:/?#]+://([^/?#]*)", 1)).alias("host"))
    found = written(rows.select("host", "html").mapInArrow(
        partial(_induce, marks=marks), "host string, wrapper long, slot long, text long, pages long, chars long, links long, depths array<int>, labels array<string>, numbers array<long>"), "slots")
    slots = found.where("labels IS NOT NULL").select("host", "wrapper", "depths", "labels", "numbers").groupBy("host").applyInPandas(
        _joined, "wrapper long, slot long, place int, depth int, label string")
    texts = (found.where("labels IS NULL").join(slots, ["wrapper", "slot"]).groupBy("host", "place", "depth", "label", "text")
             .agg(F.sum("pages").alias("pages"), F.sum("chars").alias("chars"), F.sum("links").alias("links")))
    nodes = texts.groupBy("host", "place", "depth", "label").agg(
        F.sum("pages").alias("pages"), F.max(F.struct("pages", "text")).alias("most"), F.sum("chars").alias("chars"), F.sum("links").alias("links"))
    constant = (F.col("pages") >= LEAST_PAGES) & (F.col("most.pages") >= USUAL * F.col("pages"))
    wrappers = written(nodes.groupBy("host").agg(F.collect_list(F.struct(
        "place", "depth", "label", constant.alias("constant"), F.col("most.text").alias("text"), "pages", "chars", "links")).alias("slots")), "wrappers")
    key = pages.schema[id].dataType.simpleString()
    return rows.join(wrappers, "host", "left").select("id", "url", "host", "html", "slots").mapInArrow(
        partial(_extract, marks=marks), f"id {key}, url string, text string").withColumnsRenamed({"id": id, "url": url})


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored page and its length in characters."""
    texts = main_texts(spark.read.parquet(f"{root}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
