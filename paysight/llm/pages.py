"""Main text of web pages: boosted trees over the nodes of the page.

Each page is parsed into a tree of elements. Every element gets features: how
much text and link text its subtree holds for its number of tags, words in its
name, class and id, its depth and its siblings. Gradient-boosted trees, trained
on pages whose elements declare what they are, judge whether an element belongs
to the article. Decoding goes from the root down: an element that is judged
furniture closes its whole subtree, so no menu inside an article and no article
inside a menu can contradict it. An element with most of the page's text outside
links is never furniture, whatever its names say: layouts are named after their parts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.llm.common import read, whole_text

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head title script style noscript template iframe svg canvas object select textarea option".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
CLOSES_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
BLOCKS = frozenset("p pre blockquote li td h1 h2 h3 h4 h5 h6".split())
SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"li": {"ul", "ol", "menu"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"}, "dt": {"dl"}, "dd": {"dl"}, "option": {"select"}}
# Words in tag names, classes, ids and roles that tell what an element is for.
WORDS = {
    "article": "article main content post entry story body text",
    "menu": "nav navigation menu breadcrumb breadcrumbs pagination pager toc",
    "frame": "header footer banner masthead copyright colophon",
    "side": "aside sidebar side widget related recommended more",
    "advert": "ad ads advert advertisement sponsor sponsored promo promotion",
    "notice": "cookie cookies consent notice popup modal overlay alert newsletter subscribe signup paywall",
    "talk": "comment comments respond reply replies disqus discussion reviews",
    "form": "form search login button toolbar share social",
}
FURNITURE = [w for w in WORDS if w != "article"]
WORD_OF = {word: kind for kind, words in WORDS.items() for word in words.split()}


@dataclass
class Node:
    tag: str
    parent: Node | None
    names: frozenset = frozenset()
    children: list = field(default_factory=list)  # elements and texts in page order
    chars: int = 0
    linked: int = 0
    free: int = 0  # characters that are shown and not linked
    tags: int = 1
    depth: int = 0
    place: int = 0


class Tree(HTMLParser):
    """Elements of a page, with the end tags that authors leave out."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)
        self.nodes = [self.root]
        self.feed(html)
        self.close()
        for node in reversed(self.nodes):
            node.free += sum(len(c.strip()) for c in node.children if isinstance(c, str))
            if node.tag == "a":
                node.linked = node.chars
            if node.tag == "a" or node.tag in HIDDEN:
                node.free = 0
            if node.parent:
                node.parent.free += node.free
                node.parent.chars += node.chars
                node.parent.linked += node.linked
                node.parent.tags += node.tags

    def mostly(self, node: Node) -> bool:
        """Whether the element holds most of the page's text outside links."""
        return 2 * node.free > self.root.free

    def _leave(self, tags, stop=()) -> None:
        node = self.at
        while node.parent and node.tag not in tags:
            if node.tag in stop:
                return
            node = node.parent
        if node.parent:
            self.at = node.parent

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            self.root.names |= self._names(tag, attrs)
            return
        if tag in CLOSES_P:
            self._leave({"p"}, CLOSES_P - {"p"})
        if tag in SAME:
            self._leave(SAME[tag], SCOPES[tag])
        node = Node(tag, self.at, self._names(tag, attrs), depth=self.at.depth + 1, place=len(self.at.children))
        self.at.children.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        node = self.at
        while node.parent and node.tag != tag:
            node = node.parent
        if node.parent:
            self.at = node.parent

    def handle_data(self, data):
        self.at.children.append(data)
        self.at.chars += len(data.strip())

    @staticmethod
    def _names(tag, attrs) -> frozenset:
        said = " ".join([tag, *(v for k, v in attrs if k in ("class", "id", "role") and v)])
        said = re.sub(r"([a-z])([A-Z])", r"\1 \2", said)
        return frozenset(WORD_OF[w] for w in re.findall(r"[a-z]+", said.lower()) if w in WORD_OF)


def features(node: Node) -> list[float]:
    """What the trees see of an element."""
    siblings = len(node.parent.children) if node.parent else 1
    return [
        np.log1p(node.chars),
        node.chars / node.tags,
        node.linked / max(node.chars, 1),
        node.depth,
        node.place / siblings,
        siblings,
        node.chars / max(node.parent.chars if node.parent else node.chars, 1),
        node.tag in INLINE,
        node.tag[0] == "h" and node.tag[1:].isdigit(),
        node.tag in ("p", "pre", "blockquote", "li", "td"),
        *(kind in node.names for kind in WORDS),
    ]


@dataclass
class BoostedTrees:
    """Gradient-boosted regression trees on log-odds, each kept as arrays of its nodes."""

    base: float = 0.0
    trees: list = field(default_factory=list)

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for split, cut, value in self.trees:
            at = np.ones(len(x), int)
            while (split[at] >= 0).any():
                deeper = split[at] >= 0
                at = np.where(deeper, 2 * at + (x[np.arange(len(x)), np.maximum(split[at], 0)] > cut[at]), at)
            total += value[at]
        return total

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, rounds: int = 30, depth: int = 3, rate: float = 0.3) -> BoostedTrees:
        """Fit by the gradient and curvature of the logistic loss; cuts lie at 32 quantiles of a feature at most."""
        mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        model = cls(float(np.log(mean / (1 - mean))))
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[:-1])) for column in x.T]
        total = model.score(x)
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-total))
            slope, bend = y - p, p * (1 - p)
            split, cut, value = np.full(2 << depth, -1), np.zeros(2 << depth), np.zeros(2 << depth)
            at = np.ones(len(x), int)
            for node in range(1, 2 << depth):
                rows = np.flatnonzero(at == node)
                g, h = slope[rows].sum(), bend[rows].sum()
                value[node] = rate * g / (h + 1)
                if node >= 1 << depth or len(rows) < 20:
                    continue
                best = 1e-6
                for i, levels in enumerate(cuts):
                    bin_ = np.searchsorted(levels, x[rows, i])  # rows above level k have a bin over k
                    gl = np.cumsum(np.bincount(bin_, slope[rows], len(levels) + 1))[:-1]
                    hl = np.cumsum(np.bincount(bin_, bend[rows], len(levels) + 1))[:-1]
                    gain = gl**2 / (hl + 1) + (g - gl) ** 2 / (h - hl + 1) - g**2 / (h + 1)
                    k = int(gain.argmax())
                    if gain[k] > best:
                        best, split[node], cut[node] = gain[k], i, levels[k]
                if split[node] >= 0:
                    at[rows] = 2 * node + (x[rows, split[node]] > cut[node])
            model.trees.append((split, cut, value))
            total = total + value[at]
        return model


def declared(tree: Tree) -> list[tuple[Node, int]]:
    """Elements with a label from what they or the elements around them declare: article (1) or furniture (0).

    Elements between those, such as the page itself, hold both and have no label. Where no article is
    marked outside furniture, the innermost element with most of the text counts as one, single blocks
    such as paragraphs aside.
    """
    furniture = inherited(tree, lambda node: bool(node.names & set(FURNITURE)) and not tree.mostly(node))
    starts = {id(n) for n in tree.nodes if n.tag in ("article", "main") and n.chars and id(n) not in furniture}
    starts = starts or {id(n) for n in [n for n in tree.nodes if tree.mostly(n) and n.tag not in INLINE | BLOCKS][-1:]}
    article = inherited(tree, lambda node: id(node) in starts)
    shown = [n for n in tree.nodes[1:] if n.tag not in HIDDEN and n.chars]
    return [(n, int(id(n) not in furniture)) for n in shown if id(n) in furniture or id(n) in article]


def inherited(tree: Tree, holds) -> set[int]:
    """Identities of the elements for which ``holds`` is true, and of all elements in them."""
    found = set()
    for node in tree.nodes:
        if id(node.parent) in found or holds(node):
            found.add(id(node))
    return found


def fit(pages: DataFrame, id_column: str = "page_id", html_column: str = "html", most_pages: int = 400) -> BoostedTrees:
    """Train on the declared elements of at most ``most_pages`` pages, chosen by a hash of their id."""
    rows = pages.select(F.col(id_column).alias("_id"), F.col(html_column).alias("_html")).where("_html is not null")
    sample = rows.orderBy(F.xxhash64("_id"), "_id").limit(most_pages).collect()
    return trained([example for r in sample for example in declared(Tree(r["_html"]))])


def trained(elements: list[tuple[Node, int]]) -> BoostedTrees:
    """Trees that tell the labelled elements apart.

    Half of the examples lose the features that come from names, so that the trees also learn what articles
    look like where nothing is declared. Without examples of both sorts every element counts as article.
    """
    examples = [(features(node), label) for node, label in elements]
    if len({label for _, label in examples}) < 2:
        return BoostedTrees(base=1.0)
    x, y = np.array([f for f, _ in examples], float), np.array([label for _, label in examples], float)
    unnamed = x.copy()
    unnamed[:, -len(WORDS) :] = 0
    return BoostedTrees.fit(np.concatenate([x, unnamed]), np.concatenate([y, y]))


def main_text(html: str, model: BoostedTrees) -> str:
    """The article's blocks in page order, one to a line; white space within a block is one space.

    Where elements outside furniture are marked as the article, only they are read. Inline elements
    without a telling name follow the block they are in.
    """
    tree = Tree(html)
    judged = [n for n in tree.nodes if n.tag not in HIDDEN and (n.tag not in INLINE or n.names)]
    scores = dict(zip(map(id, judged), model.score(np.array([features(n) for n in judged], float)))) if judged else {}

    def rejected(node):
        return node.parent is not None and node.tag not in ("article", "main") and scores.get(id(node), 0) < 0 and not tree.mostly(node)

    furniture = inherited(tree, lambda node: bool(node.names & set(FURNITURE)) and rejected(node))
    marked = [n for n in tree.nodes if n.tag in ("article", "main") and n.chars and id(n) not in furniture]
    blocks, words = [], []

    def end_block():
        text = " ".join("".join(words).split())
        words.clear()
        if text:
            blocks.append(text)

    # Depth first, without recursion: pages may nest deeply.
    todo = [(tree.root, not marked)]
    while todo:
        item, inside = todo.pop()
        if item is None:
            end_block()
        elif isinstance(item, str):
            if inside:
                words.append(item)
        elif item.tag == "br":
            words.append(" ")
        elif item.tag not in HIDDEN:
            starts = item.tag in ("article", "main")
            if id(item) in furniture or (inside and rejected(item)):
                continue
            if item.tag not in INLINE:
                end_block()
                todo.append((None, False))
            todo += [(child, inside or starts) for child in reversed(item.children)]
    end_block()
    return "\n".join(blocks)


def extract(pages: DataFrame, model: BoostedTrees, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """``id``, ``text`` of every page; a null page counts as empty."""

    def work(batches):
        for batch in batches:
            texts = [main_text(html, model) for html in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    rows = pages.select(F.col(id_column).cast("long").alias("id"), whole_text(html_column).alias("html"))
    return rows.mapInArrow(work, "id long, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every page with its main text and the text's length."""
    pages = read(spark, root, "pages")
    found = extract(pages, fit(pages))
    rows = pages.select("page_id", "url").join(found, F.col("page_id") == F.col("id"))
    return rows.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
