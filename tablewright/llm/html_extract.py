"""Main text of web pages, found by boosted trees over the nodes of the page.

A page becomes a tree of block elements and runs of text. Gradient-boosted trees
score each node by the size and density of its subtree, its links, the words in its
attributes, its depth and its siblings. Decoding then picks the best set of nodes in which every kept
node has a kept parent, so an advert's paragraphs can't survive the advert.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never shown as part of a page.
HIDDEN = frozenset("title script style noscript noframes template svg math iframe object select datalist option button textarea canvas audio video".split())
#: What a page's head may hold; anything else starts the body, as </head> may be left out.
_IN_HEAD = frozenset("head title base basefont bgsound link meta style script noscript noframes template".split())
#: Hidden elements without elements inside: their first end tag ends them.
_RAW = frozenset("title script style noscript noframes iframe textarea".split())
#: Hidden elements that end with the block around them, and those that the next one of their kind ends.
_ENDED_AROUND, _ENDED_BY_NEXT = frozenset("datalist option button svg math canvas audio video".split()), frozenset("select option button".split())
#: Drawings and formulas end at the start of a block, except in these parts of them.
_DRAWN, _HTML_IN_DRAWN = frozenset({"svg", "math"}), frozenset("foreignobject desc title annotation-xml mi mo mn ms mtext".split())
#: Elements that start a block of their own.
BLOCKS = frozenset(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption pre blockquote "
    "figure figcaption address details summary fieldset hr nav header footer aside form menu dialog".split()
)
#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: An element of the key's kind ends an open one of these.
_ENDED_BY = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
_SCOPES = frozenset("html body article section div table ul ol dl nav header footer aside form blockquote main td th".split())

#: Elements and attribute words that pages use for the article, and for what surrounds it.
MAIN_TAGS, SIDE_TAGS = frozenset({"article", "main"}), frozenset("nav header footer aside form menu dialog".split())
MAIN_WORDS = frozenset("article articlebody content entry post story main body text".split())
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer discussion "
    "footer form header login masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup promo promoted "
    "promotion related reply replies search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)

FEATURES = (
    "depth", "log_chars", "log_tags", "chars_per_tag", "link_share", "sentence_marks", "share_of_parent", "siblings", "same_tag_siblings",
    "sibling_chars", "main_words", "side_words", "main_above", "side_above", "is_text", "is_heading", "is_list",
)


@dataclass
class Node:
    tag: str
    parent: int
    words: frozenset[str] = frozenset()
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    tags: int = 1


def attribute_words(attributes: list[tuple[str, str | None]]) -> frozenset[str]:
    """Lower-case words of an element's class, id and role."""
    named = [value for name, value in attributes if value and name in ("class", "id", "role", "itemprop", "aria-label")]
    return frozenset(word.lower() for value in named for word in re.split(r"[^A-Za-z]+|(?<=[a-z])(?=[A-Z])", value) if word)


class PageTree(HTMLParser):
    """Block elements of a page and the runs of text between them, in page order.

    Missing and stray end tags are handled as browsers do in the common cases:
    a new block ends an open paragraph, and an end tag without a start is ignored.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("#page", -1)]
        self.open = [("#page", 0)]
        self.in_head = False
        self.hidden: list[str] = []  # the open hidden element and those open in it
        self.links = 0
        self.run: Node | None = None
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden and self._stays_hidden(tag):
            return
        self.in_head = tag == "head" or self.in_head and tag in _IN_HEAD
        if tag in HIDDEN:
            self.hidden = [tag]
        elif self.in_head:
            return
        elif tag in BLOCKS:
            self._end_open(_ENDED_BY.get(tag, {"p"}))
            parent = self.open[-1][1]
            self.nodes.append(Node(tag, parent, attribute_words(attrs) if attrs else frozenset()))
            self.run = None
            if tag not in VOID:
                self.open.append((tag, len(self.nodes) - 1))
        else:
            self.nodes[self.open[-1][1]].tags += 1
            self.links += tag == "a"
            if tag == "br" and self.run:
                self.run.parts.append(" ")

    def _stays_hidden(self, tag: str) -> bool:
        """Take a start tag in a hidden element; False if that element ends before it."""
        if self.hidden[-1] in _RAW:
            return True
        if tag in _ENDED_BY_NEXT and tag in self.hidden:
            self._end_hidden(tag)
        elif tag in BLOCKS and self.hidden[0] in _DRAWN and _HTML_IN_DRAWN.isdisjoint(self.hidden):
            self.hidden = []
        if self.hidden and tag not in VOID:
            self.hidden.append(tag)
        return bool(self.hidden)

    def _end_hidden(self, tag: str) -> None:
        while self.hidden.pop() != tag:
            pass

    def _end_open(self, tags: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                del self.open[i:]
                self.run, self.links = None, 0
                return
            if self.open[i][0] in _SCOPES:
                return

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag in self.hidden:
                self._end_hidden(tag)
                return
            if tag not in BLOCKS or self.hidden[0] not in _ENDED_AROUND or self.hidden[-1] in _RAW or all(tag != name for name, _ in self.open):
                return
            self.hidden = []
        if tag == "head":
            self.in_head = False
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in BLOCKS:
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                    self.run, self.links = None, 0
                    break

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not self.hidden and tag not in HIDDEN:
            self.handle_starttag(tag, attrs)

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        if self.run is None:
            if data.isspace():
                return
            self.in_head = False
            self.run = Node("#text", self.open[-1][1])
            self.nodes.append(self.run)
        self.run.parts.append(data)
        if self.links:
            self.run.linked += len(data)


def node_features(nodes: list[Node]) -> np.ndarray:
    """One row per node, in the order of FEATURES."""
    n = len(nodes)
    parent = np.array([max(node.parent, 0) for node in nodes])
    is_text = np.array([node.tag == "#text" for node in nodes])
    chars, tags = np.array([sum(map(len, node.parts)) for node in nodes], float), np.array([node.tags for node in nodes], float)
    linked = np.array([node.linked for node in nodes], float)
    marks = np.array([sum(part.count(". ") + part.count(", ") for part in node.parts) for node in nodes], float)
    main = np.array([len(node.words & MAIN_WORDS) + (node.tag in MAIN_TAGS) for node in nodes], float)
    side = np.array([len(node.words & SIDE_WORDS) + (node.tag in SIDE_TAGS) for node in nodes], float)
    depth, main_above, side_above = np.zeros(n), np.zeros(n), np.zeros(n)
    order = _top_down(parent)
    for i in order[1:]:
        p = parent[i]
        depth[i], main_above[i], side_above[i] = depth[p] + 1, main_above[p] + main[p], side_above[p] + side[p]
    for i in order[:0:-1]:
        p = parent[i]
        chars[p] += chars[i]
        tags[p] += tags[i]
        linked[p] += linked[i]
        marks[p] += marks[i]
    siblings = np.bincount(parent, minlength=n)[parent].astype(float)
    kinds = np.unique([f"{p} {node.tag}" for p, node in zip(parent, nodes, strict=True)], return_inverse=True, return_counts=True)
    sibling_chars = (chars[parent] - chars) / np.maximum(siblings - 1, 1)
    heading = np.array([len(node.tag) == 2 and node.tag[0] == "h" for node in nodes])
    lists = np.array([node.tag in ("ul", "ol", "li", "dl") for node in nodes])
    return np.c_[
        depth, np.log1p(chars), np.log1p(tags), chars / tags, linked / np.maximum(chars, 1), marks / np.maximum(chars, 1) * 100, chars / np.maximum(chars[parent], 1),
        siblings, kinds[2][kinds[1]] / siblings.clip(1), np.log1p(sibling_chars.clip(0)), main, side, main_above, side_above, is_text, heading, lists,
    ]


def _top_down(parent: np.ndarray) -> np.ndarray:
    """Nodes with parents before children; the parser makes them in that order, moved subtrees may break it."""
    depth, at = np.zeros(len(parent), int), parent.copy()
    while at.any():
        depth += at > 0
        at = parent[at]
    return np.lexsort((np.arange(len(parent)), depth + (np.arange(len(parent)) > 0)))


def conventional_labels(nodes: list[Node]) -> np.ndarray | None:
    """What a page's own markup says: 1 for nodes of the article and around it, 0 for the rest.

    None if the page doesn't mark an article.
    """
    inside, outside = np.zeros(len(nodes), bool), np.zeros(len(nodes), bool)
    for i, node in enumerate(nodes[1:], 1):
        inside[i] = inside[node.parent] or node.tag in MAIN_TAGS or {"article", "body"} <= node.words
        outside[i] = outside[node.parent] or node.tag in SIDE_TAGS or bool(node.words & SIDE_WORDS)
    labels = inside & ~outside
    if not labels.any():
        return None
    for i in range(len(nodes) - 1, 0, -1):
        labels[nodes[i].parent] |= labels[i]
    return labels.astype(float)


def disguised(nodes: list[Node], labels: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Change a labelled page so that the model can't rely on one convention alone; returns its new labels.

    Some surroundings move into the article, some markers vanish, and others are
    exchanged for different ones. Some paragraphs of the article become comments or
    the like, which look like prose and aren't part of it.
    """
    articles = [i for i, node in enumerate(nodes) if node.tag in MAIN_TAGS]
    side_words, side_tags = sorted(SIDE_WORDS), sorted(SIDE_TAGS)
    new = labels.copy()
    for i, node in enumerate(nodes[1:], 1):
        if labels[i] and (not new[node.parent] or node.parent in articles and node.tag != "#text" and rng.random() < 0.15):
            if new[node.parent]:
                node.tag, node.words = "div", frozenset([str(rng.choice(side_words))])
            new[i] = 0
        elif not labels[i] and labels[node.parent] and node.tag != "#text":
            node.tag = str(rng.choice(side_tags)) if rng.random() < 0.3 else "div" if rng.random() < 0.7 else node.tag
            node.words = frozenset([str(rng.choice(side_words))]) if rng.random() < 0.7 or node.tag == "div" and rng.random() < 0.7 else frozenset()
            if articles and rng.random() < 0.5 and (node.words or node.tag in SIDE_TAGS):
                node.parent = articles[0]
    if rng.random() < 0.5:
        for i in articles:
            nodes[i].tag, nodes[i].words = "div", frozenset(["content"]) if rng.random() < 0.5 else frozenset()
    return new


@dataclass
class BoostedTrees:
    """Trees as arrays: feature (-1 in leaves), threshold, left and right child, value."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        total, rows = np.zeros(len(features)), np.arange(len(features))
        for feature, threshold, left, right, value in self.trees:
            at = np.zeros(len(features), int)
            while (feature[at] >= 0).any():
                at = np.where(feature[at] < 0, at, np.where(features[rows, feature[at]] <= threshold[at], left[at], right[at]))
            total += value[at]
        return 2 * total


#: Numbers that a page can draw: many more than there are pages, so that any share of them can be chosen.
_DRAWS = 2**48


def train_page_model(pages: DataFrame, max_pages: int = 400, rounds: int = 12, depth: int = 4) -> BoostedTrees:
    """Learn from about ``max_pages`` pages, chosen by a hash of ``page_id``, whose markup names the article.

    Each copy of a repeated page is chosen or left out on its own. Each page is used as it is and disguised. Without any such page the model
    is empty and `main_texts` keeps what the conventions of markup leave.
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[np.ndarray] = []
            for html, draw in zip(batch.column("html").to_pylist(), batch.column("draw").to_pylist(), strict=True):
                nodes = PageTree(html).nodes
                labels = conventional_labels(nodes)
                if labels is not None:
                    rows.append(np.c_[node_features(nodes), labels])
                    for copy in range(3):
                        changed = PageTree(html).nodes
                        new = disguised(changed, labels, np.random.default_rng([draw, copy]))
                        rows.append(np.c_[node_features(changed), new])
            table = np.concatenate(rows) if rows else np.zeros((0, len(FEATURES) + 1))
            yield pa.RecordBatch.from_arrays([pa.array(list(table[:, :-1]), pa.list_(pa.float64())), pa.array(table[:, -1])], names=["x", "label"])

    share = max_pages / max(1, pages.count())
    draw = F.pmod(F.xxhash64("page_id"), F.lit(_DRAWS))
    sample = pages.select("html", draw.alias("draw")).where(F.col("html").isNotNull() & (F.col("draw") < share * _DRAWS))
    rows = sample.mapInArrow(label, "x array<double>, label double").select(array_to_vector("x").alias("features"), "label").cache()
    try:
        if rows.select("label").distinct().count() < 2:
            return BoostedTrees([])
        model = GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=0.3, seed=1).fit(rows)
    finally:
        rows.unpersist()
    return BoostedTrees([_tree_arrays(tree, weight) for tree, weight in zip(model.trees, model.treeWeights, strict=True)])


def _tree_arrays(tree, weight: float) -> tuple[np.ndarray, ...]:
    nodes: list[list[float]] = []

    def add(node) -> int:
        at = len(nodes)
        nodes.append([-1, 0, 0, 0, node.prediction() * weight])
        if node.subtreeDepth() > 0:
            nodes[at][:2] = node.split().featureIndex(), node.split().threshold()
            nodes[at][2:4] = add(node.leftChild()), add(node.rightChild())
        return at

    add(tree._call_java("rootNode"))
    feature, threshold, left, right, value = np.array(nodes, float).T
    return feature.astype(int), threshold, left.astype(int), right.astype(int), value


def kept_nodes(nodes: list[Node], log_odds: np.ndarray) -> np.ndarray:
    """The set of nodes with the highest total log-odds in which every node's parent is kept too."""
    gain = log_odds.copy()
    for i in range(len(nodes) - 1, 0, -1):
        gain[nodes[i].parent] += max(gain[i], 0)
    keep = np.zeros(len(nodes), bool)
    keep[0] = True
    for i in range(1, len(nodes)):
        keep[i] = keep[nodes[i].parent] and gain[i] > 0
    return keep


def block_texts(nodes: list[Node], keep: np.ndarray) -> str:
    texts = (" ".join("".join(node.parts).split()) for node, kept in zip(nodes, keep, strict=True) if kept and node.parts)
    return "\n".join(text for text in texts if text)


def main_texts(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Extract each page's main text.

    Needs ``page_id``, ``url`` and ``html``; other columns are ignored. Returns
    ``page_id``, ``url``, ``text`` and ``n_chars``. In a block, white space becomes one
    space; blocks are joined by line ends. Without an article the text is empty,
    as it is for a NULL or empty page.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model.trees)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = BoostedTrees(shared.value)
        for batch in batches:
            texts: list[str] = []
            htmls = batch.column("html").to_pylist()
            for start in range(0, len(htmls), 50):
                trees = [PageTree(html or "").nodes for html in htmls[start : start + 50]]
                if model.trees:
                    odds = np.split(model.log_odds(np.concatenate([node_features(nodes) for nodes in trees])), np.cumsum([len(nodes) for nodes in trees])[:-1])
                else:
                    odds = [np.ones(len(nodes)) if (labels := conventional_labels(nodes)) is None else 2 * labels - 1 for nodes in trees]
                texts += [block_texts(nodes, kept_nodes(nodes, own)) for nodes, own in zip(trees, odds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(extract, "page_id long, url string, text string").withColumn("n_chars", F.char_length("text").cast("long"))
