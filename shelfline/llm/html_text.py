"""Main text of web pages by a graphical model on the page's tree.

Every block element is a node that is either content or not. Its own features
(tag, class names, length, share of links) pull it one way or the other, and a
table of parent-child potentials ties it to its neighbours in the tree. Sums of
products passed from the leaves to the root and back give each node's marginal
probability. Both parts are learned from labelled pages.
"""

from __future__ import annotations

import functools
import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .labelled_pages import labelled_pages
from .rows import shape

BLOCKS = frozenset("""html body address article aside blockquote center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary
table tbody td tfoot th thead tr ul""".split())
#: What these hold is never shown as text. The first kind holds no elements,
#: only characters up to its end tag.
RAW = frozenset("script style title textarea".split())
HIDDEN = frozenset("noscript template select button iframe svg object".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: An element of the first kind ends an open one of the second.
ENDS = {**dict.fromkeys(BLOCKS - {"html", "body"}, {"p"}), "li": {"li", "p"}, "dd": {"dd", "dt", "p"},
        "dt": {"dd", "dt", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tr": {"tr", "td", "th", "p"}}

#: Attributes up to the end of a tag. A quote opens a value only right after "=".
_ATTRIBUTES = r"""(?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*"|'[^']*'|[^\s>]*+))?+)*+"""
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})>", re.S)
_HIDDEN_TAG = re.compile(rf"<!--.*?(?:-->|\Z)|<({'|'.join(sorted(RAW))})(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1|\Z)"
                         rf"|<(/?)({'|'.join(sorted(HIDDEN))})(?=[\s/>]){_ATTRIBUTES}>", re.S | re.I)
_BLOCK_TAG = re.compile(rf"</?(?:{'|'.join(sorted(BLOCKS))})(?=[\s/>])", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")
_MARK = {'="no"': 0}
HASHED = 1 << 10


@dataclass
class Node:
    tag: str
    parent: int
    names: list[str] = field(default_factory=list)
    chars: int = 0
    linked: int = 0
    label: int | None = None


def _hidden_ends(page: str) -> dict[int, int]:
    """Where hidden elements end, by the place of their start tag. Those that
    are never closed are left out."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {tag: [] for tag in HIDDEN}
    for match in _HIDDEN_TAG.finditer(page):
        _, closing, tag = match.groups()
        if tag and closing:
            if opened[tag.lower()]:
                ends[opened[tag.lower()].pop()] = match.end()
        elif tag and page[match.end() - 2] != "/":
            opened[tag.lower()].append(match.start())
    return ends


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Block elements of a page, parents first, and its blocks of text, each
    with the number of the element that holds it. A hidden element that is
    never closed ends where a block element next begins or ends, and such a link
    with the block it began in."""
    nodes, open_nodes, blocks = [Node("root", -1)], [0], []
    held: list[str] = []
    links, at, end = 0, 0, len(page)
    hidden_ends: dict[int, int] | None = None

    def close_block() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(held))).strip()
        held.clear()
        if text:
            blocks.append((open_nodes[-1], text))
            nodes[open_nodes[-1]].chars += len(text)

    while at < end:
        mark = page.find("<", at)
        match = _TOKEN.match(page, mark) if mark >= 0 else None
        if mark < 0 or not match:
            upto = end if mark < 0 else mark + 1
            held.append(page[at:upto])
            at = upto
            continue
        if mark > at:
            held.append(page[at:mark])
            if links:
                nodes[open_nodes[-1]].linked += mark - at
        at = match.end()
        closing, tag, rest = match.groups()
        tag = (tag or "").lower()
        if not tag:
            continue
        if tag in HIDDEN and not closing:
            if not rest.endswith("/"):
                hidden_ends = _hidden_ends(page) if hidden_ends is None else hidden_ends
                stop = _BLOCK_TAG.search(page, at) if mark not in hidden_ends else None
                at = max(at, hidden_ends.get(mark, stop.start() if stop else end))
        elif tag in RAW and not closing:
            if not rest.endswith("/"):
                stop = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = stop.end() if stop else end
        elif tag == "a":
            # The depth at which a link opened; an anchor without a target is none.
            links = len(open_nodes) if not closing and re.search(r"\bhref\b", rest, re.I) else 0
        elif tag == "br":
            held.append(" ")
        elif tag in BLOCKS:
            close_block()
            if closing:
                depth = next((i for i in range(len(open_nodes) - 1, 0, -1) if nodes[open_nodes[i]].tag == tag), 0)
                if depth:
                    del open_nodes[depth:]
                links = links if len(open_nodes) >= links else 0
                continue
            while len(open_nodes) > 1 and nodes[open_nodes[-1]].tag in ENDS.get(tag, ()):
                open_nodes.pop()
            links = links if len(open_nodes) >= links else 0
            names = [w for m in _NAMES.findall(rest) for w in re.split(r"[^a-z]+", "".join(m).lower()) if w]
            nodes.append(Node(tag, open_nodes[-1], names, label=_MARK.get(rest.rpartition("data-content")[2], 1)
                              if "data-content" in rest else None))
            if tag not in VOID:
                open_nodes.append(len(nodes) - 1)
    close_block()
    return nodes, blocks


def _hash(word: str) -> int:
    return int.from_bytes(word.encode()[-8:], "little") * 0x9E3779B97F4A7C15 % (1 << 64) >> 54


def node_features(node: Node) -> list[int]:
    """Numbers of the features that hold for a node."""
    chars = 0 if not node.chars else 1 + min(3, node.chars // 60)
    share = 2 * node.linked > node.chars > 0
    return sorted({_hash(f"tag {node.tag}"), _hash(f"chars {chars}"), _hash(f"links {share}"),
                   *[_hash(f"name {n}") for n in node.names]})


@dataclass
class TreeModel:
    weights: np.ndarray
    #: log potential of (parent, child), each 0 or 1 for content.
    ties: np.ndarray

    def marginals(self, nodes: list[Node], known: list[list[int]] | None = None) -> list[float]:
        """Probability of content for each node, by sum-product on the tree;
        ``known`` are the nodes' features if the caller has them."""
        (t00, t01), (t10, t11) = np.exp(self.ties).tolist()
        # Odds stay within bounds so that products of many cannot overflow.
        weights = self.weights.tolist()
        own = [math.exp(min(max(sum([weights[f] for f in found]), -30), 30))
               for found in (known or map(node_features, nodes))]
        up, message = own[:], [1.0] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            odds = up[i]
            message[i] = (t10 + t11 * odds) / (t00 + t01 * odds)
            parent = nodes[i].parent
            up[parent] = min(max(up[parent] * message[i], 1e-100), 1e100)
        belief = up[:]
        for i in range(1, len(nodes)):
            rest = belief[nodes[i].parent] / message[i]
            belief[i] = min(max(up[i] * (t01 + t11 * rest) / (t00 + t10 * rest), 1e-100), 1e100)
        return [b / (1 + b) for b in belief]


def train(pages: list[str], rounds: int = 15, rate: float = 0.3, shrink: float = 1e-3) -> TreeModel:
    """Learn from pages whose content elements carry a ``data-content``
    attribute; what lies inside one is content too unless it is marked
    ``data-content="no"``. Each step moves the weights by the difference
    between the labels and the model's own marginals."""
    trees = []
    for page in pages:
        nodes, _ = parse(page)
        nodes[0].label = 0
        for node in nodes[1:]:
            node.label = nodes[node.parent].label if node.label is None else node.label
        trees.append((nodes, [node_features(n) for n in nodes]))
    counts = np.ones((2, 2))
    for nodes, _ in trees:
        for node in nodes[1:]:
            counts[nodes[node.parent].label, node.label] += 1
    ties = np.log(counts / counts.sum(axis=1, keepdims=True))
    model = TreeModel(np.zeros(HASHED), ties)
    for _ in range(rounds):
        for nodes, known in trees:
            for node, found, chance in zip(nodes, known, model.marginals(nodes, known)):
                model.weights[found] += rate * (node.label - chance) / 4
            model.weights *= 1 - shrink
    return model


@functools.lru_cache(maxsize=1)
def default_model() -> TreeModel:
    return train(labelled_pages())


def main_text(page: str, model: TreeModel) -> str:
    """Blocks of the page that are content, in order, one a line."""
    nodes, blocks = parse(page)
    if not blocks:
        return ""
    chances = model.marginals(nodes)
    return "\n".join(text for node, text in blocks if chances[node] >= 0.5)


def extract_text(pages: DataFrame, model: TreeModel | None = None, source: str = "html") -> DataFrame:
    """Replace the ``html`` column by ``text``, the page's main text: no menus,
    headers, footers, sidebars, notices, adverts, forms, scripts or comments.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line ends. A NULL page, or one without
    content, gives an empty text.
    """
    model = model or default_model()
    others = [c for c in pages.columns if c not in (source, "text")]
    packed = pages.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("row"),
                          F.col(f"`{source}`").alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", model) for page in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", "text"])

    return packed.mapInArrow(extract, shape(row=packed.schema["row"].dataType, text="string")).select(
        *[F.col(f"row.`{c}`").alias(c) for c in others], "text")
