"""A small tolerant HTML parser and the alignment of two page trees."""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np

# A quoted value may hold markup up to some length; with quotes that don't match,
# a tag ends at the next ">". So no search goes far beyond the tag it finds.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"<>]*+"|'[^'<>]*+'|"[^"]{0,1000}+"|'[^']{0,1000}+')*+)>
    |<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>
    |<[!?/][^>]*+>""",
    re.S | re.X,
)
_LABEL = re.compile(r"(?:^|\s)(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I | re.S)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Their content is no markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# Opening one of these closes an open element of the kinds beside it.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("ul ol dl table select body article section div main".split())
_IN_PARAGRAPH = INLINE | {"p"}


@dataclass(slots=True)
class Node:
    """An element, or a text if ``tag`` is empty. ``label`` holds its class,
    id and role names in lower case. Nodes of one ``shape`` have equal elements
    below them, those of one ``content`` equal texts too; ``size`` counts them."""

    tag: str
    label: str = ""
    text: str = ""
    children: list["Node"] = field(default_factory=list)
    number: int = 0
    shape: int = 0
    content: int = 0
    size: int = 0


def parse(page: str) -> Node:
    """The tree of a page; anything is accepted. Nodes are numbered in page
    order."""
    root = Node("")
    root.tag = "#page"
    stack, at, count = [root], 0, 0
    lower = None
    # No tag ends after this place.
    last = page.rfind(">") + 1

    def text(a: int, b: int) -> None:
        nonlocal count
        if a < b:
            count += 1
            stack[-1].children.append(Node("", text=html.unescape(page[a:b]), number=count))

    while True:
        found = _TAG.search(page, at, last)
        if not found:
            break
        text(at, found.start())
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        attributes = found[3] or found[6] or ""
        if not tag:
            # The rest of the page belongs to a comment that isn't closed.
            if found[0].startswith("<!--") and not found[0].endswith("-->"):
                return root
            continue
        if found[1] or found[4]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        if tag not in INLINE:
            # A new block ends an open paragraph and what stands open in it.
            depth = len(stack)
            while stack[depth - 1].tag in _IN_PARAGRAPH:
                depth -= 1
            if any(node.tag == "p" for node in stack[depth:]):
                del stack[depth:]
        if tag in CLOSES:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in CLOSES[tag]:
                    del stack[depth:]
                    break
                if stack[depth].tag in _SCOPES:
                    break
        count += 1
        label = " ".join(a or b or c for a, b, c in _LABEL.findall(attributes)).lower() if attributes else ""
        node = Node(tag, label, number=count)
        stack[-1].children.append(node)
        if tag in RAW:
            lower = lower or page.lower()
            end = lower.find(f"</{tag}", at) if len(lower) == len(page) else page.find(f"</{tag}", at)
            at = len(page) if end < 0 else end
        elif tag not in VOID and not attributes.endswith("/"):
            stack.append(node)
    text(at, len(page))
    return root


def _describe(root: Node) -> None:
    """Set shape, content and size of all nodes."""
    order, work = [], [] if root.size else [root]
    while work:
        node = work.pop()
        order.append(node)
        work += node.children
    for node in reversed(order):
        node.shape = hash((node.tag, node.label, *(child.shape for child in node.children)))
        node.content = hash((node.shape, *node.text.split(), *(child.content for child in node.children)))
        node.size = 1 + sum(child.size for child in node.children)


def _rows(row: np.ndarray, scores: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Rows of the matching table that follow ``row``: the best total for the
    children so far and each number of children of the other side."""
    for score in scores:
        row = np.append(0, np.maximum.accumulate(np.maximum(row[1:], row[:-1] + score)))
        yield row


def _matched(scores: list[np.ndarray], width: int) -> Iterator[tuple[int, int]]:
    """Places of the pairs with the best total, from the back. Only some rows of
    the table are kept; those between are worked out again."""
    step = math.isqrt(len(scores)) + 1
    row = np.zeros(width + 1, dtype=np.int64)
    kept = [row]
    for i, row in enumerate(_rows(row, scores), 1):
        if i % step == 0:
            kept.append(row)
    i, j = len(scores), width
    while kept:
        first = step * (len(kept) - 1)
        row = kept.pop()
        rows = [row, *_rows(row, scores[first:i])]
        while i > first and j:
            here, above = rows[i - first], rows[i - first - 1]
            if here[j] == above[j]:
                i -= 1
            elif here[j] == here[j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                yield i, j
        i = min(i, first)


def align(a: Node, b: Node, pairs: dict[int, Node]) -> None:
    """Simple tree matching: pair nodes of ``a`` (by number) with nodes of
    ``b`` so that most nodes are paired, parents with parents and in order. Of
    equally good pairings of two lists, one with most equal children is taken.
    """
    _describe(a)
    _describe(b)
    weights: dict[tuple[int, int], int] = {}

    def scores(x: Node, y: Node) -> list[np.ndarray]:
        """For each child of ``x``, its weight with every child of ``y``."""
        kinds = {q.shape: q for q in y.children}
        number = {shape: i for i, shape in enumerate(kinds)}
        column = np.array([number[q.shape] for q in y.children])
        rows = {p.shape: p for p in x.children}
        made = {shape: np.array([weight(p, q) for q in kinds.values()], dtype=np.int64)[column] for shape, p in rows.items()}
        return [made[p.shape] for p in x.children]

    def weight(x: Node, y: Node) -> int:
        """Most nodes that can be paired, these two included; 0 if they differ."""
        if x.shape == y.shape:
            return x.size
        if x.tag != y.tag or x.label != y.label:
            return 0
        if not x.children or not y.children:
            return 1
        key = (x.shape, y.shape)
        if key not in weights:
            for row in _rows(np.zeros(len(y.children) + 1, dtype=np.int64), scores(x, y)):
                weights[key] = 1 + int(row[-1])
        return weights[key]

    work = [(a, b)]
    while work:
        x, y = work.pop()
        pairs[x.number] = y
        if x.shape == y.shape:
            work += zip(x.children, y.children)
        elif x.children and y.children:
            contents = np.array([q.content for q in y.children])
            unit = len(y.children) + 1
            exact = [unit * score + (contents == p.content) for p, score in zip(x.children, scores(x, y))]
            work += [(x.children[i], y.children[j]) for i, j in _matched(exact, len(y.children))]
