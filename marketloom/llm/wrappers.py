"""Main text of web pages by wrapper induction.

Pages of one host come from few templates. One page of each host serves as its
model; the tree of every other page is aligned with it by simple tree matching.
Texts of the model that nearly all pages repeat in the same place belong to the
template and are dropped; places whose text varies are slots, and hold content
unless their element says otherwise (menus, footers, adverts, comments). An
element with most of the varying text is content whatever it is called: a page
may be one large form, or its body may say that it has a sidebar.
"""

from __future__ import annotations

import functools
import re

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketloom.llm import arrays, html_tree
from marketloom.storage import checkpointed

# A text is template if this share of the pages repeats it. One page can't tell.
TEMPLATE_PERCENT, TEMPLATE_PAGES = 80, 2
# Models are picked among pages up to this size where a host has any.
MODEL_CHARS = 20_000
# Models up to this size in all are sent to every task.
BROADCAST_BYTES = 32 << 20
SALTS = 64

# Elements without text to read.
DROPPED = frozenset(
    "head script style noscript template input select textarea option iframe svg canvas object embed audio video title xmp "
    "noembed noframes".split()
)
# Elements around an article.
SIDES = frozenset("nav footer aside form button menu dialog".split())
# Words in class, id or role names of parts around an article.
AROUND = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist complementary "
    "contentinfo cookie cookies consent copyright disqus footer gdpr header hidden login masthead menu menubar modal nav navbar "
    "navigation newsletter notice notices notification outbrain overlay pagination pager paywall popup promo promoted promotion "
    "recommended related replies respond rss search share sharing sidebar signup skip social sponsor sponsored subscribe taboola "
    "teaser toolbar tracking widget".split()
)
# Words that may stand beside these in such a name, as in "site-footer".
BESIDE = frozenset(
    "area articles bar block body bottom box buttons container content form group inner item items left line link links list main outer "
    "page panel post posts right section site slot strip text top unit wrap wrapper zone".split()
)
_NAME = re.compile(r"[a-z]+")
_BODY_NAMES = frozenset("articlebody main".split())


@functools.lru_cache(maxsize=4096)
def _is_around(label: str) -> bool:
    """Whether one of the names in a label says nothing but a part around an
    article: "share-bar" does, "share-price" doesn't."""
    names = [_NAME.findall(name) for name in label.split()]
    return any(not AROUND.isdisjoint(words) and AROUND.union(BESIDE).issuperset(words) for words in names)


def _varying(root: html_tree.Node, pairs: dict[int, html_tree.Node]) -> dict[int, int]:
    """Characters below each node that the model doesn't repeat in their place;
    all characters if it repeats the whole page."""
    order, work = [], [root]
    while work:
        node = work.pop()
        order.append(node)
        if node.tag not in DROPPED:
            work += node.children
    sizes = {node.number: len(_clean(node.text)) for node in order if not node.tag}
    fresh = {
        node.number: sizes[node.number]
        for node in order
        if not node.tag and (node.number not in pairs or _clean(pairs[node.number].text) != _clean(node.text))
    }
    out = fresh if any(fresh.values()) else sizes
    for node in reversed(order):
        if node.tag:
            out[node.number] = sum(out.get(child.number, 0) for child in node.children)
    return out


def _is_side(node: html_tree.Node, varying: dict[int, int]) -> bool:
    """Whether an element is called a part around the article, and isn't where
    most of the varying text stands."""
    return (node.tag in SIDES or _is_around(node.label)) and 2 * varying.get(node.number, 0) <= varying[0]


def _article(root: html_tree.Node, varying: dict[int, int]) -> html_tree.Node:
    """The element that a page marks as its main part, else the whole page.

    One inside a part around the article counts if it has more varying text
    than all that stands outside such parts.
    """
    found: dict[str, list[html_tree.Node]] = {"article": [], "main": []}
    inner: list[html_tree.Node] = []
    outside, work = 0, [(root, False)]
    while work:
        node, side = work.pop()
        if node.tag in DROPPED:
            continue
        side = side or _is_side(node, varying)
        if not node.tag:
            outside += 0 if side else varying.get(node.number, 0)
            continue
        marked = node.tag if node.tag in found else "main" if _BODY_NAMES & set(_NAME.findall(node.label)) else ""
        if marked and side:
            inner.append(node)
        elif marked:
            found[marked].append(node)
        if marked != "article":
            work += [(child, side) for child in reversed(node.children)]
    if len(found["article"]) == 1:
        return found["article"][0]
    if found["main"]:
        return found["main"][0]
    largest = max(inner, key=lambda node: varying.get(node.number, 0), default=root)
    return largest if inner and not found["article"] and varying.get(largest.number, 0) > outside else root


def blocks(root: html_tree.Node, pairs: dict[int, html_tree.Node]) -> list[list[html_tree.Node]]:
    """Text nodes of the main part, grouped by block, in page order. ``pairs``
    holds the model's twin of each node that has one."""
    varying = _varying(root, pairs)
    out: list[list[html_tree.Node]] = [[]]
    main = _article(root, varying)

    def is_header(node: html_tree.Node) -> bool:
        return node.tag == "header" and main is root and 2 * varying.get(node.number, 0) <= varying[0]

    def walk(top: html_tree.Node) -> None:
        work: list[html_tree.Node | None] = [top]
        while work:
            node = work.pop()
            if node is None:
                out.append([])
            elif not node.tag:
                out[-1].append(node)
            elif node is top or not (node.tag in DROPPED or _is_side(node, varying) or is_header(node)):
                if node.tag == "br":
                    out[-1].append(html_tree.Node("", text=" "))
                elif node.tag not in html_tree.INLINE:
                    out.append([])
                    work.append(None)
                work += reversed(node.children)

    walk(main)
    return [block for block in out if block]


def _clean(text: str) -> str:
    return " ".join(text.split())


@functools.lru_cache(maxsize=256)
def _model(page: str) -> html_tree.Node:
    return html_tree.parse(page)


def _extract(part: pa.RecordBatch, texts: list[bytes]) -> dict[str, object]:
    """Blocks of each page, the model's text node that each one repeats (0 if
    it repeats none) and the model's text nodes in whose place it has any."""
    out: dict[str, list] = {"page_id": part.column("page_id").to_pylist(), "url": part.column("url").to_pylist()}
    out |= {"host": part.column("host").to_pylist(), "blocks": [], "repeats": [], "votes": []}
    for page, model in zip(texts, part.column("model").to_pylist()):
        tree = html_tree.parse(page.decode("utf-8", "replace"))
        pairs: dict[int, html_tree.Node] = {}
        html_tree.align(tree, _model(model or ""), pairs)
        found, repeats, votes, same = [], [], [], 0
        for block in blocks(tree, pairs):
            text = _clean("".join(node.text for node in block))
            if not text:
                continue
            twins = [(node, pairs[node.number]) for node in block if node.number in pairs and node.text.strip()]
            whole = len(twins) == sum(bool(node.text.strip()) for node in block)
            equal = whole and all(_clean(node.text) == _clean(twin.text) for node, twin in twins)
            found.append(text)
            repeats.append(twins[0][1].number if equal else 0)
            votes += [twins[0][1].number] if twins else []
            same += len(text) * equal
        # A copy of the model's article says nothing about the template.
        copied = 2 * same > sum(map(len, found))
        out["blocks"].append(found)
        out["repeats"].append(repeats)
        out["votes"].append([] if copied else votes)
    return out


def _with_models(pages: DataFrame) -> DataFrame:
    """Each page beside the model page of its host."""
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    preference = F.struct(F.length("html") > MODEL_CHARS, F.length("html") == 0, F.xxhash64("page_id"), "page_id")
    models = pages.groupBy("host").agg(F.min_by("html", preference).alias("model"))
    size, hosts = models.agg(F.sum(F.octet_length("model")), F.count("*")).first()
    if (size or 0) + 100 * hosts <= BROADCAST_BYTES:
        return pages.join(F.broadcast(models), "host")
    # A host may have a large share of all pages: spread it over many tasks.
    salted = pages.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int"))
    copies = models.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, ["host", "salt"]).drop("salt")


def main_text(pages: DataFrame, folder: str) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    White space within a block becomes one space; blocks are joined by line
    breaks. A page without text, or with NULL html, has an empty one. A page
    without a host counts as one of the host ''. ``folder`` must not exist; the
    blocks of all pages are kept there between alignment and selection.
    """
    schema = "page_id long, url string, host string, blocks array<string>, repeats array<int>, votes array<int>"
    rows = _with_models(pages).withColumn("html", F.col("html").cast("binary"))
    arrays.map_texts(rows, _extract, schema, text="html").write.option("compression", "zstd").parquet(folder)
    found = pages.sparkSession.read.parquet(folder)

    repeated = F.transform("votes", lambda node: F.struct(node.alias("node"), F.array_contains("repeats", node).alias("same")))
    votes = found.select("host", F.explode(repeated).alias("vote")).groupBy("host", "vote.node")
    counts = votes.agg(F.count("*").alias("pages"), F.sum(F.col("vote.same").cast("long")).alias("same"))
    constant = counts.where((F.col("pages") >= TEMPLATE_PAGES) & (100 * F.col("same") >= TEMPLATE_PERCENT * F.col("pages")))
    # Node numbers of one model page per host.
    template = checkpointed(constant.groupBy("host").agg(F.collect_list("node").alias("template")))
    size = template.agg(F.sum(F.size("template") * 4 + F.octet_length("host") + 32)).first()[0] or 0
    if size <= BROADCAST_BYTES:
        template = F.broadcast(template)
    known = F.coalesce("template", F.array().cast("array<int>"))
    kept = F.filter(F.arrays_zip("blocks", "repeats"), lambda b: ~F.array_contains(known, b["repeats"]))
    text = F.array_join(F.transform(kept, lambda b: b["blocks"]), "\n")
    return found.join(template, "host", "left").select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
