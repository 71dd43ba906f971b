"""Near-duplicate documents by circulant MinHash.

A document is the set of its five-word shingles. One permutation scatters the
shingles over a ring, a second one ranks the places of the ring; turning the
ring by one place at a time gives all coordinates of the signature from these
two. Documents that agree on a whole band of coordinates are candidates, and a
link counts only after the two full sets were compared.

A group of thousands of similar documents never becomes thousands squared
pairs: in each round a document meets one other document of a band it shares,
and bands whose documents are all connected already are done. What is left
after those rounds are families of texts that are similar but not all linked.
There, each document outside the family's largest component is compared with
all others, in blocks and by matrix products, which yield a few links per block
and never a table of pairs. The members of the largest component don't meet
each other again: where most of a family is linked, the work grows with its size
and not with its square.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from marketloom.llm import arrays
from marketloom.llm.components import components
from marketloom.storage import checkpointed

SHINGLE_WORDS = 5
MIN_PERCENT = 85
# Share of pairs just similar enough that may have no band in common.
MAX_MISSED = 1 / 220_000
# Most coordinates of a signature.
COORDINATES = 156
MEETING_ROUNDS = 2
# Members of a family on one side of a block, and the bytes of their texts.
BLOCK_DOCS, BLOCK_BYTES = 1500, 1 << 20
# Shingles whose coordinates are worked out together, to stay in cache.
_CHUNK = 1 << 14


def band_plan(min_percent: int) -> tuple[int, int]:
    """Bands and rows a band: the longest bands, which bring the fewest chance
    candidates, that find pairs of this similarity within the limits above."""

    def bands(rows: int) -> int:
        return math.ceil(math.log(MAX_MISSED) / math.log1p(-((min(min_percent, 99) / 100) ** rows)))

    rows = max((n for n in range(1, 17) if n * bands(n) <= COORDINATES), default=1)
    return bands(rows), rows


def shingles(texts: list[bytes], width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Names of the distinct shingles of each text and the text of each name,
    in order of texts. A-Z are lower-cased. A text with fewer words is one
    shingle; one without words has none."""
    words = arrays.split_words(texts)
    codes = arrays.hash_words(words, lower=True)
    sizes = np.diff(words.bounds)
    names, owners = [], []
    for n in range(1, width + 1):
        if len(codes) < n:
            break
        made = arrays.window_ranks(codes, n) + np.uint64(n)
        owner = words.text_of[: len(made)]
        fits = (owner == words.text_of[n - 1 :]) & ((sizes[owner] == n) | (n == width))
        names.append(made[fits])
        owners.append(owner[fits])
    if not names:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    name, owner = np.concatenate(names), np.concatenate(owners)
    _, first = np.unique(arrays.mix(name + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    first = first[np.argsort(owner[first], kind="stable")]
    return name[first], owner[first]


def _rank(places: np.ndarray) -> np.ndarray:
    """The second permutation: the rank of each place of the ring."""
    x = places ^ (places >> np.uint32(16))
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def signatures(names: np.ndarray, owners: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """Signature of each text, one row of ``size`` coordinates; texts without shingles
    keep the largest value."""
    places = (arrays.mix(names) >> np.uint64(32)).astype(np.uint32)
    out = np.full((size, n_texts), 0xFFFFFFFF, dtype=np.uint32)
    for a in range(0, len(places), _CHUNK):
        ring, owner = places[a : a + _CHUNK], owners[a : a + _CHUNK]
        starts = np.flatnonzero(arrays.run_starts(owner))
        texts = owner[starts]
        for turn in range(size):
            least = np.minimum.reduceat(_rank(ring + np.uint32(turn)), starts)
            out[turn, texts] = np.minimum(out[turn, texts], least)
    return out.T


def _describe(part: pa.RecordBatch, texts: list[bytes], n_bands: int, rows: int) -> dict[str, object]:
    names, owners = shingles(texts)
    bands = signatures(names, owners, len(texts), n_bands * rows).reshape(len(texts), n_bands, rows).astype(np.uint64)
    value = np.arange(n_bands, dtype=np.uint64)[None, :].repeat(len(texts), axis=0)
    for row in range(rows):
        value = arrays.mix(value + bands[:, :, row])
    totals = np.zeros((2, len(texts)), dtype=np.uint64)
    for total, code in zip(totals, (names, arrays.mix(names))):
        np.add.at(total, owners, arrays.mix(code))
    edges = np.arange(len(texts) + 1) * n_bands
    return {
        "doc_id": part.column("doc_id"),
        "n_shingles": np.bincount(owners, minlength=len(texts)),
        "set_a": totals[0].view(np.int64),
        "set_b": totals[1].view(np.int64),
        "bands": arrays.pack_lists(value.reshape(-1).view(np.int64), edges),
    }


def _linked(part: pa.RecordBatch, texts: list[bytes], min_percent: int) -> dict[str, object]:
    """Pairs whose full sets are similar enough."""
    others = [t or b"" for t in part.column("other_text").to_pylist()]
    keys, owners, sizes = [], [], []
    for side in (texts, others):
        names, owner = shingles(side)
        keys.append(arrays.mix(names + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
        owners.append(owner)
        sizes.append(np.bincount(owner, minlength=len(texts)))
    _, place, _ = np.intersect1d(*keys, assume_unique=True, return_indices=True)
    both = np.bincount(owners[0][place], minlength=len(texts))
    good = 100 * both >= min_percent * (sizes[0] + sizes[1] - both)
    chosen = part.filter(pa.array(good & (both > 0)))
    return {"u": chosen.column("u"), "v": chosen.column("v")}


def _verify(pairs: DataFrame, texts: DataFrame, min_percent: int) -> DataFrame:
    """The linked ones of ``pairs`` (``u``, ``v``)."""
    own = texts.select(F.col("rep").alias("u"), "text")
    other = texts.select(F.col("rep").alias("v"), F.col("text").alias("other_text"))
    linked = functools.partial(_linked, min_percent=min_percent)
    return arrays.map_texts(pairs.join(own, "u").join(other, "v"), linked, "u long, v long")


def _common(names: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """How many names each two of ``n`` texts share."""
    _, code, counts = np.unique(names, return_inverse=True, return_counts=True)
    shared = counts > 1
    common = np.diag(np.bincount(owners[~shared[code]], minlength=n)).astype(np.float32)
    column, owner = (np.cumsum(shared) - 1)[code[shared[code]]], owners[shared[code]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for low in range(0, int(shared.sum()), 2048):
        a, b = np.searchsorted(column, (low, low + 2048))
        part = np.zeros((n, 2048), dtype=np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        for top in range(0, n, 256):
            common[top : top + 256] += part[top : top + 256] @ part.T
    return common


def _labels(common: np.ndarray, min_percent: int) -> np.ndarray:
    """The smallest text that each text is linked with, directly or not."""
    n, size = len(common), np.diag(common).copy()
    linked = np.empty((n, n), dtype=bool)
    for top in range(0, n, 256):
        rows = common[top : top + 256]
        linked[top : top + 256] = 100 * rows >= min_percent * (size[top : top + 256, None] + size - rows)
    label, before = np.arange(n, dtype=np.int32), None
    while before is None or (label != before).any():
        before = label
        label = np.concatenate([np.where(linked[a : a + 256], before, n).min(axis=1) for a in range(0, n, 256)])
    return label


def _link_blocks(table: pa.Table, min_percent: int) -> pa.Table:
    """Links that connect the similar texts of each block."""
    ids, block = table.column("rep").to_numpy(), table.column("block").to_numpy()
    texts = table.column("text").to_pylist()
    out = [np.zeros((2, 0), dtype=np.int64)]
    order = np.argsort(block, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
        label = _labels(_common(*shingles([texts[i] for i in rows]), len(rows)), min_percent)
        out.append(np.stack((ids[rows], ids[rows[label]]))[:, label != np.arange(len(rows))])
    u, v = np.concatenate(out, axis=1)
    return pa.table({"u": u, "v": v})


def _blocks(guests: DataFrame, sizes: DataFrame) -> DataFrame:
    """``rep`` and ``block``: blocks in which every two documents meet that
    share a band, directly or through others, and aren't connected yet.

    ``guests`` holds documents (``rep``) of bands whose documents belong to
    several components (``component``), ``sizes`` the bytes of each text.
    """
    families = components(guests.select(F.col("rep").alias("u"), F.col("host.rep").alias("v")))
    families = families.select(F.col("node").alias("rep"), F.col("component").alias("family"))
    members = guests.select("rep", "component").distinct().join(families, "rep").join(sizes, "rep")
    parts = members.groupBy("family", "component").agg(F.count("*").alias("docs"), F.sum("bytes").alias("bytes"))
    largest = F.max(F.struct("docs", "bytes", "component"))
    totals = parts.groupBy("family").agg(largest.alias("main"), F.sum("docs").alias("docs"), F.sum("bytes").alias("bytes"))

    def cuts(docs: Column, size: Column) -> Column:
        return F.greatest(F.ceil(docs / BLOCK_DOCS), F.ceil(size / BLOCK_BYTES), F.lit(1))

    rest = [F.col(c) - F.col(f"main.{c}") for c in ("docs", "bytes")]
    totals = totals.select(
        "family", F.col("main.component").alias("main"), cuts(F.col("docs"), F.col("bytes")).alias("sides"), cuts(*rest).alias("groups")
    )
    placed = members.drop("bytes").join(totals, "family").withColumns(
        {"side": F.pmod(F.xxhash64("rep"), "sides"), "group": F.pmod(F.xxhash64("rep", F.lit(1)), "groups")}
    )

    def spread(n: str, place: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(0).cast("long"), F.col(n) - 1), place)

    # On its own side a document meets every group; outside the main component
    # it also is in a group, which meets every side.
    met = spread("groups", lambda group: F.xxhash64("family", group, "side"))
    own = spread("sides", lambda side: F.xxhash64("family", "group", side))
    every = F.when(F.col("component") == F.col("main"), met).otherwise(F.array_union(met, own))
    return placed.select("rep", F.explode(every).alias("block"))


def _compare_families(guests: DataFrame, texts: DataFrame, min_percent: int) -> DataFrame:
    """Links among documents that share bands, directly or through others."""
    dealt = _blocks(guests, texts.select("rep", F.octet_length("text").alias("bytes")))
    link = functools.partial(_link_blocks, min_percent=min_percent)
    return arrays.map_groups(dealt.join(texts, "rep"), "block", link, "u long, v long")


def _links(entries: DataFrame, docs: DataFrame, min_percent: int) -> DataFrame:
    """Components of representatives, from ``entries`` (``band``, ``rep``)."""
    shared = entries.groupBy("band").agg(F.count("*").alias("docs")).where("docs > 1").select("band")
    entries = checkpointed(entries.join(shared, "band"))
    wanted = entries.select("rep").distinct()
    texts = checkpointed(arrays.text_rows(docs).withColumnRenamed("doc_id", "rep").join(wanted, "rep", "left_semi"))

    edges = entries.sparkSession.createDataFrame([], "u long, v long")
    placed = entries.withColumn("component", F.col("rep"))
    for turn in range(MEETING_ROUNDS + 1):
        # Documents of a band that are not connected to its host yet.
        host = F.min_by(F.struct("rep", "component"), F.struct(F.xxhash64("rep", F.lit(turn)) if turn else "rep", "rep"))
        bands = placed.groupBy("band").agg(host.alias("host"), F.min("component").alias("lo"), F.max("component").alias("hi"))
        guests = placed.join(bands.where("lo != hi").select("band", "host"), "band")
        if turn == MEETING_ROUNDS:
            return components(edges.union(_compare_families(checkpointed(guests), texts, min_percent)))
        met = guests.where("component != host.component").groupBy("rep").agg(F.min("host.rep").alias("host"))
        pairs = met.select(F.greatest("rep", "host").alias("u"), F.least("rep", "host").alias("v")).distinct()
        # What is connected already goes on as one edge a document.
        edges = components(edges.union(_verify(pairs, texts, min_percent))).select(F.col("node").alias("u"), F.col("component").alias("v"))
        labels = edges.select(F.col("u").alias("rep"), F.col("v").alias("component"))
        placed = entries.join(labels, "rep", "left").withColumn("component", F.coalesce("component", "rep"))


def near_duplicates(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """For every document: ``n_shingles``, ``component_id`` (the smallest
    document it is linked with, directly or through others, itself included)
    and ``kept``, true for that smallest one.

    Documents are linked when their sets share at least ``min_percent`` of
    their union. One without words is linked with nothing.
    """
    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
    n_bands, rows = band_plan(min_percent)
    describe = functools.partial(_describe, n_bands=n_bands, rows=rows)
    described = checkpointed(arrays.map_texts(arrays.text_rows(docs), describe, schema))
    full = described.where("n_shingles > 0")
    # Documents with one set are linked; the smallest stands for them.
    same = ["set_a", "set_b", "n_shingles"]
    classes = checkpointed(full.groupBy(same).agg(F.min("doc_id").alias("rep"), F.min_by("bands", "doc_id").alias("bands")))
    entries = classes.select(F.explode("bands").alias("band"), "rep")
    linked = _links(entries, docs, min_percent).withColumnRenamed("node", "rep")
    named = classes.join(linked, "rep", "left").select(*same, F.coalesce("component", "rep").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return described.join(named, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )
