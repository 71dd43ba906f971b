"""Find windows of text that occur more than once in a corpus.

A window is ``width`` consecutive symbols (bytes or words) of one document.
Comparing all windows would move the corpus many times over, so they are first
thinned out without losing any:

1. Every window is put under its anchor, the ``gram`` consecutive symbols in it
   with the smallest hash. Equal windows have equal anchors. Neighbouring
   windows share an anchor and form a run, some fifteen to thirty of them.
2. Spark deals the runs by anchor. An anchor that occurs once settles all its
   windows: none repeats. A run whose whole text occurred before is settled
   too: all its windows repeat.
3. Only what is left, runs with a common anchor but different text around it,
   is dealt out as text and searched window by window. The search is given by
   the caller.

Copies that a task finds among its own texts are settled there, and only one of
them is dealt by its anchor. So a passage that stands in a large share of all
documents sends a row for each batch of text, not for each document.

An anchor with very many different surroundings would make one large group.
Its windows are dealt out one by one instead, by their own hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketloom.llm import arrays
from marketloom.storage import checkpointed

# Text bytes whose runs a task sends off together.
BATCH_BYTES = 1 << 23
# Different surroundings of an anchor beyond which its windows are dealt singly.
CROWDED = 20_000

_RUN = np.dtype([("anchor", "<u8"), ("name", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("n", "<i2"), ("state", "<i2")])
# States of a run: to be compared; known to repeat, but to be compared for the
# sake of others; settled as repeated.
_OPEN, _COPIED, _SETTLED = range(3)
SPAN = "doc_id long, start int, n int"


@dataclass
class Symbols:
    """Symbols of several texts in one array, where each text's begin, and how
    to cut the text of symbols ``a`` up to ``b`` out again."""

    codes: np.ndarray
    bounds: np.ndarray
    cut: Callable[[int, int], bytes]


def byte_symbols(texts: list[bytes]) -> Symbols:
    joined = b"".join(texts)
    bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))
    return Symbols(arrays.hash_bytes(np.frombuffer(joined, dtype=np.uint8)), bounds, lambda a, b: joined[a:b])


def word_symbols(texts: list[bytes]) -> Symbols:
    words = arrays.split_words(texts)
    raw = words.buffer.tobytes()
    return Symbols(arrays.hash_words(words), words.bounds, lambda a, b: raw[words.starts[a] : words.ends[b - 1]])


@dataclass(frozen=True)
class Windows:
    """What to look for: windows of ``width`` symbols, anchored at ``gram``."""

    width: int
    gram: int
    symbols: Callable[[list[bytes]], Symbols]
    # True: the first of equal windows, by document and place, doesn't count as
    # a repeat. False: all of them do.
    spare_first: bool


def _runs(found: Symbols, spec: Windows) -> tuple[np.ndarray, ...]:
    """Anchor, name, first window, number of windows and text of every run;
    also the names of all windows."""
    none = np.zeros(0, np.uint64)
    if len(found.codes) < spec.width:
        return none, none, none.astype(np.int64), none.astype(np.int64), none.astype(np.int64), none
    grams = arrays.window_ranks(found.codes, spec.gram)
    # Hash in the high bits, place in the low ones: the minimum tells the
    # leftmost smallest gram.
    low = np.uint64((1 << 24) - 1)
    placed = (grams & ~low) | (np.arange(len(grams), dtype=np.uint64) & low)
    anchor_at = arrays.sliding_min(placed, spec.width - spec.gram + 1)
    names = arrays.window_ranks(found.codes, spec.width)
    ends = np.repeat(found.bounds[1:], np.diff(found.bounds))[: len(names)]
    inside = np.flatnonzero(np.arange(len(names)) + spec.width <= ends)
    if not len(inside):
        return none, none, none.astype(np.int64), none.astype(np.int64), none.astype(np.int64), names
    at = anchor_at[inside]
    first = np.flatnonzero(arrays.run_starts(at, inside - np.arange(len(inside))))
    start = inside[first]
    n = np.diff(np.append(first, len(inside)))
    # The low bits wrap in very long texts; the anchor lies in its window.
    offset = ((at[first] - start.astype(np.uint64)) & low).astype(np.int64)
    name = arrays.mix(names[start] + arrays.mix(names[start + n - 1] + n.astype(np.uint64)))
    text = np.searchsorted(found.bounds, start, side="right") - 1
    return grams[start + offset], name, start, n, text, names


def _thin(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted runs, and which are the first of their text and of their anchor."""
    rows = rows[np.lexsort((rows["start"], rows["doc"], rows["name"], rows["anchor"]))]
    first = arrays.run_starts(rows["anchor"], rows["name"])
    return rows, first, arrays.run_starts(rows["anchor"])


def _anchored(docs: DataFrame, spec: Windows, buckets: int) -> DataFrame:
    """Runs of all documents, packed into one row per task batch and bucket."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part, texts in arrays.slices(batch, "text"):
                found = spec.symbols(texts)
                anchor, name, start, n, text, _ = _runs(found, spec)
                rows = np.empty(len(anchor), dtype=_RUN)
                rows["anchor"], rows["name"], rows["n"] = anchor, name, n
                rows["doc"], rows["start"] = arrays.long_ids(part)[text], start - found.bounds[text]
                held.append(rows)
                size += sum(map(len, texts))
                if size >= BATCH_BYTES:
                    yield from send(held)
                    held, size = [], 0
        yield from send(held)

    def send(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        rows, first, _ = _thin(np.concatenate(held) if held else np.empty(0, dtype=_RUN))
        rows["state"] = np.where(first, _OPEN, _SETTLED)
        if not spec.spare_first:
            rows["state"][first & np.append(~first[1:], False)] = _COPIED
        # Settled runs needn't meet any other.
        key = np.where(first, rows["anchor"], arrays.mix(rows["doc"].view(np.uint64)))
        bucket = (key % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
        packed = [(b, rows[order[edges[b] : edges[b + 1]]].tobytes()) for b in range(buckets) if edges[b] < edges[b + 1]]
        yield pa.RecordBatch.from_arrays(
            [pa.array([b for b, _ in packed], pa.int64()), pa.array([r for _, r in packed], pa.binary())],
            names=["bucket", "runs"],
        )

    return arrays.text_rows(docs).mapInArrow(pack, "bucket long, runs binary")


def _settle(packed: DataFrame, spec: Windows) -> DataFrame:
    """Runs that repeat as a whole (``anchor`` NULL) and runs to search."""

    def settle(table: pa.Table) -> pa.Table:
        rows = np.concatenate([np.frombuffer(r, dtype=_RUN) for r in table.column("runs").to_pylist()])
        settled = rows[rows["state"] == _SETTLED]
        rows, first, new_anchor = _thin(rows[rows["state"] != _SETTLED])
        texts = np.bincount(np.cumsum(new_anchor) - 1, weights=first)[np.cumsum(new_anchor) - 1]
        copies = np.bincount(np.cumsum(first) - 1)[np.cumsum(first) - 1]
        repeats = ~first if spec.spare_first else (copies > 1) | (rows["state"] == _COPIED)
        search = first & (texts > 1)
        rows, texts = np.concatenate((rows, settled)), np.append(texts, np.zeros(len(settled)))
        repeats, search = np.append(repeats, np.ones(len(settled), bool)), np.append(search, np.zeros(len(settled), bool))
        parts = []
        for chosen, searched in ((repeats & ~search, False), (search, True)):
            picked = rows[chosen]
            parts.append(
                pa.table(
                    {
                        "doc_id": picked["doc"],
                        "start": picked["start"],
                        "n": picked["n"].astype(np.int32),
                        "anchor": pa.array(picked["anchor"].view(np.int64), mask=np.full(len(picked), not searched)),
                        "crowded": texts[chosen] > CROWDED,
                        "repeats": repeats[chosen],
                    }
                )
            )
        return pa.concat_tables(parts)

    return packed.groupBy("bucket").applyInArrow(settle, f"{SPAN}, anchor long, crowded boolean, repeats boolean")


def _segments(docs: DataFrame, runs: DataFrame, spec: Windows, buckets: int) -> DataFrame:
    """Cut the text of the runs to search, with the bucket that searches it."""
    lists = runs.groupBy("doc_id").agg(
        *[F.collect_list(F.struct("start", "n", "anchor", "crowded")[c]).alias(c) for c in ("start", "n", "anchor", "crowded")]
    )
    joined = arrays.text_rows(docs).join(lists, "doc_id")

    def cut(part: pa.RecordBatch, texts: list[bytes]) -> dict[str, object]:
        found = spec.symbols(texts)
        names = arrays.window_ranks(found.codes, spec.width)
        ids = arrays.long_ids(part)
        out: dict[str, list] = {"bucket": [], "doc_id": [], "start": [], "segment": []}
        columns = [part.column(c).to_pylist() for c in ("start", "n", "anchor", "crowded")]
        for i, runs_of_text in enumerate(zip(*columns)):
            base = int(found.bounds[i])
            for start, n, anchor, crowded in zip(*runs_of_text):
                for a, b in [(s, s + 1) for s in range(start, start + n)] if crowded else [(start, start + n)]:
                    out["bucket"].append((int(names[base + a]) if crowded else anchor) % buckets)
                    out["doc_id"].append(ids[i])
                    out["start"].append(a)
                    out["segment"].append(found.cut(base + a, base + b + spec.width - 1))
        return out

    return arrays.map_texts(joined, cut, "bucket long, doc_id long, start int, segment binary")


def repeated_spans(docs: DataFrame, spec: Windows, search: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Runs of repeated windows: ``doc_id``, the first window's ``start`` and
    the number ``n`` of windows.

    ``search`` gets a table of segments (``doc_id``, ``start``, ``segment``)
    and returns the repeated windows in them in the same form. Equal windows
    always come in the same table.
    """
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = checkpointed(_settle(_anchored(docs, spec, buckets), spec))
    whole = runs.where("repeats").select("doc_id", "start", "n")
    segments = _segments(docs, runs.where("anchor is not null"), spec, buckets)
    return whole.union(segments.groupBy("bucket").applyInArrow(search, SPAN))


# Columns beside a document that hold its repeated runs.
STARTS, COUNTS = "_run_starts", "_run_counts"


def collect_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Every document with the lists ``STARTS`` and ``COUNTS`` of its repeated
    runs (NULL if it has none)."""
    pairs = F.collect_list(F.struct("start", "n"))
    lists = spans.groupBy("doc_id").agg(pairs.alias("runs"))
    lists = lists.select("doc_id", F.col("runs.start").alias(STARTS), F.col("runs.n").alias(COUNTS))
    return docs.join(lists, "doc_id", "left")


def covered(length: int, width: int, starts: list[int] | None, counts: list[int] | None) -> np.ndarray:
    """Mask of the symbols of one text that lie in a repeated window."""
    edges = np.zeros(length + 1, dtype=np.int32)
    if starts:
        first = np.array(starts)
        np.add.at(edges, first, 1)
        np.add.at(edges, first + np.array(counts) + width - 1, -1)
    return np.cumsum(edges[:length]) > 0
