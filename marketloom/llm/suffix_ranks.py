"""Remove byte strings that occurred before, found by prefix doubling.

Positions are ranked by the string that starts there. Pairing the rank of a
position with the rank further on gives the ranks of longer strings; a
position whose rank is unique drops out, and the others go on until their
strings have the threshold's length. Spark deals the positions by the strings
they start with, so equal ones meet in one task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketloom.llm import arrays, repeats

MIN_BYTES = 100
ANCHOR_BYTES = 32

WINDOWS = repeats.Windows(MIN_BYTES, ANCHOR_BYTES, repeats.byte_symbols, spare_first=True)


def later_copies(codes: np.ndarray, windows: np.ndarray, order: np.ndarray, width: int) -> np.ndarray:
    """Of ``windows`` (places in ``codes``), those whose ``width`` symbols also
    start at a window that comes earlier in ``order``."""
    length, ranks = 1, codes
    while len(windows):
        names = ranks[windows]
        by_rank = np.lexsort((order, names))
        windows, order, names = windows[by_rank], order[by_rank], names[by_rank]
        first = arrays.run_starts(names)
        if length == width:
            return windows[~first]
        again = ~first | np.append(~first[1:], False)
        windows, order = windows[again], order[again]
        # Ranks of short strings hardly ever are unique: go on to the anchor's
        # length before the next sort.
        while True:
            step = min(length, width - length)
            ranks, length = arrays.double_ranks(ranks, step), length + step
            if length >= min(ANCHOR_BYTES, width):
                break
    return windows


def _search(table: pa.Table) -> pa.Table:
    segments = table.column("segment").to_pylist()
    doc, start = (table.column(c).to_numpy().astype(np.int64) for c in ("doc_id", "start"))
    found = repeats.byte_symbols(segments)
    sizes = np.diff(found.bounds) - MIN_BYTES + 1
    owner = np.repeat(np.arange(len(segments)), sizes)
    shift = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    windows = found.bounds[owner] + shift
    rank = np.empty(len(owner), dtype=np.int64)
    rank[np.lexsort((start[owner] + shift, doc[owner]))] = np.arange(len(owner))
    later = np.sort(later_copies(found.codes, windows, rank, MIN_BYTES))
    owner = np.searchsorted(found.bounds, later, side="right") - 1
    first = np.flatnonzero(arrays.run_starts(later - np.arange(len(later)), owner))
    n = np.diff(np.append(first, len(later)))
    place = start[owner[first]] + later[first] - found.bounds[owner[first]]
    return pa.table({"doc_id": doc[owner[first]], "start": place.astype(np.int32), "n": n.astype(np.int32)})


def spans(docs: DataFrame) -> DataFrame:
    """``docs`` with the runs of repeated windows of each text."""
    return repeats.collect_spans(docs, repeats.repeated_spans(docs, WINDOWS, _search))


def _cut_points(part: pa.RecordBatch, i: int, text: bytes) -> np.ndarray:
    runs = [part.column(c)[i].as_py() for c in (repeats.STARTS, repeats.COUNTS)]
    return repeats.covered(len(text), MIN_BYTES, *runs)


def removal_report(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, how many were removed in how many runs, and the
    SHA-256 of the rest.

    A byte goes if a string of 100 bytes that covers it also starts earlier:
    in a document with a smaller id, or earlier in the same one. A NULL text is
    empty.
    """

    def report(part: pa.RecordBatch, texts: list[bytes]) -> dict[str, object]:
        gone = [_cut_points(part, i, text) for i, text in enumerate(texts)]
        kept = [np.frombuffer(t, dtype=np.uint8)[~g].tobytes() if g.any() else t for t, g in zip(texts, gone)]
        return {
            "doc_id": part.column("doc_id"),
            "n_bytes": [len(t) for t in texts],
            "n_removed": [int(g.sum()) for g in gone],
            "n_spans": [int(np.count_nonzero(np.diff(g.astype(np.int8), prepend=0) == 1)) for g in gone],
            "kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept],
        }

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return arrays.map_texts(spans(arrays.text_rows(docs)), report, schema)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated strings cut out of ``text``. A character goes only
    if all of its bytes do, so the text stays valid; a NULL text stays NULL."""

    def cut(part: pa.RecordBatch, texts: list[bytes]) -> dict[str, object]:
        out = []
        for i, text in enumerate(texts):
            raw, gone = np.frombuffer(text, dtype=np.uint8), _cut_points(part, i, text)
            if gone.any():
                heads = np.flatnonzero((raw & 0xC0) != 0x80)
                whole = np.logical_and.reduceat(gone, heads)
                text = raw[~np.repeat(whole, np.diff(np.append(heads, len(raw))))].tobytes()
            out.append(text.decode() if part.column("text")[i].is_valid else None)
        return {"text": out}

    return arrays.replace_columns(spans(docs), cut, "text string", dropped=(repeats.STARTS, repeats.COUNTS))
