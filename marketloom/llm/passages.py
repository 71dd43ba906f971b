"""Remove passages that occur more than once, found with full-text indexes.

Spark deals the text around common anchors into shards. Each shard is indexed,
and its own documents are streamed against the index; a stretch of words whose
matches reach the threshold is reported. See ``repeats`` for how the shards
come about and ``fm_index`` for the search.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketloom.llm import arrays, fm_index, repeats

MIN_WORDS = 35
ANCHOR_WORDS = 8

WINDOWS = repeats.Windows(MIN_WORDS, ANCHOR_WORDS, repeats.word_symbols, spare_first=False)


def _search(table: pa.Table) -> pa.Table:
    segments = table.column("segment").to_pylist()
    doc, start = (table.column(c).to_numpy() for c in ("doc_id", "start"))
    words = repeats.word_symbols(segments)
    _, code, counts = np.unique(words.codes, return_inverse=True, return_counts=True)
    # A word that occurs once can't be part of a repeated passage.
    common = counts > 1
    code = np.where(common, np.cumsum(common), 0)[code]
    sizes = np.diff(words.bounds)
    begin = words.bounds[:-1] + np.arange(len(segments))
    text = np.zeros(len(code) + len(segments), dtype=np.int64)
    text[np.arange(len(code)) + np.repeat(np.arange(len(segments)), sizes)] = code
    found = fm_index.repeated_windows(fm_index.Index(text), begin, begin + sizes - MIN_WORDS, MIN_WORDS)
    first, last = (np.concatenate(side) for side in zip(*found))
    owner = np.searchsorted(begin, first, side="right") - 1
    place = start[owner] + first - begin[owner]
    return pa.table({"doc_id": doc[owner], "start": place.astype(np.int32), "n": (last - first + 1).astype(np.int32)})


def removal_report(docs: DataFrame) -> DataFrame:
    """Per document: its words, how many were removed, and the SHA-256 of the
    rest, joined by single spaces.

    A word goes if it lies in a window of 35 words that also starts anywhere
    else, in the same document or another one. A NULL text has no words.
    """

    def report(part: pa.RecordBatch, texts: list[bytes]) -> dict[str, object]:
        words = arrays.split_words(texts)
        raw = words.buffer.tobytes()
        runs = zip(*[part.column(c).to_pylist() for c in (repeats.STARTS, repeats.COUNTS)])
        n_removed, digests = [], []
        for (a, b), (starts, counts) in zip(zip(words.bounds, words.bounds[1:]), runs):
            gone = repeats.covered(b - a, MIN_WORDS, starts, counts)
            left = a + np.flatnonzero(~gone)
            kept = [raw[s:e] for s, e in zip(words.starts[left].tolist(), words.ends[left].tolist())]
            n_removed.append(int(gone.sum()))
            digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
        return {
            "doc_id": part.column("doc_id"),
            "n_words": np.diff(words.bounds),
            "n_removed": n_removed,
            "kept_sha256": digests,
        }

    rows = arrays.text_rows(docs)
    spans = repeats.collect_spans(rows, repeats.repeated_spans(rows, WINDOWS, _search))
    return arrays.map_texts(spans, report, "doc_id long, n_words long, n_removed long, kept_sha256 string")
