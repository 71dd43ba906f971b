"""Pack documents into training sequences of a fixed number of tokens.

Each document becomes pieces no longer than a sequence; only the first piece
of a long document may be short. Full pieces fill a sequence alone. The others
are placed, longest first, by the sum-of-squares rule: of all open sequences
with room, take the one after which the squared counts of open sequences per
remaining gap add up to the least, so gaps stay spread over many sizes and
most of them find a piece that fits exactly. A new sequence is opened only
when no open one has room.

Pieces are dealt into groups of bounded size by a hash of the document, and
each group is packed by one task. A group leaves only a few sequences
unfilled, whatever the number of groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketloom.llm import arrays, tokens
from marketloom.storage import checkpointed

SEQUENCE_TOKENS = 1024
END_ID = 2
# Documents in one group: 3 MB of lengths, and seconds of placing.
GROUP_DOCS = 50_000

PIECES = "doc_id long, piece int, start long, length long, ids binary"
PLACES = "sequence_id long, offset long"

_NO_ROOM = np.iinfo(np.int64).max


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The pieces of every document: its place in the document's ids and the
    ids themselves (little-endian unsigned 32-bit), the end id included. A
    NULL or empty text is one piece that holds the end id."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(part: pa.RecordBatch, texts: list[bytes]) -> dict[str, object]:
        out: dict[str, list] = {name: [] for name in ("doc_id", "piece", "start", "length", "ids")}
        encoded = tokens.encoder(tokenizer).encode(texts)
        for doc_id, ids in zip(arrays.long_ids(part).tolist(), encoded):
            ids += end
            total = len(ids) // 4
            first = total % size or size
            edges = [0, *range(first, total + 1, size)]
            for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                for name, value in zip(out, (doc_id, piece, a, b - a, ids[4 * a : 4 * b])):
                    out[name].append(value)
        return out

    return arrays.map_texts(arrays.text_rows(docs), cut, PIECES)


def place(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, by the sum-of-squares rule,
    longest pieces first."""
    sequence = np.zeros(len(lengths), dtype=np.int64)
    offset = np.zeros(len(lengths), dtype=np.int64)
    counts = np.zeros(size + 1, dtype=np.int64)
    open_by_gap: list[list[int]] = [[] for _ in range(size + 1)]
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        # Change of the sum, halved: a sequence leaves its gap and joins the
        # gap that remains; a filled sequence joins none.
        change = counts[: size - n + 1] - counts[n:] + 1
        change[0] = -counts[n]
        change[counts[n:] == 0] = _NO_ROOM
        left = int(change.argmin())
        if change[left] == _NO_ROOM:
            left, chosen, opened = size - n, opened, opened + 1
        else:
            chosen = open_by_gap[left + n].pop()
            counts[left + n] -= 1
            offset[i] = size - left - n
        sequence[i] = chosen
        if left:
            counts[left] += 1
            open_by_gap[left].append(chosen)
    return sequence, offset


def pack(pieces: DataFrame, n_docs: int, size: int = SEQUENCE_TOKENS, group_docs: int = GROUP_DOCS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; offsets in a sequence
    leave no gap. ``n_docs`` is the number of documents, which sets the number
    of groups. Other columns are kept."""
    groups = max(1, -(-n_docs // group_docs))

    def place_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["doc_id", "piece"], kind="stable", ignore_index=True)
        sequence, offset = place(pdf["length"].to_numpy(), size)
        pdf["sequence_id"] = sequence + (pdf.pop("packing_group").to_numpy() << 32)
        pdf["offset"] = offset
        return pdf

    schema = ", ".join([*(f"{name} {kind}" for name, kind in pieces.dtypes), PLACES])
    grouped = pieces.withColumn("packing_group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    return grouped.groupBy("packing_group").applyInPandas(place_group, schema)


def pack_with_ids(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its ids and its place. Only lengths
    take part in the packing; the ids are joined to the places afterwards."""
    pieces = checkpointed(token_pieces(docs, tokenizer, size))
    n_docs = pieces.where("piece = 0").count()
    places = pack(pieces.select("doc_id", "piece", "length"), n_docs, size).drop("length")
    return pieces.join(places, ["doc_id", "piece"])


def sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence with its ids in order, ready for training."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
