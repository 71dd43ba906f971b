"""Vectorised text kernels shared by the operators, and the Arrow plumbing
around them.

Texts are handled as one byte buffer with offsets per document, so hashing a
word or a window costs a few numpy passes and no Python object per word.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

# Text bytes handled at once by one task; temporaries take some 60 times this.
SLICE_BYTES = 1 << 19

U64 = np.uint64
_MIX = U64(0xBF58476D1CE4E5B9)
_STEP = U64(0x9E3779B97F4A7C15)

# Space and the control characters tab to carriage return separate words.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | U64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values."""
    x = (x ^ (x >> U64(30))) * _MIX
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


@functools.cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = U64(pow(int(_STEP), -1, 1 << 64))
    up = np.full(size, _STEP, dtype=np.uint64)
    down = np.full(size, inverse, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    return _powers(1 << max(16, int(n).bit_length()))


@dataclass
class Words:
    """Words of several texts: byte ranges in ``buffer``, the text each word
    belongs to, and where each text's words begin (one more entry than texts)."""

    buffer: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_of: np.ndarray
    bounds: np.ndarray


def split_words(texts: list[bytes]) -> Words:
    """Split texts at white space."""
    joined = b"\n".join(texts) + b"\n"
    buffer = np.frombuffer(joined, dtype=np.uint8)
    space = IS_SPACE[buffer]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[::2], edges[1::2]
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    bounds = np.searchsorted(starts, offsets)
    text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
    return Words(buffer, starts, ends, text_of, bounds)


def hash_words(words: Words, lower: bool = False) -> np.ndarray:
    """64-bit hash of every word, from one running sum over the buffer."""
    buffer = LOWER_ASCII[words.buffer] if lower else words.buffer
    up, down = powers(len(buffer))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[buffer] * up[: len(buffer)])))
    return mix((total[words.ends] - total[words.starts]) * down[words.starts])


def hash_bytes(buffer: np.ndarray) -> np.ndarray:
    """A 64-bit code per byte, the first rank of every position."""
    return _BYTE_CODES[buffer]


def double_ranks(ranks: np.ndarray, offset: int) -> np.ndarray:
    """Names of the strings twice as long: each position's rank paired with
    the rank ``offset`` further on."""
    pairs = ranks[: len(ranks) - offset] * _STEP + ranks[offset:]
    return (pairs ^ (pairs >> U64(32))) * _MIX


def window_ranks(symbols: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit name for each ``width`` consecutive symbols, by doubling: equal
    windows get equal names."""
    ranks, n = symbols, 1
    while n * 2 <= width:
        ranks, n = double_ranks(ranks, n), n * 2
    return double_ranks(ranks, width - n) if n < width else ranks


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    n = 1
    while n * 2 <= width:
        values, n = np.minimum(values[:-n], values[n:]), n * 2
    return np.minimum(values[: len(values) - (width - n)], values[width - n :]) if n < width else values


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Mask of rows that differ from the row before in any key."""
    first = np.ones(len(keys[0]), dtype=bool)
    if len(first):
        first[1:] = False
        for key in keys:
            first[1:] |= key[1:] != key[:-1]
    return first


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Parts of a batch with about ``limit`` bytes of text each, and their
    texts; a NULL text is empty. One long text makes a part of its own."""
    texts = batch.column(column).cast(pa.binary())
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        before = int(ends[start - 1]) if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, end - start), [text or b"" for text in texts.slice(start, end - start).to_pylist()]
        start = end


def map_texts(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch, list[bytes]], dict[str, object] | None],
    schema: str,
    text: str = "text",
) -> DataFrame:
    """Apply ``kernel`` to parts of the table and build rows of ``schema`` from
    the columns it returns."""
    names = [part.split()[0] for part in schema.split(", ")]
    types = df.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        out = to_arrow_schema(types)
        for batch in batches:
            for part, texts in slices(batch, text):
                made = kernel(part, texts)
                if made is not None:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(made[n], type=out.field(n).type) for n in names], schema=out
                    )

    return df.mapInArrow(run, schema)


def replace_columns(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch, list[bytes]], dict[str, object]],
    changed: str,
    dropped: tuple[str, ...] = (),
    text: str = "text",
) -> DataFrame:
    """The whole table with the columns of ``changed`` set, or added, from what
    ``kernel`` returns for them, and without those of ``dropped``."""
    new = dict(part.split() for part in changed.split(", "))
    kinds = {name: kind for name, kind in df.dtypes if name not in dropped} | new

    def run(part: pa.RecordBatch, texts: list[bytes]) -> dict[str, object]:
        made = kernel(part, texts)
        return {name: made[name] if name in new else part.column(name) for name in kinds}

    return map_texts(df, run, ", ".join(f"{name} {kind}" for name, kind in kinds.items()), text)


def map_groups(df: DataFrame, key: str, kernel: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``kernel`` to the rows of each ``key`` together; a table may hold
    several keys. Groups are dealt and sorted by Spark, and a task holds no more
    than one Arrow batch and the group that it cuts."""
    types = df.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        out, held = to_arrow_schema(types), []
        for batch in batches:
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            if held and len(keys) and held[-1].column(key)[-1].as_py() != keys[0]:
                starts = np.append(0, starts)
            if len(starts):
                whole = pa.Table.from_batches([*held, batch.slice(0, starts[-1])])
                yield from kernel(whole).cast(out).to_batches()
                held = []
            held.append(batch.slice(starts[-1] if len(starts) else 0))
        held = [batch for batch in held if batch.num_rows]
        if held:
            yield from kernel(pa.Table.from_batches(held)).cast(out).to_batches()

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def text_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """The id, the text as UTF-8 bytes and any further columns."""
    return docs.select("doc_id", F.col("text").cast("binary").alias("text"), *columns)


def long_ids(part: pa.RecordBatch, column: str = "doc_id") -> np.ndarray:
    return part.column(column).cast(pa.int64()).to_numpy(zero_copy_only=False)


def pack_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Arrow lists from one flat array and the places where lists begin."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))
