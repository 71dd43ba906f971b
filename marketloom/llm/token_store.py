"""Token ids on disk, small and quick to decode.

Ids are replaced by their frequency rank, so common tokens take one byte. A
rank takes one to four bytes, lowest byte first; control bytes, kept apart
from the data, hold the lengths of four ranks each. Decoding looks every
control byte up in a table of 256 rows and gathers the data bytes, without a
loop over tokens.

A store is a folder of Parquet files that Spark's committer writes, so any
file system that Spark reaches can hold it and a lost executor leaves no half
file:

- ``vocabulary``: ``id``, ``rank``.
- ``documents``: ``part``, ``doc_id``, ``n_tokens``, ``control``, ``data`` and
  ``before`` (ids in the part before the document), in ascending ``doc_id``
  order within a part and from part to part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from marketloom.llm import arrays, tokens

END_ID = 2

_CODED = "doc_id long, n_tokens long, control binary, data binary"

_CODES = np.arange(256, dtype=np.int64)
# Lengths of the four ranks that a control byte describes.
LENGTHS = np.stack([(_CODES >> shift & 3) + 1 for shift in (0, 2, 4, 6)], axis=1)


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit ranks."""
    spread = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    lengths = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = spread[np.arange(4) < lengths[:, None]].tobytes()
    codes = np.zeros(-(-len(ranks) // 4) * 4, dtype=np.uint8)
    codes[: len(ranks)] = lengths - 1
    codes = codes.reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return control.astype(np.uint8).tobytes(), data


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ranks that :func:`encode_ranks` coded."""
    lengths = LENGTHS[np.frombuffer(control, dtype=np.uint8)].reshape(-1)[:n]
    ranks = np.zeros((n, 4), dtype=np.uint8)
    ranks[np.arange(4) < lengths[:, None]] = np.frombuffer(data, dtype=np.uint8)
    return ranks.view("<u4").reshape(-1)


def _token_counts(encoded: DataFrame) -> DataFrame:
    """Occurrences of every id; each task adds up its own rows first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for _, ids in arrays.slices(batch, "ids"):
                made = np.bincount(np.frombuffer(b"".join(ids), dtype="<u4"), minlength=len(total))
                made[: len(total)] += total
                total = made
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["id", "n"])

    return encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_store(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> str:
    """Encode every text, add the end id, and write a token store.

    ``folder`` must not exist. A NULL or empty text holds the end id alone.
    ``encoded`` in the folder keeps the ids between counting and ranking, so
    texts are tokenized once.
    """
    spark = docs.sparkSession
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(part: pa.RecordBatch, texts: list[bytes]) -> dict[str, object]:
        made = tokens.encoder(tokenizer).encode(texts)
        return {"doc_id": part.column("doc_id"), "ids": [ids + end for ids in made]}

    writer = arrays.map_texts(arrays.text_rows(docs), encode, "doc_id long, ids binary").write
    writer.option("compression", "zstd").parquet(f"{folder}/encoded")
    encoded = spark.read.parquet(f"{folder}/encoded")

    # One row per vocabulary entry: its size never depends on the corpus.
    counts = _token_counts(encoded).orderBy(F.desc("n"), "id").collect()
    ids = np.array([row["id"] for row in counts], dtype=np.int64)
    rank_of = np.zeros(int(ids.max(initial=0)) + 1, dtype=np.uint32)
    rank_of[ids] = np.arange(len(ids), dtype=np.uint32)
    vocabulary = spark.createDataFrame([(int(i), rank) for rank, i in enumerate(ids)], "id long, rank long")
    vocabulary.coalesce(1).write.parquet(f"{folder}/vocabulary")

    # Documents are dealt by ranges of their ids, each about as many.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = encoded.select(F.col("doc_id").cast("double")).approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.frombuffer(ids, dtype="<u4") for ids in batch.column("ids").to_pylist()]
            coded = [encode_ranks(rank_of[row]) for row in rows]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.searchsorted(edges, arrays.long_ids(batch).astype(float)), pa.int32()),
                    batch.column("doc_id"),
                    pa.array([len(row) for row in rows], pa.int64()),
                    pa.array([control for control, _ in coded], pa.binary()),
                    pa.array([data for _, data in coded], pa.binary()),
                ],
                names=["part", "doc_id", "n_tokens", "control", "data"],
            )

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, before = -1, 0
        for batch in batches:
            part, n = (batch.column(c).to_numpy().astype(np.int64) for c in ("part", "n_tokens"))
            starts = np.cumsum(n) - n
            first = np.flatnonzero(arrays.run_starts(part))
            # What each part of the batch has behind it already.
            behind = starts[first]
            if len(part) and part[0] == last:
                behind[0] = -before
            starts -= np.repeat(behind, np.diff(np.append(first, len(part))))
            yield batch.append_column("before", pa.array(starts))
            if len(part):
                last, before = part[-1], int(starts[-1] + n[-1])

    coded = encoded.mapInArrow(code, f"part int, {_CODED}")
    ordered = coded.repartition("part").sortWithinPartitions("part", "doc_id")
    numbered = ordered.mapInArrow(number, f"part int, {_CODED}, before long")
    numbered.write.option("compression", "zstd").parquet(f"{folder}/documents")
    return folder


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a store: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    rows = spark.read.parquet(f"{folder}/vocabulary").orderBy("rank").collect()
    id_of = np.array([row["id"] for row in rows], dtype="<u4")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("control", "data", "n_tokens")]
            ids = [id_of[decode_ranks(*row)].tobytes() for row in zip(*columns)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(ids, pa.binary())],
                names=["doc_id", "start", "n_tokens", "ids"],
            )

    documents = spark.read.parquet(f"{folder}/documents")
    # One row per part, so this window and the broadcast stay small.
    sizes = documents.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    earlier = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    parts = sizes.select("part", earlier.alias("earlier"))
    started = documents.join(F.broadcast(parts), "part").withColumn("start", F.col("earlier") + F.col("before"))
    return started.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
