"""Language identification: multinomial naive Bayes over hashed character
n-grams.

The model is one matrix of log-probabilities, n-gram bucket by language. Its
size is fixed, so it travels to every task. A task looks up the rows of all
n-grams of its texts and adds them up per text.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from marketloom.llm import arrays

BUCKETS = 1 << 16
SIZES = (2, 3)
# Labelled texts per language that the model is fitted on, about.
TRAINING_DOCS = 5_000
# Tasks that count the n-grams of the training texts.
COUNTING_TASKS = 12
UNKNOWN = "und"
_SPACE = 32


@functools.cache
def _letters() -> np.ndarray:
    """Lower-case letter or mark for each code point; a space for others."""
    table = np.full(0x110000, _SPACE, dtype=np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha() or unicodedata.category(char)[0] == "M":
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


@functools.cache
def _marks() -> np.ndarray:
    """Whether each code point goes with a letter but is none itself."""
    return np.array([unicodedata.category(chr(code))[0] == "M" for code in range(0x110000)])


def ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every n-gram, its text, and whether each text has a
    letter. Runs of other characters count as one space."""
    joined = b"\n".join([b"", *texts, b""]).decode("utf-8", "replace")
    raw = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
    ends = np.cumsum([len(t.decode("utf-8", "replace")) + 1 for t in texts]) if texts else np.zeros(0, np.int64)
    codes = _letters()[raw]
    keep = (codes != _SPACE) | np.concatenate(([True], codes[:-1] != _SPACE))
    place = np.flatnonzero(keep)
    codes = codes[place]
    text_of = np.minimum(np.searchsorted(ends, place, side="left"), len(texts) - 1)
    letter = (codes != _SPACE) & ~_marks()[codes]
    has_letter = np.bincount(text_of[letter], minlength=len(texts)) > 0
    grams, owners = [], []
    for n in SIZES:
        if len(codes) < n:
            continue
        code = np.full(len(codes) - n + 1, n, dtype=np.uint32)
        for i in range(n):
            code = code * np.uint32(0x01000193) ^ codes[i : len(codes) - n + 1 + i]
        code = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        whole = text_of[: len(code)] == text_of[n - 1 :]
        grams.append((code >> np.uint32(16))[whole])
        owners.append(text_of[: len(code)][whole])
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate(grams or [none]), np.concatenate(owners or [none]), has_letter


@dataclass(frozen=True)
class Model:
    languages: tuple[str, ...]
    # Log-probability of each bucket, one column per language.
    weights: np.ndarray


def fit(labelled: DataFrame, per_language: int = TRAINING_DOCS) -> Model:
    """Fit on ``text`` and non-NULL ``lang`` of about ``per_language`` rows for
    each language, picked by a hash of ``doc_id``."""
    rows = labelled.where("lang is not null and text is not null")
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return Model((), np.zeros((BUCKETS, 0), np.float32))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / sizes[lang]))])
    picked = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BUCKETS), dtype=np.int64)
        code = {lang: i for i, lang in enumerate(languages)}
        for batch in batches:
            for part, texts in arrays.slices(batch, "text"):
                grams, owner, _ = ngrams(texts)
                lang = np.array([code[x] for x in part.column("lang").to_pylist()])
                counts += np.bincount(lang[owner] * BUCKETS + grams, minlength=counts.size).reshape(counts.shape)
        yield pa.RecordBatch.from_arrays([pa.array([c.tobytes() for c in counts]), pa.array(languages)], ["counts", "lang"])

    # A fixed number of tasks, each with one vector per language.
    texts = arrays.text_rows(picked, "lang").repartition(COUNTING_TASKS)
    made = texts.mapInArrow(count, "counts binary, lang string").collect()
    totals = np.ones((BUCKETS, len(languages)))
    for row in made:
        totals[:, languages.index(row["lang"])] += np.frombuffer(row["counts"], dtype=np.int64)
    # No prior: texts are long enough to speak for themselves.
    return Model(languages, np.log(totals / totals.sum(axis=0)).astype(np.float32))


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` for every text.

    A NULL text and one without a letter are ``und`` with score 0, as is every
    text if the model knows no language. The score is the probability of the
    predicted language, with overlapping n-grams counted once.
    """

    def run(part: pa.RecordBatch, texts: list[bytes]) -> dict[str, object]:
        names, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        grams, owner, known = ngrams(texts)
        if model.languages and known.any():
            sums = [np.bincount(owner, weights=column[grams], minlength=len(texts))[known] for column in columns]
            logs = np.stack(sums, axis=1) / sum(SIZES)
            chance = np.exp(logs - logs.max(axis=1, keepdims=True))
            names[known] = np.array(model.languages, dtype=object)[chance.argmax(axis=1)]
            scores[known] = chance.max(axis=1) / chance.sum(axis=1)
        return {"lang_pred": names, "score": scores}

    columns = np.ascontiguousarray(model.weights.T)
    return arrays.replace_columns(docs, run, "lang_pred string, score double")


def fold(doc_id: str | Column = "doc_id", folds: int = 4) -> Column:
    """The fold of a document, from its id alone."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds
