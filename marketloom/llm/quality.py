"""Quality figures and rules for whole texts.

The rules run as a cascade: a text that one rule rejects is not shown to the
next. Their order is fixed beforehand from a sample, by texts rejected per
second of work, so it changes the cost and never the verdict.
"""

from __future__ import annotations

import time
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketloom.llm import arrays

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
SAMPLE_DOCS = 2_000

_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, dtype=np.uint8))

BASE = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"


def _per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[edges[1:]] - total[edges[:-1]]


def _repeat_words(words: arrays.Words) -> np.ndarray:
    """Words in three-word windows that occur twice or more in their text."""
    n = len(words.starts)
    covered = np.zeros(n + 1, dtype=np.int64)
    if n >= 3:
        names = arrays.window_ranks(arrays.hash_words(words), 3)
        whole = np.flatnonzero(words.text_of[2:] == words.text_of[:-2])
        keys = arrays.mix(names[whole] + words.text_of[whole].astype(np.uint64))
        _, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
        again = whole[counts[place] > 1]
        np.add.at(covered, again, 1)
        np.add.at(covered, again + 3, -1)
    return _per_text(np.cumsum(covered)[:n] > 0, words.bounds)


def _dup_lines(text: bytes) -> int:
    lines = text.split(b"\n")
    if len(lines) == len(set(lines)):
        return 0
    full = [line for line in lines if line.strip(b" \t\x0b\x0c\r")]
    return len(full) - len(set(full))


def figures(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The base figures of each text."""
    words = arrays.split_words(texts)
    edges = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    first_byte = (words.buffer & 0xC0) != 0x80
    out = {
        "n_words": np.diff(words.bounds).astype(np.int64),
        "word_chars": _per_text(first_byte & ~arrays.IS_SPACE[words.buffer], edges),
        "n_symbols": _per_text(_IS_SYMBOL[words.buffer], edges),
        "n_dup_lines": np.array([_dup_lines(t) for t in texts], dtype=np.int64),
        "n_repeat_words": _repeat_words(words),
    }
    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > 50 * out["n_words"])
    return out


@dataclass(frozen=True)
class Rule:
    """``rejects`` gets texts and their figures, and says which texts go."""

    name: str
    rejects: Callable[[list[bytes], dict[str, np.ndarray]], np.ndarray]


def _symbol_share(texts: list[bytes], found: dict[str, np.ndarray]) -> np.ndarray:
    return 100 * found["n_symbols"] > 20 * found["n_words"]


def _word_length(texts: list[bytes], found: dict[str, np.ndarray]) -> np.ndarray:
    mean = found["word_chars"] / np.maximum(found["n_words"], 1)
    return (mean < 2) | (mean > 15)


def _repeated_lines(texts: list[bytes], found: dict[str, np.ndarray]) -> np.ndarray:
    lines = np.array([t.count(b"\n") + 1 for t in texts])
    return 100 * found["n_dup_lines"] > 50 * lines


def _capitals(texts: list[bytes], found: dict[str, np.ndarray]) -> np.ndarray:
    """Most cased letters are capitals."""
    out = np.zeros(len(texts), dtype=bool)
    for i, text in enumerate(texts):
        plain = np.frombuffer(text, dtype=np.uint8)
        capitals = np.count_nonzero((plain >= 65) & (plain <= 90))
        small = np.count_nonzero((plain >= 97) & (plain <= 122))
        out[i] = capitals > small
    return out


def _repetitive(texts: list[bytes], found: dict[str, np.ndarray]) -> np.ndarray:
    """The text shrinks to under a tenth when compressed."""
    return np.array([10 * len(zlib.compress(t, 1)) < len(t) for t in texts], dtype=bool)


RULES = (
    Rule("repetitive", _repetitive),
    Rule("capitals", _capitals),
    Rule("repeated_lines", _repeated_lines),
    Rule("word_length", _word_length),
    Rule("symbol_share", _symbol_share),
)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_docs: int = SAMPLE_DOCS) -> list[Rule]:
    """Rules by texts rejected per second on about ``sample_docs`` texts."""
    share = min(1.0, sample_docs / max(1, docs.count()))
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)

    def measure(part: pa.RecordBatch, texts: list[bytes]) -> dict[str, object]:
        found = figures(texts)
        seconds, rejected = [], []
        for rule in rules:
            start = time.thread_time()
            rejected.append(int(rule.rejects(texts, found).sum()))
            seconds.append(time.thread_time() - start)
        return {"rule": range(len(rules)), "seconds": seconds, "rejected": rejected}

    sample = arrays.text_rows(docs.where(picked))
    rows = arrays.map_texts(sample, measure, "rule int, seconds double, rejected long")
    sums = rows.groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect()
    worth = {row["rule"]: row["rejected"] / (row["seconds"] + 1e-6) for row in sums}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -worth.get(i, 0.0))]


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The figures of every text, ``kept`` and the first rule that rejected it
    (``failed_rule``; NULL for a kept text). A NULL text has no words."""
    ordered = order_rules(docs, rules)

    def run(part: pa.RecordBatch, texts: list[bytes]) -> dict[str, object]:
        found = figures(texts)
        left = np.flatnonzero(~found["base_failed"])
        failed = np.where(found["base_failed"], "base", None)
        for rule in ordered:
            if not len(left):
                break
            seen = {name: values[left] for name, values in found.items()}
            gone = rule.rejects([texts[i] for i in left], seen)
            failed[left[gone]] = rule.name
            left = left[~gone]
        kept = np.zeros(len(texts), dtype=bool)
        kept[left] = True
        return {"doc_id": part.column("doc_id"), **found, "kept": kept, "failed_rule": failed}

    return arrays.map_texts(arrays.text_rows(docs), run, f"doc_id long, {BASE}, kept boolean, failed_rule string")
