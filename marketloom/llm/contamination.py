"""Find benchmark items inside documents, also when some words were changed.

An item and a stretch of text match if their word sequences have an edit
similarity of at least 0.8. Edit distance can't be hashed, but a random walk
turns it into Hamming distance: the walk writes down the word it stands on and
then stays or moves on, as a random bit for that step and word says, so two
sequences fall back into step after an edit. Sampled steps of several walks
serve as hash keys of the window that starts at each word. Windows that share a
key with an item are compared with it exactly. Long items are cut into parts with
keys of their own, as walks drift apart over many edits: in a match, at least one
part has no larger share of edits than the whole item may have. Items of so few words that no edit
is allowed are looked up as they are.

Before that, a window must hold as many pairs of neighbouring words of the items
as a match can't do without; this drops no match.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketloom.llm import arrays

MIN_SIMILARITY = 0.8
# Shorter items may have no edit.
MIN_EDITED_WORDS = 5
TARGET_RECALL = 0.995
SAMPLED_STEPS = 3
_WALKS_AT_ONCE = 4
# Longest part of an item that gets keys of its own.
PART_WORDS = 60
# Words of items compared side by side.
_COMPARED = 1 << 18
# Items that one scan of the documents looks for.
BLOCK_ITEMS = 20_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
# Punctuation separates words.
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_MARKS = re.compile("[%s]+" % "".join(c for c in map(chr, range(128, 0x10000)) if unicodedata.category(c)[0] in "PZ"))
# Thai, Lao, Myanmar, Khmer, Tai and Javanese letters, kana, bopomofo and Han:
# no spaces stand between words, so each character counts as one.
_UNSPACED = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf\ua980-\ua9df\u2e80-\u2fdf\u3005-\u3007"
    "\u3021-\u3029\u3040-\u312f\u31a0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
)

MATCHES = "doc_id long, item_id long, distance int, item_words int, similarity double"


def _spaced(text: str) -> str:
    """The text with spaces for punctuation beyond ASCII and around characters
    that are words of their own."""
    return text if text.isascii() else _UNSPACED.sub(r" \g<0> ", _MARKS.sub(" ", text))


def normal_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, without punctuation, and
    where each text's words begin."""
    plain = [_spaced(t.decode("utf-8", "replace").lower()).encode().translate(_PLAIN) for t in texts]
    words = arrays.split_words(plain)
    return arrays.hash_words(words), words.bounds


def _edits(words: int) -> int:
    """Most edits that a match of an item may have."""
    return int(words * (1 - MIN_SIMILARITY) + 1e-9)


def walk_keys(codes: np.ndarray, starts: np.ndarray, walks: range, steps: int) -> np.ndarray:
    """Keys of the windows at ``starts``, a row for each walk: the words at a
    few sampled steps. ``codes`` must go on for ``steps`` words after a start."""
    sampled = np.stack([np.random.default_rng(w).permutation(steps) < SAMPLED_STEPS for w in walks])
    number = np.array(walks, dtype=np.uint64)[:, None]
    place, key = np.repeat(starts[None, :], len(walks), axis=0), np.repeat(number, len(starts), axis=1)
    for step in range(int(np.flatnonzero(sampled.any(axis=0))[-1]) + 1):
        word = codes[place]
        rows = np.flatnonzero(sampled[:, step])
        if len(rows):
            key[rows] = arrays.mix(key[rows] + word[rows])
        turn = (number * np.uint64(4096) + np.uint64(step)) * _ODD
        place += ((word ^ turn) * _ODD >> np.uint64(63)).astype(np.int64)
    return key


@dataclass
class ItemClass:
    """Parts of similar length, with their keys under every walk, and the items
    they are from."""

    shortest: int
    longest: int
    # Pairs of neighbouring words in the parts, sorted.
    word_pairs: np.ndarray
    # The item of each part, and the part's place in it.
    item_of: np.ndarray
    offsets: np.ndarray
    ids: np.ndarray
    words: list[np.ndarray]
    steps: int
    keys: list[tuple[np.ndarray, np.ndarray]]


def _padded(rows: list[np.ndarray], more: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows in one array with ``more`` zeros after each, and where they begin."""
    flat = np.concatenate([np.concatenate((row, np.zeros(more, np.uint64))) for row in rows])
    sizes = np.array([len(row) + more for row in rows])
    return flat, np.cumsum(sizes) - sizes


def _edited(words: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A copy with as many random edits as a match may have."""
    out = words.tolist()
    for kind in rng.integers(0, 3, _edits(len(words))):
        at = int(rng.integers(0, len(out)))
        out[at : at + (kind != 1)] = [int(rng.integers(1, 1 << 62))] if kind != 2 else []
    return np.array(out, dtype=np.uint64)


def build_classes(item_ids: list[int], texts: list[bytes]) -> list[ItemClass]:
    """Group items, or parts of long ones, by length and choose the number of
    walks: as many as find randomly edited copies with the target recall."""
    codes, bounds = normal_words(texts)
    parts = []
    for item, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
        if b - a >= MIN_EDITED_WORDS:
            cuts = np.linspace(a, b, -(-(b - a) // PART_WORDS) + 1).astype(np.int64).tolist()
            parts += [(end - start, item, start - a) for start, end in zip(cuts, cuts[1:])]
    parts.sort()
    classes = []
    while parts:
        shortest = parts[0][0]
        group = [part for part in parts if part[0] <= shortest * 1.3]
        parts = parts[len(group) :]
        sizes, owners, offsets = np.array(group).T
        words = [codes[a : a + size] for a, size in zip(bounds[owners] + offsets, sizes)]
        items, item_of = np.unique(owners, return_inverse=True)
        steps = max(SAMPLED_STEPS, int(1.5 * shortest))
        flat, starts = _padded(words, steps)
        rng = np.random.default_rng(0)
        picked = rng.integers(0, len(words), 1000)
        copies, copy_starts = _padded([_edited(words[i], rng) for i in picked], steps)
        found, keys = np.zeros(len(picked), dtype=bool), []
        while found.mean() < TARGET_RECALL:
            walks = range(len(keys), len(keys) + _WALKS_AT_ONCE)
            made = walk_keys(flat, starts, walks, steps)
            # An edit of the first word moves the best start by one.
            for shift in (0, 1):
                found |= (walk_keys(copies, copy_starts + shift, walks, steps) == made[:, picked]).any(axis=0)
            for key in made:
                order = np.argsort(key, kind="stable")
                keys.append((key[order], order))
        classes.append(
            ItemClass(
                shortest,
                len(words[-1]),
                np.unique(np.concatenate([arrays.window_ranks(w, 2) for w in words])),
                item_of,
                offsets,
                np.array([item_ids[i] for i in items]),
                [codes[bounds[i] : bounds[i + 1]] for i in items],
                steps,
                keys,
            )
        )
    return classes


def build_phrases(item_ids: list[int], texts: list[bytes]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Names, sorted, and ids of the items that may have no edit, by their
    number of words."""
    codes, bounds = normal_words(texts)
    sizes, ids, phrases = np.diff(bounds), np.array(item_ids, dtype=np.int64), {}
    for size in range(1, MIN_EDITED_WORDS):
        own = np.flatnonzero(sizes == size)
        if len(own):
            names = arrays.window_ranks(codes, size)[bounds[own]]
            order = np.argsort(names, kind="stable")
            phrases[size] = names[order], ids[own[order]]
    return phrases


def _hits(made: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places in ``made`` and in the sorted ``keys`` with equal
    values."""
    low, high = np.searchsorted(keys, made, "left"), np.searchsorted(keys, made, "right")
    many = high - low
    hit = np.repeat(np.arange(len(made)), many)
    return hit, low[hit] + np.arange(len(hit)) - np.repeat(np.cumsum(many) - many, many)


def _candidates(codes: np.ndarray, bounds: np.ndarray, group: ItemClass) -> np.ndarray:
    """Text, start in ``codes`` and item of the group for each window that shares
    a key with a part of the item. The start is where the item would begin but
    for edits, rounded down to a multiple of eight."""
    pairs_of_words = arrays.window_ranks(np.append(codes, np.uint64(0)), 2)
    place = np.minimum(np.searchsorted(group.word_pairs, pairs_of_words), len(group.word_pairs) - 1)
    total = np.concatenate(([0], np.cumsum(group.word_pairs[place] == pairs_of_words)))
    ends = np.minimum(np.arange(len(codes)) + group.shortest - 1, len(codes))
    # An edit spoils two pairs of neighbouring words at most.
    needed = max(1, group.shortest - 1 - 2 * _edits(group.longest))
    starts = np.flatnonzero(total[ends] - total[:-1] >= needed)
    # A walk may pass the end of the text, where it meets words of the next
    # one; the comparison doesn't.
    padded = np.concatenate((codes, np.zeros(group.steps, np.uint64)))
    owner = np.searchsorted(bounds, starts, side="right") - 1
    pairs = [np.zeros((0, 3), dtype=np.int64)]
    all_made = walk_keys(padded, starts, range(len(group.keys)), group.steps) if len(starts) else []
    for made, (keys, parts) in zip(all_made, group.keys):
        hit, key = _hits(made, keys)
        part = parts[key]
        pairs.append(np.stack((owner[hit], (starts[hit] - group.offsets[part]) // 8 * 8, group.item_of[part]), axis=1))
    return np.unique(np.concatenate(pairs), axis=0)


def least_edits(pattern: np.ndarray, sizes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Edit distance of each pattern to the most similar stretch of its text.

    Rows are compared side by side; ``sizes`` are the patterns' lengths, zeros
    fill up texts and patterns.
    """
    column = np.arange(pattern.shape[1] + 1)
    cost = np.broadcast_to(column, (len(pattern), len(column))).copy()
    rows, best = np.arange(len(pattern)), sizes.copy()
    for word in text.T:
        moved = np.zeros_like(cost)
        moved[:, 1:] = np.minimum(cost[:, :-1] + (pattern != word[:, None]), cost[:, 1:] + 1)
        cost = np.minimum.accumulate(moved - column, axis=1) + column
        best = np.minimum(best, cost[rows, sizes])
    return best


def _compare(codes: np.ndarray, bounds: np.ndarray, group: ItemClass, pairs: np.ndarray) -> np.ndarray:
    """Text, item and distance of the pairs that match."""
    out = [np.zeros((0, 3), dtype=np.int64)]
    lengths = np.array([len(words) for words in group.words])
    # Items of like length side by side, the longest first.
    pairs, done = pairs[np.argsort(-lengths[pairs[:, 2]], kind="stable")], 0
    while done < len(pairs):
        longest = int(lengths[pairs[done, 2]])
        own, start, which = pairs[done : done + max(1, _COMPARED // longest)].T
        done += len(own)
        reach = _edits(longest) + 8
        place = start[:, None] + np.arange(-reach, longest + reach + 8)
        inside = (place >= bounds[own][:, None]) & (place < bounds[own + 1][:, None])
        words = np.where(inside, codes[np.clip(place, 0, len(codes) - 1)], np.uint64(0))
        sizes = lengths[which]
        pattern = np.full((len(which), longest), 1, dtype=np.uint64)
        for row, i in enumerate(which):
            pattern[row, : sizes[row]] = group.words[i]
        distance = least_edits(pattern, sizes, words)
        good = distance <= (sizes * (1 - MIN_SIMILARITY) + 1e-9).astype(np.int64)
        out.append(np.stack((own[good], which[good], distance[good]), axis=1))
    return np.concatenate(out)


def find_items(
    texts: list[bytes], classes: list[ItemClass], phrases: dict[int, tuple[np.ndarray, np.ndarray]]
) -> list[tuple[int, int, int, int]]:
    """Text number, item id, distance and item words of all matches."""
    codes, bounds = normal_words(texts)
    best: dict[tuple[int, int, int], int] = {}
    for group in classes if len(codes) else ():
        pairs = _candidates(codes, bounds, group)
        for text, item, distance in _compare(codes, bounds, group, pairs).tolist():
            key = (text, int(group.ids[item]), len(group.words[item]))
            best[key] = min(distance, best.get(key, distance))
    for size, (names, ids) in phrases.items():
        made = arrays.window_ranks(codes, size) if len(codes) >= size else codes[:0]
        start, item = _hits(made, names)
        text = np.searchsorted(bounds, start, side="right") - 1
        whole = start + size <= bounds[text + 1]
        best |= {(t, i, size): 0 for t, i in zip(text[whole].tolist(), ids[item[whole]].tolist())}
    return [(text, item, distance, size) for (text, item, size), distance in best.items()]


def _scan(docs: DataFrame, classes: list[ItemClass], phrases: dict[int, tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    def find(part: pa.RecordBatch, texts: list[bytes]) -> dict[str, object]:
        ids = arrays.long_ids(part)
        rows = [(int(ids[text]), item, distance, size, 1 - distance / size) for text, item, distance, size in find_items(texts, classes, phrases)]
        return dict(zip(("doc_id", "item_id", "distance", "item_words", "similarity"), zip(*rows) if rows else [[]] * 5))

    return arrays.map_texts(arrays.text_rows(docs), find, MATCHES)


def leaked_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document and benchmark item found in it: the edit
    distance in words and the similarity (1 less distance per item word).

    ``items`` holds ``item_id`` and ``text``. In scripts without spaces each
    character counts as a word. Items of fewer than five words match only word
    for word; those without words match nothing. Large item tables are looked for in blocks, one
    scan of the documents each.
    """
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    found = docs.sparkSession.createDataFrame([], MATCHES)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).where("text is not null and item_id is not null")
        rows = own.select("item_id", F.col("text").cast("binary").alias("text")).collect()
        named = [row["item_id"] for row in rows], [bytes(row["text"]) for row in rows]
        classes, phrases = build_classes(*named), build_phrases(*named)
        if classes or phrases:
            found = found.union(_scan(docs, classes, phrases)) if block else _scan(docs, classes, phrases)
    return found
