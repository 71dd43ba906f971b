"""Encode texts with a merge-type SentencePiece vocabulary, and decode them.

A word starts as single characters. An agenda holds its adjacent symbol pairs
that form a piece, best score first and leftmost among equals; the best pair is
merged and its new neighbours join the agenda, until no pair is left. Symbols
outside the vocabulary become their UTF-8 bytes. No piece continues after a
letter into the next word or over a line break, so words are merged apart and each worker keeps the
ids of those it has met. New words of usual length are merged side by side, one
column each: a step takes the best pair of every word.

Every Arrow batch is encoded by the ``sentencepiece`` library too, and each
document tells whether both agree.
"""

from __future__ import annotations

import codecs
import functools
import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketloom.llm import arrays

SPACE = "▁"
# Words kept by one worker: some 200 bytes each.
KEPT_WORDS = 1 << 19
# Longer words are merged one by one, and anew each time.
KEPT_LENGTH = 64
# Characters whose words are held at once.
CHUNK_CHARS = 1 << 20
# Agenda entries hold a pair's rank and, in so many low bits, its place.
PLACE_BITS = KEPT_LENGTH.bit_length()
NEVER = np.int32(1 << 30)

ENCODED = "doc_id long, ids binary, agrees boolean"
# Line breaks are words of their own.
_WORD = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
_SPLIT_WORD = re.compile(f"[^{SPACE}]{SPACE}")
_SEVERAL_WORDS = re.compile(f"[^{SPACE}]{SPACE}|.\n|\n.", re.S)


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    """One replacement character for every byte that fits no character."""
    return "�", error.start + 1


codecs.register_error("marketloom.each_byte", _each_byte)


def _code(i: int) -> bytes:
    return i.to_bytes(4, "little")


class PieceCoder:
    """Encodes and decodes with the vocabulary of one model file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = model = SentencePieceProcessor(model_file=path)
        self._rank: dict[str, float] = {}
        self._coded: dict[str, bytes] = {}
        self._coded_bytes = [_code(model.unk_id())] * 256
        self._surface: list[bytes] = []
        self._control = np.zeros(model.get_piece_size(), dtype=bool)
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self._coded_bytes[value] = _code(i)
                self._surface.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i):
                self._control[i] = model.is_control(i)
                self._surface.append(b"" if self._control[i] else model.decode([i]).encode())
            else:
                self._rank[piece], self._coded[piece] = -model.get_score(i), _code(i)
                self._surface.append(piece.replace(SPACE, " ").encode())
        if any(map(_SEVERAL_WORDS.search, self._coded)):
            raise ValueError("pieces of this vocabulary reach over the end of a word")
        self._kept: dict[str, bytes] = {}
        self._tabulate()

    def _tabulate(self) -> None:
        """Arrays for merging many words at once: the piece of each character
        (its byte, for ASCII outside the vocabulary), the piece that each pair of
        pieces forms, and the rank of each piece. -1 stands for no piece."""
        ids = {piece: int.from_bytes(code, "little") for piece, code in self._coded.items()}
        self._stride = len(self._surface) + 1
        self._letter = np.full(0x110000, -1, dtype=np.int32)
        self._letter[:128] = np.frombuffer(b"".join(self._coded_bytes[:128]), dtype="<u4")
        pairs = {}
        for piece, i in ids.items():
            if len(piece) == 1:
                self._letter[ord(piece)] = i
            for cut in range(1, len(piece)):
                left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self._stride + right + 1] = i
        # The last entry is larger than any pair.
        self._pairs = np.array([*sorted(pairs), self._stride**2], dtype=np.int64)
        self._joined = np.array([*(pairs[key] for key in sorted(pairs)), -1], dtype=np.int32)
        _, ranks = np.unique([self._rank[piece] for piece in ids], return_inverse=True)
        if len(ids) << PLACE_BITS >= NEVER:
            raise ValueError("this vocabulary has too many pieces")
        self._entry = np.full(self._stride, NEVER, dtype=np.int32)
        self._entry[list(ids.values())] = ranks << PLACE_BITS

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair forms."""
        keys = left.astype(np.int64) * self._stride + right + 1
        at = np.searchsorted(self._pairs, keys)
        at[self._pairs[at] != keys] = -1
        return self._joined[at]

    def _merge_columns(self, letters: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Ids of words made of known characters, given as the pieces of all
        their characters in a row, and the length of each."""
        count, height = len(lengths), int(lengths.max()) + 2
        # The first and the last row stay empty, so every symbol has neighbours.
        symbols = np.full((height, count), -1, dtype=np.int32)
        column = np.repeat(np.arange(count), lengths)
        row = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + 1
        symbols[row, column] = letters
        places = np.arange(height, dtype=np.int32)[:, None]
        before, after = np.repeat(places - 1, count, axis=1), np.repeat(places + 1, count, axis=1)
        joined = np.full_like(symbols, -1)
        joined[row, column] = self._join(letters, symbols[row + 1, column])
        agenda = self._entry[joined] | places
        while True:
            best = agenda.min(axis=0)
            word = np.flatnonzero(best < NEVER)
            if not len(word):
                break
            here = best[word] & ((1 << PLACE_BITS) - 1)
            gone = after[here, word]
            following, previous = after[gone, word], before[here, word]
            symbols[here, word], symbols[gone, word] = joined[here, word], -1
            agenda[gone, word] = NEVER
            after[here, word], before[following, word] = following, here
            for left, right in ((previous, here), (here, following)):
                made = self._join(symbols[left, word], symbols[right, word])
                joined[left, word], agenda[left, word] = made, self._entry[made] | left
        left_over = symbols.T >= 0
        ids = symbols.T[left_over].astype("<u4").tobytes()
        ends = (4 * np.cumsum(left_over.sum(axis=1))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _merge(self, word: str) -> list[str]:
        """The symbols of one word after all merges. The agenda is a heap; pairs
        that changed are skipped when they come up."""
        rank = self._rank.get
        symbols = list(word)
        before, after = list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))
        after[-1] = -1
        agenda = [(r, i, a + b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if (r := rank(a + b)) is not None]
        heapq.heapify(agenda)
        while agenda:
            _, left, merged = heapq.heappop(agenda)
            right = after[left]
            if right < 0 or not symbols[left] or symbols[left] + symbols[right] != merged:
                continue
            symbols[left], symbols[right] = merged, ""
            after[left] = following = after[right]
            if following >= 0:
                before[following] = left
                if (r := rank(merged + symbols[following])) is not None:
                    heapq.heappush(agenda, (r, left, merged + symbols[following]))
            previous = before[left]
            if previous >= 0 and (r := rank(symbols[previous] + merged)) is not None:
                heapq.heappush(agenda, (r, previous, symbols[previous] + merged))
        return [symbol for symbol in symbols if symbol]

    def _word(self, word: str) -> bytes:
        coded = self._coded.get
        parts = [coded(symbol) or b"".join([self._coded_bytes[b] for b in symbol.encode()]) for symbol in self._merge(word)]
        return b"".join(parts)

    def _learn(self, words: set[str]) -> list[str]:
        """Keep the ids of these words, and return those too long to stay."""
        if len(self._kept) >= KEPT_WORDS:
            self._kept.clear()
        new = sorted(words.difference(self._kept), key=len)
        lengths = np.fromiter(map(len, new), dtype=np.int64, count=len(new))
        usual = int(np.searchsorted(lengths, KEPT_LENGTH, side="right"))
        letters = self._letter[np.frombuffer("".join(new[:usual]).encode("utf-32-le"), dtype="<u4")]
        ends = np.cumsum(lengths[:usual])
        unknown = np.append(0, np.cumsum(letters < 0))
        known = unknown[ends] == unknown[ends - lengths[:usual]]
        apart = [*np.flatnonzero(~known).tolist(), *range(usual, len(new))]
        self._kept.update((new[i], self._word(new[i])) for i in apart)
        # Columns of one table differ in length by less than half.
        size = 1
        while size < 2 * KEPT_LENGTH:
            group = np.flatnonzero(known & (lengths[:usual] >= size) & (lengths[:usual] < 2 * size))
            if len(group):
                first, last = group[0], group[-1]
                inside = np.repeat(known[first : last + 1], lengths[first : last + 1])
                ids = self._merge_columns(letters[ends[first] - lengths[first] : ends[last]][inside], lengths[group])
                self._kept.update(zip(map(new.__getitem__, group.tolist()), ids))
            size *= 2
        return new[usual:]

    def _parts(self, texts: list[str]) -> Iterator[tuple[int, str]]:
        """Each text's number with the text, long ones cut between words."""
        for i, text in enumerate(texts):
            text, at = self.library.normalize(text), 0
            while at < len(text):
                cut = _SPLIT_WORD.search(text, at + CHUNK_CHARS)
                end = cut.start() + 1 if cut else len(text)
                yield i, text[at:end]
                at = end

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text (little-endian unsigned 32-bit), begin and end id
        included; an empty text has just these two."""
        out = [[_code(self.library.bos_id())] for _ in texts]
        held: list[tuple[int, list[str]]] = []
        size = 0

        def finish() -> None:
            long = self._learn(set().union(*(words for _, words in held)))
            for i, words in held:
                out[i].append(b"".join(map(self._kept.__getitem__, words)))
            for word in long:
                del self._kept[word]

        for i, part in self._parts(texts):
            held.append((i, _WORD.findall(part)))
            size += len(part)
            if size >= CHUNK_CHARS:
                finish()
                held, size = [], 0
        finish()
        return [b"".join([*parts, _code(self.library.eos_id())]) for parts in out]

    def decode(self, ids: bytes) -> str:
        """The text of ids: control ids have none, and the space that encoding
        puts first is taken away."""
        row = np.frombuffer(ids, dtype="<u4")
        controls = np.flatnonzero(self._control[row])
        edges = np.concatenate(([-1], controls, [len(row)])).tolist()
        runs = [row[a + 1 : b].tolist() for a, b in zip(edges, edges[1:]) if b > a + 1]
        out = [b"".join(map(self._surface.__getitem__, run)).decode("utf-8", "marketloom.each_byte") for run in runs]
        if runs and self.library.id_to_piece(runs[0][0]).startswith(SPACE):
            out[0] = out[0][1:]
        return "".join(out)


@functools.cache
def coder(path: str) -> PieceCoder:
    """The coder of this worker process for a model file."""
    return PieceCoder(path)


def default_model() -> str:
    """The merge-type vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit, begin and end id
    included) and ``agrees``: whether the library gives the same ids.

    A NULL text is empty. A text of any length is encoded whole, its words a
    million characters at a time. Other columns are not read, so their names
    don't matter; repeated rows are encoded each; an empty table gives none.
    """

    def run(part: pa.RecordBatch, texts: list[bytes]) -> dict[str, object]:
        own = coder(model)
        decoded = [text.decode("utf-8", "replace") for text in texts]
        ids = own.encode(decoded)
        expected = own.library.encode(decoded, add_bos=True, add_eos=True, num_threads=1)
        agrees = [np.array_equal(np.frombuffer(a, dtype="<u4"), b) for a, b in zip(ids, expected)]
        return {"doc_id": part.column("doc_id"), "ids": ids, "agrees": agrees}

    return arrays.map_texts(arrays.text_rows(docs), run, ENCODED)


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with the ``text`` of its ``ids``, which replaces a column of
    that name. NULL ids give an empty text."""

    def run(part: pa.RecordBatch, ids: list[bytes]) -> dict[str, object]:
        return {"text": [coder(model).decode(row) for row in ids]}

    return arrays.replace_columns(encoded, run, "text string", text="ids")
