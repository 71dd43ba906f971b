"""Token ids of whole texts, from a tokenizer file, at corpus speed.

Natural text repeats its words, so each worker keeps the ids of the words it
has met, under their 64-bit hashes, and asks the tokenizer only for new ones.
Texts are cut before single spaces, where a byte-level tokenizer always cuts
too. One with the usual splitting rule also cuts between a word and the
punctuation after it, so a word is learned once, whatever follows it. A text
with white space on both sides of a space is encoded in one piece, since its
runs of spaces form tokens of their own, and so is one that holds the name of a
special token. The ids equal those of the whole text.
"""

from __future__ import annotations

import functools
import os
import re
import string

import numpy as np

from marketloom.llm import arrays

# Words kept by one worker: some 30 bytes each.
CACHED_WORDS = 1 << 20
# New words are kept apart until there are so many, then sorted in.
NEW_WORDS = 1 << 17

# How byte-level vocabularies write a space.
SPACE = "\u0120"
# White space on both sides of a space.
SPACES = re.compile(r" (?<=\s )\s")

# A new word begins at a byte that opens more than the byte before it closes:
# at every space, at a tab or line end after visible ASCII, and at ASCII
# punctuation after an ASCII letter or digit.
OPENS = np.zeros(256, np.uint8)
CLOSES = np.full(256, 3, np.uint8)
CLOSES[list((string.ascii_letters + string.digits).encode())] = 1
OPENS[list(string.punctuation.encode())] = CLOSES[list(string.punctuation.encode())] = 2
OPENS[list(b"\t\n\r")] = 3
OPENS[32] = 4


class _Known:
    """Ids of words by hash: sorted hashes, and where in one flat array the ids
    of each word begin and how many they are."""

    def __init__(self, keys: np.ndarray, sizes: np.ndarray, starts: np.ndarray, ids: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.sizes, self.starts, self.ids = keys[order], sizes[order], starts[order], ids

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.keys[place] == keys, place

    def merged(self, other: "_Known") -> "_Known":
        starts = np.concatenate((self.starts, other.starts + np.int32(len(self.ids))))
        return _Known(*(np.concatenate((getattr(self, c), getattr(other, c))) for c in ("keys", "sizes")), starts, np.concatenate((self.ids, other.ids)))


def _nothing() -> _Known:
    return _Known(np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, "<u4"))


class Encoder:
    """Encodes UTF-8 texts as little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._old, self._new = _nothing(), _nothing()

        vocabulary = self._tokenizer.get_vocab()
        # Tokens that begin with a space.
        self._spaced = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self._spaced[[i for token, i in vocabulary.items() if token[:1] == SPACE]] = True
        rule = self._tokenizer.pre_tokenizer
        usual = isinstance(rule, pre_tokenizers.ByteLevel) and rule.use_regex and not rule.add_prefix_space
        self._cuts_punctuation = usual and SPACE in vocabulary

    def whole(self, text: str) -> bytes:
        """The ids of one text, without the words kept."""
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _in_one_piece(self, text: str) -> bool:
        return bool(SPACES.search(text)) or any(token in text for token in self._special)

    def _separate(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words, and how many each has."""
        made = self._tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        return np.array(made.ids, dtype="<u4"), np.bincount(np.array(made.word_ids, dtype=np.int64), minlength=len(words))

    def _joined(self, words: str) -> tuple[np.ndarray, np.ndarray]:
        """The same for words in one text, each with a space before it and none
        inside, so that a token with a space begins a word."""
        made = self._tokenizer.encode_batch_fast([words], add_special_tokens=False)[0]
        ids = np.array(made.ids, dtype="<u4")
        return ids, np.diff(np.append(np.flatnonzero(self._spaced[ids]), len(ids)))

    def _learn(self, keys: np.ndarray, buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Keep the ids of new words, given by their places in ``buffer``."""
        # Words with a space before them are encoded as one text, which takes
        # less time, unless side by side they would form other tokens.
        joined = (buffer[starts] == 32) & self._cuts_punctuation
        sizes = (ends - starts)[joined]
        shift = np.repeat(starts[joined] - np.cumsum(sizes) + sizes, sizes)
        text = buffer[shift + np.arange(len(shift))].tobytes().decode("utf-8", "replace")
        if self._in_one_piece(text):
            joined[:] = False
        made = [self._joined(text)] if joined.any() else []
        if not joined.all():
            places = zip(starts[~joined].tolist(), ends[~joined].tolist())
            made.append(self._separate([buffer[a:b].tobytes().decode("utf-8", "replace") for a, b in places]))
        ids, counts = (np.concatenate(part) for part in zip(*made))
        keys = np.concatenate((keys[joined], keys[~joined]))
        self._new = self._new.merged(_Known(keys, counts.astype(np.int32), (np.cumsum(counts) - counts).astype(np.int32), ids))

    def _tidy(self) -> None:
        if len(self._new.keys) > NEW_WORDS:
            full = len(self._old.keys) > CACHED_WORDS
            self._old, self._new = self._new if full else self._old.merged(self._new), _nothing()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        self._tidy()
        decoded = [text.decode("utf-8", "replace") for text in texts]
        apart = {i: self.whole(text) for i, text in enumerate(decoded) if self._in_one_piece(text)}
        texts = [b"" if i in apart else text for i, text in enumerate(texts)]
        buffer = np.frombuffer(b"".join(texts), dtype=np.uint8)
        if not len(buffer):
            return [apart.get(i, b"") for i in range(len(texts))]
        bounds = np.cumsum([0, *map(len, texts)])
        cut = np.zeros(len(buffer) + 1, bool)
        cut[1:-1] = OPENS[buffer[1:]] > CLOSES[buffer[:-1]] if self._cuts_punctuation else buffer[1:] == 32
        cut[bounds] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        keys = arrays.hash_words(arrays.Words(buffer, starts, ends, starts, starts))
        order = np.argsort(keys)
        is_first = arrays.run_starts(keys[order])
        sample, place = order[is_first], np.empty(len(keys), np.int64)
        place[order] = np.cumsum(is_first) - 1
        keys = keys[sample]

        old, at_old = self._old.find(keys)
        missing = np.flatnonzero(~(old | self._new.find(keys)[0]))
        if len(missing):
            at = sample[missing]
            self._learn(keys[missing], buffer, starts[at], ends[at])

        _, at_new = self._new.find(keys[~old])
        ids = np.concatenate((self._old.ids, self._new.ids))
        begin, count = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        begin[old], count[old] = self._old.starts[at_old[old]], self._old.sizes[at_old[old]]
        begin[~old], count[~old] = self._new.starts[at_new] + len(self._old.ids), self._new.sizes[at_new]

        n = count[place]
        total = np.concatenate(([0], np.cumsum(n)))
        flat = ids[np.repeat(begin[place] - total[:-1], n) + np.arange(total[-1])].tobytes()
        cuts = (4 * total[np.searchsorted(edges, bounds)]).tolist()
        return [apart.get(i, flat[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]


@functools.cache
def encoder(path: str) -> Encoder:
    """The encoder of this worker process for a tokenizer file."""
    return Encoder(path)


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
