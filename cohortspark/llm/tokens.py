"""Token ids and token counts of whole texts, for Arrow batches inside Spark tasks.

Tokenizers are given by the path of their file; the path must be readable on every executor. Each
Python worker loads a tokenizer once and keeps it.
"""

from __future__ import annotations

import functools
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortspark.llm.session import release_memory

# Distinct words whose ids a worker remembers before it starts afresh; they take about 60 bytes each.
CACHED_WORDS = 1_000_000
# Words encoded at a time; their ids are Python objects until they are stored.
LEARNED_WORDS = 20_000
# Texts are worked on in runs of about this many bytes, so that temporary arrays stay small.
RUN_BYTES = 1 << 20
_SPACES = np.arange(256, dtype=np.uint8)
_SPACES[[0x09, 0x0A, 0x0D]] = 0x20
_LOWER = _SPACES.copy()
_LOWER[0x41:0x5B] += 0x20
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True

# Words of such letters pass the tokenizer's normalisation and splitting unaltered, in one piece.
_PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+ ?")


def _byte_characters() -> dict[int, int]:
    """The character that byte-level vocabularies use for each byte: itself if printable, else the next from U+0100."""
    table, spare = {}, 0x100
    for byte in range(256):
        printable = 0x21 <= byte <= 0x7E or 0xA1 <= byte <= 0xAC or byte >= 0xAE
        table[byte] = byte if printable else spare
        spare += not printable
    return table


_BYTES = _byte_characters()

_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MIX = np.uint64(0xD6E8FEB86659FD93)


@functools.lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the factor and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(n - 1, f, np.uint64))) for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of bytes between consecutive bounds."""
    up, down = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    spans = np.diff(sums[bounds]) * down[bounds[:-1]] * _MIX
    return (spans ^ (spans >> np.uint64(31))) * _MIX


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its rows; null counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(offsets: np.ndarray, most_bytes: int = RUN_BYTES) -> list[tuple[int, int]]:
    """Consecutive row ranges of about ``most_bytes`` each; a longer text is a range of its own."""
    out, first, n = [], 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1)
        out.append((first, last))
        first = last
    return out


def _with_room(values: np.ndarray, n: int) -> np.ndarray:
    """The values in an array for at least ``n``."""
    return values if n <= len(values) else np.concatenate([values, np.zeros(max(n, 2 * len(values)) - len(values), values.dtype)])


@functools.lru_cache(maxsize=4)
def word_encoder(path: str, cached_words: int = CACHED_WORDS) -> WordEncoder:
    return WordEncoder(path, cached_words)


class WordEncoder:
    """Encodes whole texts with a ``tokenizers`` file that lower-cases and splits at spaces and punctuation.

    The library runs once per distinct word and worker; the ids of a text are those of its words in order.
    Words end after white space and between a letter and a full stop or comma, where such a tokenizer never
    joins characters, so ``encode`` equals encoding the text in one piece.
    """

    def __init__(self, path: str, cached_words: int = CACHED_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.byte_level = "ByteLevel" in repr(self.tokenizer.pre_tokenizer)
        self.cached_words = cached_words
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # of the known words, ascending
        self.places = np.zeros(0, np.int32)  # the number of the word with each hash
        self.letters, self.letters_used = np.zeros(1 << 16, np.uint8), 0
        self.spelled = np.zeros(1 << 14, np.int64)  # spelled[k]: end of word k - 1 in letters
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0
        self.ends = np.zeros(1 << 14, np.int64)  # ends[k]: end of word k - 1 in ids
        self.count = 0

    def release(self) -> None:
        """Give back the memory of the remembered words; the worker that holds them may go on with other jobs."""
        self._forget()
        release_memory()

    def _ids(self, words: list[str]) -> list[list[int]]:
        """The ids of each word; plain words go straight to the tokenizer's merges, which is four times as fast."""
        merge, plain, found, rest = self.tokenizer.model.tokenize, _PLAIN_WORD.fullmatch, [], []
        for k, word in enumerate(words):
            low = word.lower()
            if self.byte_level and plain(low):
                low = low.rstrip(" ")
                found.append([t.id for t in merge(low if low.isascii() else low.encode().decode("latin-1").translate(_BYTES))])
            else:
                found.append(None)
                rest.append(k)
        for k, encoded in zip(rest, self.tokenizer.encode_batch_fast([words[k] for k in rest], add_special_tokens=False)):
            found[k] = encoded.ids
        return found

    def _learn(self, words: pa.Array) -> None:
        """Give the next numbers to new words."""
        found = self._ids(words.to_pylist())
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        data, bounds = text_buffers(words)
        stop = self.count + len(words)
        self.ids = _with_room(self.ids, self.used + int(lengths.sum()))
        self.letters = _with_room(self.letters, self.letters_used + len(data))
        self.ends, self.spelled = _with_room(self.ends, stop + 1), _with_room(self.spelled, stop + 1)
        self.ids[self.used : self.used + int(lengths.sum())] = np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))
        self.letters[self.letters_used : self.letters_used + len(data)] = data
        self.ends[self.count + 1 : stop + 1] = self.used + np.cumsum(lengths)
        self.spelled[self.count + 1 : stop + 1] = self.letters_used + bounds[1:]
        self.used, self.letters_used, self.count = self.used + int(lengths.sum()), self.letters_used + len(data), stop

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """The number of each of the distinct words; new ones are learned."""
        data, bounds = text_buffers(words)
        hashes = word_hashes(data, bounds)
        order = np.argsort(hashes)  # a search in order is faster
        at = np.zeros(len(words), np.int64)
        at[order] = np.minimum(np.searchsorted(self.hashes, hashes[order]), max(0, len(self.hashes) - 1))
        numbers = np.full(len(words), -1, np.int64)
        if len(self.hashes):
            same = np.flatnonzero(self.hashes[at] == hashes)
            known = self.places[at[same]].astype(np.int64)
            begin, sizes = self.spelled[known], np.diff(bounds)[same]
            alike = self.spelled[known + 1] - begin == sizes
            same, known, begin, sizes = same[alike], known[alike], begin[alike], sizes[alike]
            # Words with one hash are compared byte by byte.
            first = np.cumsum(sizes) - sizes
            step = np.arange(int(sizes.sum()))
            differ = self.letters[np.repeat(begin - first, sizes) + step] != data[np.repeat(bounds[same] - first, sizes) + step]
            equal = np.ones(len(same), bool)
            equal[np.searchsorted(first, np.flatnonzero(differ), side="right") - 1] = False
            numbers[same[equal]] = known[equal]
        new = np.flatnonzero(numbers < 0)
        numbers[new] = self.count + np.arange(len(new))
        for k in range(0, len(new), LEARNED_WORDS):
            self._learn(words.take(pa.array(new[k : k + LEARNED_WORDS])))
        if len(new):
            new = order[numbers[order] >= self.count - len(new)]
            at = np.searchsorted(self.hashes, hashes[new])
            self.hashes, self.places = np.insert(self.hashes, at, hashes[new]), np.insert(self.places, at, numbers[new])
        return numbers

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids (uint32) of the texts in order, and the number of ids of each text.

        With ``end_id``, that id follows each text's own.
        """
        data, offsets = text_buffers(texts)
        parts, counts = [], [np.zeros(0, np.int64)]
        for first, last in runs(offsets):
            ids, n = self._encode(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], end_id)
            parts.append(ids)
            counts.append(n)
        release_memory()
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32), np.concatenate(counts)

    def _encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
        rows = len(offsets) - 1
        # Case folding first saves distinct words. It would alter the result where an accent follows as a
        # character of its own (bytes CC and CD) or a special token is spelled in capitals.
        plain = not ((data == 0xCC) | (data == 0xCD)).any() and b"<|" not in data.tobytes()
        letter = _LETTER[data]
        data = (_LOWER if plain else _SPACES)[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:] = data == 0x20
        cut[1:-1] |= letter[:-1] & ((data[1:] == 0x2E) | (data[1:] == 0x2C))
        cut[offsets] = True
        bounds = np.flatnonzero(cut)
        first_word = np.searchsorted(bounds, offsets)
        words = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
        coded = words.dictionary_encode()
        if self.count > self.cached_words:
            self._forget()
        at = self._numbers(coded.dictionary)[coded.indices.to_numpy()]
        begin, size = self.ends[at], self.ends[at + 1] - self.ends[at]
        total = np.concatenate([[0], np.cumsum(size)])
        out = self.ids[np.repeat(begin - total[:-1], size) + np.arange(total[-1])]
        ends = total[first_word]
        counts = np.diff(ends)
        if end_id is not None:
            out = np.insert(out, ends[1:], np.uint32(end_id))
            counts = counts + 1
        assert len(counts) == rows
        return out, counts
