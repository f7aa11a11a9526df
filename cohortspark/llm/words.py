"""Words of whole texts and 64-bit hashes of word windows, computed on the bytes of an Arrow column.

A word is a longest stretch of letters, digits and characters outside ASCII, with A to Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cohortspark.llm.tokens import runs, text_buffers

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Texts are worked on in runs of about this size, which keeps the temporary arrays in the processor's cache.
RUN_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_WORD = np.zeros(256, bool)
_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_STEP = 0xC2B2AE3D27D4EB4F


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


_up, _down = _powers(_BASE, RUN_BYTES), _powers(_INVERSE, RUN_BYTES)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """The words of consecutive texts."""

    first: int  # number of the first text
    data: np.ndarray  # lower-cased bytes
    text_at: np.ndarray  # where each text begins in data, and the end
    begin: np.ndarray  # where each word begins in data
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray  # the words of text k are bounds[k] to bounds[k + 1]

    def windows(self, widths: set[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each width: the width, the first words and the hashes of its windows within texts."""
        room = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self.hash))
        total, weight = np.zeros(len(self.hash), np.uint64), 1
        for width in range(1, max(widths, default=0) + 1):
            n = max(0, len(self.hash) - width + 1)
            total = total[:n] + self.hash[width - 1 :] * np.uint64(weight)
            weight = weight * _STEP % (1 << 64)
            if width in widths:
                at = np.flatnonzero(room[:n] >= width)
                yield width, at, mixed(total[at])

    def text_of(self, word: np.ndarray) -> np.ndarray:
        """The number (from 0 in this run) of the text that holds each word."""
        return np.searchsorted(self.bounds, word, side="right") - 1


def words_of(texts: pa.Array) -> Iterator[Words]:
    """The words of a string column, run by run; a null text has none."""
    global _up, _down
    data, offsets = text_buffers(texts)
    for first, last in runs(offsets, RUN_BYTES):
        at = offsets[first : last + 1] - offsets[first]
        low = _LOWER[data[offsets[first] : offsets[last]]]
        n = len(low)
        up, down = (_up, _down) if n < len(_up) else (_powers(_BASE, n), _powers(_INVERSE, n))
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = _WORD[low]
        starts = inside[1:] & ~inside[:-1]
        stops = inside[:-1] & ~inside[1:]
        starts[at] |= inside[at + 1]  # a word ends with its text
        stops[at] |= inside[at]
        begin, end = np.flatnonzero(starts), np.flatnonzero(stops)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((low.astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
        yield Words(first, low, at, begin, end, mixed((sums[end] - sums[begin]) * down[begin]), np.searchsorted(begin, at))


def grouped(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column whose rows take ``counts`` of the values in turn."""
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values).cast(kind))
