"""Pack the tokens of documents into sequences of a fixed window with little padding.

Documents longer than the window are cut into whole windows and a rest. For the rests, every way to fill a
window with two or three lengths is listed, and non-negative least squares finds how often to repeat each
way so that together they use up the histogram of lengths. The counts are rounded down; what is left over is
packed greedily, longest first into the fullest sequence with room.

Every task packs the documents that it reads, pool by pool, so no shuffle is needed; sequences that a pool
leaves with much room are opened again for the next one.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.tokens import CACHED_WORDS, word_encoder
from cohortspark.llm.session import prepare

CLASSES = 128  # lengths are rounded up to multiples of window / CLASSES for the histogram
POOL_TOKENS = 1 << 20  # tokens packed together; bounds a task's memory
TASK_BYTES = 32 << 20  # least text bytes for a task, so that its last, partly filled sequences don't matter
FULL = 0.99  # a sequence this full is closed


@lru_cache(maxsize=2)
def fillings(classes: int = CLASSES) -> tuple[np.ndarray, np.ndarray]:
    """All multisets of two or three length classes that add up to the window, one per row (0: unused), and the
    matrix of how often each uses each class."""
    ways = [(a, classes - a, 0) for a in range(1, classes // 2 + 1)]
    ways += [(a, b, classes - a - b) for a in range(1, classes // 3 + 1) for b in range(a, (classes - a) // 2 + 1)]
    ways = np.array(ways)
    use = np.zeros((classes + 1, len(ways)))
    for column in ways.T:
        np.add.at(use, (column, np.arange(len(ways))), 1)
    return ways, use[1:]


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, steps: int = 400) -> np.ndarray:
    """The x >= 0 that minimises |a x - b|, by active sets."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    target = a.T @ b
    for _ in range(steps):
        slope = target - a.T @ (a @ x)
        slope[active] = -np.inf
        best = int(np.argmax(slope))
        if slope[best] <= 1e-9 * max(1.0, np.abs(b).max(initial=0)):
            break
        active[best] = True
        while True:
            on = np.flatnonzero(active)
            trial = np.linalg.lstsq(a[:, on].T @ a[:, on], target[on], rcond=None)[0]
            if (trial > 1e-12).all():
                x[:] = 0
                x[on] = trial
                break
            low = trial <= 1e-12
            share = np.min(x[on][low] / np.maximum(x[on][low] - trial[low], 1e-300))
            x[on] += share * (trial - x[on])
            active[on[low & (x[on] <= 1e-9)]] = False
            x[~active] = 0
            if not active.any():
                break
    return x


def plan(lengths: np.ndarray, window: int) -> list[list[int]]:
    """Deal pieces (by their lengths, at most ``window``) into sequences: a list of piece numbers for each."""
    unit = window / CLASSES
    ranks = np.ceil(lengths / unit).astype(int)
    stacks = [[] for _ in range(CLASSES + 1)]
    for piece in np.argsort(lengths, kind="stable"):
        stacks[ranks[piece]].append(int(piece))
    sequences = [[piece] for piece in stacks[CLASSES]]
    stacks[CLASSES] = []
    ways, use = fillings()
    histogram = np.bincount(ranks, minlength=CLASSES + 1)[1:].astype(float)
    histogram[-1] = 0
    repeats = np.floor(nonnegative_least_squares(use, histogram) + 1e-6).astype(int)
    for way in np.flatnonzero(repeats):
        classes = [int(c) for c in ways[way] if c]
        for _ in range(repeats[way]):
            if any(len(stacks[c]) < classes.count(c) for c in classes):
                break
            sequences.append([stacks[c].pop() for c in classes])
    room: list[tuple[int, int]] = sorted((window - int(lengths[s].sum()), k) for k, s in enumerate(sequences))
    for piece in sorted((p for s in stacks for p in s), key=lambda p: (-lengths[p], p)):
        need = int(lengths[piece])
        at = bisect_left(room, (need, -1))
        if at < len(room):
            free, k = room.pop(at)
        else:
            free, k = window, len(sequences)
            sequences.append([])
        sequences[k].append(piece)
        insort(room, (free - need, k))
    return sequences


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096, key: str = "doc_id", text: str = "text", cached_words: int = CACHED_WORDS
) -> DataFrame:
    """Encode every text, end it with ``end_id`` and pack all ids into sequences of at most ``window`` ids.

    One row per piece of a document: the key, ``start`` (ids of the document before it), ``length``, ``ids``
    (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` (where the piece
    begins in its sequence, without gaps). A null or empty text has its end id alone; repeated rows are packed
    each; a null key stays null. Workers remember the ids of ``cached_words`` words: fewer take less memory and more time.
    """
    prepare(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long").alias(key), F.col(text).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).head()[0] or 0

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = word_encoder(tokenizer, cached_words), TaskContext.get().partitionId() << 32
        pool, held = [], 0  # pieces: (key, start, tokens of the document, ids)

        def dealt(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal pool, held, number
            lengths, out, left = np.array([len(p[3]) for p in pool], np.int64), [], []
            for pieces in plan(lengths, window):
                if not last and lengths[pieces].sum() < FULL * window:
                    left += [pool[p] for p in pieces]
                    continue
                offset = 0
                for p in pieces:
                    name, start, tokens, ids = pool[p]
                    out.append((name, start, len(ids), ids.astype("<u4").tobytes(), tokens, number, offset))
                    offset += len(ids)
                number += 1
            # What is left keeps its own ids only, not the arrays of whole batches that they were cut from.
            pool, held = [(*p[:3], p[3].copy()) for p in left], sum(len(p[3]) for p in left)
            for first in range(0, len(out), 4000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out[first : first + 4000]), kinds)], names=names
                )

        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                ids, counts = encoder.encode(part.column(1), end_id)
                begin = 0
                for name, tokens in zip(part.column(0).to_pylist(), counts.tolist()):
                    pool += [(name, at, tokens, ids[begin + at : begin + min(at + window, tokens)]) for at in range(0, tokens, window)]
                    begin += tokens
                held += len(ids)
                if held >= POOL_TOKENS:
                    yield from dealt(False)
                    # Little was closed only if nearly all is left over; a second pool of that size ends it.
                    if held >= POOL_TOKENS // 2:
                        yield from dealt(True)
        if pool:
            yield from dealt(True)
        encoder.release()

    names = [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return rows.coalesce(int(total // TASK_BYTES) + 1).mapInArrow(
        packed,
        f"`{key}` long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
