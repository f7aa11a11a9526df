"""Fingerprints of whole texts from prefix polynomial hashes.

The hash of a prefix is the sum of its bytes times powers of a base, modulo a prime. Two entries of the array
of prefix hashes give the hash of any span, so spans compare in constant time, and a binary search finds how
far two texts agree from a given place. A fingerprint keeps the smallest hashes among all spans of a fixed
width: texts that share passages share those, wherever the passages stand.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.llm.sharding import key_ranges
from cohortspark.llm.tokens import runs, text_buffers
from cohortspark.llm.words import mixed
from cohortspark.llm.session import prepare

PRIME = (1 << 31) - 1
BASES = (1_000_003_457 % PRIME, 725_843_261)  # two bases: spans agree by chance once in 2**62
SPAN = 12  # bytes; a shorter text is one span
KEPT = 64  # hashes in a fingerprint
RUN_BYTES = 1 << 18
RANGE_BYTES = 32 << 20


def _reduced(x: np.ndarray) -> np.ndarray:
    """x modulo PRIME for x below PRIME**2."""
    x = (x & np.uint64(PRIME)) + (x >> np.uint64(31))  # below 2 * PRIME
    return np.minimum(x, x - np.uint64(PRIME))  # a difference below 0 wraps to a large number


def _difference(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """x - y modulo PRIME for x and y below PRIME."""
    x = x - y
    return np.minimum(x, x + np.uint64(PRIME))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) <= n:
        out = np.concatenate([out, _reduced(out * np.uint64(pow(base, len(out), PRIME)))])
    return out[: n + 1]


_TABLES = [(_powers(b, RUN_BYTES), _powers(pow(b, -1, PRIME), RUN_BYTES)) for b in BASES]


class PrefixHashes:
    """Prefix hashes of a byte array; spans are given by arrays or slices of places."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.tables = _TABLES if n <= RUN_BYTES else [(_powers(b, n), _powers(pow(b, -1, PRIME), n)) for b in BASES]
        value = data.astype(np.uint64) + np.uint64(1)
        self.sums = []
        for up, _ in self.tables:
            sums = np.zeros(n + 1, np.uint64)
            np.cumsum(_reduced(value * up[:n]), out=sums[1:])
            self.sums.append(_reduced(sums))

    def span(self, begin: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """The hashes of the spans from ``begin`` up to ``end``."""
        first, second = [_reduced(_difference(s[end], s[begin]) * down[begin]) for s, (_, down) in zip(self.sums, self.tables)]
        return first << np.uint64(31) | second


def common_extensions(a: PrefixHashes, at_a: np.ndarray, room_a: np.ndarray, b: PrefixHashes, at_b: np.ndarray, room_b: np.ndarray) -> np.ndarray:
    """For each pair of places, how many bytes agree from there on within the given room, by binary search."""
    low, high = np.zeros(len(at_a), np.int64), np.minimum(room_a, room_b)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = a.span(at_a, at_a + middle) == b.span(at_b, at_b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def _smallest(hashes: np.ndarray) -> np.ndarray:
    """The KEPT smallest hashes among the spans of a text, ascending.

    A passage that a text repeats counts as often: the k-th occurrence of a span hashes apart from the others.
    """
    hashes = np.sort(hashes)
    new = _differs_from_last(hashes)
    least = hashes[new][:KEPT]
    again = np.flatnonzero(~new)
    if len(again):
        begins = np.flatnonzero(new)
        turn = again - begins[np.cumsum(new)[again] - 1]
        repeated = mixed(hashes[again].astype(np.uint64) << np.uint64(32) | turn.astype(np.uint64)) >> np.uint64(32)
        least = np.sort(np.concatenate([least, repeated.astype(np.uint32)]))
        least = least[_differs_from_last(least)][:KEPT]
    return least


def _differs_from_last(x: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], x[1:] != x[:-1]])


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The KEPT smallest span hashes of each text in hexadecimal, ascending; empty for an empty or null text."""
    data, offsets = text_buffers(texts)
    out = []
    for first, last in runs(offsets, RUN_BYTES):
        part = data[offsets[first] : offsets[last]]
        at = offsets[first : last + 1] - offsets[first]
        hashes = PrefixHashes(part)
        n_spans = max(0, len(part) - SPAN + 1)
        spans = (mixed(hashes.span(slice(n_spans), slice(SPAN, SPAN + n_spans))) >> np.uint64(32)).astype(np.uint32)
        sizes = np.diff(at)
        short = np.flatnonzero(sizes < SPAN)
        whole = dict(zip(short.tolist(), (mixed(hashes.span(at[short], at[short + 1])) >> np.uint64(32)).astype(">u4")))
        for k, (start, size) in enumerate(zip(at.tolist(), sizes.tolist())):
            if size < SPAN:
                out.append(whole[k].tobytes().hex() if size else "")
                continue
            out.append(_smallest(spans[start : start + size - SPAN + 1]).astype(">u4").tobytes().hex())
    return pa.array(out, pa.string())


@F.arrow_udf(T.DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """The estimated share of text that two fingerprints have in common, from 0 to 1; 1 for two empty texts."""
    out = []
    for x, y in zip(a.to_pylist(), b.to_pylist()):
        if x == y:
            out.append(1.0)
            continue
        first, second = ({z[i : i + 8] for i in range(0, len(z), 8)} for z in (x or "", y or ""))
        least = sorted(first | second)[: max(1, min(KEPT, max(len(first), len(second))))]
        same = sum(z in first and z in second for z in least)
        out.append(2 * same / (len(least) + same))
    return pa.array(out, pa.float64())


@F.arrow_udf(T.LongType())
def common_prefix(a: pa.Array, b: pa.Array) -> pa.Array:
    """The number of leading UTF-8 bytes in which two texts agree."""
    (data_a, offsets_a), (data_b, offsets_b) = text_buffers(a), text_buffers(b)
    out = [np.zeros(0, np.int64)]
    for first, last in runs(np.maximum(offsets_a, offsets_b), RUN_BYTES):
        x, y = offsets_a[first : last + 1], offsets_b[first : last + 1]
        hashes = PrefixHashes(data_a[x[0] : x[-1]]), PrefixHashes(data_b[y[0] : y[-1]])
        out.append(common_extensions(hashes[0], x[:-1] - x[0], np.diff(x), hashes[1], y[:-1] - y[0], np.diff(y)))
    return pa.array(np.concatenate(out))


def with_next(docs: DataFrame, key: str, size: Column, carried: dict[str, str], range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Add columns of the next row in descending order of ``key``: ``carried`` maps new names to columns.

    After the last row comes the first. Null keys come last; rows of one key are ordered by the carried
    columns. The rows are cut into key ranges that are ordered apart; the first row of a range is also sent
    to the range before it, so no range needs another.
    """
    prepare(docs.sparkSession)
    total = docs.agg(F.sum(size)).head()[0] or 0
    ranged, n = key_ranges(docs, key, F.coalesce(size, F.lit(0)) + 16, int(total // range_bytes) + 1, "_range")
    ranged = ranged.withColumn("_key", F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))))
    tops = sorted((r[0], r[1]) for r in ranged.groupBy("_range").agg(F.max("_key")).collect())
    if not tops:
        return docs.select("*", *[F.col(c).alias(name) for name, c in carried.items()])
    # One row per range: the range that needs its first row is the next higher one, or the lowest for the highest.
    needed = [(r, top, tops[(k + 1) % len(tops)][0]) for k, (r, top) in enumerate(tops)]
    firsts = docs.sparkSession.createDataFrame(needed, "_range int, _key long, _other int")
    sent = ranged.join(F.broadcast(firsts), ["_range", "_key"], "left").withColumn(
        "_to",
        F.explode(
            F.when(F.col("_other").isNull(), F.array(F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest")))).otherwise(
                F.array(
                    F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest")),
                    F.struct(F.col("_other").alias("range"), F.lit(True).alias("guest")),
                )
            )
        ),
    )
    order = Window.partitionBy("_to.range").orderBy("_to.guest", F.desc("_key"), *dict.fromkeys(carried.values()))
    placed = sent.repartitionById(n, F.col("_to.range"))
    following = placed.select("*", *[F.lead(c).over(order).alias(name) for name, c in carried.items()])
    return following.where(~F.col("_to.guest")).select(*[F.col(f"`{c}`") for c in docs.columns], *carried)
