"""Find benchmark passages in documents, and remove them or their documents.

The benchmark's windows of ten consecutive words form a hash set that every task gets; an item of fewer words
is one window. Tasks look up every window of every document and compare the words of each hit. The set is
built in blocks of bounded size, and a larger benchmark is scanned for block after block.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.llm.columns import all_of, unused
from cohortspark.llm.tokens import text_buffers
from cohortspark.llm.words import words_of
from cohortspark.llm.session import prepare

WINDOW = 10
BLOCK_BYTES = 8 << 20  # benchmark text held by the driver and by each Python worker at a time; about ten times that in tables
_FILTER_BITS = 22

# Spans count words from first to last and bytes from begin to end.
SPANS = T.ArrayType(T.StructType([T.StructField(n, T.IntegerType()) for n in ("first", "last", "begin", "end")]))
FOUND = T.StructType([T.StructField("n_words", T.IntegerType()), T.StructField("items", T.ArrayType(T.StringType())), T.StructField("spans", SPANS)])
_SPAN = pa.struct([(n, pa.int32()) for n in ("first", "last", "begin", "end")])


class WindowSet:
    """The distinct windows of some benchmark items: by width, sorted hashes and the place of their words."""

    def __init__(self, items: list[str], texts: list[str], window: int = WINDOW):
        self.items, self.tables, clean, at = items, {}, [], 0
        found: dict[int, list[tuple[np.ndarray, ...]]] = {}
        for words in words_of(pa.array(texts, pa.string())):
            data, counts = words.data.tobytes(), np.diff(words.bounds)
            spelled = [data[a:b] for a, b in zip(words.begin.tolist(), words.end.tolist())]
            ends = at + np.cumsum([len(w) + 1 for w in spelled]).astype(np.int64)
            begins = ends - [len(w) + 1 for w in spelled] if spelled else ends
            clean += spelled
            at = int(ends[-1]) if spelled else at
            for width, first, hashes in words.windows({min(window, int(c)) for c in counts if c}):
                owner = words.text_of(first)
                mine = np.minimum(counts[owner], window) == width
                first, owner = first[mine], owner[mine]
                found.setdefault(width, []).append((hashes[mine], begins[first], ends[first + width - 1] - 1, owner + words.first))
        self.text = b" ".join(clean)
        for width, blocks in found.items():
            hashes, begin, end, owner = (np.concatenate(c) for c in zip(*blocks))
            order = np.argsort(hashes, kind="stable")
            seen = np.zeros(1 << _FILTER_BITS, bool)
            seen[hashes >> np.uint64(64 - _FILTER_BITS)] = True
            self.tables[width] = (hashes[order], begin[order], end[order], owner[order], seen)

    def owners(self, width: int, at: int, words: bytes) -> list[int]:
        """The items that hold these very words, among the entries of one hash from place ``at`` on."""
        hashes, begin, end, owner, _ = self.tables[width]
        out, key = [], hashes[at]
        while at < len(hashes) and hashes[at] == key:
            if self.text[begin[at] : end[at]] == words:
                out.append(int(owner[at]))
            at += 1
        return out


def _scanned(texts: pa.Array, known: WindowSet) -> pa.Array:
    n_words, all_items, all_spans = [], [], []
    for words in words_of(texts):
        data, rows = words.data.tobytes(), len(words.bounds) - 1
        cover = np.zeros(len(words.hash) + 1, np.int64)
        items: dict[int, set[int]] = {}
        for width, first, hashes in words.windows(set(known.tables)):
            table = known.tables[width]
            maybe = np.flatnonzero(table[4][hashes >> np.uint64(64 - _FILTER_BITS)])
            place = np.searchsorted(table[0], hashes[maybe])
            hit = table[0][np.minimum(place, len(table[0]) - 1)] == hashes[maybe]
            first, place = first[maybe[hit]], place[hit]
            compared: dict[tuple[int, bytes], list[int]] = {}  # repeated passages are compared once
            for word, text, at in zip(first.tolist(), words.text_of(first).tolist(), place.tolist()):
                raw = data[words.begin[word] : words.end[word + width - 1]]
                owners = compared.get((at, raw))
                if owners is None:
                    spelled = b" ".join(data[words.begin[w] : words.end[w]] for w in range(word, word + width))
                    owners = compared[at, raw] = known.owners(width, at, spelled)
                if owners:
                    cover[word] += 1
                    cover[word + width] -= 1
                    items.setdefault(text, set()).update(owners)
        hit = np.cumsum(cover)[:-1] > 0
        n_words += np.diff(words.bounds).tolist()
        opens = hit.copy()
        opens[1:] &= ~hit[:-1]
        closes = hit.copy()
        closes[:-1] &= ~hit[1:]
        edge = words.bounds[1:-1]
        edge = edge[(edge > 0) & (edge < len(hit))]
        opens[edge] |= hit[edge]
        closes[edge - 1] |= hit[edge - 1]
        spans: list[list[tuple[int, ...]]] = [[] for _ in range(rows)]
        firsts, lasts = np.flatnonzero(opens), np.flatnonzero(closes)
        for text, a, b in zip(words.text_of(firsts).tolist(), firsts.tolist(), lasts.tolist()):
            start = int(words.text_at[text])
            spans[text].append((a - int(words.bounds[text]), b - int(words.bounds[text]), int(words.begin[a]) - start, int(words.end[b]) - start))
        all_spans += [[dict(zip(("first", "last", "begin", "end"), s)) for s in row] for row in spans]
        all_items += [sorted({known.items[i] for i in items.get(k, ())}) for k in range(rows)]
    return pa.StructArray.from_arrays(
        [pa.array(n_words, pa.int32()), pa.array(all_items, pa.list_(pa.string())), pa.array(all_spans, pa.list_(_SPAN))],
        names=["n_words", "items", "spans"],
    )


@F.arrow_udf(SPANS)
def _joined(spans: pa.Array) -> pa.Array:
    """Merge spans that overlap or touch in words."""
    out = []
    for row in spans.to_pylist():
        merged: list[dict] = []
        for s in sorted(row, key=lambda s: (s["first"], s["last"])):
            if merged and s["first"] <= merged[-1]["last"] + 1:
                if s["last"] > merged[-1]["last"]:
                    merged[-1] |= {"last": s["last"], "end": s["end"]}
            else:
                merged.append(dict(s))
        out.append(merged)
    return pa.array(out, pa.list_(_SPAN))


def _scanner(known: Broadcast) -> Callable[[Column], Column]:
    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        return _scanned(texts, known.value)

    return scan


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
    window: int = WINDOW, block_bytes: int = BLOCK_BYTES, name: str = "found",
) -> DataFrame:
    """Add a struct ``name`` to every document: n_words, items (ids of items with occurring windows, as sorted
    strings) and spans (hit words from first to last, counted from 0, and their UTF-8 bytes from begin to end).

    A column of that name is replaced. A null or empty text has no words. Items without words or id find nothing; repeated items count once.
    """
    spark = docs.sparkSession
    prepare(spark)
    rows = benchmark.where(F.col(item).isNotNull() & F.col(item_text).isNotNull()).select(
        F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")
    ).distinct()
    total = rows.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    blocks = int(total // block_bytes) + 1
    numbered = rows.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks)))
    parts: list[Column] = []
    for block in range(blocks):
        mine = numbered.where(F.col("block") == block).select("item", "text").collect()
        known = spark.sparkContext.broadcast(WindowSet([r[0] for r in mine], [r[1] for r in mine], window))

        parts.append(_scanner(known)(F.col(text)))
    if blocks == 1:
        return docs.withColumn(name, parts[0])
    names = [unused(docs, f"_found{k}") for k in range(blocks)]
    scanned = docs.select("*", *[p.alias(n) for p, n in zip(parts, names)])
    gathered = lambda field: reduce(lambda a, b: F.concat(a, b), [F.col(n)[field] for n in names])
    return scanned.withColumn(
        name,
        F.struct(
            F.col(names[0])["n_words"].alias("n_words"),
            F.array_sort(F.array_distinct(gathered("items"))).alias("items"),
            _joined(gathered("spans")).alias("spans"),
        ),
    ).drop(*names)


def n_hit(found: str = "found") -> Column:
    """The number of document words inside benchmark windows."""
    return F.aggregate(F.col(found)["spans"], F.lit(0), lambda n, s: n + s["last"] - s["first"] + 1)


@F.arrow_udf(T.StringType())
def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without the bytes of its spans."""
    data, offsets = text_buffers(texts)
    out = []
    for k, row in enumerate(spans.to_pylist()):
        at, whole, kept = 0, data[offsets[k] : offsets[k + 1]].tobytes(), []
        for s in row or ():
            kept.append(whole[at : s["begin"]])
            at = s["end"]
        out.append(b"".join([*kept, whole[at:]]).decode())
    return pa.array(out, pa.string())


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", least_words: int = 8, text: str = "text") -> DataFrame:
    """Remove documents with benchmark passages (``remove="documents"``) or only the passages (``"spans"``).

    A passage is a run of at least ``least_words`` hit words, so that items of a few common words remove nothing.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove is 'documents' or 'spans'")
    name = unused(docs, "_found")
    found = find_benchmark_text(docs, benchmark, text, name=name)
    found = found.withColumn(name, F.filter(F.col(name)["spans"], lambda s: s["last"] - s["first"] + 1 >= least_words))
    if remove == "documents":
        return found.where(F.size(name) == 0).select(*all_of(docs))
    cut = F.when(F.size(name) > 0, without_spans(F.col(text), F.col(name))).otherwise(F.col(text))
    return found.withColumn(text, cut).select(*all_of(docs))
