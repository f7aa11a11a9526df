"""Token files: the ids of whole documents in key order, coded in 64-bit words.

The coding is Simple-8b. The top four bits of a word select how many ids it packs and how wide each is; the
other 60 bits hold them. Selector 15 is an escape: the word then holds a place in a list of ids too wide for
60 bits. The number of ids before every block of 64 words is stored too, so a reader may start at any block,
and all words of one selector are decoded together.

A token file table has one row per segment, a run of documents of up to about a million ids:

- ``range``, ``segment``: segments ascend with the document key; ``range_start``: ids before it in its range
- ``doc_ids``, ``doc_tokens``: the segment's documents and their numbers of ids
- ``words``: the coded ids, 8 bytes each, little-endian; ``escapes``: ids too wide, likewise;
  ``block_starts``: ids before each block
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark.llm.sharding import key_ranges
from cohortspark.llm.tokens import word_encoder
from cohortspark.llm.session import prepare

# Selector k packs COUNTS[k] ids of WIDTHS[k] bits each.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
ESCAPE = 15
BLOCK_WORDS = 64
SEGMENT_IDS = 1 << 20
RANGE_BYTES = 32 << 20  # text bytes for each range, and so for each task

SCHEMA = (
    "range int, segment int, range_start long, doc_ids array<long>, doc_tokens array<int>, "
    "words binary, block_starts array<int>, escapes binary"
)
LAYOUT = pa.schema(
    {
        "range": pa.int32(), "segment": pa.int32(), "range_start": pa.int64(), "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int32()), "words": pa.binary(), "block_starts": pa.list_(pa.int32()), "escapes": pa.binary(),
    }
)


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code ids (up to 64 bits): the words, the number of ids before each block of words, the escaped ids."""
    ids = np.asarray(ids, np.uint64)
    n = len(ids)
    wide = ids >> np.uint64(60) > 0
    # The bits of each id and, by doubling, the most among the next 1, 2, 4, ... ids; after the end there are none.
    bits = np.zeros(n + 60, np.uint8)
    for width in range(int(ids.max(initial=0)).bit_length()):
        bits[:n] += ids >> np.uint64(width) > 0
    widest = {1: bits}
    for k in (1, 2, 4, 8, 16):
        widest[2 * k] = np.maximum(widest[k], np.append(widest[k][k:], np.zeros(k, np.uint8)))
    choice = np.full(n, ESCAPE, np.int64)
    for selector in range(len(COUNTS) - 1, -1, -1):  # the last that fits packs most
        count = int(COUNTS[selector])
        part = 1 << (count.bit_length() - 1)
        choice[np.maximum(widest[part][:n], widest[part][count - part : count - part + n]) <= WIDTHS[selector]] = selector
    step = np.where(choice == ESCAPE, 1, COUNTS[np.minimum(choice, len(COUNTS) - 1)])
    follow, starts, at = (np.arange(n) + step).tolist(), [], 0
    while at < n:
        starts.append(at)
        at = follow[at]
    starts = np.array(starts, np.int64)
    selectors = choice[starts]
    words = selectors.astype(np.uint64) << np.uint64(60)
    padded = np.concatenate([ids, np.zeros(60, np.uint64)])
    for selector in np.unique(selectors[selectors != ESCAPE]):
        mine = np.flatnonzero(selectors == selector)
        held, first = words[mine], starts[mine]
        for k in range(COUNTS[selector]):
            held |= padded[first + k] << np.uint64(k * WIDTHS[selector])
        words[mine] = held
    escaped = np.flatnonzero(selectors == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return words, starts[::BLOCK_WORDS], ids[wide]


def unpack(words: np.ndarray, n: int, escapes: np.ndarray) -> np.ndarray:
    """The first ``n`` ids of the coded words."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = np.where(selectors == ESCAPE, 1, COUNTS[np.minimum(selectors, len(COUNTS) - 1)])
    starts = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    for selector in np.unique(selectors):
        mine = np.flatnonzero(selectors == selector)
        if selector == ESCAPE:
            out[starts[mine]] = escapes[(words[mine] & np.uint64((1 << 60) - 1)).astype(np.int64)]
            continue
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for k in range(COUNTS[selector]):
            out[starts[mine] + k] = (words[mine] >> np.uint64(k * WIDTHS[selector])) & mask
    return out[:n]


def unpack_block(words: np.ndarray, block: int, block_starts: np.ndarray, n: int, escapes: np.ndarray) -> np.ndarray:
    """The ids of one block of words, without decoding what comes before."""
    stop = int(block_starts[block + 1]) if block + 1 < len(block_starts) else n
    return unpack(words[block * BLOCK_WORDS : (block + 1) * BLOCK_WORDS], stop - int(block_starts[block]), escapes)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, in ascending order of key (nulls first, ties by text), and store token files at ``path``.

    A null text is empty; each document ends with ``end_id``. Returns the stored table. Each task sorts and
    encodes one range of keys of about ``RANGE_BYTES``, streaming segment by segment.
    """
    prepare(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = F.octet_length("text") + 16
    total = rows.agg(F.sum(size)).head()[0] or 0
    ranged, n = key_ranges(rows, "key", size, int(total // RANGE_BYTES) + 1, "range")
    ordered = ranged.repartitionById(n, F.col("range")).sortWithinPartitions("range", "key", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held, waiting, segment, before = word_encoder(tokenizer), [], 0, 0, 0
        number = 0

        def stored() -> pa.RecordBatch:
            nonlocal held, waiting, segment, before
            ids = np.concatenate([h[1] for h in held])
            keys = pa.concat_arrays([h[0] for h in held])
            counts = np.concatenate([h[2] for h in held])
            words, blocks, escapes = pack(ids)
            row = {
                "range": [number], "segment": [segment], "range_start": [before], "doc_ids": [keys.to_pylist()],
                "doc_tokens": [counts.tolist()], "words": [words.astype("<u8").tobytes()],
                "block_starts": [blocks.tolist()], "escapes": [escapes.astype("<u8").tobytes()],
            }
            held, waiting, segment, before = [], 0, segment + 1, before + len(ids)
            return pa.RecordBatch.from_pydict(row, schema=LAYOUT)

        for batch in batches:
            if not batch.num_rows:
                continue
            number = batch.column("range")[0].as_py()
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                ids, counts = encoder.encode(part.column("text"), end_id)
                held.append((part.column("key"), ids, counts))
                waiting += len(ids)
                if waiting >= SEGMENT_IDS:
                    yield stored()
        if held:
            yield stored()

    ordered.select("range", "key", "text").mapInArrow(encode, SCHEMA).write.mode("overwrite").parquet(path)
    return docs.sparkSession.read.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the token files at ``path``: doc_id, start (ids of all documents before it),
    n_tokens, and ids as little-endian unsigned 32-bit integers."""
    prepare(spark)
    files = spark.read.parquet(path)
    # One row per range: the ids of the ranges before it.
    lengths = files.select("range", F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = lengths.groupBy("range").agg(F.sum("n").alias("n"))
    offsets = ranges.select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array(row["doc_tokens"], np.int64)
                ids = unpack(np.frombuffer(row["words"], "<u8"), int(counts.sum()), np.frombuffer(row["escapes"], "<u8"))
                data, ends = ids.astype("<u4").tobytes(), np.cumsum(counts)
                starts = ends - counts
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(counts), row["range"], np.int32)), pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["range_start"]), pa.array(counts),
                        pa.array([data[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                    ],
                    names=["range", "doc_id", "start", "n_tokens", "ids"],
                )

    rows = files.mapInArrow(decode, "range int, doc_id long, start long, n_tokens long, ids binary")
    return rows.join(F.broadcast(offsets), "range").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
