"""Documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

A MinHash forest proposes candidates: each of its trees orders the texts by a sequence of minima, and texts
under one prefix of it meet. Prefixes are shortened until a pair at the threshold is met with the target
recall. Texts that meet directly or through others form a pool; inside a pool all pairs are compared exactly.

Equal texts count as one throughout. Pools are compared in blocks of bounded size, and a task returns one row
per text, not per pair: its number of links and the smallest text that it reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.columns import all_of, unused
from cohortspark.llm.components import connected_components
from cohortspark.llm.words import grouped, mixed, words_of
from cohortspark.llm.session import prepare, release_memory
from cohortspark.sources.outputs import output_root

SHINGLE = 5
THRESHOLD = 0.8
TREES = 24
LONGEST_PREFIX = 12
RECALL = 0.999
BLOCK_TEXTS = 512  # texts of a pool compared with as many others by one task at a time
COLUMNS = 4096  # shingles compared at a time; with BLOCK_TEXTS it bounds a task's memory
BROADCAST_ROWS = 300_000  # tables of up to so many keys (about 50 MB) are broadcast, larger ones are joined by shuffles


def prefix_length(threshold: float = THRESHOLD, trees: int = TREES, longest: int = LONGEST_PREFIX, recall: float = RECALL) -> int:
    """The longest prefix by which a pair at the threshold still meets in one of the trees with this recall."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def _shingles(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: how many texts, all their shingle hashes in order, and how many each has.

    A text of one to four words is one shingle; one without words has none.
    """
    for words in words_of(texts):
        counts = np.diff(words.bounds)
        widths = {SHINGLE, *(int(c) for c in np.unique(counts) if 0 < c < SHINGLE)}
        owners, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for width, first, found in words.windows(widths):
            owner = words.text_of(first)
            mine = np.minimum(counts[owner], SHINGLE) == width
            owners.append(owner[mine])
            hashes.append(found[mine])
        owner, found = np.concatenate(owners), np.concatenate(hashes)
        order = np.argsort(owner, kind="stable")
        yield len(counts), found[order], np.bincount(owner, minlength=len(counts))


def forest_prefixes(text: Column, trees: int = TREES, length: int | None = None) -> Column:
    """For each text, a hash of its prefix in every tree; none for a text without words."""
    length = length or prefix_length(trees=trees)
    rng = np.random.default_rng(7)
    factors = rng.integers(1, 1 << 32, (trees, length), dtype=np.uint64).astype(np.uint32) | np.uint32(1)
    shifts = rng.integers(0, 1 << 32, (trees, length), dtype=np.uint64).astype(np.uint32)

    @F.arrow_udf("array<long>")
    def prefixes(texts: pa.Array) -> pa.Array:
        values, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for _, hashes, counts in _shingles(texts):
            full = np.flatnonzero(counts)
            starts = (np.cumsum(counts) - counts)[full]
            low = (hashes >> np.uint64(32)).astype(np.uint32)
            out = np.zeros((len(full), trees), np.uint64)
            for tree in range(trees) if len(full) else ():
                label = np.full(len(full), tree, np.uint64)
                for factor, shift in zip(factors[tree], shifts[tree]):
                    label = mixed(label + np.minimum.reduceat(low * factor + shift, starts) + np.uint64(1))
                out[:, tree] = label
            values.append(out.ravel().view(np.int64))
            sizes.append((counts > 0) * trees)
        release_memory()
        return grouped(np.concatenate(values), np.concatenate(sizes), pa.int64())

    return prefixes(text)


def _compared(keys: list[bytes], texts: list[str], copies: np.ndarray, side: np.ndarray | None, threshold: float) -> tuple[np.ndarray, ...]:
    """Compare the texts of one block pair: linked texts, linked documents and the first text reached by each.

    ``side`` is None within a block. Between two blocks it is 0 or 1, and only texts of different sides link.
    """
    n = len(keys)
    parts = [(h, c) for _, h, c in _shingles(pa.array(texts, pa.string()))]
    counts = np.concatenate([c for _, c in parts])
    owner, hashes = np.repeat(np.arange(n), counts), np.concatenate([h for h, _ in parts])
    order = np.lexsort((owner, hashes))
    owner, hashes = owner[order], hashes[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    owner, hashes = owner[first], hashes[first]
    size = np.bincount(owner, minlength=n)
    column = np.cumsum(np.concatenate([[True], hashes[1:] != hashes[:-1]])) - 1 if len(hashes) else np.zeros(0, np.int64)
    shared = np.bincount(column)[column] > 1 if len(column) else np.zeros(0, bool)
    owner, column = owner[shared], column[shared]
    common = np.zeros((n, n), np.float32)
    if len(column):
        column = np.cumsum(np.concatenate([[True], column[1:] != column[:-1]])) - 1
        for low in range(0, int(column[-1]) + 1, COLUMNS):
            a, b = np.searchsorted(column, [low, low + COLUMNS])
            has = np.zeros((n, min(COLUMNS, int(column[b - 1]) - low + 1)), np.float32)
            has[owner[a:b], column[a:b] - low] = 1
            common += has @ has.T
    both = size[:, None] + size[None, :] - common
    linked = (common >= threshold * both - 1e-6) & (common > 0)
    np.fill_diagonal(linked, False)
    if side is not None:
        linked &= side[:, None] != side[None, :]
    reached = np.arange(n)
    while True:  # the smallest text that each reaches through links of this block pair
        best = np.where(linked, reached[None, :], n).min(axis=1, initial=n)
        lower = np.minimum(reached, best)
        lower = lower[lower]
        if (lower == reached).all():
            break
        reached = lower
    return linked.sum(axis=1), linked @ copies, reached


def similar_texts(docs: DataFrame, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The distinct texts that have a link: key (MD5 of the text), root (smallest key of its class), text_links and
    document_links (texts and documents with a similarity of at least ``threshold``, without equal texts)."""
    spark = docs.sparkSession
    prepare(spark)
    output_root(spark)
    body = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(F.unhex(F.md5(body)).alias("key"), body.alias("text"))
    length = prefix_length(threshold)
    signed = keyed.select("key", forest_prefixes(F.col("text"), length=length).alias("prefixes"))
    texts = signed.groupBy("key").agg(F.first("prefixes").alias("prefixes"), F.count("*").alias("copies")).checkpoint()
    # Pools are found with 64-bit nodes. Texts that share a node by chance only share a pool and are compared too.
    node = F.xxhash64("key").alias("node")
    met = texts.select(node, F.explode("prefixes").alias("prefix"))
    shared = met.groupBy("prefix").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").checkpoint()
    edges = met.join(_small(shared), "prefix").where("node != low").select(F.col("node").alias("a"), F.col("low").alias("b")).distinct()
    pools = connected_components(edges)

    sizes = pools.groupBy("root").agg(F.count("*").alias("size"))
    members = pools.join(sizes, "root").join(texts.select(node, "key", "copies"), "node")
    members = members.select("key", F.col("root").alias("pool"), "size", "copies").checkpoint()
    bodies = keyed.join(_small(members), "key").dropDuplicates(["key"])
    # Block b of a pool meets every block x as the pair (least, greatest).
    blocks = F.ceil(F.col("size") / BLOCK_TEXTS).cast("int")
    mine = F.pmod(F.xxhash64("key"), blocks).cast("int")
    spread = bodies.select("*", mine.alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    pairs = spread.select(
        "pool", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"),
        (F.col("block") > F.col("other")).cast("int").alias("side"), "key", "copies", "text",
    )
    group = ["pool", "x", "y"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def result() -> pa.RecordBatch:
            keys, texts = [h[1] for h in held], [h[2] for h in held]
            # Sorted by key, so the first text reached is the smallest key.
            (_, x, y), copies = held[0][0], np.array([h[3] for h in held], np.float64)
            side = np.array([h[4] for h in held]) if x != y else None
            links, documents, reached = _compared(keys, texts, copies, side, threshold)
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), pa.array([keys[r] for r in reached], pa.binary()), pa.array(links.astype(np.int64)), pa.array(documents.astype(np.int64))],
                names=["key", "reached", "text_links", "document_links"],
            )

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("pool", "x", "y", "key", "text", "copies", "side")]
            for pool, x, y, *rest in zip(*columns):
                if held and held[-1][0] != (pool, x, y):
                    yield result()
                    held = []
                held.append(((pool, x, y), *rest))
        if held:
            yield result()
        release_memory()

    dealt = pairs.repartition(*group).sortWithinPartitions(*group, "key")
    found = dealt.mapInArrow(compare, "key binary, reached binary, text_links long, document_links long").where("text_links > 0").checkpoint()
    roots = connected_components(found.where("key != reached").select(F.col("key").alias("a"), F.col("reached").alias("b")))
    counts = found.groupBy("key").agg(F.sum("text_links").alias("text_links"), F.sum("document_links").alias("document_links"))
    return counts.join(roots, counts["key"] == roots["node"]).select("key", "root", "text_links", "document_links").checkpoint()


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def similarity_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: the key, ``class_id`` (the smallest key of its class), ``n_links`` (other documents with
    an equal or similar text) and ``n_text_links`` (other texts among them).

    Documents joined by a chain of links are one class. Null texts count as empty, and empty texts as equal; a
    class whose keys are all null has a null id.
    """
    similar = similar_texts(docs, text, threshold)
    rows = docs.select(F.col(key), F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")))).alias("_key"))
    texts = rows.groupBy("_key").agg(F.min(key).alias("_least"), F.count("*").alias("_copies"))
    joined = texts.join(similar, texts["_key"] == similar["key"], "left").withColumn("_root", F.coalesce("root", "_key"))
    classes = joined.groupBy("_root").agg(F.min("_least").alias("class_id"))
    numbered = joined.join(classes, "_root").select(
        F.col("_key").alias("_text"), "class_id",
        (F.coalesce("document_links", F.lit(0)) + F.col("_copies") - 1).alias("n_links"),
        F.coalesce("text_links", F.lit(0)).alias("n_text_links"),
    )
    return rows.join(numbered, rows["_key"] == numbered["_text"]).select(key, "class_id", "n_links", "n_text_links")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One document of each similarity class, with all columns: the one with the smallest key (nulls last)."""
    similar = similar_texts(docs, text, threshold)
    digest = F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))
    rows = docs.select(F.col(key).alias("_id"), digest.alias("_text"))
    joined = rows.join(similar, rows["_text"] == similar["key"], "left").withColumn("_root", F.coalesce("root", "_text"))
    order = F.struct(F.col("_id").isNull().alias("last"), F.col("_id").alias("id"), F.col("_text").alias("text"))
    groups = joined.groupBy("_root").agg(F.min(order).alias("best"), F.count("*").alias("n")).where("n > 1").select("_root", "best")
    # Only documents of classes with several rows are looked up again; all others stay as they are.
    candidates = joined.join(groups, "_root").select(
        "_id", "_text", ((F.col("best.text") == F.col("_text")) & F.col("best.id").eqNullSafe(F.col("_id"))).alias("_stays")
    ).groupBy("_id", "_text").agg(F.max("_stays").alias("_stays"), F.count("*").alias("_rows"))
    k_id, k_text, k_stays, k_rows, k_digest = (unused(docs, n) for n in ("_id", "_text", "_stays", "_rows", "_digest"))
    looked = candidates.toDF(k_id, k_text, k_stays, k_rows).checkpoint()
    marked = docs.withColumn(k_digest, digest).join(
        _small(looked), (F.col(k_digest) == F.col(k_text)) & F.col(f"`{key}`").eqNullSafe(F.col(k_id)), "left"
    )
    single = marked.where(F.coalesce(k_stays, F.lit(True)) & (F.coalesce(k_rows, F.lit(1)) == 1)).select(*all_of(docs))
    # Rows repeated with key and text leave one.
    repeated = marked.where(F.col(k_stays) & (F.col(k_rows) > 1)).dropDuplicates([k_digest]).select(*all_of(docs))
    return single.unionByName(repeated)
