"""The prefix trie of conversations: what a cache of shared beginnings would save.

Conversations are ordered by their turns, so that those with a common beginning stand together, and cut into shards of
consecutive ones. Every shard writes its part of the trie as balanced parentheses, one pair per node in depth-first
order. ``close`` finds where a node's subtree ends with the minima of the excess of open parentheses over ranges of
positions; the leaves below a node are the pairs ``()`` inside, and sums over nodes become differences of running sums.

Neighbouring shards share the nodes above their border, the spine. All figures of a spine node are sums over shards, as
a node counts as new only in the first shard that has it and as childless only in the last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.session import prepare
from cohortspark.sources.outputs import output_root, write_table

TURN = 16  # bytes of a turn's digest
SHARD_TURNS = 1 << 19  # turns in a shard at least, if there are as many; with one more conversation it bounds a task's memory

FIGURES = ["n_convs", "n_children", "n_leaves", "saved"]
PART = pa.schema(
    {
        "conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(), **dict.fromkeys(FIGURES, pa.int64()),
        "ends_sha256": pa.string(), "node": pa.binary(), "parent": pa.binary(), "shard": pa.int64(), "ends": pa.string(),
    }
)
PART_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long, "
    "ends_sha256 string, node binary, parent binary, shard long, ends string"
)
NO_ENDS = hashlib.sha256(b"").hexdigest()


class Parentheses:
    """A sequence of balanced parentheses (True: open) with the least excess of every aligned range of 2^k positions."""

    def __init__(self, opens: np.ndarray):
        self.excess = np.cumsum(np.where(opens, 1, -1).astype(np.int32))
        self.least = [self.excess]
        while len(self.least[-1]) > 1:
            below = self.least[-1]
            if len(below) % 2:
                below = np.append(below, np.int32(1 << 30))
            self.least.append(np.minimum(below[::2], below[1::2]))

    def close(self, at: np.ndarray) -> np.ndarray:
        """The closing parenthesis of each opening one: the next position where the excess falls below it."""
        wanted = self.excess[at] - 1
        place, level = at + 1, np.zeros(len(at), np.int64)
        active = np.arange(len(at))
        rising = np.ones(len(at), bool)
        while len(active):
            for k in np.unique(level[active]):
                mine = active[level[active] == k]
                low = self.least[k][place[mine]] <= wanted[mine]
                found, missed = mine[low], mine[~low]
                rising[found] = False
                if k:  # the first half that falls low enough holds the answer
                    place[found] *= 2
                    level[found] = k - 1
                place[missed] += 1
                up = missed[rising[missed] & (place[missed] % 2 == 0)]
                place[up] //= 2
                level[up] = k + 1
            done = (level[active] == 0) & (self.excess[np.minimum(place[active], len(self.excess) - 1)] <= wanted[active]) & ~rising[active]
            active = active[~done]
        return place


@dataclass
class Shard:
    """Consecutive conversations in the order of their turns, equal ones by id."""

    ids: np.ndarray
    sizes: np.ndarray  # turns of each
    turns: np.ndarray  # digests of all turns, as pairs of 64-bit numbers
    lengths: np.ndarray  # code points of all turns
    before: int  # turns that the conversation before the shard shares with its first one; -1 without such
    after: int  # likewise for the last one and the one after the shard
    number: int


def shared_turns(sizes: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """The number of leading turns that each conversation shares with the one before it (the first: 0)."""
    starts = np.cumsum(sizes) - sizes
    common = np.minimum(sizes, np.concatenate([[0], sizes[:-1]]))
    offset = np.cumsum(common) - common
    row = np.repeat(np.arange(len(sizes)), common)
    within = np.arange(int(common.sum())) - offset[row]
    differs = (turns[starts[row] + within] != turns[starts[row - 1] + within]).any(axis=1)
    first = common.copy()
    np.minimum.at(first, row[differs], within[differs])
    return first


def trie_part(shard: Shard) -> dict[str, list]:
    """All nodes of a shard's trie, as columns of ``PART``."""
    shared = shared_turns(shard.sizes, shard.turns)
    grown = shard.sizes - shared  # new nodes of each conversation
    grown[0] += 1  # the root
    shared[0] = -1
    n = int(grown.sum())
    conv = np.repeat(np.arange(len(grown)), grown)  # the conversation that made each node
    last = np.cumsum(grown)  # nodes made so far; a conversation ends at the last of them
    depth = shared[conv] + 1 + np.arange(n) - (last - grown)[conv]
    text = np.zeros(n, np.int64)
    starts = np.cumsum(shard.sizes) - shard.sizes
    below = depth > 0
    text[below] = shard.lengths[(starts[conv] + depth - 1)[below]]

    closed = np.append(shard.sizes[:-1] - shared[1:], 0)  # closed after each conversation
    opens = np.repeat(np.tile([True, False], len(grown)), np.stack([grown, closed], 1).ravel())
    opens = np.concatenate([opens, np.zeros(2 * n - len(opens), bool)])
    at = np.flatnonzero(opens)
    pairs = Parentheses(opens)
    size = (pairs.close(at) - at + 1) // 2  # nodes of the subtree, which follow each other
    until = np.arange(n) + size

    ended = np.bincount(last - 1, minlength=n)
    sums = lambda x: np.concatenate([[0], np.cumsum(x)])
    total = sums(ended)
    convs = total[until] - total[:-1]
    begin = total[:-1]  # the first conversation below each node
    smallest = np.minimum.reduceat(np.append(shard.ids, shard.ids[-1]), np.stack([begin, begin + convs], 1).ravel())[::2]

    first_path, last_path = np.zeros(n, bool), until == n
    first_path[: int(grown[0])] = True
    known = first_path & (depth <= shard.before)  # counted by an earlier shard
    spine = known | (last_path & (depth <= shard.after))
    childless = size == 1
    childless &= ~(last_path & (depth <= shard.after))  # the next shard decides
    leaves = sums(childless)
    saved = sums(convs * text - np.where(known, 0, text))
    # The parent of a node is the last one before it that is one level higher.
    order = np.lexsort((np.arange(n), depth))
    place = depth[order] * (n + 1) + order
    parent = order[np.maximum(np.searchsorted(place, (depth - 1) * (n + 1) + np.arange(n)) - 1, 0)]
    children = np.bincount(parent[(depth > 0) & ~known], minlength=n)

    ends = [NO_ENDS] * n
    lists: dict[int, str] = {}
    for node in np.flatnonzero(ended).tolist():
        spelled = ",".join(map(str, shard.ids[begin[node] : begin[node] + ended[node]].tolist()))
        if spine[node]:
            lists[node] = spelled
        else:
            ends[node] = hashlib.sha256(spelled.encode()).hexdigest()
    names: dict[int, bytes] = {}
    for node in np.flatnonzero(spine).tolist():
        first = starts[conv[node]]
        names[node] = hashlib.md5(shard.turns[first : first + depth[node]].tobytes()).digest() + int(depth[node]).to_bytes(8, "big")
        ends[node] = None
    of_spine = (depth > 0) & spine[parent]
    return {
        "conv_id": smallest, "depth": depth, "n_convs": convs, "n_children": children, "n_leaves": leaves[until] - leaves[:-1],
        "parent_conv_id": pa.array(smallest[parent], mask=(depth == 0) | of_spine), "saved": saved[until] - saved[:-1], "ends_sha256": ends,
        "node": [names.get(k) for k in range(n)], "parent": [names[p] if of else None for p, of in zip(parent.tolist(), of_spine.tolist())],
        "shard": np.full(n, shard.number), "ends": [lists.get(k) for k in range(n)],
    }


def _shards(batches: Iterator[pa.RecordBatch], part: int, before: int, after: int) -> Iterator[Shard]:
    """Cut the conversations of a range into shards."""
    held, turns, last, number = [], 0, None, part << 32

    def shard(rows: list[pa.RecordBatch], after: int) -> Shard:
        table = pa.Table.from_batches(rows)
        path = b"".join(table["path"].to_pylist())
        lengths = table["lengths"].combine_chunks()
        sizes = np.diff(lengths.offsets.to_numpy()).astype(np.int64)
        return Shard(
            table["conv_id"].to_numpy(), sizes, np.frombuffer(path, ">u8").reshape(-1, 2), lengths.flatten().to_numpy().astype(np.int64), before, after, number
        )

    for batch in batches:
        first = 0
        sizes = pc.list_value_length(batch["lengths"]).to_numpy(zero_copy_only=False)
        for k, size in enumerate(sizes.tolist()):
            if turns >= SHARD_TURNS:
                here = batch["path"][k].as_py()
                previous = batch["path"][k - 1].as_py() if k > first else last
                common = next((d for d in range(0, min(len(here), len(previous)), TURN) if here[d : d + TURN] != previous[d : d + TURN]), min(len(here), len(previous)))
                yield shard([*held, batch.slice(first, k - first)], common // TURN)
                held, turns, first, before, number = [], 0, k, common // TURN, number + 1
            turns += size + 1
        if batch.num_rows:
            held.append(batch.slice(first))
            last = batch["path"][batch.num_rows - 1].as_py()
    if held:
        yield shard(held, after)


def _borders(ranged: DataFrame) -> dict[int, tuple[int, int]]:
    """For every range, the turns shared over its lower and its upper border: two numbers per task."""
    ends = ranged.groupBy("range").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    order = Window.orderBy("range")
    beside = ends.select("range", F.lag("high").over(order).alias("a"), F.col("low").alias("b"))
    piece = lambda c, k: F.substring(c, k * TURN + 1, F.lit(TURN))
    most = (F.least(F.octet_length("a"), F.octet_length("b")) / TURN).cast("int")
    steps = F.when(most > 0, F.sequence(F.lit(0), most - 1)).otherwise(F.array().cast("array<int>"))
    differing = F.array_min(F.filter(steps, lambda k: piece(F.col("a"), k) != piece(F.col("b"), k)))
    below = beside.select("range", F.when(F.col("a").isNull(), -1).otherwise(F.coalesce(differing, most)).alias("n")).orderBy("range").collect()
    return {r["range"]: (r["n"], after["n"] if after else -1) for r, after in zip(below, [*below[1:], None])}


def _finished_ends(parts: DataFrame) -> DataFrame:
    """The hash of all ids that end at each spine node, read shard by shard."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        row = lambda: pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [state.hexdigest()]})
        for batch in batches:
            for here, ends in zip(batch["node"].to_pylist(), batch["ends"]):
                if here != node:
                    if node is not None:
                        yield row()
                    node, state = here, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(ends.as_py().encode())
        if node is not None:
            yield row()

    lists = parts.where(F.col("ends").isNotNull()).select("node", "shard", "ends")
    return lists.repartition("node").sortWithinPartitions("node", "shard").mapInArrow(hashed, "node binary, ends_sha256 string")


def turn_paths(turns: DataFrame, conversation: Column, position: list[Column], role: Column, text: Column) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns`` in order, each with a digest of role and text and the text's code points.

    Turns are ordered by the columns of ``position``, then by role and text; null roles and texts are empty, and rows
    without a conversation are left out. A conversation is held as about 50 bytes a turn, never with its texts.
    """
    rows = turns.select(
        conversation.cast("long").alias("conv_id"), *[c.alias(f"position{k}") for k, c in enumerate(position)],
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"),
    ).where(F.col("conv_id").isNotNull())
    order = Window.partitionBy("conv_id").orderBy(*[f"position{k}" for k in range(len(position))], "role", "text")
    named = F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"))
    placed = rows.select("conv_id", F.struct(F.row_number().over(order).alias("at"), named.alias("digest"), F.length("text").alias("length")).alias("turn"))
    return placed.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))


def prefix_trie(conversations: DataFrame, folder: str) -> DataFrame:
    """Every distinct beginning of the conversations (``conv_id``, unique, and ``turns`` as in ``turn_paths``), one row each.

    - ``conv_id``: the smallest id that begins so; ``depth``: the number of turns, 0 for the root, which all share
    - ``parent_conv_id``: the smallest id of the beginning with one turn less; null for the root
    - ``n_convs``, ``n_children``, ``n_leaves`` (nodes below, or itself, that nothing continues)
    - ``saved``: code points that need not be read again below and here, if each node's last text is read once
    - ``ends_sha256``: of the ids of the conversations that end here, ascending, joined by commas

    ``folder`` receives the parts of the trie. Without conversations there are no rows.
    """
    spark = conversations.sparkSession
    prepare(spark)
    output_root(spark)
    rows = conversations.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.length").alias("lengths"))
    ranged = rows.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    ranged = ranged.withColumn("range", F.spark_partition_id()).checkpoint()
    borders = _borders(ranged)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        part = first["range"][0].as_py()
        for shard in _shards((b for some in ([first], batches) for b in some), part, *borders[part]):
            yield from pa.Table.from_pydict(trie_part(shard), schema=PART).to_batches(max_chunksize=20_000)

    trie = write_table(ranged.mapInArrow(parts, PART_SCHEMA), folder)
    spine = trie.where(F.col("node").isNotNull())
    merged = spine.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), *[F.sum(c).alias(c) for c in FIGURES]
    )
    merged = merged.join(_finished_ends(spine), "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))).checkpoint()
    columns = ["conv_id", "depth", "parent_conv_id", *FIGURES, "ends_sha256"]
    inner = trie.where(F.col("node").isNull())
    known = ["conv_id", "depth", *FIGURES, "ends_sha256", "parent"]
    hanging = inner.where(F.col("parent").isNotNull()).select(known).union(merged.select(known))
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return inner.where(F.col("parent").isNull()).select(columns).union(hanging.join(parents, "parent", "left").select(columns))
