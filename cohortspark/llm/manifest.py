"""A manifest of a dataset: a Merkle tree over its records that keeps every changed record as a version.

The records of a group (say, a language) are leaves in key order. Runs of eight nodes are hashed into their parent
until one node is left, the group's root; the groups' roots are joined likewise into the root of the dataset.

Trees are persistent: a changed leaf makes a new version that shares all nodes with the tree but the changed leaf's
ancestors, which are copied. One task holds one aligned block of 4,096 leaves, four levels high; the copies go on above
it through blocks of blocks, of which every task needs the way up from its own block only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.session import prepare
from cohortspark.sources.outputs import output_root

FAN_OUT = 8
BLOCK_LEVELS = 4
BLOCK = FAN_OUT**BLOCK_LEVELS

# The way up from a node: the hashes beside it in each run, level by level.
WAY = "array<struct<left: string, right: string>>"
VERSION = "key long, leaf string, subroot string, root string, proof_sha256 string, copied array<string>"
VERSION_LAYOUT = pa.schema(
    {"key": pa.int64(), **dict.fromkeys(["leaf", "subroot", "root", "proof_sha256"], pa.string()), "copied": pa.list_(pa.string())}
)
WAY_LAYOUT = pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))


def digest(*values: Column) -> Column:
    """SHA-256 of the values, each spelled as its length in bytes, a colon and itself, or as ``-`` if null."""
    spelled = [F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")) for v in values]
    return F.sha2(F.concat(*[F.coalesce(s, F.lit("-")) for s in spelled]), 256)


def joined_hash(parts: str) -> str:
    return hashlib.sha256(parts.encode()).hexdigest()


def height(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FAN_OUT), levels + 1
    return levels


def block_tree(leaves: list[str], levels: int) -> list[list[str]]:
    """The nodes of every level, leaves first."""
    tree = [leaves]
    for _ in range(levels):
        below = tree[-1]
        tree.append([joined_hash("".join(below[k : k + FAN_OUT])) for k in range(0, len(below), FAN_OUT)])
    return tree


def way_up(tree: list[list[str]], place: int) -> list[tuple[str, str]]:
    """What stands left and right of the leaf and of each of its ancestors but the top."""
    way = []
    for nodes in tree[:-1]:
        first = place - place % FAN_OUT
        way.append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + FAN_OUT])))
        place //= FAN_OUT
    return way


def copied_path(leaf: str, way: list[tuple[str, str]]) -> list[str]:
    """The nodes that a version with this leaf does not share: the leaf and its ancestors, up to the root."""
    path = [leaf]
    for left, right in way:
        path.append(joined_hash(left + path[-1] + right))
    return path


def _ranked(rows: DataFrame) -> DataFrame:
    """Add ``place`` (from 0 in key order) within each group, and the group's ``size``. Equal keys stand in order of their hashes.

    No task orders more than one range of the rows, however large a group is.
    """
    output_root(rows.sparkSession)
    order = ["group", "key", "hash"]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    ranged = ranged.withColumn("range", F.shiftright("row", 33)).checkpoint()
    counts = ranged.groupBy("group", "range").agg(F.count("*").alias("rows"), F.min("row").alias("first"))
    group = Window.partitionBy("group")
    before = group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "group", "range", F.sum("rows").over(group).alias("size"), (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift")
    )
    return ranged.join(starts, ["group", "range"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "range", "shift")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per aligned block of at most 4,096 nodes, in order."""
    rows = F.struct("place", *[c for c in nodes.columns if c not in ("group", "size", "place")])
    blocks = nodes.groupBy("group", "size", F.floor(F.col("place") / BLOCK).alias("block"))
    return blocks.agg(F.array_sort(F.collect_list(rows)).alias("nodes"))


def _per_block(blocks: DataFrame, work: Callable[[dict, list[list[str]]], dict], layout: pa.Schema, schema: str) -> DataFrame:
    """Apply ``work`` to every block and its tree; it returns columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):  # one block at a time as Python objects
                block = batch.slice(k, 1).to_pylist()[0]
                tree = block_tree([n["hash"] for n in block["nodes"]], min(BLOCK_LEVELS, height(block["size"])))
                yield pa.RecordBatch.from_pydict(work(block, tree), schema=layout)

    return blocks.mapInArrow(run, schema)


def _with_ways(nodes: DataFrame, largest: int) -> tuple[DataFrame, DataFrame]:
    """The blocks of the nodes, and for every block the root of its group and the way up from the block's top.

    ``largest`` is the size of the largest group.
    """
    blocks = _blocks(nodes)

    def top(block: dict, tree: list[list[str]]) -> dict:
        return {"group": [block["group"]], "size": [-(-block["size"] // BLOCK)], "place": [block["block"]], "hash": [tree[-1][0]]}

    layout = pa.schema({"group": pa.string(), "size": pa.int64(), "place": pa.int64(), "hash": pa.string()})
    tops = _per_block(blocks, top, layout, "group string, size long, place long, hash string").checkpoint()
    if largest <= BLOCK:
        ways = tops.select("group", F.col("place").alias("block"), F.col("hash").alias("subroot"), F.array().cast(WAY).alias("above"))
        return blocks, ways
    upper, above = _with_ways(tops, -(-largest // BLOCK))
    return blocks, _ways(upper.join(above, ["group", "block"]))


def _ways(blocks: DataFrame) -> DataFrame:
    """The group's root and the whole way up for every node of the blocks."""

    def ways(block: dict, tree: list[list[str]]) -> dict:
        above = [(x["left"], x["right"]) for x in block["above"]]
        n = len(tree[0])
        found = [[{"left": a, "right": b} for a, b in way_up(tree, k) + above] for k in range(n)]
        return {"group": [block["group"]] * n, "block": [x["place"] for x in block["nodes"]], "subroot": [block["subroot"]] * n, "above": found}

    layout = pa.schema({"group": pa.string(), "block": pa.int64(), "subroot": pa.string(), "above": WAY_LAYOUT})
    return _per_block(blocks, ways, layout, f"group string, block long, subroot string, above {WAY}")


def _largest(nodes: DataFrame) -> int:
    return nodes.agg(F.max("size")).head()[0] or 0


def record_versions(records: DataFrame, group: Column, key: Column, leaf: Column, changed: Column) -> DataFrame:
    """One row per record: its place in the tree's proof and the version that its changed leaf makes.

    ``leaf`` and ``changed`` are the record's hash in the manifest and as it is now (hex digests; see ``digest``). All
    columns are computed from ``records``, whose own columns don't appear in the result:

    - ``key``, ``leaf``, ``subroot`` (of its group), ``root``
    - ``proof_sha256``: hash of all hashes beside the record's path, from the leaf up
    - ``copied``: the nodes of the record's version that the tree does not share, from the leaf to the new root. For
      an unchanged record they equal the tree's own

    Groups are ordered by name, the null group first; records by key, nulls first, then by hash, so repeated rows are
    leaves of their own. Without records there are no rows.
    """
    prepare(records.sparkSession)
    named = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))  # the null group sorts before the empty name
    rows = records.select(named.alias("group"), key.cast("long").alias("key"), leaf.alias("hash"), changed.alias("changed"))
    leaves = _ranked(rows)
    blocks, ways = _with_ways(leaves, _largest(leaves))

    roots = ways.groupBy(F.col("group").alias("key")).agg(F.min("subroot").alias("hash"))  # one subroot per group
    subroots = _ranked(roots.select(F.lit("").alias("group"), "key", "hash"))
    upper, above = _with_ways(subroots, _largest(subroots))
    top = _ways(upper.join(above, ["group", "block"])).select(
        F.col("block").alias("place"), F.col("subroot").alias("root"), F.col("above").alias("beyond")
    )
    whole = subroots.select(F.col("key").alias("group"), "place").join(top, "place").drop("place")

    def versions(block: dict, tree: list[list[str]]) -> dict:
        above = [(x["left"], x["right"]) for x in block["above"] + block["beyond"]]
        shared = "".join(a + b for a, b in above)
        out = {name: [] for name in VERSION_LAYOUT.names}
        for k, node in enumerate(block["nodes"]):
            inside = way_up(tree, k)
            out["key"].append(node["key"])
            out["leaf"].append(node["hash"])
            out["proof_sha256"].append(joined_hash("".join(a + b for a, b in inside) + shared))
            out["copied"].append(copied_path(node["changed"], inside + above))
        n = len(block["nodes"])
        return out | {"subroot": [block["subroot"]] * n, "root": [block["root"]] * n}

    return _per_block(blocks.join(ways, ["group", "block"]).join(whole, "group"), versions, VERSION_LAYOUT, VERSION)
