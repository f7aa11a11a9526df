"""Spread records over shards of nearly equal size with sampled splitters.

Records are ordered by a key. A sample drawn in proportion to size gives quantile boundaries, which cut the
key space into ranges of about equal weight; a full pass then measures each range, and ranges above the fair
size are cut again, with a range of its own for each heavy key. Ranges, not records, are dealt out to the shards.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.columns import all_of
from cohortspark.llm.session import prepare

# Expected number of sampled keys for each range; the driver holds ranges x SAMPLES_PER_RANGE longs.
SAMPLES_PER_RANGE = 40
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1  # keys; a null key counts as the lowest


def _in_range(key: Column, splitters: np.ndarray) -> Column:
    """The number of splitters at or below the key; a null key lies in range 0."""

    @F.arrow_udf("int")
    def place(keys: pa.Array) -> pa.Array:
        values = keys.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
        return pa.array(np.searchsorted(splitters, values, side="right").astype(np.int32))

    return place(key.cast("long"))


def sampled_splitters(df: DataFrame, key: Column, size: Column, ranges: int) -> np.ndarray:
    """Ascending boundaries of at most ``ranges`` key ranges that hold about the same total size each.

    A record is drawn with a chance in proportion to its size, by a hash of its key, so reruns agree. Fewer
    boundaries come back where a single key outweighs a range, or for few records.
    """
    rows = df.select(key.cast("long").alias("key"), size.cast("double").alias("size"))
    total = rows.agg(F.sum("size")).head()[0] or 0.0
    if ranges < 2 or not total:
        return np.zeros(0, np.int64)
    chance = F.col("size") * (ranges * SAMPLES_PER_RANGE / total)
    draw = F.pmod(F.xxhash64(F.col("key"), F.col("size"), F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    # A record larger than a sampling step counts as often as it holds whole steps.
    times = F.floor(chance) + (draw < chance - F.floor(chance)).cast("long")
    picked = rows.where(F.col("key").isNotNull()).select("key", times.alias("times")).where("times > 0")
    sample = picked.groupBy("key").agg(F.sum("times").alias("times")).toPandas().sort_values("key")
    keys, weight = sample["key"].to_numpy(np.int64), np.cumsum(sample["times"].to_numpy(np.int64))
    if not len(keys):
        return np.zeros(0, np.int64)
    steps = np.arange(1, ranges) * (weight[-1] / ranges)
    return np.unique(keys[np.searchsorted(weight, steps)])


def key_ranges(df: DataFrame, key: str, size: Column, ranges: int, name: str) -> tuple[DataFrame, int]:
    """Add ``name``, the number of the record's key range (ranges ascend with the key), and count the ranges."""
    prepare(df.sparkSession)
    splitters = sampled_splitters(df, F.col(key), size, ranges)
    return df.withColumn(name, _in_range(F.col(key), splitters)), len(splitters) + 1


def shard_records(
    df: DataFrame, key: Column, size: Column, shards: int, ranges_per_shard: int = 64, spread: Column | None = None
) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard) to every record.

    Records of one key share a shard, and the shards' total sizes are as nearly equal as whole keys allow. Only a
    key that alone outweighs a shard's fair share is spread over several, by ``spread`` (default: a hash of the
    whole record). Null keys count as one key, null sizes as 0. The driver sees a few rows per range.
    """
    spark = df.sparkSession
    prepare(spark)
    wanted = shards * ranges_per_shard
    whole = F.coalesce(key.cast("long"), F.lit(LOWEST))
    keyed = df.withColumn("_key", whole).withColumn("_size", F.coalesce(size.cast("long"), F.lit(0)))
    splitters = sampled_splitters(keyed, F.col("_key"), F.col("_size"), wanted)
    spread = F.xxhash64(*all_of(df)) if spread is None else spread

    def ranges_of(cuts: np.ndarray):
        ranged = keyed.select("_key", "_size", _in_range(F.col("_key"), cuts).alias("_range"))
        sizes = ranged.groupBy("_range").agg(F.sum("_size").alias("size"), F.min("_key").alias("low"), F.max("_key").alias("high"))
        return ranged, sizes.toPandas().astype({"size": "int64"})

    def oversized():
        over = found[(found["size"] > 3 * fair) & (found["low"] != found["high"])]
        return over, ranged.where(F.col("_range").isin([int(x) for x in over["_range"]]))

    ranged, found = ranges_of(splitters)
    total = int(found["size"].sum())
    fair = max(1, total // wanted)
    over, rows = oversized()
    if len(over):  # a key above the fair size gets a range of its own, from the key to the next one
        heavy = rows.groupBy("_key").agg(F.sum("_size").alias("size")).where(F.col("size") > fair).select("_key").toPandas()["_key"]
        own = [cut for k in heavy for cut in (int(k), int(k) + 1) if cut <= HIGHEST]
        splitters = np.union1d(splitters, np.array(own, np.int64))
        ranged, found = ranges_of(splitters)
        over, rows = oversized()
    if len(over):  # an unlucky sample: cut those ranges again by their own quantiles
        finer = sampled_splitters(rows, F.col("_key"), F.col("_size"), 4 * int(over["size"].sum()) // fair + 2)
        splitters = np.union1d(splitters, finer)
        found = ranges_of(splitters)[1]
    # The rows of a large range are numbered in parts of about the fair size, so that no task has to sort them all.
    most = ranges_per_shard * fair // 4
    parts = {int(r): int(s // fair) + 1 for r, s in zip(found["_range"], found["size"]) if s > most}
    cut = F.lit(1)
    for number, n in parts.items():
        cut = F.when(F.col("_range") == number, n).otherwise(cut)
    placed = keyed.withColumn("_range", _in_range(F.col("_key"), splitters)).withColumn("_part", F.pmod(spread, cut).cast("int"))

    # All parts of a range go to one shard, but for a single key that no shard can hold.
    torn = {int(r) for r in found[(found["size"] * shards > total) & (found["low"] == found["high"])]["_range"]}
    pieces = defaultdict(list)
    for r in placed.groupBy("_range", "_part").agg(F.sum("_size").alias("size"), F.count("*").alias("rows")).collect():
        pieces[r["_range"], r["_part"] if r["_range"] in torn else 0].append(r)
    weight = {place: sum(r["size"] for r in piece) for place, piece in pieces.items()}
    load, filled, dealt = [(0, s) for s in range(shards)], [0] * shards, []
    for place in sorted(pieces, key=lambda place: (-weight[place], place)):  # largest first, to the emptiest
        held, shard = heapq.heappop(load)
        for r in sorted(pieces[place], key=lambda r: r["_part"]):
            dealt.append((r["_range"], r["_part"], shard, filled[shard]))
            filled[shard] += r["rows"]
        heapq.heappush(load, (held + weight[place], shard))
    deal = spark.createDataFrame(dealt, "_range int, _part int, shard int, _before long")
    order = Window.partitionBy("_range", "_part").orderBy("_key", spread, *[F.col(f"`{c}`") for c, t in df.dtypes if t in ("bigint", "int", "string")])
    slotted = placed.withColumn("_row", F.row_number().over(order))
    return slotted.join(F.broadcast(deal), ["_range", "_part"]).select(
        *all_of(df), "shard", (F.col("_before") + F.col("_row") - 1).alias("slot")
    )
