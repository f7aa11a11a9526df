from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortspark.llm.sharding import sampled_splitters, shard_records


def dealt(df, shards):
    rows = df.collect()
    slots, size = defaultdict(list), defaultdict(int)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        size[r["shard"]] += r["size"] or 0
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) <= set(range(shards))
    return rows, [size[k] for k in range(shards)]


def test_shards_have_equal_sizes_and_keep_keys_together(spark):
    df = spark.range(20000).select("id", (F.col("id") % 3000).alias("name"), (F.col("id") % 100 + 1).alias("size"))
    rows, sizes = dealt(shard_records(df, F.xxhash64("name"), F.col("size"), 8), 8)
    assert len(rows) == 20000 and max(sizes) < 1.01 * min(sizes)
    shards = defaultdict(set)
    for r in rows:
        shards[r["name"]].add(r["shard"])
    assert all(len(s) == 1 for s in shards.values())


def test_a_key_with_a_third_of_all_rows_is_subdivided(spark):
    df = spark.range(9000).select("id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("name"), F.lit(5).alias("size"))
    rows, sizes = dealt(shard_records(df, F.xxhash64("name"), F.col("size"), 8), 8)
    assert len(rows) == 9000 and max(sizes) < 1.05 * min(sizes)


@pytest.mark.parametrize("every", [20, 3])
def test_only_a_key_that_outweighs_a_shard_is_spread(spark, every):
    name = F.when(F.col("id") % every == 0, 2500).otherwise(F.floor(F.col("id") / 4)).alias("name")
    df = spark.range(20000).select("id", name, F.lit(5).alias("size"))
    rows, sizes = dealt(shard_records(df, F.col("name"), F.col("size"), 8), 8)
    assert len(rows) == 20000 and max(sizes) < 1.05 * min(sizes)
    shards = defaultdict(set)
    for r in rows:
        shards[r["name"]].add(r["shard"])
    assert [n for n, s in shards.items() if len(s) > 1] == ([2500] if every == 3 else [])


def test_odd_and_missing_records(odd_docs, no_docs):
    size = F.octet_length("text")
    out = shard_records(odd_docs, F.xxhash64("text"), size, 3).withColumn("size", size)
    rows, _ = dealt(out, 3)
    assert len(rows) == odd_docs.count() and out.columns[: len(odd_docs.columns)] == odd_docs.columns
    assert shard_records(no_docs, F.xxhash64("text"), size, 3).count() == 0


def test_splitters_follow_size(spark):
    df = spark.range(10000).select("id", F.when(F.col("id") < 1000, 90).otherwise(10).alias("size"))
    cuts = sampled_splitters(df, F.col("id"), F.col("size"), 10)
    assert len(cuts) == 9 and sum(cuts < 1000) in (4, 5)
