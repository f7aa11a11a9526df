from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.llm import prefix_trie, queries

from .conftest import DATA_DIR, counted


def plain_trie(conversations):
    """conv_id -> list of (role, text); all nodes by looking at every beginning of every conversation."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        parts = [below[c] for c in children[node]]
        below[node] = (sum(p[0] for p in parts) or 1, saved + sum(p[1] for p in parts))
    for node, convs in members.items():
        parent = min(members[node[:-1]]) if node else None
        stopped = ",".join(map(str, sorted(ends[node])))
        yield min(convs), len(node), parent, len(convs), len(children[node]), *below[node], hashlib.sha256(stopped.encode()).hexdigest()


def test_close_equals_a_stack():
    rng = np.random.default_rng(1)
    for n in (1, 2, 7, 300):
        opens, depth, left = [], 0, n
        while left or depth:
            up = left and (not depth or rng.random() < 0.5)
            opens.append(bool(up))
            depth, left = depth + (1 if up else -1), left - bool(up)
        stack, want = [], {}
        for k, up in enumerate(opens):
            if up:
                stack.append(k)
            else:
                want[stack.pop()] = k
        at = np.flatnonzero(opens)
        assert prefix_trie.Parentheses(np.array(opens)).close(at).tolist() == [want[k] for k in at.tolist()]


@pytest.mark.parametrize("shard_turns", [1 << 19, 12, 1])
def test_trie_equals_looking_at_every_beginning(spark, monkeypatch, tmp_path, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    rng = np.random.default_rng(2)
    # Made-up chat turns: many equal conversations, beginnings of others, and one without turns.
    talks = {int(k): [("user", "abc"[: 1 + x]) for x in rng.integers(0, 3, rng.integers(0, 5))] for k in rng.permutation(300)}
    talks |= {k: [("user", "hello"), ("assistant", "hi")] for k in range(1000, 1150)} | {2000: [("user", "x")] * 450, 2001: [("user", "x")] * 451}
    rows = [(c, n, *turn) for c, turns in talks.items() for n, turn in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(7)
    paths = prefix_trie.turn_paths(df, F.col("conv_id"), [F.col("turn")], F.col("role"), F.col("text"))
    silent = spark.createDataFrame([(c,) for c, turns in talks.items() if not turns], "conv_id long")
    every = paths.unionByName(silent.join(paths.where("false").select("turns"), how="left").select("conv_id", F.coalesce("turns", F.array().cast(paths.schema["turns"].dataType)).alias("turns")))
    got = prefix_trie.prefix_trie(every, str(tmp_path / "trie")).collect()
    assert counted(got) == counted(plain_trie(talks))


def test_order_of_turns_nulls_and_no_conversations(spark, tmp_path):
    # Made-up turns with nulls, ties and a turn without conversation.
    rows = [(1, None, "user", "b"), (1, 0, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "lost"), (2, 3, "user", "b")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as position0", "2 as turns")
    paths = prefix_trie.turn_paths(df, F.col("conv_id"), [F.col("turn")], F.col("role"), F.col("text"))
    got = prefix_trie.prefix_trie(paths, str(tmp_path / "a")).collect()
    assert counted(got) == counted(plain_trie({1: [("user", "b"), ("", ""), ("user", "a"), ("user", "a")], 2: [("user", "b")]}))
    assert prefix_trie.prefix_trie(paths.where("false"), str(tmp_path / "b")).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_conversations_equal_rebuilding_them(spark, folder):
    stored = defaultdict(list)
    for r in spark.read.parquet(f"{DATA_DIR}/{folder}/conversations.parquet").collect():
        stored[r["conv_id"]].append((r["turn"] is not None, r["turn"] or 0, (r["role"] or "").encode(), (r["text"] or "").encode()))
    own = {c: [(role.decode(), text.decode()) for _, _, role, text in sorted(turns)] for c, turns in stored.items()}
    taken = {c: zlib.crc32(str(c).encode()) % 6 for c in own}
    rebuilt = {c: own.get(c - c % 100, [])[: taken[c]] + turns[taken[c] :] for c, turns in own.items()}
    assert counted(queries.conversation_prefixes(spark, f"{DATA_DIR}/{folder}").collect()) == counted(plain_trie(rebuilt))
