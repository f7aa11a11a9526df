from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from cohortspark.llm import manifest, queries

from .conftest import DATA_DIR, counted


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def spelled(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """Node, siblings on the way and top for every leaf, by plain recursion."""
    if len(nodes) < 2:
        return [[] for _ in nodes], nodes[0]
    runs = [nodes[k : k + 8] for k in range(0, len(nodes), 8)]
    above, top = climb([sha("".join(r)) for r in runs])
    return [[(r[:k], r[k + 1 :])] + above[n] for n, r in enumerate(runs) for k in range(len(r))], top


def plain_manifest(leaves):
    """(group, key, leaf, changed) -> key, leaf, subroot, root, proof, new root."""
    groups = {}
    for row in leaves:
        groups.setdefault(row[0], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for g in names:
        groups[g].sort(key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
    trees = [climb([r[2] for r in groups[g]]) for g in names]
    upper, root = climb([top for _, top in trees])
    for g, (ways, top), beyond in zip(names, trees, upper):
        for row, way in zip(groups[g], ways):
            node = row[3]
            for left, right in way + beyond:
                node = sha("".join(left + [node] + right))
            yield row[1], row[2], top, root, sha("".join("".join(a + b) for a, b in way + beyond)), node


@pytest.mark.parametrize("block_levels", [4, 1])
def test_versions_equal_a_plain_tree(spark, monkeypatch, block_levels):
    monkeypatch.setattr(manifest, "BLOCK", 8**block_levels)
    rows = [("en", k, f"text {k}") for k in range(600)] + [("de", 7, "one"), (None, 1, "no group"), (None, None, None), ("", 5, "")]
    rows += [("fr", k, "x") for k in range(9)] + [("fr", 3, "x"), ("fr", 3, "y")]
    df = spark.createDataFrame(rows, "lang string, doc_id long, text string").selectExpr("*", "1 as size", "2 as place").repartition(5)
    leaf, changed = manifest.digest(F.col("doc_id"), F.col("text")), manifest.digest(F.col("doc_id"), F.upper("text"))
    if block_levels == 1:
        monkeypatch.setattr(manifest, "BLOCK_LEVELS", 1)
    got = manifest.record_versions(df, F.col("lang"), F.col("doc_id"), leaf, changed).collect()
    leaves = [(g, k, spelled([k, t]), spelled([k, t and t.upper()])) for g, k, t in rows]
    assert counted((r["key"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"], r["copied"][-1]) for r in got) == counted(plain_manifest(leaves))
    assert all(r["copied"][0] in {x[3] for x in leaves} for r in got)


def test_no_records(no_docs):
    found = manifest.record_versions(no_docs, F.col("lang"), F.col("doc_id"), manifest.digest(F.col("text")), manifest.digest(F.col("text")))
    assert found.collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_equal_a_plain_tree(spark, folder):
    docs = spark.read.parquet(f"{DATA_DIR}/{folder}/documents.parquet").collect()
    lower = lambda t: t and "".join(c.lower() if "A" <= c <= "Z" else c for c in t)
    leaves = []
    for d in docs:
        fields = [d["doc_id"], d["source"], d["lang"], d["n_chars"]]
        hit = zlib.crc32(str(d["doc_id"]).encode()) % 3 == 0
        leaves.append((d["lang"], d["doc_id"], spelled([*fields, d["text"]]), spelled([*fields, lower(d["text"]) if hit else d["text"]])))
    want = [(*r, r[5] == r[3]) for r in plain_manifest(leaves)]
    got = queries.document_manifest(spark, f"{DATA_DIR}/{folder}").collect()
    assert counted(got) == counted(want) and {r["verified"] for r in got} == {True, False}
