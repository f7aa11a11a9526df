from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.llm import near_duplicates
from cohortspark.llm.components import connected_components
from cohortspark.llm.near_duplicates import drop_near_duplicates, prefix_length, similarity_classes


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts: 30 originals, each with copies that change up to six of 120 words, and exact copies."""
    rng = random.Random(5)
    texts = []
    for _ in range(30):
        original = [f"w{rng.randrange(5000)}" for _ in range(120)]
        for k in range(rng.randrange(1, 9)):
            copy = list(original)
            for _ in range(k % 7):
                copy[rng.randrange(120)] = f"x{rng.randrange(5000)}"
            texts.append(" ".join(copy))
    return texts + texts[:10]


def expected(texts):
    sets = [shingles(t) for t in texts]
    near = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    links = [[j for j in range(len(texts)) if j != i and near(sets[i], sets[j])] for i in range(len(texts))]
    least = list(range(len(texts)))
    for _ in texts:
        least = [min([least[i], *(least[j] for j in links[i])]) for i in range(len(texts))]
    return {i: (least[i], len(links[i])) for i in range(len(texts))}


@pytest.mark.parametrize("block", [512, 3])
def test_classes_and_links_equal_comparing_all_pairs(spark, corpus, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)  # 3: pools span many blocks
    monkeypatch.setattr(near_duplicates, "COLUMNS", 50)
    df = spark.createDataFrame(list(enumerate(corpus)), "doc_id long, text string")
    rows = similarity_classes(df).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in rows} == expected(corpus)


def test_one_document_of_each_class_stays(spark, corpus):
    df = spark.createDataFrame(list(enumerate(corpus)), "doc_id long, text string")
    kept = [r["doc_id"] for r in drop_near_duplicates(df).collect()]
    assert sorted(kept) == sorted({least for least, _ in expected(corpus).values()})


def test_odd_rows(odd_docs, no_docs):
    rows = similarity_classes(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [r["text"] or "" for r in kept.collect()]
    assert sorted(texts) == sorted({r["text"] or "" for r in odd_docs.collect()})
    assert similarity_classes(no_docs).count() == 0 and drop_near_duplicates(no_docs).count() == 0


def test_prefixes_are_shortened_until_the_recall_is_met():
    n = prefix_length(0.8, 24, 12, 0.999)
    assert 1 - (1 - 0.8**n) ** 24 >= 0.999 > 1 - (1 - 0.8 ** (n + 1)) ** 24
    assert prefix_length(0.8, 1, 12, 0.999) == 1


def test_components_of_a_long_chain(spark):
    order = np.random.default_rng(3).permutation(60).tolist()
    edges = spark.createDataFrame([(a, b) for a, b in zip(order, order[1:])] + [(1000, 1001)], "a long, b long")
    found = connected_components(edges)
    assert {tuple(r) for r in found.groupBy("root").agg(F.count("*")).collect()} == {(0, 60), (1000, 2)}
