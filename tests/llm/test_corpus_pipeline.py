from __future__ import annotations

import corpus_pipeline
from cohortspark.llm import queries


def test_stages_keep_columns_and_shrink(spark, sf0001):
    docs = queries.documents(spark, sf0001)
    columns, n = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.columns == columns and 0 < docs.count() <= n
        n = docs.count()
    packed = corpus_pipeline.packed(spark, docs, sf0001)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == {r["doc_id"] for r in docs.select("doc_id").collect()}


def test_stages_take_odd_and_missing_documents(spark, odd_docs, no_docs, sf0001):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd_docs, sf0001).count() > 0
        assert stage(spark, no_docs, sf0001).count() == 0
