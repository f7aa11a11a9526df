from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from cohortspark.operators.vectors import densify, standardize


def _dense(df, col):
    rows = sorted(df.collect(), key=lambda r: r[0])
    return np.array([r[col] for r in rows])


def test_standardize_counts_absent_cells_as_zero(spark):
    triples = spark.createDataFrame(
        [(1, 0, 1.0), (2, 0, 3.0), (1, 1, 5.0), (2, 1, 5.0), (3, 1, 5.0)], "member_id bigint, idx int, value double"
    )
    entries = triples.groupBy("member_id").agg(F.array_sort(F.collect_list(F.struct("idx", "value"))).alias("features"))
    x = _dense(standardize(entries, triples, "member_id", 2), "values")
    raw = np.array([[1.0, 5.0], [3.0, 5.0], [0.0, 5.0]])
    want = (raw[:, 0] - raw[:, 0].mean()) / raw[:, 0].std(ddof=1)
    assert np.allclose(x[:, 0], want)
    assert np.allclose(x[:, 1], 0.0)


def _write_batches(spark, rows, folder, start=0):
    for i, chunk in enumerate(rows):
        spark.createDataFrame(chunk, "member_id bigint, pcs array<double>").coalesce(1).write.mode(
            "append"
        ).parquet(folder)


def test_cells_out_of_order_and_missing_entries_are_densified(spark):
    rows = spark.createDataFrame([(0, [(2, 5.0), (0, 1.0)]), (1, []), (2, None)], "k int, e array<struct<idx:int,value:double>>")
    assert [r.d for r in rows.orderBy("k").select(densify("e", 4).alias("d")).collect()] == [[1.0, 0.0, 5.0, 0.0], [0.0] * 4, [0.0] * 4]
