from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cohortspark.functions.columns import sparse_text
from cohortspark.sources import svmlight
from cohortspark.sources.outputs import publish, write_table


@pytest.fixture()
def scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="sources-"))


def test_sample_text_round_trip_keeps_index_zero_and_explicit_zeros(spark, scratch):
    # Made-up samples for the test.
    df = spark.createDataFrame(
        [(1, 1, [(0, 1.0), (3, 0.8)]), (2, 0, [(0, 0.0), (1, 0.0078125)]), (3, 1, [])],
        "id bigint, label int, features array<struct<idx:int,value:double>>",
    )
    out = str(scratch / "samples")
    svmlight.write_svmlight(df, out)
    lines = sorted(spark.read.text(out).collect())
    assert [r.value for r in lines] == ["0 0:0.000000 1:0.007813", "1", "1 0:1.000000 3:0.800000"]
    back = svmlight.read_svmlight(spark, out, num_features=4).collect()
    got = sorted((r.label, tuple((e.idx, e.value) for e in r.features)) for r in back)
    assert got == [(0, ((0, 0.0), (1, 0.007813))), (1, ()), (1, ((0, 1.0), (3, 0.8)))]


def test_reader_rejects_indices_beyond_the_width(spark, scratch):
    out = scratch / "wide"
    out.mkdir()
    (out / "part-0.txt").write_text("1 0:1.0 7:2.0\n")
    with pytest.raises(Exception):
        svmlight.read_svmlight(spark, str(out), num_features=4).collect()


def test_one_based_files_shift_to_zero_based(spark, scratch):
    out = scratch / "one_based"
    out.mkdir()
    (out / "part-0.txt").write_text("1 1:0.5 2:1.0\n")
    row = svmlight.read_svmlight(spark, str(out), zero_based=False).first()
    assert [(e.idx, e.value) for e in row.features] == [(0, 0.5), (1, 1.0)]


def test_publish_replaces_the_view_and_can_materialize(spark, scratch):
    publish(spark.createDataFrame([(1,)], "x int"), "cohort_view")
    publish(spark.createDataFrame([(2,)], "x int"), "cohort_view", materialize=True, path=str(scratch / "view"))
    assert spark.sql("SELECT x FROM cohort_view").first()[0] == 2
    stored = write_table(spark.createDataFrame([(3,)], "x int"), str(scratch / "view"))
    assert stored.first()[0] == 3


def test_sparse_text_rounds_half_up(spark):
    df = spark.createDataFrame([(1, [(2, 0.0000005), (5, 1 / 3)])], "label int, e array<struct<idx:int,value:double>>")
    assert df.select(sparse_text(F.col("label"), F.col("e"))).first()[0] == "1 2:0.000001 5:0.333333"
