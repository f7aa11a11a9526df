"""Job folders, stored stream state and fold sizes."""

from __future__ import annotations

from collections import Counter

import pytest

from cohortspark.operators.sampling import stratified_folds
from cohortspark.sources.outputs import job_dir, write_table


def test_jobs_on_two_inputs_keep_both_results(spark):
    first = write_table(spark.range(3), job_dir(spark, "two_inputs", "/data/a"))
    second = write_table(spark.range(5), job_dir(spark, "two_inputs", "/data/b"))
    assert (first.count(), second.count()) == (3, 5)
    assert job_dir(spark, "two_inputs", "/data/a/") == job_dir(spark, "two_inputs", "/data/a")


@pytest.mark.parametrize(("rows", "sizes"), [(6, [2, 2, 1, 1]), (3, [1, 1, 1]), (8, [2, 2, 2, 2])])
def test_earlier_folds_take_the_extra_rows(spark, rows, sizes):
    df = spark.range(rows).selectExpr("id as patno", "1 as label")
    folds = Counter(r["fold"] for r in stratified_folds(df, "patno", k=4).collect())
    assert [folds[k] for k in range(len(sizes))] == sizes
