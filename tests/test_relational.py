from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from cohortspark.operators import relational as rl
from cohortspark.operators.stats import feature_pair_counts


def test_filter_codes_ignores_case_and_keeps_spelling(spark):
    df = spark.createDataFrame([("Lantus",), ("METFORMIN",), ("aspirin",)], "drug string")
    assert sorted(r.drug for r in rl.filter_codes(df, "drug", ["lantus", "Metformin"]).collect()) == ["Lantus", "METFORMIN"]
    table = spark.createDataFrame([("LANTUS",)], "code string")
    assert [r.drug for r in rl.filter_codes(df, "drug", table).collect()] == ["Lantus"]
    assert rl.filter_codes(df, "drug", ["lantus"], ignore_case=False).count() == 0


def test_filter_pattern_by_prefix_and_substring(spark):
    df = spark.createDataFrame([("DIAG1",), ("LAB2",), ("Fasting glucose",)], "code string")
    assert [r.code for r in rl.filter_pattern(df, "code", prefix="DIAG").collect()] == ["DIAG1"]
    assert [r.code for r in rl.filter_pattern(df, "code", contains="GLUCOSE", ignore_case=True).collect()] == ["Fasting glucose"]


def test_attach_outcome_defaults_label_to_zero(spark):
    events = spark.createDataFrame([(1, "DIAG1"), (2, "LAB1")], "patient_id bigint, event_id string")
    outcomes = spark.createDataFrame([(1, dt.date(2020, 1, 1), 1), (1, dt.date(2020, 1, 1), 1)], "patient_id bigint, time date, label int")
    got = {r.patient_id: (r.label, r.death_date) for r in rl.attach_outcome(events, outcomes).collect()}
    assert got == {1: (1, dt.date(2020, 1, 1)), 2: (0, None)}


def test_set_operations_are_distinct(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (3,)], "member_id bigint")
    b = spark.createDataFrame([(2,), (2,), (4,)], "member_id bigint")
    ids = lambda df: sorted(r.member_id for r in df.collect())
    assert ids(rl.cohort_union(a, b)) == [1, 2, 3, 4]
    assert ids(rl.cohort_intersect(a, b)) == [2]
    assert ids(rl.cohort_except(a, b)) == [1, 3]


def test_attach_labels_drops_unlabelled_and_duplicate_labels(spark):
    rows = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "patno string, x double")
    labels = spark.createDataFrame([("a", 1), ("a", 1)], "patno string, label int")
    assert [(r.patno, r.label) for r in rl.attach_labels(rows, labels, "patno").collect()] == [("a", 1)]


def test_ordered_rows_with_limit(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "x int")
    assert [r.x for r in rl.ordered_rows(df, ["x"], limit=2).collect()] == [1, 2]


def test_elementwise_and_reconstruction_error(spark):
    x = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0])], "id int, a array<double>")
    y = spark.createDataFrame([(1, [2.0, 0.0]), (2, [1.0, 4.0])], "id int, b array<double>")
    mul = {r.id: r.value for r in rl.elementwise(x, y, "id", "a", "b", "mul").collect()}
    div = {r.id: r.value for r in rl.elementwise(x, y, "id", "a", "b", "div").collect()}
    assert mul == {1: [2.0, 0.0], 2: [3.0, 16.0]}
    assert div[2] == pytest.approx([3.0, 1.0]) and div[1][1] == pytest.approx(2 / 2e-15)
    v = spark.createDataFrame(
        [(1, [(0, 1.0), (1, 2.0)]), (2, [(0, 3.0), (1, 4.0)])], "id int, features array<struct<idx:int,value:double>>"
    )
    w = spark.createDataFrame([(1, [1.0]), (2, [1.0])], "id int, w array<double>")
    assert rl.reconstruction_error(v, w, [[1.0, 1.0]], "id") == pytest.approx(7.0)
    w2 = spark.createDataFrame([(1, [1.5]), (2, [3.5])], "id int, w array<double>")
    h2 = [[0.827586206896, 1.172413793103]]
    want = 0.5 * np.sum((np.array([[1, 2], [3, 4]]) - np.array([[1.5], [3.5]]) @ np.array(h2)) ** 2)
    assert rl.reconstruction_error(v, w2, h2, "id") == pytest.approx(want)


def test_feature_pair_counts_can_bin(spark):
    wide = spark.createDataFrame([(1, 0.2, 1.1), (1, 0.4, 1.3), (0, None, 2.0)], "label int, nhy double, gait double")
    plain = feature_pair_counts(wide, "nhy", "gait")
    assert plain.count() == 3
    binned = {(r.label, r.x, r.y): r.patients for r in feature_pair_counts(wide, "nhy", "gait", bin_width=1.0).collect()}
    assert binned == {(1, 0.0, 1.0): 2, (0, None, 2.0): 1}
