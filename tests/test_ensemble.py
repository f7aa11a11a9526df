from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from cohortspark.functions.columns import keyed_uniform
from cohortspark.operators.ensemble import SgdPass, score_ensemble, train_sgd_ensemble
from cohortspark.plans import ensemble as e


def test_bagging_matches_duckdb(spark, odd):
    assert_same(e.bagged_training_samples(spark, odd), odd, e.BAGGED_TRAINING_SAMPLES_SQL)


def sgd_pass(rows, eta, mu, size, update="default"):
    run = SgdPass(eta, mu, update)
    for row in rows:
        run.learn(*row)
    return np.pad(run.weights, (0, max(0, size - len(run.weights))))[:size]


def test_worked_sgd_step():
    row = [(np.array([0, 1]), np.array([0.5, 1.0]), 1.0)]
    assert sgd_pass(row, 0.1, 0.0, 2) == pytest.approx([0.025, 0.05])
    assert sgd_pass(row, 0.1, 0.0, 2, update="literal") == pytest.approx([0.075, 0.049063], abs=1e-6)


def _eager(rows, eta, mu, size):
    w = np.zeros(size)
    for idx, val, y in rows:
        p = 1 / (1 + math.exp(-float(w[idx] @ val)))
        grad = np.zeros(size)
        grad[idx] = (y - p) * val
        w = w + eta * (grad - 2 * mu * w)
    return w


def test_lazy_penalty_equals_eager_penalty():
    rng = np.random.RandomState(3)
    rows = []
    for _ in range(200):
        idx = np.sort(rng.choice(30, size=rng.randint(1, 6), replace=False))
        rows.append((idx, rng.uniform(size=len(idx)), float(rng.randint(0, 2))))
    assert np.allclose(sgd_pass(rows, 0.05, 0.01, 30), _eager(rows, 0.05, 0.01, 30))


def test_one_shard_is_sequential_sgd_and_absent_indices_get_no_weight(spark):
    # Made-up bags for the test: two models over four patients.
    rows = [
        (1, 10, 1, [(0, 1.0), (2, 0.5)]),
        (1, 11, 0, [(1, 1.0)]),
        (2, 10, 1, [(0, 1.0), (2, 0.5)]),
        (2, 12, 1, [(3, 0.25)]),
    ]
    bags = spark.createDataFrame(rows, "model_id int, patient_id bigint, label int, features array<struct<idx:int,value:double>>")
    weights = {(r.model_id, r.idx): r.weight for r in train_sgd_ensemble(bags, "patient_id", eta=0.1, shards=1).collect()}
    for model in (1, 2):
        mine = sorted((p, f) for m, p, _, f in rows if m == model)
        seq = sgd_pass(
            [(np.array([i for i, _ in f]), np.array([v for _, v in f]), float(lb)) for m, p, lb, f in sorted(rows, key=lambda r: r[1]) if m == model],
            0.1,
            0.0,
            4,
        )
        for j in range(4):
            assert weights.get((model, j), 0.0) == pytest.approx(seq[j])
        present = {i for _, f in mine for i, _ in f}
        assert {j for m, j in weights if m == model} <= present


def test_shards_are_averaged_alike_at_every_size(spark):
    # Made-up bags of a few and of many rows: each is cut into the same number of shards.
    for n in (5, 4000):
        bags = spark.range(n).selectExpr("1 as model_id", "id as patient_id", "cast(id % 2 as int) as label", "array(struct(cast(id % 3 as int) as idx, 1.0D as value)) as features")
        got = {r.idx: r.weight for r in train_sgd_ensemble(bags, "patient_id", eta=0.1, shards=4).collect()}
        shard = F.floor(keyed_uniform(6505, F.col("model_id"), F.col("patient_id")) * 4)
        rows = bags.select("patient_id", "label", shard.alias("shard")).orderBy("patient_id").collect()
        want = np.zeros(3)
        for s in range(4):
            mine = [(np.array([r.patient_id % 3]), np.array([1.0]), float(r.label)) for r in rows if r.shard == s]
            want += sgd_pass(mine, 0.1, 0.0, 3) * len(mine) / n
        assert [got.get(j, 0.0) for j in range(3)] == pytest.approx(want.tolist())


def test_scores_use_one_half_for_members_sharing_nothing(spark):
    samples = spark.createDataFrame(
        [(1, 1, [(0, 1.0)]), (2, 0, [(5, 1.0)]), (3, 0, [])],
        "patient_id bigint, label int, features array<struct<idx:int,value:double>>",
    )
    weights = spark.createDataFrame([(1, 0, 2.0), (2, 0, -1.0)], "model_id int, idx int, weight double")
    got = {r.patient_id: r.score for r in score_ensemble(samples, weights, "patient_id", 3).collect()}
    sig = lambda z: 1 / (1 + math.exp(-z))
    assert got[1] == pytest.approx((sig(2.0) + sig(-1.0) + 0.5) / 3)
    assert got[2] == pytest.approx(0.5) and got[3] == pytest.approx(0.5)


def test_ensemble_job_scores_every_test_patient(spark, sf0001):
    out = e.run_ensemble(spark, sf0001, f"{spark.conf.get('spark.checkpoint.dir')}/ensemble-test")
    scores = out["scores"]
    tests = out["samples"].where(F.col("split") == "test").count()
    assert scores.count() == tests
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert all(math.isfinite(r.weight) for r in out["weights"].collect())


def test_sample_lines_are_read_where_they_lie(spark):
    rows = [(1, 0, "0 0:0.500000 3:1.250000"), (1, 1, "1 2:1.000000"), (2, 0, "0")]
    entries = e.sample_entries(spark.createDataFrame(rows, "patient_id long, label int, sample string"), "patient_id")
    assert [(r.patient_id, r.label, [tuple(x) for x in r.features]) for r in entries.collect()] == [
        (1, 0, [(0, 0.5), (3, 1.25)]), (1, 1, [(2, 1.0)]), (2, 0, []),
    ]
    plan = entries._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan
