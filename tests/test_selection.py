from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from cohortspark.operators import selection as sl


def _entropy(p: float, q: float) -> float:
    n = p + q
    return -sum((c / n) * math.log2(c / n) for c in (p, q) if c > 0) if n else 0.0


def _brute_stump(x: np.ndarray, y: np.ndarray, allowed: list[int]):
    """Best entropy split over the allowed features: (gain, feature, threshold, left, right) or None."""
    best = None
    parent = _entropy((y == 1).sum(), (y == 0).sum())
    for j in allowed:
        values = np.unique(x[:, j])
        for a, b in zip(values[:-1], values[1:]):
            t = (a + b) / 2
            left, right = y[x[:, j] <= t], y[x[:, j] > t]
            gain = parent - (
                len(left) / len(y) * _entropy((left == 1).sum(), (left == 0).sum())
                + len(right) / len(y) * _entropy((right == 1).sum(), (right == 0).sum())
            )
            if gain <= 1e-12:
                continue
            cand = (gain, -j, -t, int((left == 1).sum() > (left == 0).sum()), int((right == 1).sum() > (right == 0).sum()))
            if best is None or cand > best:
                best = cand
    return best


def _hard_auc(y, p):
    pos, neg = (y == 1).sum(), (y == 0).sum()
    if not pos or not neg:
        return None
    return (((y == 1) & (p == 1)).sum() / pos + ((y == 0) & (p == 0)).sum() / neg) / 2


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up study rows for the test: feature 2 carries the label, the others are noise.
    rng = np.random.RandomState(5)
    n, d = 90, 5
    y = rng.randint(0, 2, size=n)
    x = rng.randint(0, 4, size=(n, d)).astype(float)
    x[:, 2] = y * 2 + rng.randint(0, 2, size=n)
    fold = np.arange(n) % 3
    rows = spark.createDataFrame(
        [(str(i), int(y[i]), int(fold[i]), x[i].tolist()) for i in range(n)],
        "patno string, label int, fold int, x array<double>",
    ).select("patno", "label", "fold", array_to_vector("x").alias("features"))
    importances = spark.createDataFrame(
        [(j, f"F{j}", imp) for j, imp in enumerate([0.1, 0.05, 0.6, 0.2, 0.05])], "idx int, testname string, importance double"
    )
    return rows, importances, x, y, fold


def test_sweep_matches_brute_force(planted):
    rows, importances, x, y, fold = planted
    sweep = {r.threshold: r for r in sl.importance_sweep(sl.long_rows(rows), importances).collect()}
    imps = {j: v for j, _, v in [tuple(r) for r in importances.collect()]}
    for t in sorted(set(imps.values())):
        allowed = [j for j, v in imps.items() if v >= t]
        aucs = []
        for hold in range(3):
            tr, te = fold != hold, fold == hold
            stump = _brute_stump(x[tr], y[tr], allowed)
            if stump is None:
                pred = np.full(te.sum(), int((y[tr] == 1).sum() > (y[tr] == 0).sum()))
            else:
                _, nj, nt, left, right = stump
                pred = np.where(x[te, -nj] <= -nt, left, right)
            aucs.append(_hard_auc(y[te], pred))
        valid = [a for a in aucs if a is not None]
        assert sweep[t].n_features == len(allowed)
        assert sweep[t].auc == pytest.approx(sum(valid) / len(valid))


def test_best_threshold_prefers_fewest_features_on_ties(spark):
    sweep = spark.createDataFrame([(0.1, 5, 0.9), (0.3, 2, 0.9), (0.5, 1, 0.8)], "threshold double, n_features bigint, auc double")
    assert sl.best_threshold(sweep).first().threshold == 0.3


def test_selected_features_are_renumbered_and_ranked(spark, planted):
    _, importances, *_ = planted
    kept = {r.idx: r for r in sl.select_features(importances, 0.1).collect()}
    assert sorted(kept) == [0, 2, 3]
    assert [kept[j].new_idx for j in (0, 2, 3)] == [0, 1, 2]
    assert [kept[j].rank for j in (2, 3, 0)] == [1, 2, 3]


def test_cross_validated_stump_summary(planted):
    rows, *_ = planted
    table = {r.fold: r for r in sl.cross_validated_stump(sl.long_rows(rows)).collect()}
    per_fold = [table[f].auc_hard for f in (0, 1, 2)]
    assert table[None].rows == 90
    assert table[None].auc_hard == pytest.approx(np.mean(per_fold))
    assert table[None].spread == pytest.approx(2 * np.std(per_fold))


def test_importances_sum_to_one_and_planted_feature_ranks_first(spark, planted):
    rows, importances, *_ = planted
    vocab = importances.select("idx", "testname")
    imp = {r.idx: r.importance for r in sl.tree_importances(rows, vocab).collect()}
    assert sum(imp.values()) == pytest.approx(1.0)
    assert max(imp, key=imp.get) == 2
