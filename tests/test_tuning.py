from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from cohortspark.operators import tuning
from cohortspark.operators.machines import fit_machines
from cohortspark.plans import  selection


@pytest.fixture(scope="module")
def checkered(spark):
    """Made-up rows whose class needs two splits, so that depth one can't tell it and depth two can."""
    rng = np.random.default_rng(8)
    x = rng.uniform(-1, 1, (600, 2))
    label = ((x[:, 0] > 0.2) & (x[:, 1] > -0.3)).astype(int)
    rows = [(str(k), int(y), k % 3, [float(v) for v in row]) for k, (y, row) in enumerate(zip(label, x))]
    return spark.createDataFrame(rows, "patno string, label int, fold int, x array<double>").withColumn("features", array_to_vector("x")).drop("x").persist()


def test_smaller_versions_equal_fits_of_their_own(checkered, tmp_path):
    # Some labels are wrong, so that trees go on growing.
    rows = checkered.withColumn("label", F.when(F.crc32("patno") % 9 == 0, 1 - F.col("label")).otherwise(F.col("label")))
    space = tuning.ForestSpace(["gini"], [1, 2, 4, 8], [2, 60], [3], [0.0], [1], single=True)
    got = {r["setting"]: tuple(r)[1:] for r in tuning.tune_forests(rows, space, 0, str(tmp_path)).collect()}
    for depth in space.max_depth:
        model = RandomForestClassifier(
            numTrees=1, maxDepth=depth, minInstancesPerNode=3, impurity="gini", maxBins=64, seed=tuning.SEED, bootstrap=False, featureSubsetStrategy="all"
        ).fit(rows.where("fold != 0"))
        scored = model.transform(rows.where("fold = 0")).withColumn("setting", F.lit("s"))
        assert got[f"impurity=gini, max_depth={depth}, min_split=2, min_leaf=3, least_share=0.0"] == tuple(tuning.counts_of(scored, "setting").first())[1:]
    assert got["impurity=gini, max_depth=8, min_split=60, min_leaf=3, least_share=0.0"] != got["impurity=gini, max_depth=8, min_split=2, min_leaf=3, least_share=0.0"]


def test_the_whole_space_is_searched_and_the_planted_setting_wins(spark, checkered, tmp_path):
    scores = selection.grid_search(checkered, str(tmp_path)).persist()
    found = {r["family"]: r["n"] for r in scores.groupBy("family").agg(F.count_distinct("setting").alias("n")).collect()}
    assert found == {"logistic": 10, "tree": 840, "kernel_svm": 72, "nu_svm": 16, "linear_svm": 6, "forest": 840} and scores.count() == 1784
    best = {r["family"]: r for r in tuning.best_settings(scores).collect()}
    assert best["tree"]["auc"] > 0.97 and best["tree"]["auc"] > best["linear_svm"]["auc"] + 0.05
    trees = {r["setting"]: r["auc"] for r in scores.where("family = 'tree'").collect()}
    depth = lambda d: max(auc for s, auc in trees.items() if f"max_depth={d}," in s)
    assert depth(1) < 0.95 < 0.97 < depth(2)  # one split gives about 0.92 here


def test_rows_of_a_single_task_are_dealt_over_several(spark):
    rows = spark.range(12_000).coalesce(1).select(F.col("id").cast("string").alias("patno"), (F.col("id") % 2).alias("label"))
    dealt = tuning.spread(rows)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 1 and max(sizes) < 7_000
    assert dealt.exceptAll(rows).isEmpty() and dealt.count() == 12_000
    assert tuning.spread(rows.limit(100)).rdd.getNumPartitions() == 1


def test_equal_machines_are_fitted_once_and_scored_under_each_name(checkered, monkeypatch):
    fitted = []
    monkeypatch.setattr(tuning, "fit_machines", lambda rows, machines: fitted.extend(machines) or fit_machines(rows, machines))
    machines = tuning.kernel_machines(["linear", "rbf"], [0.1, 0.5], C=1.0)
    counts = {(r["setting"], r["fold"]): tuple(r)[2:] for r in tuning.tune_machines(checkered, machines, 3).collect()}
    assert len(fitted) == 9 and len(counts) == 12  # three folds of one linear and two radial machines
    for hold in range(3):
        assert counts["kernel=linear, gamma=0.1", hold] == counts["kernel=linear, gamma=0.5", hold]
        assert sum(counts["kernel=rbf, gamma=0.5", hold]) == 200
