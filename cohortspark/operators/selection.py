"""Feature importances, cross-validated depth-one trees, and importance-threshold selection.

A depth-one entropy tree on a feature set S picks, among the features of S,
the one whose best split gains the most. So each feature's best split per
held-out fold is computed once, as Spark aggregations: class counts per
(fold, feature, value), running counts over the sorted distinct values of
each feature (a window bounded by that feature's distinct values), and the
entropy gain of every split point. The best tree for "all features with
importance ≥ t" is then a running maximum over features in descending
importance, and each distinct tree is scored on its held-out fold with a
join. The sweep over every threshold costs a fixed number of jobs instead of
one fit per threshold and fold.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.columns import hard_auc
from cohortspark.operators.ordering import positions, running_totals

SEED = 545510477


def tree_importances(train: DataFrame, vocab: DataFrame, trees: int = 10, seed: int = SEED) -> DataFrame:
    """(idx, testname, importance): impurity importances of unpruned randomized trees, summing to 1.

    The trees see every training row (no bootstrap) and try √d random
    features per split. Features no tree uses, or absent from training, get 0.
    """
    model = RandomForestClassifier(
        numTrees=trees, bootstrap=False, subsamplingRate=1.0, featureSubsetStrategy="sqrt", impurity="gini",
        maxDepth=30, minInstancesPerNode=1, maxBins=64, seed=seed,
    ).fit(train)
    imp = model.featureImportances
    spark = train.sparkSession
    # One value per feature: the vocabulary width, model-sized.
    table = spark.createDataFrame([(int(i), float(imp[int(i)])) for i in range(imp.size)], "idx int, importance double")
    return vocab.select(F.col("idx").cast("int"), "testname").join(table, "idx", "left").select(
        "idx", "testname", F.coalesce("importance", F.lit(0.0)).alias("importance")
    )


def long_rows(rows: DataFrame, key: str = "patno") -> DataFrame:
    """(key, label, fold, idx, x): one row per sample and feature, absent features as 0."""
    return rows.select(key, "label", "fold", F.posexplode(vector_to_array("features")).alias("idx", "x"))


def _entropy(a: F.Column, b: F.Column) -> F.Column:
    n = a + b

    def term(c: F.Column) -> F.Column:
        return F.when(c > 0, -(c / n) * F.log2(c / n)).otherwise(F.lit(0.0))

    return F.when(n > 0, term(a) + term(b)).otherwise(F.lit(0.0))


def best_splits(long: DataFrame, folds: int = 3) -> DataFrame:
    """Per held-out fold and feature, the best entropy split on the other folds.

    Columns: hold, idx, gain, threshold, left (label for x ≤ threshold),
    right. Features with no split of positive gain have no row.
    """
    counts = long.groupBy("fold", "idx", "x").agg(
        F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") != 1).alias("q")
    )
    holds = F.array(*[F.lit(h) for h in range(folds)])
    train_counts = (
        counts.withColumn("hold", F.explode(F.filter(holds, lambda h: h != F.col("fold"))))
        .groupBy("hold", "idx", "x")
        .agg(F.sum("p").alias("p"), F.sum("q").alias("q"))
    )
    ordered = Window.partitionBy("hold", "idx").orderBy("x")
    whole = Window.partitionBy("hold", "idx")
    running = train_counts.select(
        "hold", "idx", "x",
        F.sum("p").over(ordered).alias("lp"),
        F.sum("q").over(ordered).alias("lq"),
        F.sum("p").over(whole).alias("P"),
        F.sum("q").over(whole).alias("Q"),
        F.lead("x").over(ordered).alias("next_x"),
    ).where(F.col("next_x").isNotNull())
    n = F.col("P") + F.col("Q")
    rp, rq = F.col("P") - F.col("lp"), F.col("Q") - F.col("lq")
    gain = _entropy(F.col("P"), F.col("Q")) - (
        (F.col("lp") + F.col("lq")) / n * _entropy(F.col("lp"), F.col("lq")) + (rp + rq) / n * _entropy(rp, rq)
    )
    scored = running.select(
        "hold", "idx",
        gain.alias("gain"),
        ((F.col("x") + F.col("next_x")) / 2).alias("threshold"),
        (F.col("lp") > F.col("lq")).cast("int").alias("left"),
        (rp > rq).cast("int").alias("right"),
    ).where(F.col("gain") > 1e-12)
    best = scored.groupBy("hold", "idx").agg(
        F.max(F.struct(F.col("gain"), (-F.col("threshold")).alias("neg_t"), "left", "right")).alias("b")
    )
    return best.select(
        "hold", "idx", F.col("b.gain").alias("gain"), (-F.col("b.neg_t")).alias("threshold"),
        F.col("b.left").alias("left"), F.col("b.right").alias("right"),
    )


def fold_majority(long: DataFrame, folds: int = 3) -> DataFrame:
    """Per held-out fold: the majority training label (ties to 0), for a tree with no split."""
    one = long.where(F.col("idx") == 0).groupBy("fold").agg(
        F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") != 1).alias("q")
    )
    holds = F.array(*[F.lit(h) for h in range(folds)])
    return (
        one.withColumn("hold", F.explode(F.filter(holds, lambda h: h != F.col("fold"))))
        .groupBy("hold")
        .agg((F.sum("p") > F.sum("q")).cast("int").alias("majority"))
    )


def evaluate_stumps(stumps: DataFrame, long: DataFrame, majority: DataFrame) -> DataFrame:
    """auc_hard of each distinct (hold, idx, threshold, left, right) tree on its held-out fold.

    A NULL idx means no split: every row gets the fold's majority label.
    """
    split = stumps.where(F.col("idx").isNotNull())
    rows = long.withColumnRenamed("fold", "hold")
    pred_split = split.join(rows, ["hold", "idx"]).select(
        "hold", "idx", "threshold", "left", "right", "label",
        F.when(F.col("x") <= F.col("threshold"), F.col("left")).otherwise(F.col("right")).alias("pred"),
    )
    blank = stumps.where(F.col("idx").isNull()).select("hold").distinct().join(majority, "hold")
    first_feature = rows.where(F.col("idx") == 0).select("hold", "label")
    pred_blank = blank.join(first_feature, "hold").select(
        "hold", F.lit(None).cast("int").alias("idx"), F.lit(None).cast("double").alias("threshold"),
        F.lit(None).cast("int").alias("left"), F.lit(None).cast("int").alias("right"), "label",
        F.col("majority").alias("pred"),
    )
    preds = pred_split.unionByName(pred_blank)
    y, p = F.col("label"), F.col("pred")
    counts = preds.groupBy("hold", "idx", "threshold", "left", "right").agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y != 1) & (p == 0)).alias("tn"), F.count_if((y != 1) & (p == 1)).alias("fp"),
        F.count("*").alias("rows"),
    )
    return counts.select(
        "hold", "idx", "threshold", "left", "right", "rows",
        hard_auc(F.col("tp"), F.col("fn"), F.col("tn"), F.col("fp")).alias("auc_hard"),
    )


def _stump_key() -> list[str]:
    return ["hold", "idx", "threshold", "left", "right"]


def importance_sweep(long: DataFrame, importances: DataFrame, folds: int = 3) -> DataFrame:
    """(threshold, n_features, auc) for every distinct importance value.

    auc is the mean over held-out folds of the hard-label AUC of the
    depth-one entropy tree restricted to features with importance ≥ threshold.
    """
    cands = best_splits(long, folds)
    grid = importances.select("idx", "importance").withColumn(
        "hold", F.explode(F.array(*[F.lit(h) for h in range(folds)]))
    )
    # Features at or above each importance: best gain first, then the smaller index.
    above = Window.partitionBy("hold").orderBy(F.col("importance").desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    best = grid.join(cands, ["hold", "idx"], "left").select(
        "hold", "importance",
        F.max(
            F.when(
                F.col("gain").isNotNull(),
                F.struct("gain", (-F.col("idx")).alias("neg_idx"), "threshold", "left", "right"),
            )
        ).over(above).alias("b"),
    ).distinct()
    chosen = best.select(
        "hold", F.col("importance").alias("t"),
        (-F.col("b.neg_idx")).cast("int").alias("idx"), F.col("b.threshold").alias("threshold"),
        F.col("b.left").alias("left"), F.col("b.right").alias("right"),
    )
    scored = evaluate_stumps(chosen.select(*_stump_key()).distinct(), long, fold_majority(long, folds))
    same_tree = [chosen[c].eqNullSafe(scored[c]) for c in _stump_key()]
    per_fold = chosen.join(scored, same_tree).select(chosen["t"], scored["auc_hard"])
    # Features with importance >= t: a running count in descending importance order.
    per_value = importances.groupBy(F.col("importance").alias("t")).agg(F.count("*").alias("n"))
    n_features = running_totals(per_value, ["t"], ["n"], descending=True).select(
        "t", F.col("cum_n").alias("n_features")
    )
    return (
        per_fold.groupBy("t").agg(F.avg("auc_hard").alias("auc"))
        .join(n_features, "t")
        .select(F.col("t").alias("threshold"), F.col("n_features").cast("bigint"), "auc")
    )


def cross_validated_stump(long: DataFrame, folds: int = 3) -> DataFrame:
    """Per fold (fold, rows, auc_hard, spread NULL) and a summary row (NULL, all rows, mean, 2·population sd)."""
    cands = best_splits(long, folds)
    holds = long.select(F.col("fold").cast("int").alias("hold")).distinct()
    best = cands.groupBy("hold").agg(
        F.max(F.struct("gain", (-F.col("idx")).alias("neg_idx"), "threshold", "left", "right")).alias("b")
    )
    chosen = holds.join(best, "hold", "left").select(
        "hold", (-F.col("b.neg_idx")).cast("int").alias("idx"), F.col("b.threshold").alias("threshold"),
        F.col("b.left").alias("left"), F.col("b.right").alias("right"),
    )
    scored = evaluate_stumps(chosen, long, fold_majority(long, folds))
    per_fold = scored.select(F.col("hold").cast("int").alias("fold"), F.col("rows").cast("bigint"), "auc_hard")
    summary = per_fold.agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.avg("auc_hard").alias("auc_hard"),
        (2 * F.stddev_pop("auc_hard")).alias("spread"),
    ).select(F.lit(None).cast("int").alias("fold"), "rows", "auc_hard", "spread")
    return per_fold.withColumn("spread", F.lit(None).cast("double")).unionByName(summary)


def best_threshold(sweep: DataFrame) -> DataFrame:
    """The sweep row with the highest auc; ties go to the largest threshold (fewest features)."""
    best = sweep.agg(
        F.max_by(F.struct("threshold", "n_features", "auc"), F.struct("auc", "threshold")).alias("b")
    )
    return best.select("b.threshold", "b.n_features", "b.auc")


def select_features(importances: DataFrame, threshold: float) -> DataFrame:
    """(idx, new_idx, testname, importance, rank) for features with importance ≥ threshold.

    new_idx renumbers them from 0 in index order; rank 1 is the highest
    importance, ties by index.
    """
    kept = importances.where(F.col("importance") >= F.lit(threshold))
    numbered = positions(kept, ["idx"], name="new_idx")
    ranked = positions(numbered.withColumn("_neg", -F.col("importance")), ["_neg", "idx"], name="_pos")
    return ranked.select("idx", "new_idx", "testname", "importance", (F.col("_pos") + 1).alias("rank"))
