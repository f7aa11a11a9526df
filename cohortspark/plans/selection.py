"""Feature selection and model tuning on the biomarker study samples.

Importances come from randomized trees fit on the training rows. For every
distinct importance value the depth-one entropy tree is cross-validated on
the features at or above it (three class-balanced folds); the threshold with
the best AUC (the fewest features on ties) selects the features, both
splits are rewritten with only those features, and the tuned models are
refit on them. The grid search cross-validates every one of 1,784 settings
of six model families.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.columns import sparse_text
from cohortspark.operators import classify as cf
from cohortspark.operators import selection as sl
from cohortspark.operators import tuning
from cohortspark.operators.sampling import stratified_folds
from cohortspark.plans.diagnosis import TUNED_MODELS, compare, design_rows, study_design
from cohortspark.plans.ensemble import sample_entries
from cohortspark.sources.outputs import job_dir, write_table
from cohortspark.sources.svmlight import write_sample_text

FOLDS = 3


def training_folds(rows: DataFrame) -> DataFrame:
    """Training design rows with their class-balanced fold."""
    train = rows.where(F.col("split") == "train")
    folds = stratified_folds(train.select("patno", "label"), "patno", k=FOLDS)
    return train.join(folds, ["patno", "label"])


def importances_of(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, DataFrame, dict]:
    rows, _, stages = study_design(spark, root, out)
    train = rows.where(F.col("split") == "train")
    imp = write_table(sl.tree_importances(train, stages["vocabulary"]), f"{out}/importances")
    return rows, imp, stages


def sweep_of(rows: DataFrame, imp: DataFrame, out: str) -> DataFrame:
    long = write_table(sl.long_rows(training_folds(rows)), f"{out}/long_training_rows")
    return write_table(sl.importance_sweep(long, imp, FOLDS), f"{out}/sweep")


def reduced_samples(samples: DataFrame, kept: DataFrame) -> DataFrame:
    """Samples rewritten with only the kept features, renumbered by new_idx: (patno, label, split, sample)."""
    entries = sample_entries(samples, "patno").select("patno", "label", F.explode("features").alias("e"))
    remapped = entries.join(kept.select("idx", "new_idx"), F.col("e.idx") == F.col("idx")).select(
        "patno", "label", F.struct(F.col("new_idx").alias("idx"), F.col("e.value").alias("value")).alias("e")
    )
    grouped = remapped.groupBy("patno", "label").agg(F.array_sort(F.collect_list("e")).alias("features"))
    empty = F.array().cast("array<struct<idx:int,value:double>>")
    return samples.select("patno", "label", "split").join(grouped, ["patno", "label"], "left").select(
        "patno", "label", "split", sparse_text(F.col("label"), F.coalesce("features", empty)).alias("sample")
    )


def run_feature_selection(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """Importances → sweep → best threshold → reduced samples → tuned models refit on them, all written."""
    rows, imp, stages = importances_of(spark, root, out)
    sweep = sweep_of(rows, imp, out)
    best = write_table(sl.best_threshold(sweep), f"{out}/best_threshold")
    threshold = best.first()["threshold"]
    kept = write_table(sl.select_features(imp, threshold), f"{out}/selected_features")
    reduced = write_table(reduced_samples(stages["samples"], kept), f"{out}/reduced_samples_table")
    write_sample_text(reduced, f"{out}/reduced_samples", split="split")
    reduced_rows = write_table(design_rows(reduced, kept.count()), f"{out}/reduced_design")
    refit = write_table(compare(reduced_rows, TUNED_MODELS), f"{out}/tuned_on_selected")
    return {"importances": imp, "sweep": sweep, "best": best, "selected": kept, "reduced": reduced, "refit": refit}


# ---------------------------------------------------------------- grid search

# The search space: limits on iterations, depths, node sizes and kernels.
ITERATIONS = [1, 5, 10, 20, 50, 100, 200, 500, 1000, 2000]
DEPTHS = [1, 2, 3, 5, 6, 7, 10]
TREES = tuning.ForestSpace(["entropy", "gini"], DEPTHS, min_split=[2, 10, 20, 30], min_leaf=[1, 2, 3, 4, 5], least_share=[0.0, 0.1, 0.2], trees=[1], single=True)
FORESTS = tuning.ForestSpace(["entropy", "gini"], DEPTHS, min_split=[2, 4, 10, 20], min_leaf=[1, 2, 3], least_share=[0.0], trees=[1, 5, 7, 10, 20])
KERNELS = ["linear", "sigmoid", "poly", "rbf"]
GAMMAS = [0.1, 0.3, 0.5]
# Limits for the support vector machines. Their solvers end after some dozens of steps, so all limits give the same fit.
SVM_ITERATIONS = {
    "kernel_svm": [3000, 5000, 10000, 20000, 40000, 100000],
    "nu_svm": [10000, 20000, 40000, 100000],
    "linear_svm": [3000, 5000, 10000, 20000, 40000, 100000],
}


def grid_search(folded: DataFrame, folder: str, dealt: DataFrame | None = None) -> DataFrame:
    """(family, setting, auc, spread): the cross-validated score of every setting of the search space.

    ``dealt`` holds the same rows in more parts. Forests are many fits at a time, each with sums for every node in every
    task, so they take few large parts. The other fits pass over the rows again and again and need all cores for a pass.
    """
    rows = folded if dealt is None else dealt
    n = folded.groupBy("label").count().agg(F.sum("count").alias("rows"), F.min("count").alias("least")).head()
    width = len(folded.select(vector_to_array("features").alias("x")).first()["x"])
    nu = min(0.5, 2 * 0.95 * n["least"] / n["rows"])  # folds may hold slightly fewer rows of the smaller class

    def fold_counts(hold: int) -> list[DataFrame]:
        squared = cf.squared_hinge_svm()(rows.where(F.col("fold") != hold))(rows.where(F.col("fold") == hold))
        return [
            tuning.tune_forests(folded, TREES, hold, folder).withColumn("family", F.lit("tree")),
            tuning.tune_forests(folded, FORESTS, hold, folder).withColumn("family", F.lit("forest")),
            tuning.tune_logistic(rows, ITERATIONS, hold).withColumn("family", F.lit("logistic")),
            tuning.counts_of(squared.withColumn("setting", F.lit("loss=squared_hinge")), "setting").withColumn("family", F.lit("linear_svm")),
        ]

    kernels = tuning.kernel_machines(KERNELS, GAMMAS, C=1.0)
    free = tuning.kernel_machines(KERNELS, [1 / width], nu=nu)
    both = {("kernel_svm", k): m for k, m in kernels.items()} | {("nu_svm", k): m for k, m in free.items()}
    # A fit is a chain of short jobs. Side by side, some keep the cores busy while others wait.
    with ThreadPoolExecutor(FOLDS + 1) as pool:
        fitted = pool.submit(tuning.tune_machines, rows, {f"{family}:{k}": m for (family, k), m in both.items()}, FOLDS)
        parts = [part for parts in pool.map(fold_counts, range(FOLDS)) for part in parts]
        machines = fitted.result()
    parts.append(machines.withColumn("family", F.split("setting", ":")[0]).withColumn("setting", F.split("setting", ":")[1]))
    every = reduce(lambda a, b: a.unionByName(b), [p.select("family", "setting", "tp", "fn", "tn", "fp") for p in parts])
    limits = F.array(F.lit(None).cast("int"))
    for family, values in SVM_ITERATIONS.items():
        limits = F.when(F.col("family") == family, F.array(*map(F.lit, values))).otherwise(limits)
    scores = tuning.setting_scores(every).select("*", F.explode(limits).alias("limit"))
    return scores.select("family", F.concat_ws(", ", "setting", F.concat(F.lit("max_iter="), "limit")).alias("setting"), "auc", "spread")


# ---------------------------------------------------------------- query functions (spark, root)


def tree_importances(spark: SparkSession, root: str) -> DataFrame:
    """Importances per vocabulary index; their minimum, maximum and mean are written beside them."""
    out = job_dir(spark, "tree_importances", root)
    _, imp, _ = importances_of(spark, root, out)
    write_table(
        imp.agg(F.min("importance").alias("min"), F.max("importance").alias("max"), F.avg("importance").alias("mean")),
        f"{out}/importance_summary",
    )
    return imp


def importance_sweep(spark: SparkSession, root: str) -> DataFrame:
    """The AUC-versus-features curve; the curve data is written for plotting."""
    out = job_dir(spark, "importance_sweep", root)
    rows, imp, _ = importances_of(spark, root, out)
    return sweep_of(rows, imp, out)


def best_importance_threshold(spark: SparkSession, root: str) -> DataFrame:
    out = job_dir(spark, "best_importance_threshold", root)
    rows, imp, _ = importances_of(spark, root, out)
    return sl.best_threshold(sweep_of(rows, imp, out))


def select_important_features(spark: SparkSession, root: str) -> DataFrame:
    """Kept features by importance; both splits' samples are rewritten with only them."""
    out = job_dir(spark, "select_important_features", root)
    rows, imp, stages = importances_of(spark, root, out)
    threshold = sl.best_threshold(sweep_of(rows, imp, out)).first()["threshold"]
    kept = write_table(sl.select_features(imp, threshold), f"{out}/selected_features")
    reduced = write_table(reduced_samples(stages["samples"], kept), f"{out}/reduced_samples_table")
    write_sample_text(reduced, f"{out}/reduced_samples", split="split")
    return kept


def cross_validated_auc(spark: SparkSession, root: str) -> DataFrame:
    out = job_dir(spark, "cross_validated_auc", root)
    rows, _, _ = study_design(spark, root, out)
    long = write_table(sl.long_rows(training_folds(rows)), f"{out}/long_training_rows")
    return sl.cross_validated_stump(long, FOLDS)


def feature_selection_report(spark: SparkSession, root: str) -> DataFrame:
    """Tuned models refit on the selected features, with the threshold and feature count, per model and split."""
    stages = run_feature_selection(spark, root, job_dir(spark, "feature_selection_report", root))
    best = stages["best"].first()
    return stages["refit"].select(
        F.lit(best["threshold"]).alias("threshold"), F.lit(best["n_features"]).alias("n_features"), "*"
    )


def hyperparameter_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Each family's best setting and its cross-validated AUC; the scores of all 1,784 settings are written beside it."""
    out = job_dir(spark, "hyperparameter_grid_search", root)
    rows, _, _ = study_design(spark, root, out)
    folded = write_table(training_folds(rows), f"{out}/folded_training_rows").persist()
    dealt = tuning.spread(folded).persist()
    scores = write_table(grid_search(folded, f"{out}/forests", dealt), f"{out}/all_settings")
    dealt.unpersist()
    folded.unpersist()
    return tuning.best_settings(scores)
