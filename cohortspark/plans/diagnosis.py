"""Diagnosis models on the biomarker study samples: fit on training rows, predict test rows, compare.

The study feature job writes labelled sparse samples with a keyed split.
They are read back into dense vectors as wide as the study vocabulary
(absent features are 0), each model is fit on the training rows, and its
predictions are written as CSV headed ``patient_id,label``. The comparison
tables report hard-prediction metrics per model and split.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators import classify as cf
from cohortspark.operators.machines import Kernel, Machine, decisions, fit_machines
from cohortspark.operators.metrics import classification_metrics
from cohortspark.operators.vectors import densify, to_vector
from cohortspark.plans.biomarker import run_biomarker_features
from cohortspark.sources.outputs import job_dir, write_table
from cohortspark.sources.svmlight import line_entries
from cohortspark.sources.text import write_predictions

BASELINE_MODELS: dict[str, Callable] = {
    "logistic": cf.logistic_regression(C=1.0),
    "linear_svm": cf.linear_svm(C=1.0, max_iter=3000),
    "tree": cf.decision_tree(max_depth=5, impurity="gini"),
}

TUNED_MODELS: dict[str, Callable] = {
    "logistic": cf.logistic_regression(C=1.0, max_iter=5),
    "stump": cf.decision_tree(max_depth=1, impurity="entropy"),
    "svm_hinge": cf.linear_svm(C=1.0, max_iter=3000),
    "nu_svm": cf.nu_svm(nu=0.5),
    "svm_squared_hinge": cf.squared_hinge_svm(C=1.0),
    "forest": cf.random_forest(trees=20, max_depth=5, min_leaf=3, impurity="entropy"),
}


def design_rows(samples: DataFrame, size: int) -> DataFrame:
    """(patno, label, split, features vector) from sample lines; vectors are ``size`` wide."""
    return samples.select("patno", "label", "split", to_vector(densify(line_entries(), size)).alias("features"))


def study_design(spark: SparkSession, root: str, out_dir: str) -> tuple[DataFrame, int, dict]:
    """Run the study feature job and return its stored design rows, the vocabulary size and the stages."""
    stages = run_biomarker_features(spark, root, f"{out_dir}/features")
    size = stages["vocabulary"].count()
    rows = write_table(design_rows(stages["samples"], size), f"{out_dir}/design")
    return rows, size, stages


def _diagnose(spark: SparkSession, root: str, name: str, model: Callable, extra: list[str]) -> DataFrame:
    out = job_dir(spark, name, root)
    rows, _, _ = study_design(spark, root, out)
    train = rows.where(F.col("split") == "train").persist()
    test = rows.where(F.col("split") == "test")
    fitted = model(train)
    train.unpersist()
    predicted = fitted(test).select("patno", "label", F.col("prediction").cast("int"), *extra)
    stored = write_table(predicted, f"{out}/predictions_table")
    write_predictions(stored, f"{out}/predictions", "patno")
    return stored


def compare(rows: DataFrame, models: dict[str, Callable], parallelism: int = 8) -> DataFrame:
    """Hard-prediction metrics per model and split, each model fit on the training rows.

    The fits are independent and run as concurrent Spark jobs; each result
    is materialized (a few rows) before the tables are stacked.
    """
    train = rows.where(F.col("split") == "train").persist()
    spark = rows.sparkSession

    def evaluate(item: tuple[str, Callable]) -> DataFrame:
        name, model = item
        scored = model(train)(rows).select("split", "label", "prediction")
        table = classification_metrics(scored, by=["split"]).select(F.lit(name).alias("model"), "*")
        return spark.createDataFrame(table.collect(), table.schema)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        tables = list(pool.map(evaluate, models.items()))
    train.unpersist()
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


# ---------------------------------------------------------------- query functions (spark, root)


def logistic_regression_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return _diagnose(spark, root, "logistic_regression_diagnosis", cf.logistic_regression(C=1.0), ["probability"])


def linear_svm_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return _diagnose(spark, root, "linear_svm_diagnosis", cf.linear_svm(C=1.0, max_iter=3000), ["margin"])


def kernel_svm_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return _diagnose(spark, root, "kernel_svm_diagnosis", cf.kernel_svm("rbf", C=1.0, gamma=0.1), [])


def nu_svm_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return _diagnose(spark, root, "nu_svm_diagnosis", cf.nu_svm(nu=0.5), ["margin"])


def decision_stump_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return _diagnose(spark, root, "decision_stump_diagnosis", cf.decision_tree(max_depth=1, impurity="entropy"), [])


def decision_tree_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return _diagnose(spark, root, "decision_tree_diagnosis", cf.decision_tree(max_depth=5, impurity="gini"), [])


def random_forest_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    model = cf.random_forest(trees=20, max_depth=5, min_leaf=3, impurity="entropy")
    return _diagnose(spark, root, "random_forest_diagnosis", model, ["probability"])


def baseline_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    out = job_dir(spark, "baseline_model_comparison", root)
    rows, _, _ = study_design(spark, root, out)
    return write_table(compare(rows, BASELINE_MODELS), f"{out}/comparison")


def tuned_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    out = job_dir(spark, "tuned_model_comparison", root)
    rows, _, _ = study_design(spark, root, out)
    return write_table(compare(rows, TUNED_MODELS), f"{out}/comparison")


def nu_svm_kernel_comparison(spark: SparkSession, root: str) -> DataFrame:
    """SVMs with a free margin and four kernels: metrics on both splits, and the shares of training rows inside the margin.

    ``margin_errors`` is the share strictly inside, ``support`` with those on its edge; nu lies between them.
    """
    out = job_dir(spark, "nu_svm_kernel_comparison", root)
    rows, width, _ = study_design(spark, root, out)
    train = rows.where(F.col("split") == "train")
    nu = min(0.5, cf.largest_nu(train))
    names = ["linear", "poly", "rbf", "sigmoid"]
    fits = fit_machines(train, [Machine(Kernel(name, 1 / width), nu=nu) for name in names])
    decided = rows.select("split", "label", F.posexplode(decisions(vector_to_array("features"), fits)).alias("k", "d"))
    kernel, margin = F.array(*map(F.lit, names)), F.array(*[F.lit(fit.margin) for fit in fits])
    # The margin runs through some rows; rounding must not push them off it.
    beyond = F.col("d") * (2 * F.col("label") - 1) - F.get(margin, "k")
    edge = 1e-9 * F.greatest(F.abs("d"), F.abs(F.get(margin, "k")))
    scored = decided.select(
        F.get(kernel, "k").alias("kernel"), "split", "label", (F.col("d") > 0).cast("int").alias("prediction"),
        F.when(F.col("split") == "train", (beyond < -edge).cast("double")).alias("inside"),
        F.when(F.col("split") == "train", (beyond <= edge).cast("double")).alias("held"),
    )
    shares = scored.groupBy("kernel", "split").agg(F.avg("inside").alias("margin_errors"), F.avg("held").alias("support"))
    metrics = classification_metrics(scored, by=["kernel", "split"])
    table = metrics.join(shares, ["kernel", "split"]).select(
        "kernel", "split", "rows", "margin_errors", "support", "accuracy", "precision", "recall", "f1", "auc_hard"
    )
    return write_table(table, f"{out}/comparison")
