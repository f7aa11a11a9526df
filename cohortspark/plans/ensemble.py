"""Mortality ensemble workload: bag the training samples, train logistic members, score and evaluate.

Training samples come from the mortality feature job. Each one joins each of
ten bags independently with probability 0.5 (a keyed draw, so membership
does not depend on partitioning). The members' weights are stored as a
(model_id, idx, weight) table and reloaded for scoring; the test patients'
mean member probability is evaluated with an ROC curve and its AUC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators.ensemble import member_predictions, score_calibration, score_ensemble, train_sgd_ensemble
from cohortspark.operators.metrics import classification_metrics, roc_auc, roc_curve
from cohortspark.operators.sampling import bag_samples
from cohortspark.plans import mortality as m
from cohortspark.sources.outputs import job_dir, write_table
from cohortspark.sources.svmlight import line_entries

N_MODELS = 10
RATIO = 0.5
SEED = 6505


def sample_entries(samples: DataFrame, key: str) -> DataFrame:
    """(key, label, features) per sample line, features as printed (six decimals).

    Each line is read where it lies, so an entity with two labels keeps two samples.
    """
    return samples.select(key, "label", line_entries().alias("features"))


def bagged(samples: DataFrame, n_models: int = N_MODELS, ratio: float = RATIO) -> DataFrame:
    train = samples.where(F.col("split") == "train").select("patient_id", "label", "sample")
    return bag_samples(train, "patient_id", n_models=n_models, ratio=ratio, seed=SEED)


def store_weights(weights: DataFrame, path: str) -> DataFrame:
    """Write the member weight table and read it back for scoring."""
    return write_table(weights, path)


def run_ensemble(spark: SparkSession, root: str, out_dir: str, eta: float = 0.01, mu: float = 0.0) -> dict[str, DataFrame]:
    samples = m.run_mortality_features(*m.event_inputs(spark, root), f"{out_dir}/features")["samples"]
    bags = write_table(bagged(samples), f"{out_dir}/bags")
    weights = train_sgd_ensemble(bags.withColumn("features", line_entries()), "patient_id", eta=eta, mu=mu, seed=SEED)
    weights = store_weights(weights, f"{out_dir}/weights")
    test = sample_entries(samples.where(F.col("split") == "test"), "patient_id")
    scores = write_table(score_ensemble(test, weights, "patient_id", N_MODELS), f"{out_dir}/test_scores")
    roc = write_table(roc_curve(scores), f"{out_dir}/roc")
    auc = write_table(roc_auc(scores), f"{out_dir}/auc")
    return {"samples": samples, "bags": bags, "weights": weights, "scores": scores, "roc": roc, "auc": auc}


# ---------------------------------------------------------------- query functions (spark, root)


def bagged_training_samples(spark: SparkSession, root: str) -> DataFrame:
    return bagged(m.mortality_samples_of(*m.event_inputs(spark, root)))


def sgd_ensemble_weights(spark: SparkSession, root: str) -> DataFrame:
    """Member weights, stored as a table under the job folder and read back."""
    out = job_dir(spark, "sgd_ensemble_weights", root)
    bags = write_table(bagged(m.mortality_samples_of(*m.event_inputs(spark, root))), f"{out}/bags")
    weights = train_sgd_ensemble(bags.withColumn("features", line_entries()), "patient_id", seed=SEED)
    return store_weights(weights, f"{out}/weights")


def mortality_ensemble_roc(spark: SparkSession, root: str) -> DataFrame:
    """Test scores of the whole ensemble job; bags, weights, ROC points and AUC are written beside them."""
    return run_ensemble(spark, root, job_dir(spark, "mortality_ensemble_roc", root))["scores"]


def ensemble_member_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Each member's metrics on the test samples."""
    stages = run_ensemble(spark, root, job_dir(spark, "ensemble_member_metrics", root))
    test = sample_entries(stages["samples"].where(F.col("split") == "test"), "patient_id")
    said = member_predictions(test, stages["weights"], "patient_id", N_MODELS)
    return classification_metrics(said, by=["model_id"])


def ensemble_score_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Predicted against observed deaths of the test patients by score band."""
    return score_calibration(run_ensemble(spark, root, job_dir(spark, "ensemble_score_calibration", root))["scores"])


# ---------------------------------------------------------------- reference SQL (DuckDB)

BAGGED_TRAINING_SAMPLES_SQL = m.WINDOW_CTES + """
SELECT CAST(b.model_id AS INTEGER) AS model_id, s.patient_id, s.label, s.sample
FROM samples s CROSS JOIN range(1, 11) b(model_id)
WHERE s.split = 'train'
  AND CAST(('0x' || substr(md5('6505:' || CAST(b.model_id AS VARCHAR) || ':' || CAST(s.patient_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296 < 0.5
"""
