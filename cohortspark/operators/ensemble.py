"""Bagged sparse logistic regression trained by SGD, and ensemble scoring.

SGD is sequential, so each bag is cut by a keyed hash into ``SHARDS`` shards,
whatever its size. Every shard is trained from zero weights with no intercept
and one pass in key order; its sorted rows stream through the task. The shard
weights are averaged (weighted by shard rows) per feature index, parameter
mixing after Zinkevich et al. (2010). With one shard this is exactly
sequential SGD. Scoring joins sample entries to the weight table on the
feature index and aggregates, so neither side is collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.columns import keyed_uniform
from cohortspark.session import ship_library

SHARDS = 8  # of each bag, at every size


class SgdPass:
    """One SGD pass over (indices, values, label) rows from zero weights.

    ``default``: every weight moves by eta·((y − p)·x_i − 2·mu·w_i) with one
    p per row; the penalty on absent features is applied lazily through a
    running scale, which gives the same weights as the eager rule.
    ``literal``: for present features only, w_i += eta·(y − p·x_i) − 2·mu·w_i
    with p recomputed after each feature.
    """

    def __init__(self, eta: float, mu: float, update: str = "default"):
        self.eta, self.mu, self.literal = eta, mu, update == "literal"
        self.v, self.scale, self.rows = np.zeros(0), 1.0, 0

    def learn(self, idx: np.ndarray, val: np.ndarray, y: float) -> None:
        self.rows += 1
        if len(idx) and idx.max() >= len(self.v):
            self.v = np.concatenate([self.v, np.zeros(max(int(idx.max()) + 1, 2 * len(self.v)) - len(self.v))])
        v = self.v
        if self.literal:
            for i, x in zip(idx, val):
                p = 1.0 / (1.0 + math.exp(-float(v[idx] @ val)))
                v[i] += self.eta * (y - p * x) - 2.0 * self.mu * v[i]
            return
        z = self.scale * float(v[idx] @ val)
        p = 1.0 / (1.0 + math.exp(-z)) if z > -700 else 0.0
        shrink = 1.0 - 2.0 * self.eta * self.mu
        if shrink != 1.0:
            self.scale *= shrink
            if self.scale < 1e-100:
                v *= self.scale
                self.scale = 1.0
        v[idx] += self.eta * (y - p) * val / self.scale

    @property
    def weights(self) -> np.ndarray:
        return self.v * self.scale


def train_sgd_ensemble(
    bags: DataFrame,
    key: str,
    eta: float = 0.01,
    mu: float = 0.0,
    shards: int = SHARDS,
    update: str = "default",
    seed: int = 6505,
) -> DataFrame:
    """(model_id, idx, weight) per bag of (model_id, key, label, features) rows; nonzero weights only."""
    ship_library(bags.sparkSession)
    counts = {r["model_id"]: r["n"] for r in bags.groupBy("model_id").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return bags.sparkSession.createDataFrame([], "model_id int, idx int, weight double")
    sharded = bags.withColumn(
        "shard", F.floor(keyed_uniform(seed, F.col("model_id"), F.col(key)) * shards).cast("int")
    ).select(
        "model_id",
        "shard",
        key,
        F.col("label").cast("double").alias("y"),
        F.transform("features", lambda e: e["idx"]).cast("array<int>").alias("fidx"),
        F.transform("features", lambda e: e["value"]).cast("array<double>").alias("fval"),
    )

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, run = None, SgdPass(eta, mu, update)

        def learned() -> pd.DataFrame:
            weights = run.weights
            present = np.nonzero(weights)[0]
            return pd.DataFrame({"model_id": at[0], "rows": run.rows, "idx": present.astype("int32"), "weight": weights[present]})

        for pdf in batches:
            for model, shard, y, idx, val in zip(pdf["model_id"], pdf["shard"], pdf["y"], pdf["fidx"], pdf["fval"]):
                if at != (model, shard):
                    if at is not None:
                        yield learned()
                    at, run = (model, shard), SgdPass(eta, mu, update)
                run.learn(np.asarray(idx, dtype=np.int64), np.asarray(val, dtype=float), float(y))
        if at is not None:
            yield learned()

    ordered = sharded.repartition("model_id", "shard").sortWithinPartitions("model_id", "shard", key, "y")
    per_shard = ordered.mapInPandas(fit, "model_id int, rows bigint, idx int, weight double")
    totals = F.create_map(*[x for m, n in counts.items() for x in (F.lit(m), F.lit(n))])
    mixed = per_shard.groupBy("model_id", "idx").agg(
        (F.sum(F.col("weight") * F.col("rows")) / totals[F.col("model_id")]).alias("weight")
    )
    return mixed.where(F.col("weight") != 0).select(F.col("model_id").cast("int"), F.col("idx").cast("int"), "weight")


def member_scores(samples: DataFrame, weights: DataFrame, key: str) -> DataFrame:
    """(key, model_id, z): w·x per sample and member over the indices they share."""
    pairs = samples.select(key, F.explode("features").alias("e")).select(
        key, F.col("e.idx").alias("idx"), F.col("e.value").alias("value")
    )
    return pairs.join(weights, "idx").groupBy(key, "model_id").agg(F.sum(F.col("weight") * F.col("value")).alias("z"))


def member_predictions(samples: DataFrame, weights: DataFrame, key: str, n_models: int) -> DataFrame:
    """(model_id, key, label, prediction) for every sample and member; a member that shares no index with a sample says 0."""
    models = samples.select(key, "label", F.explode(F.sequence(F.lit(1), F.lit(n_models))).alias("model_id"))
    scored = models.join(member_scores(samples, weights, key), [key, "model_id"], "left")
    return scored.select("model_id", key, "label", (F.coalesce("z", F.lit(0.0)) > 0).cast("int").alias("prediction"))


def score_calibration(scores: DataFrame, bands: int = 10) -> DataFrame:
    """Predicted against observed outcomes by score: (band, patients, mean_score, deaths, death_rate).

    Bands are equally wide and hold their lower edge; a score of 1 belongs to the last.
    """
    # Dividing by a band's width would put scores such as 0.3 below their edge.
    band = F.least(F.floor(F.col("score") * bands), F.lit(bands - 1)).cast("int")
    grouped = scores.groupBy(band.alias("band")).agg(F.count("*").alias("patients"), F.avg("score").alias("mean_score"), F.count_if(F.col("label") == 1).alias("deaths"))
    return grouped.withColumn("death_rate", F.col("deaths") / F.col("patients"))


def score_ensemble(samples: DataFrame, weights: DataFrame, key: str, n_models: int) -> DataFrame:
    """(key, label, score, prediction): the unweighted mean of the members' probabilities.

    A member that shares no index with a sample scores 0.5 for it;
    prediction is 1 when the score exceeds 0.5.
    """
    z = member_scores(samples, weights, key)
    summed = z.groupBy(key).agg(
        F.sum(1.0 / (1.0 + F.exp(-F.col("z")))).alias("_p"), F.count("*").alias("_m")
    )
    scored = samples.select(key, "label").join(summed, key, "left").select(
        key,
        "label",
        ((F.coalesce("_p", F.lit(0.0)) + (F.lit(n_models) - F.coalesce("_m", F.lit(0))) * 0.5) / n_models).alias("score"),
    )
    return scored.withColumn("prediction", (F.col("score") > 0.5).cast("int"))
