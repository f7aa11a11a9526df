"""Descriptive statistics and one-feature rules over a wide (entity, label, features...) table.

Quantiles are exact by default: Spark's ``percentile`` keeps per-value counts
and merges them map-side, so its state grows with distinct values rather
than rows. ``approximate`` switches to ``percentile_approx`` for inputs with
very many distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.operators.reshape import melt_wide


def _quartiles(value: str, approximate: bool) -> F.Column:
    if approximate:
        return F.percentile_approx(value, [0.25, 0.5, 0.75], 10000)
    return F.percentile(value, [0.25, 0.5, 0.75])


def summary_by_label(
    wide: DataFrame, keys: Sequence[str], features: Sequence[str], label: str = "label", approximate: bool = False
) -> DataFrame:
    """Per label and feature: min, q1, median, q3, mean, max over non-null values and the missing count."""
    long = melt_wide(wide, keys, features)
    q = _quartiles("value", approximate)
    stats = long.groupBy(label, "feature").agg(
        F.min("value").alias("min"),
        q.alias("_q"),
        F.avg("value").alias("mean"),
        F.max("value").alias("max"),
        F.count_if(F.col("value").isNull()).alias("missing"),
    )
    return stats.select(
        label,
        "feature",
        "min",
        F.col("_q")[0].cast("double").alias("q1"),
        F.col("_q")[1].cast("double").alias("median"),
        F.col("_q")[2].cast("double").alias("q3"),
        "mean",
        "max",
        "missing",
    )


def boxplot_stats(wide: DataFrame, keys: Sequence[str], features: Sequence[str], label: str = "label") -> DataFrame:
    """Per label and feature with values: quartiles, whiskers at the furthest values inside 1.5 IQR, outliers."""
    long = melt_wide(wide, keys, features).where(F.col("value").isNotNull())
    quart = long.groupBy(label, "feature").agg(F.percentile("value", [0.25, 0.5, 0.75]).alias("_q")).select(
        label,
        "feature",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    # One row per (label, feature): bounded by the feature list and the label set.
    joined = long.join(F.broadcast(quart), [label, "feature"])
    return joined.groupBy(label, "feature", "q1", "median", "q3").agg(
        F.min(F.when(F.col("value") >= lo, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= hi, F.col("value"))).alias("upper_whisker"),
        F.count_if((F.col("value") < lo) | (F.col("value") > hi)).alias("outliers"),
        F.count("value").alias("values"),
    )


def feature_pair_counts(
    wide: DataFrame, x: str, y: str, label: str = "label", bin_width: float | None = None
) -> DataFrame:
    """(label, x, y, patients): rows per distinct label and value pair; NULL is its own value.

    With ``bin_width`` each value is replaced by the lower edge of its bin,
    for continuous features.
    """
    def edge(c: str) -> F.Column:
        return F.floor(F.col(c) / bin_width) * bin_width if bin_width else F.col(c)

    return wide.groupBy(label, edge(x).cast("double").alias("x"), edge(y).cast("double").alias("y")).agg(
        F.count("*").alias("patients")
    )


def rule_accuracy(wide: DataFrame, keys: Sequence[str], features: Sequence[str], label: str = "label", cut: float = 0.0) -> DataFrame:
    """Per feature: accuracy of 'value > cut means positive'; a NULL value counts as wrong."""
    long = melt_wide(wide, keys, features)
    predicted = F.when(F.col("value") > cut, 1).when(F.col("value") <= cut, 0)
    return long.groupBy("feature").agg(
        F.count_if(predicted == F.col(label)).alias("correct"),
        F.count("*").alias("rows"),
    ).withColumn("accuracy", F.col("correct") / F.col("rows"))


def composite_rule(
    wide: DataFrame, keys: Sequence[str], features: Sequence[str], mode: str, cut: float, label: str = "label"
) -> DataFrame:
    """A rule over several features, per row, with misclassified rows flagged.

    ``vote``: positive when more than ``cut`` features exceed 0 (column
    ``votes``); ``sum``: positive when their sum exceeds ``cut`` (column
    ``total``). Any NULL feature makes the score and prediction NULL, which
    counts as misclassified.
    """
    any_null = F.lit(False)
    for f in features:
        any_null = any_null | F.col(f).isNull()
    if mode == "vote":
        score = sum((F.col(f) > 0).cast("int") for f in features)
        name = "votes"
        score = F.when(~any_null, score).cast("int")
    elif mode == "sum":
        score = sum(F.col(f) for f in features)
        name = "total"
        score = F.when(~any_null, score).cast("double")
    else:
        raise ValueError(f"unknown rule mode {mode!r}")
    predicted = F.when(F.col(name) > cut, 1).when(F.col(name) <= cut, 0)
    scored = wide.select(*keys, label, score.alias(name)).withColumn("predicted", predicted.cast("int"))
    return scored.withColumn(
        "misclassified", F.coalesce(F.col("predicted") != F.col(label), F.lit(True))
    )


def rule_table_accuracy(scored: DataFrame) -> DataFrame:
    """(accuracy, rows): the share of rows not misclassified."""
    return scored.agg(
        (F.count_if(~F.col("misclassified")) / F.count("*")).alias("accuracy"), F.count("*").alias("rows")
    )
