"""Train/test splits, bagging and cross-validation folds from keyed draws.

Every draw is a hash of a seed and the entity key, so membership is the same
whatever the partitioning, and no sampling step shuffles or collects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.columns import keyed_uniform, split_label
from cohortspark.operators.ordering import positions


def split_train_test(df: DataFrame, key: str, test: float = 0.2, seed: int = 6505) -> DataFrame:
    """Add ``split``: 'test' when the keyed draw is at most ``test``, else 'train'. Not stratified."""
    return df.withColumn("split", split_label(keyed_uniform(seed, key), test))


def bag_samples(df: DataFrame, key: str, n_models: int = 10, ratio: float = 0.5, seed: int = 6505) -> DataFrame:
    """Send each row to each model 1..n independently when its keyed draw is below ``ratio``.

    Sampling is without replacement within a bag; a row can join several bags
    or none. Output: ``model_id`` plus the input columns.
    """
    models = df.withColumn("model_id", F.explode(F.sequence(F.lit(1), F.lit(n_models))))
    draw = keyed_uniform(seed, F.col("model_id"), F.col(key))
    return models.where(draw < F.lit(ratio)).select(F.col("model_id").cast("int"), *df.columns)


def stratified_folds(df: DataFrame, key: str, label: str = "label", k: int = 3) -> DataFrame:
    """Assign class-balanced folds 0..k-1.

    Within each label, rows ordered by ``key`` are cut into k consecutive
    groups whose sizes differ by at most one, earlier groups taking the extra
    rows. Positions come from a range-partitioned running count, so no label
    is gathered into one task.
    """
    ordered = positions(df.select(label, key), [label, key], name="_pos")
    bounds = ordered.groupBy(label).agg(F.min("_pos").alias("_start"), F.count("*").alias("_n"))
    # The first _more groups have _size + 1 rows, the others _size.
    sized = ordered.join(bounds, label).select(
        key, label, (F.col("_pos") - F.col("_start")).alias("_r"), F.expr(f"_n div {k}").alias("_size"), (F.col("_n") % k).alias("_more")
    )
    fold = F.expr(
        "if(_r < _more * (_size + 1), _r div (_size + 1), _more + (_r - _more * (_size + 1)) div greatest(_size, 1))"
    )
    return sized.select(key, label, fold.cast("int").alias("fold"))
