"""Feature triples (entity, feature, value): counting, averaging, indexing, scaling and assembly.

All three workloads meet at the triple, so vocabulary numbering, max
scaling and sparse assembly are written once here. Per-entity arrays are
bounded by the vocabulary size, because triples are aggregated per
(entity, feature) before they are collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.columns import sorted_entries, sparse_text
from cohortspark.operators.ordering import dense_index


def count_features(df: DataFrame, entity: str, code: str, value: str | None = None) -> DataFrame:
    """Rows per (entity, code), or non-null ``value``s when given: (entity, code, count)."""
    counted = F.count(value) if value else F.count("*")
    return df.where(F.col(code).isNotNull()).groupBy(entity, code).agg(counted.alias("count"))


def mean_features(df: DataFrame, entity: str, code: str, value: str) -> DataFrame:
    """Mean ``value`` per (entity, code) over repeated results: (entity, code, mean)."""
    return (
        df.where(F.col(code).isNotNull() & F.col(value).isNotNull())
        .groupBy(entity, code)
        .agg(F.avg(value).alias("mean"))
    )


def build_vocabulary(df: DataFrame, feature: str) -> DataFrame:
    """Distinct feature names numbered from 0 in ascending binary order: (idx, feature)."""
    return dense_index(df, feature, "idx")


def encode_features(triples: DataFrame, vocab: DataFrame, feature: str) -> DataFrame:
    """Attach each triple's vocabulary index; names missing from the vocabulary drop out."""
    return triples.join(vocab, feature, "inner")


def decode_features(df: DataFrame, vocab: DataFrame) -> DataFrame:
    """Attach feature names to rows keyed by ``idx``."""
    return df.join(vocab, "idx", "left")


def feature_max(triples: DataFrame, key: str, value: str) -> DataFrame:
    """The largest value of each feature: (key, max_value)."""
    return triples.groupBy(key).agg(F.max(value).alias("max_value"))


def max_scale(
    triples: DataFrame,
    key: str,
    value: str,
    maxima: DataFrame | None = None,
    integer_division: bool = False,
) -> DataFrame:
    """Divide each value by its feature's largest value; features whose maximum is 0 drop out.

    ``maxima`` may be fitted on other rows (training rows only); features
    without a maximum then drop out. ``integer_division`` truncates the ratio
    the way a long-by-long division does.
    """
    maxima = maxima if maxima is not None else feature_max(triples, key, value)
    joined = triples.join(maxima, key, "inner").where(F.col("max_value") != 0)
    if integer_division:
        ratio = (F.col(value).cast("bigint") / F.col("max_value").cast("bigint")).cast("bigint").cast("double")
    else:
        ratio = F.col(value).cast("double") / F.col("max_value").cast("double")
    return joined.withColumn(value, ratio).drop("max_value")


def assemble_sparse(encoded: DataFrame, entity: str, idx: str = "idx", value: str = "value") -> DataFrame:
    """One idx-sorted array of (idx, value) structs per entity: (entity, features)."""
    return encoded.groupBy(entity).agg(sorted_entries(idx, value).alias("features"))


def sample_lines(assembled: DataFrame, labels: DataFrame, entity: str) -> DataFrame:
    """Labelled sparse samples 'label idx:value ...' for entities with a label: (entity, label, sample)."""
    return assembled.join(labels, entity, "inner").select(
        entity, "label", sparse_text(F.col("label"), F.col("features")).alias("sample")
    )
