"""Sparse (idx, value) arrays to dense vectors, standardization and ``pyspark.ml`` vectors.

Densifying is a built-in expression that puts runs of zeros between a row's
entries, O(entries + width) per row. No rows pass through Python, so memory
does not depend on how many rows a batch holds. The width is the vocabulary
size, a model-sized number.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def densify(entries: str | Column, size: int) -> Column:
    """A dense array<double> of ``size`` from an array of (idx, value) structs; absent cells are 0. Of equal idx the largest value counts."""

    def zeros(n: Column) -> Column:
        return F.array_repeat(F.lit(0.0), n.cast("int"))

    def cells(found: Column) -> Column:
        at = lambda i: F.get(found, i)["idx"]
        runs = F.transform(
            found,
            lambda e, i: F.when(e["idx"] == at(i + 1), zeros(e["idx"] - F.coalesce(at(i - 1), F.lit(-1)) - 1)).otherwise(
                F.concat(zeros(e["idx"] - F.coalesce(at(i - 1), F.lit(-1)) - 1), F.array(e["value"].cast("double")))
            ),
        )
        return F.concat(F.flatten(runs), zeros(size - 1 - F.coalesce(at(F.size(found) - 1), F.lit(-1))))

    # The sorted entries are a lambda's argument, so that they are sorted once for each row and not for each cell.
    ordered = F.array(F.array_sort(F.col(entries) if isinstance(entries, str) else entries))
    return F.coalesce(F.get(F.transform(ordered, cells), F.lit(0)), zeros(F.lit(size)))


def column_moments(triples: DataFrame, idx: str, value: str) -> DataFrame:
    """Per column over its present cells: (idx, m count, mu mean, m2 sum of squared deviations)."""
    return triples.groupBy(idx).agg(
        F.count(value).alias("m"), F.avg(value).alias("mu"), (F.var_pop(value) * F.count(value)).alias("m2")
    )


def standardize(
    entries_df: DataFrame, triples: DataFrame, key: str, size: int, idx: str = "idx", value: str = "value"
) -> DataFrame:
    """Dense rows with each column centred and divided by its sample standard deviation.

    Absent cells count as 0: each column's present-cell moments (Spark's
    stable central-moment aggregates, one row per column, model-sized) are
    combined with its zeros by the parallel variance formula. A column with
    zero deviation becomes all 0.
    """
    n = entries_df.count()
    mean = np.zeros(size)
    std = np.zeros(size)
    for r in column_moments(triples, idx, value).collect():
        m, mu, m2 = r["m"], r["mu"], r["m2"]
        zeros = n - m
        mean[r[idx]] = mu * m / n
        total_m2 = m2 + mu * mu * m * zeros / n
        std[r[idx]] = np.sqrt(total_m2 / (n - 1)) if n > 1 else 0.0
    scale = np.where(std > 0, 1.0 / np.where(std > 0, std, 1.0), 0.0)

    moments = F.array(*[F.struct(F.lit(float(m)).alias("mean"), F.lit(float(x)).alias("scale")) for m, x in zip(mean, scale)])
    values = F.zip_with(densify("features", size), moments, lambda x, of: (x - of["mean"]) * of["scale"])
    return entries_df.select(key, values.alias("values"))


def to_vector(c: str | Column) -> Column:
    """array<double> → ``pyspark.ml`` dense vector."""
    return array_to_vector(F.col(c) if isinstance(c, str) else c)


def to_array(c: str | Column) -> Column:
    """``pyspark.ml`` vector → array<double>."""
    return vector_to_array(F.col(c) if isinstance(c, str) else c)
