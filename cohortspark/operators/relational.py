"""General relational building blocks the jobs share: code filters, outcome and label joins, set operations.

Each is a thin, declarative DataFrame expression, so Catalyst can push the
filters into scans and choose the join strategy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_codes(df: DataFrame, col: str, codes: Sequence[str] | DataFrame, ignore_case: bool = True) -> DataFrame:
    """Rows whose code is in a set; the rows keep their original spelling.

    A short literal list compiles into an ``IN`` filter; a table of codes
    (column ``code``) becomes a semi join, which adaptive execution
    broadcasts when the table is small.
    """
    value = F.lower(col) if ignore_case else F.col(col)
    if isinstance(codes, DataFrame):
        allowed = codes.select((F.lower("code") if ignore_case else F.col("code")).alias("_code")).distinct()
        return df.join(allowed, value == F.col("_code"), "left_semi")
    wanted = [c.lower() for c in codes] if ignore_case else list(codes)
    return df.where(value.isin(wanted))


def filter_pattern(
    df: DataFrame, col: str, prefix: str | None = None, contains: str | None = None, ignore_case: bool = False
) -> DataFrame:
    """Rows whose value starts with ``prefix`` and/or contains ``contains``."""
    value = F.lower(col) if ignore_case else F.col(col)
    cond: Column = F.lit(True)
    if prefix is not None:
        cond = cond & value.startswith(prefix.lower() if ignore_case else prefix)
    if contains is not None:
        cond = cond & value.contains(contains.lower() if ignore_case else contains)
    return df.where(cond)


def attach_outcome(events: DataFrame, outcomes: DataFrame, key: str = "patient_id") -> DataFrame:
    """Each event with its patient's death date and label; patients without an outcome get label 0."""
    per_patient = outcomes.groupBy(key).agg(F.min("time").alias("death_date"), F.max("label").alias("_label"))
    return events.join(per_patient, key, "left").withColumn(
        "label", F.coalesce(F.col("_label"), F.lit(0)).cast("int")
    ).drop("_label")


def attach_labels(df: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Rows with their entity's labels; unlabelled entities drop out. Labels are de-duplicated first."""
    return df.join(labels.select(key, "label").distinct(), key, "inner")


def ordered_rows(df: DataFrame, keys: Sequence[str | Column], limit: int | None = None) -> DataFrame:
    """A global sort (range-partitioned), with an optional limit for previews (a top-k, not a full sort)."""
    out = df.orderBy(*keys)
    return out.limit(limit) if limit is not None else out


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def cohort_union(*cohorts: DataFrame, key: str = "member_id") -> DataFrame:
    """Distinct entities present in any input."""
    out = cohorts[0].select(key)
    for c in cohorts[1:]:
        out = out.unionByName(c.select(key))
    return out.distinct()


def cohort_intersect(a: DataFrame, b: DataFrame, key: str = "member_id") -> DataFrame:
    """Distinct entities present in both inputs."""
    return a.select(key).intersect(b.select(key))


def cohort_except(a: DataFrame, b: DataFrame, key: str = "member_id") -> DataFrame:
    """Distinct entities of ``a`` absent from ``b`` (set difference, not one copy per match)."""
    return a.select(key).subtract(b.select(key))


def elementwise(x: DataFrame, y: DataFrame, key: str, a: str, b: str, op: str, eps: float = 2e-15) -> DataFrame:
    """Cell-by-cell product (``op='mul'``) or quotient with ``eps`` added to the divisor (``op='div'``) of two keyed array rows."""
    joined = x.select(key, F.col(a).alias("_a")).join(y.select(key, F.col(b).alias("_b")), key)
    if op == "mul":
        cell = F.zip_with("_a", "_b", lambda p, q: p * q)
    elif op == "div":
        cell = F.zip_with("_a", "_b", lambda p, q: p / (q + F.lit(eps)))
    else:
        raise ValueError(f"unknown op {op!r}")
    return joined.select(key, cell.alias("value"))


def reconstruction_error(v: DataFrame, w: DataFrame, h: Sequence[Sequence[float]], key: str) -> float:
    """½ Σ (V − WH)² over all cells, zeros included, without materializing WH.

    ``v`` holds (key, features array<struct<idx, value>>), ``w`` (key, w
    array<double>) and ``h`` is the small k × d factor. Per row,
    ‖v − wH‖² = ‖v‖² − 2·Σ_j v_j (wH)_j + w (HHᵀ) wᵀ, so one pass with H's
    columns looked up by index suffices.
    """
    k = len(h)
    hh = [[sum(h[a][j] * h[b][j] for j in range(len(h[0]))) for b in range(k)] for a in range(k)]
    h_cols = [F.array(*[F.lit(float(x)) for x in row]) for row in h]
    joined = v.join(w, key, "inner")
    vv = F.aggregate("features", F.lit(0.0), lambda s, e: s + e["value"] * e["value"])
    cross = F.aggregate(
        "features",
        F.lit(0.0),
        lambda s, e: s + e["value"] * sum(F.col("w")[c] * F.element_at(h_cols[c], e["idx"] + 1) for c in range(k)),
    )
    quad = sum(F.col("w")[a] * F.col("w")[b] * F.lit(hh[a][b]) for a in range(k) for b in range(k))
    total = joined.select((vv - 2 * cross + quad).alias("e")).agg(F.sum("e")).first()[0]
    return 0.5 * (total or 0.0)
