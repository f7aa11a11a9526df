"""Sparse sample text: 'label idx:value ...' lines with 0-based, ascending indices.

Values are printed with six decimals and explicit zeros are kept. Spark's own
``libsvm`` source rejects index 0, so lines are parsed with built-in string
and array functions instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_sample_text(samples: DataFrame, path: str, column: str = "sample", split: str | None = None) -> None:
    """Overwrite ``path`` with one text line per sample.

    With ``split`` the lines go to one sub-folder per split value
    (``split=train``, ``split=test``) in a single pass.
    """
    if split:
        samples.select(column, split).write.mode("overwrite").partitionBy(split).text(path)
    else:
        samples.select(column).write.mode("overwrite").text(path)


def write_svmlight(samples: DataFrame, path: str, label: str = "label", features: str = "features") -> None:
    """Write labelled idx-sorted (idx, value) arrays as sample text."""
    from cohortspark.functions.columns import sparse_text

    samples.select(sparse_text(F.col(label), F.col(features)).alias("sample")).write.mode("overwrite").text(path)


def parse_sample_lines(df: DataFrame, key: str, column: str = "sample") -> DataFrame:
    """One row per idx:value pair of each line: (key, label, idx, value). A bare label gives no row."""
    tokens = F.split(F.trim(F.col(column)), " +")
    pairs = df.select(
        key,
        tokens.getItem(0).cast("int").alias("label"),
        F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))).alias("_pairs"),
    )
    exploded = pairs.select(key, "label", F.explode("_pairs").alias("_pair"))
    parts = F.split(F.col("_pair"), ":")
    return exploded.select(
        key,
        "label",
        parts.getItem(0).cast("int").alias("idx"),
        parts.getItem(1).cast("double").alias("value"),
    )


def line_entries(column: str = "sample") -> Column:
    """The idx-sorted (idx, value) array of a sample line, empty for a bare label."""
    pairs = F.filter(F.split(F.trim(F.col(column)), " +"), lambda _, i: i > 0)
    return F.array_sort(F.transform(pairs, lambda p: F.struct(
        F.substring_index(p, ":", 1).cast("int").alias("idx"), F.substring_index(p, ":", -1).cast("double").alias("value")
    )))


def read_svmlight(spark: SparkSession, path: str, num_features: int | None = None, zero_based: bool = True) -> DataFrame:
    """Read sample text into (row_id, label, features array<struct<idx, value>>).

    Indices are shifted to 0-based when ``zero_based`` is false; pairs at or
    beyond ``num_features`` are rejected with an error so train and test
    files are read with one agreed width.
    """
    lines = spark.read.text(path).where(F.trim("value") != "").withColumn("row_id", F.monotonically_increasing_id())
    parsed = parse_sample_lines(lines, "row_id", column="value")
    if not zero_based:
        parsed = parsed.withColumn("idx", F.col("idx") - 1)
    if num_features is not None:
        parsed = parsed.withColumn(
            "idx",
            F.when(F.col("idx") < num_features, F.col("idx")).otherwise(
                F.raise_error(F.lit(f"feature index beyond width {num_features}"))
            ),
        )
    entries = parsed.groupBy("row_id").agg(
        F.array_sort(F.collect_list(F.struct("idx", "value"))).alias("features")
    )
    labels = lines.select("row_id", F.split(F.trim("value"), " +").getItem(0).cast("int").alias("label"))
    return labels.join(entries, "row_id", "left").select(
        "row_id", "label", F.coalesce("features", F.array().cast(entries.schema["features"].dataType)).alias("features")
    )
