"""Connected components of a graph in a DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.sources.outputs import output_root, write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of its component for each node of the undirected ``edges`` (a, b): (node, root).

    Every round each node takes the smallest label among its neighbours and then the label of that label, so
    paths halve. Only counts reach the driver. Each round is written as a table in the shared folder; a
    checkpoint would keep the constraints that Spark infers, which double from round to round.
    """
    folder, turn = f"{output_root(edges.sparkSession)}/cohortspark/components/{uuid.uuid4().hex}", 0
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = write_table(both, f"{folder}/edges")
    labels = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("root"))
    labels = write_table(labels, f"{folder}/0")
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "root"), "b").groupBy("a").agg(F.min("root").alias("low"))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", F.col("root").alias("old"), F.least("root", "low").alias("new"))
        onward = labels.select(F.col("node").alias("new"), F.col("root").alias("next"))
        turn += 1
        moved = write_table(lower.join(onward, "new").select("node", "old", F.least("new", "next").alias("root")), f"{folder}/{turn}")
        labels = moved.select("node", "root")
        if moved.where(F.col("old") != F.col("root")).isEmpty():
            return labels
