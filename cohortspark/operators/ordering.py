"""Global running totals and positions without funnelling rows through one task.

An unpartitioned ``Window.orderBy`` moves every row into a single task. Here
the rows are range-partitioned on the order key instead, each range keeps its
own running totals, and a table with one row per range (so bounded by the
partition count, not the data) supplies the offsets. The range assignment is
checkpointed so the offsets and the rows always agree, even when a task is
recomputed after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.sources.outputs import output_root

_PART = "_range_part"


def _partition_count(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def running_totals(
    df: DataFrame,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    descending: bool = False,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over all rows up to and including this one in the order.

    Rows should have distinct order keys (group first); ties are summed in an
    arbitrary order. Value columns must be non-null numbers.
    """
    output_root(df.sparkSession)
    n = _partition_count(df, num_partitions)
    order = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    casts = {
        v: ("bigint" if isinstance(df.schema[v].dataType, integral) else "double") for v in value_cols
    }
    base = df.select(*[F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in df.columns])
    # Fix each row's range partition once; the offsets and the running sums both read these rows.
    ranged = base.repartitionByRange(n, *order).withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True)
    within = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum(v).over(within).alias(f"cum_{v}") for v in value_cols])
    totals = ranged.groupBy(_PART).agg(*[F.sum(v).alias(f"tot_{v}") for v in value_cols])
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PART, *[F.coalesce(F.sum(f"tot_{v}").over(before), F.lit(0)).alias(f"off_{v}") for v in value_cols]
    )
    # One row per range partition: a proven bound, so broadcasting it is safe.
    joined = local.join(F.broadcast(offsets), _PART)
    return joined.select(
        *df.columns, *[(F.col(f"cum_{v}") + F.col(f"off_{v}")).alias(f"cum_{v}") for v in value_cols]
    )


def positions(df: DataFrame, order_cols: Sequence[str], name: str = "pos", descending: bool = False) -> DataFrame:
    """Add ``name``: the 0-based position of each row in the global order of ``order_cols``."""
    ones = df.withColumn("_one", F.lit(1).cast("bigint"))
    ranked = running_totals(ones, order_cols, ["_one"], descending=descending)
    return ranked.select(*df.columns, (F.col("cum__one") - 1).cast("int").alias(name))


def dense_index(df: DataFrame, col: str, idx: str = "idx") -> DataFrame:
    """Number the distinct non-null values of ``col`` from 0 in ascending binary order: (idx, col)."""
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    return positions(distinct, [col], name=idx).select(idx, col)


def numbered_within(df: DataFrame, group: str, order_cols: Sequence[str], name: str = "seq") -> DataFrame:
    """Add ``name``: 1, 2, 3, ... for the rows of each ``group`` in the order of ``order_cols`` (nulls first).

    Rows are range-partitioned by group and order, so a group as large as the whole table spreads over the tasks. Each
    range numbers its own rows; a table with a row per range and group says how many of the group come before.
    """
    output_root(df.sparkSession)
    order = [group, *order_cols]
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id())
    ranged = ranged.withColumn(_PART, F.shiftright("_row", 33)).checkpoint(eager=True)
    parts = ranged.groupBy(group, _PART).agg(F.count("*").alias("_rows"), F.min("_row").alias("_first"))
    before = Window.partitionBy(group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(group, _PART, (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return ranged.join(starts, [group, _PART]).select(*df.columns, (F.col("_row") + F.col("_shift")).cast("int").alias(name))
