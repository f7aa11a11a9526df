"""Session settings that operators on long texts need."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import SparkSession

from cohortspark.session import ship_library

# Rows and bytes handed to Python at a time. Spark's default of 10,000 rows suits narrow rows; with texts it fills memory.
BATCHES = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": ("10000", "2000"),
    "spark.sql.execution.arrow.maxBytesPerBatch": (None, "4m"),
}


def prepare(spark: SparkSession) -> None:
    """Ship the library to the executors, and bound the batches handed to Python where the session doesn't.

    The session keeps these settings: plans are run after the operator that made them has returned.
    """
    ship_library(spark)
    for setting, (default, bound) in BATCHES.items():
        if spark.conf.get(setting, None) in (None, default, "-1", str((1 << 63) - 1)):
            spark.conf.set(setting, bound)


def release_memory() -> None:
    """Give freed memory back to the system. Python workers outlive their tasks, and several share an executor's memory."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some systems have it
    if trim:
        trim(0)
