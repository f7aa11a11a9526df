"""Python workers import the package even when the driver runs from an unrelated folder."""

from __future__ import annotations

import subprocess
import sys
import tempfile
from pathlib import Path

REPO = Path(__file__).resolve().parents[1]

SCRIPT = f"""
import sys
sys.path.insert(0, {str(REPO)!r})
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
from cohortspark.operators.vectors import densify
from cohortspark.session import ship_library
df = spark.createDataFrame([([(1, 2.0)],)], "e array<struct<idx:int,value:double>>")
ship_library(spark)
print("DENSE", df.select(densify("e", 3).alias("d")).first()["d"])
print("WORKER", spark.sparkContext.parallelize([0]).map(lambda _: __import__("cohortspark.session").__name__).first())
spark.stop()
"""


def test_workers_import_the_shipped_package():
    elsewhere = tempfile.mkdtemp(prefix="elsewhere-")
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT], cwd=elsewhere, capture_output=True, text=True, timeout=600
    )
    assert "DENSE [0.0, 2.0, 0.0]" in done.stdout, done.stderr[-2000:]
    assert "WORKER cohortspark" in done.stdout, done.stderr[-2000:]
