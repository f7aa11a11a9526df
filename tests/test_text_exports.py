from __future__ import annotations

import datetime as dt
from pyspark.sql import functions as F

from cohortspark.operators.clinical import clinical_timeline


def test_a_large_patient_is_numbered_by_many_tasks(spark):
    at = dt.datetime(2010, 1, 1)
    labs = spark.range(20000).select(
        F.lit(7).cast("long").alias("member_id"), (F.lit(at) + F.make_dt_interval(mins=F.col("id").cast("int") % 5000)).alias("result_ts"),
        F.concat(F.lit("t"), F.col("id") % 3).alias("test_name"), (F.col("id") % 11).cast("double").alias("value"),
    )
    none = lambda ts, code: labs.where("member_id = 1").select("member_id", F.col("result_ts").alias(ts), F.col("test_name").alias(code))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else Spark joins such small tasks
    try:
        numbered = clinical_timeline(none("order_ts", "medicine"), labs, none("dx_ts", "code")).withColumn("task", F.spark_partition_id())
        rows = numbered.orderBy("seq").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r["seq"] for r in rows] == list(range(1, 20001)) and len({r["task"] for r in rows}) > 1
    keys = [(r["record_ts"], r["code"], r["value"]) for r in rows]
    assert keys == sorted(keys)
