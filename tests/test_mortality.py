from __future__ import annotations

import datetime as dt
import re

import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from cohortspark.operators import cohorts as co
from cohortspark.plans import mortality as m

ORACLE_CASES = [
    (m.index_dates, m.INDEX_DATES_SQL),
    (m.windowed_events, m.WINDOWED_EVENTS_SQL),
    (m.event_feature_counts, m.EVENT_FEATURE_COUNTS_SQL),
    (m.event_vocabulary, m.EVENT_VOCABULARY_SQL),
    (m.scaled_event_features, m.SCALED_EVENT_FEATURES_SQL),
    (m.mortality_samples, m.MORTALITY_SAMPLES_SQL),
    (m.mortality_samples_train_fitted, m.MORTALITY_SAMPLES_TRAIN_FITTED_SQL),
    (m.read_sparse_samples, m.READ_SPARSE_SAMPLES_SQL),
    (m.clean_event_log, m.CLEAN_EVENT_LOG_SQL),
    (m.alive_events, m.ALIVE_EVENTS_SQL),
    (m.dead_events, m.DEAD_EVENTS_SQL),
    (m.event_count_stats, m.EVENT_COUNT_STATS_SQL),
    (m.encounter_count_stats, m.ENCOUNTER_COUNT_STATS_SQL),
    (m.record_length_stats, m.RECORD_LENGTH_STATS_SQL),
    (m.top_event_codes, m.TOP_EVENT_CODES_SQL),
    (m.domain_activity, m.DOMAIN_ACTIVITY_SQL),
    (m.cohort_statistics_report, m.COHORT_STATISTICS_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_duckdb_on_odd_rows(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)


@pytest.mark.parametrize("query,sql", ORACLE_CASES[:6], ids=[q.__name__ for q, _ in ORACLE_CASES[:6]])
def test_matches_duckdb_at_sf001(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


def _events(spark, rows):
    return spark.createDataFrame(rows, "patient_id bigint, event_id string, event_description string, time date, value double")


def _outcomes(spark, rows):
    return spark.createDataFrame(rows, "patient_id bigint, time date, label int")


D = dt.date


def test_worked_window_and_samples(spark):
    events = _events(
        spark,
        [
            (1, "DIAG1", "d", D(2020, 1, 1), 1.0),
            (1, "DIAG1", "d", D(2020, 1, 31), 1.0),
            (1, "LAB1", "l", D(2020, 1, 31), None),
            (1, "DRUG1", "r", D(2020, 2, 1), 1.0),
            (2, "DIAG1", "d", D(2020, 6, 1), 1.0),
            (2, "LAB1", "l", D(2014, 12, 10), 5.0),
            (2, "LAB1", "l", D(2014, 12, 9), 7.0),
            (3, "DRUG1", "r", D(2020, 3, 1), 1.0),
        ],
    )
    outcomes = _outcomes(spark, [(1, D(2020, 3, 1), 1), (1, D(2020, 3, 1), 1)])
    samples = {r.patient_id: r.sample for r in m.mortality_samples_of(events, outcomes).collect()}
    assert samples == {1: "1 0:1.000000", 2: "0 0:0.500000 2:1.000000", 3: "0 1:1.000000"}
    idx = {r.patient_id: r.index_date for r in co.index_dates(events, outcomes).collect()}
    assert idx[1] == D(2020, 1, 31)
    summary = {r.cohort: r for r in co.cohort_summary(events, outcomes).collect()}
    assert (summary["alive"].events_mean, summary["alive"].length_median) == (2.0, 1000.5)
    assert (summary["dead"].events_max, summary["dead"].encounters_max, summary["dead"].length_max) == (4, 3, 31)


def test_alive_and_dead_partition_every_event(spark, odd):
    events = spark.read.parquet(f"{odd}/patient_events.parquet")
    outcomes = spark.read.parquet(f"{odd}/patient_mortality.parquet")
    alive = co.alive_events(events, outcomes).count()
    dead = co.dead_events(events, outcomes).count()
    assert alive + dead == events.count()


def test_approximate_median_is_close(spark, sf001):
    approx = {r.cohort: r for r in m.record_length_stats_approx(spark, sf001).collect()}
    lengths = co.record_lengths(
        spark.read.parquet(f"{sf001}/patient_events.parquet"), spark.read.parquet(f"{sf001}/patient_mortality.parquet")
    )
    for cohort, row in approx.items():
        values = sorted(r.days for r in lengths.where(F.col("cohort") == cohort).collect())
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == row.median_days]
        assert ranks and min(abs(r - n / 2) for r in ranks) <= 0.01 * n + 1


def test_sample_text_round_trips(spark, odd):
    parsed = m.read_sparse_samples(spark, odd)
    assert parsed.where(F.col("value") <= 0).count() == 0


def test_events_of_a_large_patient_spread_over_tasks(spark):
    events = spark.range(4000).select(
        F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(F.lit(1)).alias("patient_id"),
        F.concat(F.lit("LAB"), F.col("id") % 50).alias("event_id"),
        F.lit("a test").alias("event_description"),
        F.date_add(F.lit(dt.date(2020, 1, 1)), (F.col("id") % 300).cast("int")).alias("time"),
        F.lit(1.0).alias("value"),
    )
    outcomes = spark.createDataFrame([(1, dt.date(2021, 1, 1), 1)], "patient_id long, time date, label int")
    kept = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for joined in (co.dead_events(events, outcomes), co.windowed_events(events, outcomes)):
            large = joined.where("patient_id = 1").groupBy(F.spark_partition_id()).count().collect()
            assert sum(r["count"] for r in large) == 3600
            assert len(large) >= 4 and max(r["count"] for r in large) < 1800
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)


def test_samples_count_the_events_once(spark, odd):
    samples = m.mortality_samples_of(*m.event_inputs(spark, odd))
    assert not samples.inputFiles()  # all that is left to do reads the kept counts


def test_events_are_shuffled_once_for_the_counts(spark, odd):
    events, outcomes = m.event_inputs(spark, odd)
    kept = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        counted = co.windowed_counts(events, outcomes)
        plan = counted._jdf.queryExecution().executedPlan().toString()
        assert "Exchange hashpartitioning(patient_id" in plan and not re.search(r"Exchange hashpartitioning\([^)]*event_id", plan)
        again = m.event_counts(co.windowed_events(events, outcomes))
        rows = lambda df: sorted(map(tuple, df.select("patient_id", "event_id", "count").collect()))
        assert rows(counted) == rows(again)
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)


def test_scaled_features_shuffle_the_events_once(spark, tmp_path):
    # Made-up events: repeated rows, null codes, values and dates, a patient without events; in the end no events at all.
    rows = [(1, "A", "d", D(2020, 1, 1), 1.0)] * 4 + [(2, "A", None, D(2020, 1, 1), 0.0), (2, "B", "d", D(2020, 1, 2), 1.0), (2, None, "d", D(2020, 1, 3), 1.0)]
    rows += [(3, "B", "d", D(2020, 1, 1), None), (3, "C", "d", None, 1.0), (3, "", "d", D(2020, 1, 1), 1.0), (4, "Z", "d", D(2020, 1, 1), 1.0)]
    _outcomes(spark, [(4, D(2020, 1, 5), 1), (9, D(2020, 1, 5), 1)]).write.parquet(f"{tmp_path}/patient_mortality.parquet")
    _events(spark, rows).write.parquet(f"{tmp_path}/patient_events.parquet")
    scaled = m.scaled_event_features(spark, str(tmp_path))
    assert sorted(map(tuple, scaled.collect())) == [(1, 1, "A", 1.0), (2, 1, "A", 0.25), (2, 2, "B", 1.0), (3, 0, "", 1.0)]
    plan = scaled._jdf.queryExecution().executedPlan().toString()
    assert "patient_events" not in plan and "hashpartitioning" not in plan  # the counts lie ready, and the codes are few

    _events(spark, rows[:0]).write.mode("overwrite").parquet(f"{tmp_path}/patient_events.parquet")
    assert m.scaled_event_features(spark, str(tmp_path)).collect() == []
