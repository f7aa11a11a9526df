from __future__ import annotations

import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from cohortspark.operators import stats as st
from cohortspark.plans import biomarker as b

ORACLE_CASES = [
    (b.unpivot_study_forms, b.UNPIVOT_STUDY_FORMS_SQL),
    (b.merge_study_forms, b.MERGE_STUDY_FORMS_SQL),
    (b.clean_measurements, b.CLEAN_MEASUREMENTS_SQL),
    (b.diagnosis_labels, b.DIAGNOSIS_LABELS_SQL),
    (b.study_vocabulary, b.STUDY_VOCABULARY_SQL),
    (b.labeled_raw_features, b.LABELED_RAW_FEATURES_SQL),
    (b.scaled_study_features, b.SCALED_STUDY_FEATURES_SQL),
    (b.biomarker_samples, b.BIOMARKER_SAMPLES_SQL),
    (b.study_wide_features, b.STUDY_WIDE_FEATURES_SQL),
    (b.summary_by_label, b.SUMMARY_BY_LABEL_SQL),
    (b.boxplot_stats, b.BOXPLOT_STATS_SQL),
    (b.feature_pair_counts, b.FEATURE_PAIR_COUNTS_SQL),
    (b.rule_accuracy, b.RULE_ACCURACY_SQL),
    (b.composite_rule_vote, b.COMPOSITE_RULE_VOTE_SQL),
    (b.composite_rule_sum, b.COMPOSITE_RULE_SUM_SQL),
    (b.rule_classification_metrics, b.RULE_CLASSIFICATION_METRICS_SQL),
    (b.stratified_folds, b.STRATIFIED_FOLDS_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_duckdb_on_odd_rows(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)


@pytest.mark.parametrize("query,sql", ORACLE_CASES[7:11], ids=[q.__name__ for q, _ in ORACLE_CASES[7:11]])
def test_matches_duckdb_at_sf001(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


def test_unpivot_keeps_every_cell(spark, odd):
    motor = spark.read.parquet(f"{odd}/motor_exam.parquet").count()
    socio = spark.read.parquet(f"{odd}/socio_economics.parquet").count()
    assert b.unpivot_study_forms(spark, odd).count() == 35 * motor + 2 * socio


def test_quartiles_interpolate_linearly(spark):
    wide = spark.createDataFrame([(str(i), 1, float(v)) for i, v in enumerate([1, 2, 4, 9])], "patno string, label int, x double")
    row = st.summary_by_label(wide, ["patno", "label"], ["x"]).first()
    assert (row.q1, row.median, row.q3) == (1.75, 3.0, 5.25)


def test_rule_accuracy_counts_missing_as_wrong(spark):
    wide = spark.createDataFrame(
        [("a", 1, 2.0), ("b", 0, 0.0), ("c", 0, None), ("d", 0, 1.0)], "patno string, label int, x double"
    )
    assert st.rule_accuracy(wide, ["patno", "label"], ["x"]).first().accuracy == 0.5


def test_folds_are_balanced(spark, odd):
    folds = b.stratified_folds(spark, odd)
    sizes = folds.groupBy("label", "fold").count().collect()
    for label in {r.label for r in sizes}:
        counts = [r["count"] for r in sizes if r.label == label]
        assert max(counts) - min(counts) <= 1
    assert folds.where(F.col("fold").isNull()).count() == 0
