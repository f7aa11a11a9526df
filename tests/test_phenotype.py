from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_same
from cohortspark.plans import phenotype as p

ORACLE_CASES = [
    (p.clean_medication_orders, p.CLEAN_MEDICATION_ORDERS_SQL),
    (p.clean_lab_results, p.CLEAN_LAB_RESULTS_SQL),
    (p.encounter_diagnoses, p.ENCOUNTER_DIAGNOSES_SQL),
    (p.candidate_code_lists, p.CANDIDATE_CODE_LISTS_SQL),
    (p.abnormal_lab_flags, p.ABNORMAL_LAB_FLAGS_SQL),
    (p.first_drug_exposure, p.FIRST_DRUG_EXPOSURE_SQL),
    (p.phenotype_cases, p.PHENOTYPE_CASES_SQL),
    (p.phenotype_controls, p.PHENOTYPE_CONTROLS_SQL),
    (p.phenotype_labels, p.PHENOTYPE_LABELS_SQL),
    (p.phenotype_labels_strict, p.PHENOTYPE_LABELS_STRICT_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_duckdb_on_odd_rows(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)


@pytest.mark.parametrize("query,sql", ORACLE_CASES[-2:], ids=[q.__name__ for q, _ in ORACLE_CASES[-2:]])
def test_matches_duckdb_at_sf001(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


def _ts(day: int) -> dt.datetime:
    return dt.datetime(2010, 1, day, 12, 0, 0)


# Each case: diagnoses, drugs (name, day), labs (name, value), default label, strict label.
TRUTH_TABLE = [
    (["250.00"], [], [], 1, 1),
    (["250.00"], [("Lantus", 1)], [], 1, 1),
    (["250.00"], [("metformin", 1), ("lantus", 2)], [], 1, 1),
    (["250.00"], [("metformin", 1), ("lantus", 1)], [], 3, 3),
    (["250.00", "250.01"], [], [], 1, 3),
    ([], [], [("Glucose", 100.0)], 2, 2),
    ([], [], [("Glucose", 110.0)], 3, 3),
    ([], [], [("Glucose", 100.0), ("Glucose", 110.0)], 2, 3),
    ([], [], [("GLUCOSE", 200.0)], 2, 3),
    ([], [], [("Glucose", 100.0), ("hba1c", 7.0)], 2, 3),
    (["790.21"], [], [("Glucose", 100.0)], 3, 3),
    ([], [("aspirin", 1)], [], 3, 3),
]


def test_every_patient_gets_one_label(spark, odd):
    labels = p.phenotype_labels(spark, odd)
    assert labels.count() == labels.select("member_id").distinct().count()
