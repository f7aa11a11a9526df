from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_same, normalized

from cohortspark.operators import outcomes as oc
from cohortspark.operators.ensemble import member_predictions, score_calibration
from cohortspark.plans import biomarker, mortality, phenotype

CASES = [
    (mortality.survival_curve, mortality.SURVIVAL_CURVE_SQL),
    (mortality.code_mortality_association, mortality.CODE_MORTALITY_ASSOCIATION_SQL),
    (phenotype.treatment_pathways, phenotype.TREATMENT_PATHWAYS_SQL),
    (phenotype.drug_lab_response, phenotype.DRUG_LAB_RESPONSE_SQL),
    (biomarker.motor_progression, biomarker.MOTOR_PROGRESSION_SQL),
    (biomarker.pair_feature_counts_binned, biomarker.PAIR_FEATURE_COUNTS_BINNED_SQL),
    (biomarker.composite_rule_misclassified, biomarker.COMPOSITE_RULE_MISCLASSIFIED_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf001"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert_same(query(spark, root), root, sql)


def test_survival_by_hand(spark):
    day = lambda n: dt.date(2010, 1, 1) + dt.timedelta(n)
    # Patients 1 and 2 die on day 5, 3 is censored that day, 4 dies on day 9, 5 is censored later, 6 died before its first event.
    events = [(1, day(0)), (2, day(0)), (2, day(30)), (3, day(0)), (3, day(5)), (4, day(1)), (5, day(0)), (5, day(20)), (6, day(8)), (7, None)]
    deaths = [(1, day(5)), (2, day(5)), (2, day(5)), (4, day(10)), (6, day(2)), (8, day(3))]
    curve = oc.survival_curve(spark.createDataFrame(events, "patient_id long, time date"), spark.createDataFrame(deaths, "patient_id long, time date"))
    assert normalized(curve.collect()) == normalized([(5, 5, 2, 0.6), (9, 2, 1, 0.3)])


def test_trend_by_hand(spark):
    rows = [("a", "01/2010", 1, 3), ("a", "01/2011", 4, None), ("b", "02/2010", 1, 1), ("b", "02/2010", 3, 3), ("c", "13/2010", 1, 1), ("d", "02/2010", None, None), ("e", None, 1, 1)]
    got = oc.yearly_trend(spark.createDataFrame(rows, "patno string, month string, x int, y int"), "patno", "month", ["x", "y"])
    first = dt.date(2010, 1, 1)
    assert normalized(got.collect()) == normalized([("a", 2, first, dt.date(2011, 1, 1), 3.0, 2.0), ("b", 2, dt.date(2010, 2, 1), dt.date(2010, 2, 1), 2.0, None)])


def test_bands_hold_their_lower_edge_and_the_last_holds_one(spark):
    scores = [(0.0, 0), (0.1, 1), (0.3, 1), (0.7, 0), (0.7999999, 1), (1.0, 1), (0.95, 0)]
    got = score_calibration(spark.createDataFrame(scores, "score double, label int")).select("band", "patients", "deaths").collect()
    assert sorted(map(tuple, got)) == [(0, 1, 0), (1, 1, 1), (3, 1, 1), (7, 2, 1), (9, 2, 1)]


def test_a_member_without_weights_says_no(spark):
    samples = spark.createDataFrame([(1, 1, [(0, 1.0)]), (2, 0, [(1, 2.0)]), (3, 1, [])], "id long, label int, features array<struct<idx:int,value:double>>")
    weights = spark.createDataFrame([(1, 0, 0.5), (1, 1, -1.0)], "model_id int, idx int, weight double")
    got = member_predictions(samples, weights, "id", 2).select("model_id", "id", "prediction").collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1), (1, 2, 0), (1, 3, 0), (2, 1, 0), (2, 2, 0), (2, 3, 0)]


def test_lab_responses_never_group_pairs_of_medicines_and_results(spark):
    meds = spark.createDataFrame([(1, "a", dt.datetime(2020, 1, 2))], "member_id long, medicine string, order_ts timestamp")
    labs = spark.createDataFrame(
        [(1, "T", dt.datetime(2020, 1, d), v) for d, v in ((1, 1.0), (2, 2.0), (2, 4.0), (3, 5.0), (4, 9.0))],
        "member_id long, test_name string, result_ts timestamp, value double",
    )
    found = oc.lab_responses(meds, labs)
    assert [tuple(r) for r in found.collect()] == [("a", "t", 1, 3.0, 5.0, 2.0)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line.split("[", 1)[1].split("]")[0] for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not any("member_id" in g and "medicine" in g and "test" in g for g in grouped)
