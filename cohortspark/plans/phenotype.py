"""Phenotyping workload: load clinical records and label type 2 diabetes cases and controls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortspark.functions import codes
from cohortspark.operators import clinical as cl
from cohortspark.operators import phenotype as ph
from cohortspark.operators.outcomes import lab_responses
from cohortspark.operators.outcomes import treatment_pathways as treatment_sequences
from cohortspark.sources.outputs import job_dir, write_table
from cohortspark.sources.tables import read_table


def medications(spark: SparkSession, root: str) -> DataFrame:
    return cl.clean_medications(read_table(spark, root, "medication_orders"))[0]


def labs(spark: SparkSession, root: str) -> DataFrame:
    return cl.clean_labs(read_table(spark, root, "lab_results"))[0]


def diagnoses(spark: SparkSession, root: str) -> DataFrame:
    return cl.encounter_diagnoses(read_table(spark, root, "encounters"), read_table(spark, root, "encounter_dx"))[0]


def load_clinical(spark: SparkSession, root: str, out_dir: str) -> dict[str, DataFrame]:
    """Read the three clinical inputs, write typed tables and rejected rows, return the typed tables."""
    meds, meds_bad = cl.clean_medications(read_table(spark, root, "medication_orders"))
    lab, lab_bad = cl.clean_labs(read_table(spark, root, "lab_results"))
    dx, enc_bad = cl.encounter_diagnoses(read_table(spark, root, "encounters"), read_table(spark, root, "encounter_dx"))
    write_table(meds_bad, f"{out_dir}/rejected/medication_orders")
    write_table(lab_bad, f"{out_dir}/rejected/lab_results")
    write_table(enc_bad, f"{out_dir}/rejected/encounters")
    return {
        "medications": write_table(meds, f"{out_dir}/medications"),
        "labs": write_table(lab, f"{out_dir}/labs"),
        "diagnoses": write_table(dx, f"{out_dir}/diagnoses"),
    }


def run_phenotype_labels(spark: SparkSession, root: str, out_dir: str, strict: bool = False) -> DataFrame:
    """The whole phenotyping job: typed inputs, rejected rows and the labels table, all written."""
    t = load_clinical(spark, root, out_dir)
    labels = ph.phenotype_labels(t["medications"], t["labs"], t["diagnoses"], strict=strict)
    return write_table(labels, f"{out_dir}/labels")


# ---------------------------------------------------------------- query functions (spark, root)


def clean_medication_orders(spark: SparkSession, root: str) -> DataFrame:
    """Typed medication orders; unreadable rows are written aside with a reason."""
    out = job_dir(spark, "clean_medication_orders", root)
    valid, rejected = cl.clean_medications(read_table(spark, root, "medication_orders"))
    write_table(rejected, f"{out}/rejected")
    return write_table(valid, f"{out}/medications")


def clean_lab_results(spark: SparkSession, root: str) -> DataFrame:
    """Typed numeric lab results; unreadable rows are written aside with a reason."""
    out = job_dir(spark, "clean_lab_results", root)
    valid, rejected = cl.clean_labs(read_table(spark, root, "lab_results"))
    write_table(rejected, f"{out}/rejected")
    return write_table(valid, f"{out}/labs")


def encounter_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    return diagnoses(spark, root)


def candidate_code_lists(spark: SparkSession, root: str) -> DataFrame:
    return cl.code_lists(read_table(spark, root, "candidate_codes"))


def abnormal_lab_flags(spark: SparkSession, root: str) -> DataFrame:
    return ph.abnormal_flags(labs(spark, root))


def first_drug_exposure(spark: SparkSession, root: str) -> DataFrame:
    return ph.first_exposure(medications(spark, root))


def phenotype_cases(spark: SparkSession, root: str) -> DataFrame:
    return ph.phenotype_cases(medications(spark, root), diagnoses(spark, root))


def phenotype_controls(spark: SparkSession, root: str) -> DataFrame:
    return ph.phenotype_controls(labs(spark, root), diagnoses(spark, root))


def phenotype_labels(spark: SparkSession, root: str) -> DataFrame:
    return run_phenotype_labels(spark, root, job_dir(spark, "phenotype_labels", root))


def phenotype_labels_strict(spark: SparkSession, root: str) -> DataFrame:
    return run_phenotype_labels(spark, root, job_dir(spark, "phenotype_labels_strict", root), strict=True)


def treatment_pathways(spark: SparkSession, root: str) -> DataFrame:
    """How many type 2 cases follow each sequence of type 2 medicines."""
    meds = medications(spark, root)
    return treatment_sequences(ph.phenotype_cases(meds, diagnoses(spark, root)), meds, codes.TYPE2_DRUGS)


def drug_lab_response(spark: SparkSession, root: str) -> DataFrame:
    """How lab values change once members start a medicine."""
    return lab_responses(medications(spark, root), labs(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _sql_list(values: list[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


_INSTANT = r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$'"
_NUMBER = r"'^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'"

CLINICAL_CTES = f"""
WITH meds AS (
  SELECT member_id, TRY_CAST(order_date AS TIMESTAMPTZ) AS order_ts, lower(drug_name) AS medicine
  FROM medication_orders
  WHERE regexp_matches(order_date, {_INSTANT}) AND TRY_CAST(order_date AS TIMESTAMPTZ) IS NOT NULL
    AND drug_name IS NOT NULL),
labs AS (
  SELECT member_id, TRY_CAST(date_resulted AS TIMESTAMPTZ) AS result_ts, result_name AS test_name,
         TRY_CAST(replace(numeric_result, ',', '') AS DOUBLE) AS value
  FROM lab_results
  WHERE regexp_matches(date_resulted, {_INSTANT}) AND TRY_CAST(date_resulted AS TIMESTAMPTZ) IS NOT NULL
    AND regexp_matches(replace(numeric_result, ',', ''), {_NUMBER})
    AND isfinite(TRY_CAST(replace(numeric_result, ',', '') AS DOUBLE))),
dx AS (
  SELECT e.member_id, TRY_CAST(e.encounter_datetime AS TIMESTAMPTZ) AS dx_ts, d.code
  FROM encounter_dx d JOIN encounters e ON d.encounter_id = e.encounter_id
  WHERE regexp_matches(e.encounter_datetime, {_INSTANT}) AND TRY_CAST(e.encounter_datetime AS TIMESTAMPTZ) IS NOT NULL),
flags AS (
  SELECT *, COALESCE((test_name IN ({_sql_list(codes.HBA1C_NAMES)}) AND value >= 6)
                     OR (test_name IN ({_sql_list(codes.GLUCOSE_NAMES)}) AND value >= 110), false) AS abnormal
  FROM labs),
firsts AS (
  SELECT member_id,
         min(CASE WHEN medicine IN ({_sql_list(codes.TYPE1_DRUGS)}) THEN order_ts END) AS first_t1,
         min(CASE WHEN medicine IN ({_sql_list(codes.TYPE2_DRUGS)}) THEN order_ts END) AS first_t2
  FROM meds
  WHERE medicine IN ({_sql_list(codes.TYPE1_DRUGS)}) OR medicine IN ({_sql_list(codes.TYPE2_DRUGS)})
  GROUP BY member_id),
cases AS (
  SELECT t.member_id,
         CASE WHEN f.first_t1 IS NULL THEN 'a' WHEN f.first_t2 IS NULL THEN 'b'
              WHEN f.first_t2 < f.first_t1 THEN 'c' END AS path
  FROM (SELECT DISTINCT member_id FROM dx WHERE code IN ({_sql_list(codes.TYPE2_DX)})) t
  LEFT JOIN firsts f ON t.member_id = f.member_id),
controls AS (
  SELECT DISTINCT member_id FROM flags WHERE contains(lower(test_name), 'glucose') AND NOT abnormal
  EXCEPT
  SELECT member_id FROM dx WHERE contains(code, '250.') OR code IN ({_sql_list(codes.DIABETES_RELATED_DX)})),
strict_flags AS (
  SELECT *, COALESCE((lower(test_name) IN ({_sql_list([n.lower() for n in codes.HBA1C_NAMES])}) AND value >= 6)
                     OR (lower(test_name) IN ({_sql_list([n.lower() for n in codes.GLUCOSE_NAMES])}) AND value >= 110), false) AS abnormal
  FROM labs),
strict_cases AS (
  SELECT * FROM cases WHERE path IS NOT NULL
    AND member_id NOT IN (SELECT member_id FROM dx WHERE code IN ({_sql_list(codes.TYPE1_DX)}))),
strict_controls AS (
  SELECT member_id FROM strict_flags GROUP BY member_id
  HAVING bool_or(contains(lower(test_name), 'glucose')) AND NOT bool_or(abnormal)
  EXCEPT
  SELECT member_id FROM dx WHERE contains(code, '250.') OR code IN ({_sql_list(codes.DIABETES_RELATED_DX)})),
patients AS (SELECT member_id FROM meds UNION SELECT member_id FROM labs UNION SELECT member_id FROM dx)
"""

CLEAN_MEDICATION_ORDERS_SQL = CLINICAL_CTES + "SELECT member_id, order_ts, medicine FROM meds"
CLEAN_LAB_RESULTS_SQL = CLINICAL_CTES + "SELECT member_id, result_ts, test_name, value FROM labs"
ENCOUNTER_DIAGNOSES_SQL = CLINICAL_CTES + "SELECT member_id, dx_ts, code FROM dx"
ABNORMAL_LAB_FLAGS_SQL = CLINICAL_CTES + "SELECT member_id, result_ts, test_name, value, abnormal FROM flags"
FIRST_DRUG_EXPOSURE_SQL = CLINICAL_CTES + "SELECT member_id, first_t1, first_t2, first_t2 < first_t1 AS t2_first FROM firsts"
PHENOTYPE_CASES_SQL = CLINICAL_CTES + "SELECT member_id, path FROM cases WHERE path IS NOT NULL"
PHENOTYPE_CONTROLS_SQL = CLINICAL_CTES + "SELECT member_id FROM controls"
PHENOTYPE_LABELS_SQL = CLINICAL_CTES + """
SELECT p.member_id, CAST(CASE WHEN c.member_id IS NOT NULL THEN 1 WHEN k.member_id IS NOT NULL THEN 2 ELSE 3 END AS INTEGER) AS label
FROM patients p
LEFT JOIN (SELECT member_id FROM cases WHERE path IS NOT NULL) c ON p.member_id = c.member_id
LEFT JOIN controls k ON p.member_id = k.member_id
"""
PHENOTYPE_LABELS_STRICT_SQL = CLINICAL_CTES + """
SELECT p.member_id, CAST(CASE WHEN c.member_id IS NOT NULL THEN 1 WHEN k.member_id IS NOT NULL THEN 2 ELSE 3 END AS INTEGER) AS label
FROM patients p
LEFT JOIN strict_cases c ON p.member_id = c.member_id
LEFT JOIN strict_controls k ON p.member_id = k.member_id
"""
CANDIDATE_CODE_LISTS_SQL = "SELECT DISTINCT list_name, lower(code) AS code FROM candidate_codes"

TREATMENT_PATHWAYS_SQL = CLINICAL_CTES + f"""
, started AS (SELECT member_id, medicine, min(order_ts) AS first FROM meds WHERE medicine IN ({_sql_list(codes.TYPE2_DRUGS)}) GROUP BY ALL),
followed AS (
  SELECT c.member_id, COALESCE(string_agg(s.medicine, ' > ' ORDER BY s.first, s.medicine), '') AS pathway, count(s.medicine) AS n
  FROM cases c LEFT JOIN started s ON c.member_id = s.member_id WHERE c.path IS NOT NULL GROUP BY c.member_id)
SELECT pathway, CAST(n AS INTEGER) AS medicines, count(*) AS patients FROM followed GROUP BY pathway, n
"""
DRUG_LAB_RESPONSE_SQL = CLINICAL_CTES + """
, started AS (SELECT member_id, medicine, min(order_ts) AS start FROM meds GROUP BY ALL),
results AS (SELECT member_id, lower(test_name) AS test, result_ts, avg(value) AS value FROM labs GROUP BY ALL),
sides AS (
  SELECT s.member_id, medicine, test, arg_max(value, result_ts) FILTER (result_ts <= start) AS b, arg_min(value, result_ts) FILTER (result_ts > start) AS a
  FROM started s JOIN results r ON s.member_id = r.member_id GROUP BY ALL)
SELECT medicine, test, count(*) AS members, avg(b) AS mean_before, avg(a) AS mean_after, round(avg(a - b), 6) AS mean_change
FROM sides WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY ALL
"""
