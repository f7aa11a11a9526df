"""Mortality workload: cohort statistics and the event-count feature job.

Raw events and outcomes become one labelled sparse sample per patient:
index date → 2,000-day observation window → counts per (patient, code) →
vocabulary → max scaling → sample text → keyed train/test split. The whole
job writes every stage to its output folder, so a rerun replaces them and
each stage reads the stored result of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.columns import keyed_uniform, split_label
from cohortspark.operators import cohorts as co
from cohortspark.operators import outcomes as oc
from cohortspark.operators.features import (
    assemble_sparse,
    build_vocabulary,
    count_features,
    encode_features,
    feature_max,
    max_scale,
)
from cohortspark.functions.columns import sparse_text
from cohortspark.sources.outputs import job_dir, output_root, write_table
from cohortspark.sources.svmlight import parse_sample_lines, write_sample_text
from cohortspark.sources.tables import read_table

SEED = 6505


def event_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "patient_events"), read_table(spark, root, "patient_mortality")


def _split(key: str) -> F.Column:
    return split_label(keyed_uniform(SEED, key))


# ---------------------------------------------------------------- lazy building blocks


def event_counts(windowed: DataFrame) -> DataFrame:
    """Windowed rows per (patient, code): (patient_id, event_id, count)."""
    return count_features(windowed, "patient_id", "event_id")


def scaled_triples(counts: DataFrame, vocab: DataFrame, maxima: DataFrame | None = None) -> DataFrame:
    """(patient_id, idx, event_id, value): counts over each code's largest count, indexed by ``vocab``."""
    encoded = encode_features(counts, vocab, "event_id")
    if maxima is None:
        maxima = feature_max(counts, "event_id", "count")
    scaled = max_scale(encoded, "event_id", "count", maxima=maxima)
    return scaled.select("patient_id", F.col("idx").cast("int"), "event_id", F.col("count").alias("value"))


def labelled_samples(scaled: DataFrame, labels: DataFrame) -> DataFrame:
    """One sample line per labelled patient; a patient without features gets the bare label."""
    assembled = assemble_sparse(scaled, "patient_id")
    return labels.join(assembled, "patient_id", "left").select(
        "patient_id",
        "label",
        sparse_text(F.col("label"), F.coalesce(F.col("features"), F.array().cast(assembled.schema["features"].dataType))).alias("sample"),
    )


def mortality_samples_of(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The mortality feature job without stored stages: (patient_id, label, sample, split).

    Events are windowed and counted once. The counts are kept, as the vocabulary, the largest counts, the labels and the
    samples all come from them: every patient in the window has a count.
    """
    output_root(events.sparkSession)
    kept = co.windowed_counts(events, outcomes).checkpoint()
    counts = kept.drop("label")
    vocab = build_vocabulary(counts, "event_id")
    labels = kept.select("patient_id", "label").distinct()
    return labelled_samples(scaled_triples(counts, vocab), labels).withColumn("split", _split("patient_id"))


# ---------------------------------------------------------------- whole jobs (write every stage)


def run_mortality_features(events: DataFrame, outcomes: DataFrame, out_dir: str, train_fitted: bool = False) -> dict[str, DataFrame]:
    """Run the mortality feature job, writing each stage under ``out_dir``.

    With ``train_fitted`` the vocabulary and the scaling maxima come from
    training patients only, so nothing about test patients leaks into them.
    Returns the stored stage tables by name.
    """
    index = co.index_dates(events, outcomes)
    indexed = write_table(co.indexed_events(events, index), f"{out_dir}/indexed_events")
    windowed = write_table(co.observation_window(indexed), f"{out_dir}/windowed_events")
    counts = event_counts(windowed).withColumn("split", _split("patient_id"))
    counts = write_table(counts, f"{out_dir}/count_triples")
    fit_rows = counts.where(F.col("split") == "train") if train_fitted else counts
    vocab = write_table(build_vocabulary(fit_rows, "event_id"), f"{out_dir}/vocabulary")
    maxima = feature_max(fit_rows, "event_id", "count")
    scaled = write_table(scaled_triples(counts, vocab, maxima), f"{out_dir}/scaled_triples")
    labels = windowed.select("patient_id", "label").distinct()
    samples = labelled_samples(scaled, labels).withColumn("split", _split("patient_id"))
    samples = write_table(samples, f"{out_dir}/samples_table")
    # Sample text, one folder per split: samples/split=train and samples/split=test.
    write_sample_text(samples, f"{out_dir}/samples", split="split")
    return {
        "indexed_events": indexed,
        "windowed_events": windowed,
        "count_triples": counts,
        "vocabulary": vocab,
        "scaled_triples": scaled,
        "samples": samples,
    }


def run_cohort_statistics(events: DataFrame, outcomes: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Cohort statistics job: the per-cohort summary table and the top codes per cohort and domain."""
    top = write_table(co.top_codes(events, outcomes), f"{out_dir}/top_codes")
    summary = write_table(co.cohort_summary(events, outcomes), f"{out_dir}/summary")
    return {"summary": summary, "top_codes": top}


def run_clean_events(raw: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Typed event table plus the rejected rows with their reason."""
    events, rejected = co.clean_events(raw)
    return {
        "events": write_table(events, f"{out_dir}/events"),
        "rejected": write_table(rejected, f"{out_dir}/rejected"),
    }


# ---------------------------------------------------------------- query functions (spark, root)


def clean_event_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed, valid event rows; invalid rows are written aside with a reason."""
    raw = read_table(spark, root, "patient_events")
    return run_clean_events(raw, job_dir(spark, "clean_event_log", root))["events"]


def alive_events(spark: SparkSession, root: str) -> DataFrame:
    return co.alive_events(*event_inputs(spark, root))


def dead_events(spark: SparkSession, root: str) -> DataFrame:
    return co.dead_events(*event_inputs(spark, root))


def event_count_stats(spark: SparkSession, root: str) -> DataFrame:
    return co.event_count_stats(*event_inputs(spark, root))


def encounter_count_stats(spark: SparkSession, root: str) -> DataFrame:
    return co.encounter_count_stats(*event_inputs(spark, root))


def record_length_stats(spark: SparkSession, root: str) -> DataFrame:
    return co.record_length_stats(*event_inputs(spark, root))


def record_length_stats_approx(spark: SparkSession, root: str) -> DataFrame:
    return co.record_length_stats(*event_inputs(spark, root), approximate=True)


def top_event_codes(spark: SparkSession, root: str) -> DataFrame:
    return co.top_codes(*event_inputs(spark, root))


def domain_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort and code domain: how many patients have such events, how many rows and distinct codes."""
    return co.domain_activity(*event_inputs(spark, root))


def cohort_statistics_report(spark: SparkSession, root: str) -> DataFrame:
    """Summary row per cohort; the top-codes table is written beside it."""
    return run_cohort_statistics(*event_inputs(spark, root), job_dir(spark, "cohort_statistics", root))["summary"]


def index_dates(spark: SparkSession, root: str) -> DataFrame:
    return co.index_dates(*event_inputs(spark, root))


def windowed_events(spark: SparkSession, root: str) -> DataFrame:
    return co.windowed_events(*event_inputs(spark, root))


def event_feature_counts(spark: SparkSession, root: str) -> DataFrame:
    counts = co.windowed_counts(*event_inputs(spark, root)).drop("label")
    return counts.select("patient_id", "event_id", F.col("count").alias("events"))


def event_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    counts = co.windowed_counts(*event_inputs(spark, root)).drop("label")
    return build_vocabulary(counts, "event_id")


def scaled_event_features(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's count of a code, divided by the code's largest count.

    The counts are kept, as the vocabulary, the largest counts and the result need them. The tables with a row for each
    code are stored, so Spark knows their size and shuffles the counts for the joins only where there are many codes.
    """
    out = job_dir(spark, "scaled_event_features", root)
    counts = co.windowed_counts(*event_inputs(spark, root)).drop("label").checkpoint()
    vocab = write_table(build_vocabulary(counts, "event_id"), f"{out}/vocabulary")
    maxima = write_table(feature_max(counts, "event_id", "count"), f"{out}/largest_counts")
    return scaled_triples(counts, vocab, maxima)


def mortality_samples(spark: SparkSession, root: str) -> DataFrame:
    """The whole feature job; stages and sample text folders are written under the job folder."""
    out = run_mortality_features(*event_inputs(spark, root), job_dir(spark, "mortality_samples", root))
    return out["samples"]


def mortality_samples_train_fitted(spark: SparkSession, root: str) -> DataFrame:
    out = run_mortality_features(
        *event_inputs(spark, root), job_dir(spark, "mortality_samples_train_fitted", root), train_fitted=True
    )
    return out["samples"].select("patient_id", "label", "split", "sample")


def read_sparse_samples(spark: SparkSession, root: str) -> DataFrame:
    """Sample lines parsed back into (patient_id, label, idx, value) rows."""
    return parse_sample_lines(mortality_samples_of(*event_inputs(spark, root)), "patient_id")


def survival_curve(spark: SparkSession, root: str) -> DataFrame:
    return oc.survival_curve(*event_inputs(spark, root))


def code_mortality_association(spark: SparkSession, root: str) -> DataFrame:
    """How having a code inside the observation window goes with death."""
    events, outcomes = event_inputs(spark, root)
    return oc.code_associations(co.windowed_counts(events, outcomes).drop("label"), outcomes)


# ---------------------------------------------------------------- reference SQL (DuckDB)

WINDOW_CTES = """
WITH outc AS (SELECT patient_id, min(time) AS death_date FROM patient_mortality GROUP BY patient_id),
idx AS (
  SELECT e.patient_id, CAST(CASE WHEN o.patient_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS label,
         COALESCE(o.death_date - 30, e.last_date) AS index_date
  FROM (SELECT patient_id, max(time) AS last_date FROM patient_events GROUP BY patient_id) e
  LEFT JOIN outc o ON e.patient_id = o.patient_id),
win AS (
  SELECT ev.patient_id, ev.event_id, ev.value, i.label,
         CAST(i.index_date - ev.time AS INTEGER) AS days_before_index
  FROM patient_events ev JOIN idx i ON ev.patient_id = i.patient_id
  WHERE ev.event_id IS NOT NULL AND ev.value IS NOT NULL AND (i.index_date - ev.time) BETWEEN 0 AND 2000),
cnt AS (SELECT patient_id, event_id, count(*) AS events FROM win GROUP BY patient_id, event_id),
voc AS (SELECT CAST(row_number() OVER (ORDER BY event_id) - 1 AS INTEGER) AS idx, event_id
        FROM (SELECT DISTINCT event_id FROM cnt)),
mx AS (SELECT event_id, max(events) AS m FROM cnt GROUP BY event_id),
scaled AS (SELECT c.patient_id, v.idx, c.event_id, c.events / mx.m AS value
           FROM cnt c JOIN voc v ON c.event_id = v.event_id JOIN mx ON c.event_id = mx.event_id),
labels AS (SELECT DISTINCT patient_id, label FROM win),
samples AS (
  SELECT l.patient_id, l.label,
         CAST(l.label AS VARCHAR) || COALESCE(string_agg(' ' || CAST(s.idx AS VARCHAR) || ':' || printf('%.6f', round(s.value, 6)), '' ORDER BY s.idx), '') AS sample,
         CASE WHEN CAST(('0x' || substr(md5('6505:' || CAST(l.patient_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296 <= 0.2
              THEN 'test' ELSE 'train' END AS split
  FROM labels l LEFT JOIN scaled s ON l.patient_id = s.patient_id
  GROUP BY l.patient_id, l.label)
"""

INDEX_DATES_SQL = WINDOW_CTES + "SELECT patient_id, label, index_date FROM idx"

WINDOWED_EVENTS_SQL = WINDOW_CTES + "SELECT patient_id, event_id, value, label, days_before_index FROM win"

EVENT_FEATURE_COUNTS_SQL = WINDOW_CTES + "SELECT patient_id, event_id, events FROM cnt"

EVENT_VOCABULARY_SQL = WINDOW_CTES + "SELECT idx, event_id FROM voc"

SCALED_EVENT_FEATURES_SQL = WINDOW_CTES + "SELECT patient_id, idx, event_id, value FROM scaled"

MORTALITY_SAMPLES_SQL = WINDOW_CTES + "SELECT patient_id, label, sample, split FROM samples"

READ_SPARSE_SAMPLES_SQL = WINDOW_CTES + """
SELECT s.patient_id, l.label, s.idx, round(s.value, 6) AS value
FROM scaled s JOIN labels l ON s.patient_id = l.patient_id
"""

MORTALITY_SAMPLES_TRAIN_FITTED_SQL = WINDOW_CTES.replace("samples AS (", "samples_unused AS (") + """,
sp AS (SELECT patient_id, CASE WHEN CAST(('0x' || substr(md5('6505:' || CAST(patient_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296 <= 0.2
                               THEN 'test' ELSE 'train' END AS split FROM labels),
tr AS (SELECT c.* FROM cnt c JOIN sp ON c.patient_id = sp.patient_id WHERE sp.split = 'train'),
tvoc AS (SELECT CAST(row_number() OVER (ORDER BY event_id) - 1 AS INTEGER) AS idx, event_id
         FROM (SELECT DISTINCT event_id FROM tr)),
tmx AS (SELECT event_id, max(events) AS m FROM tr GROUP BY event_id),
tscaled AS (SELECT c.patient_id, v.idx, c.events / tmx.m AS value
            FROM cnt c JOIN tvoc v ON c.event_id = v.event_id JOIN tmx ON c.event_id = tmx.event_id)
SELECT l.patient_id, l.label, sp.split,
       CAST(l.label AS VARCHAR) || COALESCE(string_agg(' ' || CAST(s.idx AS VARCHAR) || ':' || printf('%.6f', round(s.value, 6)), '' ORDER BY s.idx), '') AS sample
FROM labels l JOIN sp ON l.patient_id = sp.patient_id LEFT JOIN tscaled s ON l.patient_id = s.patient_id
GROUP BY l.patient_id, l.label, sp.split
"""

CLEAN_EVENT_LOG_SQL = """
SELECT patient_id, event_id,
       CASE WHEN starts_with(event_id, 'DIAG') THEN 'DIAG' WHEN starts_with(event_id, 'LAB') THEN 'LAB' ELSE 'DRUG' END AS domain,
       event_description, time AS event_date, value
FROM patient_events
WHERE event_id IS NOT NULL AND time IS NOT NULL
  AND (starts_with(event_id, 'DIAG') OR starts_with(event_id, 'LAB') OR starts_with(event_id, 'DRUG'))
"""

ALIVE_EVENTS_SQL = """
SELECT patient_id, event_id, event_description, time AS event_date, value
FROM patient_events e
WHERE NOT EXISTS (SELECT 1 FROM patient_mortality m WHERE m.patient_id = e.patient_id)
"""

DEAD_EVENTS_SQL = """
SELECT e.patient_id, e.event_id, e.event_description, e.time AS event_date, e.value, o.death_date
FROM patient_events e JOIN (SELECT patient_id, min(time) AS death_date FROM patient_mortality GROUP BY patient_id) o
  ON e.patient_id = o.patient_id
"""

_PER_PATIENT = """
WITH pp AS (
  SELECT e.patient_id,
         CASE WHEN EXISTS (SELECT 1 FROM patient_mortality m WHERE m.patient_id = e.patient_id) THEN 'dead' ELSE 'alive' END AS cohort,
         count(e.event_id) AS events, count(DISTINCT e.time) AS encounters,
         CAST(max(e.time) - min(e.time) AS INTEGER) AS length
  FROM patient_events e GROUP BY e.patient_id)
"""

EVENT_COUNT_STATS_SQL = _PER_PATIENT + """
SELECT cohort, count(*) AS patients, avg(events) AS avg_events, min(events) AS min_events, max(events) AS max_events
FROM pp GROUP BY cohort
"""

ENCOUNTER_COUNT_STATS_SQL = _PER_PATIENT + """
SELECT cohort, count(*) AS patients, avg(encounters) AS avg_encounters,
       min(encounters) AS min_encounters, max(encounters) AS max_encounters
FROM pp GROUP BY cohort
"""

RECORD_LENGTH_STATS_SQL = _PER_PATIENT + """
SELECT cohort, count(*) AS patients, avg(length) AS avg_days, CAST(median(length) AS DOUBLE) AS median_days,
       min(length) AS min_days, max(length) AS max_days
FROM pp WHERE length IS NOT NULL GROUP BY cohort
"""

COHORT_STATISTICS_REPORT_SQL = _PER_PATIENT + """
SELECT cohort, count(*) AS patients,
       avg(events) AS events_mean, min(events) AS events_min, max(events) AS events_max,
       avg(encounters) AS encounters_mean, min(encounters) AS encounters_min, max(encounters) AS encounters_max,
       avg(length) AS length_mean, CAST(median(length) AS DOUBLE) AS length_median,
       min(length) AS length_min, max(length) AS length_max
FROM pp GROUP BY cohort
"""

DOMAIN_ACTIVITY_SQL = """
WITH c AS (
  SELECT e.patient_id, e.event_id,
         CASE WHEN EXISTS (SELECT 1 FROM patient_mortality m WHERE m.patient_id = e.patient_id) THEN 'dead' ELSE 'alive' END AS cohort,
         CASE WHEN starts_with(e.event_id, 'DIAG') THEN 'DIAG' WHEN starts_with(e.event_id, 'LAB') THEN 'LAB'
              WHEN starts_with(e.event_id, 'DRUG') THEN 'DRUG' END AS domain
  FROM patient_events e WHERE e.event_id IS NOT NULL)
SELECT cohort, domain, count(DISTINCT patient_id) AS patients, count(*) AS events, count(DISTINCT event_id) AS codes,
       count(*) / count(DISTINCT patient_id) AS events_per_patient
FROM c WHERE domain IS NOT NULL GROUP BY cohort, domain
"""

TOP_EVENT_CODES_SQL = """
WITH c AS (
  SELECT CASE WHEN EXISTS (SELECT 1 FROM patient_mortality m WHERE m.patient_id = e.patient_id) THEN 'dead' ELSE 'alive' END AS cohort,
         CASE WHEN starts_with(e.event_id, 'DIAG') THEN 'DIAG' WHEN starts_with(e.event_id, 'LAB') THEN 'LAB'
              WHEN starts_with(e.event_id, 'DRUG') THEN 'DRUG' END AS domain,
         e.event_id
  FROM patient_events e WHERE e.event_id IS NOT NULL),
g AS (SELECT cohort, domain, event_id, count(*) AS events FROM c WHERE domain IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY cohort, domain ORDER BY events DESC, event_id) AS INTEGER) AS rank FROM g)
SELECT cohort, domain, rank, event_id, events FROM r WHERE rank <= 5
"""

SURVIVAL_CURVE_SQL = """
WITH spans AS (
  SELECT e.patient_id, min(e.time) AS start, max(e.time) AS last, min(m.time) AS death
  FROM patient_events e LEFT JOIN patient_mortality m ON e.patient_id = m.patient_id WHERE e.time IS NOT NULL GROUP BY e.patient_id),
followed AS (SELECT CAST(COALESCE(death, last) - start AS INTEGER) AS days, death IS NOT NULL AS died FROM spans WHERE death IS NULL OR death >= start),
steps AS (
  SELECT d.days, (SELECT count(*) FROM followed f WHERE f.days >= d.days) AS at_risk, d.deaths
  FROM (SELECT days, count(*) AS deaths FROM followed WHERE died GROUP BY days) d)
SELECT days, at_risk, deaths, product(1 - deaths / at_risk) OVER (ORDER BY days) AS survival FROM steps
"""

CODE_MORTALITY_ASSOCIATION_SQL = WINDOW_CTES + """,
people AS (SELECT DISTINCT c.patient_id, m.patient_id IS NOT NULL AS died FROM cnt c LEFT JOIN patient_mortality m ON c.patient_id = m.patient_id),
t AS (
  SELECT v.event_id, count(*) FILTER (died AND c.events IS NOT NULL) AS a, count(*) FILTER (died AND c.events IS NULL) AS b,
         count(*) FILTER (NOT died AND c.events IS NOT NULL) AS c, count(*) FILTER (NOT died AND c.events IS NULL) AS d
  FROM (SELECT DISTINCT event_id FROM cnt) v CROSS JOIN people p
  LEFT JOIN cnt c ON c.event_id = v.event_id AND c.patient_id = p.patient_id GROUP BY v.event_id)
SELECT event_id, a AS dead_with, b AS dead_without, c AS alive_with, d AS alive_without,
       CASE WHEN b * c > 0 THEN CAST(a AS DOUBLE) * d / (CAST(b AS DOUBLE) * c) END AS odds_ratio,
       CASE WHEN (a + b) * (c + d) * (a + c) * (b + d) > 0
            THEN (a + b + c + d) * (CAST(a AS DOUBLE) * d - CAST(b AS DOUBLE) * c) ** 2 / (CAST(a + b AS DOUBLE) * (c + d) * (a + c) * (b + d)) END AS chi_square
FROM t
"""
