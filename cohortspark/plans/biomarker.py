"""Biomarker study workload: exam forms and specimens to labelled, scaled study samples.

Forms are unpivoted into long rows, paired with each patient's specimen
diagnoses and stacked with the numeric specimen results. Means per
(patient, test) are indexed by a sorted vocabulary, scaled by each
feature's largest mean and written as labelled sparse samples with a keyed
train/test split. The wide table of nine chosen exam features feeds the
descriptive statistics and the one-feature rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.codes import CHOSEN_STUDY_FEATURES, SUM_RULE_FEATURES, VOTE_RULE_FEATURES
from cohortspark.functions.columns import keyed_uniform, sparse_text, split_label
from cohortspark.operators import reshape as rs
from cohortspark.operators import stats as st
from cohortspark.operators.features import assemble_sparse, build_vocabulary, max_scale, mean_features
from cohortspark.operators.metrics import metrics_with_total
from cohortspark.operators.outcomes import yearly_trend
from cohortspark.operators.sampling import stratified_folds as assign_folds
from cohortspark.sources.outputs import job_dir, write_table
from cohortspark.sources.svmlight import write_sample_text
from cohortspark.sources.tables import MOTOR_ITEMS, read_table
from cohortspark.sources.text import write_delimited

SEED = 6505
MOTOR_RATINGS = MOTOR_ITEMS[: MOTOR_ITEMS.index("np3rtcon") + 1]
WIDE_FEATURES = [f.lower() for f in CHOSEN_STUDY_FEATURES]


def _split(key: str) -> F.Column:
    return split_label(keyed_uniform(SEED, key))


def study_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in ("motor_exam", "socio_economics", "biospecimens")}


def study_measurements(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(merged form rows, all measurements) from the raw study tables."""
    t = study_inputs(spark, root)
    merged = rs.merge_forms(rs.form_rows(t["motor_exam"], t["socio_economics"]), t["biospecimens"])
    return merged, rs.measurements(t["biospecimens"], merged)


def feature_tables(meas: DataFrame) -> dict[str, DataFrame]:
    """Vocabulary, labels, labelled raw means and scaled means of the measurements (lazy)."""
    vocab = build_vocabulary(meas, "testname")
    labels = rs.diagnosis_labels(meas)
    means = mean_features(meas, "patno", "testname", "value")
    raw = means.join(vocab, "testname").join(labels, "patno").select(
        "patno", F.col("idx").cast("int"), "testname", F.col("mean").alias("value"), "label"
    )
    scaled = (
        max_scale(means, "testname", "mean")
        .join(vocab, "testname")
        .select("patno", F.col("idx").cast("int"), F.col("mean").alias("value"))
    )
    return {"vocabulary": vocab, "labels": labels, "raw": raw, "scaled": scaled}


def samples_of(scaled: DataFrame, labels: DataFrame) -> DataFrame:
    """One labelled sample per (patno, label) with a scaled feature, with its split."""
    assembled = assemble_sparse(scaled, "patno")
    return (
        assembled.join(labels, "patno", "inner")
        .select("patno", "label", sparse_text(F.col("label"), F.col("features")).alias("sample"))
        .withColumn("split", _split("patno"))
    )


def run_biomarker_features(spark: SparkSession, root: str, out_dir: str) -> dict[str, DataFrame]:
    """The whole study feature job; every stage is written under ``out_dir``."""
    _, meas = study_measurements(spark, root)
    meas = write_table(meas, f"{out_dir}/measurements")
    lazy = feature_tables(meas)
    vocab = write_table(lazy["vocabulary"], f"{out_dir}/vocabulary")
    raw = write_table(lazy["raw"], f"{out_dir}/labeled_raw_features")
    scaled = write_table(lazy["scaled"], f"{out_dir}/scaled_features")
    samples = write_table(samples_of(scaled, lazy["labels"]), f"{out_dir}/samples_table")
    # Sample text, one folder per split: samples/split=train and samples/split=test.
    write_sample_text(samples, f"{out_dir}/samples", split="split")
    return {"vocabulary": vocab, "raw": raw, "scaled": scaled, "samples": samples}


def lazy_samples(spark: SparkSession, root: str) -> DataFrame:
    _, meas = study_measurements(spark, root)
    t = feature_tables(meas)
    return samples_of(t["scaled"], t["labels"])


def wide_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per labelled patient with the nine chosen exam features as columns."""
    _, meas = study_measurements(spark, root)
    raw = feature_tables(meas)["raw"]
    return rs.pivot_features(raw, ["patno", "label"], "testname", "value", CHOSEN_STUDY_FEATURES)


# ---------------------------------------------------------------- query functions (spark, root)


def unpivot_study_forms(spark: SparkSession, root: str) -> DataFrame:
    t = study_inputs(spark, root)
    return rs.form_rows(t["motor_exam"], t["socio_economics"])


def merge_study_forms(spark: SparkSession, root: str) -> DataFrame:
    """Merged long biomarker rows; also exported as comma-separated text without header."""
    merged, _ = study_measurements(spark, root)
    out = job_dir(spark, "merge_study_forms", root)
    stored = write_table(merged, f"{out}/merged")
    write_delimited(stored, f"{out}/export", sep=",")
    return stored


def clean_measurements(spark: SparkSession, root: str) -> DataFrame:
    return rs.clean_measurements(read_table(spark, root, "biospecimens"))


def diagnosis_labels(spark: SparkSession, root: str) -> DataFrame:
    return rs.diagnosis_labels(study_measurements(spark, root)[1])


def study_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return build_vocabulary(study_measurements(spark, root)[1], "testname")


def labeled_raw_features(spark: SparkSession, root: str) -> DataFrame:
    return feature_tables(study_measurements(spark, root)[1])["raw"]


def scaled_study_features(spark: SparkSession, root: str) -> DataFrame:
    return feature_tables(study_measurements(spark, root)[1])["scaled"]


def biomarker_samples(spark: SparkSession, root: str) -> DataFrame:
    return run_biomarker_features(spark, root, job_dir(spark, "biomarker_samples", root))["samples"]


def study_wide_features(spark: SparkSession, root: str) -> DataFrame:
    return wide_features(spark, root)


def summary_by_label(spark: SparkSession, root: str) -> DataFrame:
    return st.summary_by_label(wide_features(spark, root), ["patno", "label"], WIDE_FEATURES)


def summary_by_label_approx(spark: SparkSession, root: str) -> DataFrame:
    return st.summary_by_label(wide_features(spark, root), ["patno", "label"], WIDE_FEATURES, approximate=True)


def boxplot_stats(spark: SparkSession, root: str) -> DataFrame:
    return st.boxplot_stats(wide_features(spark, root), ["patno", "label"], WIDE_FEATURES)


def feature_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    return st.feature_pair_counts(wide_features(spark, root), "nhy", "np3ftapl")


def rule_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return st.rule_accuracy(wide_features(spark, root), ["patno", "label"], WIDE_FEATURES)


def _composite(spark: SparkSession, root: str, name: str, features: list[str], mode: str, cut: float) -> DataFrame:
    scored = st.composite_rule(wide_features(spark, root), ["patno"], features, mode, cut)
    out = job_dir(spark, name, root)
    stored = write_table(scored, f"{out}/rows")
    write_table(st.rule_table_accuracy(stored), f"{out}/accuracy")
    return stored


def composite_rule_vote(spark: SparkSession, root: str) -> DataFrame:
    """Vote rule over nhy, np3rigll, np3prspl (more than two above 0); accuracy is written beside it."""
    return _composite(spark, root, "composite_rule_vote", VOTE_RULE_FEATURES, "vote", 2)


def composite_rule_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sum rule over the nine chosen features (sum above 4); accuracy is written beside it."""
    return _composite(spark, root, "composite_rule_sum", SUM_RULE_FEATURES, "sum", 4)


def rule_classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of the stage rule 'nhy above 0 means patient', per keyed split and over all rows."""
    wide = wide_features(spark, root)
    scored = wide.select(
        "label",
        F.when(F.col("nhy") > 0, 1).otherwise(0).alias("prediction"),
        _split("patno").alias("split"),
    )
    return metrics_with_total(scored, "split")


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    train = lazy_samples(spark, root).where(F.col("split") == "train")
    return assign_folds(train, "patno")


def motor_progression(spark: SparkSession, root: str) -> DataFrame:
    """The yearly trend of each patient's motor examination score, the mean of its 33 ratings."""
    return yearly_trend(read_table(spark, root, "motor_exam"), "patno", "infodt", MOTOR_RATINGS)


def pair_feature_counts_binned(spark: SparkSession, root: str) -> DataFrame:
    """The joint distribution of two exam features in bins of half a point."""
    counts = st.feature_pair_counts(wide_features(spark, root), "nhy", "np3ftapl", bin_width=0.5)
    return counts.select("label", F.col("x").alias("x_bin"), F.col("y").alias("y_bin"), "patients")


def composite_rule_misclassified(spark: SparkSession, root: str) -> DataFrame:
    """Patients that the vote or the sum rule gets wrong or can't judge, with their exam features."""
    wide = wide_features(spark, root)
    wrong = [
        st.composite_rule(wide, ["patno", *WIDE_FEATURES], features, mode, cut).where("misclassified").select(
            F.lit(mode).alias("rule"), "patno", "label", "predicted", *WIDE_FEATURES
        )
        for features, mode, cut in ((VOTE_RULE_FEATURES, "vote", 2), (SUM_RULE_FEATURES, "sum", 4))
    ]
    return wrong[0].unionByName(wrong[1])


# ---------------------------------------------------------------- reference SQL (DuckDB)

_MOTOR = ", ".join(rs.MOTOR_MEASURES)
_NUMBER = r"'^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'"
_SPLIT = (
    "CASE WHEN CAST(('0x' || substr(md5('6505:' || {key}), 1, 8)) AS BIGINT) / 4294967296 <= 0.2 "
    "THEN 'test' ELSE 'train' END"
)

_STUDY_CTES = (
    """
WITH forms AS (
  SELECT rec_id, patno, upper(testname) AS testname, CAST(testvalue AS INTEGER) AS testvalue
  FROM (SELECT rec_id, patno, """
    + _MOTOR
    + """ FROM motor_exam) UNPIVOT INCLUDE NULLS (testvalue FOR testname IN ("""
    + _MOTOR
    + """))
  UNION ALL
  SELECT rec_id, patno, upper(testname) AS testname, CAST(testvalue AS INTEGER) AS testvalue
  FROM (SELECT rec_id, patno, educyrs, handed FROM socio_economics)
       UNPIVOT INCLUDE NULLS (testvalue FOR testname IN (educyrs, handed))),
diag AS (SELECT DISTINCT patno, diagnosis FROM biospecimens WHERE diagnosis IS NOT NULL),
merged AS (SELECT f.patno, f.testname, f.testvalue, d.diagnosis FROM forms f JOIN diag d ON f.patno = d.patno
           WHERE f.testvalue IS NOT NULL),
spec AS (SELECT patno, testname, TRY_CAST(testvalue AS DOUBLE) AS value, diagnosis FROM biospecimens
         WHERE regexp_matches(testvalue, """
    + _NUMBER
    + """) AND isfinite(TRY_CAST(testvalue AS DOUBLE))),
meas AS (SELECT patno, testname, value, diagnosis FROM spec
         UNION ALL SELECT patno, testname, CAST(testvalue AS DOUBLE), diagnosis FROM merged),
labels AS (SELECT DISTINCT patno, CAST(CASE WHEN diagnosis = 'Control' THEN 0 ELSE 1 END AS INTEGER) AS label
           FROM meas WHERE diagnosis IS NOT NULL),
voc AS (SELECT CAST(row_number() OVER (ORDER BY testname) - 1 AS INTEGER) AS idx, testname
        FROM (SELECT DISTINCT testname FROM meas)),
means AS (SELECT patno, testname, avg(value) AS mean FROM meas GROUP BY patno, testname),
raw AS (SELECT m.patno, v.idx, m.testname, m.mean AS value, l.label
        FROM means m JOIN voc v ON m.testname = v.testname JOIN labels l ON m.patno = l.patno),
mx AS (SELECT testname, max(mean) AS m FROM means GROUP BY testname),
scaled AS (SELECT m.patno, v.idx, m.mean / mx.m AS value
           FROM means m JOIN voc v ON m.testname = v.testname JOIN mx ON m.testname = mx.testname WHERE mx.m <> 0),
samples AS (
  SELECT l.patno, l.label,
         CAST(l.label AS VARCHAR) || string_agg(' ' || CAST(s.idx AS VARCHAR) || ':' || printf('%.6f', round(s.value, 6)), '' ORDER BY s.idx) AS sample,
         """
    + _SPLIT.format(key="l.patno")
    + """ AS split
  FROM labels l JOIN scaled s ON l.patno = s.patno GROUP BY l.patno, l.label),
wide AS (
  SELECT patno, label, """
    + ", ".join(f"max(CASE WHEN testname = '{f}' THEN value END) AS {f.lower()}" for f in CHOSEN_STUDY_FEATURES)
    + """
  FROM raw WHERE testname IN ("""
    + ", ".join(f"'{f}'" for f in CHOSEN_STUDY_FEATURES)
    + """) GROUP BY patno, label),
long AS (SELECT * FROM wide UNPIVOT INCLUDE NULLS (value FOR feature IN ("""
    + ", ".join(WIDE_FEATURES)
    + """)))
"""
)

UNPIVOT_STUDY_FORMS_SQL = _STUDY_CTES + "SELECT rec_id, patno, testname, testvalue FROM forms"
MERGE_STUDY_FORMS_SQL = _STUDY_CTES + "SELECT patno, testname, testvalue, diagnosis FROM merged"
CLEAN_MEASUREMENTS_SQL = _STUDY_CTES + "SELECT patno, testname, value, diagnosis FROM spec"
DIAGNOSIS_LABELS_SQL = _STUDY_CTES + "SELECT patno, label FROM labels"
STUDY_VOCABULARY_SQL = _STUDY_CTES + "SELECT idx, testname FROM voc"
LABELED_RAW_FEATURES_SQL = _STUDY_CTES + "SELECT patno, idx, testname, value, label FROM raw"
SCALED_STUDY_FEATURES_SQL = _STUDY_CTES + "SELECT patno, idx, value FROM scaled"
BIOMARKER_SAMPLES_SQL = _STUDY_CTES + "SELECT patno, label, sample, split FROM samples"
STUDY_WIDE_FEATURES_SQL = _STUDY_CTES + "SELECT patno, label, " + ", ".join(WIDE_FEATURES) + " FROM wide"
SUMMARY_BY_LABEL_SQL = _STUDY_CTES + """
SELECT label, feature, min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, avg(value) AS mean, max(value) AS max,
       count(*) FILTER (WHERE value IS NULL) AS missing
FROM long GROUP BY label, feature
"""
BOXPLOT_STATS_SQL = _STUDY_CTES + """,
q AS (SELECT label, feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3
      FROM long WHERE value IS NOT NULL GROUP BY label, feature)
SELECT q.label, q.feature, q.q1, q.median, q.q3,
       min(l.value) FILTER (WHERE l.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(l.value) FILTER (WHERE l.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE l.value < q.q1 - 1.5 * (q.q3 - q.q1) OR l.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers,
       count(l.value) AS values
FROM long l JOIN q ON l.label = q.label AND l.feature = q.feature
WHERE l.value IS NOT NULL
GROUP BY q.label, q.feature, q.q1, q.median, q.q3
"""
FEATURE_PAIR_COUNTS_SQL = _STUDY_CTES + """
SELECT label, nhy AS x, np3ftapl AS y, count(*) AS patients FROM wide GROUP BY label, nhy, np3ftapl
"""
RULE_ACCURACY_SQL = _STUDY_CTES + """
SELECT feature, count(*) FILTER (WHERE CASE WHEN value > 0 THEN 1 WHEN value <= 0 THEN 0 END = label) AS correct,
       count(*) AS rows,
       count(*) FILTER (WHERE CASE WHEN value > 0 THEN 1 WHEN value <= 0 THEN 0 END = label) / count(*) AS accuracy
FROM long GROUP BY feature
"""
COMPOSITE_RULE_VOTE_SQL = _STUDY_CTES + """,
v AS (SELECT patno, label,
             CAST(CASE WHEN nhy IS NOT NULL AND np3rigll IS NOT NULL AND np3prspl IS NOT NULL
                  THEN CAST(nhy > 0 AS INTEGER) + CAST(np3rigll > 0 AS INTEGER) + CAST(np3prspl > 0 AS INTEGER) END AS INTEGER) AS votes
      FROM wide),
p AS (SELECT *, CAST(CASE WHEN votes > 2 THEN 1 WHEN votes <= 2 THEN 0 END AS INTEGER) AS predicted FROM v)
SELECT patno, label, votes, predicted, COALESCE(predicted <> label, true) AS misclassified FROM p
"""
COMPOSITE_RULE_SUM_SQL = _STUDY_CTES + """,
v AS (SELECT patno, label, """ + " + ".join(SUM_RULE_FEATURES) + """ AS total FROM wide),
p AS (SELECT *, CAST(CASE WHEN total > 4 THEN 1 WHEN total <= 4 THEN 0 END AS INTEGER) AS predicted FROM v)
SELECT patno, label, total, predicted, COALESCE(predicted <> label, true) AS misclassified FROM p
"""
RULE_CLASSIFICATION_METRICS_SQL = _STUDY_CTES + """,
s AS (SELECT label, CASE WHEN nhy > 0 THEN 1 ELSE 0 END AS prediction, """ + _SPLIT.format(key="patno") + """ AS split FROM wide),
g AS (SELECT split, label, prediction FROM s UNION ALL SELECT 'all', label, prediction FROM s),
c AS (SELECT split, count(*) AS rows,
             count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
      FROM g GROUP BY split),
r AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS prec,
                CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS rec FROM c)
SELECT split, rows, CASE WHEN rows > 0 THEN (tp + tn) / rows ELSE 0 END AS accuracy, prec AS precision, rec AS recall,
       CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END AS f1,
       CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS auc_hard
FROM r
"""
STRATIFIED_FOLDS_SQL = _STUDY_CTES + """
SELECT patno, label, CAST(ntile(3) OVER (PARTITION BY label ORDER BY patno) - 1 AS INTEGER) AS fold
FROM samples WHERE split = 'train'
"""

_RATINGS = ", ".join(MOTOR_RATINGS)
MOTOR_PROGRESSION_SQL = f"""
WITH scored AS (
  SELECT patno, list_avg([{_RATINGS}]) AS score, make_date(CAST(infodt[4:7] AS INTEGER), CAST(infodt[1:2] AS INTEGER), 1) AS month
  FROM motor_exam WHERE regexp_full_match(infodt, '(0[1-9]|1[0-2])/[0-9]{{4}}') AND COALESCE({_RATINGS}) IS NOT NULL)
SELECT patno, count(*) AS exams, min(month) AS first_month, max(month) AS last_month, avg(score) AS mean_score,
       CASE WHEN min(month) < max(month) THEN round(regr_slope(score, year(month) + month(month) / 12), 9) END AS slope
FROM scored GROUP BY patno
"""
PAIR_FEATURE_COUNTS_BINNED_SQL = _STUDY_CTES + """
SELECT label, floor(nhy / 0.5) * 0.5 AS x_bin, floor(np3ftapl / 0.5) * 0.5 AS y_bin, count(*) AS patients FROM wide GROUP BY ALL
"""
COMPOSITE_RULE_MISCLASSIFIED_SQL = _STUDY_CTES + f""",
rules AS (
  SELECT 'vote' AS rule, CAST(({" + ".join(f"CAST({f} > 0 AS INTEGER)" for f in VOTE_RULE_FEATURES)}) > 2 AS INTEGER) AS predicted, * FROM wide
  UNION ALL SELECT 'sum', CAST(({" + ".join(SUM_RULE_FEATURES)}) > 4 AS INTEGER), * FROM wide)
SELECT rule, patno, label, predicted, {", ".join(WIDE_FEATURES)} FROM rules WHERE predicted IS DISTINCT FROM label
"""
