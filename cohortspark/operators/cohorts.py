"""Event-log cohorts: outcome joins, index dates, observation windows and cohort statistics.

An event log has one row per recorded event (patient, code, description,
date, value); the outcome table has one row per dead patient. One patient may
own a large share of all events, so per-patient quantities are computed with
aggregations (which combine map-side) and joined back, never with windows
partitioned by patient over the raw rows. The joins back onto the events deal
each patient's events over several buckets, so no task gets all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DOMAINS = ["DIAG", "LAB", "DRUG"]
BUCKETS = 16  # parts into which a patient's events are dealt for a join; the patient's own row is repeated for each


def clean_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a raw event log into typed valid rows and rejected rows with a reason.

    Valid rows have a code, a date and a code prefix DIAG, LAB or DRUG
    (case-sensitive). Returns ``(events, rejected)``; the reason names the
    first failed check.
    """
    domain = F.coalesce(*[F.when(F.col("event_id").startswith(d), F.lit(d)) for d in DOMAINS])
    reason = (
        F.when(F.col("event_id").isNull(), F.lit("missing event_id"))
        .when(F.col("time").isNull(), F.lit("missing time"))
        .when(domain.isNull(), F.lit("unknown code domain"))
    )
    tagged = raw.withColumn("_reason", reason)
    events = tagged.where(F.col("_reason").isNull()).select(
        "patient_id",
        "event_id",
        domain.alias("domain"),
        "event_description",
        F.col("time").alias("event_date"),
        "value",
    )
    rejected = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return events, rejected


def outcome_dates(outcomes: DataFrame) -> DataFrame:
    """One row per dead patient: (patient_id, death_date). Repeated outcome rows collapse."""
    return outcomes.groupBy("patient_id").agg(F.min("time").alias("death_date"))


def event_rows(events: DataFrame) -> DataFrame:
    """The event columns with the date under its output name."""
    return events.select(
        "patient_id", "event_id", "event_description", F.col("time").alias("event_date"), "value"
    )


def with_patient_rows(events: DataFrame, patients: DataFrame) -> DataFrame:
    """Inner join of events with a table of one row per patient, on ``patient_id``.

    The bucket is part of the join key, so the events of one patient spread over up to ``BUCKETS`` tasks. As the
    key differs from that of the aggregation behind ``patients``, both sides are shuffled for the join alone,
    and adaptive execution can split what is still too large.
    """
    return _dealt_join(events, patients, events.columns).drop("_bucket")


def _dealt_join(events: DataFrame, patients: DataFrame, by: list[str]) -> DataFrame:
    """The join on ``patient_id`` and ``_bucket``, which follows from the columns ``by`` of an event."""
    dealt = events.withColumn("_bucket", F.pmod(F.xxhash64(*by), F.lit(BUCKETS)).cast("int"))
    repeated = patients.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(BUCKETS - 1))))
    return dealt.join(repeated, ["patient_id", "_bucket"])


def alive_events(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Events of patients with no outcome row (the surviving cohort)."""
    return event_rows(events).join(outcomes.select("patient_id"), "patient_id", "left_anti")


def dead_events(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Events of patients with an outcome row, with the death date attached."""
    return with_patient_rows(event_rows(events), outcome_dates(outcomes))


def patient_cohorts(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per patient with an event row: the per-patient measures and the cohort.

    Columns: patient_id, cohort ('alive'/'dead'), events (non-null codes,
    repeats counted), encounters (distinct non-null dates), first_date,
    last_date. One aggregation pass over the events.
    """
    per_patient = events.groupBy("patient_id").agg(
        F.count("event_id").alias("events"),
        F.count_distinct("time").alias("encounters"),
        F.min("time").alias("first_date"),
        F.max("time").alias("last_date"),
    )
    dead = outcomes.select("patient_id").distinct().withColumn("_dead", F.lit(True))
    return per_patient.join(dead, "patient_id", "left").select(
        "patient_id",
        F.when(F.col("_dead"), F.lit("dead")).otherwise(F.lit("alive")).alias("cohort"),
        "events",
        "encounters",
        "first_date",
        "last_date",
    )


def event_count_stats(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per cohort: patients and the mean, min and max count of coded events per patient."""
    return (
        patient_cohorts(events.select("patient_id", "event_id", "time"), outcomes)
        .groupBy("cohort")
        .agg(
            F.count("*").alias("patients"),
            F.avg("events").alias("avg_events"),
            F.min("events").alias("min_events"),
            F.max("events").alias("max_events"),
        )
    )


def encounter_count_stats(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per cohort: patients and the mean, min and max number of distinct event dates per patient."""
    per_patient = events.groupBy("patient_id").agg(F.count_distinct("time").alias("encounters"))
    dead = outcomes.select("patient_id").distinct().withColumn("_dead", F.lit(True))
    return (
        per_patient.join(dead, "patient_id", "left")
        .withColumn("cohort", F.when(F.col("_dead"), F.lit("dead")).otherwise(F.lit("alive")))
        .groupBy("cohort")
        .agg(
            F.count("*").alias("patients"),
            F.avg("encounters").alias("avg_encounters"),
            F.min("encounters").alias("min_encounters"),
            F.max("encounters").alias("max_encounters"),
        )
    )


def record_lengths(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per patient with a dated event: (patient_id, cohort, days from first to last event date)."""
    span = (
        events.where(F.col("time").isNotNull())
        .groupBy("patient_id")
        .agg(F.date_diff(F.max("time"), F.min("time")).alias("days"))
    )
    dead = outcomes.select("patient_id").distinct().withColumn("_dead", F.lit(True))
    return span.join(dead, "patient_id", "left").select(
        "patient_id",
        F.when(F.col("_dead"), F.lit("dead")).otherwise(F.lit("alive")).alias("cohort"),
        "days",
    )


def record_length_stats(events: DataFrame, outcomes: DataFrame, approximate: bool = False) -> DataFrame:
    """Per cohort: patients, mean, median, min and max record length in days.

    The exact median uses ``percentile``, which aggregates value counts
    map-side, so its state grows with the number of distinct lengths (bounded
    by the date span), not with patients. ``approximate`` swaps in
    ``percentile_approx`` with a 1% rank error.
    """
    lengths = record_lengths(events, outcomes)
    if approximate:
        median = F.percentile_approx("days", 0.5, 10000).cast("double")
    else:
        median = F.percentile("days", 0.5)
    return lengths.groupBy("cohort").agg(
        F.count("*").alias("patients"),
        F.avg("days").alias("avg_days"),
        median.alias("median_days"),
        F.min("days").cast("int").alias("min_days"),
        F.max("days").cast("int").alias("max_days"),
    )


def top_codes(events: DataFrame, outcomes: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent codes per cohort and domain; ties go to the smaller code.

    Codes are counted per (patient, code) first, so the hot-patient skew is
    absorbed by map-side combining; the rank runs over one row per
    (cohort, domain, code), and Spark's window group limit keeps only the
    top k per task before the final rank.
    """
    domain = F.coalesce(*[F.when(F.col("event_id").startswith(d), F.lit(d)) for d in DOMAINS])
    per_patient = (
        events.where(F.col("event_id").isNotNull())
        .groupBy("patient_id", "event_id")
        .agg(F.count("*").alias("n"))
    )
    dead = outcomes.select("patient_id").distinct().withColumn("_dead", F.lit(True))
    counts = (
        per_patient.join(dead, "patient_id", "left")
        .withColumn("cohort", F.when(F.col("_dead"), F.lit("dead")).otherwise(F.lit("alive")))
        .withColumn("domain", domain)
        .where(F.col("domain").isNotNull())
        .groupBy("cohort", "domain", "event_id")
        .agg(F.sum("n").alias("events"))
    )
    rank_w = Window.partitionBy("cohort", "domain").orderBy(F.col("events").desc(), F.col("event_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(rank_w))
        .where(F.col("rank") <= k)
        .select("cohort", "domain", F.col("rank").cast("int"), "event_id", F.col("events").cast("bigint"))
    )


def domain_activity(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per cohort and code domain: patients with such an event, event rows, distinct codes, mean rows per patient.

    Rows are first counted per (patient, code), so the hot patient is
    combined map-side before the cohort-level distinct counts.
    """
    domain = F.coalesce(*[F.when(F.col("event_id").startswith(d), F.lit(d)) for d in DOMAINS])
    per_code = (
        events.where(F.col("event_id").isNotNull())
        .withColumn("domain", domain)
        .where(F.col("domain").isNotNull())
        .groupBy("patient_id", "domain", "event_id")
        .agg(F.count("*").alias("n"))
    )
    dead = outcomes.select("patient_id").distinct().withColumn("_dead", F.lit(True))
    tagged = per_code.join(dead, "patient_id", "left").withColumn(
        "cohort", F.when(F.col("_dead"), F.lit("dead")).otherwise(F.lit("alive"))
    )
    return tagged.groupBy("cohort", "domain").agg(
        F.count_distinct("patient_id").alias("patients"),
        F.sum("n").alias("events"),
        F.count_distinct("event_id").alias("codes"),
        (F.sum("n") / F.count_distinct("patient_id")).alias("events_per_patient"),
    )


def cohort_summary(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per cohort with event, encounter and record-length statistics, from one per-patient pass."""
    per_patient = patient_cohorts(events, outcomes).withColumn(
        "length", F.date_diff("last_date", "first_date")
    )
    return per_patient.groupBy("cohort").agg(
        F.count("*").alias("patients"),
        F.avg("events").alias("events_mean"),
        F.min("events").alias("events_min"),
        F.max("events").alias("events_max"),
        F.avg("encounters").alias("encounters_mean"),
        F.min("encounters").alias("encounters_min"),
        F.max("encounters").alias("encounters_max"),
        F.avg("length").alias("length_mean"),
        F.percentile("length", 0.5).alias("length_median"),
        F.min("length").cast("int").alias("length_min"),
        F.max("length").cast("int").alias("length_max"),
    )


def index_dates(events: DataFrame, outcomes: DataFrame, prediction_days: int = 30) -> DataFrame:
    """Per patient with an event row: (patient_id, label, index_date).

    The dead (label 1) are indexed ``prediction_days`` before death; the
    living at their last dated event over all rows, before any filtering.
    """
    last = events.groupBy("patient_id").agg(F.max("time").alias("last_date"))
    return last.join(outcome_dates(outcomes), "patient_id", "left").select(
        "patient_id",
        F.when(F.col("death_date").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("int").alias("label"),
        F.coalesce(F.date_sub("death_date", prediction_days), F.col("last_date")).alias("index_date"),
    )


def indexed_events(events: DataFrame, index: DataFrame) -> DataFrame:
    """Every event with its patient's label, index date and days before the index date."""
    return with_patient_rows(events.select("patient_id", "event_id", "value", "time"), index).select(
        "patient_id",
        "event_id",
        "value",
        F.col("time").alias("event_date"),
        "label",
        "index_date",
        F.date_diff("index_date", "time").alias("days_before_index"),
    )


def observation_window(indexed: DataFrame, days: int = 2000) -> DataFrame:
    """Events with a code and a value dated 0 to ``days`` days (inclusive) before the index date."""
    return indexed.where(
        F.col("event_id").isNotNull()
        & F.col("value").isNotNull()
        & F.col("days_before_index").between(0, days)
    ).select("patient_id", "event_id", "value", "label", F.col("days_before_index").cast("int"))


def windowed_events(events: DataFrame, outcomes: DataFrame, days: int = 2000, prediction_days: int = 30) -> DataFrame:
    """The observation window of every patient, computed from raw events and outcomes.

    The index dates come from all rows; the code and value filters run on the
    event side of the join so they reach the Parquet scan.
    """
    index = index_dates(events, outcomes, prediction_days)
    candidates = events.where(F.col("event_id").isNotNull() & F.col("value").isNotNull())
    return observation_window(indexed_events(candidates, index), days)


def windowed_counts(events: DataFrame, outcomes: DataFrame, days: int = 2000, prediction_days: int = 30) -> DataFrame:
    """Rows per patient and code inside the observation window: (patient_id, event_id, count, label).

    The bucket follows from the code, so all events of a patient and code meet in the join and are counted where they
    lie. The events are shuffled once, not again for the counts.
    """
    index = index_dates(events, outcomes, prediction_days)
    valued = events.where(F.col("event_id").isNotNull() & F.col("value").isNotNull()).select("patient_id", "event_id", "time")
    inside = _dealt_join(valued, index, ["event_id"]).where(F.date_diff("index_date", "time").between(0, days))
    counted = inside.groupBy("patient_id", "_bucket", "event_id").agg(F.count("*").alias("count"), F.max("label").alias("label"))
    return counted.drop("_bucket")
