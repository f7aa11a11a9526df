"""Survival, treatment sequences, code associations and trends over time, from sums per patient."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.operators.cohorts import outcome_dates


def survival_curve(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate over days since the first event: (days, at_risk, deaths, survival), one row per day with deaths.

    Patients without an outcome are censored at their last event. Patients are first counted by day, so the running
    product goes over one row per day.
    """
    spans = events.where(F.col("time").isNotNull()).groupBy("patient_id").agg(F.min("time").alias("start"), F.max("time").alias("last"))
    followed = spans.join(outcome_dates(outcomes), "patient_id", "left").select(
        F.datediff(F.coalesce("death_date", "last"), "start").alias("days"), F.col("death_date").isNotNull().alias("died")
    )
    by_day = followed.where("days >= 0").groupBy("days").agg(F.count("*").alias("leaving"), F.count_if("died").alias("deaths"))
    onward = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    risky = by_day.select("days", F.sum("leaving").over(onward).alias("at_risk"), "deaths").where("deaths > 0")
    until = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return risky.withColumn("survival", F.product(1 - F.col("deaths") / F.col("at_risk")).over(until))


def treatment_pathways(cases: DataFrame, meds: DataFrame, medicines: Sequence[str]) -> DataFrame:
    """(pathway, medicines, patients): in which order cases first receive the listed medicines; '' for none of them.

    Medicines first ordered at one instant stand in order of their names.
    """
    firsts = meds.where(F.col("medicine").isin(list(medicines))).groupBy("member_id", "medicine").agg(F.min("order_ts").alias("first"))
    sequences = firsts.groupBy("member_id").agg(F.array_sort(F.collect_list(F.struct("first", "medicine"))).alias("steps"))
    followed = cases.join(sequences, "member_id", "left")
    steps = F.coalesce(F.col("steps")["medicine"], F.array().cast("array<string>"))
    return followed.groupBy(F.array_join(steps, " > ").alias("pathway"), F.size(steps).alias("medicines")).agg(F.count("*").alias("patients"))


def code_associations(counts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """For every code of (patient_id, event_id) rows, how having it goes with an outcome: the two-by-two table, odds ratio and chi-square.

    Only patients with the code are counted by code; those without are what is left of each group.
    """
    died = outcomes.select("patient_id").distinct().withColumn("_died", F.lit(True))
    known = counts.select("patient_id", "event_id").distinct().join(died, "patient_id", "left").withColumn("_died", F.coalesce("_died", F.lit(False)))
    groups = {r["_died"]: r["n"] for r in known.groupBy("_died").agg(F.count_distinct("patient_id").alias("n")).collect()}
    dead, alive = (F.lit(groups.get(group, 0)).cast("long") for group in (True, False))
    table = known.groupBy("event_id").agg(F.count_if("_died").alias("dead_with"), F.count_if(~F.col("_died")).alias("alive_with")).select(
        "event_id", "dead_with", (dead - F.col("dead_with")).alias("dead_without"), "alive_with", (alive - F.col("alive_with")).alias("alive_without")
    )
    a, b, c, d = (F.col(n).cast("double") for n in ("dead_with", "dead_without", "alive_with", "alive_without"))
    margins = (a + b) * (c + d) * (a + c) * (b + d)
    return table.select(
        "*", F.when(b * c > 0, a * d / (b * c)).alias("odds_ratio"),
        F.when(margins > 0, (a + b + c + d) * (a * d - b * c) ** 2 / margins).alias("chi_square"),
    )


def yearly_trend(records: DataFrame, key: str, month: str, items: Sequence[str]) -> DataFrame:
    """How the mean of a record's items changes per year: (key, exams, first_month, last_month, mean_score, slope).

    ``month`` is text as MM/YYYY. Records without a readable month or any item are left out; the slope is null where all
    records share one month.
    """
    given = F.array_compact(F.array(*items))
    score = F.aggregate(given, F.lit(0.0), lambda a, x: a + x) / F.size(given)
    readable = F.regexp_extract(month, r"^(0[1-9]|1[0-2])/[0-9]{4}$", 0) != ""
    rows = records.where(readable & (F.size(given) > 0)).select(key, score.alias("score"), F.col(month).alias("month"))
    year, number = F.substring("month", 4, 4).cast("int"), F.substring("month", 1, 2).cast("int")
    dated = rows.select(key, "score", F.make_date(year, number, F.lit(1)).alias("day"), (year * 12 + number).alias("months"))
    slope = F.when(F.min("months") < F.max("months"), F.round(12 * F.regr_slope("score", "months"), 9))
    return dated.groupBy(key).agg(
        F.count("*").alias("exams"), F.min("day").alias("first_month"), F.max("day").alias("last_month"), F.avg("score").alias("mean_score"), slope.alias("slope")
    )


def lab_responses(meds: DataFrame, labs: DataFrame) -> DataFrame:
    """For every medicine and lab test: the last result up to a member's first order against the first one after it.

    (medicine, test, members, mean_before, mean_after, mean_change) over members with both. Results of one instant count
    as their mean; case does not matter in test names.
    """
    starts = meds.groupBy("member_id", "medicine").agg(F.min("order_ts").alias("start"))
    results = labs.groupBy("member_id", F.lower("test_name").alias("test"), "result_ts").agg(F.avg("value").alias("value"))
    # A member's results of a test stay one row, so that pairs with medicines are made and used up one by one.
    series = results.groupBy("member_id", "test").agg(F.array_sort(F.collect_list(F.struct("result_ts", "value"))).alias("series"))
    early = F.filter("series", lambda r: r["result_ts"] <= F.col("start"))
    both = starts.join(series, "member_id").select(
        "medicine", "test", F.get(early, F.size(early) - 1)["value"].alias("before"), F.get("series", F.size(early))["value"].alias("after")
    )
    known = both.where("before is not null and after is not null").groupBy("medicine", "test")
    return known.agg(
        F.count("*").alias("members"), F.avg("before").alias("mean_before"), F.avg("after").alias("mean_after"),
        F.round(F.avg(F.col("after") - F.col("before")), 6).alias("mean_change"),
    )
