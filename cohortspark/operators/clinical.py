"""Typed clinical records: medication orders, lab results and encounter diagnoses.

Instants are ISO-8601 strings converted to UTC; rows that cannot be read
are set aside with a reason instead of failing the job.

The operators that split a raw table return readable and rejected rows, both
taken from the same parsed rows. A job that needs both passes ``keep``, which
gets the parsed rows and returns them stored, so that they are parsed once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.columns import parse_decimal, parse_instant
from cohortspark.operators.ordering import numbered_within


Keep = Callable[[DataFrame], DataFrame]


def _as_is(parsed: DataFrame) -> DataFrame:
    return parsed


def _rejected(tagged: DataFrame, raw: DataFrame) -> DataFrame:
    return tagged.where(F.col("_reason").isNotNull()).select(*raw.columns, F.col("_reason").alias("reason"))


def clean_medications(raw: DataFrame, keep: Keep = _as_is) -> tuple[DataFrame, DataFrame]:
    """(member_id, order_ts, medicine lower-cased, blanks kept) plus rejected rows with a reason."""
    reason = F.when(F.col("_ts").isNull(), F.lit("unparsable order_date")).when(
        F.col("drug_name").isNull(), F.lit("missing drug_name")
    )
    tagged = keep(raw.withColumn("_ts", parse_instant("order_date")).withColumn("_reason", reason))
    valid = tagged.where(F.col("_reason").isNull()).select(
        "member_id", F.col("_ts").alias("order_ts"), F.lower("drug_name").alias("medicine")
    )
    return valid, _rejected(tagged, raw)


def clean_labs(raw: DataFrame, keep: Keep = _as_is) -> tuple[DataFrame, DataFrame]:
    """(member_id, result_ts, test_name unchanged, value) plus rejected rows with a reason.

    The value is the result with thousands commas removed, read as a finite
    decimal number; empty, 'NaN' and word results are rejected.
    """
    value = parse_decimal(F.replace("numeric_result", F.lit(","), F.lit("")))
    reason = F.when(F.col("_ts").isNull(), F.lit("unparsable date_resulted")).when(
        F.col("_value").isNull(), F.lit("non-numeric result")
    )
    parsed = raw.withColumns({"_ts": parse_instant("date_resulted"), "_value": value})
    tagged = keep(parsed.withColumn("_reason", reason))
    valid = tagged.where(F.col("_reason").isNull()).select(
        "member_id", F.col("_ts").alias("result_ts"), F.col("result_name").alias("test_name"), F.col("_value").alias("value")
    )
    return valid, _rejected(tagged, raw)


def encounter_diagnoses(encounters: DataFrame, dx: DataFrame, keep: Keep = _as_is) -> tuple[DataFrame, DataFrame]:
    """(member_id, dx_ts, code) per diagnosis row of a known encounter with a readable instant.

    Also returns the encounters whose instant cannot be read. Codes naming an
    unknown encounter and encounters without codes give no row.
    """
    reason = F.when(F.col("_ts").isNull(), F.lit("unparsable encounter_datetime"))
    tagged = keep(encounters.withColumn("_ts", parse_instant("encounter_datetime")).withColumn("_reason", reason))
    known = tagged.where(F.col("_reason").isNull()).select("encounter_id", "member_id", F.col("_ts").alias("dx_ts"))
    rejected = _rejected(tagged, encounters)
    joined = dx.join(known, "encounter_id", "inner")
    return joined.select("member_id", "dx_ts", "code"), rejected


def clinical_timeline(meds: DataFrame, labs: DataFrame, dx: DataFrame) -> DataFrame:
    """Every typed record of a member, numbered by instant, kind, code and value: (member_id, seq, record_ts, kind, code, value)."""
    record = lambda df, ts, kind, code, value: df.select(
        "member_id", F.col(ts).alias("record_ts"), F.lit(kind).alias("kind"), F.col(code).alias("code"), value.cast("double").alias("value")
    )
    nothing = F.lit(None)
    rows = record(dx, "dx_ts", "dx", "code", nothing).unionByName(record(labs, "result_ts", "lab", "test_name", F.col("value")))
    rows = rows.unionByName(record(meds, "order_ts", "med", "medicine", nothing))
    numbered = numbered_within(rows, "member_id", ["record_ts", "kind", "code", "value"])
    return numbered.select("member_id", "seq", "record_ts", "kind", "code", "value")


def code_lists(candidates: DataFrame) -> DataFrame:
    """Distinct (list_name, lower-cased code); blanks are not trimmed."""
    return candidates.select("list_name", F.lower("code").alias("code")).distinct()
