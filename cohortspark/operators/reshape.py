"""Wide exam forms ↔ long measurements.

A form has one row per record and one column per item. ``unpivot`` turns it
into (record, patient, test, value) rows and keeps missing values; merging
attaches each patient's specimen diagnoses. ``pivot_features`` goes the
other way for a fixed, named list of features, so the pivot never has to
discover its columns with an extra pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.columns import parse_decimal
from cohortspark.sources.tables import (
    CRANIAL_ITEMS,
    FAMILY_ITEMS,
    MOTOR_ITEMS,
    NEURO_ITEMS,
    SCREENING_ITEMS,
    SLEEP_ITEMS,
    SOCIO_ITEMS,
)

# Items unpivoted from each form: every int item of the motor exam except the dyskinesia rating.
MOTOR_MEASURES = [c for c in MOTOR_ITEMS if c != "dyskirat"]
SOCIO_MEASURES = list(SOCIO_ITEMS)
# What the long table takes from every form: all items but one of the neurological exam, and only the total of the cognitive test.
FORM_MEASURES = {
    "family_history": FAMILY_ITEMS,
    "neuro_exam": [c for c in NEURO_ITEMS if c != "cohslrsp"],
    "motor_exam": MOTOR_MEASURES,
    "cognitive_test": ["mcatot"],
    "cranial_nerves": CRANIAL_ITEMS,
    "sleep_questionnaire": SLEEP_ITEMS,
    "screening_demographics": SCREENING_ITEMS,
    "socio_economics": SOCIO_MEASURES,
}


def unpivot_form(form: DataFrame, measures: Sequence[str], ids: Sequence[str] = ("rec_id", "patno")) -> DataFrame:
    """(ids..., testname upper-cased, testvalue) per record and measure; NULL values are kept."""
    long = form.unpivot(list(ids), list(measures), "testname", "testvalue")
    return long.select(*ids, F.upper("testname").alias("testname"), F.col("testvalue").cast("int"))


def stack_sources(*dfs: DataFrame) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def form_rows(motor: DataFrame, socio: DataFrame) -> DataFrame:
    """All exam forms as long rows: (rec_id, patno, testname, testvalue)."""
    return stack_sources(unpivot_form(motor, MOTOR_MEASURES), unpivot_form(socio, SOCIO_MEASURES))


def specimen_diagnoses(specimens: DataFrame) -> DataFrame:
    """Each patient's distinct non-null diagnoses: (patno, diagnosis)."""
    return specimens.where(F.col("diagnosis").isNotNull()).select("patno", "diagnosis").distinct()


def merge_forms(forms: DataFrame, specimens: DataFrame) -> DataFrame:
    """Form rows with a value, paired with every diagnosis of their patient: (patno, testname, testvalue, diagnosis)."""
    valued = forms.where(F.col("testvalue").isNotNull()).select("patno", "testname", "testvalue")
    return valued.join(specimen_diagnoses(specimens), "patno", "inner")


def clean_measurements(specimens: DataFrame) -> DataFrame:
    """Specimen results whose value is a finite decimal number: (patno, testname, value, diagnosis)."""
    value = parse_decimal("testvalue")
    return specimens.where(value.isNotNull()).select("patno", "testname", value.alias("value"), "diagnosis")


def measurements(specimens: DataFrame, merged: DataFrame) -> DataFrame:
    """Numeric specimen rows plus merged form rows: (patno, testname, value, diagnosis)."""
    forms = merged.select("patno", "testname", F.col("testvalue").cast("double").alias("value"), "diagnosis")
    return stack_sources(clean_measurements(specimens), forms)


def diagnosis_labels(long: DataFrame, control: str = "Control") -> DataFrame:
    """Distinct (patno, label): 0 for the control diagnosis, 1 for any other non-null diagnosis."""
    return (
        long.where(F.col("diagnosis").isNotNull())
        .select("patno", F.when(F.col("diagnosis") == control, 0).otherwise(1).cast("int").alias("label"))
        .distinct()
    )


def pivot_features(long: DataFrame, keys: Sequence[str], feature: str, value: str, names: Sequence[str]) -> DataFrame:
    """One row per key and one column per named feature (lower-cased); absent cells are NULL."""
    chosen = long.where(F.col(feature).isin(list(names)))
    wide = chosen.groupBy(*keys).pivot(feature, list(names)).agg(F.first(value))
    return wide.select(*keys, *[F.col(f"`{n}`").cast("double").alias(n.lower()) for n in names])


def melt_wide(wide: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Wide feature columns back to (keys..., feature, value) rows, NULLs kept."""
    return wide.unpivot(list(keys), list(features), "feature", "value")
