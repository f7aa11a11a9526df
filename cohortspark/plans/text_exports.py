"""Jobs that start from exported text: a folder with quoted comma-separated parts for each table (see ``sources.text``)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from cohortspark.operators import clinical as cl
from cohortspark.operators import reshape as rs
from cohortspark.sources.outputs import write_table
from cohortspark.sources.tables import SCHEMAS
from cohortspark.sources.text import read_export, write_delimited

CLINICAL_TABLES = ["medication_orders", "lab_results", "encounters", "encounter_dx"]
STUDY_TABLES = [*rs.FORM_MEASURES, "biospecimens"]


def exported(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of an export, with its declared schema."""
    return read_export(spark, f"{folder}/{name}", SCHEMAS[name])


def clinical_timeline(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Load orders, labs and encounter diagnoses into one numbered timeline per member; unreadable rows are written aside with a reason.

    The rejected rows, the ranges of the timeline and its rows all come from the parsed rows. Those stay on the
    executors' disks until the timeline is written, so orders, labs and encounters are read and parsed once.
    """
    kept: list[DataFrame] = []

    def keep(parsed: DataFrame) -> DataFrame:
        kept.append(parsed.persist(StorageLevel.DISK_ONLY))
        return parsed

    tables = {name: exported(spark, folder, name) for name in CLINICAL_TABLES}
    meds, meds_bad = cl.clean_medications(tables["medication_orders"], keep)
    labs, labs_bad = cl.clean_labs(tables["lab_results"], keep)
    dx, encounters_bad = cl.encounter_diagnoses(tables["encounters"], tables["encounter_dx"], keep)
    for name, bad in (("medication_orders", meds_bad), ("lab_results", labs_bad), ("encounters", encounters_bad)):
        write_table(bad, f"{out}/rejected/{name}")
    timeline = write_table(cl.clinical_timeline(meds, labs, dx), f"{out}/timeline")
    for parsed in kept:
        parsed.unpersist()
    return timeline


def merge_all_exam_forms(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The measures of all eight exam forms as long rows with each patient's diagnoses, also written as text without a header."""
    forms = [rs.unpivot_form(exported(spark, folder, name), measures, ids=["patno"]) for name, measures in rs.FORM_MEASURES.items()]
    merged = write_table(rs.merge_forms(rs.stack_sources(*forms), exported(spark, folder, "biospecimens")), f"{out}/merged")
    write_delimited(merged, f"{out}/export")
    return merged
