"""Declared schemas of the raw input tables and a scan that applies them.

Each input is one Parquet file (or folder of parts) named after the table.
Reading with the declared schema makes a drifted file fail at scan time
instead of deep inside a job, and lets Catalyst prune columns and push filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Motor examination items, in form order (36 int items).
MOTOR_ITEMS = [
    "np3spch", "np3facxp", "np3rign", "np3rigru", "np3riglu", "pn3rigrl", "np3rigll", "np3ftapr",
    "np3ftapl", "np3hmovr", "np3hmovl", "np3prspr", "np3prspl", "np3ttapr", "np3ttapl", "np3lgagr",
    "np3lgagl", "np3risng", "np3gait", "np3frzgt", "np3pstbl", "np3postr", "np3brady", "np3ptrmr",
    "np3ptrml", "np3ktrmr", "np3ktrml", "np3rtaru", "np3rtalu", "np3rtarl", "np3rtall", "np3rtalj",
    "np3rtcon", "dyskpres", "dyskirat", "nhy",
]
SOCIO_ITEMS = ["educyrs", "handed"]

FAMILY_ITEMS = [
    "biomom", "biomompd", "biodad", "biodadpd", "fulsib", "fulsibpd", "hafsib", "hafsibpd", "magpar",
    "magparpd", "pagpar", "pagparpd", "matau", "mataupd", "patau", "pataupd", "kidsnum", "kidspd",
]
# Ratings; each is followed by its comment, named with ``cm`` for ``rsp``.
NEURO_ITEMS = [
    "msrarsp", "mslarsp", "msrlrsp", "msllrsp", "cofnrrsp", "cofnlrsp", "cohsrrsp", "cohslrsp", "senrarsp",
    "senlarsp", "senrlrsp", "senllrsp", "rflrarsp", "rfllarsp", "rflrlrsp", "rflllrsp", "plrrrsp", "plrlrsp",
]
CRANIAL_ITEMS = ["cn1rsp", "cn2rsp", "cn346rsp", "cn5rsp", "cn7rsp", "cn8rsp", "cn910rsp", "cn11rsp", "cn12rsp"]
COGNITIVE_ITEMS = [
    "mcaalttm", "mcacube", "mcaclckc", "mcaclckn", "mcaclckh", "mcalion", "mcarhino", "mcacamel", "mcafds",
    "mcabds", "mcavigil", "mcaser7", "mcasntnc", "mcavfnum", "mcavf", "mcaabstr", "mcarec1", "mcarec2",
    "mcarec3", "mcarec4", "mcarec5", "mcadate", "mcamonth", "mcayr", "mcaday", "mcaplace", "mcacity", "mcatot",
]
SLEEP_ITEMS = [
    "ptcgboth", "drmvivid", "drmagrac", "drmnoctb", "slplmbmv", "slpinjur", "drmverbl", "drmfight", "drmumv",
    "drmobjfl", "mvawaken", "drmremem", "slpdstrb", "stroke", "hetra", "parkism", "rls", "narclpsy", "deprs",
    "epilepsy", "brninfm", "cnsoth",
]
SCREENING_ITEMS = ["birthdt", "gender", "hisplat", "raindals", "raasian", "rablack", "rahawopi", "rawhite", "ranos"]

_FORM_HEAD = "rec_id string, f_status string, patno string, event_id string, pag_name string, infodt string"
_FORM_TAIL = "orig_entry string, last_update string, query string, site_aprv string"



def _form(items: list[str], comments: bool = False, tail: str = "") -> str:
    """The schema of a later form: records have numbers, and a rating may be followed by its comment."""
    body = ", ".join(f"{c} int, {c.removesuffix('rsp')}cm string" if comments else f"{c} int" for c in items)
    return f"{_FORM_HEAD.replace('rec_id string', 'rec_id bigint')}, {body}{tail}, {_FORM_TAIL}"


SCHEMAS = {
    "patient_events": "patient_id bigint, event_id string, event_description string, time date, value double",
    "patient_mortality": "patient_id bigint, time date, label int",
    "biospecimens": (
        "patno string, gender string, diagnosis string, clinical_event string, type string, testname string, "
        "testvalue string, units string, rundate string, projectid string, pi_name string, "
        "pi_institution string, update_stamp string"
    ),
    "motor_exam": (
        f"{_FORM_HEAD}, cmedtm string, examtm string, "
        + ", ".join(f"{c} int" for c in MOTOR_ITEMS)
        + f", {_FORM_TAIL}"
    ),
    "socio_economics": f"{_FORM_HEAD}, educyrs int, handed int, {_FORM_TAIL}",
    "family_history": _form(FAMILY_ITEMS),
    "neuro_exam": _form(NEURO_ITEMS, comments=True),
    "cognitive_test": _form(COGNITIVE_ITEMS),
    "cranial_nerves": _form(CRANIAL_ITEMS, comments=True),
    "sleep_questionnaire": _form(SLEEP_ITEMS, tail=", cnsothcm string"),
    "screening_demographics": (
        "rec_id bigint, f_status string, patno string, event_id string, pag_name string, signcnst int, consntdt string, apprdx int, "
        + ", ".join(f"{c} int" for c in SCREENING_ITEMS)
        + f", ranoscm string, prjenrdt string, referral int, declined string, rsndec string, excluded int, rsnexc int, {_FORM_TAIL}"
    ),
    "medication_orders": "member_id bigint, order_date string, drug_name string, order_qty int",
    "lab_results": (
        "member_id bigint, date_resulted string, result_name string, numeric_result string, units string"
    ),
    "encounters": "encounter_id bigint, member_id bigint, encounter_datetime string, facility string",
    "encounter_dx": "encounter_id bigint, code string",
    "candidate_codes": "list_name string, code string",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
