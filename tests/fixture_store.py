"""A small hand-worked questionnaire store, written as Parquet tables for the tests.

All rows are invented for the tests: three subjects, five forms and a
catalog with a display-only element, a '...name' input, a 'please specify'
option, a name long enough to be shortened and a six-stem history form.
"""

from __future__ import annotations

import datetime as dt

from eavcast.sources.store import SCHEMAS

FORM_TYPES = [(1, "base"), (3, "panel"), (11, "hist")]
FORM_PARTS = [(1, 1, 2), (2, 1, 1), (3, 3, 1), (4, 11, 1)]
FORM_PART_ELEMS = [
    (10, 2, 1, "cb"), (11, 2, 2, "r"), (12, 2, 3, None), (13, 1, 1, "t"), (14, 1, 2, "c"),
    (30, 3, 1, "r"), (31, 3, 2, "t"), (40, 4, 1, "t"),
]
LONG_NAME = "participant_since_last_visit_consulted_emergency_dept_times"
FORM_PART_ELEM_INPUTS = [
    (101, 10, "reason", 1, 1, "Curiosité", None, None),
    (102, 10, "reason", 2, 888, "Autre (précisez) :", "t", None),
    (103, 11, LONG_NAME, 1, 2, None, None, None),
    (104, 13, "test_date", 1, None, None, None, None),
    (105, 13, "comment", 2, None, None, None, None),
    (106, 14, "clinic_name", 1, 1, "Clinique", None, None),
    (107, 14, "date_last_test", 2, 1, "Moins de 3 mois", None, None),
    (108, 12, "intro", 1, None, None, None, None),
    (301, 30, "lab_a_result", 1, 1, "Positif", None, None),
    (302, 30, "lab_a_result", 2, 0, "Négatif", None, None),
    (303, 31, "lab_b_date", 1, None, None, None, None),
    (304, 31, "notes", 2, None, None, None, None),
    (401, 40, "std_name", 1, None, None, None, None),
    (402, 40, "std_symptom", 2, None, None, None, None),
    (403, 40, "std_start_date", 3, None, None, None, None),
    (404, 40, "std_end_date", 4, None, None, None, None),
    (405, 40, "std_treatment", 5, None, None, None, None),
    (406, 40, "std_treatment_name", 6, None, None, None, None),
]
STEMS = ["std_name", "std_symptom", "std_start_date", "std_end_date", "std_treatment", "std_treatment_name"]
CAPACITIES = [4, 3, 1, 1, 1, 1]
IDXS = [
    (idx * 6 + k + 1, stem, idx + 1, cap)
    for idx in range(10) for k, (stem, cap) in enumerate(zip(STEMS, CAPACITIES))
]
STD_VARS = [("lab",), ("lab_a",)]
RENAME_MAP = [(LONG_NAME, "emerg_visits"), (LONG_NAME, "emerg_visits"), ("comment", "cmt"), ("comment", "cmt2")]
PATIENTS = [(0, "000000"), (1, "900001"), (2, "900002"), (3, "900003")]
D = dt.date
FORMS = [
    (1, 1, 1, D(2020, 3, 7), 0), (2, 2, 1, None, 0), (3, 2, 1, D(2020, 6, 1), 3),
    (4, 1, 3, D(2020, 3, 8), 0), (5, 1, 11, D(2020, 3, 9), 0),
]
T0 = dt.datetime(2020, 3, 10, 12, 0, tzinfo=dt.timezone.utc)
FORM_RESPONSES = [
    (1, 1, 101, "reason", "1", None),
    (2, 1, 102, "reason", "888", "ami;radio"),
    (3, 1, 104, "test_date", "2020-02-29", None),
    (4, 1, 105, "comment", "sœur; voisin :", None),
    (5, 1, 106, "clinic_name", "Nord", None),
    (6, 2, 102, "reason", "888", None),
    (7, 2, 103, LONG_NAME, "2", None),
    (8, 3, 105, "comment", "a", None),
    (9, 3, 105, "comment", "b", None),
    (10, 3, 107, "date_last_test", "1", None),
    (11, 4, 302, "lab_a_result", "0", None),
    (12, 4, 304, "notes", "x", None),
    (13, 5, None, "std_name_1", "B", None),
    (14, 5, None, "std_name_1", "A", None),
    (15, 5, None, "std_start_date_1", "2019-05-01", None),
    (16, 5, None, "std_symptom_2", "s1", None),
    (17, 5, None, "std_symptom_2", "s2", None),
    (18, 5, None, "std_symptom_2", "s3", None),
    (19, 5, None, "std_symptom_2", "s4", None),
]
COHORT_LINES = [(1, "900001"), (2, " 900003\r"), (3, "000000"), (4, "12345"), (5, ""), (6, "900001"), (7, "999999")]


def responses_rows():
    return [r + (T0 + dt.timedelta(minutes=r[0]),) for r in FORM_RESPONSES]


TABLES = {
    "form_types": FORM_TYPES, "form_parts": FORM_PARTS, "form_part_elems": FORM_PART_ELEMS,
    "form_part_elem_inputs": FORM_PART_ELEM_INPUTS, "std_vars": STD_VARS, "idxs": IDXS,
    "rename_map": RENAME_MAP, "patients": PATIENTS, "forms": FORMS, "cohort_lines": COHORT_LINES,
}


def write_store(spark, root: str, responses=None) -> str:
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    spark.createDataFrame(responses or responses_rows(), SCHEMAS["form_responses"]).coalesce(1).write.parquet(
        f"{root}/form_responses.parquet")
    return root
