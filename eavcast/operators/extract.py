"""Whole-form and selected-variable extraction (long to wide).

The extract is built sparse: only answers that exist are aggregated, then
left-joined onto the extract rows (one per subject and form of the type, or
one blank row for a subject without such a form).  Nothing ever crosses
subjects with inputs.  The result is returned long, one row per non-NULL
cell, keyed by ``(patient_id, form_id, col_pos)``; the export writer turns it into one line
per extract row, the saved dataset into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavcast.operators.catalog import PRECISION_ROLE, build_codebook, select_by_prefixes
from eavcast.operators.responses import first_answers
from eavcast.operators.sizing import bounded_broadcast
from eavcast.sources.store import Store

HEADER_SUBJECT = "000000"

ROW_COLUMNS = ("patient_id", "idsubj", "form_id", "date_formulaire", "mois_visite")
LONG_COLUMNS = ROW_COLUMNS + ("col_pos", "column", "value")


def subjects(store: Store) -> DataFrame:
    """Every registered patient except the header pseudo-subject; each id is its own subject."""
    return store.patients.where(F.col("idsubj") != F.lit(HEADER_SUBJECT)).select(
        F.col("id").alias("patient_id"), "idsubj"
    )


def extract_rows(store: Store, form_type: int, subject_rows: DataFrame | None = None) -> DataFrame:
    """One row per (subject, form of the type); a subject without one gets a blank row.

    Forms whose patient is not registered fall out of the left join.
    """
    subj = subjects(store) if subject_rows is None else subject_rows
    forms = store.forms.where(F.col("form_type_id") == F.lit(form_type)).select(
        F.col("id").alias("form_id"), "patient_id",
        F.col("form_date").alias("date_formulaire"), F.col("visit_month").alias("mois_visite"),
    )
    return subj.join(forms, "patient_id", "left").select(*ROW_COLUMNS)


def cells_from_answers(answers: DataFrame, codebook: DataFrame, decode: bool = True,
                       keys: tuple = ()) -> DataFrame:
    """Non-NULL cells from first answers ``(form_id, input_id, val, resp_precision)``.

    A value column holds the option label for a nominal input (whatever was
    stored) when ``decode`` is set, else the stored value; a precision column
    holds the answer's free-text precision.  ``keys`` are extra codebook
    columns carried onto the cells (``form_type_id`` when several codebooks
    are combined).
    """
    cb = bounded_broadcast(codebook.select(*keys, "col_pos", "column", "role", "input_id", "label", "nominal"))
    joined = answers.join(cb, "input_id")
    value = F.when(
        F.col("role") == F.lit(PRECISION_ROLE), F.col("resp_precision")
    ).when(
        F.col("nominal") & F.lit(decode), F.col("label")
    ).otherwise(F.col("val"))
    return joined.select("form_id", *keys, "col_pos", "column", value.alias("value")).where(
        F.col("value").isNotNull()
    )


def answer_cells(store: Store, codebook: DataFrame, decode: bool = True, keys: tuple = ()) -> DataFrame:
    """Non-NULL cells ``(form_id, col_pos, column, value)`` of every form answering the codebook.

    The answer per (form, input) is the lowest response id.
    """
    answers = first_answers(store.form_responses, codebook.select("input_id"))
    return cells_from_answers(answers, codebook, decode, keys)


def long_extract(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Attach cells to extract rows; a row without cells keeps one all-NULL cell."""
    return rows.join(cells, "form_id", "left").select(*LONG_COLUMNS)


def extract_form(store: Store, form_type: int = 1, decode: bool = True,
                 codebook: DataFrame | None = None,
                 subject_rows: DataFrame | None = None) -> DataFrame:
    """Whole-form extract of one form type for all subjects, long shape (uncleaned values)."""
    cb = build_codebook(store, form_type) if codebook is None else codebook
    return long_extract(extract_rows(store, form_type, subject_rows), answer_cells(store, cb, decode))


def raw_value_pivot(store: Store, form_type: int = 1) -> DataFrame:
    """The whole-form extract with stored codes instead of option labels, for data checking."""
    return extract_form(store, form_type, decode=False)


def selected_codebook(store: Store, form_type: int = 3, prefixes: DataFrame | None = None) -> DataFrame:
    p = store.std_vars if prefixes is None else prefixes
    return select_by_prefixes(build_codebook(store, form_type), p)


def extract_selected(store: Store, form_type: int = 3, prefixes: DataFrame | None = None) -> DataFrame:
    """Extract limited to variables whose names start with one of the prefixes (case ignored)."""
    return extract_form(store, form_type, codebook=selected_codebook(store, form_type, prefixes))


def cohort_subjects(store: Store, cohort_numbers: DataFrame) -> DataFrame:
    """Subjects whose idsubj is among the cohort's valid numbers (the header number excluded)."""
    wanted = cohort_numbers.select("idsubj").where(F.col("idsubj") != F.lit(HEADER_SUBJECT)).distinct()
    return subjects(store).join(wanted, "idsubj", "left_semi").select("patient_id", "idsubj")


def _extract_rows_sql(form_type: int) -> str:
    return f"""
  SELECT s.id AS patient_id, s.idsubj, f.id AS form_id, f.form_date AS date_formulaire,
         f.visit_month AS mois_visite
  FROM (SELECT * FROM patients WHERE idsubj <> '000000') s
  LEFT JOIN (SELECT * FROM forms WHERE form_type_id = {int(form_type)}) f
    ON f.patient_id = s.id
"""


def _whole_form_extract_sql(form_type: int, decode: bool = True, codebook_sql: str | None = None) -> str:
    from eavcast.operators.catalog import _codebook_sql

    nominal_value = "cb.label" if decode else "fa.val"
    cb_sql = _codebook_sql(form_type) if codebook_sql is None else codebook_sql
    return f"""
WITH cb AS ({cb_sql}),
rws AS ({_extract_rows_sql(form_type)}),
fa AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY form_id, form_part_elem_input_id ORDER BY id) AS rn
    FROM form_responses WHERE form_part_elem_input_id IS NOT NULL
  ) WHERE rn = 1
),
cells AS (
  SELECT fa.form_id, cb.col_pos, cb."column",
         CASE WHEN cb.role = 'precision' THEN fa.resp_precision
              WHEN cb.nominal THEN {nominal_value} ELSE fa.val END AS value
  FROM fa JOIN cb ON cb.input_id = fa.form_part_elem_input_id
)
SELECT r.patient_id, r.idsubj, r.form_id, r.date_formulaire, r.mois_visite,
       c.col_pos, c."column", c.value
FROM rws r LEFT JOIN (SELECT * FROM cells WHERE value IS NOT NULL) c ON c.form_id = r.form_id
"""


# Reference SQL (DuckDB dialect) for the type-1 whole-form extract, long shape.
WHOLE_FORM_EXTRACT_SQL = _whole_form_extract_sql(1)
# Reference SQL for the raw-value variant (stored codes instead of labels).
RAW_VALUE_EXTRACT_SQL = _whole_form_extract_sql(1, decode=False)


def _selected_codebook_sql(form_type: int) -> str:
    from eavcast.operators.catalog import _codebook_sql

    return f"""
SELECT CAST(row_number() OVER (ORDER BY col_pos) AS INTEGER) AS col_pos, "column", role, input_id, name,
       qualname, label, nominal, date_var
FROM ({_codebook_sql(form_type)}) cb0
WHERE EXISTS (SELECT 1 FROM std_vars v WHERE starts_with(lower(cb0.name), lower(v.varname)))
"""


# The subject numbers that a cohort list selects.
COHORT_NUMBERS_SQL = r"""
SELECT DISTINCT idsubj FROM (
  SELECT regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS idsubj FROM cohort_lines
) WHERE regexp_full_match(idsubj, '[0-9]{6}') AND idsubj <> '000000'
"""

# Reference SQL (DuckDB dialect) for the selected-variable (type 3) and cohort-limited extracts.
SELECTED_EXTRACT_SQL = _whole_form_extract_sql(3, codebook_sql=_selected_codebook_sql(3))
COHORT_EXTRACT_SQL = f"SELECT * FROM ({WHOLE_FORM_EXTRACT_SQL}) WHERE idsubj IN ({COHORT_NUMBERS_SQL})"
