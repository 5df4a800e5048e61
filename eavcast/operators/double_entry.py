"""Forms entered twice for one visit, compared cell by cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavcast.operators.catalog import all_codebooks
from eavcast.operators.extract import answer_cells, subjects
from eavcast.operators.spread import spread_join
from eavcast.sources.store import Store

VISIT = ("patient_id", "form_type_id", "visit_month")


def repeated_entries(store: Store) -> DataFrame:
    """Every further form of a subject, type and visit month, with the first one (the lowest id)."""
    forms = store.forms.where("visit_month IS NOT NULL").select(*VISIT, F.col("id").alias("form_id"))
    firsts = forms.groupBy(*VISIT).agg(F.min("form_id").alias("first_form_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    known = firsts.drop("_n").join(subjects(store).select("patient_id").distinct(), "patient_id", "left_semi")
    return spread_join(forms, known, list(VISIT)).where("form_id <> first_form_id")


def double_entry_conflicts(store: Store) -> DataFrame:
    """One row per further form and column whose cell differs from the first form's; a missing cell differs from any.

    Only cells that exist are compared: those of both forms are laid side by
    side under the further form's id, and cells without a counterpart stay alone.
    """
    entries = repeated_entries(store)
    codebooks = all_codebooks(store)
    ids = entries.select("form_id").union(entries.select("first_form_id")).distinct()
    compared = store.with_table("form_responses", spread_join(store.form_responses, ids, "form_id", "left_semi"))
    cells = answer_cells(compared, codebooks, keys=("form_type_id",))
    own = entries.join(cells, ["form_id", "form_type_id"]).select(
        "form_id", "col_pos", "column", "value", F.lit(None).cast("string").alias("first_value"))
    first = cells.select(F.col("form_id").alias("first_form_id"), "form_type_id", "col_pos", "column", F.col("value").alias("first_value"))
    firsts = spread_join(entries, first, ["first_form_id", "form_type_id"]).select(
        "form_id", "col_pos", "column", F.lit(None).cast("string").alias("value"), "first_value")
    # Cells are never null, so the largest of a cell and nothing is the cell.
    side_by_side = own.union(firsts.select(*own.columns)).groupBy("form_id", "col_pos", "column").agg(
        F.max("first_value").alias("first_value"), F.max("value").alias("value"))
    return side_by_side.where(~F.col("value").eqNullSafe(F.col("first_value"))).join(entries, "form_id").select(
        *VISIT, "first_form_id", "form_id", "col_pos", "column", "first_value", "value")


def _sql() -> str:
    from eavcast.plans.extraction import ALL_FORM_TYPES_SQL

    return f"""
WITH ex AS ({ALL_FORM_TYPES_SQL}),
g AS (
  SELECT id AS form_id, patient_id, form_type_id, visit_month,
         min(id) OVER (PARTITION BY patient_id, form_type_id, visit_month) AS first_form_id
  FROM forms WHERE visit_month IS NOT NULL AND patient_id IN (SELECT id FROM patients WHERE idsubj <> '000000')
), k AS (
  SELECT DISTINCT g.*, ex.col_pos, ex."column"
  FROM g JOIN ex ON ex.form_id IN (g.form_id, g.first_form_id) AND ex.col_pos IS NOT NULL WHERE g.form_id <> g.first_form_id
)
SELECT k.patient_id, k.form_type_id, k.visit_month, k.first_form_id, k.form_id, k.col_pos, k."column",
       a.value AS first_value, b.value
FROM k LEFT JOIN ex a ON a.form_id = k.first_form_id AND a.col_pos = k.col_pos
LEFT JOIN ex b ON b.form_id = k.form_id AND b.col_pos = k.col_pos
WHERE a.value IS DISTINCT FROM b.value
"""


# Reference SQL (DuckDB dialect) for the cells on which repeated entries disagree.
DOUBLE_ENTRY_CONFLICTS_SQL = _sql()
