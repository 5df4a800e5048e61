"""Answer-text operators: export cleaning, Latin-1 transliteration, name matching, visit merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavcast.functions.text import clean_text, to_latin1, with_folded
from eavcast.operators.catalog import history_layout
from eavcast.operators.responses import distinct_responses
from eavcast.operators.sizing import bounded_broadcast
from eavcast.sources.store import Store


def clean_text_cells(store: Store) -> DataFrame:
    """Every distinct answer's value and precision, cleaned for export."""
    d = distinct_responses(store.form_responses.select("id", "val", "resp_precision"))
    return d.select("id", clean_text("val").alias("val_clean"), clean_text("resp_precision").alias("precision_clean"))


def to_latin1_cells(store: Store) -> DataFrame:
    """Every distinct answer's value transliterated to Latin-1."""
    d = distinct_responses(store.form_responses.select("id", "val"))
    return d.select("id", to_latin1("val").alias("val_latin1"))


def collated_name_match(store: Store, form_type: int = 11) -> DataFrame:
    """Match history answer names to layout episode names ignoring case and accents."""
    lay = history_layout(store, form_type)
    names = lay.select(F.concat_ws("_", "stem", F.col("episode").cast("string")).alias("matched_name")).distinct()
    keyed = with_folded(names, "matched_name", "_key").groupBy("_key").agg(F.min("matched_name").alias("matched_name"))
    answers = distinct_responses(
        store.form_responses.where(F.col("form_part_elem_input_id").isNull()).select("id", "var_name")
    )
    folded = with_folded(answers, "var_name", "_key")
    return folded.join(bounded_broadcast(keyed), "_key", "left").select(
        "id", "var_name", "matched_name",
        F.when(F.col("matched_name").isNotNull(), F.col("var_name") == F.col("matched_name")).alias("exact"),
    )


def merged_visit_extract(store: Store, history_type: int = 11) -> DataFrame:
    """Cells of every form type filled at a visit, one group per (subject, visit month).

    Whole-form cells of every non-history type and the slot cells of the
    history type are combined; a column is named ``<form code>.<column>`` so
    that columns of different types never collide.  A form without a visit
    month can't be placed at a visit: it keeps its cells under a null month,
    marked by ``visit_known`` being false, as a group of its own.  Long shape
    keyed by (patient_id, mois_visite, form_id, column); ``wide_visits``
    pivots it.
    """
    from eavcast.operators.history import extract_history
    from eavcast.plans.extraction import extract_all_form_types

    whole = extract_all_form_types(store).where(F.col("form_type_id") != F.lit(history_type))
    hist = extract_history(store, history_type).drop("overflow").withColumn(
        "form_type_id", F.lit(history_type).cast("long"))
    cells = whole.unionByName(hist).where(F.col("form_id").isNotNull())
    codes = bounded_broadcast(store.form_types.select(F.col("id").alias("form_type_id"), "code"))
    return cells.join(codes, "form_type_id", "left").select(
        "patient_id", "idsubj", "mois_visite", F.col("mois_visite").isNotNull().alias("visit_known"),
        "form_type_id", "form_id", "date_formulaire", "col_pos",
        F.when(F.col("column").isNotNull(), F.concat_ws(".", F.coalesce("code", F.col("form_type_id").cast("string")),
                                                        "column")).alias("column"),
        "value",
    )


def wide_visits(merged: DataFrame) -> DataFrame:
    """One row per (subject, visit month) with all its cells as a map from column to values.

    A column's values are structs of ``form_id`` and ``value``, one for each form
    of the visit that has it: several if forms of one type share the visit.
    Forms without a visit month have a row each.
    """
    keyed = merged.withColumn("_visit", F.when(F.col("visit_known"), F.concat(F.lit("month "), "mois_visite"))
                              .otherwise(F.concat(F.lit("form "), "form_id")))
    cells = keyed.where(F.col("column").isNotNull()).groupBy("patient_id", "_visit", "column").agg(
        F.sort_array(F.collect_list(F.struct("form_id", "value"))).alias("_values"))
    visits = keyed.groupBy("patient_id", "idsubj", "mois_visite", "visit_known", "_visit").agg(
        F.array_sort(F.collect_set("form_id")).alias("form_ids"))
    packed = cells.groupBy("patient_id", "_visit").agg(
        F.map_from_entries(F.collect_list(F.struct("column", "_values"))).alias("cells"))
    return visits.join(packed, ["patient_id", "_visit"], "left").drop("_visit")


def _sql():
    from eavcast.functions.text import duck_clean_text, duck_to_latin1
    from eavcast.operators.history import _history_layout_sql

    clean = f"""
SELECT id, {duck_clean_text('val')} AS val_clean, {duck_clean_text('resp_precision')} AS precision_clean
FROM (SELECT DISTINCT id, val, resp_precision FROM form_responses)
"""
    latin = f"SELECT id, {duck_to_latin1('val')} AS val_latin1 FROM (SELECT DISTINCT id, val FROM form_responses)"
    collated = f"""
WITH lay AS ({_history_layout_sql(11)}),
n AS (SELECT DISTINCT stem || '_' || CAST(episode AS VARCHAR) AS matched_name FROM lay),
k AS (SELECT lower(strip_accents(matched_name)) AS key, min(matched_name) AS matched_name FROM n GROUP BY 1),
r AS (SELECT DISTINCT id, var_name FROM form_responses WHERE form_part_elem_input_id IS NULL)
SELECT r.id, r.var_name, k.matched_name,
       CASE WHEN k.matched_name IS NOT NULL THEN r.var_name = k.matched_name END AS exact
FROM r LEFT JOIN k ON k.key = lower(strip_accents(r.var_name))
"""
    return clean, latin, collated


# Reference SQL (DuckDB dialect) for export cleaning, transliteration and accent-insensitive matching.
CLEAN_TEXT_CELLS_SQL, TO_LATIN1_SQL, COLLATED_NAME_MATCH_SQL = _sql()
