"""Repeating-history extraction: episode answers spread into fixed slot columns.

A history answer is identified by name only, ``<stem>_<episode>``, and one
(form, name) may carry several values.  The j-th value by ascending response
id fills slot j; values beyond the stem's capacity are dropped and counted.

Ranking uses ``dense_rank`` filtered by a literal bound, which Spark turns
into a map-side window group limit: each task keeps only the first few
values of every (form, name) before the shuffle, so even a form holding a
large share of all answers never lands whole in one task.  Value counts
are partial-aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eavcast.operators.catalog import history_layout
from eavcast.operators.extract import COHORT_NUMBERS_SQL, LONG_COLUMNS, extract_rows
from eavcast.operators.ordering import ordered_blocks, segmented_sequence
from eavcast.operators.sizing import bounded_broadcast, bounded_collect
from eavcast.sources.store import Store


def layout_names(layout: DataFrame) -> DataFrame:
    """One row per episode name ``<stem>_<idx>`` of the layout, with its capacity."""
    return layout.select(
        F.concat_ws("_", "stem", F.col("episode").cast("string")).alias("name"),
        "stem", "episode", "max_occ",
    ).distinct().withColumn("_lname", F.lower("name"))


def history_values(store: Store, layout: DataFrame) -> DataFrame:
    """Non-NULL history answers whose name is a layout name (case ignored).

    Returns ``form_id, id, val, name, _lname, episode, max_occ``; copies of a
    response share its id and are still present.
    """
    names = bounded_broadcast(layout_names(layout).select("_lname", "name", "episode", "max_occ"))
    r = store.form_responses.where(F.col("val").isNotNull()).select(
        "form_id", "id", "val", F.lower("var_name").alias("_lname")
    )
    return r.join(names, "_lname")


def value_counts(values: DataFrame) -> DataFrame:
    """Distinct values (by response id) per (form, name), with the capacity of the name."""
    return values.groupBy("form_id", "_lname", "name", "episode", "max_occ").agg(
        F.countDistinct("id").alias("n_values")
    )


def ranked_values(values: DataFrame, max_rank: int) -> DataFrame:
    """Values ranked 1, 2, ... by response id within (form, name), up to ``max_rank``.

    Copies share a rank and are then dropped.
    """
    w = Window.partitionBy("form_id", "_lname").orderBy("id")
    ranked = values.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= F.lit(max_rank))
    return ranked.dropDuplicates(["form_id", "_lname", "id"])


def max_capacity(layout: DataFrame) -> int:
    rows = bounded_collect(layout.agg(F.max("max_occ").alias("m")), 1)
    return int(rows[0]["m"] or 1)


def history_cells(store: Store, layout: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Slot cells ``(form_id, col_pos, column, value)`` and per-form ``overflow``."""
    values = history_values(store, layout)
    kept = ranked_values(values, max_capacity(layout)).where(F.col("_rank") <= F.col("max_occ"))
    slots = bounded_broadcast(layout.select(
        F.lower(F.concat_ws("_", "stem", F.col("episode").cast("string"))).alias("_lname"),
        F.coalesce(F.col("slot"), F.lit(1)).alias("_rank"), "col_pos", "column",
    ))
    cells = kept.join(slots, ["_lname", "_rank"]).select(
        "form_id", "col_pos", "column", F.col("val").alias("value")
    )
    overflow = value_counts(values).groupBy("form_id").agg(
        F.sum(F.greatest(F.col("n_values") - F.col("max_occ"), F.lit(0))).cast("int").alias("overflow")
    )
    return cells, overflow


def extract_history(store: Store, form_type: int = 11, layout: DataFrame | None = None,
                    subject_rows: DataFrame | None = None) -> DataFrame:
    """History extract of one form type, long shape, with the per-row ``overflow`` count.

    ``subject_rows`` limits it to those subjects.
    """
    lay = history_layout(store, form_type) if layout is None else layout
    cells, overflow = history_cells(store, lay)
    rows = extract_rows(store, form_type, subject_rows)
    return (
        rows.join(cells, "form_id", "left")
        .join(overflow, "form_id", "left")
        .select(*LONG_COLUMNS, F.coalesce("overflow", F.lit(0)).cast("int").alias("overflow"))
    )


def history_overflow_report(store: Store, form_type: int = 11) -> DataFrame:
    """Answers lost to slot limits: one row per (form, name) holding more values than slots."""
    lay = history_layout(store, form_type)
    forms = store.forms.where(F.col("form_type_id") == F.lit(form_type)).select(F.col("id").alias("form_id"))
    values = history_values(store, lay).join(forms, "form_id", "left_semi")
    over = value_counts(values).where(F.col("n_values") > F.col("max_occ"))
    lost = values.join(over.select("form_id", "_lname"), ["form_id", "_lname"], "left_semi").distinct()
    # Ranks by a segmented scan over blocks: a (form, name) with a great many
    # values is spread over many tasks.
    blocked = ordered_blocks(lost, ["form_id", "_lname", "id"])
    lost = segmented_sequence(blocked, ["form_id", "_lname"], ["id"], "val", "_rank").where(
        F.col("_rank") > F.col("max_occ"))
    dropped = lost.groupBy("form_id", "_lname").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_rank", "val"))), lambda s: s["val"])
        .alias("dropped_values")
    )
    return over.join(dropped, ["form_id", "_lname"]).select(
        "form_id", "name", F.col("n_values").cast("int").alias("n_values"), "max_occ",
        (F.col("n_values") - F.col("max_occ")).cast("int").alias("dropped"), "dropped_values",
    )


def history_summary(store: Store, form_type: int = 11) -> DataFrame:
    """Per history form: episodes with values, values, values kept and dropped."""
    lay = history_layout(store, form_type)
    counts = value_counts(history_values(store, lay)).groupBy("form_id").agg(
        F.countDistinct("episode").cast("int").alias("episodes"),
        F.sum("n_values").alias("n_values"),
        F.sum(F.least(F.col("n_values"), F.col("max_occ"))).alias("kept"),
    )
    forms = store.forms.where(F.col("form_type_id") == F.lit(form_type)).select(
        F.col("id").alias("form_id"), "patient_id"
    )
    return forms.join(counts, "form_id", "left").select(
        "form_id", "patient_id",
        F.coalesce("episodes", F.lit(0)).cast("int").alias("episodes"),
        F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"),
        F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
        (F.coalesce("n_values", F.lit(0)) - F.coalesce("kept", F.lit(0))).cast("long").alias("dropped"),
    )


def _history_layout_sql(form_type: int) -> str:
    return f"""
WITH inp AS (
  SELECT lower(i.name) AS lstem, min(i.pos) AS stem_pos
  FROM form_parts p
  JOIN form_part_elems e ON e.form_part_id = p.id
  JOIN form_part_elem_inputs i ON i.form_part_elem_id = e.id
  WHERE e.type_resp_inputs IS NOT NULL AND p.form_type_id = {int(form_type)}
  GROUP BY 1
), ep AS (
  SELECT x.var_name AS stem, x.idx AS episode, x.max_occ, inp.stem_pos
  FROM idxs x JOIN inp ON lower(x.var_name) = inp.lstem
  WHERE x.max_occ >= 1
), sl AS (
  SELECT stem, episode, max_occ, stem_pos,
         CASE WHEN max_occ > 1 THEN s END AS slot
  FROM (SELECT *, unnest(generate_series(1, max_occ)) AS s FROM ep)
)
SELECT CAST(row_number() OVER (ORDER BY episode NULLS FIRST, stem_pos NULLS FIRST, stem,
                                slot NULLS FIRST) AS INTEGER) AS col_pos,
       CASE WHEN slot IS NULL THEN stem || '_' || CAST(episode AS VARCHAR)
            ELSE stem || '_' || CAST(episode AS VARCHAR) || '_' || CAST(slot AS VARCHAR) END
         AS "column",
       stem, episode, CAST(slot AS INTEGER) AS slot, max_occ,
       NOT (lower(stem) LIKE '%date%') AS nominal, lower(stem) LIKE '%date%' AS date_var
FROM sl
"""


def _history_values_sql(form_type: int) -> str:
    return f"""
lay AS ({_history_layout_sql(form_type)}),
names AS (
  SELECT DISTINCT stem || '_' || CAST(episode AS VARCHAR) AS name,
         lower(stem || '_' || CAST(episode AS VARCHAR)) AS lname, episode, max_occ
  FROM lay
),
v AS (
  SELECT DISTINCT r.form_id, r.id, r.val, n.name, n.lname, n.episode, n.max_occ
  FROM form_responses r JOIN names n ON lower(r.var_name) = n.lname
  WHERE r.val IS NOT NULL
),
rk AS (
  SELECT *, row_number() OVER (PARTITION BY form_id, lname ORDER BY id) AS rn,
         count(*) OVER (PARTITION BY form_id, lname) AS n
  FROM v
)"""


def _history_extract_sql(form_type: int) -> str:
    from eavcast.operators.extract import _extract_rows_sql

    return f"""
WITH {_history_values_sql(form_type)},
cells AS (
  SELECT rk.form_id, lay.col_pos, lay."column", rk.val AS value
  FROM rk JOIN lay
    ON lower(lay.stem || '_' || CAST(lay.episode AS VARCHAR)) = rk.lname
   AND coalesce(lay.slot, 1) = rk.rn
),
ov AS (
  SELECT form_id, sum(greatest(n - max_occ, 0)) AS overflow
  FROM (SELECT DISTINCT form_id, lname, n, max_occ FROM rk) GROUP BY form_id
),
rws AS ({_extract_rows_sql(form_type)})
SELECT r.patient_id, r.idsubj, r.form_id, r.date_formulaire, r.mois_visite,
       c.col_pos, c."column", c.value, CAST(coalesce(ov.overflow, 0) AS INTEGER) AS overflow
FROM rws r LEFT JOIN cells c ON c.form_id = r.form_id LEFT JOIN ov ON ov.form_id = r.form_id
"""


# Reference SQL (DuckDB dialect) for the type-11 history layout and history extract.
HISTORY_LAYOUT_SQL = _history_layout_sql(11)
HISTORY_EXTRACT_SQL = _history_extract_sql(11)

# Reference SQL for the history extract of the subjects on a cohort list.
HISTORY_COHORT_SQL = f"SELECT * FROM ({HISTORY_EXTRACT_SQL}) WHERE idsubj IN ({COHORT_NUMBERS_SQL})"

# Reference SQL for the overflow report and the per-form summary of type 11.
HISTORY_OVERFLOW_SQL = f"""
WITH {_history_values_sql(11)}
SELECT form_id, name, CAST(n AS INTEGER) AS n_values, max_occ,
       CAST(n - max_occ AS INTEGER) AS dropped,
       list(val ORDER BY rn) FILTER (WHERE rn > max_occ) AS dropped_values
FROM rk WHERE n > max_occ AND form_id IN (SELECT id FROM forms WHERE form_type_id = 11)
GROUP BY form_id, name, n, max_occ
"""

HISTORY_SUMMARY_SQL = f"""
WITH {_history_values_sql(11)},
per AS (
  SELECT form_id, count(DISTINCT episode) AS episodes, count(*) AS n_values,
         sum(CASE WHEN rn <= max_occ THEN 1 ELSE 0 END) AS kept
  FROM rk GROUP BY form_id
)
SELECT f.id AS form_id, f.patient_id, CAST(coalesce(per.episodes, 0) AS INTEGER) AS episodes,
       CAST(coalesce(per.n_values, 0) AS BIGINT) AS n_values,
       CAST(coalesce(per.kept, 0) AS BIGINT) AS kept,
       CAST(coalesce(per.n_values, 0) - coalesce(per.kept, 0) AS BIGINT) AS dropped
FROM forms f LEFT JOIN per ON per.form_id = f.id WHERE f.form_type_id = 11
"""
