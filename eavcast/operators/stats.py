"""Descriptive reports over forms and answers: coverage, frequencies, timelines.

Answers are first reduced to distinct (form, input) pairs with a
partial-aggregating group-by, which also absorbs repeated saves of one
form, and only then joined to forms and the catalog-sized codebooks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eavcast.operators.catalog import VALUE_ROLE, all_codebooks, classify_inputs, form_inputs
from eavcast.operators.catalog import build_codebook
from eavcast.operators.extract import HEADER_SUBJECT, answer_cells, extract_rows
from eavcast.operators.responses import distinct_responses, first_answers
from eavcast.operators.sizing import bounded_broadcast, bounded_collect
from eavcast.operators.spread import in_bounded_tasks, spread_join
from eavcast.sources.store import Store


def answered_pairs(store: Store) -> DataFrame:
    """Distinct ``(form_id, input_id)`` having at least one answer (NULL values count)."""
    return store.form_responses.where(F.col("form_part_elem_input_id").isNotNull()).select(
        "form_id", F.col("form_part_elem_input_id").alias("input_id")
    ).distinct()


def _forms(store: Store) -> DataFrame:
    return store.forms.select(F.col("id").alias("form_id"), "form_type_id", "patient_id")


def _value_rows(store: Store) -> DataFrame:
    return all_codebooks(store).where(F.col("role") == F.lit(VALUE_ROLE))


def answer_rates(store: Store) -> DataFrame:
    """Share of a type's forms answering each value column of its codebook."""
    forms = _forms(store)
    per_type = forms.groupBy("form_type_id").agg(F.count(F.lit(1)).alias("forms"))
    cb = bounded_broadcast(_value_rows(store).select("form_type_id", "col_pos", "column", "input_id"))
    answered = answered_pairs(store).join(forms, "form_id").join(cb, ["form_type_id", "input_id"]).groupBy(
        "form_type_id", "col_pos"
    ).agg(F.count(F.lit(1)).alias("answered"))
    return (
        cb.join(per_type, "form_type_id").join(answered, ["form_type_id", "col_pos"], "left")
        .select("form_type_id", "col_pos", "column", "forms",
                F.coalesce("answered", F.lit(0)).cast("long").alias("answered"))
        .withColumn("rate", F.col("answered") / F.col("forms"))
    )


def form_completeness(store: Store) -> DataFrame:
    """Answered codebook inputs out of those the form's type offers, per filled form."""
    cb = bounded_broadcast(_value_rows(store).select("form_type_id", "input_id"))
    inputs = cb.groupBy("form_type_id").agg(F.count(F.lit(1)).cast("int").alias("inputs"))
    forms = _forms(store).join(bounded_broadcast(inputs), "form_type_id")
    answered = answered_pairs(store).join(forms.select("form_id", "form_type_id"), "form_id").join(
        cb, ["form_type_id", "input_id"], "left_semi"
    ).groupBy("form_id").agg(F.count(F.lit(1)).cast("int").alias("answered"))
    return forms.join(answered, "form_id", "left").select(
        "form_id", "form_type_id", "patient_id", "inputs",
        F.coalesce("answered", F.lit(0)).cast("int").alias("answered"),
    ).withColumn("share", F.col("answered") / F.col("inputs"))


def overfilled_forms(store: Store) -> DataFrame:
    """Forms holding more answers than their type has inputs (repeated training saves)."""
    cb = bounded_broadcast(_value_rows(store).select("form_type_id", "input_id"))
    inputs = cb.groupBy("form_type_id").agg(F.count(F.lit(1)).cast("int").alias("inputs"))
    forms = _forms(store).join(bounded_broadcast(inputs), "form_type_id")
    d = distinct_responses(store.form_responses.select("id", "form_id", "form_part_elem_input_id")).where(
        F.col("form_part_elem_input_id").isNotNull()
    )
    per_form = d.groupBy("form_id").agg(F.count(F.lit(1)).alias("responses"))
    answered = answered_pairs(store).join(forms.select("form_id", "form_type_id"), "form_id").join(
        cb, ["form_type_id", "input_id"], "left_semi"
    ).groupBy("form_id").agg(F.count(F.lit(1)).cast("int").alias("answered_inputs"))
    return forms.join(per_form, "form_id").where(F.col("responses") > F.col("inputs")).join(
        answered, "form_id", "left"
    ).select("form_id", "form_type_id", "patient_id", "responses", "inputs",
             F.coalesce("answered_inputs", F.lit(0)).cast("int").alias("answered_inputs"))


def option_frequencies(store: Store) -> DataFrame:
    """For every choice option, in how many forms of its type it was ticked."""
    opts = bounded_broadcast(
        _value_rows(store).where(F.col("nominal")).select("form_type_id", "name", "input_id", "label")
    )
    ticked = answered_pairs(store).join(_forms(store).select("form_id", "form_type_id"), "form_id").join(
        opts.select("form_type_id", "input_id"), ["form_type_id", "input_id"], "left_semi"
    ).groupBy("input_id").agg(F.count(F.lit(1)).alias("forms"))
    return opts.join(ticked, "input_id", "left").select(
        "form_type_id", "name", "input_id", "label", F.coalesce("forms", F.lit(0)).cast("long").alias("forms")
    )


def unanswered_inputs(store: Store) -> DataFrame:
    """Value columns of each type's codebook that no form of that type ever answered."""
    cb = bounded_broadcast(_value_rows(store).select("form_type_id", "col_pos", "column", "input_id"))
    seen = answered_pairs(store).join(_forms(store).select("form_id", "form_type_id"), "form_id").select(
        "form_type_id", "input_id"
    ).distinct()
    return cb.join(seen, ["form_type_id", "input_id"], "left_anti").select(
        "form_type_id", "col_pos", "column", "input_id"
    )


def visit_timeline(store: Store) -> DataFrame:
    """Per subject and form type: number of forms, first and last dates, visit months."""
    subj = store.patients.where(F.col("idsubj") != F.lit(HEADER_SUBJECT)).select(
        F.col("id").alias("patient_id"), "idsubj"
    )
    return store.forms.join(subj, "patient_id").groupBy("patient_id", "idsubj", "form_type_id").agg(
        F.count(F.lit(1)).alias("forms"), F.min("form_date").alias("first_date"),
        F.max("form_date").alias("last_date"),
        F.array_sort(F.collect_set("visit_month")).alias("visit_months"),
    )


def latest_form_per_subject(store: Store) -> DataFrame:
    """The most recent form of each type per subject (date, then visit month, then id)."""
    f = store.forms
    key = F.struct(
        F.col("form_date").isNotNull().alias("_has_date"), "form_date",
        F.col("visit_month").isNotNull().alias("_has_month"), "visit_month", "id",
    )
    best = f.groupBy("patient_id", "form_type_id").agg(F.max(key).alias("_b"))
    return best.select("patient_id", "form_type_id", F.col("_b.id").alias("form_id"),
                       F.col("_b.form_date").alias("form_date"), F.col("_b.visit_month").alias("visit_month"))


def form_type_summary(store: Store) -> DataFrame:
    """Catalog columns, forms, subjects and answers of every form type."""
    cols = _value_rows(store).groupBy("form_type_id").agg(F.count(F.lit(1)).cast("int").alias("columns"))
    forms = _forms(store)
    pats = store.patients.select(F.col("id").alias("patient_id")).distinct()
    per_forms = forms.groupBy("form_type_id").agg(F.count(F.lit(1)).alias("forms"))
    per_subj = forms.join(pats, "patient_id", "left_semi").groupBy("form_type_id").agg(
        F.countDistinct("patient_id").alias("subjects")
    )
    answers = in_bounded_tasks(store.form_responses.select("id", "form_id"), "form_id")
    typed = spread_join(answers, forms.select("form_id", "form_type_id"), "form_id", counted=store.form_responses)
    # Each id is in one task, so what a task holds doesn't grow with the table.
    per_resp = in_bounded_tasks(typed.select("form_type_id", "id"), "id", counted=store.form_responses).distinct() \
        .groupBy("form_type_id").agg(F.count("id").alias("responses"))
    types = store.form_types.select(F.col("id").alias("form_type_id"), "code")
    out = types
    for df in (cols, per_forms, per_subj, per_resp):
        out = out.join(df, "form_type_id", "left")
    return out.select(
        "form_type_id", "code", F.coalesce("columns", F.lit(0)).cast("int").alias("columns"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("forms", "subjects", "responses")],
    )


QUANTILE_ACCURACY = 10_000  # rank error at most 1/accuracy of the count, well within 1%


def entry_delay_quantiles(store: Store) -> DataFrame:
    """Approximate p50 / p90 / p99 of entry delay (hours from form date to entry) per form type."""
    d = distinct_responses(store.form_responses.select("id", "form_id", "entered_at")).where(
        F.col("entered_at").isNotNull()
    )
    f = store.forms.where(F.col("form_date").isNotNull()).select(
        F.col("id").alias("form_id"), "form_type_id", "form_date"
    )
    delay = (F.unix_micros("entered_at") - F.unix_date("form_date").cast("long") * F.lit(86_400_000_000)) / F.lit(
        3_600_000_000.0
    )
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return spread_join(d, f, "form_id", counted=store.form_responses).groupBy("form_type_id").agg(
        F.count(F.lit(1)).alias("responses"), q.alias("_q")
    ).select("form_type_id", "responses", F.col("_q")[0].alias("p50_hours"),
             F.col("_q")[1].alias("p90_hours"), F.col("_q")[2].alias("p99_hours"))


# Base-2 logarithm of the sketch's size: a standard error near 0.4%, far below the 5% promised.
DISTINCT_SKETCH_BITS = 16


def variable_distinct_approx(store: Store) -> DataFrame:
    """Per answered input: exact answer count and distinct values within 5% of the exact count.

    The exact and the approximate count are planned apart: in one aggregate,
    Spark would carry a sketch for every answer.
    """
    r = store.form_responses.where(F.col("form_part_elem_input_id").isNotNull()).select(
        "id", F.col("form_part_elem_input_id").alias("input_id"), "val")
    answers = r.groupBy("input_id").agg(F.countDistinct("id").alias("responses"))
    values = r.where(F.col("val").isNotNull()).groupBy("input_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("val"), DISTINCT_SKETCH_BITS)).alias("distinct_vals"))
    return answers.join(values, "input_id", "left").select(
        "input_id", "responses", F.coalesce("distinct_vals", F.lit(0)).alias("distinct_vals"))


TOP_TEXT_VALUES = 10


def frequent_text_values(store: Store, top: int = TOP_TEXT_VALUES) -> DataFrame:
    """The most frequent answers of every free-text input (top ``top``, ties by value)."""
    free = classify_inputs(form_inputs(store)).where(~F.col("nominal") & ~F.col("date_var")).select(
        F.col("input_id").alias("form_part_elem_input_id")
    )
    d = distinct_responses(store.form_responses.select("id", "form_part_elem_input_id", "val")).where(
        F.col("val").isNotNull()
    ).join(bounded_broadcast(free), "form_part_elem_input_id", "left_semi")
    counts = d.groupBy(F.col("form_part_elem_input_id").alias("input_id"), "val").agg(
        F.count(F.lit(1)).alias("responses")
    )
    w = Window.partitionBy("input_id").orderBy(F.col("responses").desc(), F.col("val"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= F.lit(top)).select(
        "input_id", "rank", "val", "responses"
    )


def other_specify_texts(store: Store) -> DataFrame:
    """Free texts given with 'please specify' options, grouped per option and text."""
    opts = store.form_part_elem_inputs.where(F.col("type_fld_details").isNotNull()).select(
        F.col("id").alias("form_part_elem_input_id"), "name"
    )
    d = distinct_responses(store.form_responses.select("id", "form_id", "form_part_elem_input_id", "resp_precision"))
    return d.where(F.col("resp_precision").isNotNull()).join(bounded_broadcast(opts), "form_part_elem_input_id") \
        .groupBy(F.col("form_part_elem_input_id").alias("input_id"), "name", F.col("resp_precision").alias("text")) \
        .agg(F.count(F.lit(1)).alias("responses"), F.countDistinct("form_id").alias("forms"))


def subject_input_grid(store: Store, form_type: int = 1) -> DataFrame:
    """Dense long extract: every extract row with every codebook column and presence flags.

    The output is by definition rows x columns; it is generated per extract
    row from the column count (a ``sequence`` explode joined to the
    broadcast codebook), and answers are attached by equi-joins.
    """
    cb = build_codebook(store, form_type)
    cbb = bounded_broadcast(cb.select("col_pos", "input_id"))
    n = int(bounded_collect(cb.agg(F.coalesce(F.max("col_pos"), F.lit(0)).alias("n")), 1)[0]["n"])
    grid = extract_rows(store, form_type).select(
        "patient_id", "form_id", F.explode(F.sequence(F.lit(1), F.lit(max(n, 1)))).alias("col_pos")
    )
    if n == 0:
        grid = grid.where(F.lit(False))
    grid = grid.join(cbb, "col_pos")
    present = first_answers(store.form_responses, cb.select("input_id")).select(
        "form_id", "input_id", F.lit(True).alias("_answered")
    )
    cells = answer_cells(store, cb).select("form_id", "col_pos", "value")
    return grid.join(present, ["form_id", "input_id"], "left").join(cells, ["form_id", "col_pos"], "left").select(
        "patient_id", "form_id", "col_pos", F.col("form_id").isNotNull().alias("form_exists"),
        F.coalesce("_answered", F.lit(False)).alias("answered"), "value",
    )


def _cb_sql(form_type=None):
    from eavcast.operators.catalog import _codebook_sql

    return _codebook_sql(form_type)


_PAIRS = "SELECT DISTINCT form_id, form_part_elem_input_id AS input_id FROM form_responses " \
         "WHERE form_part_elem_input_id IS NOT NULL"

# Reference SQL (DuckDB dialect) for the descriptive reports, over the store tables as views.
ANSWER_RATES_SQL = f"""
WITH cb AS (SELECT * FROM ({_cb_sql()}) WHERE role = 'value'),
pt AS (SELECT form_type_id, count(*) AS forms FROM forms GROUP BY 1),
a AS (
  SELECT cb.form_type_id, cb.col_pos, count(*) AS answered
  FROM ({_PAIRS}) p JOIN forms f ON f.id = p.form_id
  JOIN cb ON cb.form_type_id = f.form_type_id AND cb.input_id = p.input_id GROUP BY 1, 2
)
SELECT cb.form_type_id, cb.col_pos, cb."column", pt.forms, coalesce(a.answered, 0) AS answered,
       coalesce(a.answered, 0) / pt.forms AS rate
FROM cb JOIN pt ON pt.form_type_id = cb.form_type_id
LEFT JOIN a ON a.form_type_id = cb.form_type_id AND a.col_pos = cb.col_pos
"""

FORM_COMPLETENESS_SQL = f"""
WITH cb AS (SELECT * FROM ({_cb_sql()}) WHERE role = 'value'),
n AS (SELECT form_type_id, CAST(count(*) AS INTEGER) AS inputs FROM cb GROUP BY 1),
a AS (
  SELECT p.form_id, CAST(count(*) AS INTEGER) AS answered FROM ({_PAIRS}) p JOIN forms f ON f.id = p.form_id
  JOIN cb ON cb.form_type_id = f.form_type_id AND cb.input_id = p.input_id GROUP BY 1
)
SELECT f.id AS form_id, f.form_type_id, f.patient_id, n.inputs, coalesce(a.answered, 0) AS answered,
       coalesce(a.answered, 0) / n.inputs AS share
FROM forms f JOIN n ON n.form_type_id = f.form_type_id LEFT JOIN a ON a.form_id = f.id
"""

OVERFILLED_FORMS_SQL = f"""
WITH cb AS (SELECT * FROM ({_cb_sql()}) WHERE role = 'value'),
n AS (SELECT form_type_id, CAST(count(*) AS INTEGER) AS inputs FROM cb GROUP BY 1),
r AS (SELECT form_id, count(DISTINCT id) AS responses FROM form_responses
      WHERE form_part_elem_input_id IS NOT NULL GROUP BY 1),
a AS (
  SELECT p.form_id, CAST(count(*) AS INTEGER) AS answered_inputs FROM ({_PAIRS}) p
  JOIN forms f ON f.id = p.form_id
  JOIN cb ON cb.form_type_id = f.form_type_id AND cb.input_id = p.input_id GROUP BY 1
)
SELECT f.id AS form_id, f.form_type_id, f.patient_id, r.responses, n.inputs,
       coalesce(a.answered_inputs, 0) AS answered_inputs
FROM forms f JOIN n ON n.form_type_id = f.form_type_id JOIN r ON r.form_id = f.id
LEFT JOIN a ON a.form_id = f.id WHERE r.responses > n.inputs
"""

OPTION_FREQUENCIES_SQL = f"""
WITH cb AS (SELECT * FROM ({_cb_sql()}) WHERE role = 'value' AND nominal),
t AS (
  SELECT p.input_id, count(*) AS forms FROM ({_PAIRS}) p JOIN forms f ON f.id = p.form_id
  JOIN cb ON cb.form_type_id = f.form_type_id AND cb.input_id = p.input_id GROUP BY 1
)
SELECT cb.form_type_id, cb.name, cb.input_id, cb.label, coalesce(t.forms, 0) AS forms
FROM cb LEFT JOIN t ON t.input_id = cb.input_id
"""

UNANSWERED_INPUTS_SQL = f"""
WITH cb AS (SELECT * FROM ({_cb_sql()}) WHERE role = 'value'),
seen AS (SELECT DISTINCT f.form_type_id, p.input_id FROM ({_PAIRS}) p JOIN forms f ON f.id = p.form_id)
SELECT cb.form_type_id, cb.col_pos, cb."column", cb.input_id FROM cb
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.form_type_id = cb.form_type_id AND s.input_id = cb.input_id)
"""

VISIT_TIMELINE_SQL = """
SELECT f.patient_id, p.idsubj, f.form_type_id, count(*) AS forms, min(f.form_date) AS first_date,
       max(f.form_date) AS last_date,
       coalesce(list(DISTINCT f.visit_month ORDER BY f.visit_month) FILTER (WHERE f.visit_month IS NOT NULL), [])
         AS visit_months
FROM forms f JOIN patients p ON p.id = f.patient_id WHERE p.idsubj <> '000000'
GROUP BY 1, 2, 3
"""

LATEST_FORM_SQL = """
SELECT patient_id, form_type_id, id AS form_id, form_date, visit_month FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id, form_type_id
    ORDER BY form_date DESC NULLS LAST, visit_month DESC NULLS LAST, id DESC) AS rn FROM forms
) WHERE rn = 1
"""

FORM_TYPE_SUMMARY_SQL = f"""
WITH cb AS (SELECT form_type_id, count(*) AS columns FROM ({_cb_sql()}) WHERE role = 'value' GROUP BY 1)
SELECT t.id AS form_type_id, t.code, CAST(coalesce(cb.columns, 0) AS INTEGER) AS columns,
  (SELECT count(*) FROM forms f WHERE f.form_type_id = t.id) AS forms,
  (SELECT count(DISTINCT f.patient_id) FROM forms f WHERE f.form_type_id = t.id
     AND f.patient_id IN (SELECT id FROM patients)) AS subjects,
  (SELECT count(DISTINCT r.id) FROM form_responses r JOIN forms f ON f.id = r.form_id
     WHERE f.form_type_id = t.id) AS responses
FROM form_types t LEFT JOIN cb ON cb.form_type_id = t.id
"""

FREQUENT_TEXT_VALUES_SQL = f"""
WITH free AS (
  SELECT input_id FROM ({_cb_sql()}) WHERE role = 'value' AND NOT nominal AND NOT date_var
), c AS (
  SELECT form_part_elem_input_id AS input_id, val, count(DISTINCT id) AS responses
  FROM form_responses WHERE val IS NOT NULL AND form_part_elem_input_id IN (SELECT input_id FROM free)
  GROUP BY 1, 2
)
SELECT input_id, CAST(rank AS INTEGER) AS rank, val, responses FROM (
  SELECT *, row_number() OVER (PARTITION BY input_id ORDER BY responses DESC, val) AS rank FROM c
) WHERE rank <= 10
"""

OTHER_SPECIFY_TEXTS_SQL = """
SELECT r.form_part_elem_input_id AS input_id, i.name, r.resp_precision AS text,
       count(DISTINCT r.id) AS responses, count(DISTINCT r.form_id) AS forms
FROM form_responses r JOIN form_part_elem_inputs i ON i.id = r.form_part_elem_input_id
WHERE i.type_fld_details IS NOT NULL AND r.resp_precision IS NOT NULL
GROUP BY 1, 2, 3
"""

SUBJECT_INPUT_GRID_SQL = f"""
WITH cb AS ({_cb_sql(1)}),
ex AS ({{extract}}),
rws AS (SELECT DISTINCT patient_id, form_id FROM ex),
pr AS ({_PAIRS})
SELECT r.patient_id, r.form_id, cb.col_pos, r.form_id IS NOT NULL AS form_exists,
       pr.form_id IS NOT NULL AS answered, ex.value
FROM rws r CROSS JOIN cb
LEFT JOIN pr ON pr.form_id = r.form_id AND pr.input_id = cb.input_id
LEFT JOIN ex ON ex.form_id = r.form_id AND ex.col_pos = cb.col_pos
"""


def _grid_sql():
    from eavcast.operators.extract import WHOLE_FORM_EXTRACT_SQL

    return SUBJECT_INPUT_GRID_SQL.replace("{extract}", WHOLE_FORM_EXTRACT_SQL)


SUBJECT_INPUT_GRID_SQL = _grid_sql()
