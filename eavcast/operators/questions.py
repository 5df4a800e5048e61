"""Choice questions put back together: their answered options, and how they change from visit to visit.

The extract has a column for each option of a question.  Here a question is one
row again, with all its answered options, so that answers can be counted,
checked and followed over time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eavcast.operators.catalog import classify_inputs, form_inputs
from eavcast.operators.extract import subjects
from eavcast.operators.ordering import ordered_blocks, segmented_sequence
from eavcast.operators.sizing import bounded_broadcast
from eavcast.operators.spread import spread_join
from eavcast.sources.store import Store

# Kinds of questions that take one choice.
SINGLE_CHOICE = ("r", "c")

QUESTION = ("form_part_elem_id", "name")


def question_options(store: Store) -> DataFrame:
    """Every option of every choice question, with its ``place`` among the options of its form type."""
    order = Window.partitionBy("form_type_id").orderBy(
        F.asc_nulls_first("pos"), F.asc_nulls_first("val"), "input_id")
    return classify_inputs(form_inputs(store)).where("nominal").select(
        "form_type_id", *QUESTION, "input_id", "label", F.row_number().over(order).alias("place"),
        F.col("type_resp_inputs").isin(*SINGLE_CHOICE).alias("single"))


def answered_questions(store: Store) -> DataFrame:
    """One row per form and choice question with its answered ``options`` (place, input_id, label), in order.

    An option counts as answered whatever value was stored with it.  Answers to
    unknown forms and to inputs of another form type are left out.
    """
    # Repeated answers are dropped before the join, so no form has more rows than its type has options.
    answers = store.form_responses.select("form_id", F.col("form_part_elem_input_id").alias("input_id")).distinct()
    forms = store.forms.select(F.col("id").alias("form_id"), "form_type_id")
    answered = answers.join(bounded_broadcast(question_options(store)), "input_id").join(
        forms, ["form_id", "form_type_id"], "left_semi")
    return answered.groupBy("form_id", *QUESTION, "single").agg(
        F.sort_array(F.collect_list(F.struct("place", "input_id", "label"))).alias("options"))


def question_answers(store: Store) -> DataFrame:
    """One row per form and answered choice question.

    ``input_ids`` and ``labels`` list the answered options in the order of the
    form; ``conflict`` marks several answers to a question that takes one.
    """
    return answered_questions(store).select(
        "form_id", *QUESTION, F.col("options.input_id").alias("input_ids"), F.col("options.label").alias("labels"),
        (F.col("single") & (F.size("options") > 1)).alias("conflict"))


def consecutive_forms(store: Store) -> DataFrame:
    """Each subject's forms with the one before of the same type, by visit month, date and id.

    Forms of unknown subjects or without a visit month have no place in the sequence.
    """
    key, order = ["patient_id", "form_type_id"], ["visit_month", "form_date", "form_id"]
    forms = store.forms.where("visit_month IS NOT NULL").select(F.col("id").alias("form_id"), *key, *order[:2])
    placed = spread_join(forms, subjects(store).select("patient_id").distinct(), "patient_id", "left_semi")
    numbered = segmented_sequence(ordered_blocks(placed, key + order), key, order, "form_id", "_number", "previous_form_id")
    return numbered.where("previous_form_id IS NOT NULL").select("patient_id", "form_id", "previous_form_id")


def visit_answer_changes(store: Store) -> DataFrame:
    """Choice questions answered differently than in the subject's form before.

    ``lost`` and ``gained`` are the labels of the options answered only then and
    only now.  A question that one of the two forms leaves open is no change.
    """
    answers = answered_questions(store).select("form_id", *QUESTION, "options")
    before = answers.select(F.col("form_id").alias("previous_form_id"), *QUESTION, F.col("options").alias("before"))
    pairs = consecutive_forms(store).join(answers, "form_id").join(before, ["previous_form_id", *QUESTION])

    def only_in(own: str, other: str) -> F.Column:
        unshared = F.filter(own, lambda o: ~F.array_contains(F.col(other)["input_id"], o["input_id"]))
        return F.transform(unshared, lambda o: o["label"])

    changes = pairs.select("patient_id", "form_id", "previous_form_id", *QUESTION,
                           only_in("before", "options").alias("lost"), only_in("options", "before").alias("gained"))
    return changes.where((F.size("lost") > 0) | (F.size("gained") > 0))


_ANSWERED_SQL = """
WITH o AS (
  SELECT p.form_type_id, i.form_part_elem_id, i.name, i.id AS input_id, i.pos, i.val,
         coalesce(i.text_fr, CAST(i.val AS VARCHAR), CAST(i.pos AS VARCHAR), '??') AS label,
         e.type_resp_inputs IN ('r', 'c') AS single
  FROM form_parts p JOIN form_part_elems e ON e.form_part_id = p.id
  JOIN form_part_elem_inputs i ON i.form_part_elem_id = e.id
  WHERE e.type_resp_inputs IN ('cb', 'r', 'c') AND (i.text_fr IS NOT NULL OR i.val IS NOT NULL)
    AND NOT (lower(i.name) LIKE '%nom' OR lower(i.name) LIKE '%name')
), a AS (
  SELECT DISTINCT r.form_id, o.*
  FROM form_responses r JOIN o ON o.input_id = r.form_part_elem_input_id
  JOIN forms f ON f.id = r.form_id AND f.form_type_id = o.form_type_id
)"""

# Reference SQL (DuckDB dialect) for the answered questions and for their changes between visits.
QUESTION_ANSWERS_SQL = _ANSWERED_SQL + """
SELECT form_id, form_part_elem_id, name,
       list(input_id ORDER BY pos NULLS FIRST, val NULLS FIRST, input_id) AS input_ids,
       list(label ORDER BY pos NULLS FIRST, val NULLS FIRST, input_id) AS labels,
       single AND count(*) > 1 AS conflict
FROM a GROUP BY form_id, form_part_elem_id, name, single
"""

VISIT_ANSWER_CHANGES_SQL = _ANSWERED_SQL + """, s AS (
  SELECT patient_id, id AS form_id, lag(id) OVER (PARTITION BY patient_id, form_type_id
           ORDER BY visit_month, form_date NULLS FIRST, id) AS previous_form_id
  FROM forms WHERE visit_month IS NOT NULL AND patient_id IN (SELECT id FROM patients WHERE idsubj <> '000000')
), both_answered AS (
  SELECT DISTINCT s.*, n.form_part_elem_id, n.name FROM s JOIN a n ON n.form_id = s.form_id
  JOIN a b ON b.form_id = s.previous_form_id AND b.form_part_elem_id = n.form_part_elem_id AND b.name = n.name
), d AS (
  SELECT q.*, a.label, a.pos, a.val, a.input_id, a.form_id = q.form_id AS now
  FROM both_answered q JOIN a ON a.form_id IN (q.form_id, q.previous_form_id)
   AND a.form_part_elem_id = q.form_part_elem_id AND a.name = q.name
  WHERE NOT EXISTS (SELECT 1 FROM a x WHERE x.input_id = a.input_id AND x.form_id <> a.form_id
                    AND x.form_id IN (q.form_id, q.previous_form_id))
)
SELECT patient_id, form_id, previous_form_id, form_part_elem_id, name,
       coalesce(list(label ORDER BY pos NULLS FIRST, val NULLS FIRST, input_id) FILTER (WHERE NOT now), []) AS lost,
       coalesce(list(label ORDER BY pos NULLS FIRST, val NULLS FIRST, input_id) FILTER (WHERE now), []) AS gained
FROM d GROUP BY patient_id, form_id, previous_form_id, form_part_elem_id, name
"""
