"""Answer rows: exact-copy removal and the answer an extract keeps per input.

The answer table is the largest table and can be heavily skewed (one
training form saved over and over may hold a large share of all rows).
Everything here is expressed as hash aggregations with map-side partial
aggregation, so a hot form is reduced inside each map task before any
shuffle, never gathered whole into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavcast.operators.sizing import bounded_broadcast

RESPONSE_COLUMNS = (
    "id", "form_id", "form_part_elem_input_id", "var_name", "val", "resp_precision", "entered_at",
)


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Re-delivered copies counted once.

    Rows equal in ``id`` are exact copies, so a plain ``distinct`` over the
    selected columns removes them; it plans as a hash aggregate with
    map-side combining (``dropDuplicates`` on the id alone would need a sort
    aggregate to carry the string columns).
    """
    return responses.distinct()


def first_answers(responses: DataFrame, inputs: DataFrame | None = None) -> DataFrame:
    """The lowest-id answer per (form, input), for answers with an input id.

    ``inputs`` (a frame with ``input_id``), when given, restricts the answers
    to those inputs before the aggregation.  The minimum of a struct led by
    ``id`` picks the earliest answer; exact copies share the id and values,
    so copies need no separate pass.
    Returns ``form_id, input_id, id, val, resp_precision, entered_at``.
    """
    r = responses.where(F.col("form_part_elem_input_id").isNotNull())
    if inputs is not None:
        wanted = inputs.select(F.col("input_id").alias("form_part_elem_input_id")).distinct()
        r = r.join(bounded_broadcast(wanted), "form_part_elem_input_id", "left_semi")
    agg = r.groupBy("form_id", F.col("form_part_elem_input_id").alias("input_id")).agg(
        F.min(F.struct("id", "val", "resp_precision", "entered_at")).alias("_first")
    )
    return agg.select(
        "form_id", "input_id", F.col("_first.id").alias("id"), F.col("_first.val").alias("val"),
        F.col("_first.resp_precision").alias("resp_precision"),
        F.col("_first.entered_at").alias("entered_at"),
    )


def dedupe_responses(responses: DataFrame) -> DataFrame:
    """One answer per (form, input), the lowest id; history answers (no input id) all kept.

    Copies are removed; columns are unchanged.  The kept row of a keyed answer
    comes straight out of the partial-aggregating minimum, in one pass.
    """
    keyed = responses.where(F.col("form_part_elem_input_id").isNotNull()).groupBy(
        "form_id", "form_part_elem_input_id"
    ).agg(F.min(F.struct(*RESPONSE_COLUMNS)).alias("_r")).select("_r.*")
    history = distinct_responses(responses.where(F.col("form_part_elem_input_id").isNull()))
    return keyed.unionByName(history).select(*RESPONSE_COLUMNS)


# Reference SQL (DuckDB dialect) for the deduplicated answer table.
DEDUPE_RESPONSES_SQL = """
WITH d AS (SELECT DISTINCT * FROM form_responses)
SELECT id, form_id, form_part_elem_input_id, var_name, val, resp_precision, entered_at FROM (
  SELECT *, row_number() OVER (PARTITION BY form_id, form_part_elem_input_id ORDER BY id) AS rn FROM d
  WHERE form_part_elem_input_id IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT id, form_id, form_part_elem_input_id, var_name, val, resp_precision, entered_at FROM d
WHERE form_part_elem_input_id IS NULL
"""
