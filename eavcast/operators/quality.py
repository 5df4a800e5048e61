"""Data-quality checks of the catalog and the answers, run before any extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eavcast.functions.names import CHOICE_TYPES
from eavcast.operators.ordering import (
    exclusive_running_max,
    global_running_sum,
    ordered_blocks,
    segmented_sequence,
)
from eavcast.operators.responses import RESPONSE_COLUMNS, distinct_responses
from eavcast.operators.sizing import bounded_broadcast
from eavcast.operators.spread import spread_join
from eavcast.sources.store import Store


def _ids(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.col("id").alias(name)).distinct()


def catalog_validation(store: Store) -> DataFrame:
    """One row per (check, offending catalog row)."""
    types, parts = store.form_types, store.form_parts
    elems, inputs = store.form_part_elems, store.form_part_elem_inputs

    def rows(df, check, table):
        return df.select(F.lit(check).alias("check_name"), F.lit(table).alias("table_name"),
                         F.col("id").alias("row_id"))

    part_bad = parts.join(_ids(types, "form_type_id"), "form_type_id", "left_anti")
    elem_bad = elems.join(_ids(parts, "form_part_id"), "form_part_id", "left_anti")
    input_bad = inputs.join(_ids(elems, "form_part_elem_id"), "form_part_elem_id", "left_anti")
    choice = inputs.join(
        elems.where(F.col("type_resp_inputs").isin(*CHOICE_TYPES)).select(F.col("id").alias("form_part_elem_id")),
        "form_part_elem_id", "left_semi",
    ).where(F.col("text_fr").isNull() & F.col("val").isNull())
    pos_groups = inputs.where(F.col("pos").isNotNull()).groupBy("form_part_elem_id", "pos").agg(
        F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") > 1)
    repeated = inputs.join(pos_groups, ["form_part_elem_id", "pos"], "left_semi")
    typed = inputs.join(
        elems.select(F.col("id").alias("form_part_elem_id"), "form_part_id"), "form_part_elem_id"
    ).join(parts.select(F.col("id").alias("form_part_id"), "form_type_id"), "form_part_id")
    shared = typed.groupBy("form_type_id", "name").agg(
        F.countDistinct("form_part_elem_id").alias("_n_elems")
    ).where(F.col("_n_elems") > 1)
    in_two = typed.join(shared, ["form_type_id", "name"], "left_semi")
    return (
        rows(part_bad, "part_unknown_type", "form_parts")
        .unionByName(rows(elem_bad, "element_unknown_part", "form_part_elems"))
        .unionByName(rows(input_bad, "input_unknown_element", "form_part_elem_inputs"))
        .unionByName(rows(choice, "choice_without_code_or_label", "form_part_elem_inputs"))
        .unionByName(rows(repeated, "repeated_position", "form_part_elem_inputs"))
        .unionByName(rows(in_two, "name_in_two_elements", "form_part_elem_inputs").distinct())
    )


def input_form_types(store: Store) -> DataFrame:
    """``input_id -> form_type_id`` through element and part (catalog-sized)."""
    return store.form_part_elem_inputs.select(F.col("id").alias("input_id"), "form_part_elem_id").join(
        store.form_part_elems.select(F.col("id").alias("form_part_elem_id"), "form_part_id"), "form_part_elem_id"
    ).join(
        store.form_parts.select(F.col("id").alias("form_part_id"), F.col("form_type_id").alias("input_form_type")),
        "form_part_id",
    ).select("input_id", "input_form_type")


def store_integrity_report(store: Store) -> DataFrame:
    """Counts of broken references and repeated rows, one row per check (0 when clean)."""
    forms, patients, r = store.forms, store.patients, store.form_responses
    d = distinct_responses(r.select("id", "form_id", "form_part_elem_input_id"))
    inputs = bounded_broadcast(input_form_types(store))
    # One form may hold any share of all answers.
    joined = spread_join(
        d, forms.select(F.col("id").alias("form_id"), F.col("form_type_id").alias("_ft")), "form_id", "left", counted=r
    ).join(inputs, F.col("form_part_elem_input_id") == F.col("input_id"), "left")

    def count_where(df, cond):
        return df.agg(F.sum(F.when(cond, 1).otherwise(0)).alias("n"))

    has_input = F.col("form_part_elem_input_id").isNotNull()
    checks = [
        ("form_without_patient",
         forms.join(_ids(patients, "patient_id"), "patient_id", "left_anti").agg(F.count(F.lit(1)).alias("n"))),
        ("form_unknown_type",
         forms.join(_ids(store.form_types, "form_type_id"), "form_type_id", "left_anti")
         .agg(F.count(F.lit(1)).alias("n"))),
        ("response_without_form", count_where(joined, F.col("_ft").isNull())),
        ("response_unknown_input", count_where(joined, has_input & F.col("input_id").isNull())),
        ("response_input_other_type",
         count_where(joined, F.col("_ft").isNotNull() & F.col("input_form_type").isNotNull()
                     & (F.col("_ft") != F.col("input_form_type")))),
        ("repeated_response_row", r.agg((F.count(F.lit(1)) - F.countDistinct("id")).alias("n"))),
        ("shared_idsubj",
         patients.groupBy("idsubj").agg(F.count(F.lit(1)).alias("_n"))
         .agg(F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)).alias("n"))),
        ("form_without_date", count_where(forms, F.col("form_date").isNull())),
    ]
    out = None
    for name, df in checks:
        one = df.select(F.lit(name).alias("check_name"), F.coalesce("n", F.lit(0)).cast("long").alias("offending_rows"))
        out = one if out is None else out.unionByName(one)
    return out


QUARANTINE_REASONS = (
    "missing_form", "unknown_input", "input_of_other_type", "unknown_history_name", "superseded",
)


def classify_responses(store: Store) -> DataFrame:
    """Every distinct answer with ``reason`` (NULL when usable), all columns kept.

    The reasons are found on the keys alone; whole answers are shuffled once, to
    remove copies and to get their reason.
    """
    forms = store.forms.select(F.col("id").alias("form_id"), F.col("form_type_id").alias("_form_type"))
    inputs = bounded_broadcast(input_form_types(store))
    hist = bounded_broadcast(store.idxs.select(
        F.lower(F.concat_ws("_", "var_name", F.col("idx").cast("string"))).alias("_hname")
    ).distinct().withColumn("_known_name", F.lit(True)))
    d = (
        store.form_responses.select("id", "form_id", "form_part_elem_input_id", "var_name")
        .join(inputs, F.col("form_part_elem_input_id") == F.col("input_id"), "left")
        .join(hist, F.lower("var_name") == F.col("_hname"), "left")
        .select("id", "form_id", "form_part_elem_input_id", "input_id", "input_form_type", "_known_name").distinct()
    )
    first = d.where(F.col("form_part_elem_input_id").isNotNull()).groupBy("form_id", "form_part_elem_input_id").agg(
        F.min("id").alias("_first_id")
    )
    # One form, and one input of it, may hold any share of all answers.
    j = spread_join(spread_join(d, forms, "form_id", "left", counted=store.form_responses), first,
                    ["form_id", "form_part_elem_input_id"], "left", counted=store.form_responses)
    has_input = F.col("form_part_elem_input_id").isNotNull()
    reason = (
        F.when(F.col("_form_type").isNull(), F.lit("missing_form"))
        .when(has_input & F.col("input_id").isNull(), F.lit("unknown_input"))
        .when(has_input & (F.col("input_form_type") != F.col("_form_type")), F.lit("input_of_other_type"))
        .when(~has_input & F.col("_known_name").isNull(), F.lit("unknown_history_name"))
        .when(has_input & (F.col("id") > F.col("_first_id")), F.lit("superseded"))
    )
    whole = distinct_responses(store.form_responses.repartition("id"))
    return whole.join(j.select("id", reason.alias("reason")), "id").select(*RESPONSE_COLUMNS, "reason")


def quarantine_responses(store: Store) -> DataFrame:
    """``(id, form_id, reason)`` for every distinct answer; NULL reason means accepted."""
    return classify_responses(store).select("id", "form_id", "reason")


def duplicate_responses_report(store: Store) -> DataFrame:
    """Inputs answered more than once in a form, with the answer the extract keeps."""
    d = distinct_responses(store.form_responses).where(F.col("form_part_elem_input_id").isNotNull())
    key = ["form_id", F.col("form_part_elem_input_id").alias("input_id")]
    g = d.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_responses"), F.min(F.struct("id", "val")).alias("_k"),
    ).where(F.col("n_responses") > 1)
    # Distinct values are counted in their own aggregate: (form, input, val)
    # groups first, so a hot form is still split across tasks.
    vals = d.where(F.col("val").isNotNull()).select(*key, "val").distinct().groupBy("form_id", "input_id").agg(
        F.count(F.lit(1)).alias("n_distinct_vals"))
    return g.join(vals, ["form_id", "input_id"], "left").select(
        "form_id", "input_id", "n_responses", F.col("_k.id").alias("kept_id"), F.col("_k.val").alias("kept_val"),
        F.coalesce("n_distinct_vals", F.lit(0)).alias("n_distinct_vals"))


def answer_change_log(store: Store) -> DataFrame:
    """Every successive answer to one input of one form, numbered, with what changed.

    Versions are numbered by a segmented scan over range-partitioned blocks
    (``segmented_sequence``), so an input answered a great many times, as on
    a training form saved over and over, is spread over many tasks.
    """
    d = distinct_responses(store.form_responses.select(
        "id", "form_id", "form_part_elem_input_id", "entered_at", "val")).where(
        F.col("form_part_elem_input_id").isNotNull())
    multi = d.groupBy("form_id", "form_part_elem_input_id").agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") > 1
    )
    rows = d.join(multi.select("form_id", "form_part_elem_input_id"), ["form_id", "form_part_elem_input_id"],
                  "left_semi")
    keys = ["form_id", "form_part_elem_input_id"]
    blocked = ordered_blocks(rows, [*keys, "id"])
    v = segmented_sequence(blocked, keys, ["id"], "val", "version", "previous_val").select(
        "form_id", F.col("form_part_elem_input_id").alias("input_id"), "id", "version", "entered_at", "val",
        "previous_val",
    )
    return v.withColumn(
        "changed", F.when(F.col("version") == 1, F.lit(False)).otherwise(~F.col("val").eqNullSafe(F.col("previous_val")))
    )


DEFAULT_LATENESS_HOURS = 24


def late_rows_report(store: Store, lateness_hours: float = DEFAULT_LATENESS_HOURS) -> DataFrame:
    """Answers that arrived after answers entered more than L later than them."""
    d = distinct_responses(store.form_responses.select("id", "form_id", "entered_at"))
    blocked = ordered_blocks(d, ["id"])
    scanned = exclusive_running_max(blocked, ["id"], "entered_at", "max_earlier")
    lateness_us = F.unix_micros("max_earlier") - F.unix_micros("entered_at")
    return scanned.where(
        F.col("entered_at").isNotNull() & (lateness_us > F.lit(int(lateness_hours * 3600 * 1_000_000)))
    ).select("id", "form_id", "entered_at", "max_earlier",
             F.floor(lateness_us / F.lit(1_000_000)).cast("long").alias("lateness_seconds"))


DEFAULT_SESSION_GAP_MINUTES = 30


def answer_entry_sessions(store: Store, gap_minutes: float = DEFAULT_SESSION_GAP_MINUTES,
                          n_blocks: int | None = None) -> DataFrame:
    """Data-entry sessions of every form: runs of answers entered at most ``gap_minutes`` apart.

    A form's answers, ordered by entry time then id, start a new session when
    more than ``gap_minutes`` passed since the previous answer.  One row per
    session: its number within the form, first and last entry time, answer
    count, length, and the pause since the form's previous session.  Bulk
    entry shows as long sessions with many answers; a form filled over days
    shows as many sessions.  Copies count once; answers without an entry
    time cannot be placed and are left out.

    Everything is a segmented scan over range-partitioned blocks: the
    previous answer's time within the form (``segmented_sequence``), a global
    running count of session starts (``global_running_sum``), a map-side
    partial aggregate per session, and the same scan again to number the
    sessions of each form.  A form saved a great many times is spread over
    many tasks, never held by one.
    """
    d = distinct_responses(store.form_responses.select("id", "form_id", "entered_at")).where(
        F.col("entered_at").isNotNull())
    order = ["form_id", "entered_at", "id"]
    blocked = ordered_blocks(d, order, n_blocks)
    scanned = segmented_sequence(blocked, ["form_id"], ["entered_at", "id"], "entered_at", "_k", "_prev_at")
    pause_us = F.unix_micros("entered_at") - F.unix_micros("_prev_at")
    flagged = scanned.withColumn("_start", F.when(
        F.col("_prev_at").isNull() | (pause_us > F.lit(int(gap_minutes * 60 * 1_000_000))), 1).otherwise(0))
    numbered = global_running_sum(flagged, order, "_start", "_session")
    sessions = numbered.groupBy("form_id", "_session").agg(
        F.min("entered_at").alias("started_at"), F.max("entered_at").alias("ended_at"),
        F.count(F.lit(1)).alias("n_answers"))
    s_blocked = ordered_blocks(sessions, ["form_id", "_session"], n_blocks)
    s = segmented_sequence(s_blocked, ["form_id"], ["_session"], "ended_at", "session_no", "_prev_end")

    def seconds(a, b):
        return F.floor((F.unix_micros(a) - F.unix_micros(b)) / F.lit(1_000_000)).cast("long")

    return s.select(
        "form_id", "session_no", "started_at", "ended_at", "n_answers",
        seconds("ended_at", "started_at").alias("duration_seconds"),
        seconds("started_at", "_prev_end").alias("gap_seconds_before"),
    )


def duplicate_subjects(store: Store) -> DataFrame:
    """Subject numbers registered more than once, with their ids and the forms on them."""
    p = store.patients
    multi = p.groupBy("idsubj").agg(
        F.array_sort(F.collect_list("id")).alias("patient_ids"), F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") > 1)
    ids = multi.select("idsubj", F.explode("patient_ids").alias("patient_id"))
    nforms = ids.join(store.forms.select("patient_id"), "patient_id").groupBy("idsubj").agg(
        F.count(F.lit(1)).alias("forms")
    )
    return multi.join(nforms, "idsubj", "left").select(
        "idsubj", "patient_ids", F.coalesce("forms", F.lit(0)).cast("long").alias("forms")
    )


# Reference SQL (DuckDB dialect) for the quality reports, over the store tables as views.
CATALOG_VALIDATION_SQL = """
WITH typed AS (
  SELECT i.id, i.name, i.form_part_elem_id, p.form_type_id
  FROM form_part_elem_inputs i JOIN form_part_elems e ON e.id = i.form_part_elem_id
  JOIN form_parts p ON p.id = e.form_part_id
), shared AS (
  SELECT form_type_id, name FROM typed GROUP BY 1, 2 HAVING count(DISTINCT form_part_elem_id) > 1
)
SELECT 'part_unknown_type' AS check_name, 'form_parts' AS table_name, id AS row_id FROM form_parts
 WHERE form_type_id NOT IN (SELECT id FROM form_types)
UNION ALL SELECT 'element_unknown_part', 'form_part_elems', id FROM form_part_elems
 WHERE form_part_id NOT IN (SELECT id FROM form_parts)
UNION ALL SELECT 'input_unknown_element', 'form_part_elem_inputs', id FROM form_part_elem_inputs
 WHERE form_part_elem_id NOT IN (SELECT id FROM form_part_elems)
UNION ALL SELECT 'choice_without_code_or_label', 'form_part_elem_inputs', i.id FROM form_part_elem_inputs i
 JOIN form_part_elems e ON e.id = i.form_part_elem_id
 WHERE e.type_resp_inputs IN ('cb', 'r', 'c') AND i.text_fr IS NULL AND i.val IS NULL
UNION ALL SELECT 'repeated_position', 'form_part_elem_inputs', i.id FROM form_part_elem_inputs i
 WHERE i.pos IS NOT NULL AND (SELECT count(*) FROM form_part_elem_inputs j
   WHERE j.form_part_elem_id = i.form_part_elem_id AND j.pos = i.pos) > 1
UNION ALL SELECT DISTINCT 'name_in_two_elements', 'form_part_elem_inputs', t.id FROM typed t
 JOIN shared s ON s.form_type_id = t.form_type_id AND s.name = t.name
"""

_INPUT_TYPES_SQL = """
  SELECT i.id AS input_id, p.form_type_id AS input_form_type
  FROM form_part_elem_inputs i JOIN form_part_elems e ON e.id = i.form_part_elem_id
  JOIN form_parts p ON p.id = e.form_part_id
"""

STORE_INTEGRITY_SQL = f"""
WITH d AS (SELECT DISTINCT id, form_id, form_part_elem_input_id FROM form_responses),
it AS ({_INPUT_TYPES_SQL}),
j AS (
  SELECT d.*, f.form_type_id AS ft, it.input_id, it.input_form_type
  FROM d LEFT JOIN forms f ON f.id = d.form_id LEFT JOIN it ON it.input_id = d.form_part_elem_input_id
)
SELECT 'form_without_patient' AS check_name,
       (SELECT count(*) FROM forms WHERE patient_id NOT IN (SELECT id FROM patients)) AS offending_rows
UNION ALL SELECT 'form_unknown_type', (SELECT count(*) FROM forms WHERE form_type_id NOT IN (SELECT id FROM form_types))
UNION ALL SELECT 'response_without_form', (SELECT count(*) FROM j WHERE ft IS NULL)
UNION ALL SELECT 'response_unknown_input',
  (SELECT count(*) FROM j WHERE form_part_elem_input_id IS NOT NULL AND input_id IS NULL)
UNION ALL SELECT 'response_input_other_type', (SELECT count(*) FROM j WHERE ft <> input_form_type)
UNION ALL SELECT 'repeated_response_row', (SELECT count(*) - count(DISTINCT id) FROM form_responses)
UNION ALL SELECT 'shared_idsubj', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM patients GROUP BY idsubj) WHERE n > 1)
UNION ALL SELECT 'form_without_date', (SELECT count(*) FROM forms WHERE form_date IS NULL)
"""

QUARANTINE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM form_responses),
it AS ({_INPUT_TYPES_SQL}),
h AS (SELECT DISTINCT lower(var_name || '_' || CAST(idx AS VARCHAR)) AS hname FROM idxs),
fi AS (SELECT form_id, form_part_elem_input_id, min(id) AS first_id FROM d
       WHERE form_part_elem_input_id IS NOT NULL GROUP BY 1, 2)
SELECT d.id, d.form_id,
  CASE WHEN f.id IS NULL THEN 'missing_form'
       WHEN d.form_part_elem_input_id IS NOT NULL AND it.input_id IS NULL THEN 'unknown_input'
       WHEN d.form_part_elem_input_id IS NOT NULL AND it.input_form_type <> f.form_type_id THEN 'input_of_other_type'
       WHEN d.form_part_elem_input_id IS NULL AND h.hname IS NULL THEN 'unknown_history_name'
       WHEN d.form_part_elem_input_id IS NOT NULL AND d.id > fi.first_id THEN 'superseded'
  END AS reason
FROM d LEFT JOIN forms f ON f.id = d.form_id
LEFT JOIN it ON it.input_id = d.form_part_elem_input_id
LEFT JOIN h ON h.hname = lower(d.var_name)
LEFT JOIN fi ON fi.form_id = d.form_id AND fi.form_part_elem_input_id = d.form_part_elem_input_id
"""

DUPLICATE_RESPONSES_SQL = """
WITH d AS (SELECT DISTINCT * FROM form_responses WHERE form_part_elem_input_id IS NOT NULL)
SELECT form_id, form_part_elem_input_id AS input_id, count(*) AS n_responses,
       min(id) AS kept_id, (list(val ORDER BY id))[1] AS kept_val, count(DISTINCT val) AS n_distinct_vals
FROM d GROUP BY 1, 2 HAVING count(*) > 1
"""

ANSWER_CHANGE_LOG_SQL = """
WITH d AS (SELECT DISTINCT * FROM form_responses WHERE form_part_elem_input_id IS NOT NULL),
m AS (SELECT *, count(*) OVER (PARTITION BY form_id, form_part_elem_input_id) AS n FROM d),
v AS (
  SELECT form_id, form_part_elem_input_id AS input_id, id,
    CAST(row_number() OVER (PARTITION BY form_id, form_part_elem_input_id ORDER BY id) AS INTEGER) AS version,
    entered_at, val, lag(val) OVER (PARTITION BY form_id, form_part_elem_input_id ORDER BY id) AS previous_val
  FROM m WHERE n > 1
)
SELECT *, CASE WHEN version = 1 THEN false ELSE val IS DISTINCT FROM previous_val END AS changed FROM v
"""

LATE_ROWS_SQL = """
WITH d AS (SELECT DISTINCT id, form_id, entered_at FROM form_responses),
m AS (SELECT *, max(entered_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS max_earlier FROM d)
SELECT id, form_id, entered_at, max_earlier,
       CAST(floor((epoch_us(max_earlier) - epoch_us(entered_at)) / 1000000) AS BIGINT) AS lateness_seconds
FROM m WHERE entered_at IS NOT NULL AND epoch_us(max_earlier) - epoch_us(entered_at) > CAST(24 AS BIGINT) * 3600 * 1000000
"""

# Reference SQL (DuckDB dialect) for the entry sessions with a 30-minute gap.
ANSWER_ENTRY_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT id, form_id, entered_at FROM form_responses WHERE entered_at IS NOT NULL),
f AS (
  SELECT *, CASE WHEN lag(entered_at) OVER w IS NULL
                   OR epoch_us(entered_at) - epoch_us(lag(entered_at) OVER w) > CAST(30 AS BIGINT) * 60 * 1000000
                 THEN 1 ELSE 0 END AS is_start
  FROM d WINDOW w AS (PARTITION BY form_id ORDER BY entered_at, id)
),
s AS (SELECT *, sum(is_start) OVER (PARTITION BY form_id ORDER BY entered_at, id ROWS UNBOUNDED PRECEDING) AS k FROM f),
g AS (
  SELECT form_id, CAST(k AS INTEGER) AS session_no, min(entered_at) AS started_at, max(entered_at) AS ended_at,
         count(*) AS n_answers
  FROM s GROUP BY 1, 2
)
SELECT form_id, session_no, started_at, ended_at, n_answers,
  CAST(floor((epoch_us(ended_at) - epoch_us(started_at)) / 1000000) AS BIGINT) AS duration_seconds,
  CAST(floor((epoch_us(started_at) - epoch_us(lag(ended_at) OVER (PARTITION BY form_id ORDER BY session_no)))
             / 1000000) AS BIGINT) AS gap_seconds_before
FROM g
"""

DUPLICATE_SUBJECTS_SQL = """
WITH m AS (SELECT idsubj, list(id ORDER BY id) AS patient_ids FROM patients GROUP BY idsubj HAVING count(*) > 1)
SELECT m.idsubj, m.patient_ids,
  (SELECT count(*) FROM forms f WHERE list_contains(m.patient_ids, f.patient_id)) AS forms
FROM m
"""
