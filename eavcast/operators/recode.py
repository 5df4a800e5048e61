"""Automatic recoding of nominal cells, date typing, and the analysis dataset.

Cells are first cleaned exactly as the extract file writes them.  Nominal
value columns are recoded to integer codes 1..n over their distinct
non-empty cleaned values in binary order; non-nominal date columns are
parsed strictly as yyyy-MM-dd; everything else stays text.  Empty becomes
NULL.  The recode table is kept so that codes decode back to the cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eavcast.functions.text import export_cell, strict_iso_date
from eavcast.operators.catalog import VALUE_ROLE, build_codebook, classify_inputs, form_inputs
from eavcast.operators.extract import ROW_COLUMNS, answer_cells, extract_rows
from eavcast.operators.ordering import ordered_blocks, segmented_sequence
from eavcast.operators.responses import distinct_responses
from eavcast.operators.sizing import bounded_broadcast
from eavcast.operators.spread import spread_join
from eavcast.sources.store import Store

TYPED_COLUMNS = ROW_COLUMNS + ("col_pos", "column", "code", "date_value", "text")


def _kinds(codebook: DataFrame) -> DataFrame:
    """Per codebook column, how its cells are typed: 'code', 'date' or 'text'."""
    is_value = F.col("role") == F.lit(VALUE_ROLE)
    kind = (
        F.when(is_value & F.col("nominal"), F.lit("code"))
        .when(is_value & F.col("date_var"), F.lit("date"))
        .otherwise(F.lit("text"))
    )
    return codebook.select("col_pos", kind.alias("kind"))


def extract_cells(store: Store, form_type: int, codebook: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Extract rows and their cleaned cells ``(form_id, col_pos, column, value)``.

    Cells are cleaned as the export file writes them and limited to forms
    that are extract rows (forms of the type belonging to a subject).
    """
    rows = extract_rows(store, form_type)
    forms = rows.where(F.col("form_id").isNotNull()).select("form_id")
    cells = answer_cells(store, codebook).join(forms, "form_id", "left_semi")
    return rows, cells.withColumn("value", export_cell("value"))


def recode_table_from(cells: DataFrame, codebook: DataFrame) -> DataFrame:
    """Code table ``(col_pos, column, code, value)`` from cleaned cells."""
    kinds = bounded_broadcast(_kinds(codebook).where(F.col("kind") == "code"))
    vals = cells.where(F.col("value") != F.lit("")).join(kinds, "col_pos", "left_semi").select(
        "col_pos", "column", "value"
    ).distinct()
    w = Window.partitionBy("col_pos").orderBy("value")
    return vals.select("col_pos", "column", F.dense_rank().over(w).cast("int").alias("code"), "value")


def recode_table(store: Store, form_type: int = 1) -> DataFrame:
    """For each nominal column, its distinct answered (cleaned) values and their codes."""
    cb = build_codebook(store, form_type)
    _, cells = extract_cells(store, form_type, cb)
    return recode_table_from(cells, cb)


def typed_cells(cells: DataFrame, codebook: DataFrame, codes: DataFrame) -> DataFrame:
    """Type cleaned cells: exactly one of code, date_value, text per non-NULL typed cell."""
    kinds = bounded_broadcast(_kinds(codebook))
    table = bounded_broadcast(codes.select("col_pos", "value", "code"))
    c = cells.join(kinds, "col_pos").join(table, ["col_pos", "value"], "left")
    nonempty = F.when(F.col("value") != F.lit(""), F.col("value"))
    return c.select(
        "form_id", "col_pos", "column",
        F.when(F.col("kind") == "code", F.col("code")).cast("int").alias("code"),
        F.when(F.col("kind") == "date", strict_iso_date(nonempty)).alias("date_value"),
        F.when(F.col("kind") == "text", nonempty).alias("text"),
    ).where(F.col("code").isNotNull() | F.col("date_value").isNotNull() | F.col("text").isNotNull())


def analysis_dataset(store: Store, form_type: int = 1, codes: DataFrame | None = None) -> DataFrame:
    """Analysis-ready long cells of a form type: codes, typed dates, cleaned text.

    An extract row without any typed cell keeps one row with NULL ``col_pos``.
    """
    cb = build_codebook(store, form_type)
    rows, cells = extract_cells(store, form_type, cb)
    table = recode_table_from(cells, cb) if codes is None else codes
    return rows.join(typed_cells(cells, cb, table), "form_id", "left").select(*TYPED_COLUMNS)


def numbered_values(values: DataFrame, column: str = "col_pos", value: str = "value") -> DataFrame:
    """``code`` for every distinct ``value`` of each ``column``: 1, 2, ... in binary order, without gaps.

    There may be any number of distinct values: they are ordered over many
    tasks, and a column's numbering runs on from one task to the next.
    """
    distinct = values.select(column, value).distinct()
    return segmented_sequence(ordered_blocks(distinct, [column, value]), [column], [value], value, "code").select(
        column, value, "code")


def history_cells_typed(long: DataFrame, layout: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cells of a history extract as codes with labels or as dates, and the code table.

    Cells are cleaned as the extract file writes them.  An extract row without
    any code or date keeps one row with a null ``col_pos``.
    """
    kinds = bounded_broadcast(layout.select("col_pos", "nominal"))
    cells = long.where("col_pos IS NOT NULL").select(
        *ROW_COLUMNS, "col_pos", "column", export_cell("value").alias("label")).where("label <> ''").join(kinds, "col_pos")
    codes = numbered_values(cells.where("nominal"), value="label")
    # One value, such as the name of a common treatment, may fill most cells.
    coded = spread_join(cells.where("nominal"), codes, ["col_pos", "label"]).withColumn("date_value", F.lit(None).cast("date"))
    dated = cells.where("NOT nominal").withColumns(
        {"date_value": strict_iso_date("label"), "label": F.lit(None).cast("string"), "code": F.lit(None).cast("int")}
    ).where("date_value IS NOT NULL")
    typed = coded.unionByName(dated).select("patient_id", "form_id", "col_pos", "column", "code", "label", "date_value")
    rows = long.select(*ROW_COLUMNS).distinct()
    # Only rows with a form have cells.
    joined = rows.join(typed.drop("patient_id"), "form_id", "left")
    names = bounded_broadcast(layout.select("col_pos", "column"))
    return joined.select(*ROW_COLUMNS, "col_pos", "column", "code", "label", "date_value"), codes.join(names, "col_pos")


def date_answers(store: Store) -> DataFrame:
    """Answers to date variables: date (non-nominal) catalog inputs, and history names with 'date'."""
    inputs = classify_inputs(form_inputs(store)).where(F.col("date_var") & ~F.col("nominal")).select(
        F.col("input_id").alias("form_part_elem_input_id")
    )
    r = distinct_responses(store.form_responses)
    keyed = r.join(bounded_broadcast(inputs), "form_part_elem_input_id", "left_semi")
    named = r.where(F.col("form_part_elem_input_id").isNull() & F.lower("var_name").contains("date"))
    return keyed.unionByName(named)


def type_dates(store: Store) -> DataFrame:
    """Every date answer with its text parsed strictly as yyyy-MM-dd (else NULL)."""
    return date_answers(store).select(
        "id", "form_id", "var_name", "val", strict_iso_date("val").alias("date_value")
    )


def unparsable_dates_report(store: Store) -> DataFrame:
    """Date answers whose text is not a date, grouped by variable and text as stored."""
    return type_dates(store).where(F.col("val").isNotNull() & F.col("date_value").isNull()).groupBy(
        "var_name", "val"
    ).agg(F.countDistinct("id").alias("responses"))


_DATE_ANSWERS_SQL = r"""
WITH inp AS (
  SELECT i.id FROM form_parts p
  JOIN form_part_elems e ON e.form_part_id = p.id
  JOIN form_part_elem_inputs i ON i.form_part_elem_id = e.id
  WHERE e.type_resp_inputs IS NOT NULL AND lower(i.name) LIKE '%date%'
    AND NOT (e.type_resp_inputs IN ('cb', 'r', 'c') AND (i.text_fr IS NOT NULL OR i.val IS NOT NULL)
             AND NOT (lower(i.name) LIKE '%nom' OR lower(i.name) LIKE '%name'))
), r AS (SELECT DISTINCT * FROM form_responses),
d AS (
  SELECT * FROM r WHERE form_part_elem_input_id IN (SELECT id FROM inp)
  UNION ALL
  SELECT * FROM r WHERE form_part_elem_input_id IS NULL AND lower(var_name) LIKE '%date%'
)
SELECT id, form_id, var_name, val,
  CASE WHEN regexp_full_match(val, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_strptime(val, '%Y-%m-%d')::DATE END AS date_value
FROM d
"""

# Reference SQL (DuckDB dialect) for strict date typing and the unparsable-date report.
TYPE_DATES_SQL = _DATE_ANSWERS_SQL
UNPARSABLE_DATES_SQL = f"""
SELECT var_name, val, count(DISTINCT id) AS responses FROM ({_DATE_ANSWERS_SQL})
WHERE val IS NOT NULL AND date_value IS NULL GROUP BY var_name, val
"""


def _recode_sql(form_type: int) -> str:
    from eavcast.functions.text import duck_export_cell
    from eavcast.operators.extract import _whole_form_extract_sql

    return f"""
WITH ex AS ({_whole_form_extract_sql(form_type)}),
cb AS ({_codebook_sql_of(form_type)}),
cl AS (SELECT ex.*, {duck_export_cell('ex.value')} AS cvalue FROM ex),
rt AS (
  SELECT col_pos, "column", CAST(dense_rank() OVER (PARTITION BY col_pos ORDER BY cvalue) AS INTEGER)
         AS code, cvalue AS value
  FROM (SELECT DISTINCT cl.col_pos, cl."column", cl.cvalue FROM cl
        JOIN cb ON cb.col_pos = cl.col_pos
        WHERE cb.role = 'value' AND cb.nominal AND cl.cvalue <> '')
)"""


def _codebook_sql_of(form_type: int) -> str:
    from eavcast.operators.catalog import _codebook_sql

    return _codebook_sql(form_type)


# Reference SQL (DuckDB dialect) for the type-1 recode table and analysis dataset.
RECODE_TABLE_SQL = _recode_sql(1) + "\nSELECT * FROM rt"

ANALYSIS_DATASET_SQL = _recode_sql(1) + r""",
typed AS (
  SELECT cl.form_id, cl.col_pos, cl."column",
    CASE WHEN cb.role = 'value' AND cb.nominal THEN rt.code END AS code,
    CASE WHEN cb.role = 'value' AND NOT cb.nominal AND cb.date_var
              AND regexp_full_match(cl.cvalue, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(cl.cvalue, '%Y-%m-%d')::DATE END AS date_value,
    CASE WHEN NOT (cb.role = 'value' AND (cb.nominal OR cb.date_var)) AND cl.cvalue <> ''
         THEN cl.cvalue END AS text
  FROM cl JOIN cb ON cb.col_pos = cl.col_pos
  LEFT JOIN rt ON rt.col_pos = cl.col_pos AND rt.value = cl.cvalue
  WHERE cl.col_pos IS NOT NULL
), nn AS (SELECT * FROM typed WHERE code IS NOT NULL OR date_value IS NOT NULL OR text IS NOT NULL),
rws AS (SELECT DISTINCT patient_id, idsubj, form_id, date_formulaire, mois_visite FROM ex)
SELECT r.*, nn.col_pos, nn."column", nn.code, nn.date_value, nn.text
FROM rws r LEFT JOIN nn ON nn.form_id = r.form_id
"""


def _history_dataset_sql(form_type: int) -> str:
    from eavcast.functions.text import duck_export_cell
    from eavcast.operators.history import _history_extract_sql, _history_layout_sql

    return f"""
WITH hx AS ({_history_extract_sql(form_type)}),
hl AS ({_history_layout_sql(form_type)}),
c AS (
  SELECT hx.form_id, hx.col_pos, hx."column", hl.nominal, {duck_export_cell('hx.value')} AS cell
  FROM hx JOIN hl ON hl.col_pos = hx.col_pos
), t AS (
  SELECT form_id, col_pos, "column", CASE WHEN nominal THEN
           CAST(dense_rank() OVER (PARTITION BY col_pos ORDER BY cell) AS INTEGER) END AS code,
         CASE WHEN nominal THEN cell END AS label,
         CASE WHEN NOT nominal AND regexp_full_match(cell, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN try_strptime(cell, '%Y-%m-%d')::DATE END AS date_value
  FROM c WHERE cell <> ''
)
SELECT r.*, t.col_pos, t."column", t.code, t.label, t.date_value
FROM (SELECT DISTINCT patient_id, idsubj, form_id, date_formulaire, mois_visite FROM hx) r
LEFT JOIN (SELECT * FROM t WHERE code IS NOT NULL OR date_value IS NOT NULL) t ON t.form_id = r.form_id
"""


# Reference SQL for the type-11 history dataset.
HISTORY_DATASET_SQL = _history_dataset_sql(11)
