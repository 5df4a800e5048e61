"""Extraction runs: choose a mode, extract all subjects, write the file and its syntax files."""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavcast.operators.catalog import all_codebooks, build_codebook, history_layout
from eavcast.operators.dictionary import codebook_label_statements, codebook_recode_statements, history_recode_statements
from eavcast.operators.extract import (
    LONG_COLUMNS,
    ROW_COLUMNS,
    answer_cells,
    cohort_subjects,
    extract_form,
    selected_codebook,
    subjects,
)
from eavcast.operators.history import extract_history
from eavcast.operators.sizing import bounded_collect
from eavcast.sources import fs
from eavcast.sources.cohort import read_cohort
from eavcast.sources.export import (
    data_lines,
    extract_file_name,
    header_line,
    write_extract,
    write_lines,
    write_statements,
)
from eavcast.sources.store import Store

log = logging.getLogger("eavcast.extraction")

WHOLE_FORM_TYPE = 1
SELECTED_TYPE = 3
HISTORY_TYPE = 11


@contextmanager
def _timed(stage: str, timings: dict):
    t0 = time.perf_counter()
    yield
    timings[stage] = time.perf_counter() - t0
    log.info("stage %s took %.2f s", stage, timings[stage])


def form_code(store: Store, form_type: int) -> str:
    rows = bounded_collect(store.form_types.where(F.col("id") == F.lit(form_type)).select("code"), 10)
    return rows[0]["code"] if rows else str(form_type)


def extract_form_cohort(store: Store, cohort_lines: DataFrame | None = None, form_type: int = 1) -> DataFrame:
    """Whole-form extract limited to the valid subject numbers of a cohort list."""
    lines = store.cohort_lines if cohort_lines is None else cohort_lines
    numbers = read_cohort(lines)
    return extract_form(store, form_type, subject_rows=cohort_subjects(store, numbers))


def write_form_extract(store: Store, form_type: int, out_dir: str, long: DataFrame | None = None,
                       codebook: DataFrame | None = None, run_time: dt.datetime | None = None):
    """Write the extract file of a form type; returns ``(path, (line_no, line))``."""
    cb = build_codebook(store, form_type) if codebook is None else codebook
    lg = extract_form(store, form_type, codebook=cb) if long is None else long
    return write_extract(lg, cb, out_dir, form_code(store, form_type), run_time)


def save_extract(store: Store, long: DataFrame, columns: DataFrame, out_dir: str, form_type: int,
                 run_time: dt.datetime | None = None) -> tuple[str, DataFrame]:
    """Write an extract's cells as a table and then its file; return the file's path and the saved cells.

    ``columns`` is the codebook or layout of the extract.  The file is made
    from the saved cells, so both always agree and the answers are read once.
    """
    cells = f"{out_dir}/cells"
    long.write.mode("errorifexists").parquet(cells)
    saved = store.spark.read.schema(long.schema).parquet(cells)
    path, _ = write_extract(saved.select(*LONG_COLUMNS), columns, out_dir, form_code(store, form_type), run_time)
    return path, saved


def extract_history_cohort(store: Store, cohort_lines: DataFrame | None = None, form_type: int = 11) -> DataFrame:
    """History extract limited to the valid subject numbers of a cohort list."""
    numbers = read_cohort(store.cohort_lines if cohort_lines is None else cohort_lines)
    return extract_history(store, form_type, subject_rows=cohort_subjects(store, numbers))


def run_extraction(store: Store, out_dir: str, selected: bool = False, history: bool = False,
                   cohort_lines: DataFrame | None = None, run_time: dt.datetime | None = None) -> tuple[DataFrame, dict]:
    """Run one extraction for all (or the cohort's) subjects and write its files.

    ``selected`` wins over ``history``: selected variables of type 3, else the
    repeating history of type 11, else the whole type-1 form.  Writes the
    extract file, the recode statements and (except for history) the label
    statements, both for the columns extracted; returns the extract rows tagged
    with the form type, and the per-stage timings in seconds.
    """
    timings: dict[str, float] = {}
    t0 = time.perf_counter()
    when = run_time or dt.datetime.now(dt.timezone.utc)
    if selected:
        form_type, cb = SELECTED_TYPE, selected_codebook(store, SELECTED_TYPE)
        long = extract_form(store, form_type, codebook=cb).withColumn("overflow", F.lit(None).cast("int"))
    elif history:
        form_type = HISTORY_TYPE
        cb = history_layout(store, form_type)
        long = extract_history(store, form_type, layout=cb)
    else:
        form_type, cb = WHOLE_FORM_TYPE, build_codebook(store, WHOLE_FORM_TYPE)
        long = extract_form(store, form_type, codebook=cb).withColumn("overflow", F.lit(None).cast("int"))
    if cohort_lines is not None:
        wanted = cohort_subjects(store, read_cohort(cohort_lines)).select("idsubj").distinct()
        long = long.join(wanted, "idsubj", "left_semi")
    code = form_code(store, form_type)
    with _timed("extract_file", timings):
        path, long = save_extract(store, long, cb, out_dir, form_type, when)
    with _timed("recode_statements", timings):
        stmts = history_recode_statements(store, form_type) if form_type == HISTORY_TYPE else codebook_recode_statements(cb)
        write_statements(stmts, f"{out_dir}/recode_{code}.sps")
    if form_type != HISTORY_TYPE:
        with _timed("label_statements", timings):
            write_statements(codebook_label_statements(cb), f"{out_dir}/labels_{code}.sps")
    timings["total"] = time.perf_counter() - t0
    log.info("extraction of type %s written to %s in %.2f s", form_type, path, timings["total"])
    out = long.select(F.lit(form_type).cast("long").alias("form_type_id"), *LONG_COLUMNS, "overflow")
    return out, {"path": path, "timings": timings, "form_type": form_type}


def extract_all_form_types(store: Store, out_dir: str | None = None,
                           run_time: dt.datetime | None = None) -> DataFrame:
    """Whole-form extracts of every form type with a non-empty codebook, in one plan.

    Subjects are expanded once per such type (the list of types is
    catalog-sized), forms are attached by (patient, type), and cells by
    (form, type), so every type's rows equal its own whole-form extract.
    With ``out_dir`` the cells are saved there, and one extract file per type
    is made from them, so the answers are read and joined once.
    """
    cbs = all_codebooks(store)
    types = [int(r["form_type_id"]) for r in bounded_collect(
        cbs.select("form_type_id").distinct().join(
            store.form_types.select(F.col("id").alias("form_type_id")), "form_type_id", "left_semi"),
        10_000)]
    types.sort()
    if not types:
        return store.spark.createDataFrame([], "form_type_id bigint, " + ", ".join(
            f"{c} {t}" for c, t in zip(LONG_COLUMNS, ("bigint", "string", "bigint", "date", "int", "int", "string", "string"))))
    subj = subjects(store).select("patient_id", "idsubj", F.explode(F.array(*[F.lit(t).cast("long") for t in types])).alias("form_type_id"))
    forms = store.forms.select(F.col("id").alias("form_id"), "patient_id", "form_type_id",
                               F.col("form_date").alias("date_formulaire"), F.col("visit_month").alias("mois_visite"))
    rows = subj.join(forms, ["patient_id", "form_type_id"], "left")
    cells = answer_cells(store, cbs, keys=("form_type_id",))
    long = rows.join(cells, ["form_id", "form_type_id"], "left").select("form_type_id", *LONG_COLUMNS)
    if out_dir is not None:
        cells_path = f"{out_dir}/cells"
        long.write.mode("errorifexists").parquet(cells_path)
        long = store.spark.read.schema(long.schema).parquet(cells_path)
        write_all_types(store, long, cbs, types, out_dir, run_time)
    return long


def write_all_types(store: Store, long: DataFrame, cbs: DataFrame, types: list[int], out_dir: str,
                    run_time: dt.datetime | None = None) -> dict[int, str]:
    """Write one extract file per form type, all in one job.

    The lines of every type are numbered and rendered together, range
    partitioned by (type, line); the headers of all types form one leading
    partition.  One partitioned write puts each type's lines into its own
    folder, in line order, and each folder is then renamed to its file name.
    """
    spark = store.spark
    when = run_time or dt.datetime.now(dt.timezone.utc)
    widths = {int(r["form_type_id"]): int(r["n"]) for r in bounded_collect(
        cbs.groupBy("form_type_id").agg(F.max("col_pos").alias("n")), 10_000)}
    width = F.element_at(F.create_map(*[x for t in types for x in (F.lit(t), F.lit(max(widths.get(t, 1), 1)))]),
                         F.col("form_type_id"))
    headers = header_line(cbs, group="form_type_id").select(
        "form_type_id", F.lit(1).cast("long").alias("line_no"), "line")
    body = data_lines(long, width, group="form_type_id")
    lines = headers.coalesce(1).unionByName(body).sortWithinPartitions("form_type_id", "line_no")
    staging = f"{out_dir}/_staging-{uuid.uuid4().hex}"
    write_lines(lines, staging, group="form_type_id")
    paths = {}
    for t in types:
        path = f"{out_dir}/type_{t}/{extract_file_name(form_code(store, t), when)}"
        fs.rename_new(spark, f"{staging}/form_type_id={t}", path)
        paths[t] = path
    fs.remove_own(spark, staging)
    return paths


__all__ = ["ROW_COLUMNS", "extract_all_form_types", "extract_form_cohort", "run_extraction", "write_form_extract"]


def _sql():
    from eavcast.operators.catalog import _codebook_sql
    from eavcast.operators.extract import WHOLE_FORM_EXTRACT_SQL

    run = f"""
SELECT CAST(1 AS BIGINT) AS form_type_id, *, CAST(NULL AS INTEGER) AS overflow FROM ({WHOLE_FORM_EXTRACT_SQL})
"""
    all_types = f"""
WITH cb AS ({_codebook_sql(None)}),
t AS (SELECT DISTINCT form_type_id FROM cb WHERE form_type_id IN (SELECT id FROM form_types)),
rws AS (
  SELECT t.form_type_id, s.id AS patient_id, s.idsubj, f.id AS form_id, f.form_date AS date_formulaire,
         f.visit_month AS mois_visite
  FROM (SELECT * FROM patients WHERE idsubj <> '000000') s CROSS JOIN t
  LEFT JOIN forms f ON f.patient_id = s.id AND f.form_type_id = t.form_type_id
),
fa AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY form_id, form_part_elem_input_id ORDER BY id) AS rn
    FROM form_responses WHERE form_part_elem_input_id IS NOT NULL
  ) WHERE rn = 1
),
cells AS (
  SELECT fa.form_id, cb.form_type_id, cb.col_pos, cb."column",
         CASE WHEN cb.role = 'precision' THEN fa.resp_precision WHEN cb.nominal THEN cb.label ELSE fa.val END
           AS value
  FROM fa JOIN cb ON cb.input_id = fa.form_part_elem_input_id
)
SELECT r.form_type_id, r.patient_id, r.idsubj, r.form_id, r.date_formulaire, r.mois_visite,
       c.col_pos, c."column", c.value
FROM rws r LEFT JOIN (SELECT * FROM cells WHERE value IS NOT NULL) c
  ON c.form_id = r.form_id AND c.form_type_id = r.form_type_id
"""
    return run, all_types


# Reference SQL (DuckDB dialect): the default run (whole form, type 1) and the all-types extract.
RUN_EXTRACTION_SQL, ALL_FORM_TYPES_SQL = _sql()
