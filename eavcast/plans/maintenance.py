"""Store maintenance jobs: load the store, clean answers, quarantine, store short names, merge subjects."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavcast.operators.dictionary import update_variable_names
from eavcast.operators.quality import classify_responses
from eavcast.operators.responses import RESPONSE_COLUMNS, dedupe_responses
from eavcast.operators.spread import spread_join
from eavcast.sources.fs import commit_manifest, latest_manifest
from eavcast.sources.store import SCHEMAS, STORE_TABLES, Store, read_table


def load_store(store: Store, out_dir: str, tables=STORE_TABLES) -> DataFrame:
    """Read every store table with its declared schema and write it once, exact repeats removed.

    Returns ``(table_name, rows_read, rows_written)``; the counts come from the
    written tables read back.
    """
    spark = store.spark
    rows = []
    for name in tables:
        df = read_table(spark, store.root, name)
        path = f"{out_dir}/{name}"
        n_read = df.count()
        df.distinct().write.mode("errorifexists").parquet(path)
        back = spark.read.schema(SCHEMAS[name]).parquet(path)
        rows.append((name, n_read, back.count()))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint")


def write_deduped_responses(store: Store, out_dir: str) -> DataFrame:
    """Write the deduplicated answer table and return it read back."""
    path = f"{out_dir}/form_responses_dedup"
    dedupe_responses(store.form_responses).write.mode("errorifexists").parquet(path)
    return store.spark.read.schema(SCHEMAS["form_responses"]).parquet(path)


def split_quarantine(store: Store, out_dir: str) -> tuple[str, str]:
    """Write usable answers to a clean table and the others, with their reason, to a quarantine table.

    The classification is written once and both tables are cut from it, so
    every distinct answer lands in exactly one of them.
    """
    spark = store.spark
    staged = f"{out_dir}/_classified"
    classify_responses(store).write.mode("errorifexists").parquet(staged)
    classified = spark.read.parquet(staged)
    clean, quarantine = f"{out_dir}/responses_clean", f"{out_dir}/responses_quarantine"
    classified.where(F.col("reason").isNull()).select(*RESPONSE_COLUMNS).write.mode("errorifexists").parquet(clean)
    classified.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine)
    return clean, quarantine


def store_variable_names(store: Store, table_root: str, form_type: int = 1) -> DataFrame:
    """Write the inputs table with computed short names as a new committed version.

    The table lives under ``table_root`` as numbered versions; the previous
    version, when there is one, is the input, else the store's own table.
    """
    spark = store.spark
    current = latest_manifest(spark, table_root)
    src = store if current is None else store.with_table(
        "form_part_elem_inputs", spark.read.schema(SCHEMAS["form_part_elem_inputs"]).parquet(current["path"]))
    version = 1 if current is None else int(current["version"]) + 1
    path = f"{table_root}/v{version:06d}"
    update_variable_names(src, form_type).write.mode("errorifexists").parquet(path)
    commit_manifest(spark, table_root, {"path": path, "form_type": form_type})
    return spark.read.schema(SCHEMAS["form_part_elem_inputs"]).parquet(path)


def merge_duplicate_subjects(store: Store, out_dir: str) -> DataFrame:
    """Hang all forms of a subject number on its lowest registration and write both tables as one version.

    ``merged_store`` reads them.  Both tables become visible by one rename, so
    no reader sees merged forms beside unmerged subjects.  Run on its own
    tables, the job changes nothing.  Returns the forms with
    ``registered_patient_id``, where each one hung before.
    """
    kept = store.patients.groupBy("idsubj").agg(F.min("id").alias("kept_id"))
    moved = store.patients.join(kept, "idsubj").where("id <> kept_id").select(F.col("id").alias("patient_id"), "kept_id")
    patients = store.patients.join(moved.withColumnRenamed("patient_id", "id"), "id", "left_anti").distinct()
    forms = spread_join(store.forms, moved, "patient_id", "left").select(
        *[F.coalesce("kept_id", "patient_id").alias(c) if c == "patient_id" else c for c in store.forms.columns],
        F.col("patient_id").alias("registered_patient_id"))
    folder = f"{out_dir}/merged-{uuid.uuid4().hex[:12]}"
    paths = {"patients": f"{folder}/patients", "forms": f"{folder}/forms"}
    patients.write.mode("errorifexists").parquet(paths["patients"])
    forms.write.mode("errorifexists").parquet(paths["forms"])
    commit_manifest(store.spark, out_dir, {"tables": paths})
    return store.spark.read.schema(forms.schema).parquet(paths["forms"])


def merged_store(store: Store, out_dir: str) -> Store:
    """The store with the subjects and forms of the last merge written to ``out_dir``."""
    for name, path in latest_manifest(store.spark, out_dir)["tables"].items():
        store = store.with_table(name, store.spark.read.schema(SCHEMAS[name]).parquet(path))
    return store


# Reference SQL (DuckDB dialect) for the forms once subjects registered more than once are merged.
MERGED_FORMS_SQL = """
WITH k AS (SELECT id, min(id) OVER (PARTITION BY idsubj) AS kept FROM patients)
SELECT f.id, coalesce(k.kept, f.patient_id) AS patient_id, f.form_type_id, f.form_date, f.visit_month,
       f.patient_id AS registered_patient_id
FROM forms f LEFT JOIN k ON k.id = f.patient_id
"""

# Reference SQL (DuckDB dialect) for the counts reported by the store load.
LOAD_STORE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_written"
    for t in STORE_TABLES
)
