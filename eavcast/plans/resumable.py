"""Resumable and incremental extraction.

``resume_extract`` computes the extract's cells once, dealt to a fixed number
of chunks by a hash of the subject; each chunk of the extract is then written
as its own Spark job.  A marker names what is finished, so a restarted run
repeats at most one step, and the output is exposed only once a completion
marker is written after the last chunk.

``incremental_extract_upsert`` keeps the extract in a table of changes.  New
answers touch some forms, whose rows are recomputed from all their answers (so
the lowest-id answer still wins across batches) and appended; they replace the
forms' earlier rows.  The high-water mark is committed with the data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eavcast.operators.catalog import build_codebook
from eavcast.operators.extract import answer_cells, extract_form, extract_rows, long_extract, subjects
from eavcast.operators.sizing import bounded_collect
from eavcast.operators.spread import spread_join
from eavcast.sources.fs import exists, read_text, write_text_new
from eavcast.sources.store import Store
from eavcast.sources.versioned import ChangedTable, latest_of

LONG_SCHEMA = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("idsubj", T.StringType()),
    T.StructField("form_id", T.LongType()),
    T.StructField("date_formulaire", T.DateType()),
    T.StructField("mois_visite", T.IntegerType()),
    T.StructField("col_pos", T.IntegerType()),
    T.StructField("column", T.StringType()),
    T.StructField("value", T.StringType()),
])

DONE_SUFFIX = ".done"
COMPLETE_MARKER = "_COMPLETE"


class Interrupted(RuntimeError):
    """Raised by ``resume_extract`` when asked to stop early (for drills and tests)."""


def _chunk_of(n_chunks: int) -> F.Column:
    return F.pmod(F.xxhash64("patient_id"), F.lit(n_chunks)).cast("int")


def _split_cells(store: Store, out_dir: str, form_type: int, n_chunks: int) -> str:
    """The folder with the extract's cells, one partition per chunk; written unless a run before has done so."""
    marker = f"{out_dir}/cells{DONE_SUFFIX}"
    if not exists(store.spark, marker):
        attempt = f"{out_dir}/cells/attempt-{uuid.uuid4().hex[:12]}"
        forms = store.forms.where(F.col("form_type_id") == form_type).select(
            F.col("id").alias("form_id"), _chunk_of(n_chunks).alias("chunk"))
        answer_cells(store, build_codebook(store, form_type)).join(forms, "form_id").write.partitionBy("chunk").parquet(attempt)
        write_text_new(store.spark, marker, attempt)
    return read_text(store.spark, marker).strip()


def resume_extract(store: Store, out_dir: str, form_type: int = 1, n_chunks: int = 8,
                   stop_after: int | None = None) -> DataFrame:
    """Write the extract chunk by chunk, skipping chunks already finished; read it when complete.

    Each attempt at a chunk writes to a fresh folder; the chunk is finished
    when its marker file, naming that folder, is created.  A restart never
    deletes or overwrites anything: folders of interrupted attempts are left
    unreferenced.  ``stop_after`` stops the run after that many chunks were
    written in this call, as an interruption would.
    """
    spark = store.spark
    if not exists(spark, f"{out_dir}/{COMPLETE_MARKER}"):
        cells = spark.read.schema("form_id long, col_pos int, column string, value string, chunk int").parquet(
            _split_cells(store, out_dir, form_type, n_chunks))
        written = 0
        for k in range(n_chunks):
            marker = f"{out_dir}/chunk={k}{DONE_SUFFIX}"
            if exists(spark, marker):
                continue
            if stop_after is not None and written >= stop_after:
                raise Interrupted(f"stopped before chunk {k}")
            attempt = f"{out_dir}/chunk={k}/attempt-{uuid.uuid4().hex[:12]}"
            rows = extract_rows(store, form_type, subjects(store).where(_chunk_of(n_chunks) == k))
            long_extract(rows, cells.where(F.col("chunk") == k).drop("chunk")).write.mode("errorifexists").parquet(attempt)
            write_text_new(spark, marker, attempt)
            written += 1
        write_text_new(spark, f"{out_dir}/{COMPLETE_MARKER}", f"{n_chunks}\n")
    return read_resumed(spark, out_dir)


def read_resumed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The finished extract: the committed attempt of every chunk."""
    if not exists(spark, f"{out_dir}/{COMPLETE_MARKER}"):
        raise FileNotFoundError(f"extract at {out_dir} is not complete")
    n_chunks = int((read_text(spark, f"{out_dir}/{COMPLETE_MARKER}") or "0").strip())
    paths = [read_text(spark, f"{out_dir}/chunk={k}{DONE_SUFFIX}").strip() for k in range(n_chunks)]
    return spark.read.schema(LONG_SCHEMA).parquet(*paths)


def row_key() -> F.Column:
    """What an extract row belongs to: its form, or the subject if it has none."""
    return F.coalesce(F.col("form_id"), -F.col("patient_id") - F.lit(1))


def extract_table(spark: SparkSession, root: str) -> ChangedTable:
    return ChangedTable(spark, root, LONG_SCHEMA, latest_of(row_key))


def build_initial(store: Store, table: ChangedTable, form_type: int, high_water: int) -> int:
    """Write the extract over answers with id at most ``high_water`` as the first version."""
    older = store.with_table("form_responses", store.form_responses.where(F.col("id") <= F.lit(high_water)))
    return table.apply(extract_form(older, form_type), {"high_water": int(high_water), "form_type": form_type})


def upsert_new_answers(store: Store, table: ChangedTable, form_type: int, new_answers: DataFrame) -> int:
    """Merge answers newer than the stored high-water mark into the extract table; stored rows stay where they are."""
    hw = int(table.meta().get("high_water", -1))
    fresh = new_answers.where(F.col("id") > F.lit(hw))
    newest = bounded_collect(fresh.agg(F.max("id").alias("hw")), 1)[0]["hw"]
    if newest is None:
        return int(table.manifest()["version"])
    touched = fresh.select("form_id").distinct()
    rows = extract_rows(store, form_type).join(touched, "form_id", "left_semi")
    scoped = store.with_table("form_responses", spread_join(store.form_responses, touched, "form_id", "left_semi"))
    recomputed = long_extract(rows, answer_cells(scoped, build_codebook(store, form_type)))
    return table.apply(recomputed, {"high_water": max(hw, int(newest))})


def incremental_extract_upsert(store: Store, out_dir: str, form_type: int = 1,
                               high_water: int | None = None) -> tuple[DataFrame, dict]:
    """Build the extract up to a high-water id, merge the later answers, return the result and its meta."""
    table = extract_table(store.spark, out_dir)
    if high_water is None:
        high_water = int(bounded_collect(store.form_responses.agg(
            F.percentile_approx("id", 0.5, 10_000).alias("m")), 1)[0]["m"] or 0)
    build_initial(store, table, form_type, high_water)
    upsert_new_answers(store, table, form_type, store.form_responses)
    return table.read(), table.meta()
