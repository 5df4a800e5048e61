"""Answer-stream jobs: continuous deduplication, entry monitoring, a live extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eavcast.operators.catalog import build_codebook
from eavcast.operators.extract import cells_from_answers, extract_rows, long_extract
from eavcast.operators.responses import RESPONSE_COLUMNS
from eavcast.operators.sizing import bounded_broadcast
from eavcast.operators.spread import spread_join
from eavcast.plans.resumable import extract_table
from eavcast.sources.fs import is_dir
from eavcast.sources.store import SCHEMAS, Store, table_path
from eavcast.sources.versioned import ChangedTable

RESPONSES_SCHEMA = SCHEMAS["form_responses"]

# Stored answers that one batch reads.  Each batch looks up forms and may rewrite earlier changes.
BATCH_BYTES = 2 << 30


def response_stream(spark: SparkSession, root: str, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Stream the answer table of a store root in arrival (file) order.

    A batch takes as many files as its bytes allow, one at least, so the number
    of batches doesn't depend on how the table is cut into files.
    """
    path = table_path(root, "form_responses")
    reader = spark.readStream.schema(RESPONSES_SCHEMA).option("maxBytesPerTrigger", max_bytes_per_trigger)
    if is_dir(spark, path):  # a folder of part files, streamed in file order
        return reader.parquet(path)
    parent, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def _already_done(table: ChangedTable, batch_id: int) -> bool:
    return int(table.meta().get("batch_id", -1)) >= batch_id


def _run(stream: DataFrame, handler, checkpoint: str, name: str):
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .queryName(name).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


# ---------------------------------------------------------------- deduplication

DEDUP_SCHEMA = T.StructType([f for f in RESPONSES_SCHEMA.fields])


def _least_per(rows: DataFrame, *keys: str) -> DataFrame:
    """The least row of each key; the key's columns are shuffled once, not with the rest again."""
    rest = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_r")).select(*keys, "_r.*").select(*rows.columns)


def one_per_id(rows: DataFrame) -> DataFrame:
    """Answers delivered again counted once."""
    return _least_per(rows, "id")


def merge_deduped(rows: DataFrame) -> DataFrame:
    """Lowest id per (form, input); answers without input all kept once per id."""
    keyed = _least_per(rows.where(F.col("form_part_elem_input_id").isNotNull()), "form_id", "form_part_elem_input_id")
    return keyed.unionByName(one_per_id(rows.where(F.col("form_part_elem_input_id").isNull())))


def stream_dedupe_responses(spark: SparkSession, stream: DataFrame, out_root: str) -> DataFrame:
    """Deduplicate the answer stream into a table; returns the table once the stream is drained."""
    table = ChangedTable(spark, f"{out_root}/table", DEDUP_SCHEMA, merge_deduped)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not _already_done(table, batch_id):
            table.apply(merge_deduped(batch.select(*RESPONSE_COLUMNS)), {"batch_id": batch_id})

    _run(stream, handle, f"{out_root}/checkpoint", "dedupe_responses")
    return table.read()


# ---------------------------------------------------------------- entry monitor

SEEN_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("form_id", T.LongType()),
    T.StructField("entry_day", T.DateType()),
    T.StructField("form_type_id", T.LongType()),
])


def entry_day(ts: F.Column) -> F.Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def entry_counts(seen: DataFrame) -> DataFrame:
    return seen.groupBy("entry_day", "form_type_id").agg(
        F.count(F.lit(1)).alias("responses"), F.countDistinct("form_id").alias("forms")
    )


def stream_entry_monitor(spark: SparkSession, stream: DataFrame, forms: DataFrame, out_root: str) -> DataFrame:
    """Entry counts per UTC entry day and form type over the answer stream, late answers included.

    The state is the table of answers seen once; the counts are aggregated from it.
    """
    table = ChangedTable(spark, f"{out_root}/seen", SEEN_SCHEMA, one_per_id)
    # Forms grow with the store, so they are shuffled and not broadcast through the driver in every batch.
    types = forms.select(F.col("id").alias("form_id"), "form_type_id").hint("merge")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _already_done(table, batch_id):
            return
        fresh = one_per_id(batch.select("id", "form_id", entry_day(F.col("entered_at")).alias("entry_day")))
        table.apply(spread_join(fresh, types, "form_id", "left", counted=batch), {"batch_id": batch_id})

    _run(stream, handle, f"{out_root}/checkpoint", "entry_monitor")
    return entry_counts(table.read())


# ---------------------------------------------------------------- live extract

ANSWER_STATE_SCHEMA = T.StructType([
    T.StructField("form_id", T.LongType()),
    T.StructField("input_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("val", T.StringType()),
    T.StructField("resp_precision", T.StringType()),
])


def first_of_each(rows: DataFrame) -> DataFrame:
    """The answer with the lowest id per form and input."""
    rest = [c for c in rows.columns if c not in ("form_id", "input_id")]
    return rows.groupBy("form_id", "input_id").agg(F.min(F.struct("id", *[c for c in rest if c != "id"])).alias("_a")).select(
        "form_id", "input_id", "_a.*")


def stream_form_extract(store: Store, stream: DataFrame, out_root: str, form_type: int = 1) -> DataFrame:
    """Keep the whole-form extract of a type current while answers stream in.

    State: the first answer per (form, input) of the type's inputs.  Every batch
    adds its own first answers and then the new extract rows of the forms it
    touches, which replace the earlier ones.  The extract starts as the blank
    rows of all subjects and forms, so rows no answer ever reaches are present
    too.
    """
    spark = store.spark
    cb = build_codebook(store, form_type)
    inputs = cb.select("input_id").distinct()
    answers = ChangedTable(spark, f"{out_root}/answers", ANSWER_STATE_SCHEMA, first_of_each)
    extract = extract_table(spark, f"{out_root}/extract")
    rows = extract_rows(store, form_type)
    if extract.manifest() is None:
        empty = spark.createDataFrame([], "form_id bigint, col_pos int, column string, value string")
        extract.apply(long_extract(rows, empty), {"batch_id": -1})

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _already_done(extract, batch_id):
            return
        new = first_of_each(batch.where(F.col("form_part_elem_input_id").isNotNull()).select(
            "form_id", F.col("form_part_elem_input_id").alias("input_id"), "id", "val", "resp_precision"
        ).join(bounded_broadcast(inputs), "input_id", "left_semi"))
        if not _already_done(answers, batch_id):
            answers.apply(new, {"batch_id": batch_id})
        touched = new.select("form_id").distinct()
        state = answers.read().join(touched, "form_id", "left_semi")
        recomputed = long_extract(rows.join(touched, "form_id", "left_semi"), cells_from_answers(state, cb))
        extract.apply(recomputed, {"batch_id": batch_id})

    _run(stream, handle, f"{out_root}/checkpoint", "form_extract")
    return extract.read()


# Reference SQL (DuckDB dialect) for the final entry counts once the stream is drained.
ENTRY_MONITOR_SQL = """
WITH d AS (SELECT DISTINCT id, form_id, entered_at FROM form_responses)
SELECT CAST(d.entered_at AS DATE) AS entry_day, f.form_type_id, count(DISTINCT d.id) AS responses,
       count(DISTINCT d.form_id) AS forms
FROM d LEFT JOIN forms f ON f.id = d.form_id GROUP BY 1, 2
"""
