"""Stream jobs over several micro-batches, with late lower ids and a restart, against batch results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eavcast.operators.extract import extract_form
from eavcast.operators.responses import dedupe_responses
from eavcast.sources.store import SCHEMAS, Store
from eavcast.sources.versioned import ChangedTable
from eavcast.streaming import jobs
from tests.conftest import data_dir

N_FILES = 4


def split_answers(spark, store: Store, folder: str, files: range):
    """Write the answers as several files; hashing ids scatters lower ids into later files."""
    r = store.form_responses.withColumn("_f", F.pmod(F.xxhash64("id"), F.lit(N_FILES)))
    for k in files:
        r.where(F.col("_f") == k).drop("_f").coalesce(1).write.mode("overwrite").parquet(f"{folder}/f{k}")


def stream_of(spark, folder: str):
    return (spark.readStream.schema(SCHEMAS["form_responses"]).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


@pytest.fixture(scope="module")
def store(spark):
    return Store(spark, data_dir("odd"))


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_stream_dedupe_with_restart(spark, store, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    split_answers(spark, store, src, range(0, 2))
    first = jobs.stream_dedupe_responses(spark, stream_of(spark, src), out)
    assert first.groupBy("id").count().where("count > 1").isEmpty()
    split_answers(spark, store, src, range(2, N_FILES))
    final = jobs.stream_dedupe_responses(spark, stream_of(spark, src), out)
    assert final.groupBy("id").count().where("count > 1").isEmpty()
    assert same_rows(final, dedupe_responses(store.form_responses))


def test_stream_entry_monitor(spark, store, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    split_answers(spark, store, src, range(N_FILES))
    got = jobs.stream_entry_monitor(spark, stream_of(spark, src), store.forms, out)
    d = store.form_responses.dropDuplicates(["id"]).join(
        store.forms.select(F.col("id").alias("form_id"), "form_type_id"), "form_id", "left")
    want = d.groupBy(jobs.entry_day(F.col("entered_at")).alias("entry_day"), "form_type_id").agg(
        F.count(F.lit(1)).alias("responses"), F.countDistinct("form_id").alias("forms"))
    assert same_rows(got, want)


def test_stream_form_extract_with_restart(spark, store, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    split_answers(spark, store, src, range(0, 1))
    jobs.stream_form_extract(store, stream_of(spark, src), out, 1)
    split_answers(spark, store, src, range(1, N_FILES))
    final = jobs.stream_form_extract(store, stream_of(spark, src), out, 1)
    assert same_rows(final, extract_form(store, 1))


def test_small_batches_leave_stored_rows_alone(spark, store, tmp_path):
    """Made-up answers: one large batch, then small ones that correct, repeat and add."""
    table = ChangedTable(spark, str(tmp_path), SCHEMAS["form_responses"], jobs.merge_deduped)
    answers = store.form_responses.distinct()
    table.apply(jobs.merge_deduped(answers.where("id % 20 > 3")), {"batch_id": 0})
    first = table.manifest()["parts"][0]
    for k in range(4):
        table.apply(jobs.merge_deduped(answers.where(f"id % 20 = {k} OR id % 500 = 7")), {"batch_id": k + 1})
        parts = table.manifest()["parts"]
        assert parts[0] == first and len(parts) <= 4
        assert all(a["rows"] > 2 * b["rows"] for a, b in zip(parts, parts[1:]))
    assert same_rows(table.read(), dedupe_responses(answers))
