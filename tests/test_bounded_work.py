"""Jobs whose work must stay in proportion to the store: batches, tasks, and how often answers are read and shuffled."""

from __future__ import annotations

import re

import pytest

from eavcast.operators.quality import classify_responses
from eavcast.operators.responses import dedupe_responses
from eavcast.operators.spread import in_bounded_tasks
from eavcast.plans.extraction import extract_all_form_types
from eavcast.sources.store import Store
from eavcast.sources.versioned import ChangedTable
from eavcast.streaming import jobs
from tests.fixture_store import write_store


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return Store(spark, write_store(spark, str(tmp_path_factory.mktemp("store"))))


def test_small_files_are_streamed_together(spark, store, tmp_path):
    store.form_responses.repartition(5).write.parquet(f"{tmp_path}/form_responses.parquet")
    out = f"{tmp_path}/out"
    got = jobs.stream_dedupe_responses(spark, jobs.response_stream(spark, str(tmp_path)), out)
    assert ChangedTable(spark, f"{out}/table", jobs.DEDUP_SCHEMA, jobs.merge_deduped).meta()["batch_id"] == 0
    want = dedupe_responses(store.form_responses)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_forms_are_not_broadcast_for_each_batch(spark, store, tmp_path, monkeypatch):
    plans, apply = [], ChangedTable.apply

    def noted(table, rows, meta):
        plans.append(rows._jdf.queryExecution().sparkPlan().toString())
        return apply(table, rows, meta)

    monkeypatch.setattr(ChangedTable, "apply", noted)
    store.form_responses.write.parquet(f"{tmp_path}/form_responses.parquet")
    jobs.stream_entry_monitor(spark, jobs.response_stream(spark, str(tmp_path)), store.forms, f"{tmp_path}/out")
    assert plans and all("SortMergeJoin" in p and "Broadcast" not in p for p in plans)


def test_tasks_grow_with_the_rows(spark):
    rows = spark.range(1000)
    assert in_bounded_tasks(rows, "id", rows_per_task=10).rdd.getNumPartitions() == 100
    assert in_bounded_tasks(rows, "id") is rows


def test_all_types_are_returned_from_the_saved_cells(store, out_dir):
    files = extract_all_form_types(store, f"{out_dir}/all").inputFiles()
    assert files and all(f"{out_dir}/all/" in f for f in files)


def test_whole_answers_are_read_once_to_classify_them(store):
    plan = classify_responses(store)._jdf.queryExecution().sparkPlan().toString()
    assert len(re.findall(r"FileScan parquet \[[^]]*\bval#", plan)) == 1
