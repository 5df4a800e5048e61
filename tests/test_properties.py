"""Laws the extracts obey, checked against brute-force versions on real store rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eavcast.operators import catalog, extract, recode, stats
from eavcast.plans import extraction
from eavcast.sources import export
from eavcast.sources.store import Store
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def store(spark):
    return Store(spark, data_dir("odd"))


def test_every_line_as_wide_as_header(store, out_dir):
    _, lines = extraction.write_form_extract(store, 1, out_dir)
    widths = {r["w"] for r in lines.select(F.size(F.split("line", ";", -1)).alias("w")).distinct().collect()}
    assert len(widths) == 1


def test_result_independent_of_partitioning(spark, store):
    base = extract.extract_form(store, 1)
    want = sorted(base.collect())
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        shuffled = Store(spark, store.root)
        shuffled._cache["form_responses"] = shuffled.form_responses.repartition(7).orderBy(F.rand(3))
        got = sorted(extract.extract_form(shuffled, 1).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == want


def test_decoding_codes_returns_cells(store):
    cb = catalog.build_codebook(store, 1)
    typed = recode.analysis_dataset(store, 1).where(F.col("code").isNotNull())
    codes = recode.recode_table(store, 1)
    decoded = typed.join(codes, ["col_pos", "code"]).select("form_id", "col_pos", "value")
    _, cleaned = recode.extract_cells(store, 1, cb)
    nominal = cb.where((F.col("role") == "value") & F.col("nominal")).select("col_pos")
    want = cleaned.join(nominal, "col_pos", "left_semi").where(F.col("value") != "").select(
        "form_id", "col_pos", "value")
    assert decoded.exceptAll(want).isEmpty() and want.exceptAll(decoded).isEmpty()


def test_read_back_returns_written_cells(spark, store, out_dir):
    path, _ = extraction.write_form_extract(store, 1, out_dir)
    back = export.read_extract_back(spark, path).where(F.col("col_pos").isNotNull())
    cb = catalog.build_codebook(store, 1)
    _, cleaned = recode.extract_cells(store, 1, cb)
    n_cells = cleaned.where(F.col("value") != "").count()
    assert back.count() == n_cells


def test_grid_size_is_rows_times_columns(store):
    rows = extract.extract_rows(store, 1).count()
    cols = catalog.build_codebook(store, 1).count()
    assert stats.subject_input_grid(store, 1).count() == rows * cols


def test_extract_keys_unique(store):
    long = extract.extract_form(store, 1)
    assert long.groupBy("patient_id", "form_id", "col_pos").count().where("count > 1").isEmpty()
