"""Resumable, incremental and approximate jobs against exact brute-force results."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eavcast.operators import cells, extract, stats
from eavcast.plans import resumable
from eavcast.plans.extraction import extract_all_form_types
from eavcast.sources.store import Store
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def store(spark):
    return Store(spark, data_dir("odd"))


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("stops", [[1], [0, 2, 5], [7]])
def test_resume_after_interruptions(store, out_dir, stops):
    for s in stops:
        with pytest.raises(resumable.Interrupted):
            resumable.resume_extract(store, out_dir, 1, n_chunks=8, stop_after=s)
        with pytest.raises(FileNotFoundError):
            resumable.read_resumed(store.spark, out_dir)
    got = resumable.resume_extract(store, out_dir, 1, n_chunks=8)
    assert same_rows(got, extract.extract_form(store, 1))


@pytest.mark.parametrize("fraction", [0.0, 0.5, 1.0])
def test_incremental_upsert_equals_full_extract(store, out_dir, fraction):
    ids = store.form_responses.agg(F.min("id").alias("a"), F.max("id").alias("b")).first()
    hw = int(ids["a"] - 1 + fraction * (ids["b"] - ids["a"] + 1))
    got, meta = resumable.incremental_extract_upsert(store, out_dir, 1, high_water=hw)
    assert meta["high_water"] == max(hw, int(ids["b"]))
    assert same_rows(got, extract.extract_form(store, 1))


def test_all_types_equal_single_type_extracts(store):
    allt = extract_all_form_types(store)
    for t in [r["form_type_id"] for r in allt.select("form_type_id").distinct().collect()]:
        one = extract.extract_form(store, int(t))
        assert same_rows(allt.where(F.col("form_type_id") == t).drop("form_type_id"), one)


def test_entry_delay_quantiles_rank_error(store):
    got = {r["form_type_id"]: r for r in stats.entry_delay_quantiles(store).collect()}
    d = store.form_responses.dropDuplicates(["id"]).where(F.col("entered_at").isNotNull()).join(
        store.forms.where(F.col("form_date").isNotNull()).select(F.col("id").alias("form_id"), "form_type_id",
                                                                 "form_date"), "form_id")
    delays = d.select("form_type_id", ((F.unix_micros("entered_at") - F.unix_date("form_date").cast("long")
                                        * 86_400_000_000) / 3_600_000_000.0).alias("h")).toPandas()
    for t, g in delays.groupby("form_type_id"):
        vals = sorted(g["h"])
        n = len(vals)
        assert got[t]["responses"] == n
        for p, col in ((0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")):
            v = got[t][col]
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-9]
            assert ranks, (t, col)
            target = p * n
            assert min(abs(r - target) for r in ranks) <= max(1.0, 0.01 * n) + 1, (t, col)


def test_distinct_values_within_five_percent(store):
    got = stats.variable_distinct_approx(store)
    exact = store.form_responses.where(F.col("form_part_elem_input_id").isNotNull()).groupBy(
        F.col("form_part_elem_input_id").alias("input_id")).agg(
        F.countDistinct("id").alias("r"), F.countDistinct("val").alias("d"))
    j = got.join(exact, "input_id")
    assert j.where(F.col("responses") != F.col("r")).isEmpty()
    assert j.where(F.abs(F.col("distinct_vals") - F.col("d")) > F.col("d") * 0.05).isEmpty()


def test_merged_visits_hold_every_visit_cell(store):
    merged = cells.merged_visit_extract(store)
    whole = extract_all_form_types(store).where((F.col("form_type_id") != 11) & F.col("form_id").isNotNull()
                                                & F.col("col_pos").isNotNull())
    got = merged.where((F.col("form_type_id") != 11) & F.col("col_pos").isNotNull()).select(
        "form_id", "col_pos", "value")
    assert same_rows(got, whole.select("form_id", "col_pos", "value"))
    wide = cells.wide_visits(merged)
    keys = merged.where("visit_known").select("patient_id", "mois_visite").distinct().count()
    assert wide.where("visit_known").count() == keys
    w = Window.partitionBy("patient_id", "mois_visite")
    assert wide.where("visit_known").select(F.count(F.lit(1)).over(w).alias("n")).where("n > 1").isEmpty()
    unplaced = merged.where("mois_visite IS NULL")
    assert not unplaced.isEmpty() and unplaced.where("visit_known").isEmpty()
    alone = unplaced.groupBy("patient_id", "form_id").agg(F.count("column").alias("n"))
    assert same_rows(wide.where("NOT visit_known").select("patient_id", F.col("form_ids")[0].alias("form_id"),
                                                          F.coalesce(F.size("cells"), F.lit(0)).cast("long").alias("n")), alone)


def test_segmented_sequence_across_many_blocks(spark):
    from eavcast.operators.ordering import ordered_blocks, segmented_sequence

    # Made-up rows: one hot key with many rows, small keys, and equal consecutive values.
    rows = [(1, i, f"v{i // 3}") for i in range(200)] + [(2, 5, "a"), (2, 9, None), (3, 1, None), (4, 2, "x")]
    df = spark.createDataFrame(rows, "k long, id long, val string")
    blocked = ordered_blocks(df, ["k", "id"], n_blocks=13)
    got = {(r["k"], r["id"]): (r["_seq"], r["_previous"]) for r in
           segmented_sequence(blocked, ["k"], ["id"], "val").collect()}
    want = {}
    for k in sorted({r[0] for r in rows}):
        grp = sorted((r for r in rows if r[0] == k), key=lambda r: r[1])
        for i, r in enumerate(grp):
            want[(k, r[1])] = (i + 1, grp[i - 1][2] if i else None)
    assert got == want


def test_all_type_files_equal_single_type_files(store, out_dir):
    import glob
    import os

    from eavcast.plans.extraction import write_form_extract

    extract_all_form_types(store, f"{out_dir}/all")
    for folder in sorted(glob.glob(f"{out_dir.replace('file:', '')}/all/type_*")):
        t = int(os.path.basename(folder).split("_")[1])
        path, lines = write_form_extract(store, t, f"{out_dir}/one_{t}")
        want = [r["line"] for r in lines.orderBy("line_no").collect()]
        (written,) = glob.glob(folder + "/extr_*.csv")
        got = b"".join(open(p, "rb").read() for p in sorted(glob.glob(written + "/part-*")))
        assert got.decode("iso-8859-1").split("\n")[:-1] == [w.encode("iso-8859-1", "replace").decode("iso-8859-1")
                                                            for w in want]


def test_cell_fingerprint_is_a_multiset_check(spark):
    from eavcast.plans.dataset import cell_fingerprint

    schema = "idsubj string, form_id bigint, col_pos int, code int, date_value date, text string"
    rows = [("000001", 1, 1, 2, None, None), ("000001", 1, 2, None, None, "a;b"),
            ("000002", None, 1, None, None, None), ("000002", 7, 3, 1, None, "")]
    base = cell_fingerprint(spark.createDataFrame(rows, schema))
    assert cell_fingerprint(spark.createDataFrame(rows[::-1], schema).repartition(3)) == base
    assert cell_fingerprint(spark.createDataFrame(rows + rows[:1], schema)) != base
    assert cell_fingerprint(spark.createDataFrame(rows[1:], schema)) != base
    changed = [rows[0][:3] + (3, None, None)] + rows[1:]
    assert cell_fingerprint(spark.createDataFrame(changed, schema)) != base
    swapped = [("000001", 1, 1, None, None, "2")] + rows[1:]
    assert cell_fingerprint(spark.createDataFrame(swapped, schema)) != base


def test_saved_dataset_gives_back_its_cells(store, out_dir):
    from eavcast.plans import dataset

    path, _ = dataset.save_dataset(store, out_dir, 1, verify=True)
    spark = store.spark
    typed = spark.read.parquet(f"{out_dir}/cells")
    plan = dataset.dataset_columns(dataset.build_codebook(store, 1))
    saved = spark.read.parquet(path)
    expected = typed.where(F.col("col_pos").isNotNull()).select(
        "idsubj", "form_id", "col_pos", "code", "date_value", "text")
    got = dataset.unpivot_saved(saved, plan)
    assert same_rows(got, expected)
    # Blanking one present cell of the saved table must change its fingerprint.
    c = next(p for p in plan if p["kind"] == "text")
    blanked = saved.withColumn(c["name"], F.lit(None).cast("string"))
    if not saved.where(F.col(f"`{c['name']}`").isNotNull()).isEmpty():
        assert dataset.cell_fingerprint(dataset.unpivot_saved(blanked, plan)) != dataset.cell_fingerprint(expected)
    assert dataset.cell_fingerprint(got) == dataset.cell_fingerprint(expected.select(*got.columns))


def test_entry_sessions_equal_brute_force(spark, tmp_path):
    import datetime as dt

    from eavcast.operators import quality
    from eavcast.sources.store import SCHEMAS

    # Made-up answers: one hot form entered in bursts, copies, equal entry
    # times, missing times, a form with one answer, gaps exactly at the limit.
    t0 = dt.datetime(2024, 3, 1, 8, 0, 0)
    rows, rid = [], 0
    for i in range(400):
        rid += 1
        burst, k = divmod(i, 50)
        rows.append((rid, 1, t0 + dt.timedelta(hours=burst, seconds=20 * k)))
    for minutes in (0, 30, 60, 91, 91, 200):
        rid += 1
        rows.append((rid, 2, t0 + dt.timedelta(minutes=minutes)))
    rows += [(rows[3][0], 1, rows[3][2]), (rows[402][0], 2, rows[402][2])]
    rows += [(rid + 1, 3, None), (rid + 2, 3, t0), (rid + 3, 4, None)]
    full = [(i, f, 1, f"x{i}", f"v{i}", None, t) for i, f, t in rows]
    fr = spark.createDataFrame(full, SCHEMAS["form_responses"]).select(*SCHEMAS["form_responses"].fieldNames())

    class OneTable:
        form_responses = fr

    got = {(r["form_id"], r["session_no"]): (r["started_at"], r["ended_at"], r["n_answers"], r["duration_seconds"],
                                             r["gap_seconds_before"])
           for r in quality.answer_entry_sessions(OneTable, 30, n_blocks=13).collect()}
    want = {}
    unique = {i: (f, t) for i, f, t in rows if t is not None}
    for form in sorted({f for f, _ in unique.values()}):
        answers = sorted((t, i) for i, (f, t) in unique.items() if f == form)
        sessions = []
        for t, _ in answers:
            if sessions and (t - sessions[-1][-1]).total_seconds() <= 30 * 60:
                sessions[-1].append(t)
            else:
                sessions.append([t])
        for n, s in enumerate(sessions, 1):
            gap = None if n == 1 else int((s[0] - sessions[n - 2][-1]).total_seconds())
            want[(form, n)] = (s[0], s[-1], len(s), int((s[-1] - s[0]).total_seconds()), gap)
    assert got == want
    assert len([k for k in want if k[0] == 1]) == 8


def test_block_count_is_read_from_the_plan(spark):
    from eavcast.operators.ordering import BLOCK, block_count, ordered_blocks

    df = spark.range(0, 500).select((F.col("id") % 7).alias("k"), "id")
    blocked = ordered_blocks(df, ["k", "id"], n_blocks=11)
    derived = blocked.groupBy(BLOCK).agg(F.count(F.lit(1)).alias("n"))
    assert block_count(blocked) == 11
    assert block_count(derived) == 11
    assert derived.count() <= 11
    assert block_count(df) is None
