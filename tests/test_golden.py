"""Exact results on the hand-worked store (see fixture_store)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eavcast.operators import catalog, extract, history, recode
from eavcast.plans import extraction
from eavcast.sources import export
from eavcast.sources.store import Store
from tests.fixture_store import write_store

RUN = dt.datetime(2021, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("store"))
    write_store(spark, root)
    return Store(spark, root)


def lines_of(df):
    return [r["line"] for r in df.orderBy("line_no").collect()]


def test_whole_form_lines(store, out_dir):
    path, lines = extraction.write_form_extract(store, 1, out_dir, run_time=RUN)
    assert path.endswith("/extr_base_2021-01-02_03~04~05.csv")
    assert lines_of(lines) == [
        "idsubj;date_formulaire;mois_visite;reason__1;reason__888;reason__888_pr;"
        "prtcpnt_snc_lst_vst_cnsltd_emrgncy_dpt_tms__2;test_date;comment;clinic_name;date_last_test__1;FIN",
        "900001;2020-03-07;0;Curiosité;Autre;ami|radio;;2020-02-29;soeur| voisin;Nord;;FIN",
        "900002;;0;;Autre;;2;;;;;FIN",
        "900002;2020-06-01;3;;;;;;a;;Moins de 3 mois;FIN",
        "900003;;;;;;;;;;;FIN",
    ]
    raw = b"".join(open(p, "rb").read() for p in sorted(
        __import__("glob").glob(path.replace("file:", "") + "/part-*")))
    assert raw.decode("iso-8859-1").split("\n")[1].startswith("900001;2020-03-07;0;Curiosité")
    assert "Curiosit\xe9".encode("iso-8859-1") in raw


def test_selected_lines(store, out_dir):
    cb = extract.selected_codebook(store, 3)
    _, lines = export.write_extract(extract.extract_selected(store, 3), cb, out_dir, "panel", RUN)
    assert lines_of(lines) == [
        "idsubj;date_formulaire;mois_visite;lab_a_result__1;lab_a_result__0;lab_b_date;FIN",
        "900001;2020-03-08;0;;Négatif;;FIN",
        "900002;;;;;;FIN",
        "900003;;;;;;FIN",
    ]


def test_history_extract(store):
    lay = catalog.history_layout(store, 11)
    cols = [r["column"] for r in lay.orderBy("col_pos").collect()]
    assert len(cols) == 110
    assert cols[:8] == ["std_name_1_1", "std_name_1_2", "std_name_1_3", "std_name_1_4",
                        "std_symptom_1_1", "std_symptom_1_2", "std_symptom_1_3", "std_start_date_1"]
    long = history.extract_history(store, 11)
    rows = long.collect()
    assert len({(r["patient_id"], r["form_id"]) for r in rows}) == 3
    cells = {r["column"]: r["value"] for r in rows if r["idsubj"] == "900001"}
    assert cells == {"std_name_1_1": "B", "std_name_1_2": "A", "std_start_date_1": "2019-05-01",
                     "std_symptom_2_1": "s1", "std_symptom_2_2": "s2", "std_symptom_2_3": "s3"}
    assert {r["overflow"] for r in rows if r["idsubj"] == "900001"} == {1}
    assert {r["overflow"] for r in rows if r["idsubj"] != "900001"} == {0}
    report = history.history_overflow_report(store, 11).collect()
    assert [(r["name"], r["dropped"], r["dropped_values"]) for r in report] == [("std_symptom_2", 1, ["s4"])]


def test_analysis_dataset(store):
    typed = recode.analysis_dataset(store, 1).where(F.col("form_id") == 1).collect()
    by = {r["column"]: r for r in typed}
    for c in ("reason__1", "reason__888"):
        assert by[c]["code"] == 1 and by[c]["text"] is None
    assert by["test_date"]["date_value"] == dt.date(2020, 2, 29)
    assert by["comment"]["text"] == "soeur| voisin"
    form3 = {r["column"]: r for r in recode.analysis_dataset(store, 1).where(F.col("form_id") == 3).collect()}
    assert form3["date_last_test__1"]["code"] == 1 and form3["date_last_test__1"]["date_value"] is None


def test_cohort_extract(store):
    rows = extraction.extract_form_cohort(store, store.cohort_lines, 1).collect()
    assert {r["idsubj"] for r in rows} == {"900001", "900003"}


def test_codebook_labels_and_flags(store):
    cb = {r["column"]: r for r in catalog.build_codebook(store, 1).collect()}
    assert cb["reason__888_pr"]["role"] == "precision" and not cb["reason__888_pr"]["nominal"]
    assert cb["reason__888"]["label"] == "Autre (précisez) :"
    assert not cb["clinic_name"]["nominal"]
    assert cb["date_last_test__1"]["nominal"] and cb["date_last_test__1"]["date_var"]
    assert "intro" not in cb


def test_cohort_file_and_rename_file(spark, store, tmp_path):
    from eavcast.operators.dictionary import read_rename_map
    from eavcast.sources.cohort import read_cohort, read_cohort_file

    # Made-up subject numbers and rename pairs for the test.
    cohort = tmp_path / "ids.txt"
    cohort.write_bytes(b"\n \n900001\n 900003\r\n000000\n12345\n\n900001\t\n900003\tx\n\"900002\"\n900002\r900001\n\xff900002")
    lines = read_cohort_file(spark, str(cohort))
    assert [r["line"] for r in lines.orderBy("line_no").collect()] == [
        "", " ", "900001", " 900003\r", "000000", "12345", "", "900001\t", "900003\tx", '"900002"', "900002\r900001", "\ufffd900002"]
    got = {r["idsubj"]: (r["first_line"], r["n_lines"]) for r in read_cohort(lines).collect()}
    assert got == {"900001": (3, 2), "900003": (4, 1), "000000": (5, 1)}
    tsv = tmp_path / "rename.tsv"
    tsv.write_text("a_long\ta\na_long\ta\nb_long\tb\n")
    assert read_rename_map(spark, str(tsv)).count() == 3


def test_extract_file_bytes(spark, store, out_dir):
    """Quotes, carriage returns and blanks at the edges are written as they are, in one byte each."""
    # Made-up cells: whatever a text field may hold.
    long = extract.extract_form(store, 1).where(F.col("column").isNull() | (F.col("column") == "comment")).withColumn(
        "value", F.when(F.col("form_id") == 1, ' "a"\rb\t\\ é\u2019 ').otherwise(F.lit('"')))
    codebook = catalog.build_codebook(store, 1).where("column = 'comment'").withColumns(
        {"col_pos": F.lit(1), "column": F.lit("œuvre")})
    path, _ = export.write_extract(long.withColumn("col_pos", F.when(F.col("col_pos").isNotNull(), 1)), codebook, out_dir, "x", RUN)
    parts = sorted(__import__("glob").glob(path.replace("file:", "") + "/part-*"))
    assert b"".join(open(p, "rb").read() for p in parts) == (
        b"idsubj;date_formulaire;mois_visite;oeuvre;FIN\n"
        b'900001;2020-03-07;0; "a"\rb\\t\\\\ \xe9\' ;FIN\n' b'900002;2020-06-01;3;";FIN\n' b"900003;;;;FIN\n")
    back = {r["idsubj"]: r["value"] for r in export.read_extract_back(spark, path).collect()}
    assert back == {"900001": ' "a"\rb\\t\\\\ é\' ', "900002": '"', "900003": None}


def test_selected_run_names_only_its_columns(store, out_dir):
    """A statement about a column that the file lacks would stop the statistics package."""
    _, info = extraction.run_extraction(store, out_dir, selected=True, run_time=RUN)
    header = store.spark.read.text(info["path"]).first()["value"].split(";")
    statements = [r["value"] for name in ("recode", "labels") for r in store.spark.read.text(f"{out_dir}/{name}_panel.sps").collect()]
    named = {s.removeprefix("VARIABLE LABELS ").removeprefix("AUTORECODE ").split()[0]
             for s in statements if s.startswith(("AUTORECODE", "VARIABLE LABELS"))}
    assert named == {"lab_a_result__1", "lab_a_result__0", "lab_b_date"} and named <= set(header)
    assert not any("notes" in s for s in statements)
