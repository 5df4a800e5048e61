"""Column expressions on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eavcast.functions import names, text


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_shorten_name_vectors(spark):
    cases = {
        "participant_since_last_visit_consulted_emergency_dept_times": "prtcpnt_snc_lst_vst_cnsltd_emrgncy_dpt_tms",
        "prep_eval_treatment_could_inhibit_secretion_antiretrovirals": "prp_evl_tratmnt_culd_inhbt_scrton_antrtrvrls",
        "comportement_avec_partenaires_statut_sero_inconnu_exemple__1": "cps_sr_incnn_exmpl__1",
        "ba" * 28: "ba" * 28,
        "ba" * 28 + "b": "b" * 29,
        "FAIRE_" + "x" * 60: "FAIRE_" + "x" * 60,
    }
    for src, want in cases.items():
        assert one(spark, names.shorten_name(F.col("s")), src) == want, src


def test_shorten_name_never_longer(spark):
    words = ["faire_une_longue_phrase_avec_beaucoup_de_voyelles_aeiou_aeiou", "_a_e_i_o_u" * 7, "AEIOU" * 12]
    for w in words:
        short = one(spark, names.shorten_name(F.col("s")), w)
        assert len(short) <= len(w)


def test_classification_flags(spark):
    df = spark.createDataFrame(
        [("cb", "x", 1, "q_nom"), ("r", None, 2, "q"), ("t", "x", 1, "q"), ("c", None, None, "q"),
         ("r", "y", None, "Clinic_NAME"), ("r", "y", 3, "date_visite")],
        "t string, text_fr string, val int, name string",
    )
    got = [r["n"] for r in df.select(names.is_nominal("t", "text_fr", "val", "name").alias("n")).collect()]
    assert got == [False, True, False, False, False, True]
    q = df.select(names.qualify_name("name", "val", names.is_nominal("t", "text_fr", "val", "name")).alias("q"))
    assert [r["q"] for r in q.collect()] == ["q_nom", "q__2", "q", "q", "Clinic_NAME", "date_visite__3"]


def test_clean_text_examples(spark):
    cases = {
        "Autre (précisez) :": "Autre",
        "a (pris hier) b": "a b",
        "x (autre)": "x (autre)",
        "12:30": "12:30",
        "a;b": "a|b",
        "reste (pr non fermé": "reste (pr non fermé",
        "texte :": "texte ",
        "  espaces  ": "  espaces  ",
        "a :  \n": "a",
        "a (Pr x)(pr y) :": "a",
    }
    for src, want in cases.items():
        assert one(spark, text.clean_text(F.col("s")), src) == want, repr(src)
    assert one(spark, text.clean_text(F.col("s")), None) is None


def test_export_cell_escapes_controls(spark):
    assert one(spark, text.export_cell(F.col("s")), "a\tb\nc\\d;e") == "a\\tb\\nc\\\\d|e"
    assert one(spark, text.export_cell(F.col("s")), "x\r\ny") == "x\r\\ny"


def test_to_latin1(spark):
    assert one(spark, text.to_latin1(F.col("s")), "é œ’") == "é oe'"
    assert one(spark, text.to_latin1(F.col("s")), "“q” – — … € Œ ‘") == "\"q\" - - ... EUR OE '"
    assert one(spark, text.to_latin1(F.col("s")), "smile 😀 ok") == "smile ? ok"
    assert one(spark, text.to_latin1(F.col("s")), "ÿ ß") == "ÿ ß"
    assert one(spark, text.to_latin1(F.col("s")), "中文") == "??"


def test_strict_iso_date(spark):
    cases = {
        "2020-02-29": dt.date(2020, 2, 29), "2020-02-30": None, "": None, "29/02/2020": None,
        "2020-2-3": None, " 2020-02-01": None, "2020-02-01\n": None, "2019-12-31": dt.date(2019, 12, 31),
    }
    for src, want in cases.items():
        assert one(spark, text.strict_iso_date(F.col("s")), src) == want, repr(src)


def test_folding(spark):
    df = spark.createDataFrame([("IST_Nom_1",), ("ïst_nöm_1",), ("ist nom",), (None,), ("Straße",)], "s string")
    got = {r["s"]: r["k"] for r in text.with_folded(df, "s", "k").collect()}
    assert got["IST_Nom_1"] == "ist_nom_1"
    assert got["ïst_nöm_1"] == "ist_nom_1"
    assert got["ist nom"] == "ist nom"
    assert got[None] is None
    assert got["Straße"] == "strasse"
