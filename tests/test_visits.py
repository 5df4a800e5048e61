"""Questions, repeated entries, merged subjects and the history dataset, worked out by hand on made-up answers."""

from __future__ import annotations

import datetime as dt

import pytest

from eavcast.operators import double_entry, questions, recode
from eavcast.operators.spread import spread_join
from eavcast.plans import dataset, maintenance
from eavcast.sources.store import SCHEMAS, Store
from tests.fixture_store import T0, write_store

D = dt.date
# (id, patient, type, date, month): the first two are one visit entered twice, 13 follows, 14 has no month.
FORMS = [(11, 1, 1, D(2020, 1, 5), 0), (12, 1, 1, None, 0), (13, 1, 1, D(2020, 4, 1), 3), (14, 1, 1, D(2020, 7, 1), None),
         (15, 77, 1, D(2020, 1, 1), 0), (16, 0, 1, D(2020, 1, 1), 0), (17, 2, 11, D(2020, 2, 2), 0), (18, 3, 11, None, 0)]
# (form, input, name, value, precision): 101 and 102 are two options of 'reason', 107 is the one option of a list.
ANSWERS = [(11, 101, "reason", "1", None), (11, 101, "reason", None, None), (11, 105, "comment", "a", None),
           (12, 102, "reason", "888", "friend"), (12, 101, "reason", "1", None), (12, 105, "comment", "a ", None),
           (13, 102, "reason", "888", None), (13, 107, "date_last_test", "1", None), (13, 301, "lab_a_result", "1", None),
           (14, 101, "reason", "1", None), (15, 101, "reason", "1", None), (99, 101, "reason", "1", None),
           (17, None, "std_name_1", "Zona", None), (17, None, "std_name_1", "acne", None), (17, None, "std_start_date_1", "2019-05-01", None),
           (18, None, "std_name_1", "acne ; :", None), (18, None, "std_start_date_1", "05/2019", None), (18, None, "std_name_1", "acne", None)]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    rows = [(k + 1, form, own, name, val, more, T0) for k, (form, own, name, val, more) in enumerate(ANSWERS)]
    root = write_store(spark, str(tmp_path_factory.mktemp("store")), rows + rows[:3])
    return Store(spark, root).with_table("forms", spark.createDataFrame(FORMS, SCHEMAS["forms"]))


def test_question_answers(store):
    got = {(r.form_id, r.name): (r.input_ids, r.labels, r.conflict) for r in questions.question_answers(store).collect()}
    one, other = "Curiosité", "Autre (précisez) :"
    assert got == {
        (11, "reason"): ([101], [one], False), (12, "reason"): ([101, 102], [one, other], False),
        (13, "reason"): ([102], [other], False), (13, "date_last_test"): ([107], ["Moins de 3 mois"], False),
        (14, "reason"): ([101], [one], False), (15, "reason"): ([101], [one], False)}


def test_single_choice_conflicts(store):
    radio = store.form_part_elems.selectExpr("id", "form_part_id", "elem_idx", "replace(type_resp_inputs, 'cb', 'r') AS type_resp_inputs")
    got = questions.question_answers(store.with_table("form_part_elems", radio)).where("conflict").collect()
    assert [(r.form_id, r.name) for r in got] == [(12, "reason")]


def test_changes_between_forms(store):
    got = {tuple(r) for r in questions.visit_answer_changes(store).selectExpr(
        "patient_id", "form_id", "previous_form_id", "name", "array_join(lost, '/')", "array_join(gained, '/')").collect()}
    # Form 12 has no date, so it comes before form 11 within the visit.
    assert got == {(1, 11, 12, "reason", "Autre (précisez) :", ""), (1, 13, 11, "reason", "Curiosité", "Autre (précisez) :")}


def test_repeated_entries_disagree(store):
    got = {(r.form_id, r.column): (r.first_form_id, r.first_value, r.value) for r in double_entry.double_entry_conflicts(store).collect()}
    assert got == {(12, "reason__888"): (11, None, "Autre (précisez) :"), (12, "reason__888_pr"): (11, None, "friend"),
                   (12, "comment"): (11, "a", "a ")}


def test_merging_subjects_twice_changes_nothing(spark, store, out_dir):
    patients = spark.createDataFrame([(0, "000000"), (1, "900001"), (2, "900002"), (3, "900001")], SCHEMAS["patients"])
    twice = store.with_table("patients", patients)
    forms = maintenance.merge_duplicate_subjects(twice, out_dir)
    assert {r.id: (r.patient_id, r.registered_patient_id) for r in forms.collect()} == {
        11: (1, 1), 12: (1, 1), 13: (1, 1), 14: (1, 1), 15: (77, 77), 16: (0, 0), 17: (2, 2), 18: (1, 3)}
    merged = maintenance.merged_store(twice, out_dir)
    assert sorted(map(tuple, merged.patients.collect())) == [(0, "000000"), (1, "900001"), (2, "900002")]
    before = sorted(map(str, merged.forms.collect()))
    again = maintenance.merge_duplicate_subjects(merged, out_dir)
    assert again.where("patient_id <> registered_patient_id").isEmpty()
    assert sorted(map(str, maintenance.merged_store(twice, out_dir).forms.collect())) == before


def test_history_dataset(spark, store, out_dir):
    rows = dataset.save_history_dataset(store, out_dir).collect()
    cells = {(r.form_id, r.column): (r.code, r.label, r.date_value) for r in rows}
    assert cells == {
        (17, "std_name_1_1"): (1, "Zona", None), (17, "std_name_1_2"): (1, "acne", None),
        (17, "std_start_date_1"): (None, None, D(2019, 5, 1)),
        (18, "std_name_1_1"): (2, "acne |", None), (18, "std_name_1_2"): (1, "acne", None), (None, None): (None, None, None)}
    wide = {r.form_id: r for r in spark.read.parquet(f"{out_dir}/dataset").collect()}
    assert (wide[17].std_name_1_1, wide[17].std_start_date_1, wide[18].std_name_1_1) == (1, D(2019, 5, 1), 2)
    assert {tuple(r) for r in spark.read.parquet(f"{out_dir}/codes").collect()} == {
        ("std_name_1_1", 1, "Zona"), ("std_name_1_1", 2, "acne |"), ("std_name_1_2", 1, "acne")}


def test_codes_run_on_over_many_tasks(spark):
    values = spark.range(5000).selectExpr("cast(id % 2 AS int) AS col_pos", "concat('v', id) AS value")
    rows = recode.numbered_values(values.union(values)).collect()
    for column in (0, 1):
        ordered = sorted(r.value for r in rows if r.col_pos == column)
        assert {r.value: r.code for r in rows if r.col_pos == column} == {v: k + 1 for k, v in enumerate(ordered)}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_frequent_keys_are_spread(spark, how):
    many = spark.range(9000).selectExpr("id", "CASE WHEN id < 6000 THEN 1 WHEN id < 6010 THEN NULL ELSE id % 500 END AS k")
    few = spark.range(0, 400).selectExpr("id AS k", "concat('n', id) AS name").union(spark.createDataFrame([(1, "second")], "k long, name string"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got, plain = spread_join(many, few, "k", how, rows_per_task=100), many.join(few, "k", how)
        assert sorted(map(str, got.collect())) == sorted(map(str, plain.collect()))
        if how != "left_anti":
            shares = got.where("k = 1").selectExpr("spark_partition_id() AS task").groupBy("task").count().toPandas()["count"]
            assert len(shares) == 8 and shares.max() < 0.3 * shares.sum()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
