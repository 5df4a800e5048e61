"""Each job against its reference SQL in DuckDB, on the smallest store and on the odd store."""

from __future__ import annotations

import pytest

import eavcast.queries as q
from eavcast.operators import catalog, cells, dictionary, double_entry, extract, history, quality, questions, recode, responses, stats
from eavcast.plans import dataset, extraction, maintenance
from eavcast.sources import cohort, export
from eavcast.streaming import jobs
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

PAIRS = {
    "build_codebook": (q.build_codebook, catalog.CODEBOOK_SQL),
    "classify_variables": (q.classify_variables, catalog.CLASSIFY_VARIABLES_SQL),
    "shorten_name": (q.shorten_name, catalog.SHORTEN_NAME_SQL),
    "occurrence_spec": (q.occurrence_spec, catalog.OCCURRENCE_SPEC_SQL),
    "history_layout": (q.history_layout, history.HISTORY_LAYOUT_SQL),
    "extract_form": (q.extract_form, extract.WHOLE_FORM_EXTRACT_SQL),
    "raw_value_pivot": (q.raw_value_pivot, extract.RAW_VALUE_EXTRACT_SQL),
    "extract_selected": (q.extract_selected, extract.SELECTED_EXTRACT_SQL),
    "extract_form_cohort": (q.extract_form_cohort, extract.COHORT_EXTRACT_SQL),
    "extract_history": (q.extract_history, history.HISTORY_EXTRACT_SQL),
    "history_overflow_report": (q.history_overflow_report, history.HISTORY_OVERFLOW_SQL),
    "history_summary": (q.history_summary, history.HISTORY_SUMMARY_SQL),
    "extract_all_form_types": (q.extract_all_form_types, extraction.ALL_FORM_TYPES_SQL),
    "run_extraction": (q.run_extraction, extraction.RUN_EXTRACTION_SQL),
    "history_extract_cohort": (q.history_extract_cohort, history.HISTORY_COHORT_SQL),
    "selected_syntax_files": (q.selected_syntax_files, dictionary.SELECTED_STATEMENTS_SQL),
    "codebook_history_labels": (q.codebook_history_labels, dictionary.HISTORY_LABEL_STATEMENTS_SQL),
    "history_dataset": (q.history_dataset, recode.HISTORY_DATASET_SQL),
    "double_entry_conflicts": (q.double_entry_conflicts, double_entry.DOUBLE_ENTRY_CONFLICTS_SQL),
    "merge_duplicate_subjects": (q.merge_duplicate_subjects, maintenance.MERGED_FORMS_SQL),
    "question_answers": (q.question_answers, questions.QUESTION_ANSWERS_SQL),
    "visit_answer_changes": (q.visit_answer_changes, questions.VISIT_ANSWER_CHANGES_SQL),
    "subject_input_grid": (q.subject_input_grid, stats.SUBJECT_INPUT_GRID_SQL),
    "write_extract": (q.write_extract, export.EXTRACT_FILE_LINES_SQL),
    "read_extract_back": (q.read_extract_back, export.EXTRACT_READ_BACK_SQL),
    "resume_extract": (q.resume_extract, extract.WHOLE_FORM_EXTRACT_SQL),
    "incremental_extract_upsert": (q.incremental_extract_upsert, extract.WHOLE_FORM_EXTRACT_SQL),
    "list_subjects": (q.list_subjects, cohort.LIST_SUBJECTS_SQL),
    "read_cohort": (q.read_cohort, cohort.READ_COHORT_SQL),
    "cohort_report": (q.cohort_report, cohort.COHORT_REPORT_SQL),
    "clean_text_cells": (q.clean_text_cells, cells.CLEAN_TEXT_CELLS_SQL),
    "to_latin1": (q.to_latin1, cells.TO_LATIN1_SQL),
    "collated_name_match": (q.collated_name_match, cells.COLLATED_NAME_MATCH_SQL),
    "type_dates": (q.type_dates, recode.TYPE_DATES_SQL),
    "unparsable_dates_report": (q.unparsable_dates_report, recode.UNPARSABLE_DATES_SQL),
    "recode_table": (q.recode_table, recode.RECODE_TABLE_SQL),
    "analysis_dataset": (q.analysis_dataset, recode.ANALYSIS_DATASET_SQL),
    "save_dataset": (q.save_dataset, dataset.DATASET_DICTIONARY_SQL),
    "recode_statements": (q.recode_statements, dictionary.RECODE_STATEMENTS_SQL),
    "history_recode_statements": (q.history_recode_statements, dictionary.HISTORY_RECODE_STATEMENTS_SQL),
    "label_statements": (q.label_statements, dictionary.LABEL_STATEMENTS_SQL),
    "update_variable_names": (q.update_variable_names, dictionary.UPDATE_VARIABLE_NAMES_SQL),
    "rename_variables": (q.rename_variables, dictionary.RENAME_VARIABLES_SQL),
    "name_budget_check": (q.name_budget_check, dictionary.NAME_BUDGET_CHECK_SQL),
    "stale_variable_names": (q.stale_variable_names, dictionary.STALE_VARIABLE_NAMES_SQL),
    "rename_map_audit": (q.rename_map_audit, dictionary.RENAME_MAP_AUDIT_SQL),
    "dedupe_responses": (q.dedupe_responses, responses.DEDUPE_RESPONSES_SQL),
    "quarantine_responses": (q.quarantine_responses, quality.QUARANTINE_SQL),
    "catalog_validation": (q.catalog_validation, quality.CATALOG_VALIDATION_SQL),
    "store_integrity_report": (q.store_integrity_report, quality.STORE_INTEGRITY_SQL),
    "duplicate_responses_report": (q.duplicate_responses_report, quality.DUPLICATE_RESPONSES_SQL),
    "answer_change_log": (q.answer_change_log, quality.ANSWER_CHANGE_LOG_SQL),
    "late_rows_report": (q.late_rows_report, quality.LATE_ROWS_SQL),
    "answer_entry_sessions": (q.answer_entry_sessions, quality.ANSWER_ENTRY_SESSIONS_SQL),
    "duplicate_subjects": (q.duplicate_subjects, quality.DUPLICATE_SUBJECTS_SQL),
    "answer_rates": (q.answer_rates, stats.ANSWER_RATES_SQL),
    "form_completeness": (q.form_completeness, stats.FORM_COMPLETENESS_SQL),
    "overfilled_forms": (q.overfilled_forms, stats.OVERFILLED_FORMS_SQL),
    "option_frequencies": (q.option_frequencies, stats.OPTION_FREQUENCIES_SQL),
    "unanswered_inputs": (q.unanswered_inputs, stats.UNANSWERED_INPUTS_SQL),
    "visit_timeline": (q.visit_timeline, stats.VISIT_TIMELINE_SQL),
    "latest_form_per_subject": (q.latest_form_per_subject, stats.LATEST_FORM_SQL),
    "form_type_summary": (q.form_type_summary, stats.FORM_TYPE_SUMMARY_SQL),
    "frequent_text_values": (q.frequent_text_values, stats.FREQUENT_TEXT_VALUES_SQL),
    "other_specify_texts": (q.other_specify_texts, stats.OTHER_SPECIFY_TEXTS_SQL),
    "load_store": (q.load_store, maintenance.LOAD_STORE_SQL),
    "stream_dedupe_responses": (q.stream_dedupe_responses, responses.DEDUPE_RESPONSES_SQL),
    "stream_entry_monitor": (q.stream_entry_monitor, jobs.ENTRY_MONITOR_SQL),
    "stream_form_extract": (q.stream_form_extract, extract.WHOLE_FORM_EXTRACT_SQL),
}

STORES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=STORES)
def store_root(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def con(store_root):
    return duck(store_root)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, store_root, con, name):
    fn, sql = PAIRS[name]
    assert_same(fn(spark, store_root), con, sql)
