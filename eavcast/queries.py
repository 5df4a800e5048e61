"""Ready-to-run jobs, one per function, each taking ``(spark, store_root)``.

``store_root`` is a folder holding the store tables (``<table>.parquet``).
Every function reads the whole store and returns its result as a
DataFrame.  Jobs that write files put them in a fresh folder under the
session's shared checkpoint folder (``spark.checkpoint.dir``); the plans in
``eavcast.plans`` take explicit output folders instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eavcast.operators import catalog, cells, dictionary, double_entry, extract, history, quality, questions, recode, stats
from eavcast.plans import dataset, extraction, maintenance, resumable
from eavcast.session import work_dir
from eavcast.sources import cohort, export
from eavcast.sources.store import Store
from eavcast.streaming import jobs as streams


def _store(spark: SparkSession, root: str) -> Store:
    return Store(spark, root)


# --- sources and catalog -------------------------------------------------------

def load_store(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.load_store(_store(spark, root), work_dir(spark, "load_store"))


def list_subjects(spark: SparkSession, root: str) -> DataFrame:
    return cohort.list_subjects(_store(spark, root))


def read_cohort(spark: SparkSession, root: str) -> DataFrame:
    return cohort.read_cohort(_store(spark, root).cohort_lines)


def cohort_report(spark: SparkSession, root: str) -> DataFrame:
    st = _store(spark, root)
    return cohort.cohort_report(st.cohort_lines, st.patients)


def build_codebook(spark: SparkSession, root: str) -> DataFrame:
    return catalog.build_codebook(_store(spark, root), 1)


def classify_variables(spark: SparkSession, root: str) -> DataFrame:
    return catalog.classify_variables(_store(spark, root))


def shorten_name(spark: SparkSession, root: str) -> DataFrame:
    return dictionary.shorten_names(_store(spark, root))


def history_layout(spark: SparkSession, root: str) -> DataFrame:
    return catalog.history_layout(_store(spark, root), 11)


def occurrence_spec(spark: SparkSession, root: str) -> DataFrame:
    return catalog.occurrence_spec(_store(spark, root))


def catalog_validation(spark: SparkSession, root: str) -> DataFrame:
    return quality.catalog_validation(_store(spark, root))


# --- extraction ----------------------------------------------------------------

def extract_form(spark: SparkSession, root: str) -> DataFrame:
    st = _store(spark, root)
    return extraction.save_extract(st, extract.extract_form(st, 1), catalog.build_codebook(st, 1),
                                   work_dir(spark, "extract_form"), 1)[1]


def raw_value_pivot(spark: SparkSession, root: str) -> DataFrame:
    return extract.raw_value_pivot(_store(spark, root), 1)


def extract_selected(spark: SparkSession, root: str) -> DataFrame:
    st = _store(spark, root)
    cb = extract.selected_codebook(st, 3)
    return extraction.save_extract(st, extract.extract_form(st, 3, codebook=cb), cb, work_dir(spark, "extract_selected"), 3)[1]


def extract_form_cohort(spark: SparkSession, root: str) -> DataFrame:
    st = _store(spark, root)
    return extraction.save_extract(st, extraction.extract_form_cohort(st, st.cohort_lines, 1), catalog.build_codebook(st, 1),
                                   work_dir(spark, "extract_form_cohort"), 1)[1]


def extract_history(spark: SparkSession, root: str) -> DataFrame:
    st = _store(spark, root)
    return extraction.save_extract(st, history.extract_history(st, 11), catalog.history_layout(st, 11),
                                   work_dir(spark, "extract_history"), 11)[1]


def history_extract_cohort(spark: SparkSession, root: str) -> DataFrame:
    """The history extract and its file for the subjects on the store's cohort list."""
    st = _store(spark, root)
    return extraction.save_extract(st, extraction.extract_history_cohort(st, st.cohort_lines, 11), catalog.history_layout(st, 11),
                                   work_dir(spark, "history_extract_cohort"), 11)[1]


def subject_input_grid(spark: SparkSession, root: str) -> DataFrame:
    return stats.subject_input_grid(_store(spark, root), 1)


def extract_all_form_types(spark: SparkSession, root: str) -> DataFrame:
    return extraction.extract_all_form_types(_store(spark, root), work_dir(spark, "extract_all_form_types"))


def merged_visit_extract(spark: SparkSession, root: str) -> DataFrame:
    return cells.merged_visit_extract(_store(spark, root))


def write_extract(spark: SparkSession, root: str) -> DataFrame:
    _, lines = extraction.write_form_extract(_store(spark, root), 1, work_dir(spark, "write_extract"))
    return lines


def read_extract_back(spark: SparkSession, root: str) -> DataFrame:
    path, _ = extraction.write_form_extract(_store(spark, root), 1, work_dir(spark, "read_extract_back"))
    return export.read_extract_back(spark, path)


def run_extraction(spark: SparkSession, root: str) -> DataFrame:
    long, _ = extraction.run_extraction(_store(spark, root), work_dir(spark, "run_extraction"))
    return long


def resume_extract(spark: SparkSession, root: str) -> DataFrame:
    """Run the resumable extract, interrupted once half-way, then restarted to completion."""
    st, out = _store(spark, root), work_dir(spark, "resume_extract")
    try:
        resumable.resume_extract(st, out, 1, n_chunks=8, stop_after=4)
    except resumable.Interrupted:
        pass
    return resumable.resume_extract(st, out, 1, n_chunks=8)


def incremental_extract_upsert(spark: SparkSession, root: str) -> DataFrame:
    long, _ = resumable.incremental_extract_upsert(_store(spark, root), work_dir(spark, "incremental_extract"), 1)
    return long


def question_answers(spark: SparkSession, root: str) -> DataFrame:
    """One row per form and choice question, with all its answered options."""
    return questions.question_answers(_store(spark, root))


def visit_answer_changes(spark: SparkSession, root: str) -> DataFrame:
    """Choice questions that a subject answered differently than at the visit before."""
    return questions.visit_answer_changes(_store(spark, root))


# --- text, recoding, dictionary ------------------------------------------------

def clean_text_cells(spark: SparkSession, root: str) -> DataFrame:
    return cells.clean_text_cells(_store(spark, root))


def to_latin1(spark: SparkSession, root: str) -> DataFrame:
    return cells.to_latin1_cells(_store(spark, root))


def collated_name_match(spark: SparkSession, root: str) -> DataFrame:
    return cells.collated_name_match(_store(spark, root), 11)


def type_dates(spark: SparkSession, root: str) -> DataFrame:
    return recode.type_dates(_store(spark, root))


def unparsable_dates_report(spark: SparkSession, root: str) -> DataFrame:
    return recode.unparsable_dates_report(_store(spark, root))


def recode_table(spark: SparkSession, root: str) -> DataFrame:
    return recode.recode_table(_store(spark, root), 1)


def analysis_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Save the dataset with its recode table and typed cells; return the cells as saved."""
    st, out = _store(spark, root), work_dir(spark, "analysis_dataset")
    dataset.save_dataset(st, out, 1)
    return spark.read.parquet(f"{out}/cells")


def save_dataset(spark: SparkSession, root: str) -> DataFrame:
    _, dictionary_df = dataset.save_dataset(_store(spark, root), work_dir(spark, "save_dataset"), 1)
    return dictionary_df


def history_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Save the repeating history as codes with labels and as dates; return the cells as saved."""
    return dataset.save_history_dataset(_store(spark, root), work_dir(spark, "history_dataset"), 11)


def recode_statements(spark: SparkSession, root: str) -> DataFrame:
    stmts = dictionary.recode_statements(_store(spark, root), 1)
    export.write_statements(stmts, work_dir(spark, "recode_statements") + "/recode.sps")
    return stmts


def history_recode_statements(spark: SparkSession, root: str) -> DataFrame:
    stmts = dictionary.history_recode_statements(_store(spark, root), 11)
    export.write_statements(stmts, work_dir(spark, "history_recode_statements") + "/recode_hist.sps")
    return stmts


def label_statements(spark: SparkSession, root: str) -> DataFrame:
    stmts = dictionary.label_statements(_store(spark, root), 1)
    export.write_statements(stmts, work_dir(spark, "label_statements") + "/labels.sps")
    return stmts


def selected_syntax_files(spark: SparkSession, root: str) -> DataFrame:
    """Recode and label statements for the columns that the selected-variable extract holds, each written to a file."""
    stmts = dictionary.selected_statements(extract.selected_codebook(_store(spark, root), 3))
    out = work_dir(spark, "selected_syntax_files")
    for name in ("recode", "labels"):
        export.write_statements(stmts.where(F.col("file") == name), f"{out}/{name}.sps")
    return stmts


def codebook_history_labels(spark: SparkSession, root: str) -> DataFrame:
    """Label statements for the slot columns of the history extract, written to a file."""
    stmts = dictionary.history_label_statements(_store(spark, root), 11)
    export.write_statements(stmts, work_dir(spark, "codebook_history_labels") + "/labels_hist.sps")
    return stmts


def update_variable_names(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.store_variable_names(_store(spark, root), work_dir(spark, "update_variable_names"), 1)


def rename_variables(spark: SparkSession, root: str) -> DataFrame:
    return dictionary.rename_variables(_store(spark, root), 1)


def name_budget_check(spark: SparkSession, root: str) -> DataFrame:
    return dictionary.name_budget_check(_store(spark, root))


def stale_variable_names(spark: SparkSession, root: str) -> DataFrame:
    return dictionary.stale_variable_names(_store(spark, root))


def rename_map_audit(spark: SparkSession, root: str) -> DataFrame:
    return dictionary.rename_map_audit(_store(spark, root))


def double_entry_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Cells on which forms entered more than once for one visit disagree."""
    return double_entry.double_entry_conflicts(_store(spark, root))


def merge_duplicate_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Write the subjects and forms with one registration per subject number; return the forms."""
    return maintenance.merge_duplicate_subjects(_store(spark, root), work_dir(spark, "merge_duplicate_subjects"))


# --- answers: cleaning and quality ---------------------------------------------

def dedupe_responses(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.write_deduped_responses(_store(spark, root), work_dir(spark, "dedupe_responses"))


def quarantine_responses(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "quarantine_responses")
    maintenance.split_quarantine(_store(spark, root), out)
    return spark.read.parquet(f"{out}/_classified").select("id", "form_id", "reason")


def store_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.store_integrity_report(_store(spark, root))


def duplicate_responses_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_responses_report(_store(spark, root))


def answer_change_log(spark: SparkSession, root: str) -> DataFrame:
    return quality.answer_change_log(_store(spark, root))


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_rows_report(_store(spark, root))


def answer_entry_sessions(spark: SparkSession, root: str) -> DataFrame:
    return quality.answer_entry_sessions(_store(spark, root))


def duplicate_subjects(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_subjects(_store(spark, root))


def overfilled_forms(spark: SparkSession, root: str) -> DataFrame:
    return stats.overfilled_forms(_store(spark, root))


def history_overflow_report(spark: SparkSession, root: str) -> DataFrame:
    return history.history_overflow_report(_store(spark, root), 11)


def history_summary(spark: SparkSession, root: str) -> DataFrame:
    return history.history_summary(_store(spark, root), 11)


# --- descriptive reports -------------------------------------------------------

def answer_rates(spark: SparkSession, root: str) -> DataFrame:
    return stats.answer_rates(_store(spark, root))


def form_completeness(spark: SparkSession, root: str) -> DataFrame:
    return stats.form_completeness(_store(spark, root))


def option_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return stats.option_frequencies(_store(spark, root))


def unanswered_inputs(spark: SparkSession, root: str) -> DataFrame:
    return stats.unanswered_inputs(_store(spark, root))


def visit_timeline(spark: SparkSession, root: str) -> DataFrame:
    return stats.visit_timeline(_store(spark, root))


def latest_form_per_subject(spark: SparkSession, root: str) -> DataFrame:
    return stats.latest_form_per_subject(_store(spark, root))


def form_type_summary(spark: SparkSession, root: str) -> DataFrame:
    return stats.form_type_summary(_store(spark, root))


def entry_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return stats.entry_delay_quantiles(_store(spark, root))


def variable_distinct_approx(spark: SparkSession, root: str) -> DataFrame:
    return stats.variable_distinct_approx(_store(spark, root))


def frequent_text_values(spark: SparkSession, root: str) -> DataFrame:
    return stats.frequent_text_values(_store(spark, root))


def other_specify_texts(spark: SparkSession, root: str) -> DataFrame:
    return stats.other_specify_texts(_store(spark, root))


# --- streams -------------------------------------------------------------------

def stream_dedupe_responses(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_dedupe_responses(spark, streams.response_stream(spark, root),
                                           work_dir(spark, "stream_dedupe_responses"))


def stream_entry_monitor(spark: SparkSession, root: str) -> DataFrame:
    st = _store(spark, root)
    return streams.stream_entry_monitor(spark, streams.response_stream(spark, root), st.forms,
                                        work_dir(spark, "stream_entry_monitor"))


def stream_form_extract(spark: SparkSession, root: str) -> DataFrame:
    st = _store(spark, root)
    return streams.stream_form_extract(st, streams.response_stream(spark, root),
                                       work_dir(spark, "stream_form_extract"), 1)


__all__ = [n for n in dir() if not n.startswith("_") and n not in {"DataFrame", "SparkSession", "F", "annotations"}]
