"""Readers and writers: the questionnaire store, cohort lists, extract files, datasets."""
