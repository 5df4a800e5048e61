"""DataFrame operators: catalog, extraction, history, recoding, dictionary, reports."""
