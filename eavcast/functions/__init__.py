"""Column expressions: naming, text cleaning, transliteration, date typing.

All are built from native Spark SQL functions so they stay inside whole-stage
code generation; the one exception is accent folding (``fold_case_accents``),
which needs Unicode decomposition and runs as an Arrow-batched pandas UDF only
on values that are not plain ASCII.
"""
