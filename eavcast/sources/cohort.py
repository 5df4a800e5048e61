"""Subject lists: the registered subjects and a supplied cohort list.

A cohort list is raw text, one subject number per line, as supplied by a
requester.  A line is valid when, after trimming ASCII white space, it is
exactly six ASCII digits; nothing is padded or cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavcast.operators.extract import HEADER_SUBJECT
from eavcast.sources.store import Store

VALID_SUBJECT_PATTERN = r"^[0-9]{6}\z"


def trim_ascii(c) -> F.Column:
    """Remove leading and trailing space, tab, CR and LF (no other characters)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^[ \t\r\n]+|[ \t\r\n]+\z", "")


def read_cohort_file(spark, path: str, encoding: str = "UTF-8") -> DataFrame:
    """A subject list file as ``(line_no, line)`` rows, ready for ``read_cohort``."""
    from eavcast.sources.export import read_lines

    return read_lines(spark, path, encoding)


def list_subjects(store: Store) -> DataFrame:
    """Every registered subject as stored, the header pseudo-subject included."""
    return store.patients.select(F.col("id").alias("patient_id"), "idsubj")


def read_cohort(cohort_lines: DataFrame) -> DataFrame:
    """Distinct valid subject numbers of a cohort list, with first line and line count."""
    values = cohort_lines.select("line_no", trim_ascii("line").alias("idsubj"))
    return values.where(F.col("idsubj").rlike(VALID_SUBJECT_PATTERN)).groupBy("idsubj").agg(
        F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("n_lines")
    )


def cohort_report(cohort_lines: DataFrame, patients: DataFrame) -> DataFrame:
    """Verdict per cohort line: header, invalid, repeat, unknown or ok, with matching patients."""
    values = cohort_lines.select("line_no", trim_ascii("line").alias("value"))
    first = values.groupBy("value").agg(F.min("line_no").alias("_first_line"))
    registered = patients.groupBy(F.col("idsubj").alias("value")).agg(F.count(F.lit(1)).alias("_n"))
    valid = F.col("value").rlike(VALID_SUBJECT_PATTERN)
    n = F.when(valid, F.coalesce("_n", F.lit(0))).otherwise(F.lit(0))
    status = (
        F.when(F.col("value") == F.lit(HEADER_SUBJECT), F.lit("header"))
        .when(~valid, F.lit("invalid"))
        .when(F.col("line_no") > F.col("_first_line"), F.lit("repeat"))
        .when(n == 0, F.lit("unknown"))
        .otherwise(F.lit("ok"))
    )
    return (
        values.join(first, "value", "left").join(registered, "value", "left")
        .select("line_no", "value", status.alias("status"), n.cast("long").alias("patients"))
    )


# Reference SQL (DuckDB dialect) for the cohort reader and the line-by-line report.
READ_COHORT_SQL = r"""
WITH v AS (
  SELECT line_no, regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS idsubj
  FROM cohort_lines
)
SELECT idsubj, min(line_no) AS first_line, count(*) AS n_lines
FROM v WHERE regexp_full_match(idsubj, '[0-9]{6}') GROUP BY idsubj
"""

COHORT_REPORT_SQL = r"""
WITH v AS (
  SELECT line_no, regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS value
  FROM cohort_lines
), f AS (SELECT value, min(line_no) AS fl FROM v GROUP BY value),
p AS (SELECT idsubj AS value, count(*) AS n FROM patients GROUP BY idsubj)
SELECT v.line_no, v.value,
  CASE WHEN v.value = '000000' THEN 'header'
       WHEN NOT regexp_full_match(v.value, '[0-9]{6}') THEN 'invalid'
       WHEN v.line_no > f.fl THEN 'repeat'
       WHEN coalesce(p.n, 0) = 0 THEN 'unknown'
       ELSE 'ok' END AS status,
  CASE WHEN regexp_full_match(v.value, '[0-9]{6}') THEN coalesce(p.n, 0) ELSE 0 END AS patients
FROM v JOIN f ON f.value = v.value LEFT JOIN p ON p.value = v.value
"""

LIST_SUBJECTS_SQL = "SELECT id AS patient_id, idsubj FROM patients"
