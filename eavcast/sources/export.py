"""The delimited extract file analysts import, and reading it back.

Layout: a header line ``idsubj;date_formulaire;mois_visite;<columns>;FIN``,
then one line per extract row ordered by idsubj, patient id and form id,
with every cell cleaned (``export_cell``) and NULL written empty.  The file
is ISO-8859-1 text, unquoted, ``;``-separated, LF-terminated.

The lines are range-partitioned on their order and checkpointed, so the
writer emits the part files in line order (``part-00000`` first, holding
the header) and line numbers come from per-block counts, never from a
single task.  The output is a folder named like the file, whose part
files concatenated in name order are the file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eavcast.functions.text import SEPARATOR, TERMINATOR, export_cell, to_latin1
from eavcast.operators.extract import ROW_COLUMNS
from eavcast.operators.ordering import BLOCK, global_row_number, ordered_blocks
from eavcast.operators.sizing import bounded_broadcast, bounded_collect
from eavcast.session import checkpoint_root

LEADING_FIELDS = ("idsubj", "date_formulaire", "mois_visite")
ENCODING = "ISO-8859-1"
LINE_SEP = "\n"
FILE_NAME = "extr_{code}_{date}_{time}.csv"

_ORDER = ["idsubj", "patient_id", "form_id"]


def extract_file_name(code: str, run_time: dt.datetime) -> str:
    return FILE_NAME.format(code=code, date=run_time.strftime("%Y-%m-%d"), time=run_time.strftime("%H~%M~%S"))


def header_line(codebook: DataFrame, group: str | None = None) -> DataFrame:
    """The header as one row, or one row per ``group`` value (catalog-sized aggregation over the codebook)."""
    cols = F.transform(F.array_sort(F.collect_list(F.struct("col_pos", to_latin1("column").alias("column")))), lambda s: s["column"])
    return codebook.groupBy(*([group] if group else [])).agg(
        F.array_join(
            F.concat(F.array(*[F.lit(c) for c in LEADING_FIELDS]), F.coalesce(cols, F.array()),
                     F.array(F.lit(TERMINATOR))),
            SEPARATOR,
        ).alias("line")
    )


def numbered_rows(long: DataFrame, group: str | None = None) -> DataFrame:
    """Extract rows with their line number (header is line 1), in file order.

    Only the row keys are range-partitioned and checkpointed, so the line
    numbers are fixed even if work is recomputed; this is one small row per
    extract row, not the cells.  With ``group`` (a column such as
    ``form_type_id``) each group is numbered as its own file.
    """
    keys = ([group] if group else []) + list(ROW_COLUMNS)
    order = ([group] if group else []) + _ORDER
    rows = long.select(*keys).distinct()
    numbered = global_row_number(ordered_blocks(rows, order), order, "_row_no")
    if group is None:
        return numbered.select(*keys, (F.col("_row_no") + 1).alias("line_no"))
    starts = bounded_broadcast(numbered.groupBy(group).agg(F.min("_row_no").alias("_start")))
    return numbered.join(starts, group).select(
        *keys, (F.col("_row_no") - F.col("_start") + 2).alias("line_no"))


def data_lines(long: DataFrame, n_columns, n_blocks: int | None = None, group: str | None = None) -> DataFrame:
    """``(line_no, line)`` of every extract row, range-partitioned and sorted by ``line_no``.

    Cells are cleaned for export and only present cells are carried: each
    one is prefixed with as many separators as the gap since the previous
    present cell of its line, and the line is the concatenation of its
    pieces in column order, padded to ``n_columns`` fields (an int, or a
    Column when lines of several groups with different widths are made
    together, keyed by ``group``).  Everything is a native expression; the
    per-line aggregate reuses the range partitioning.
    """
    spark = long.sparkSession
    n = n_blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    g = [group] if group else []
    keyed = numbered_rows(long, group)
    cells = long.where(F.col("col_pos").isNotNull()).select(
        *[F.col(c).alias(f"_c_{c}") for c in g],
        F.col("patient_id").alias("_c_patient"), F.col("form_id").alias("_c_form"), "col_pos",
        export_cell("value").alias("value"))
    # A subject's blank row has a NULL form_id; the null-safe key keeps it apart.
    cond = (F.col("patient_id") == F.col("_c_patient")) & F.col("form_id").eqNullSafe(F.col("_c_form"))
    for c in g:
        cond = cond & (F.col(c) == F.col(f"_c_{c}"))
    j = keyed.join(cells, cond, "left").drop("_c_patient", "_c_form", *[f"_c_{c}" for c in g])
    j = j.repartitionByRange(n, *g, "line_no")
    w = Window.partitionBy(*g, "line_no").orderBy("col_pos")
    prev = F.lag("col_pos").over(w)
    gap = F.when(prev.isNull(), F.col("col_pos") - 1).otherwise(F.col("col_pos") - prev)
    piece = F.when(F.col("col_pos").isNotNull(), F.concat(F.repeat(F.lit(SEPARATOR), gap), F.col("value")))
    j = j.withColumn("_piece", piece)
    prefix = F.concat(
        F.coalesce(to_latin1("idsubj"), F.lit("")), F.lit(SEPARATOR),
        F.coalesce(F.col("date_formulaire").cast("string"), F.lit("")), F.lit(SEPARATOR),
        F.coalesce(F.col("mois_visite").cast("string"), F.lit("")), F.lit(SEPARATOR),
    )
    per_line = j.groupBy(*g, "line_no").agg(
        F.first(prefix).alias("_prefix"),
        F.array_join(F.sort_array(F.collect_list(
            F.when(F.col("_piece").isNotNull(), F.struct("col_pos", "_piece"))))["_piece"], "").alias("_body"),
        F.max("col_pos").alias("_last"),
    )
    width = n_columns if isinstance(n_columns, F.Column) else F.lit(n_columns)
    tail = F.repeat(F.lit(SEPARATOR), width - F.coalesce(F.col("_last"), F.lit(1)))
    line = F.concat("_prefix", "_body", tail, F.lit(SEPARATOR + TERMINATOR))
    return per_line.select(*g, "line_no", line.alias("line")).sortWithinPartitions(*g, "line_no")


def extract_lines(long: DataFrame, codebook: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The header line (one row) and the data lines, both ``(line_no, line)``."""
    n = int(bounded_collect(codebook.agg(F.coalesce(F.max("col_pos"), F.lit(0)).alias("n")), 1)[0]["n"])
    header = header_line(codebook).select(F.lit(1).cast("long").alias("line_no"), "line")
    return header, data_lines(long, max(n, 1))


def write_lines(lines: DataFrame, path: str, group: str | None = None) -> None:
    """Write ordered lines as unquoted Latin-1 text; partitions become part files in order.

    With ``group`` the lines of each group value go to their own folder
    ``<group>=<value>`` under ``path``, all in one job; ``lines`` must then be
    sorted within partitions by the group first, so the writer keeps the order.
    """
    # The text writer puts out a string's bytes as they are, so the line is encoded first and nothing is quoted or added.
    encoded = F.encode("line", ENCODING).cast("string").alias("value")
    writer = lines.select(*([group] if group else []), encoded).write.mode("errorifexists")
    if group:
        writer = writer.partitionBy(group)
    writer.option("lineSep", LINE_SEP).text(path)


def write_extract(long: DataFrame, codebook: DataFrame, out_dir: str, code: str,
                  run_time: dt.datetime | None = None) -> tuple[str, DataFrame]:
    """Write the extract file under ``out_dir``; return its path and ``(line_no, line)``.

    The header's single partition comes first in the union, so it is written
    as the first part file, followed by the data lines' range partitions.
    """
    when = run_time or dt.datetime.now(dt.timezone.utc)
    path = f"{out_dir.rstrip('/')}/{extract_file_name(code, when)}"
    header, data = extract_lines(long, codebook)
    lines = header.coalesce(1).unionByName(data)
    write_lines(lines, path)
    return path, lines


def read_lines(spark: SparkSession, path: str, encoding: str = ENCODING) -> DataFrame:
    """Read a text file (or a folder of ordered part files) as ``(line_no, line)``, every line as it stands.

    Lines end at a line feed only: blank lines, tabs and carriage returns are
    kept.  Bytes that aren't valid UTF-8 are replaced.  Line numbers follow part-file name order, then position in the file.  A
    line's position comes from its split (file, start offset) and its order
    within the split, combined with per-split counts; nothing is read by a
    single task.
    """
    checkpoint_root(spark)
    line = (F.make_valid_utf8("value") if encoding.upper() == "UTF-8"
            else F.decode(F.col("value").cast("binary"), encoding))
    tagged = spark.read.option("lineSep", LINE_SEP).text(path).select(
        line.alias("line"), F.col("_metadata.file_name").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint(eager=True)
    splits = tagged.groupBy("_file", "_start").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_start", "_first",
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return tagged.join(bounded_broadcast(offsets), ["_file", "_start"]).select(
        (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long").alias("line_no"), "line"
    )


def read_extract_back(spark: SparkSession, path: str) -> DataFrame:
    """Read an extract file back: one row per non-NULL cell, named by the header, FIN dropped.

    Empty fields are NULL; values are kept as written.  ``date_formulaire``
    becomes a date and ``mois_visite`` an integer.
    """
    lines = read_lines(spark, path).select("line_no", F.split("line", SEPARATOR, -1).alias("f"))
    header = lines.where(F.col("line_no") == 1).select(
        F.posexplode(F.slice("f", len(LEADING_FIELDS) + 1, F.size("f") - len(LEADING_FIELDS) - 1))
        .alias("_p", "column")
    )
    names = header.select((F.col("_p") + 1).cast("int").alias("col_pos"), "column")
    n_fields = F.size("f")
    data = lines.where(F.col("line_no") > 1).select(
        "line_no",
        F.nullif(F.col("f")[0], F.lit("")).alias("idsubj"),
        F.try_to_date(F.nullif(F.col("f")[1], F.lit("")), "yyyy-MM-dd").alias("date_formulaire"),
        F.nullif(F.col("f")[2], F.lit("")).try_cast("int").alias("mois_visite"),
        F.slice("f", len(LEADING_FIELDS) + 1, n_fields - len(LEADING_FIELDS) - 1).alias("_cells"),
    )
    cells = data.select(
        "line_no", F.posexplode("_cells").alias("_p", "value")
    ).where(F.col("value") != F.lit("")).select(
        "line_no", (F.col("_p") + 1).cast("int").alias("col_pos"), "value"
    ).join(bounded_broadcast(names), "col_pos")
    rows = data.select("line_no", "idsubj", "date_formulaire", "mois_visite")
    return rows.join(cells, "line_no", "left").select(
        "line_no", "idsubj", "date_formulaire", "mois_visite", "col_pos", "column", "value"
    )


def write_statements(statements: DataFrame, path: str) -> str:
    """Write statements one per line, in ``line_no`` order, to a syntax file folder.

    Statement sets come from the catalog alone, so one ordered part file is
    catalog-sized.
    """
    (statements.repartition(1).sortWithinPartitions("line_no").select("statement")
     .write.mode("errorifexists").text(path))
    return path


__all__ = [
    "BLOCK", "ROW_COLUMNS", "data_lines", "extract_file_name", "extract_lines", "header_line",
    "numbered_rows", "read_extract_back", "read_lines", "write_extract", "write_lines", "write_statements",
]


def _sql():
    from eavcast.functions.text import duck_export_cell
    from eavcast.operators.catalog import _codebook_sql
    from eavcast.operators.extract import WHOLE_FORM_EXTRACT_SQL

    base = f"""
WITH cb AS ({_codebook_sql(1)}),
ex AS ({WHOLE_FORM_EXTRACT_SQL}),
rws AS (SELECT DISTINCT patient_id, idsubj, form_id, date_formulaire, mois_visite FROM ex),
cl AS (SELECT form_id, col_pos, {duck_export_cell('value')} AS value FROM ex WHERE col_pos IS NOT NULL),
num AS (
  SELECT *, row_number() OVER (ORDER BY idsubj, patient_id, form_id NULLS FIRST) + 1 AS line_no FROM rws
)"""
    lines = base + """,
grid AS (
  SELECT n.line_no, n.idsubj, n.date_formulaire, n.mois_visite, cb.col_pos, coalesce(cl.value, '') AS value
  FROM num n CROSS JOIN cb LEFT JOIN cl ON cl.form_id = n.form_id AND cl.col_pos = cb.col_pos
)
SELECT CAST(1 AS BIGINT) AS line_no,
       'idsubj;date_formulaire;mois_visite;' || string_agg("column", ';' ORDER BY col_pos) || ';FIN' AS line
FROM cb
UNION ALL
SELECT CAST(line_no AS BIGINT), coalesce(idsubj, '') || ';' || coalesce(CAST(date_formulaire AS VARCHAR), '') || ';'
       || coalesce(CAST(mois_visite AS VARCHAR), '') || ';' || string_agg(value, ';' ORDER BY col_pos) || ';FIN'
FROM grid GROUP BY line_no, idsubj, date_formulaire, mois_visite
"""
    back = base + """
SELECT CAST(n.line_no AS BIGINT) AS line_no, n.idsubj, n.date_formulaire, n.mois_visite, c.col_pos, c."column", c.value
FROM num n LEFT JOIN (
  SELECT cl.form_id, cl.col_pos, cb."column", cl.value FROM cl JOIN cb ON cb.col_pos = cl.col_pos
  WHERE cl.value <> ''
) c ON c.form_id = n.form_id
"""
    return lines, back


# Reference SQL (DuckDB dialect): the lines of the type-1 extract file, and the cells read back from it.
EXTRACT_FILE_LINES_SQL, EXTRACT_READ_BACK_SQL = _sql()
