"""The data dictionary: recode and label statements, stored short names, renames.

Statements for the statistics package are derived from the catalog alone
(never from answers), one row per statement with its line number, so that
they are the same whatever subjects are extracted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eavcast.functions.names import NAME_BUDGET, PRECISION_SUFFIX
from eavcast.operators.catalog import (
    PRECISION_ROLE,
    VALUE_ROLE,
    all_codebooks,
    build_codebook,
    classify_inputs,
    form_inputs,
    history_layout,
)
from eavcast.operators.extract import _selected_codebook_sql
from eavcast.operators.sizing import bounded_broadcast
from eavcast.sources.store import Store

STATEMENT_COLUMNS = ("line_no", "column", "statement")

# Statements that recode one nominal variable <v> in place, in order.
NOMINAL_STATEMENTS = (
    "AUTORECODE {v} /INTO {v}Rc /BLANK missing /PRINT.",
    "ADD FILES FILE */KEEP idsubj TO {v} {v}Rc ALL.",
    "EXECUTE.",
    "DELETE VARIABLES {v}.",
    "RENAME VARIABLES ({v}Rc={v}).",
    "VARIABLE LEVEL {v} (ORDINAL).",
)
# Statement that types one date variable <v>.
DATE_STATEMENT = "ALTER TYPE {v}(date9)."
# Statements closing every recode syntax file.
CLOSING_STATEMENTS = ("ALTER TYPE date_formulaire(date9).", "DELETE VARIABLES FIN.")
LABEL_STATEMENT = "VARIABLE LABELS {v} '{label}'."


def _template(t: str, v: F.Column) -> F.Column:
    parts = t.split("{v}")
    out = []
    for i, p in enumerate(parts):
        if p:
            out.append(F.lit(p))
        if i < len(parts) - 1:
            out.append(v)
    return F.concat(*out)


def statements_for(columns: DataFrame, nominal_col: str = "nominal") -> DataFrame:
    """Recode statements for ``(col_pos, column, nominal)`` rows, plus the closing statements.

    Nominal rows get the six in-place recoding statements, the others one date
    typing statement.  ``line_no`` numbers every statement from 1.
    """
    v = F.col("column")
    stmts = F.when(
        F.col(nominal_col), F.array(*[_template(t, v) for t in NOMINAL_STATEMENTS])
    ).otherwise(F.array(_template(DATE_STATEMENT, v)))
    body = columns.select("col_pos", "column", F.posexplode(stmts).alias("_k", "statement"))
    closing = columns.sparkSession.createDataFrame(
        [(k, s) for k, s in enumerate(CLOSING_STATEMENTS)], "_k int, statement string"
    ).select(F.lit(None).cast("int").alias("col_pos"), F.lit(None).cast("string").alias("column"),
             "_k", "statement")
    order = Window.orderBy(F.col("col_pos").isNull(), "col_pos", "_k")
    return body.unionByName(closing).select(
        F.row_number().over(order).cast("int").alias("line_no"), "column", "statement"
    )


def codebook_recode_statements(codebook: DataFrame) -> DataFrame:
    """Recode and date-typing statements for the value columns of a codebook."""
    return statements_for(recodable_variables(codebook))


def recode_statements(store: Store, form_type: int = 1) -> DataFrame:
    """Recode and date-typing statements for a form type, from its codebook alone."""
    return codebook_recode_statements(build_codebook(store, form_type))


def history_recode_statements(store: Store, form_type: int = 11) -> DataFrame:
    """Recode statements for every slot column of the history layout."""
    return statements_for(history_layout(store, form_type))


def _labelled(columns: DataFrame, label_col: str) -> DataFrame:
    stmt = F.concat(F.lit("VARIABLE LABELS "), F.col("column"), F.lit(" '"), F.col(label_col), F.lit("'."))
    return columns.select(
        F.row_number().over(Window.orderBy("col_pos")).cast("int").alias("line_no"),
        "column", stmt.alias("statement"),
    )


def codebook_label_statements(codebook: DataFrame, only_shortened: bool = False) -> DataFrame:
    """``VARIABLE LABELS <column> '<qualname>'.`` for each value column of a codebook, in order."""
    cb = shortened_variables(codebook) if only_shortened else codebook.where(F.col("role") == F.lit(VALUE_ROLE))
    return _labelled(cb, "qualname")


def label_statements(store: Store, form_type: int = 1, only_shortened: bool = False) -> DataFrame:
    """Label statements of a form type's whole codebook."""
    return codebook_label_statements(build_codebook(store, form_type), only_shortened)


def history_label_statements(store: Store, form_type: int = 11) -> DataFrame:
    """Label statements of the history's slot columns, whose full name is the column name itself."""
    return _labelled(history_layout(store, form_type), "column")


def selected_statements(codebook: DataFrame) -> DataFrame:
    """The recode and the label statements of an extract's own codebook, told apart by ``file``.

    Statements of a column that the extract doesn't hold would stop the
    statistics package, so they come from the columns kept, not from the form.
    """
    files = {"recode": codebook_recode_statements(codebook), "labels": codebook_label_statements(codebook)}
    recode, labels = (df.select(F.lit(name).alias("file"), *STATEMENT_COLUMNS) for name, df in files.items())
    return recode.unionByName(labels)


def update_variable_names(store: Store, form_type: int = 1) -> DataFrame:
    """The inputs table with ``spss_var_name`` set to the computed column of type T's inputs."""
    computed = build_codebook(store, form_type).where(F.col("role") == F.lit(VALUE_ROLE)).select(
        F.col("input_id").alias("id"), F.col("column").alias("_computed")
    )
    inputs = store.form_part_elem_inputs
    cols = [c for c in inputs.columns]
    return inputs.join(bounded_broadcast(computed), "id", "left").select(
        *[F.coalesce("_computed", "spss_var_name").alias(c) if c == "spss_var_name" else F.col(c)
          for c in cols]
    )


def read_rename_map(spark, path: str) -> DataFrame:
    """The hand-kept rename list from a headerless tab-separated file (repeats kept)."""
    return spark.read.schema("long_name string, short_name string").option("sep", "\t").csv(path)


def recodable_variables(codebook: DataFrame) -> DataFrame:
    """Value columns that the recode statements cover: nominal or date."""
    return codebook.where((F.col("role") == F.lit(VALUE_ROLE)) & (F.col("nominal") | F.col("date_var")))


def shortened_variables(codebook: DataFrame) -> DataFrame:
    """Value columns whose computed name no longer starts with the input name."""
    return codebook.where((F.col("role") == F.lit(VALUE_ROLE)) & ~F.startswith(F.col("column"), F.col("name")))


def rename_pairs(rename_map: DataFrame) -> DataFrame:
    """One short name per long name: the smallest in binary order among distinct pairs."""
    return rename_map.groupBy("long_name").agg(F.min("short_name").alias("short_name"))


def rename_variables(store: Store, form_type: int = 1) -> DataFrame:
    """New column names after applying the hand-kept long-to-short stem list (whole names)."""
    cb = build_codebook(store, form_type)
    pairs = bounded_broadcast(rename_pairs(store.rename_map))
    j = cb.join(pairs, cb["name"] == pairs["long_name"], "left")
    added = F.substring(F.col("qualname"), F.length("name") + 1, 1 << 30)
    suffix = F.when(F.col("role") == F.lit(PRECISION_ROLE), F.lit(PRECISION_SUFFIX)).otherwise(F.lit(""))
    new = F.when(F.col("short_name").isNotNull(), F.concat("short_name", added, suffix)).otherwise(F.col("column"))
    return j.select("col_pos", "column", new.alias("new_column"))


def shorten_names(store: Store) -> DataFrame:
    """Every distinct qualified name of the catalog with its budget-fitted short form."""
    q = classify_inputs(form_inputs(store)).select("qualname", "column").distinct()
    return q.select("qualname", F.col("column").alias("short"), F.length("column").cast("int").alias("short_length"))


def name_budget_check(store: Store) -> DataFrame:
    """Codebook columns longer than the budget or equal to another ignoring case."""
    cb = all_codebooks(store).withColumn("_lc", F.lower("column"))
    same = cb.groupBy("form_type_id", "_lc").agg(F.collect_list("col_pos").alias("_all"))
    j = cb.join(same, ["form_type_id", "_lc"])
    others = F.array_sort(F.filter("_all", lambda p: p != F.col("col_pos")))
    length = F.length("column").cast("int")
    return j.select(
        "form_type_id", "col_pos", "column", length.alias("length"),
        (length > F.lit(NAME_BUDGET)).alias("too_long"), others.alias("collides_with"),
    ).where(F.col("too_long") | (F.size("collides_with") > 0))


def stale_variable_names(store: Store) -> DataFrame:
    """Stored short names against the names computed now: unset, stale or current."""
    cb = all_codebooks(store).where(F.col("role") == F.lit(VALUE_ROLE)).select(
        "input_id", "form_type_id", F.col("column").alias("computed")
    )
    stored = store.form_part_elem_inputs.select(F.col("id").alias("input_id"), F.col("spss_var_name").alias("stored"))
    status = (
        F.when(F.col("stored").isNull(), F.lit("unset"))
        .when(F.col("stored") != F.col("computed"), F.lit("stale"))
        .otherwise(F.lit("current"))
    )
    return cb.join(stored, "input_id").select("input_id", "form_type_id", "stored", "computed", status.alias("status"))


def rename_map_audit(store: Store) -> DataFrame:
    """Repeated pairs, conflicting mappings and catalog presence of the rename list."""
    rm = store.rename_map
    pairs = rm.groupBy("long_name", "short_name").agg(F.count(F.lit(1)).alias("copies"))
    per_long = pairs.groupBy("long_name").agg((F.count(F.lit(1)) > 1).alias("long_conflict"))
    per_short = pairs.groupBy("short_name").agg((F.count(F.lit(1)) > 1).alias("short_conflict"))
    names = store.form_part_elem_inputs.select(F.col("name").alias("long_name")).distinct().withColumn(
        "in_catalog", F.lit(True)
    )
    return (
        pairs.join(per_long, "long_name").join(per_short, "short_name").join(names, "long_name", "left")
        .select("long_name", "short_name", "copies", "long_conflict", "short_conflict",
                F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"))
    )


def _statements_sql(columns_sql: str, nominal_expr: str) -> str:
    stmts = ", ".join(
        "'" + t.replace("{v}", "' || \"column\" || '") + "'" for t in NOMINAL_STATEMENTS
    )
    date_stmt = "'" + DATE_STATEMENT.replace("{v}", "' || \"column\" || '") + "'"
    closing = " UNION ALL ".join(
        f"SELECT NULL::INTEGER AS col_pos, NULL::VARCHAR AS \"column\", {k} AS k, '{s}' AS statement"
        for k, s in enumerate(CLOSING_STATEMENTS)
    )
    return f"""
WITH cols AS ({columns_sql}),
body AS (
  SELECT col_pos, "column", generate_subscripts(st, 1) - 1 AS k, unnest(st) AS statement
  FROM (SELECT col_pos, "column", CASE WHEN {nominal_expr} THEN [{stmts}] ELSE [{date_stmt}] END AS st FROM cols)
), allst AS (SELECT * FROM body UNION ALL {closing})
SELECT CAST(row_number() OVER (ORDER BY col_pos IS NULL, col_pos, k) AS INTEGER) AS line_no, "column", statement
FROM allst
"""


def _sql_of_codebook(form_type):
    from eavcast.operators.catalog import _codebook_sql

    return _codebook_sql(form_type)


def _sql_of_layout(form_type):
    from eavcast.operators.history import _history_layout_sql

    return _history_layout_sql(form_type)


# Reference SQL (DuckDB dialect) for the dictionary queries, over the store tables as views.
RECODE_STATEMENTS_SQL = _statements_sql(
    f"SELECT * FROM ({_sql_of_codebook(1)}) WHERE role = 'value' AND (nominal OR date_var)", "nominal")
HISTORY_RECODE_STATEMENTS_SQL = _statements_sql(_sql_of_layout(11), "nominal")


def _labels_sql(columns_sql: str, label: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY col_pos) AS INTEGER) AS line_no, "column",
       'VARIABLE LABELS ' || "column" || ' ''' || {label} || '''.' AS statement
FROM ({columns_sql})
"""


LABEL_STATEMENTS_SQL = _labels_sql(f"SELECT * FROM ({_sql_of_codebook(1)}) WHERE role = 'value'", "qualname")
HISTORY_LABEL_STATEMENTS_SQL = _labels_sql(_sql_of_layout(11), '"column"')
SELECTED_STATEMENTS_SQL = f"""
SELECT 'recode' AS file, * FROM ({_statements_sql(
    f"SELECT * FROM ({_selected_codebook_sql(3)}) WHERE role = 'value' AND (nominal OR date_var)", "nominal")})
UNION ALL
SELECT 'labels', * FROM ({_labels_sql(f"SELECT * FROM ({_selected_codebook_sql(3)}) WHERE role = 'value'", "qualname")})
"""

UPDATE_VARIABLE_NAMES_SQL = f"""
WITH cb AS (SELECT input_id, "column" FROM ({_sql_of_codebook(1)}) WHERE role = 'value')
SELECT i.id, i.form_part_elem_id, i.name, i.pos, i.val, i.text_fr, i.type_fld_details,
       coalesce(cb."column", i.spss_var_name) AS spss_var_name
FROM form_part_elem_inputs i LEFT JOIN cb ON cb.input_id = i.id
"""

RENAME_VARIABLES_SQL = f"""
WITH cb AS ({_sql_of_codebook(1)}),
m AS (SELECT long_name, min(short_name) AS short_name FROM rename_map GROUP BY long_name)
SELECT cb.col_pos, cb."column",
  CASE WHEN m.short_name IS NOT NULL
       THEN m.short_name || substr(cb.qualname, length(cb.name) + 1)
            || CASE WHEN cb.role = 'precision' THEN '_pr' ELSE '' END
       ELSE cb."column" END AS new_column
FROM cb LEFT JOIN m ON m.long_name = cb.name
"""

NAME_BUDGET_CHECK_SQL = f"""
WITH cb AS ({_sql_of_codebook(None)}),
j AS (
  SELECT a.form_type_id, a.col_pos, a."column", CAST(length(a."column") AS INTEGER) AS length,
         length(a."column") > 64 AS too_long,
         coalesce((SELECT list(b.col_pos ORDER BY b.col_pos) FROM cb b
                   WHERE b.form_type_id = a.form_type_id AND lower(b."column") = lower(a."column")
                     AND b.col_pos <> a.col_pos), []) AS collides_with
  FROM cb a
)
SELECT * FROM j WHERE too_long OR len(collides_with) > 0
"""

STALE_VARIABLE_NAMES_SQL = f"""
SELECT cb.input_id, cb.form_type_id, i.spss_var_name AS stored, cb."column" AS computed,
  CASE WHEN i.spss_var_name IS NULL THEN 'unset' WHEN i.spss_var_name <> cb."column" THEN 'stale'
       ELSE 'current' END AS status
FROM ({_sql_of_codebook(None)}) cb JOIN form_part_elem_inputs i ON i.id = cb.input_id
WHERE cb.role = 'value'
"""

RENAME_MAP_AUDIT_SQL = """
WITH p AS (SELECT long_name, short_name, count(*) AS copies FROM rename_map GROUP BY 1, 2)
SELECT long_name, short_name, copies,
  (SELECT count(*) FROM p q WHERE q.long_name = p.long_name) > 1 AS long_conflict,
  (SELECT count(*) FROM p q WHERE q.short_name = p.short_name) > 1 AS short_conflict,
  EXISTS (SELECT 1 FROM form_part_elem_inputs i WHERE i.name = p.long_name) AS in_catalog
FROM p
"""
