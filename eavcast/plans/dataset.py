"""The analysis dataset: recoded, typed, labelled, saved as a wide Parquet table.

Column metadata carries each column's label (its full qualified name) and
measurement level ('ordinal' for recoded nominal columns), so the saved
table is self-describing.  The column list comes from the catalog-sized
codebook; the cells are pivoted with one map aggregate per extract row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eavcast.operators.catalog import VALUE_ROLE, build_codebook, history_layout
from eavcast.operators.history import extract_history
from eavcast.operators.recode import analysis_dataset, extract_cells, history_cells_typed, recode_table_from
from eavcast.operators.sizing import bounded_collect
from eavcast.sources.store import Store

LEAD = (("idsubj", T.StringType()), ("form_id", T.LongType()), ("date_formulaire", T.DateType()),
        ("mois_visite", T.IntegerType()))
ORDINAL = "ordinal"


def dataset_columns(codebook: DataFrame) -> list[dict]:
    """Wide column plan from the codebook: name (made unique ignoring case), kind, label, level."""
    rows = bounded_collect(codebook.orderBy("col_pos"))
    seen = {name.lower() for name, _ in LEAD}
    plan = []
    for r in rows:
        name = r["column"]
        if name.lower() in seen:
            name = f"{name}_{r['col_pos']}"
        seen.add(name.lower())
        is_value = r["role"] == VALUE_ROLE
        kind = "code" if is_value and r["nominal"] else ("date" if is_value and r["date_var"] else "text")
        plan.append({
            "col_pos": int(r["col_pos"]), "name": name, "kind": kind,
            "label": r["qualname"] if is_value else None, "level": ORDINAL if kind == "code" else None,
        })
    return plan


def wide_dataset(typed: DataFrame, plan: list[dict]) -> DataFrame:
    """Pivot typed long cells to one row per extract row, one typed column per plan entry."""
    grouped = typed.groupBy("patient_id", "idsubj", "form_id", "date_formulaire", "mois_visite").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("code").isNotNull(), F.struct("col_pos", "code")))).alias("_codes"),
        F.map_from_entries(F.collect_list(F.when(F.col("date_value").isNotNull(), F.struct("col_pos", "date_value")))).alias("_dates"),
        F.map_from_entries(F.collect_list(F.when(F.col("text").isNotNull(), F.struct("col_pos", "text")))).alias("_texts"),
    )
    src = {"code": "_codes", "date": "_dates", "text": "_texts"}
    cols = [F.col(n) for n, _ in LEAD]
    # Each column is one SQL expression plus its label: two calls per column
    # keep building the plan of a table with hundreds of columns quick.
    for c in plan:
        meta = {"label": c["label"], "level": c["level"], "col_pos": c["col_pos"]}
        cols.append(F.expr(f"try_element_at({src[c['kind']]}, {c['col_pos']})").alias(c["name"], metadata=meta))
    return grouped.select(*cols)


def dictionary_of(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """Column dictionary ``(pos, column, spark_type, label, level)`` of a saved table's schema."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), f.metadata.get("label"), f.metadata.get("level"))
        for i, f in enumerate(schema.fields)
    ]
    return spark.createDataFrame(rows, "pos int, column string, spark_type string, label string, level string")


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def unpivot_saved(saved: DataFrame, plan: list[dict]) -> DataFrame:
    """Long typed cells ``(idsubj, form_id, col_pos, code, date_value, text)`` of a saved wide table.

    The columns of each kind are gathered into one array, exploded with their
    position and mapped to ``col_pos`` through a literal array.  The plan is
    written as SQL expression text, a few expressions however wide the table.
    """
    out = {"code": ("code", "int"), "date": ("date_value", "date"), "text": ("text", "string")}
    parts = []
    for kind, (target, typ) in out.items():
        cs = [c for c in plan if c["kind"] == kind]
        if not cs:
            continue
        values = "array(" + ", ".join(f"CAST({_quoted(c['name'])} AS {typ})" for c in cs) + ")"
        positions = "array(" + ", ".join(str(int(c["col_pos"])) for c in cs) + ")"
        exploded = saved.selectExpr("idsubj", "form_id", f"posexplode({values}) AS (_i, _v)").where("_v IS NOT NULL")
        parts.append(exploded.selectExpr(
            "idsubj", "form_id", f"CAST(element_at({positions}, _i + 1) AS INT) AS col_pos",
            *[f"CAST({'_v' if t == target else 'NULL'} AS {ty}) AS {t}" for t, ty in out.values()]))
    if not parts:
        return saved.selectExpr("idsubj", "form_id", "CAST(NULL AS INT) AS col_pos", "CAST(NULL AS INT) AS code",
                                "CAST(NULL AS DATE) AS date_value", "CAST(NULL AS STRING) AS text").where("false")
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


class DatasetMismatch(AssertionError):
    """The saved table does not give back the cells it was written from."""


def cell_fingerprint(cells: DataFrame) -> tuple:
    """Order-independent fingerprint of a multiset of cells: row count and two hash sums.

    Two independent 64-bit hashes of every row are summed exactly (as
    decimals); equal multisets give equal fingerprints, and unequal ones
    collide only with negligible probability.  One pass with map-side partial
    aggregation and no shuffle of the cells, unlike a set difference.
    """
    cols = [F.col(c) for c in cells.columns]
    row = F.struct(*cols)
    r = cells.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(row).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.xxhash64(F.lit("cells"), row).cast("decimal(38,0)")).alias("h2"),
    ).first()
    return int(r["n"]), r["h1"], r["h2"]


def save_dataset(store: Store, out_dir: str, form_type: int = 1, verify: bool = True) -> tuple[str, DataFrame]:
    """Write the wide analysis dataset and its recode table; return the path and the dictionary.

    The typed long cells are written first (``cells``) and the wide table is
    pivoted from them, so both come from one computation.  With ``verify``
    the saved table is read back, unpivoted and compared with the typed cells
    it was written from by their fingerprints (``cell_fingerprint``).
    """
    spark = store.spark
    cb = build_codebook(store, form_type)
    _, cells = extract_cells(store, form_type, cb)
    codes_path = f"{out_dir}/recode_table"
    recode_table_from(cells, cb).write.mode("errorifexists").parquet(codes_path)
    codes = spark.read.parquet(codes_path)
    typed = analysis_dataset(store, form_type, codes=codes)
    plan = dataset_columns(cb)
    cells_path = f"{out_dir}/cells"
    typed.write.mode("errorifexists").parquet(cells_path)
    typed = spark.read.parquet(cells_path)
    path = f"{out_dir}/dataset"
    wide_dataset(typed, plan).write.mode("errorifexists").parquet(path)
    saved = spark.read.parquet(path)
    if verify:
        expected = typed.where(F.col("col_pos").isNotNull()).select(
            "idsubj", "form_id", "col_pos", "code", "date_value", "text")
        got = unpivot_saved(saved, plan)
        if cell_fingerprint(got) != cell_fingerprint(expected.select(*got.columns)):
            raise DatasetMismatch(f"saved dataset at {path} differs from its cells")
    return path, dictionary_of(spark, saved.schema)


def save_history_dataset(store: Store, out_dir: str, form_type: int = 11) -> DataFrame:
    """Save the history extract as a typed table, with its code table; return the typed cells.

    Written under ``out_dir``: ``extract`` (the cells as extracted), ``cells``
    (typed), ``codes`` (column, code, label) and ``dataset``, one row per extract
    row and one labelled column per slot.  Each is made from the one before.
    """
    spark = store.spark
    layout = history_layout(store, form_type)

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out_dir}/{name}")

    long = kept(extract_history(store, form_type, layout).drop("overflow"), "extract")
    typed, codes = history_cells_typed(long, layout)
    kept(codes.select("column", "code", "label"), "codes")
    typed = kept(typed, "cells")
    columns = layout.withColumns({"role": F.lit(VALUE_ROLE), "qualname": F.col("column")})
    kept(wide_dataset(typed.withColumn("text", F.lit(None).cast("string")), dataset_columns(columns)), "dataset")
    return typed


def _dictionary_sql() -> str:
    from eavcast.operators.catalog import _codebook_sql

    return f"""
WITH cb AS ({_codebook_sql(1)}),
cols AS (
  SELECT 1 AS pos, 'idsubj' AS name, 'string' AS spark_type, NULL AS label, NULL AS level, 0 AS col_pos
  UNION ALL SELECT 2, 'form_id', 'bigint', NULL, NULL, 0
  UNION ALL SELECT 3, 'date_formulaire', 'date', NULL, NULL, 0
  UNION ALL SELECT 4, 'mois_visite', 'int', NULL, NULL, 0
  UNION ALL
  SELECT 4 + col_pos, "column",
    CASE WHEN role = 'value' AND nominal THEN 'int' WHEN role = 'value' AND date_var THEN 'date' ELSE 'string' END,
    CASE WHEN role = 'value' THEN qualname END,
    CASE WHEN role = 'value' AND nominal THEN 'ordinal' END, col_pos
  FROM cb
)
SELECT CAST(pos AS INTEGER) AS pos,
  CASE WHEN EXISTS (SELECT 1 FROM cols b WHERE b.pos < a.pos AND lower(b.name) = lower(a.name))
       THEN a.name || '_' || CAST(a.col_pos AS VARCHAR) ELSE a.name END AS "column",
  spark_type, label, level
FROM cols a
"""


# Reference SQL (DuckDB dialect) for the column dictionary of the saved type-1 dataset.
DATASET_DICTIONARY_SQL = _dictionary_sql()
