"""The form catalog: inputs of a form type, their classification, the codebook.

The codebook is the contract between the catalog and every extract: one row
per output column (``col_pos`` from 1), with the column name fitted to the
budget, the option label, and the nominal / date flags.  It is computed from
the catalog alone, so it is catalog-sized whatever the volume of answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eavcast.functions.names import (
    PRECISION_SUFFIX,
    is_date_name,
    is_nominal,
    option_label,
    qualify_name,
    shorten_name,
)
from eavcast.operators.sizing import bounded_broadcast, local_if_small
from eavcast.sources.store import Store

VALUE_ROLE = "value"
PRECISION_ROLE = "precision"

CODEBOOK_COLUMNS = (
    "col_pos", "column", "role", "input_id", "name", "qualname", "label", "nominal", "date_var",
)


def form_inputs(store: Store, form_type: int | None = None, answerable_only: bool = True) -> DataFrame:
    """Inputs joined to their element and part, with the form type of the part.

    With ``answerable_only`` (the default) display-only elements, whose
    ``type_resp_inputs`` is NULL, are left out.
    """
    parts = store.form_parts
    if form_type is not None:
        parts = parts.where(F.col("form_type_id") == F.lit(form_type))
    elems = store.form_part_elems
    if answerable_only:
        elems = elems.where(F.col("type_resp_inputs").isNotNull())
    inputs = store.form_part_elem_inputs
    return (
        parts.select(F.col("id").alias("form_part_id"), "form_type_id", "part_idx")
        .join(elems.select(F.col("id").alias("form_part_elem_id"), "form_part_id", "elem_idx",
                           "type_resp_inputs"), "form_part_id")
        .join(inputs.withColumnRenamed("id", "input_id"), "form_part_elem_id")
    )


def classify_inputs(inputs: DataFrame) -> DataFrame:
    """Add ``nominal``, ``date_var``, ``history_nominal``, ``qualname``, ``column``, ``label``."""
    nominal = is_nominal("type_resp_inputs", "text_fr", "val", "name")
    return (
        inputs.withColumn("nominal", nominal)
        .withColumn("date_var", is_date_name("name"))
        .withColumn("history_nominal", ~is_date_name("name"))
        .withColumn("qualname", qualify_name("name", "val", "nominal"))
        .withColumn("column", shorten_name("qualname"))
        .withColumn("label", option_label("text_fr", "val", "pos"))
    )


def classify_variables(store: Store) -> DataFrame:
    """Every answerable input of any form type, flagged nominal / date (whole-form and history rules)."""
    return classify_inputs(form_inputs(store)).select(
        "input_id", "form_type_id", "name", "nominal", "history_nominal", "date_var"
    )


def all_codebooks(store: Store, form_type: int | None = None) -> DataFrame:
    """Codebooks of every form type (or of one), keyed by ``form_type_id`` and ``col_pos``.

    Computed once per store and held as a local relation (catalog-sized).
    """
    return store.memo(("codebooks", form_type), lambda: local_if_small(_all_codebooks(store, form_type)))


def _all_codebooks(store: Store, form_type: int | None = None) -> DataFrame:
    """Codebooks of every form type (or of one), keyed by ``form_type_id`` and ``col_pos``.

    Each input gives a value row; an input with ``type_fld_details`` also gives
    a precision row (column + '_pr', flags false) right after it.  ``col_pos``
    orders by part, element, position, code, name and input id, NULLs first.
    """
    inputs = classify_inputs(form_inputs(store, form_type))
    value_rows = inputs.select(
        "form_type_id", "part_idx", "elem_idx", "pos", "val", "name", "input_id",
        F.lit(0).alias("_role_order"), "column", F.lit(VALUE_ROLE).alias("role"),
        "qualname", "label", "nominal", "date_var",
    )
    precision_rows = inputs.where(F.col("type_fld_details").isNotNull()).select(
        "form_type_id", "part_idx", "elem_idx", "pos", "val", "name", "input_id",
        F.lit(1).alias("_role_order"), F.concat("column", F.lit(PRECISION_SUFFIX)).alias("column"),
        F.lit(PRECISION_ROLE).alias("role"), "qualname", "label",
        F.lit(False).alias("nominal"), F.lit(False).alias("date_var"),
    )
    order = Window.partitionBy("form_type_id").orderBy(
        F.col("part_idx").asc_nulls_first(), F.col("elem_idx").asc_nulls_first(),
        F.col("pos").asc_nulls_first(), F.col("val").asc_nulls_first(),
        F.col("name").asc_nulls_first(), F.col("input_id").asc_nulls_first(),
        F.col("_role_order"),
    )
    return value_rows.unionByName(precision_rows).select(
        "form_type_id", F.row_number().over(order).cast("int").alias("col_pos"),
        "column", "role", "input_id", "name", "qualname", "label", "nominal", "date_var",
    )


def build_codebook(store: Store, form_type: int = 1) -> DataFrame:
    """Codebook of one form type: one row per output column of its wide extract."""
    return all_codebooks(store, form_type).select(*CODEBOOK_COLUMNS)


def select_by_prefixes(codebook: DataFrame, prefixes: DataFrame, prefix_col: str = "varname") -> DataFrame:
    """Keep codebook rows whose input name starts with one of the prefixes.

    Prefixes are literal ('_' and '%' are ordinary characters), untrimmed, and
    compared ignoring case.  A semi join keeps each row once however many
    prefixes it matches; kept rows are renumbered 1, 2, ... in their order.
    """
    p = prefixes.select(F.lower(F.col(prefix_col)).alias("_prefix")).distinct()
    kept = codebook.join(
        bounded_broadcast(p), F.startswith(F.lower(codebook["name"]), F.col("_prefix")), "left_semi"
    )
    renumber = Window.orderBy("col_pos")
    return kept.withColumn("col_pos", F.row_number().over(renumber).cast("int"))


def history_layout(store: Store, form_type: int = 11) -> DataFrame:
    """Columns of the repeating-history extract, one per episode slot, in output order.

    Computed once per store and held as a local relation (catalog-sized).
    """
    return store.memo(("layout", form_type), lambda: local_if_small(_history_layout(store, form_type)))


def _history_layout(store: Store, form_type: int = 11) -> DataFrame:
    """Columns of the repeating-history extract, one per episode slot, in output order.

    A stem is an ``idxs`` name equal (ignoring case) to an answerable input of
    the form type; a stem shared by several inputs sits at their lowest
    ``pos``.  An episode with capacity k gives k slot columns
    ``<stem>_<idx>_<slot>``, or one column ``<stem>_<idx>`` when k is 1.
    """
    stem_pos = (
        form_inputs(store, form_type)
        .groupBy(F.lower("name").alias("_lstem"))
        .agg(F.min("pos").alias("stem_pos"))
    )
    episodes = store.idxs.where(F.col("max_occ") >= 1).join(
        bounded_broadcast(stem_pos), F.lower(F.col("var_name")) == F.col("_lstem")
    )
    slots = episodes.select(
        F.col("var_name").alias("stem"), F.col("idx").alias("episode"), "max_occ", "stem_pos",
        F.explode(F.sequence(F.lit(1), F.col("max_occ"))).alias("_slot"),
    ).withColumn("slot", F.when(F.col("max_occ") > 1, F.col("_slot")))
    column = F.when(
        F.col("slot").isNull(), F.concat_ws("_", "stem", F.col("episode").cast("string"))
    ).otherwise(F.concat_ws("_", "stem", F.col("episode").cast("string"), F.col("slot").cast("string")))
    order = Window.orderBy(
        F.col("episode").asc_nulls_first(), F.col("stem_pos").asc_nulls_first(),
        F.col("stem"), F.col("slot").asc_nulls_first(),
    )
    nominal = ~is_date_name("stem")
    return slots.select(
        F.row_number().over(order).cast("int").alias("col_pos"),
        column.alias("column"), "stem", "episode", F.col("slot").cast("int").alias("slot"),
        "max_occ", nominal.alias("nominal"), (~nominal).alias("date_var"),
    )


DEFAULT_CAPACITIES = (4, 3, 1, 1, 1, 1)
DEFAULT_EPISODES = 10


def occurrence_spec(store: Store, form_type: int = 11, capacities=DEFAULT_CAPACITIES,
                    episodes: int = DEFAULT_EPISODES) -> DataFrame:
    """Build the repeating-history layout table from the catalog.

    Stems are the answerable inputs of the history form type in ``pos`` order;
    the i-th stem gets the i-th capacity.  One row per (episode, stem) with
    ``id = (episode - 1) * n_stems + stem position``.
    """
    stems = form_inputs(store, form_type).select("name", "pos", "input_id")
    w = Window.orderBy(F.col("pos").asc_nulls_first(), "name", "input_id")
    numbered = stems.select(
        "name", F.row_number().over(w).alias("_stem_no"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("_n_stems"),
    )
    caps = F.array(*[F.lit(int(c)) for c in capacities])
    return numbered.select(
        "name", "_stem_no", "_n_stems",
        F.try_element_at(caps, F.col("_stem_no").cast("int")).alias("max_occ"),
        F.explode(F.sequence(F.lit(1), F.lit(int(episodes)))).alias("idx"),
    ).select(
        ((F.col("idx") - 1) * F.col("_n_stems") + F.col("_stem_no")).cast("long").alias("id"),
        F.col("name").alias("var_name"), F.col("idx").cast("int").alias("idx"),
        F.col("max_occ").cast("int").alias("max_occ"),
    )


def _classified_sql(type_filter: str) -> str:
    return f"""
WITH inp AS (
  SELECT p.form_type_id, p.part_idx, e.elem_idx, e.type_resp_inputs, i.*
  FROM form_parts p
  JOIN form_part_elems e ON e.form_part_id = p.id
  JOIN form_part_elem_inputs i ON i.form_part_elem_id = e.id
  WHERE e.type_resp_inputs IS NOT NULL {type_filter}
), cls AS (
  SELECT *,
    (type_resp_inputs IN ('cb', 'r', 'c') AND (text_fr IS NOT NULL OR val IS NOT NULL)
     AND NOT (lower(name) LIKE '%nom' OR lower(name) LIKE '%name')) AS nominal,
    lower(name) LIKE '%date%' AS date_var
  FROM inp
), q AS (
  SELECT *, CASE WHEN nominal AND val IS NOT NULL THEN name || '__' || CAST(val AS VARCHAR)
                 ELSE name END AS qualname
  FROM cls
), c AS (
  SELECT *,
    CASE WHEN length(qualname) < 57 THEN qualname
         ELSE regexp_replace(replace(qualname, 'comportement_avec_partenaires_statut', 'caps'),
                             '([^_])[aeiou]', '\\1', 'g') END AS col_name,
    coalesce(text_fr, CAST(val AS VARCHAR), CAST(pos AS VARCHAR), '??') AS label
  FROM q
)"""


def _codebook_sql(form_type: int | None) -> str:
    """Codebook rows; with ``form_type`` None, of every type, with ``form_type_id``."""
    flt = "" if form_type is None else f"AND p.form_type_id = {int(form_type)}"
    lead = "form_type_id, " if form_type is None else ""
    part = "PARTITION BY form_type_id " if form_type is None else ""
    return _classified_sql(flt) + f""", r AS (
  SELECT form_type_id, part_idx, elem_idx, pos, val, name, id AS input_id, 0 AS ro, col_name AS "column",
         'value' AS role, qualname, label, nominal, date_var
  FROM c
  UNION ALL
  SELECT form_type_id, part_idx, elem_idx, pos, val, name, id, 1, col_name || '_pr', 'precision', qualname,
         label, false, false
  FROM c WHERE type_fld_details IS NOT NULL
)
SELECT {lead}CAST(row_number() OVER ({part}ORDER BY part_idx NULLS FIRST, elem_idx NULLS FIRST,
         pos NULLS FIRST, val NULLS FIRST, name NULLS FIRST, input_id NULLS FIRST, ro) AS INTEGER)
         AS col_pos,
       "column", role, input_id, name, qualname, label, nominal, date_var
FROM r
"""


# Reference SQL (DuckDB dialect) for the type-1 codebook, over the store tables as views.
CODEBOOK_SQL = _codebook_sql(1)

ALL_CODEBOOKS_SQL = _codebook_sql(None)

CLASSIFY_VARIABLES_SQL = _classified_sql("") + """
SELECT id AS input_id, form_type_id, name, nominal, NOT date_var AS history_nominal, date_var FROM cls
"""

SHORTEN_NAME_SQL = _classified_sql("") + """
SELECT DISTINCT qualname, col_name AS short, CAST(length(col_name) AS INTEGER) AS short_length FROM c
"""

OCCURRENCE_SPEC_SQL = _classified_sql("AND p.form_type_id = 11") + """,
st AS (SELECT name, row_number() OVER (ORDER BY pos NULLS FIRST, name, id) AS k, count(*) OVER () AS n FROM inp),
caps AS (SELECT [4, 3, 1, 1, 1, 1] AS c)
SELECT CAST((e - 1) * n + k AS BIGINT) AS id, name AS var_name, CAST(e AS INTEGER) AS idx,
       CAST(c[k] AS INTEGER) AS max_occ
FROM st, caps, (SELECT unnest(generate_series(1, 10)) AS e)
"""
