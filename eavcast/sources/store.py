"""The questionnaire store: declared table schemas and a reader that enforces them.

Tables are read from a directory holding one Parquet dataset per table
(``<root>/<table>.parquet``).  Columns are selected and cast to the declared
types, so a missing table or column fails at once instead of surfacing later
as silent NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schema of every store table, in column order.
SCHEMAS: dict[str, T.StructType] = {
    "form_types": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("code", T.StringType()),
    ]),
    "form_parts": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("form_type_id", T.LongType()),
        T.StructField("part_idx", T.IntegerType()),
    ]),
    "form_part_elems": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("form_part_id", T.LongType()),
        T.StructField("elem_idx", T.IntegerType()),
        T.StructField("type_resp_inputs", T.StringType()),
    ]),
    "form_part_elem_inputs": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("form_part_elem_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("val", T.IntegerType()),
        T.StructField("text_fr", T.StringType()),
        T.StructField("type_fld_details", T.StringType()),
        T.StructField("spss_var_name", T.StringType()),
    ]),
    "std_vars": T.StructType([
        T.StructField("varname", T.StringType()),
    ]),
    "idxs": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("var_name", T.StringType()),
        T.StructField("idx", T.IntegerType()),
        T.StructField("max_occ", T.IntegerType()),
    ]),
    "rename_map": T.StructType([
        T.StructField("long_name", T.StringType()),
        T.StructField("short_name", T.StringType()),
    ]),
    "patients": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("idsubj", T.StringType()),
    ]),
    "forms": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("form_type_id", T.LongType()),
        T.StructField("form_date", T.DateType()),
        T.StructField("visit_month", T.IntegerType()),
    ]),
    "form_responses": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("form_id", T.LongType()),
        T.StructField("form_part_elem_input_id", T.LongType()),
        T.StructField("var_name", T.StringType()),
        T.StructField("val", T.StringType()),
        T.StructField("resp_precision", T.StringType()),
        T.StructField("entered_at", T.TimestampType()),
    ]),
    "cohort_lines": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
}

STORE_TABLES = tuple(SCHEMAS)

# Tables that grow with the data; frames derived from the catalog alone stay
# valid when only these change.
ANSWER_TABLES = ("patients", "forms", "form_responses", "cohort_lines")

# Tables whose size is fixed by the study design (the catalog and its side
# lists).  They are small at any data volume; broadcasts of them are still
# guarded by an explicit row check (see ``eavcast.operators.sizing``).
CATALOG_TABLES = (
    "form_types", "form_parts", "form_part_elems", "form_part_elem_inputs",
    "std_vars", "idxs", "rename_map",
)


class StoreSchemaError(ValueError):
    """A store table is missing or lacks a declared column."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def file_version(spark: SparkSession, path: str) -> tuple | None:
    """(modification time, length) of a file or folder, or ``None`` when it does not exist."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    st = fs.getFileStatus(p)
    return int(st.getModificationTime()), int(st.getLen())


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one store table with its declared schema.

    The file's own schema is checked against the declaration; every declared
    column must exist.  Columns are cast to the declared types and returned in
    declared order; extra columns in the file are not read.  A file already
    checked in this process (same path, time and length) is read with the
    declared schema directly, without inferring it again.
    """
    schema = SCHEMAS[name]
    path = table_path(root, name)
    if file_version(spark, path) is None:
        raise StoreSchemaError(f"table {name!r} not found at {path}")
    raw = spark.read.parquet(path)
    present = {f.name for f in raw.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise StoreSchemaError(f"table {name!r} lacks declared columns {missing}")
    return raw.select([raw[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


# Catalog-derived frames shared by stores over the same catalog files.
_SHARED_MEMO: dict = {}


class Store:
    """Lazy accessor for the store tables under one root directory.

    ``store.forms`` or ``store.table("forms")`` returns the declared-schema
    DataFrame; each table is read at most once per Store.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}
        self._memo: dict = {}
        self._catalog_key = None
        self._shared = True

    def catalog_key(self):
        """Identifies the catalog files read by this store (session, root, file versions)."""
        if self._catalog_key is None:
            versions = tuple(file_version(self.spark, table_path(self.root, t)) for t in CATALOG_TABLES)
            self._catalog_key = (id(self.spark), self.root, versions)
        return self._catalog_key

    def memo(self, key, build):
        """Compute a catalog-derived frame (codebook, layout) once.

        Frames depend on the catalog only, so stores reading the same catalog
        files in the same session share them.
        """
        if key in self._memo:
            return self._memo[key]
        full = (self.catalog_key(), key) if self._shared else None
        if full is not None and full in _SHARED_MEMO:
            value = _SHARED_MEMO[full]
        else:
            value = build()
            if full is not None:
                _SHARED_MEMO[full] = value
        self._memo[key] = value
        return value

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown store table {name!r}")
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def with_table(self, name: str, df: DataFrame) -> "Store":
        """A copy of this store where ``name`` is replaced by ``df``."""
        other = Store(self.spark, self.root)
        other._cache = dict(self._cache)
        other._cache[name] = df
        if name not in ANSWER_TABLES:
            other._shared = False
            return other
        other._memo = dict(self._memo)
        other._catalog_key = self._catalog_key
        other._shared = self._shared
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)
