"""Parquet tables kept current by appended changes, committed atomically.

A change is written to a folder of its own, and a manifest then names the
folders that make up the table.  The manifest is committed by one file rename,
so readers see the table before or after the change, never a mix, and a failed
or repeated change does no harm.  What is stored already stays untouched:
which rows of several changes count is decided on reading, by the table's
``merge``.  Changes are put together once they reach half of the one before
them.  So each folder is over twice as large as the next one, there are few of
them, and a row is rewritten a logarithmic number of times.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eavcast.sources.fs import commit_manifest, latest_manifest

CHANGE = "_change"


def latest_of(key: Callable[[], Column]) -> Callable[[DataFrame], DataFrame]:
    """A merge by which a change replaces all earlier rows of the keys it holds."""

    def merge(rows: DataFrame) -> DataFrame:
        keyed = rows.withColumn("_key", key())
        last = keyed.groupBy("_key").agg(F.max(CHANGE).alias(CHANGE))
        return keyed.join(last, ["_key", CHANGE], "left_semi").select(*rows.columns)

    return merge


class ChangedTable:
    """``merge`` takes the rows of neighbouring changes, numbered in ``_change``, and keeps those that count."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.merge = merge

    def manifest(self) -> dict | None:
        return latest_manifest(self.spark, self.root)

    def meta(self) -> dict:
        return (self.manifest() or {}).get("meta", {})

    def _rows_of(self, parts: list[dict]) -> DataFrame:
        stored = T.StructType([*self.schema.fields, T.StructField(CHANGE, T.LongType())])
        if not parts:
            return self.spark.createDataFrame([], stored)
        rows = self.spark.read.schema(stored).parquet(*[p["path"] for p in parts])
        return rows if len(parts) == 1 else self.merge(rows)

    def read(self) -> DataFrame:
        return self._rows_of((self.manifest() or {}).get("parts", [])).select(*self.schema.fieldNames())

    def _write(self, rows: DataFrame) -> dict:
        path = f"{self.root}/change-{uuid.uuid4().hex[:12]}"
        rows.write.mode("errorifexists").parquet(path)
        return {"path": path, "rows": self.spark.read.schema(rows.schema).parquet(path).count()}

    def apply(self, rows: DataFrame, meta: dict) -> int:
        """Add ``rows`` as the newest change and store ``meta`` with it; return the committed version.

        ``rows`` must be merged already, each key or row once.
        """
        before = self.manifest() or {"version": 0, "parts": [], "meta": {}}
        numbered = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields],
                               F.lit(before["version"] + 1).cast("long").alias(CHANGE))
        parts = [*before["parts"], self._write(numbered)]
        first, total = len(parts) - 1, parts[-1]["rows"]
        while first and parts[first - 1]["rows"] <= 2 * total:
            first -= 1
            total += parts[first]["rows"]
        if first < len(parts) - 1:
            parts[first:] = [self._write(self._rows_of(parts[first:]))]
        return commit_manifest(self.spark, self.root, {"parts": parts, "meta": {**before["meta"], **meta}})
