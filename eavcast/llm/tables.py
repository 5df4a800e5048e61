"""Intermediate tables in the cluster's shared folder, and texts packed for shuffles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eavcast.session import work_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet and read from there: shorter than a checkpoint, and lost executors cost nothing."""
    out = work_dir(df.sparkSession, purpose)
    df.write.parquet(out)
    return df.sparkSession.read.schema(df.schema).parquet(out)


def packed(text: str | Column) -> Column:
    """A text's UTF-8 bytes, compressed; a null text counts as empty."""

    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        packer = zstandard.ZstdCompressor(level=3)
        return texts.map(lambda t: packer.compress((t or "").encode()))

    return pack(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def unpacked(own: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(own)


def slices(batch: pd.DataFrame, column: str, most_bytes: int, most_rows: int) -> Iterator[pd.DataFrame]:
    """The batch in order, in parts with a limited number of rows and length of their texts; a longer text is a part of its own."""
    ends = np.cumsum([len(t) if t is not None else 0 for t in batch[column]])
    at = 0
    while at < len(batch):
        before = ends[at - 1] if at else 0
        end = min(at + most_rows, max(at + 1, int(np.searchsorted(ends, before + most_bytes, side="right"))))
        yield batch.iloc[at:end]
        at = end
