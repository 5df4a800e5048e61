"""From raw documents to packed training sequences.

Each stage reads the documents that the one before it kept and decides on all
of them.  The results between stages are Parquet tables in the cluster's shared
folder, so a stage that fails is repeated from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eavcast.llm import packing, quality_rules, queries, repeated_bytes, shingle_join
from eavcast.session import work_dir

# The shortest that 51 words can be: one byte each and one between them.  Any longer passage reaches it too.
PASSAGE_BYTES = 51 + 50


def drop_toxic(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """Documents that a model trained on the store's labels doesn't take for toxic."""
    return docs.where(queries.toxicity_score(docs, spark.read.parquet(f"{store}/labels.parquet")) < queries.TOXIC_FROM)


def drop_low_quality(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """Documents that are long enough, not repetitive, and like text in a known language."""
    return quality_rules.quality_rules(docs).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; rows without an id stay.

    Different texts under one id are documents of their own.
    """
    keyed = docs.where("doc_id IS NOT NULL").withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = shingle_join.shingle_join(keyed, id_col="_row").join(keyed.select("_row", "doc_id").distinct(), "_row")
    kept = groups.groupBy("component_id").agg(F.min(F.struct("doc_id", "_row")).alias("first")).select("first._row")
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns).union(docs.where("doc_id IS NULL"))


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """The documents without passages of over 50 words that occur more than once; characters cut in two are replaced.

    Passages are told by their bytes, so fewer but longer words go as well from ``PASSAGE_BYTES`` on.
    """
    carried = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    left = repeated_bytes.remove_repeats(docs, length=PASSAGE_BYTES, carry=carried)
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return left.withColumns({"text": text, "n_chars": F.length(text).cast("long")}).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences."""
    return packing.pack_documents(docs, queries.vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", drop_repeated_strings),
    ("packing", pack),
]


def run(spark: SparkSession, store: str) -> DataFrame:
    """All stages over the store's documents; returns the last one's table."""
    docs = spark.read.parquet(f"{store}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        out = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, store).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
