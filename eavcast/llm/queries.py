"""The training-data operators with production parameters, each over its whole table.

Every function takes ``(spark, store)``, the folder that holds the Parquet
tables.  Vocabulary files are looked up in the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eavcast.llm import (byte_bpe, language_id, license_scan, packing, quality_rules, repeated_bytes, shingle_join, token_counts,
                         toxicity, url_filter, vector_links, whitening)

# Documents with this toxicity score or more count as toxic.
TOXIC_FROM = 0.3

# Hosts and paths that are decided before anything is learnt.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]


def _read(spark: SparkSession, store: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{store}/{table}.parquet")


def vocabulary(name: str) -> str:
    """The path of a tokenizer's file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, store: str) -> DataFrame:
    """Bytes and word-vocabulary tokens per document, and whether it exceeds a context of 2048 tokens."""
    counts = token_counts.token_counts(_read(spark, store, "documents"), vocabulary("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def document_token_ids(spark: SparkSession, store: str) -> DataFrame:
    """Digests of every document's ids under the multilingual byte-level vocabulary, and of the text decoded from them."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.encode_texts(_read(spark, store, "documents"), ranks, decode=True)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, store: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences of 1024 tokens."""
    return packing.pack_documents(_read(spark, store, "documents"), vocabulary("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, store: str) -> DataFrame:
    """Length, symbol and repetition counts per document, and whether its text is kept."""
    judged = quality_rules.quality_rules(_read(spark, store, "documents").select("doc_id", "text", "lang"))
    return judged.drop("text", "lang")


def document_licenses(spark: SparkSession, store: str) -> DataFrame:
    """Licence phrases and statements per document, with labels and the share of the best-covered statement."""
    found = license_scan.license_scan(_read(spark, store, "documents"))
    first = F.col("places.first")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(first).alias("first_word"), F.array_max(first).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("places.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("places.label", "spans.label")), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.coverage"), F.lit(0.0))).alias("score"))


def page_url_verdicts(spark: SparkSession, store: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, by which rule or learnt template."""
    return url_filter.url_filter(_read(spark, store, "pages").select("page_id", "url"), URL_RULES).drop("url")


def held_out() -> Column:
    """Whether a document is kept out of training, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxicity_score(docs: DataFrame, labels: DataFrame) -> Column:
    """The score of each of ``docs``, from a model trained on those with a label that aren't held out."""
    return toxicity.scorer(docs, toxicity.train(docs, labels.where(~held_out())))


def document_toxicity(spark: SparkSession, store: str) -> DataFrame:
    """Toxicity score and prediction per document; a quarter of the ids is held out from training."""
    docs = _read(spark, store, "documents")
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(docs, _read(spark, store, "labels")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def embedding_duplicates(spark: SparkSession, store: str) -> DataFrame:
    """Links and groups of near-duplicate vectors, and which vector of each group is kept."""
    linked = vector_links.vector_links(_read(spark, store, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_documents(spark: SparkSession, store: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return shingle_join.shingle_join(_read(spark, store, "documents"))


def documents_without_repeats(spark: SparkSession, store: str) -> DataFrame:
    """Bytes removed per document because a string of 400 bytes over them occurs elsewhere, and a digest of the rest."""
    left = repeated_bytes.remove_repeats(_read(spark, store, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, store: str) -> DataFrame:
    """The language of each document by its text; a quarter of the ids is held out from training."""
    docs = _read(spark, store, "documents")
    found = language_id.identify(docs, language_id.train(docs.where(~held_out())))
    return (docs.select("doc_id", held_out().alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"))


def whitened_embeddings(spark: SparkSession, store: str) -> DataFrame:
    """The first eight whitened components of every vector; ``deviation`` is null where it exceeds a long."""
    whitened = whitening.whiten(_read(spark, store, "embeddings"), components=8, scale=1024, offset=100_000)
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))
