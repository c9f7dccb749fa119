"""One function for each operator: it reads whole tables from a folder and applies production parameters.

Each takes (spark, location), where `location` holds `<table>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstack.llm import compression, exact_dedup, language, licenses, mixing, near_dedup, neighbours, packing, passages, simhash, toxicity
from tillstack.llm.common import in_fold

#: File of the vocabulary that packing uses, in the folder that the environment variable TOKENIZER_DIR names.
VOCABULARY = "word_bpe_49k.json"


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def mixed_sources(spark: SparkSession, location: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix(_table(spark, location, "documents"))


def exact_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """For every document the equal text that stays."""
    docs = _table(spark, location, "documents").select("doc_id", "text")
    found = exact_dedup.deduplicate(exact_dedup.with_digest(docs).drop("text"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Every document's place in token sequences of at most 4096."""
    return packing.packed_documents(_table(spark, location, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def toxic_documents(spark: SparkSession, location: str) -> DataFrame:
    """How likely each document is toxic, learned from labels outside the held-out fold."""
    docs = _table(spark, location, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = toxicity.learn(docs, _table(spark, location, "labels").filter(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "offending")


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Each document's language, learned from documents outside the held-out fold."""
    docs, held_out = _table(spark, location, "documents"), in_fold(F.col("doc_id"), 3, 1)
    model = language.learn(docs.filter(~held_out))
    return language.predict(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest(_table(spark, location, "embeddings"), F.col("vec_id") % 100 == 0)


def license_notices(spark: SparkSession, location: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.license_notices(_table(spark, location, "documents"))


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents that share at least 80 per cent of their five-word shingles."""
    return near_dedup.near_duplicates(_table(spark, location, "documents"))


def near_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents whose similarity fingerprints differ in at most 4 of 64 bits."""
    return simhash.near_fingerprints(_table(spark, location, "documents"))


def without_repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Every document without the passages of 20 words or more that occur earlier."""
    found = passages.without_repeats(_table(spark, location, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, location: str) -> DataFrame:
    """Log-probabilities of all documents under a model of those outside the held-out fold."""
    docs = _table(spark, location, "documents")
    return compression.score_texts(docs.select("doc_id", "text", in_fold(F.col("doc_id"), 7, 2).alias("held_out")))
