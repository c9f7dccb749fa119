"""Prepare a document table for training, stage by stage, from toxicity filter to packed sequences.

Each stage takes (spark, docs, folder) and returns a table; all but the last keep the columns of
`documents`, whatever further ones there are and however they are named. `run` writes each stage's table and reads it again as the next one's input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstack.llm import exact_dedup, mixing, near_dedup, packing, toxicity
from tillstack.llm.common import brought_back, set_aside, stored
from tillstack.llm.queries import VOCABULARY


def without_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, by a model of the labels in the folder."""
    model = toxicity.learn(docs, spark.read.parquet(f"{location}/labels.parquet"))
    return brought_back(toxicity.score(set_aside(docs, "doc_id", "text"), model).filter("predicted = 0"), docs)


def without_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each text."""
    found = exact_dedup.deduplicate(exact_dedup.with_digest(set_aside(docs, "doc_id", "text")))
    return brought_back(found.filter("kept"), docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep the first document of each group of near duplicates. Documents without an id stay."""
    later = near_dedup.near_duplicates(docs).filter("component_id < doc_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Repeat or drop documents so that sources come near their weights. Documents without words or an id stay as they are."""
    found = mixing.mix(docs).filter("size > 0 AND doc_id IS NOT NULL")
    times = found.groupBy("doc_id").agg(F.max((F.col("taken") / F.col("size")).cast("int")).alias("_times"))
    joined = set_aside(docs, "doc_id", "text").join(times, "doc_id", "left")
    return brought_back(joined.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.coalesce("_times", F.lit(1))))), docs)


def packed(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Every document's place in token sequences of at most 4096."""
    return packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, location))
    return docs
