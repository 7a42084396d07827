"""Turn the documents table into packed training sequences, stage by stage.

Each stage gets the documents that the stage before it kept, as a Parquet
table. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestat.llm import packing, quality, simhash, substrings, toxicity
from carestat.llm.queries import table, toxicity_labels
from carestat.llm.text import stored


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs, table(spark, folder, "labels"))


def civil_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents."""
    return toxicity.keep_civil(docs, toxicity.fit_toxicity(docs, toxicity_labels(spark, folder)))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=3)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds."""
    return substrings.drop_repeated_passages(docs, window=13)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining texts, with their token ids, into sequences of 2048 tokens."""
    return packing.pack_documents(docs, capacity=2048, keep_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", civil_language),
    ("SimHash near-dedup", near_duplicates),
    ("substring dedup", repeated_passages),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline-" + name.lower().replace(" ", "-"))
    return docs
