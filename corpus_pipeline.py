"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet
and read again as the next stage's ``docs``. All but the last return the columns of the
documents table; benchmark and labels are read from ``folder``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm import decontaminate, neardup, packing, private, quality
from tablecraft.llm.tables import read, saved


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, read(spark, folder, "documents"), read(spark, folder, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return neardup.keep_one(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not contaminated by the benchmark."""
    return decontaminate.remove_contaminated(docs, read(spark, folder, "benchmark"))


def private_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with surrogates in place of personal data; n_chars follows the new text."""
    return private.replace_private(docs, "tablecraft").withColumn("n_chars", F.length("text").cast("long"))


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("private_data", private_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"stage-{name}")
    return docs
