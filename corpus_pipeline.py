"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before it kept and is stored before the next begins:
quality rules, near-duplicates, benchmark passages, personal data, packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.llm.common import documents, stage, table, tokenizer_file
from feedlake.llm.decontamination import cut_passages
from feedlake.llm.near_duplicates import drop_near_duplicates
from feedlake.llm.outliers import keep_good_documents
from feedlake.llm.packing import pack_documents
from feedlake.llm.personal_data import mask_personal_data


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text statistics are usual for their language and source."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return drop_near_duplicates(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark items."""
    return cut_passages(docs, table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data masked by its kind."""
    return mask_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality_rules", quality_rules), ("near_duplicates", near_duplicates), ("benchmark_passages", benchmark_passages),
    ("personal_data", personal_data), ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the ``documents`` table; returns the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name)
    return docs
