"""Turn raw documents into packed training sequences, in stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps, with the columns of
``docs``; the last returns the packed pieces. ``run`` writes every stage as Parquet to shared storage
and reads it back, so a lost executor costs a part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from editflow.llm import exact_duplicates, near_duplicates, packing, quality, secret_scan
from editflow.llm.tokens import read_tokenizer
from editflow.session import materialize
from editflow.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, trusting those labelled good."""
    return quality.drop_poor_documents(docs, quality.trusted_ids(read_table(spark, tables_dir, "labels")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with the same text, keep the one with the largest id."""
    return exact_duplicates.drop_copies(spark, docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(spark, docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts; all documents stay."""
    return secret_scan.redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into sequences of 2048 tokens."""
    return packing.pack_documents(docs, read_tokenizer())


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact duplicates", keep_one_copy),
    ("near duplicates", keep_one_of_similar),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(spark, stage(spark, docs, tables_dir), "corpus")
    return STAGES[-1][1](spark, docs, tables_dir)
