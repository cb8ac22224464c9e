"""Prepares a document corpus for model training, stage by stage.

Documents that fail the quality rules go; lines that repeat across many
documents, and long ones that repeat at all, are cut; of near-duplicate documents
one stays; live-looking secrets are masked; what is left is packed into training sequences.
Each stage is written to Parquet and read again before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from recordframe.llm.line_dedup import drop_repeated_lines
from recordframe.llm.minhash_dedup import near_duplicates
from recordframe.llm.quality_rules import keep_good_texts
from recordframe.llm.secret_scan import mask_secrets
from recordframe.llm.sequence_packing import pack_sequences
from recordframe.session import new_output_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_texts(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many documents, or for long lines two, share; the first such line stays."""
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and all others, those without an id included."""
    surplus = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti")


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with live-looking secrets masked; who holds a secret is counted before any document was dropped."""
    return mask_secrets(docs, more_holders=spark.read.parquet(f"{sf_dir}/documents.parquet"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents, placed in training sequences."""
    return pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicates", near_dedup),
    ("secret scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_output_path(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
