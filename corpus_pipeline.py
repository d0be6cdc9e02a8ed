"""Prepare a text corpus for training: from raw documents to packed token sequences.

Each stage reads the documents that the one before it kept, and writes its own
to the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm.mixing import mixed_documents
from strata.llm.near_duplicates import keep_first_copies
from strata.llm.packing import pack_documents
from strata.llm.private_data import redact_documents
from strata.llm.quality import clean_documents
from strata.llm.storage import stored
from strata.llm.tokens import tokenizer_file

SIMILARITY = 0.8  # documents from here on are near duplicates
SKETCH = 64  # at this similarity, fewer values would miss some of them


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents and cut boilerplate lines from the others."""
    return clean_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_first_copies(docs, SIMILARITY, SKETCH)


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers by their kind."""
    return redact_documents(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop or repeat documents so that each source meets its share."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut documents into token pieces and place them in training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("private data", redact_private_data),
    ("source mix", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the whole ``documents`` table and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
