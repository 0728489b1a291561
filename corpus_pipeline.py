"""From raw documents to packed training sequences, stage by stage.

Each stage works on all rows that the one before kept. ``run`` writes every
stage's result as Parquet below the session's checkpoint folder and reads it
back, so a lost executor never reaches further back than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import credentials, jobs, mixing, packing, quality, similarity
from tessera.session import ensure_checkpoint_dir


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for junk."""
    return quality.keep_quality(docs, quality.train_quality(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates; rows without doc_id all stay."""
    groups = similarity.near_duplicates(docs)
    first = groups.filter("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.filter("doc_id is null"))


def hide_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return credentials.redact_credentials(docs, credentials.learn_formats(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources 5 to 2 to 1; a document that the mix takes twice is there twice."""
    return mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 1,024."""
    return packing.pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", drop_junk),
    ("near_duplicates", drop_near_duplicates),
    ("credentials", hide_credentials),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a folder; returns the packed pieces."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
