"""Turn a table of raw documents into training tokens, stage by stage.

Low-quality texts go, one document of each group of near copies stays, secrets
are masked, sources are mixed to their target weights and the texts encoded.
Each stage reads what the stage before it wrote as Parquet, so a lost executor
costs part of one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghgspark.llm import bpe, jaccard_join, mixing, quality, secret_scan
from ghgspark.llm.jobs import read, tokenizer_file
from ghgspark.session import new_work_dir


def reject_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a classifier fitted on the ``labels`` table of ``root`` doesn't reject."""
    return quality.keep_good_texts(docs, quality.fit_quality(docs, read(spark, root, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies, repeated rows once.

    Texts are told apart by a hash of id and text, so a text stays even if
    another one with its id is a copy, and rows without id take part, too.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = jaccard_join.link_documents(keyed.select(F.col("_key").alias("doc_id"), "text"))
    rows = groups.groupBy(F.col("doc_id").alias("_key")).agg(F.max(F.expr("doc_id <> component_id")).alias("copy"), F.count("*").alias("n"))
    path = new_work_dir(spark, "near-copies")
    rows.where("copy OR n > 1").write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path)  # its size is known, so that few keys are broadcast and texts stay where they are
    single = keyed.join(rows.select("_key"), "_key", "left_anti")
    repeated = keyed.join(rows.where("NOT copy").select("_key"), "_key", "left_semi").dropDuplicates(["_key"])
    return single.union(repeated).select(docs.columns)


def mask_credentials(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with credentials masked."""
    masked = secret_scan.mask_secrets(docs, secret_scan.learn_formats(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as many times as the mix takes it, to the nearest whole number; rows without id count as one."""
    return mixing.repeat_texts(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and packed ``token_ids`` of each row."""
    return bpe.encode_texts(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", reject_low_quality),
    ("near_copies", drop_near_copies),
    ("secrets", mask_credentials),
    ("source_mix", mix_by_source),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table of ``root``."""
    docs = read(spark, root, "documents")
    path = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        target = os.path.join(path, name)
        stage(spark, docs, root).write.mode("overwrite").parquet(target)
        docs = spark.read.parquet(target)
    return docs
