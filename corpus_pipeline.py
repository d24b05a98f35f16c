"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes the session, the documents that the stage before it returned
and the folder of the input tables, and works on all of them. Stages are written
to the shared folder, so a later one restarts from files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import jaccard_join, language, packing, quality, secret_scan
from keelson.llm.files import written


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without a letter and those with a score under one half."""
    found = language.identify(docs, language.train(docs))
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= 0.5)).select(docs.columns)


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality.judge(docs).where("kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id; documents without an id stay."""
    groups = jaccard_join.similar_groups(docs)
    dropped = groups.where("doc_id != component_id").select("doc_id").distinct()
    # Rows that repeat an id hold one document; one of them stays.
    repeated = groups.groupBy("doc_id").count().where("doc_id is not null and count > 1").select("doc_id")
    left = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    return left.join(repeated, "doc_id", "left_anti").unionByName(left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask; ``n_chars`` follows the new text."""
    model = secret_scan.train(secret_scan.made_up_findings(spark))
    hidden = secret_scan.redact(secret_scan.scan(docs, model))
    return hidden.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences of 2048 tokens."""
    return packing.pack(packing.cut_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_prose),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
