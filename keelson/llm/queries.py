"""The corpus operators applied to a folder of tables, with the settings of production runs.

Each function takes the session and the folder and returns one row per document,
page, piece or search result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import bpe_trie, collocations, fill_in_middle, jaccard_join, language, license_scan, packing, quality, secret_scan, token_files, top_k, warc
from keelson.llm.files import new_folder


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive every page, merge the capture index and read each record back through it.

    The table has no capture times, so pages count as fetched one a second in
    order of their ids.
    """
    pages = _table(spark, base, "pages").withColumn("captured_at", F.timestamp_seconds(F.lit(1_767_225_600) + F.col("page_id")))
    folder = new_folder(spark, "archive")
    warc.write_archives(pages, folder)
    return warc.read_archives(warc.merged_index(spark, folder), folder)


def byte_pair_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Encode and decode every document; digests of its ids and of the decoded text."""
    return bpe_trie.encode_and_decode(_table(spark, base, "documents"), _tokenizer("byte_bpe_50k.json"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are similar to 85 percent or more."""
    return jaccard_join.similar_groups(_table(spark, base, "documents"), percent=85, length=4)


def stored_token_ids(spark: SparkSession, base: str) -> DataFrame:
    """Write the ids of all documents as flat binary files and read each document's place and checksum from them."""
    folder = new_folder(spark, "token-ids")
    token_files.write_token_files(_table(spark, base, "documents"), folder, _tokenizer("byte_bpe_50k.json"), end_id=0)
    return token_files.read_token_files(spark, folder)


def leaked_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Every secret in the documents, with the share of trees that recognise it."""
    docs = _table(spark, base, "documents")
    model = secret_scan.train(secret_scan.made_up_findings(spark))
    return secret_scan.scan(docs, model).select("doc_id", F.explode("secrets").alias("found")).select("doc_id", "found.*")


def license_statements(spark: SparkSession, base: str) -> DataFrame:
    """Every licence statement in the documents with its family."""
    docs = _table(spark, base, "documents")
    return license_scan.scan(docs, license_scan.train(spark, docs))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five best integer inner products of every fiftieth vector with all others."""
    vectors = _table(spark, base, "embeddings").select("vec_id", top_k.scaled("embedding").alias("vector"))
    return top_k.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return packing.pack(packing.cut_documents(_table(spark, base, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality.judge(_table(spark, base, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by")


def document_language(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw a third of the documents."""
    docs = _table(spark, base, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    model = language.train(docs.where("held_out is null or not held_out"))
    return language.identify(docs.select("doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), "text"), model).drop("text")


def middle_last_documents(spark: SparkSession, base: str) -> DataFrame:
    """Turn every document into a fill-in-the-middle example; digests of the example and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(_table(spark, base, "documents"), seed=7, percent=100, spm_percent=50)
    restored = fill_in_middle.restored(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored, 256).alias("restored_sha256"))


def frequent_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words in each language."""
    return collocations.collocations(_table(spark, base, "documents"), min_count=100, longest=5, top=2000)
