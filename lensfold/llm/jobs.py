"""Corpus jobs over a folder of input tables.

Each job is a function ``job(spark, folder) -> DataFrame`` that reads whole
tables from ``folder``: ``documents`` (``doc_id, text, lang, source, n_chars``),
``benchmark`` (``item_id, text``), ``labels`` (``doc_id, quality, toxic``) and
``embeddings`` (``vec_id, embedding``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensfold.llm import language_id, quality, sharding
from lensfold.llm.bpe import decode_ids, encode_texts
from lensfold.llm.decontamination import find_benchmark_items
from lensfold.llm.exact_dedup import exact_duplicates
from lensfold.llm.known_licenses import known_texts
from lensfold.llm.licenses import scan_licenses
from lensfold.llm.line_dedup import drop_repeated_lines
from lensfold.llm.packing import pack_documents
from lensfold.llm.simhash_dedup import near_duplicates
from lensfold.llm.substring_dedup import repeated_passages
from lensfold.llm.whitening import whiten
from lensfold.session import read_table

SHARDS = 8


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that the environment names in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents consist of or state on a line of their own."""
    known = spark.createDataFrame(known_texts(), "license_id string, text string")
    return scan_licenses(read_table(spark, folder, "documents"), known)


def exact_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stands for all equal texts."""
    found = exact_duplicates(spark, f"{folder.rstrip('/')}/documents.parquet")
    return found.withColumnRenamed("digest", "text_sha256")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document and whether it stays, trusting documents labelled as good."""
    trusted = read_table(spark, folder, "labels").where("quality = 1")
    return quality.rate_quality(read_table(spark, folder, "documents"), trusted)


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that an earlier document holds as well."""
    return repeated_passages(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document, now and with one more shard."""
    tree = sharding.even_tree(SHARDS)
    placed = sharding.assign_shards(read_table(spark, folder, "documents"), tree)
    grown = sharding.shard_of(F.col("doc_id"), sharding.add_shard(tree, SHARDS))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify_language(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file())


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses as repeated, and the digest of what stays."""
    found = drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the group of near-duplicates it belongs to."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every embedding on the eight leading components, scaled to unit variance."""
    found = whiten(read_table(spark, folder, "embeddings"), "embedding", "vec_id")
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, and digests of their ids and of the text these decode to."""
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    found = decode_ids(encode_texts(read_table(spark, folder, "documents"), vocabulary), vocabulary)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
