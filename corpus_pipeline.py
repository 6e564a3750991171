"""Pipeline from raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each takes the documents that the stage
before it kept, and all but the last return documents with the same columns.

Documents are told apart by ``doc_id``, which must be unique and not null: repeated rows with one
``doc_id`` stay or go together, and a row without one is never dropped as a near-duplicate or a leak.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensfold.llm.decontamination import find_benchmark_items
from lensfold.llm.jobs import tokenizer_file
from lensfold.llm.language_id import UNDETERMINED, identify_language, train
from lensfold.llm.line_dedup import drop_repeated_lines
from lensfold.llm.packing import pack_documents
from lensfold.llm.simhash_dedup import near_duplicates
from lensfold.llm.tables import saved
from lensfold.session import read_table


def _without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``ids``."""
    gone = saved(ids.select(F.col("doc_id").alias("gone_id")).distinct(), name)
    return docs.join(gone, F.col("doc_id") == F.col("gone_id"), "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told.

    Without any labelled text to learn from, those are the texts that are null or have no letter.
    """
    model = train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs, model)
    return docs.where(found["lang"] != UNDETERMINED)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that an earlier document holds as well."""
    kept = drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return _without(docs, near_duplicates(docs).where("doc_id != component_id"), "near-duplicates")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark")), "leaks")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every remaining document its place in a training sequence."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    documents = read_table(spark, sf_dir, "documents")
    return reduce(lambda docs, stage: saved(stage[1](spark, docs, sf_dir), "stage"), STAGES, documents)
