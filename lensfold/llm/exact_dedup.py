"""Exact deduplication of a stream of documents.

Documents arrive as files.  A streaming aggregation keeps one state row per
text digest in RocksDB, on the executors' disks, and never expires it: the
identifier of the document that stays, where its content lies, and how many
documents had that digest so far.  Equal digests are confirmed on the full bytes.
Texts are equal when they match after deleting ASCII white space.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lensfold.session import job_folder
from lensfold.llm.tables import ASCII_SPACES, saved

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def sha256(body: Column) -> Column:
    # Never null, so joins need no filter that would compute it a second time.
    return F.coalesce(F.sha2(body, 256), F.lit(""))


def without_spaces(text: Column) -> Column:
    """``text`` without ASCII white space; null counts as empty."""
    body = F.coalesce(text, F.lit(""))
    for space in ASCII_SPACES:
        body = F.replace(body, F.lit(space), F.lit(""))
    return body


def _preference() -> Column:
    """Orders the documents of a group: the largest value stays."""
    return F.struct("n_chars", (-F.col("doc_id")).alias("rank"), "doc_id", "location")


def watch_documents(
    spark: SparkSession, path: str, work: str, digest: Callable[[Column], Column] = sha256, files_per_batch: int = 10_000
) -> DataFrame:
    """Feed every document file now at ``path`` that ``work`` has not seen through the keyed state.

    ``path`` is a Parquet file or a folder that receives them, with columns
    ``doc_id`` and ``text``.  ``work`` is a shared folder; calling again with the
    same one resumes.  Returns the current state: ``digest, keep_id, location,
    group_size``.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # Otherwise each of the many small state stores reserves megabytes of disk.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    schema = session.read.parquet(path).schema
    # A pattern that matches only this name lets Spark stream a single file as well as a folder.
    arriving = session.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(f"{path[:-1]}[{path[-1]}]")
    state = (
        arriving.select(
            "doc_id",
            F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"),
            F.col("_metadata.file_path").alias("location"),
            digest(without_spaces(F.col("text"))).alias("digest"),
        )
        .groupBy("digest")
        .agg(F.max(_preference()).alias("stays"), F.count("*").alias("group_size"))
    )

    def append(changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch)).write.mode("append").parquet(f"{work}/changes")

    query = (
        state.writeStream.outputMode("update")
        .foreachBatch(append)
        .option("checkpointLocation", f"{work}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    changes = "digest string, stays struct<n_chars: int, rank: long, doc_id: long, location: string>, group_size long, batch int"
    # A batch that ran twice after a failure wrote equal rows, so any of its latest will do.
    latest = spark.read.schema(changes).parquet(f"{work}/changes").groupBy("digest").agg(F.max(F.struct("batch", "group_size", "stays")).alias("last"))
    return latest.select(
        "digest",
        F.col("last.stays.doc_id").alias("keep_id"),
        F.col("last.stays.location").alias("location"),
        F.col("last.group_size").alias("group_size"),
    )


def exact_duplicates(
    spark: SparkSession, path: str, work: str | None = None, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """One row per document at ``path``: ``doc_id, keep_id, group_size, kept, digest``.

    Of equal texts, the one with the most code points before white space was
    deleted stays, then the smallest ``doc_id``.  Null texts are empty texts
    and equal each other.  Repeated rows count separately and share their
    ``kept``.  Rows without a ``doc_id`` stay only if no row of the group has one.
    An empty table gives no rows.
    """
    work = work or job_folder(spark, "exact-dedup")
    docs = spark.read.parquet(path).select(F.col("doc_id").cast("long"), "text")
    if docs.isEmpty():
        return spark.createDataFrame([], "doc_id long, keep_id long, group_size long, kept boolean, digest string")
    # Saved, so that the join has shuffles of its own and Spark can split those of a large group.
    groups = saved(watch_documents(spark, path, work, digest).drop("location"), "digest-state")
    body = without_spaces(F.col("text"))
    members = saved(
        docs.select("doc_id", digest(body).alias("digest")).join(groups, "digest"), "digest-groups"
    )
    # Full bytes of every hit.  Grouping combines copies before the shuffle, however many there are.
    hits = members.where("group_size > 1").select(F.col("doc_id").alias("hit"))
    bodies = (
        docs.join(hits, F.col("doc_id").eqNullSafe(F.col("hit")), "left_semi")
        .select("doc_id", body.alias("body"), F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"))
        .groupBy(digest(F.col("body")).alias("digest"), "body")
        .agg(F.count("*").alias("n"))
    )
    clashes = saved(bodies.groupBy("digest").agg(F.count("*").alias("bodies")).where("bodies > 1"), "digest-clashes")
    if not clashes.isEmpty():
        members = _split_clashes(docs, members, clashes, digest)
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return members.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "digest")


def _split_clashes(docs: DataFrame, members: DataFrame, clashes: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Group documents whose digest stands for several texts by the texts themselves."""
    body = without_spaces(F.col("text"))
    length = F.char_length(F.coalesce("text", F.lit("")))
    clashing = docs.select("doc_id", length.alias("n_chars"), F.lit("").alias("location"), body.alias("body"), digest(body).alias("digest"))
    clashing = clashing.join(clashes, "digest", "left_semi")
    groups = clashing.groupBy("digest", "body").agg(F.max(_preference()).alias("stays"), F.count("*").alias("group_size"))
    split = clashing.join(groups, ["digest", "body"]).select("digest", "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size")
    return members.join(clashes, "digest", "left_anti").unionByName(split)
