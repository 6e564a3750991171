"""Incremental jobs on Structured Streaming.

Every stream keeps its progress in a checkpoint folder and can be stopped
and restarted at any point:

* Streams with one output use the Parquet file sink, which records each
  committed micro-batch in its own log, so a replayed batch is never
  appended twice.
* Streams that keep a table current (upserts, running counts) write each
  micro-batch's changes to a folder named after the batch id, replacing it
  when a batch is replayed; readers resolve the latest change per key.
  Changes are appended, never rewritten, so a batch costs what it carries,
  not the size of the table.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lensfold.functions.paths import image_file, label_from_path
from lensfold.functions.vectors import is_finite_vector
from lensfold.operators.features import latest_per_key
from lensfold.operators.pca import PCAFit
from lensfold.plans.featurize import featurize_files
from lensfold.session import stored_table
from lensfold.sources.archives import extract_members
from lensfold.sources.files import content_hash
from lensfold.sources.storage import session_setting


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``folder``: the parts landing in the folder
    ``<name>/`` when there is one, else ``<name>.parquet``, a file or a folder of parts."""
    parts = f"{folder.rstrip('/')}/{name}"
    landed = stored_table(spark, parts)
    if landed is not None:
        reader, source = spark.readStream.schema(landed.schema), parts
    else:
        reader = spark.readStream.schema(spark.read.parquet(f"{parts}.parquet").schema)
        # A stream takes a single file only as the match of a pattern, which a folder matches as well.
        source = f"{parts}.parque[t]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run(writer, checkpoint: str, once: bool = False, state_partitions: int | None = None) -> StreamingQuery:
    """Start a stream on everything available now (or one batch) and wait.

    Streams do not use adaptive execution, so the shuffle partition count
    in force when a stream first starts becomes its number of state
    partitions, kept in the checkpoint for good.  It is set here from the
    cluster's cores (twice the default parallelism) unless given.  State is
    kept in RocksDB, on disk, since some streams remember every key for good.
    """
    spark = SparkSession.getActiveSession()
    parts = state_partitions or 2 * spark.sparkContext.defaultParallelism
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(once=True) if once else writer.trigger(availableNow=True)
    with session_setting(spark, "spark.sql.shuffle.partitions", str(parts)), session_setting(spark, STATE_STORE_KEY, ROCKSDB):
        query = writer.start()
    query.awaitTermination()
    return query


def _sorted_sink(rows: DataFrame, problem: str, sink: str):
    """File sink that keeps rows with a problem apart, in the quarantine folder
    ``sound=false``, so that readers of sound rows never open them."""
    sorted_rows = rows.withColumn("sound", F.col(problem).isNull())
    return sorted_rows.writeStream.format("parquet").partitionBy("sound").option("path", sink)


def _per_batch_writer(target: str, select=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch if select is None else select(batch)
        out.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    return write


def _changes(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target)


# -- arrivals per class and hour ---------------------------------------------------


def arrivals_hourly(
    files: DataFrame, sink: str, checkpoint: str, lateness: str = "4 days", once: bool = False, state_partitions: int | None = None
) -> StreamingQuery:
    """Count image files per class and UTC hour of modification.

    The watermark lets files arrive up to ``lateness`` after newer ones and
    bounds the state to the windows still open; each batch writes the
    windows it changed.
    """
    images = files.where(image_file("path", "length")).select(
        label_from_path("path").alias("label"), "modificationTime"
    )
    counts = (
        images.withWatermark("modificationTime", lateness)
        .groupBy("label", F.window("modificationTime", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("files"))
        .select("label", F.col("w.start").alias("hour_start"), "files")
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(_per_batch_writer(sink))
    return run(writer, checkpoint, once, state_partitions)


def hourly_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The latest count of every (class, hour) written by :func:`arrivals_hourly`."""
    changes = _changes(spark, sink)
    key = F.struct(F.col("label").isNull().alias("n"), F.coalesce("label", F.lit("")).alias("l"), "hour_start")
    return (
        changes.groupBy(key.alias("k"))
        .agg(F.max_by(F.struct("label", "hour_start", "files"), "batch_id").alias("r"))
        .select("r.label", "r.hour_start", "r.files")
    )


# -- unpacking uploads --------------------------------------------------------------


def unpack_stream(archives: DataFrame, sink: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Append the members of arriving ``.zip`` uploads exactly once; uploads
    that do not open are kept in the same log with their problem."""
    members = extract_members(archives.where(F.col("path").endswith(".zip")))
    return run(_sorted_sink(members, "problem", sink), checkpoint, once)


# -- first copy of each content --------------------------------------------------------


def dedupe_stream(
    files: DataFrame, sink: str, checkpoint: str, once: bool = False, state_partitions: int | None = None
) -> StreamingQuery:
    """Let each distinct image content through once; the seen hashes live in
    the stream's state store and survive restarts."""
    images = files.where(image_file("path", "length")).select(
        content_hash("content").alias("content_sha256"), "path", label_from_path("path").alias("label")
    )
    first = images.dropDuplicates(["content_sha256"])
    return run(first.writeStream.format("parquet").option("path", sink), checkpoint, once, state_partitions)


# -- keeping the feature table current -----------------------------------------------------


#: Batches of changes after which the feature table is written anew as one version.
BATCHES_PER_VERSION = 10


def upsert_stream(
    features: DataFrame,
    updates: str,
    quarantine: str,
    checkpoint: str,
    width: int = 1280,
    once: bool = False,
    batches_per_version: int = BATCHES_PER_VERSION,
) -> StreamingQuery:
    """Merge arriving extractions into the current table by path.

    Valid rows (``width`` finite values) are reduced to the latest per path
    within the batch and appended as changes; invalid rows go to the
    quarantine.  Every ``batches_per_version`` batches, the table as it then stands is stored as a
    version, so :func:`current_table` reads one version and the few changes since.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        ok = is_finite_vector("features", width)
        latest_per_key(batch.where(ok)).write.mode("overwrite").parquet(f"{updates}/batch_id={batch_id}")
        batch.where(~ok | F.col("features").isNull()).write.mode("overwrite").parquet(
            f"{quarantine}/batch_id={batch_id}"
        )
        if (batch_id + 1) % batches_per_version == 0:
            spark, version = batch.sparkSession, f"{updates}-versions/{batch_id}-{uuid.uuid4().hex}"
            current_table(spark, updates).write.parquet(version)
            # Recorded once it is complete; a batch that runs again records an equal version.
            row = spark.createDataFrame([(batch_id, version)], "batch_id long, path string")
            row.coalesce(1).write.mode("append").parquet(f"{updates}-versions/_ledger")

    return run(features.writeStream.foreachBatch(write), checkpoint, once)


def current_table(spark: SparkSession, updates: str) -> DataFrame:
    """The current feature table: the last stored version, with the latest change per path since."""
    changes, ledger = _changes(spark, updates), stored_table(spark, f"{updates}-versions/_ledger")
    last = None if ledger is None else ledger.orderBy(F.desc("batch_id"), "path").first()
    if last is None:
        return latest_per_key(changes.drop("batch_id"))
    since = changes.where(F.col("batch_id") > last["batch_id"]).drop("batch_id")
    return latest_per_key(spark.read.parquet(last["path"]).unionByName(since))


# -- featurizing arrivals ----------------------------------------------------------------


def featurize_stream(
    files: DataFrame, model, sink: str, checkpoint: str, once: bool = False, partitions: int | None = None
) -> StreamingQuery:
    """Featurize arriving image files exactly once, late ones included; files
    that do not decode are logged with their problem, below ``sound=false``.

    Each micro-batch is spread round-robin over ``partitions`` tasks (by
    default twice the cluster's cores), since a batch may be one large file.
    """
    partitions = partitions or 2 * files.sparkSession.sparkContext.defaultParallelism
    images = files.where(image_file("path", "length")).select("path", label_from_path("path").alias("label"), "content")

    def write(batch: DataFrame, batch_id: int) -> None:
        embedded = featurize_files(batch, model, partitions).withColumn("sound", F.col("error").isNull())
        embedded.write.mode("overwrite").partitionBy("sound").parquet(f"{sink}/batch_id={batch_id}")

    return run(images.writeStream.foreachBatch(write), checkpoint, once)


# -- scoring arrivals with saved axes -------------------------------------------------------


def score_stream(
    features: DataFrame, fit: PCAFit, sink: str, checkpoint: str, k: int = 200, width: int = 1280, once: bool = False
) -> StreamingQuery:
    """Score each distinct arriving extraction with saved axes.

    The axes are loaded by the caller once and broadcast once for the life
    of the stream.  Copies of an extraction are dropped by the state store;
    invalid rows are logged with a problem instead of scores.
    """
    axes = np.ascontiguousarray(fit.axes[:, : min(k, fit.k)])
    bc = features.sparkSession.sparkContext.broadcast(axes)

    @F.pandas_udf("array<double>")
    def score(col: pd.Series) -> pd.Series:
        a = bc.value
        return pd.Series([None if v is None else np.asarray(v, dtype=np.float64) @ a for v in col], dtype=object)

    ok = is_finite_vector("features", width)
    distinct = features.dropDuplicates(["path", "extracted_at"])
    out = distinct.select(
        "path",
        "extracted_at",
        F.when(ok, score(F.when(ok, F.col("features")))).alias("scores"),
        F.when(~ok | F.col("features").isNull(), F.lit("invalid features")).alias("problem"),
    )
    return run(_sorted_sink(out, "problem", sink), checkpoint, once)
