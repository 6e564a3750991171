"""Streaming jobs: the input tables read as streams, run to the end.

Each job starts its stream on everything available, waits for it, and
returns the resulting table.  Stream progress lives in a checkpoint folder
under the job's folder; passing the same ``work`` folder again resumes
where the previous run stopped.  ``state_partitions`` spreads the state of a
stream that remembers keys; it is fixed when the stream first starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensfold.jobs.features import CLEAN_FEATURES_SQL
from lensfold.jobs.images import BACKBONE_MODEL, models_path
from lensfold.jobs.pca import save_first_run_axes
from lensfold.operators.inference import load_network
from lensfold.operators.pca import PCAFit
from lensfold.session import job_folder, stored_table
from lensfold.streaming import streams as st


def _work(spark: SparkSession, name: str, work: str | None) -> str:
    return work or job_folder(spark, name)


def stream_arrivals_hourly(
    spark: SparkSession, folder: str, work: str | None = None, once: bool = False, max_files: int | None = None, state_partitions: int | None = None
) -> DataFrame:
    """Image files per class and hour of modification, counted as a stream
    that accepts files arriving up to four days late."""
    w = _work(spark, "arrivals-hourly", work)
    st.arrivals_hourly(st.table_stream(spark, folder, "image_files", max_files), f"{w}/counts", f"{w}/checkpoint", once=once, state_partitions=state_partitions)
    return st.hourly_counts(spark, f"{w}/counts")


def stream_archive_extract(spark: SparkSession, folder: str, work: str | None = None, once: bool = False, max_files: int | None = None) -> DataFrame:
    """Members of arriving ZIP uploads, appended exactly once."""
    w = _work(spark, "archive-stream", work)
    st.unpack_stream(st.table_stream(spark, folder, "image_archives", max_files), f"{w}/members", f"{w}/checkpoint", once=once)
    log = spark.read.parquet(f"{w}/members")
    return log.where("sound = 'true'").select("archive", "member", "length", "content")


def stream_dedupe_files(
    spark: SparkSession, folder: str, work: str | None = None, once: bool = False, max_files: int | None = None, state_partitions: int | None = None
) -> DataFrame:
    """One image file per distinct content, as files stream in."""
    w = _work(spark, "dedupe-stream", work)
    st.dedupe_stream(st.table_stream(spark, folder, "image_files", max_files), f"{w}/firsts", f"{w}/checkpoint", once=once, state_partitions=state_partitions)
    return spark.read.parquet(f"{w}/firsts").select("content_sha256", "path", "label")


def stream_feature_upsert(spark: SparkSession, folder: str, work: str | None = None, once: bool = False, max_files: int | None = None) -> DataFrame:
    """The current feature table kept up to date from streamed extractions."""
    w = _work(spark, "feature-upsert", work)
    st.upsert_stream(
        st.table_stream(spark, folder, "image_features", max_files), f"{w}/updates", f"{w}/quarantine", f"{w}/checkpoint", once=once
    )
    return st.current_table(spark, f"{w}/updates").select("path", "label", "features", "extracted_at")


def stream_featurize(spark: SparkSession, folder: str, work: str | None = None, once: bool = False, max_files: int | None = None) -> DataFrame:
    """Features of arriving photos from the backbone network, each once."""
    w = _work(spark, "featurize-stream", work)
    net = load_network(spark, models_path(folder), BACKBONE_MODEL)
    st.featurize_stream(st.table_stream(spark, folder, "image_files", max_files), net, f"{w}/features", f"{w}/checkpoint", once=once)
    log = spark.read.parquet(f"{w}/features")
    return log.where("sound = 'true'").select("path", "label", "features")


def stream_score_features(spark: SparkSession, folder: str, work: str | None = None, once: bool = False, max_files: int | None = None) -> DataFrame:
    """Streamed extractions scored with the saved first-run axes."""
    w = _work(spark, "score-stream", work)
    axes = f"{w}/axes"
    if stored_table(spark, axes) is None:
        save_first_run_axes(spark, folder, axes)
    fit = PCAFit.load(spark, axes)
    st.score_stream(st.table_stream(spark, folder, "image_features", max_files), fit, f"{w}/scores", f"{w}/checkpoint", once=once)
    log = spark.read.parquet(f"{w}/scores")
    return log.where("sound = 'true'").select("path", "extracted_at", "scores")


STREAM_ARRIVALS_HOURLY_SQL = """
SELECT string_split(path, '/')[-2] AS label, time_bucket(INTERVAL '1 hour', modificationTime) AS hour_start,
       count(*) AS files
FROM image_files
WHERE length > 0
  AND NOT starts_with(string_split(path, '/')[-1], '_')
  AND NOT starts_with(string_split(path, '/')[-1], '.')
  AND suffix(string_split(path, '/')[-1], '.jpg')
GROUP BY 1, 2
"""

STREAM_FEATURE_UPSERT_SQL = CLEAN_FEATURES_SQL
