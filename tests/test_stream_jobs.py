"""Streaming jobs: final results equal batch results, also across restarts."""

import os
import re
import shutil

import numpy as np
import pytest

from lensfold.jobs import streams as jobs
from lensfold.jobs.files import IMAGE_FILES_SQL
from lensfold.operators.features import latest_per_key
from lensfold.streaming import streams
from tests.compare import assert_same, duckdb_frame


@pytest.fixture(scope="module")
def parts(spark, sf, tmp_path_factory):
    """The sf0.01 tables split into four part files each."""
    root = str(tmp_path_factory.mktemp("parts"))
    for name in ["image_files", "image_features", "image_archives"]:
        spark.read.parquet(f"{sf}/{name}.parquet").repartition(4).write.parquet(f"{root}/{name}")
    return root


def land(parts_dir, landing, upto):
    """Copy the first ``upto`` parts of every table into the landing folder."""
    for name in ["image_files", "image_features", "image_archives"]:
        files = sorted(f for f in os.listdir(f"{parts_dir}/{name}") if f.endswith(".parquet"))
        os.makedirs(f"{landing}/{name}", exist_ok=True)
        for f in files[:upto]:
            if not os.path.exists(f"{landing}/{name}/{f}"):
                shutil.copy(f"{parts_dir}/{name}/{f}", f"{landing}/{name}/{f}")


@pytest.fixture()
def landing(parts, sf, scratch_dir):
    root = f"{scratch_dir}/landing"
    land(parts, root, 1)
    shutil.copy(f"{sf}/models.parquet", f"{root}/models.parquet")
    return root


def test_arrivals_hourly_equals_batch(spark, sf):
    assert_same(jobs.stream_arrivals_hourly(spark, sf), duckdb_frame(sf, jobs.STREAM_ARRIVALS_HOURLY_SQL), key=["label", "hour_start"])


def test_state_partitions_can_be_set(spark, landing, scratch_dir):
    work = f"{scratch_dir}/dedupe"
    jobs.stream_dedupe_files(spark, landing, work=work, state_partitions=3)
    assert sorted(name for name in os.listdir(f"{work}/checkpoint/state/0") if name.isdigit()) == ["0", "1", "2"]


def test_feature_upsert_equals_dedupe(spark, sf, parts, landing, scratch_dir):
    work = f"{scratch_dir}/upsert"
    jobs.stream_feature_upsert(spark, landing, work=work, max_files=1)
    land(parts, landing, 4)
    got = jobs.stream_feature_upsert(spark, landing, work=work, max_files=1)
    assert_same(got, duckdb_frame(sf, jobs.STREAM_FEATURE_UPSERT_SQL), key=["path"])


def test_upserts_are_read_from_one_version_and_the_changes_since(spark, parts, landing, scratch_dir, capsys):
    work = f"{scratch_dir}/versions"
    for n in (3, 4):
        stream = streams.table_stream(spark, landing, "image_features", 1)
        streams.upsert_stream(stream, f"{work}/updates", f"{work}/quarantine", f"{work}/checkpoint", batches_per_version=2)
        land(parts, landing, n)
    got = streams.current_table(spark, f"{work}/updates")
    want = latest_per_key(spark.read.parquet(f"{work}/updates").drop("batch_id"))
    assert got.count() == want.count() > 0 and got.exceptAll(want.select(got.columns)).isEmpty()
    assert len({name.split("-versions/")[1].split("/")[0] for name in got.inputFiles() if "-versions/" in name}) == 1
    got.explain()
    assert re.search(r"PartitionFilters: \[[^]]*batch_id#\d+L? > 1\b", capsys.readouterr().out)


def test_featurize_stream_restart(spark, sf, parts, landing, scratch_dir):
    from lensfold.jobs.images import featurize_folder

    work = f"{scratch_dir}/featurize"
    first = jobs.stream_featurize(spark, landing, work=work).count()
    land(parts, landing, 4)
    got = jobs.stream_featurize(spark, landing, work=work).toPandas()
    ref = featurize_folder(spark, sf).toPandas()
    assert 0 < first < len(ref)
    assert got["path"].is_unique and set(got["path"]) == set(ref["path"])
    ref = ref.set_index("path")
    for p, f in zip(got["path"], got["features"]):
        np.testing.assert_array_equal(np.asarray(f), np.asarray(ref.loc[p, "features"]))


def test_dedupe_stream(spark, sf, parts, landing, scratch_dir):
    work = f"{scratch_dir}/dedupe"
    jobs.stream_dedupe_files(spark, landing, work=work)
    land(parts, landing, 4)
    got = jobs.stream_dedupe_files(spark, landing, work=work, max_files=1).toPandas()
    files = duckdb_frame(sf, f"SELECT sha256(content) AS h, path FROM ({IMAGE_FILES_SQL})")
    assert got["content_sha256"].is_unique
    assert set(got["content_sha256"]) == set(files["h"])
    owner = dict(zip(files["path"], files["h"]))
    assert all(owner[p] == h for p, h in zip(got["path"], got["content_sha256"]))


def test_archive_stream(spark, sf, parts, landing, scratch_dir):
    from lensfold.jobs.archives import extract_archives

    land(parts, landing, 4)
    got = jobs.stream_archive_extract(spark, landing, work=f"{scratch_dir}/arch", max_files=1)
    rows = {(r["archive"], r["member"]): bytes(r["content"]) for r in got.collect()}
    ref = {(r["archive"], r["member"]): bytes(r["content"]) for r in extract_archives(spark, sf).collect()}
    assert rows == ref


def test_score_stream(spark, sf, parts, landing, scratch_dir):
    from lensfold.jobs.features import features_table
    from lensfold.operators.pca import PCAFit

    work = f"{scratch_dir}/score"
    jobs.stream_score_features(spark, landing, work=work)
    land(parts, landing, 4)
    got = jobs.stream_score_features(spark, landing, work=work, max_files=1).toPandas()
    fit = PCAFit.load(spark, f"{work}/axes")
    feats = features_table(spark, sf).dropDuplicates(["path", "extracted_at"]).toPandas()
    valid = feats[[f is not None and len(f) == 1280 and np.isfinite(np.asarray(f)).all() for f in feats["features"]]]
    assert len(got) == len(valid)
    assert not got.duplicated(["path", "extracted_at"]).any()
    ref = {(p, str(t)): np.asarray(f, dtype=np.float64) @ fit.axes[:, :200] for p, t, f in zip(valid["path"], valid["extracted_at"], valid["features"])}
    live = int((fit.eigenvalues[:200] > 0).sum())
    for p, t, s in zip(got["path"], got["extracted_at"], got["scores"]):
        np.testing.assert_allclose(np.asarray(s)[:live], ref[(p, str(t))][:live], rtol=1e-6, atol=1e-9 * np.abs(ref[(p, str(t))]).max())


def test_arrivals_hourly_across_batches(spark, sf, scratch_dir):
    """Rows arrive in table order, one part per micro-batch, so late rows come
    after the watermark has moved; none may be dropped."""
    import pandas as pd

    files = spark.read.parquet(f"{sf}/image_files.parquet").toPandas()
    root = f"{scratch_dir}/arrivals"
    os.makedirs(f"{root}/image_files")
    for i, part in enumerate(np.array_split(np.arange(len(files)), 4)):
        spark.createDataFrame(files.iloc[part]).coalesce(1).write.parquet(f"{root}/tmp{i}")
        name = next(f for f in os.listdir(f"{root}/tmp{i}") if f.endswith(".parquet"))
        shutil.copy(f"{root}/tmp{i}/{name}", f"{root}/image_files/part-{i}.parquet")
    times = pd.to_datetime(files["modificationTime"])
    assert (times.diff().dt.total_seconds() < 0).any()  # the table holds late rows
    got = jobs.stream_arrivals_hourly(spark, root, max_files=1)
    assert_same(got, duckdb_frame(sf, jobs.STREAM_ARRIVALS_HOURLY_SQL), key=["label", "hour_start"])


@pytest.fixture(scope="module")
def folders(parts, sf, tmp_path_factory):
    """The sf0.01 tables as folders ``<name>.parquet/`` of part files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in os.listdir(parts):
        shutil.copytree(f"{parts}/{name}", f"{root}/{name}.parquet")
    shutil.copy(f"{sf}/models.parquet", f"{root}/models.parquet")
    return root


@pytest.mark.parametrize(
    "job, columns",
    [
        (jobs.stream_archive_extract, ["archive", "member", "length"]),
        (jobs.stream_arrivals_hourly, ["label", "hour_start", "files"]),
        (jobs.stream_dedupe_files, ["content_sha256"]),
        (jobs.stream_feature_upsert, ["path", "extracted_at"]),
        (jobs.stream_featurize, ["path", "label", "features"]),
        (jobs.stream_score_features, ["path", "extracted_at"]),
    ],
)
def test_tables_stored_as_folders_stream_like_single_files(spark, sf, folders, job, columns):
    got, want = job(spark, folders).select(columns), job(spark, sf).select(columns)
    assert got.count() == want.count() > 0 and got.exceptAll(want).isEmpty()
