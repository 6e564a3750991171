"""File-listing jobs agree with their SQL statements."""

import pytest

from lensfold.jobs import files as jobs
from tests.compare import assert_same, duckdb_frame

CASES = [
    ("scan_binary_files", jobs.SCAN_BINARY_FILES_SQL, ["path"]),
    ("list_files", jobs.LIST_FILES_SQL, ["path"]),
    ("label_counts", jobs.LABEL_COUNTS_SQL, ["label"]),
    ("preview_images", jobs.PREVIEW_IMAGES_SQL, ["path"]),
    ("rebalance_files", jobs.REBALANCE_FILES_SQL, ["path"]),
    ("stratified_sample", jobs.STRATIFIED_SAMPLE_SQL, ["path"]),
    ("duplicate_images", jobs.DUPLICATE_IMAGES_SQL, ["path"]),
    ("label_conflicts", jobs.LABEL_CONFLICTS_SQL, ["content_sha256"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, name, sql, key, scale):
    folder = f"{data_dir}/{scale}"
    assert_same(getattr(jobs, name)(spark, folder), duckdb_frame(folder, sql), key=key)


def test_rebalance_partitions(spark, sf):
    df = jobs.rebalance_files(spark, sf)
    sizes = df.rdd.glom().map(len).collect()
    assert len(sizes) == 20
    assert max(sizes) - min(sizes) <= df.sparkSession.read.parquet(f"{sf}/image_files.parquet").rdd.getNumPartitions()


def test_approx_distinct_contents(spark, sf):
    from tests.compare import duckdb_frame as q

    exact = q(
        sf,
        f"SELECT label, count(*) AS files, count(DISTINCT sha256(content)) AS d FROM ({jobs.IMAGE_FILES_SQL}) GROUP BY label",
    )
    got = {r["label"]: r for r in jobs.approx_distinct_contents(spark, sf).collect()}
    assert len(got) == len(exact)
    for _, row in exact.iterrows():
        g = got[row["label"]]
        assert g["files"] == row["files"]
        assert g["approx_distinct"] <= g["files"]
        assert abs(g["approx_distinct"] - row["d"]) <= max(2, 0.05 * row["d"])


def test_stratified_sample_with_a_hot_class(spark, scratch_dir):
    """A made-up listing where one class holds a third of 60,000 files, so the
    hash-range cut is exercised, checked against a brute-force ranking."""
    import datetime as dt
    import hashlib
    import math

    now = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(60000):
        cls = "Hot" if i % 3 == 0 else f"C{i % 37}"
        rows.append((f"file:/land/Test/{cls}/img_{i}.jpg", now, 1, b"x"))
    rows.append(("no-slash.jpg", now, 1, b"x"))
    df = spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")
    folder = f"{scratch_dir}/listing"
    df.write.parquet(f"{folder}/image_files.parquet")
    got = {r["path"] for r in jobs.stratified_sample(spark, folder).collect()}
    by_class = {}
    for p, *_ in rows:
        parts = p.split("/")
        by_class.setdefault(parts[-2] if len(parts) > 1 else None, []).append(p)
    want = set()
    for members in by_class.values():
        k = math.ceil(len(members) * jobs.TRIAL_FRACTION)
        want |= set(sorted(members, key=lambda p: hashlib.sha256(p.encode()).hexdigest())[:k])
    assert got == want
