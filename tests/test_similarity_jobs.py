"""Similarity jobs against a brute-force all-pairs computation."""

import numpy as np
import pytest

from lensfold.jobs import similarity as jobs
from lensfold.operators import neighbours as nn
from tests.compare import duckdb_frame


@pytest.fixture(scope="module")
def exact(sf):
    return duckdb_frame(sf, jobs.NEAREST_NEIGHBOURS_SQL)


def test_nearest_neighbours_exact(spark, sf, exact):
    got = jobs.nearest_neighbours(spark, sf).toPandas()
    assert len(got) == len(exact)
    g = got.sort_values(["path", "rank"]).groupby("path")
    e = exact.sort_values(["path", "rank"]).groupby("path")
    for path, rows in e:
        mine = g.get_group(path)
        np.testing.assert_allclose(mine["similarity"].to_numpy(), rows["similarity"].to_numpy(), atol=1e-9)
        same = np.abs(mine["similarity"].to_numpy() - rows["similarity"].to_numpy()) < 1e-12
        for a, b, s in zip(mine["neighbour"], rows["neighbour"], mine["similarity"]):
            assert a == b or np.sum(np.abs(rows["similarity"].to_numpy() - s) < 1e-12) > 1
        assert same.all()


def test_small_blocks_give_same_answer(spark, sf, exact):
    from lensfold.jobs.features import clean_features

    units = nn.unit_vectors(clean_features(spark, sf))
    got = nn.nearest_neighbours(units, 5, block_rows=7).toPandas()
    assert len(got) == len(exact)
    merged = got.merge(exact, on=["path", "rank"])
    np.testing.assert_allclose(merged["similarity_x"], merged["similarity_y"], atol=1e-9)


def test_approx_recall(spark, sf, exact):
    got = jobs.approx_nearest_neighbours(spark, sf).toPandas()
    truth = exact.groupby("path")["neighbour"].apply(set)
    found = got.groupby("path")["neighbour"].apply(set)
    recall = np.mean([len(truth[p] & found.get(p, set())) / len(truth[p]) for p in truth.index])
    assert recall >= 0.9
    assert (got.groupby("path").size() == 5).all()


def test_near_duplicates(spark, sf):
    from tests.compare import assert_same

    assert_same(
        jobs.near_duplicate_features(spark, sf),
        duckdb_frame(sf, jobs.NEAR_DUPLICATE_FEATURES_SQL),
        key=["path_a", "path_b"],
        rel=1e-9,
        abs_=1e-9,
    )


def test_approx_recall_with_small_cells(spark, sf, exact):
    from lensfold.jobs.features import clean_features

    units = nn.unit_vectors(clean_features(spark, sf))
    got = nn.approx_nearest_neighbours(units, 5, block_rows=8, cell_rows=20).toPandas()
    truth = exact.groupby("path")["neighbour"].apply(set)
    found = got.groupby("path")["neighbour"].apply(set)
    recall = np.mean([len(truth[p] & found.get(p, set())) / len(truth[p]) for p in truth.index])
    assert recall >= 0.9
    assert (got.groupby("path").size() == 5).all() and got["path"].nunique() == exact["path"].nunique()
    sims = {(a, b): s for a, b, s in zip(exact["path"], exact["neighbour"], exact["similarity"])}
    for a, b, s in zip(got["path"], got["neighbour"], got["similarity"]):
        if (a, b) in sims:
            assert abs(sims[(a, b)] - s) < 1e-9


def test_approx_with_a_large_copy_group(spark):
    """Made-up unit vectors: 300 copies of one vector plus 60 distinct ones.
    Each copy's neighbours are the five smallest other copies."""
    rng = np.random.default_rng(5)
    base = rng.random(16)
    rows = [(f"c{i:04d}", [float(v) for v in base]) for i in range(300)]
    rows += [(f"d{i:03d}", [float(v) for v in rng.random(16)]) for i in range(60)]
    df = spark.createDataFrame(rows, "path string, features array<double>")
    got = nn.approx_nearest_neighbours(nn.unit_vectors(df), 5, cell_rows=30).toPandas()
    assert (got.groupby("path").size() == 5).all() and got["path"].nunique() == 360
    c7 = got[got["path"] == "c0007"].sort_values("rank")
    assert list(c7["neighbour"]) == ["c0000", "c0001", "c0002", "c0003", "c0004"]
    assert np.allclose(c7["similarity"], 1.0)
    x = np.stack([np.asarray(f) / np.linalg.norm(f) for _, f in rows])
    names = [p for p, _ in rows]
    sims = x @ x.T
    truth = {}
    for i, p in enumerate(names):
        order = sorted((j for j in range(len(names)) if j != i), key=lambda j: (-round(sims[i, j], 12), names[j]))
        truth[p] = {names[j] for j in order[:5]}
    found = got.groupby("path")["neighbour"].apply(set)
    assert np.mean([len(truth[p] & found[p]) / 5 for p in names]) >= 0.9


def test_rows_alone_in_their_cell_still_get_neighbours(spark):
    """Made-up vectors: a crowd in one direction and three far from everything."""
    rng = np.random.default_rng(8)
    crowd = np.hstack([np.ones((80, 4)), rng.random((80, 4)) / 10, np.zeros((80, 3))])
    apart = np.hstack([np.zeros((3, 8)), np.eye(3)])
    rows = [(f"p{i:02d}", [float(v) for v in x]) for i, x in enumerate(np.vstack([crowd, apart]))]
    units = nn.unit_vectors(spark.createDataFrame(rows, "path string, features array<double>"))
    got = nn.approx_nearest_neighbours(units, 5, block_rows=8, cell_rows=10).toPandas()
    assert got["path"].nunique() == 83 and (got.groupby("path").size() == 5).all()


def test_cells_are_compared_without_copies_of_their_rows(spark, monkeypatch):
    """Made-up vectors in one cell of several blocks: the cell stays in one piece."""
    rng = np.random.default_rng(6)
    rows = [(f"p{i:02d}", [float(v) for v in rng.random(8)]) for i in range(60)]
    pieces, pair = [], nn._block_pairs
    monkeypatch.setattr(nn, "_block_pairs", lambda cells, k: pieces.extend(r["nblk"] for r in cells.select("nblk").collect()) or pair(cells, k))
    got = nn.approx_nearest_neighbours(nn.unit_vectors(spark.createDataFrame(rows, "path string, features array<float>")), 5, block_rows=10, cell_rows=80)
    assert got.count() == 300 and set(pieces) == {1}


def test_exact_jobs_do_not_copy_rows_for_their_partners(spark, monkeypatch):
    """Made-up vectors in many blocks: each row is stored once, whatever the number of blocks."""
    rng = np.random.default_rng(4)
    rows = [(f"p{i:03d}", [float(v) for v in rng.random(8)]) for i in range(200)]
    units = nn.unit_vectors(spark.createDataFrame(rows, "path string, features array<float>"))
    stored = []
    monkeypatch.setattr(nn, "stable", lambda df: stored.append(df.localCheckpoint()) or stored[-1])
    found = nn.similar_pairs(units, 0.9, block_rows=5).toPandas()
    assert sum(len(names) for names, in stored[-1].select("names").collect()) == 200 and stored[-1].count() >= 40
    x = np.stack([np.asarray(v, dtype=np.float32).astype(float) for _, v in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    want = {(rows[i][0], rows[j][0]) for i, j in zip(*np.nonzero(np.triu(x @ x.T >= 0.9, 1)))}
    assert len(found) == len(want) and set(zip(found["path_a"], found["path_b"])) == want


def test_neighbours_are_found_across_many_blocks(spark, monkeypatch):
    """Made-up vectors: no pair of blocks is left out, and no row is shuffled for its partners."""
    monkeypatch.setattr(nn, "_block_pairs", None)
    rng = np.random.default_rng(7)
    rows = [(f"p{i:03d}", [float(v) for v in rng.random(8)]) for i in range(150)]
    got = nn.nearest_neighbours(nn.unit_vectors(spark.createDataFrame(rows, "path string, features array<double>")), 3, block_rows=4).toPandas()
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    sims = x @ x.T
    np.fill_diagonal(sims, -1)
    want = [(p, r + 1, rows[j][0]) for (p, _), best in zip(rows, np.argsort(-sims, axis=1)[:, :3]) for r, j in enumerate(best)]
    assert sorted(got[["path", "rank", "neighbour"]].itertuples(index=False, name=None)) == want


def test_near_duplicates_store_their_vectors_once(spark, sf, monkeypatch):
    """The packed blocks are the only stored copy of the vectors."""
    stored = []
    keep = lambda df: stored.append(df.columns) or df.localCheckpoint()
    monkeypatch.setattr(jobs, "stable", keep)
    monkeypatch.setattr(nn, "stable", keep)
    jobs.near_duplicate_features(spark, sf).count()
    assert [columns for columns in stored if {"u", "x", "features"} & set(columns)] == [["blk", "names", "keys", "size", "x"]]


def test_neighbours_among_copies_store_their_vectors_once(spark, monkeypatch):
    """Made-up vectors, each under two paths: leaving out the copies stores no vector again."""
    rng = np.random.default_rng(9)
    vectors = [[float(v) for v in rng.random(8)] for _ in range(20)]
    rows = [(f"{name}{i:02d}", v) for name in "ab" for i, v in enumerate(vectors)]
    stored = []
    monkeypatch.setattr(nn, "stable", lambda df: stored.append(df.columns) or df.localCheckpoint())
    got = nn.nearest_neighbours(nn.unit_vectors(spark.createDataFrame(rows, "path string, features array<double>")), 3, block_rows=6).toPandas()
    assert sum(bool({"u", "x"} & set(columns)) for columns in stored) == 1
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    names, sims = [p for p, _ in rows], np.round(x @ x.T, 12)
    for i, path in enumerate(names):
        want = sorted((j for j in range(40) if j != i), key=lambda j: (-sims[i, j], names[j]))[:3]
        assert list(got[got["path"] == path].sort_values("rank")["neighbour"]) == [names[j] for j in want]


def test_a_task_hands_over_each_row_once_for_all_its_blocks(spark, monkeypatch):
    """Made-up vectors in 30 blocks: candidates grow with the tasks' parts, not with the blocks."""
    rng = np.random.default_rng(3)
    rows = [(f"p{i:03d}", [float(v) for v in rng.random(8)]) for i in range(150)]
    units = nn.unit_vectors(spark.createDataFrame(rows, "path string, features array<double>").coalesce(1))
    candidates, top = [], nn._top
    monkeypatch.setattr(nn, "_dealt", lambda blocks: blocks.coalesce(1))
    monkeypatch.setattr(nn, "_top", lambda pairs, k: candidates.append(pairs.count()) or top(pairs, k))
    assert nn.nearest_neighbours(units, 3, block_rows=5).count() == 450 and candidates == [450]


def test_latest_vector_of_a_path_counts(spark):
    """Made-up vectors: older rows, rows without a time and paths whose latest row is all zero take no part."""
    rows = [("a", [1.0, 0.0], 1), ("a", [0.0, 1.0], 2), ("b", [0.0, 2.0], 1), ("b", [0.0, 2.0], 1), ("c", [1.0, 0.1], 5)]
    rows += [("d", [1.0, 0.0], 1), ("d", [0.0, 0.0], 2), ("e", [1.0, 0.0], None)]
    units = spark.createDataFrame(rows, "path string, u array<double>, at long")
    got = nn.nearest_neighbours(units, 5, block_rows=2).toPandas().sort_values(["path", "rank"])
    assert list(zip(got["path"], got["neighbour"])) == [("a", "b"), ("a", "c"), ("b", "a"), ("b", "c"), ("c", "a"), ("c", "b")]
