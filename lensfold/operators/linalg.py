"""Distributed sums of per-partition matrices.

Covariances and covariance-times-matrix products are sums over rows.  Each
task computes its partition's partial matrix with NumPy; the partial leaves
the task as square tiles, and the tiles are added in grouped rounds
the DataFrame form of a tree reduction, until one is left of each.  A
reducer therefore receives at most ``fan_in`` partial tiles, however many
partitions the input has, and only the final matrix, whose
size depends on the feature width and not on the row count, reaches the
driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE = 256
TILE_SCHEMA = "tile int, part int, g binary"


def _add(fan_in: int):
    """Grouped-map job: the sum of up to ``fan_in`` neighbouring parts of a tile."""

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) > fan_in:
            raise ValueError(f"{len(pdf)} parts of a tile met in one group")
        total = sum(np.frombuffer(g, dtype=np.float64) for g in pdf.sort_values("part")["g"])
        return pd.DataFrame({"tile": pdf["tile"].iloc[:1], "part": pdf["part"].iloc[:1] // fan_in, "g": [total.tobytes()]})

    return add


def sum_partials(df: DataFrame, partial, shape, symmetric: bool = False, fan_in: int = 32) -> np.ndarray:
    """Sum over partitions of ``partial(batches) -> ndarray | None``.

    ``partial`` receives the partition's Arrow batches as pandas frames and
    returns its ``shape`` matrix (or None when it saw no rows).  With
    ``symmetric`` only the upper tiles travel.
    """
    rows, cols = shape
    rt, ct = (rows + TILE - 1) // TILE, (cols + TILE - 1) // TILE

    def emit(batches):
        mat = partial(batches)
        if mat is None:
            return
        part = TaskContext.get().partitionId()
        ids, blobs = [], []
        for a in range(rt):
            for b in range(a if symmetric else 0, ct):
                ids.append(a * ct + b)
                blobs.append(np.ascontiguousarray(mat[a * TILE : (a + 1) * TILE, b * TILE : (b + 1) * TILE]).tobytes())
        yield pd.DataFrame({"tile": np.asarray(ids, dtype=np.int32), "part": np.full(len(ids), part, dtype=np.int32), "g": blobs})

    partials, parts = df.mapInPandas(emit, TILE_SCHEMA), df.rdd.getNumPartitions()
    while parts > 1:
        group = (F.col("part") / fan_in).cast("int").alias("group")
        partials = partials.groupBy("tile", group).applyInPandas(_add(fan_in), TILE_SCHEMA)
        parts = -(-parts // fan_in)
    tiles = partials.toPandas()
    out = np.zeros((rows, cols))
    for tile, g in zip(tiles["tile"], tiles["g"]):
        a, b = divmod(int(tile), ct)
        ra = slice(a * TILE, min(rows, (a + 1) * TILE))
        rb = slice(b * TILE, min(cols, (b + 1) * TILE))
        block = np.frombuffer(g, dtype=np.float64).reshape(ra.stop - ra.start, rb.stop - rb.start)
        out[ra, rb] += block
        if symmetric and a != b:
            out[rb, ra] += block.T
    return out


def compact_for_partials(df: DataFrame, rows: int, width: int, min_rows_per_width: int = 4) -> DataFrame:
    """Merge small partitions (without a shuffle) so each one holds at least
    ``min_rows_per_width * width`` rows.

    A task's partial matrix is ``width x width`` whatever its row count, so a
    partition with fewer rows than that costs more to send than it saves.
    """
    parts = df.rdd.getNumPartitions()
    wanted = max(1, rows // (min_rows_per_width * width))
    return df.coalesce(wanted) if wanted < parts else df


#: Rows of a batch that are computed on at once: their doubles are copied several times.
ROWS_AT_ONCE = 1024


def centred_rows(batches, column: str, mean: np.ndarray):
    """The rows of Arrow batches less ``mean``, as matrices of at most ``ROWS_AT_ONCE`` rows."""
    for pdf in batches:
        for start in range(0, len(pdf), ROWS_AT_ONCE):
            yield np.stack(pdf[column].iloc[start : start + ROWS_AT_ONCE].to_numpy()).astype(np.float64) - mean


def gram(df: DataFrame, column: str, mean: np.ndarray, rows: int | None = None) -> np.ndarray:
    """``sum (x - mean)(x - mean)^T`` over the rows of an array column."""
    d = mean.shape[0]
    if rows is not None:
        df = compact_for_partials(df, rows, d)

    def partial(batches):
        acc = None
        for x in centred_rows(batches, column, mean):
            acc = x.T @ x if acc is None else acc + x.T @ x
        return acc

    return sum_partials(df.select(column), partial, (d, d), symmetric=True)


def gram_times(df: DataFrame, column: str, mean: np.ndarray, q: np.ndarray, rows: int | None = None) -> np.ndarray:
    """``X_c^T (X_c Q)`` without forming the covariance: one pass, ``d x l``."""
    d, l = q.shape
    if rows is not None:
        df = compact_for_partials(df, rows, l)
    bc = df.sparkSession.sparkContext.broadcast((mean, q))

    def partial(batches):
        mu, basis = bc.value
        acc = None
        for x in centred_rows(batches, column, mu):
            part = x.T @ (x @ basis)
            acc = part if acc is None else acc + part
        return acc

    return sum_partials(df.select(column), partial, (d, l))
