"""Whitening of embeddings with a covariance that is made of variances alone.

The variance of a sum of two dimensions exceeds the sum of their variances by twice their
covariance.  So tasks only add up squares: of every dimension and of every sum of
two.  Entries are whole multiples of a small step, which keeps all sums exact, whatever the
number of rows and however they are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lensfold.llm.tables import saved

#: Components with a smaller share of the variance are rounding errors of the decomposition.
LEAST_SHARE = 1e-12


def usable(vector: Column) -> Column:
    """Whether ``vector`` has entries and all of them are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < F.lit(float("inf"))))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def steps(vectors: pd.Series, resolution: int, centre: list[int] | None = None) -> np.ndarray:
    """``vectors`` as a matrix of whole numbers of steps, less ``centre``; one step is ``1 / resolution``."""
    widths = {len(vector) for vector in vectors}
    centre = centre or [0] * max(widths)
    if widths != {len(centre)}:
        raise ValueError(f"vectors differ in width: {sorted(widths | {len(centre)})}")
    scaled = np.floor(np.stack(vectors.tolist()).astype(np.float64) * resolution)
    largest = float(np.abs(scaled).max()) + max(map(abs, centre))
    if largest >= 1 << 53:
        raise ValueError(f"entries are too large to count in steps of 1 / {resolution}")
    # Where the squares that are added up later could pass 64 bits, Python's integers take over.
    kind = np.int64 if len(scaled) * (2 * largest) ** 2 < 1 << 62 else object
    return scaled.astype(np.int64).astype(kind) - np.array(centre, kind)


def exact_sums(vectors: DataFrame, terms: Callable[[pd.Series], np.ndarray]) -> list[int]:
    """Sums over all rows of the whole numbers that ``terms`` gives for a batch of vectors.

    Each task adds its own rows and hands over one row per sum, in two halves so that they fit 64 bits.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + terms(batch["vector"]).astype(object)
        if not isinstance(total, int):
            yield pd.DataFrame({"position": range(len(total)), "high": list(map(Decimal, total >> 32)), "low": (total & 0xFFFFFFFF).astype(np.int64)})

    parts = vectors.mapInPandas(add, "position int, high decimal(38,0), low long")
    sums = parts.groupBy("position").agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
    return [(int(row.high) << 32) + row.low for row in sums.orderBy("position").collect()]


def squares(values: np.ndarray) -> np.ndarray:
    """Sums over rows of the squares of every column, then of every sum of two columns, pair by pair."""
    pairs = [((values[:, i + 1 :] + values[:, i : i + 1]) ** 2).sum(axis=0) for i in range(values.shape[1] - 1)]
    return np.concatenate([(values**2).sum(axis=0), *pairs])


def covariance(sums: list[int], rest: list[int], n: int) -> np.ndarray:
    """Covariance matrix, with divisor ``n``, from ``squares`` summed over all rows.

    ``rest`` holds the sums of the columns themselves, which are what is left of the mean.
    """
    width = len(rest)
    variances = [n * total - left * left for total, left in zip(sums, rest)]  # times n * n
    out = np.empty((width, width))
    pair = iter(sums[width:])
    for i in range(width):
        out[i, i] = variances[i] / (n * n)
        for j in range(i + 1, width):
            both = n * next(pair) - (rest[i] + rest[j]) ** 2
            out[i, j] = out[j, i] = (both - variances[i] - variances[j]) / (2 * n * n)
    return out


def whiten(df: DataFrame, vector: str, key: str, components: int = 8, resolution: int = 1024) -> DataFrame:
    """Scores of every row on the leading principal components, scaled to unit variance.

    Entries are rounded down to multiples of ``1 / resolution``, and results count in these steps.

    Returns one row per row of ``df`` and component: ``key``, ``component`` from 1, ``n``, ``deviation``
    (sum over dimensions of the squared distance to the mean, times ``n * n``, exact), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error`` (the largest difference
    between the covariance of all scores and the identity).

    Rows whose vector is null or empty, or holds null or non-finite entries, are left out of
    everything.  Repeated rows count separately, and a null key is carried along.  Components without variance
    are not returned, so an empty table, a single row or equal rows give no rows.  Vectors
    of different widths raise an error, and so do entries of 2**53 steps or more.
    """
    rows = df.select(F.col(key).alias("key"), F.col(vector).alias("vector")).where(usable(F.col("vector")))
    schema = f"{key} {df.schema[key].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    vectors = rows.select("vector")
    count, *totals = exact_sums(vectors, lambda own: np.concatenate([[len(own)], steps(own, resolution).sum(axis=0)])) or [0]
    if not count:
        return df.sparkSession.createDataFrame([], schema)
    centre = [total // count for total in totals]
    rest = [total % count for total in totals]
    matrix = covariance(exact_sums(vectors, lambda own: squares(steps(own, resolution, centre))), rest, count)
    variances, axes = np.linalg.eigh(matrix)
    variances, axes = variances[::-1], axes[:, ::-1]
    keep = min(components, int((variances > LEAST_SHARE * matrix.trace()).sum()))
    if not keep:
        return df.sparkSession.createDataFrame([], schema)
    scale = axes[:, :keep] / np.sqrt(variances[:keep])
    offset = np.array([left / count for left in rest])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                centred = steps(batch.pop("vector"), resolution, centre)
                exact = centred.astype(object) * count - np.array(rest, object)
                scores = (centred.astype(np.float64) - offset) @ scale
                yield batch.assign(deviation=list(map(Decimal, (exact**2).sum(axis=1))), scores=list(scores))

    key_type = rows.schema["key"].dataType.simpleString()
    scored = saved(rows.mapInPandas(score, f"key {key_type}, deviation decimal(38,0), scores array<double>"), "whitened")
    pairs = list(combinations_with_replacement(range(keep), 2))
    measured = scored.agg(*[F.covar_pop(F.col("scores")[i], F.col("scores")[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    error = max(abs(value - (i == j)) for (i, j), value in zip(pairs, measured))
    shares = F.array(*map(F.lit, (variances[:keep] / matrix.trace()).tolist()))
    return scored.select("key", "deviation", F.posexplode("scores").alias("at", "whitened")).select(
        F.col("key").alias(key),
        (F.col("at") + 1).alias("component"),
        F.lit(count).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("at")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
