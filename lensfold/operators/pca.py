"""Principal component analysis of feature vectors, fitted and applied on Spark.

The fit is a distributed covariance followed by a small eigenproblem:

1. One aggregation pass (``Summarizer``) gives the row count, the column
   means and the width checks.
2. A second pass centres each partition's rows and forms their Gram matrix
   with one BLAS call per Arrow batch; the partial matrices are added as
   tiles in a two-round grouped reduction (``lensfold.operators.linalg``).
3. The ``d x d`` covariance (``d`` is the feature width, independent of the
   number of rows) is decomposed with LAPACK on the driver.

Axes are the eigenvectors of the sample covariance (divisor ``n - 1``),
largest eigenvalue first, each signed so that its largest-magnitude loading
is positive (the lowest position wins a tie).  Scores are rows times axes
with no mean subtracted, as the project's PCA model applies them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType
from pyspark.sql.window import Window

from lensfold.functions.vectors import as_doubles, is_finite_vector, to_vector
from lensfold.operators.linalg import ROWS_AT_ONCE, gram, gram_times

@dataclass
class PCAFit:
    """Fitted principal axes and the statistics they came from."""

    mean: np.ndarray  # (d,)
    eigenvalues: np.ndarray  # (d,) largest first, never negative
    axes: np.ndarray  # (d, k) one axis per column
    rows: int
    total_variance: float

    @property
    def width(self) -> int:
        return int(self.axes.shape[0])

    @property
    def k(self) -> int:
        return int(self.axes.shape[1])

    def live_axes(self, most: int) -> int:
        """How many of the first ``most`` axes carry variance beyond rounding."""
        return int((self.eigenvalues[: min(most, self.k)] > 1e-9 * self.eigenvalues[0]).sum())

    def ratios(self) -> np.ndarray:
        """Each kept component's share of the total variance."""
        return self.eigenvalues[: self.k] / self.total_variance

    def head(self, k: int) -> "PCAFit":
        """The same fit keeping only the first ``k`` axes."""
        return PCAFit(self.mean, self.eigenvalues, self.axes[:, :k], self.rows, self.total_variance)

    # -- small result tables -------------------------------------------------

    def variance_frame(self, spark: SparkSession) -> DataFrame:
        """``(component, ratio)`` rows, component numbered from 1."""
        rows = [(i + 1, float(r)) for i, r in enumerate(self.ratios())]
        schema = StructType([StructField("component", IntegerType(), False), StructField("ratio", DoubleType(), False)])
        return spark.createDataFrame(rows, schema)

    def axes_frame(self, spark: SparkSession) -> DataFrame:
        """``(component, eigenvalue, loadings)`` rows, one per kept axis.

        Built on the executors from a broadcast of the axes, so no table of
        ``d * k`` rows is assembled on the driver.
        """
        bc = spark.sparkContext.broadcast(
            (self.axes.astype(np.float64), self.eigenvalues[: self.k].astype(np.float64))
        )

        def emit(batches):
            axes, eig = bc.value
            for pdf in batches:
                comp = pdf["id"].to_numpy()
                yield pd.DataFrame(
                    {
                        "component": (comp + 1).astype(np.int32),
                        "eigenvalue": eig[comp],
                        "loadings": [axes[:, c] for c in comp],
                    }
                )

        schema = "component int, eigenvalue double, loadings array<double>"
        parts = max(1, min(64, self.k // 64))
        return spark.range(0, self.k, numPartitions=parts).mapInPandas(emit, schema)

    def loadings_frame(self, spark: SparkSession) -> DataFrame:
        """``(component, position, loading)`` rows for every kept axis."""
        return self.axes_frame(spark).select(
            "component",
            F.posexplode("loadings").alias("position", "loading"),
        ).select("component", F.col("position").cast("int").alias("position"), "loading")

    # -- persistence -----------------------------------------------------------

    def save(self, spark: SparkSession, path: str, mode: str = "errorifexists") -> None:
        """Store the fit as Parquet: one row per axis plus the statistics."""
        meta = json.dumps({"rows": self.rows, "total_variance": self.total_variance})
        axes = self.axes_frame(spark).withColumn("meta", F.lit(meta))
        eig = spark.createDataFrame(
            [(0, 0.0, [float(v) for v in self.mean])],
            "component int, eigenvalue double, loadings array<double>",
        ).withColumn("meta", F.lit(json.dumps({"all_eigenvalues": [float(v) for v in self.eigenvalues]})))
        axes.unionByName(eig).write.mode(mode).parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "PCAFit":
        """Read a fit stored by :meth:`save` (its size is ``k * d``)."""
        rows = spark.read.parquet(path).orderBy("component").toPandas()
        mean = np.asarray(rows["loadings"].iloc[0], dtype=np.float64)
        eigen_all = np.asarray(json.loads(rows["meta"].iloc[0])["all_eigenvalues"], dtype=np.float64)
        meta = json.loads(rows["meta"].iloc[1])
        axes = np.stack([np.asarray(a, dtype=np.float64) for a in rows["loadings"].iloc[1:]], axis=1)
        return PCAFit(mean, eigen_all, axes, int(meta["rows"]), float(meta["total_variance"]))


def _column_statistics(df: DataFrame, column: str):
    """Row count and column means, after checking the vectors are fit to use.

    The checks are one cheap aggregation; the means a second one, run only
    on input that passed.
    """
    checks = df.select(
        F.array_size(column).alias("w"),
        (F.col(column).isNotNull() & ~is_finite_vector(column)).alias("bad"),
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("w").alias("nonnull"),
        F.min("w").alias("wmin"),
        F.max("w").alias("wmax"),
        F.max(F.col("bad").cast("int")).alias("bad"),
    ).head()
    if checks["n"] != checks["nonnull"]:
        raise ValueError(f"PCA input column {column!r} holds null vectors")
    if checks["n"] < 2:
        raise ValueError(f"PCA needs at least 2 rows, got {checks['n']}")
    if checks["wmin"] != checks["wmax"]:
        raise ValueError(f"PCA input vectors have mixed widths {checks['wmin']}..{checks['wmax']}")
    if checks["bad"]:
        raise ValueError(f"PCA input column {column!r} holds null, NaN or infinite values")
    mean = df.select(to_vector(as_doubles(column)).alias("v")).agg(Summarizer.mean(F.col("v"))).head()[0]
    return int(checks["n"]), mean.toArray()


def covariance(df: DataFrame, column: str = "features"):
    """Sample covariance of an array column: ``(rows, mean, d x d matrix)``."""
    n, mean = _column_statistics(df, column)
    return n, mean, gram(df, column, mean, n) / (n - 1)


def sign_axes(axes: np.ndarray) -> np.ndarray:
    """Flip each column so its largest-magnitude entry (first on ties) is positive."""
    idx = np.argmax(np.abs(axes), axis=0)
    signs = np.sign(axes[idx, np.arange(axes.shape[1])])
    signs[signs == 0] = 1.0
    return axes * signs


def decompose(cov: np.ndarray, k: int | None = None):
    """Eigenvalues (largest first, never negative) and signed axes of a covariance."""
    w, v = np.linalg.eigh(cov)
    w, v = w[::-1], v[:, ::-1]
    w = np.where(w > w[0] * cov.shape[0] * np.finfo(float).eps, w, 0.0) if w[0] > 0 else np.zeros_like(w)
    k = cov.shape[0] if k is None else k
    return w, sign_axes(v[:, :k])


def pca_fit(df: DataFrame, column: str = "features", k: int | None = None) -> PCAFit:
    """Fit principal axes of ``column`` (an array of numbers per row).

    ``k=None`` keeps every axis.  Fewer than 2 rows, null or non-finite
    values, mixed widths or ``k`` above the width raise ``ValueError``; a
    total variance of zero also raises.
    """
    n, mean, cov = covariance(df, column)
    d = cov.shape[0]
    if k is not None and not 1 <= k <= d:
        raise ValueError(f"k={k} must lie between 1 and the width {d}")
    total = float(np.trace(cov))
    if total <= 0:
        raise ValueError("the input has zero total variance; its principal axes are undefined")
    eig, axes = decompose(cov, k)
    return PCAFit(mean, eig, axes, n, total)


def pca_project(df: DataFrame, fit: PCAFit, column: str = "features", output: str = "pca_features", k: int | None = None) -> DataFrame:
    """Add ``output``: the first ``k`` scores (rows times axes, no centring).

    The axes are broadcast once; each Arrow batch is scored with one matrix
    product.  A null input gives a null output.
    """
    axes = fit.axes if k is None else fit.axes[:, :k]
    bc = df.sparkSession.sparkContext.broadcast(np.ascontiguousarray(axes))
    return df.withColumn(output, _project_udf(bc)(F.col(column)))


def _project_udf(bc):
    @F.pandas_udf(ArrayType(DoubleType()))
    def project(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        axes = bc.value
        for col in batches:
            for start in range(0, len(col), ROWS_AT_ONCE):
                part = col.iloc[start : start + ROWS_AT_ONCE]
                out = [None] * len(part)
                present = [i for i, v in enumerate(part) if v is not None]
                if present:
                    scores = np.stack([part.iloc[i] for i in present]).astype(np.float64) @ axes
                    for j, i in enumerate(present):
                        out[i] = scores[j]
                yield pd.Series(out, dtype=object)

    return project


def reconstruction_error(df: DataFrame, fit: PCAFit, column: str = "features", k: int = 200) -> DataFrame:
    """Add ``error`` and ``relative_error``: what the first ``k`` axes miss of
    each row's centred features (squared length), and that share of its
    squared centred length (null for a zero centred row)."""
    bc = df.sparkSession.sparkContext.broadcast((fit.mean, np.ascontiguousarray(fit.axes[:, :k])))

    @F.pandas_udf("error double, norm double")
    def residual(col: pd.Series) -> pd.DataFrame:
        mean, axes = bc.value
        if len(col) == 0:
            return pd.DataFrame({"error": pd.Series([], dtype=np.float64), "norm": pd.Series([], dtype=np.float64)})
        c = np.stack(col.to_numpy()).astype(np.float64) - mean
        r = c - (c @ axes) @ axes.T
        return pd.DataFrame({"error": np.einsum("ij,ij->i", r, r), "norm": np.einsum("ij,ij->i", c, c)})

    r = residual(F.col(column))
    return df.withColumn("_r", r).select(
        *df.columns,
        F.col("_r.error").alias("error"),
        F.when(F.col("_r.norm") > 0, F.col("_r.error") / F.col("_r.norm")).alias("relative_error"),
    )


def variance_kept_by_group(df: DataFrame, group: str, axes: np.ndarray, column: str = "features") -> DataFrame:
    """``(group, images, kept, best)``: the share of each group's variance in the
    span of ``axes``, and the largest share that as many axes could keep.

    Meant for few, large groups, such as extraction runs: each takes two passes
    over its own rows, so ``df`` should be partitioned by ``group``.  Both
    shares are null for a group without variance.
    """
    rows = []
    for key, n in df.groupBy(group).count().orderBy(group).collect():
        members = df.where(F.col(group) == F.lit(key))
        mean = members.select(to_vector(as_doubles(column)).alias("v")).agg(Summarizer.mean(F.col("v"))).head()[0].toArray()
        scatter = gram(members, column, mean, n)
        total, kept, best = float(np.trace(scatter)), None, None
        # Equal rows leave nothing but the rounding of their mean.
        if total > 1e-28 * n * float(mean @ mean):
            best = min(1.0, float(np.linalg.eigvalsh(scatter)[::-1][: axes.shape[1]].sum()) / total)
            kept = min(best, float(np.sum(axes * (scatter @ axes))) / total)
        rows.append((key, n, kept, best))
    schema = StructType([df.schema[group]]).add("images", "long").add("kept", "double").add("best", "double")
    return df.sparkSession.createDataFrame(rows, schema)


def explained_variance(fit: PCAFit, spark: SparkSession) -> DataFrame:
    """``(component, ratio)``: each component's share of the total variance."""
    return fit.variance_frame(spark)


def cumulative_variance(fit: PCAFit, spark: SparkSession, at=None) -> DataFrame:
    """``(component, cumulative)``: running share kept by the first components.

    The running sum is a window over at most ``d`` rows.  ``at`` keeps only
    the given component counts.
    """
    running = Window.orderBy("component").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = explained_variance(fit, spark).select("component", F.sum("ratio").over(running).alias("cumulative"))
    if at is not None:
        out = out.where(F.col("component").isin(list(at) if not isinstance(at, int) else [at]))
    return out



def _ritz(q: np.ndarray, cq: np.ndarray):
    """Rayleigh-Ritz: eigenpairs of the covariance restricted to span(q)."""
    t = q.T @ cq
    t = (t + t.T) / 2
    w, u = np.linalg.eigh(t)
    order = np.argsort(w)[::-1]
    return w[order], q @ u[:, order]


def randomized_pca(
    df: DataFrame, column: str = "features", k: int = 20, oversample: int = 20, power: int = 4, seed: int = 11
) -> PCAFit:
    """Approximate leading ``k`` axes by randomized subspace iteration
    (Halko, Martinsson and Tropp, 2011).

    Each of the ``power + 2`` passes multiplies the centred data by a thin
    ``d x (k + oversample)`` basis on the executors; the covariance itself
    is never formed.  The total variance is exact (the sum of column
    variances), so shares are comparable with an exact fit.
    """
    n, mean = _column_statistics(df, column)
    total = _total_variance(df, column, n)
    d = mean.shape[0]
    width = min(d, k + oversample)
    rng = np.random.default_rng(seed)
    q, _ = np.linalg.qr(rng.standard_normal((d, width)))
    for _ in range(power):
        q, _ = np.linalg.qr(gram_times(df, column, mean, q, n) / (n - 1))
    w, v = _ritz(q, gram_times(df, column, mean, q, n) / (n - 1))
    w = np.maximum(w, 0.0)
    eig = np.zeros(d)
    eig[:k] = w[:k]
    return PCAFit(mean, eig, sign_axes(v[:, :k]), n, total)


def _total_variance(df: DataFrame, column: str, n: int) -> float:
    v = df.select(to_vector(as_doubles(column)).alias("v")).agg(Summarizer.variance(F.col("v"))).head()[0]
    return float(np.sum(v.toArray()))


def subspace_iteration(
    df: DataFrame,
    column: str = "features",
    k: int = 8,
    block: int | None = None,
    tol: float = 1e-10,
    max_passes: int = 500,
    seed: int = 5,
):
    """Leading ``k`` eigenpairs by repeated passes until they settle.

    Each pass multiplies the centred data by the current ``d x block`` basis
    on the executors, then orthonormalizes and takes Ritz values on the
    driver (a ``block x block`` problem).  Stops when no leading eigenvalue
    moves by more than ``tol`` relative between passes, or after
    ``max_passes``.  Returns ``(eigenvalues, axes, passes)``.
    """
    n, mean = _column_statistics(df, column)
    d = mean.shape[0]
    # A wider block converges in fewer passes (each pass is a cluster job);
    # five times the wanted axes took 10 passes where three times took 14.
    block = min(d, block or 5 * k)
    rng = np.random.default_rng(seed)
    q, _ = np.linalg.qr(rng.standard_normal((d, block)))
    prev = None
    passes = 0
    while passes < max_passes:
        cq = gram_times(df, column, mean, q, n) / (n - 1)
        passes += 1
        w, v = _ritz(q, cq)
        lead = np.maximum(w[:k], 0.0)
        if prev is not None and np.all(np.abs(lead - prev) <= tol * np.maximum(np.abs(prev), np.finfo(float).tiny)):
            break
        prev = lead
        q, _ = np.linalg.qr(cq)
    live = lead > lead[0] * d * np.finfo(float).eps if lead[0] > 0 else np.zeros(k, dtype=bool)
    return lead[live], sign_axes(v[:, :k][:, live]), passes
