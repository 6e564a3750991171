"""Principal axes that follow a changing table without a full refit.

A covariance is made of sums over rows, so rows can be added to it and taken
out again.  All sums are of rows less a fixed centre near their mean, which keeps them accurate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensfold.functions.vectors import as_doubles, to_vector
from lensfold.operators.linalg import gram
from lensfold.operators.pca import PCAFit, decompose
from lensfold.session import stored_table

#: Draws that the chance level of the eigenvalues is averaged over.
DRAWS = 12


@dataclass
class PCAState:
    """Sums over the rows of a table, from which its principal axes follow."""

    centre: np.ndarray  # (d,)
    sums: np.ndarray  # (d + 1, d + 1): products of centred rows with a 1 at their end

    @property
    def rows(self) -> int:
        return round(self.sums[-1, -1])

    @classmethod
    def of(cls, df: DataFrame, column: str = "features") -> PCAState:
        """The state of ``df``, centred on its mean."""
        mean = df.select(to_vector(as_doubles(column)).alias("v")).agg(Summarizer.mean(F.col("v"))).head()[0].toArray()
        return cls(mean, np.zeros((len(mean) + 1,) * 2)).updated(df, None, column)

    def updated(self, added: DataFrame | None, removed: DataFrame | None, column: str = "features") -> PCAState:
        """The state once the rows of ``added`` have come and those of ``removed`` have gone; only they are read."""
        sums = self.sums.copy()
        for df, sign in ((added, 1), (removed, -1)):
            if df is not None:
                rows = df.select(F.concat(as_doubles(column), F.array(F.lit(1.0))).alias("row"))
                sums += sign * gram(rows, "row", np.append(self.centre, 0.0))
        return PCAState(self.centre, sums)

    def fit(self) -> PCAFit:
        """Axes of the sample covariance, as :func:`lensfold.operators.pca.pca_fit` gives them for the same rows."""
        n, total = self.rows, self.sums[-1, :-1]
        if n < 2:
            raise ValueError(f"principal axes need at least 2 rows, got {n}")
        covariance = (self.sums[:-1, :-1] - np.outer(total, total) / n) / (n - 1)
        eigenvalues, axes = decompose(covariance)
        return PCAFit(self.centre + total / n, eigenvalues, axes, n, float(np.trace(covariance)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the state as Parquet, one row per row of the matrix."""
        state = spark.sparkContext.broadcast((self.centre, self.sums))

        def emit(batches):
            centre, sums = state.value
            for batch in batches:
                yield pd.DataFrame({"row": batch["id"] - 1, "entries": [sums[n - 1] if n else centre for n in batch["id"]]})

        spark.range(0, len(self.sums) + 1, numPartitions=1).mapInPandas(emit, "row long, entries array<double>").write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PCAState | None:
        """The state stored at ``path``, or None if there is none."""
        table = stored_table(spark, path)
        if table is None:
            return None
        centre, *sums = table.orderBy("row").toPandas()["entries"]
        return cls(np.asarray(centre), np.stack(sums))


def chance_eigenvalues(variances: np.ndarray, rows: int, draws: int = DRAWS, seed: int = 11) -> np.ndarray:
    """Expected covariance eigenvalues, largest first, of ``rows`` rows whose columns are independent.

    Columns have the given ``variances`` exactly, as if the values of each had been shuffled over the rows.
    What is left of their correlation is that of normal samples.  Its matrix is drawn directly, as a product of
    triangular factors where there are more rows than columns, so the cost does not grow with the rows.
    """
    rng, width, free = np.random.default_rng(seed), len(variances), rows - 1
    spread = np.sqrt(variances)
    total = np.zeros(width)
    for _ in range(draws):
        if free < width:
            factor = rng.standard_normal((width, free))
        else:
            factor = np.tril(rng.standard_normal((width, width)), -1)
            factor[np.diag_indices(width)] = np.sqrt(rng.chisquare(free - np.arange(width)))
        factor *= (spread / np.linalg.norm(factor, axis=1))[:, None]
        total += np.linalg.eigvalsh(factor @ factor.T)[::-1]
    return np.maximum(total / draws, 0.0)
