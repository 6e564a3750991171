"""Principal component jobs over the clean stored features.

The clean table is checkpointed once per job, the axes are fitted at full
width (route B of the project), and every reported table (loadings, shares,
curves, scores) comes from that one fit.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

import numpy as np

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lensfold.functions.vectors import assemble_features, to_array, vector_element, vector_size, widen_array
from lensfold.jobs.features import CLEAN_FEATURES_SQL, clean_features, features_table
from lensfold.operators.features import latest_per_key, valid_features
from lensfold.operators.pca import (
    PCAFit,
    cumulative_variance,
    explained_variance,
    pca_fit,
    pca_project,
    randomized_pca,
    reconstruction_error,
    subspace_iteration,
    variance_kept_by_group,
)
from lensfold.operators.pca_updates import PCAState, chance_eigenvalues
from lensfold.plans.reduce import attach_features, export_reduced_csv as export_csv, read_wide_csv, reduce_features_table, reduce_wide
from lensfold.session import job_folder, read_table, stable
from lensfold.sources.files import content_hash
from lensfold.sources.storage import read_parquet, write_parquet

WIDTH = 1280
# Cut-off of the first extraction runs that the saved axes are fitted on.
FIRST_RUNS_BEFORE = dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return stable(clean_features(spark, folder))


def pca_loadings(spark: SparkSession, folder: str) -> DataFrame:
    """Every principal axis at full width as ``(component, position, loading)``."""
    return pca_fit(_clean(spark, folder)).loadings_frame(spark)


def pca_variance_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each component's share of the total variance, largest first."""
    return explained_variance(pca_fit(_clean(spark, folder)), spark)


def cumulative_variance_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Running share of variance kept by the first k components, every k."""
    return cumulative_variance(pca_fit(_clean(spark, folder)), spark)


def variance_kept(spark: SparkSession, folder: str, widths=(50, 200)) -> DataFrame:
    """Share of variance kept by the project's two widths, 50 and 200."""
    curve = cumulative_variance(pca_fit(_clean(spark, folder)), spark, at=list(widths))
    return curve.select(F.col("component").alias("components"), F.col("cumulative").alias("share"))


def components_for_variance(
    spark: SparkSession, folder: str, thresholds=(0.90, 0.95, 0.99), tolerance: float = 1e-9
) -> DataFrame:
    """Smallest number of components whose cumulative share reaches each
    threshold (a share within ``tolerance`` below counts as reaching it)."""
    curve = cumulative_variance(pca_fit(_clean(spark, folder)), spark)
    parts = [
        curve.where(F.col("cumulative") >= F.lit(t - tolerance)).agg(
            F.lit(float(t)).alias("threshold"),
            F.min("component").cast("int").alias("components"),
            F.min_by("cumulative", "component").alias("share"),
        )
        for t in thresholds
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pca_scores(spark: SparkSession, folder: str, k: int = 200) -> DataFrame:
    """Scores on the first ``k`` axes as ``(path, component, score)`` rows."""
    clean = _clean(spark, folder)
    fit = pca_fit(clean)
    scored = pca_project(clean.select("path", "features"), fit, "features", "scores", k)
    return scored.select("path", F.posexplode("scores").alias("pos", "score")).select(
        "path", (F.col("pos") + 1).cast("int").alias("component"), "score"
    )


def reduce_features(spark: SparkSession, folder: str, keep: int = 200, target: str | None = None) -> DataFrame:
    """Route B: features, their vector and the first ``keep`` scores, stored
    as Parquet (refusing an existing target) and read back."""
    target = target or job_folder(spark, "reduced-features")
    reduce_features_table(_clean(spark, folder), target, keep=keep)
    back = read_parquet(spark, target)
    return back.select(
        "path",
        "label",
        "features",
        to_array("vector_features").alias("vector_features"),
        to_array(f"pca{keep}").alias(f"pca{keep}"),
    )


def check_reduced_table(spark: SparkSession, folder: str, keep: int = 200) -> DataFrame:
    """The stored reduced table, read back: the widths of its vectors in every
    row and the last feature value."""
    target = job_folder(spark, "checked-features")
    reduce_features_table(_clean(spark, folder), target, keep=keep)
    vector = to_array("vector_features")
    return read_parquet(spark, target).select(
        "path",
        vector_size("features").alias("features_width"),
        vector_size(vector).alias("vector_width"),
        vector_size(to_array(f"pca{keep}")).alias("pca_width"),
        vector_element(vector, -1).alias("last_value"),
    )


def leak_free_training_set(spark: SparkSession, folder: str, keep: int = 200) -> DataFrame:
    """Scores of labelled photos, split into ``train`` and ``test``.

    The split follows the photo's content, so copies never meet across it, and
    the axes are fitted on the training rows alone.
    """
    digest = content_hash("content")
    split = F.when(F.substring(digest, 1, 1).isin("0", "1", "2"), "test").otherwise("train")
    photos = read_table(spark, folder, "image_files").select("path", split.alias("split"))
    labelled = clean_features(spark, folder).where(F.col("label").isNotNull())
    rows = stable(labelled.join(photos, "path").select("path", "label", "split", "features"))
    fit = pca_fit(rows.where("split = 'train'"))
    return pca_project(rows, fit, "features", "scores", fit.live_axes(keep)).select("path", "label", "split", "scores")


def saved_pca_drift(spark: SparkSession, folder: str, keep: int = 200) -> DataFrame:
    """Per extraction run, the share of variance that the saved axes keep and
    the best share that as many axes could keep."""
    saved = PCAFit.load(spark, save_first_run_axes(spark, folder))
    valid = valid_features(features_table(spark, folder))
    dated = valid.withColumn("run", F.to_date(F.to_utc_timestamp("extracted_at", F.current_timezone())))
    latest = dated.groupBy("run", "path").agg(F.max_by("features", "extracted_at").alias("features"))
    target = job_folder(spark, "features-by-run")
    write_parquet(latest, target, partition_by="run")
    return variance_kept_by_group(read_parquet(spark, target), "run", saved.axes[:, : saved.live_axes(keep)])


def reduce_wide_table(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """Route A: features spread into ``col0..col1279``, passed through CSV
    with a header and inferred types, and reduced to ``k`` components."""
    work = job_folder(spark, "wide-table")
    target = reduce_wide(_clean(spark, folder), f"{work}/wide-csv", f"{work}/reduced", k=k, width=WIDTH)
    return read_parquet(spark, target).select("path", "label", to_array("features").alias("features"))


def assembled_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table packed back into one vector per row, col0 first."""
    wide = widen_array(clean_features(spark, folder).select("path", "label", "features"), "features", width=WIDTH)
    cols = [f"col{i}" for i in range(WIDTH)]
    return assemble_features(wide, cols, "vec").select("path", to_array("vec").alias("features"))


ASSEMBLED_VECTORS_SQL = f"""
SELECT path, list_transform(features, lambda x: x::DOUBLE) AS features FROM ({CLEAN_FEATURES_SQL})
"""


def attach_reduced_features(spark: SparkSession, folder: str, keep: int = 200) -> DataFrame:
    """Every stored row joined by path to its reduced scores (inner join)."""
    reduced = reduce_features(spark, folder, keep=keep)
    left = features_table(spark, folder)
    return attach_features(left, reduced, [f"pca{keep}"], on="path").select(
        "path", "label", "features", "extracted_at", f"pca{keep}"
    )


def pca_reconstruction_error(spark: SparkSession, folder: str, k: int = 200) -> DataFrame:
    """What the first ``k`` axes fail to reconstruct of each centred row."""
    clean = _clean(spark, folder)
    fit = pca_fit(clean)
    return reconstruction_error(clean.select("path", "label", "features"), fit, "features", k).select(
        "path", "label", "error", "relative_error"
    )


def approx_score_quantiles(spark: SparkSession, folder: str, components: int = 10, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the first scores, one row per component.

    Quantile sketches are merged across tasks (``percentile_approx``), so no
    component's scores are ever sorted in one place.
    """
    clean = _clean(spark, folder)
    fit = pca_fit(clean)
    live = int((fit.eigenvalues[:components] > 0).sum())
    scored = pca_project(clean.select("features"), fit, "features", "s", live)
    long = scored.select(F.posexplode("s").alias("pos", "score"))
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    return (
        long.groupBy("pos")
        .agg(q.alias("q"))
        .select(
            (F.col("pos") + 1).cast("int").alias("component"),
            F.col("q")[0].alias("q25"),
            F.col("q")[1].alias("q50"),
            F.col("q")[2].alias("q75"),
        )
    )


def fit_first_runs(spark: SparkSession, folder: str, before=FIRST_RUNS_BEFORE) -> PCAFit:
    """Axes fitted on the valid rows extracted before ``before``, latest per path."""
    early = valid_features(features_table(spark, folder)).where(F.col("extracted_at") < F.lit(before))
    return pca_fit(stable(latest_per_key(early)))


def save_first_run_axes(spark: SparkSession, folder: str, target: str | None = None) -> str:
    """Fit the first-run axes and store them; returns where."""
    target = target or job_folder(spark, "saved-axes")
    fit_first_runs(spark, folder).save(spark, target)
    return target


def score_with_saved_pca(spark: SparkSession, folder: str, k: int = 200) -> DataFrame:
    """Fit axes on the first extraction runs, save them, load them back and
    score every clean row with the first ``k`` saved axes."""
    saved = PCAFit.load(spark, save_first_run_axes(spark, folder))
    clean = clean_features(spark, folder).select("path", "label", "features")
    return pca_project(clean, saved, "features", "scores", min(k, saved.k)).select("path", "label", "scores")



def approx_pca(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Leading ``k`` components by randomized subspace iteration, for inputs
    too large for an exact fit: ``(component, ratio, loadings)``."""
    fit = randomized_pca(_clean(spark, folder), "features", k)
    ratios = fit.ratios()
    axes = fit.axes_frame(spark)
    shares = spark.createDataFrame(
        [(i + 1, float(r)) for i, r in enumerate(ratios)], "component int, ratio double"
    )
    return axes.join(shares, "component").select("component", "ratio", "loadings")


def iterative_top_components(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """Leading ``k`` axes by repeated passes until the eigenvalues settle:
    ``(component, eigenvalue, passes, loadings)``."""
    eig, axes, passes = subspace_iteration(_clean(spark, folder), "features", k)
    fit = PCAFit(np.zeros(axes.shape[0]), eig, axes, 0, float(eig.sum()) or 1.0)
    return fit.axes_frame(spark).select(
        "component", "eigenvalue", F.lit(passes).cast("int").alias("passes"), "loadings"
    )


def export_reduced_csv(spark: SparkSession, folder: str, keep: int = 200) -> DataFrame:
    """Publish route B's scores as CSV (path, label, then ``pc0`` ... one
    column per component) and read the published file back."""
    reduced = reduce_features(spark, folder, keep=keep)
    target = job_folder(spark, "scores-csv")
    export_csv(reduced, f"pca{keep}", target)
    return read_wide_csv(spark, target)


def update_saved_pca(spark: SparkSession, folder: str, target: str | None = None, k: int = 200) -> DataFrame:
    """The principal axes after each extraction run: ``(run, component, images, eigenvalue, ratio, loadings)``.

    Runs are the UTC days of extraction, applied oldest first.  Each reads only the rows that it adds and those that
    they replace, and its state is kept below ``target``.  Runs found there are not applied again.
    """
    target = target or job_folder(spark, "pca-states")
    valid = valid_features(features_table(spark, folder)).withColumn("run", F.to_date(F.to_utc_timestamp("extracted_at", F.current_timezone())))
    # The latest extraction of each path and run, and the run that replaces it.
    times = valid.groupBy("path", "run").agg(F.max("extracted_at").alias("extracted_at"))
    times = stable(times.withColumn("replaced", F.lead("run").over(Window.partitionBy("path").orderBy("run"))))
    axes, state = [], None
    for (run,) in times.select("run").distinct().orderBy("run").collect():
        saved = PCAState.load(spark, f"{target}/run={run}")
        if saved is None:
            added, removed = (_extractions(valid, times.where(F.col(when) == F.lit(run))) for when in ("run", "replaced"))
            saved = PCAState.of(added) if state is None else state.updated(added, removed)
            saved.save(spark, f"{target}/run={run}")
        state = saved
        if state.rows > 1 and (fit := state.fit()).total_variance > 0:
            table = fit.head(fit.live_axes(k)).axes_frame(spark)
            axes.append(
                table.select(
                    F.lit(run).alias("run"),
                    "component",
                    F.lit(state.rows).cast("long").alias("images"),
                    "eigenvalue",
                    (F.col("eigenvalue") / F.lit(fit.total_variance)).alias("ratio"),
                    "loadings",
                )
            )
    if not axes:
        return spark.createDataFrame([], "run date, component int, images long, eigenvalue double, ratio double, loadings array<double>")
    return reduce(DataFrame.unionByName, axes)


def _extractions(features: DataFrame, times: DataFrame) -> DataFrame:
    """The features of the extractions listed in ``times``, copies once."""
    found = features.select("path", "extracted_at", "features").join(times.select("path", "extracted_at"), ["path", "extracted_at"], "left_semi")
    return stable(found.dropDuplicates(["path", "extracted_at"]))


def choose_components(spark: SparkSession, folder: str) -> DataFrame:
    """Which principal components hold more variance than chance: ``(component, eigenvalue, noise, keep)``.

    ``noise`` is the eigenvalue to expect at the same rank once the values of every feature are shuffled
    over the images.  All components before the first that does not exceed it are kept.
    """
    fit = pca_fit(_clean(spark, folder))
    noise = chance_eigenvalues(fit.axes**2 @ fit.eigenvalues, fit.rows)
    most = min(fit.width, fit.rows - 1)
    above = np.logical_and.accumulate(fit.eigenvalues[:most] > noise[:most])
    rows = zip(range(1, most + 1), fit.eigenvalues.tolist(), noise.tolist(), above.tolist())
    return spark.createDataFrame(list(rows), "component int, eigenvalue double, noise double, keep boolean")
