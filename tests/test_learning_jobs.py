"""Clustering and class prediction over principal component scores."""

import pytest

from lensfold.jobs import learning as jobs


@pytest.fixture(scope="module")
def sf01(data_dir):
    return f"{data_dir}/sf0.1"


def test_classifier_held_out_accuracy(spark, sf01):
    report = jobs.label_classifier_train(spark, sf01).toPandas()
    assert len(report) > 0
    assert report["correct"].sum() / report["support"].sum() >= 0.8
    assert (report["correct"] <= report["support"]).all()


def test_predictions_cover_every_clean_row(spark, sf01):
    from lensfold.jobs.features import clean_features

    pred = jobs.label_classifier_predict(spark, sf01).toPandas()
    assert len(pred) == clean_features(spark, sf01).count() == pred["path"].nunique()
    assert pred["predicted"].notna().all()
    assert ((pred["probability"] > 0) & (pred["probability"] <= 1)).all()


def test_no_learnable_class_gives_empty_report(spark, sf):
    assert jobs.label_classifier_train(spark, sf).count() == 0


def test_kmeans_clusters(spark, sf):
    out = jobs.kmeans_clusters(spark, sf, k=4).toPandas()
    from lensfold.jobs.features import clean_features

    assert len(out) == clean_features(spark, sf).count()
    assert set(out["cluster"]) <= {0, 1, 2, 3}
    assert (out["distance"] >= 0).all()
