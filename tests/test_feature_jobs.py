"""Feature-table jobs agree with their SQL statements."""

import pytest

from lensfold.jobs import features as jobs
from tests.compare import assert_same, duckdb_frame

CASES = [
    ("dedupe_features", jobs.DEDUPE_FEATURES_SQL, ["path"]),
    ("validate_features", jobs.VALIDATE_FEATURES_SQL, ["path", "extracted_at"]),
    ("feature_table_shape", jobs.FEATURE_TABLE_SHAPE_SQL, None),
    ("feature_vectors", jobs.FEATURE_VECTORS_SQL, None),
    ("feature_head", jobs.FEATURE_HEAD_SQL, None),
    ("feature_widths", jobs.FEATURE_WIDTHS_SQL, None),
    ("feature_element", jobs.FEATURE_ELEMENT_SQL, None),
    ("project_feature_columns", jobs.PROJECT_FEATURE_COLUMNS_SQL, None),
    ("lookup_feature_row", jobs.LOOKUP_FEATURE_ROW_SQL, None),
    ("indexed_feature_view", jobs.INDEXED_FEATURE_VIEW_SQL, None),
    ("store_features_parquet", jobs.STORE_FEATURES_PARQUET_SQL, None),
    ("store_features_legacy_parquet", jobs.STORE_FEATURES_LEGACY_PARQUET_SQL, None),
    ("write_features_by_label", jobs.WRITE_FEATURES_BY_LABEL_SQL, ["path"]),
    ("class_centroids", jobs.CLASS_CENTROIDS_SQL, ["label"]),
    ("feature_component_stats", jobs.FEATURE_COMPONENT_STATS_SQL, ["position"]),
    ("outlier_images", jobs.OUTLIER_IMAGES_SQL, ["path"]),
    ("missing_features", jobs.MISSING_FEATURES_SQL, ["path"]),
    ("stale_features", jobs.STALE_FEATURES_SQL, ["path"]),
    ("orphan_features", jobs.ORPHAN_FEATURES_SQL, ["path"]),
    ("label_drift", jobs.LABEL_DRIFT_SQL, ["path", "extracted_at"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, name, sql, key, scale):
    folder = f"{data_dir}/{scale}"
    assert_same(getattr(jobs, name)(spark, folder), duckdb_frame(folder, sql), key=key, rel=1e-9, abs_=1e-9)
