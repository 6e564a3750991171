"""Property tests: path helpers agree with plain Python on arbitrary names."""

import fnmatch

import hypothesis.strategies as st
from hypothesis import HealthCheck, given, settings

from lensfold.functions.paths import file_name, glob_to_regex, label_from_path, parent_folder

# Characters seen in class folders, including a composed and a decomposed accent.
segment = st.lists(st.sampled_from(list("abAB _.+%=()") + ["\u00e9", "e\u0301"]), max_size=6).map("".join)
paths = st.lists(segment, min_size=1, max_size=5).map("/".join)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(paths, min_size=1, max_size=20))
def test_path_functions_match_python(spark, batch):
    df = spark.createDataFrame([(p,) for p in batch], "path string")
    got = df.select("path", label_from_path("path").alias("l"), file_name("path").alias("n"), parent_folder("path").alias("f")).collect()
    for r in got:
        parts = r["path"].split("/")
        assert r["l"] == (parts[-2] if len(parts) >= 2 else None)
        assert r["n"] == parts[-1]
        assert r["f"] == (r["path"].rsplit("/", 1)[0] if "/" in r["path"] else None)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(names=st.lists(segment, min_size=1, max_size=20), pattern=st.sampled_from(["*.jpg", "a*", "*b?", "[ab]*", "*.{jpg,png}"]))
def test_glob_matches_fnmatch(spark, names, pattern):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(df.name.rlike(glob_to_regex(pattern))).collect()]
    if "{" in pattern:
        alts = [pattern.replace("{jpg,png}", e) for e in ("jpg", "png")]
        want = [any(fnmatch.fnmatchcase(n, a) for a in alts) for n in names]
    else:
        want = [fnmatch.fnmatchcase(n, pattern) for n in names]
    assert got == want
