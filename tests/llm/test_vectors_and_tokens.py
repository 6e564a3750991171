"""Periodic runs, whitening of embeddings and byte-pair encoding."""

import hashlib
import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lensfold.llm.bpe import Vocabulary, decode_ids, encode_texts
from lensfold.llm.jobs import token_ids, tokenizer_file, whitened_embeddings
from lensfold.llm.runs import find_runs, text_runs
from lensfold.llm.whitening import whiten


def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def plain_runs(words, min_length, min_exponent):
    """Every period on its own: maximal stretches that agree with themselves one period later."""
    found = []
    for period in range(1, len(words) // min_exponent + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            smaller = any(words[at : end + period - p] == words[at + p : end + period] for p in range(1, period))
            if end > at and length >= max(min_length, min_exponent * period) and not smaller:
                found.append((at, length, period))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_plain_search():
    rng = random.Random(3)
    seen = 0
    for _ in range(800):
        words = []
        while len(words) < rng.choice([0, 3, 20, 60]):  # made up: phrases of few words, some repeated
            phrase = [b"%d" % rng.randrange(rng.choice([1, 2, 5])) for _ in range(rng.randrange(1, 5))]
            words += phrase * rng.choice([1, 1, 2, 5, 8])
        for limits in ((6, 4), (2, 2), (5, 3)):
            expected = plain_runs(words, *limits)
            assert list(map(tuple, text_runs(words, *limits).tolist())) == expected
            seen += len(expected)
    assert seen > 1000


def test_runs_of_odd_documents(spark):
    phrase = "buy now, only today "
    rows = [(1, f"Dear all \n {phrase * 5} and bye"), (2, None), (3, ""), (4, " \t\n"), (5, "no run here at all"), (6, "no " * 6), (6, "no " * 6)]
    rows += [(None, "a b " * 7), (7, "x y z " * 100_000)]
    found = find_runs(docs(spark, rows).withColumn("runs", F.lit("clash"))).collect()
    runs = sorted((row["doc_id"] or 0, [tuple(run) for run in row["runs"]], row["collapsed"]) for row in found)
    assert runs == [
        (0, [(0, 7, 1)], "a b"),
        (1, [(2, 20, 4)], "Dear all buy now, only today and bye"),
        (2, [], ""),
        (3, [], ""),
        (4, [], ""),
        (5, [], "no run here at all"),
        (6, [(0, 6, 1)], "no"),
        (6, [(0, 6, 1)], "no"),
        (7, [(0, 300_000, 3)], "x y z"),
    ]
    assert find_runs(docs(spark, [])).count() == 0


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string")


def test_whitened_embeddings_equal_plain_covariance(spark, sf):
    found = whitened_embeddings(spark, sf).toPandas()
    table = spark.read.parquet(f"{sf}/embeddings.parquet").toPandas()
    x = np.floor(np.stack(table["embedding"]).astype(np.float64) * 1024)
    centred = x - x.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(x))
    scores = found.pivot(index="vec_id", columns="component", values="whitened").loc[table["vec_id"]].to_numpy()
    expected = centred @ axes[:, :-9:-1] / np.sqrt(variances[:-9:-1])
    np.testing.assert_allclose(np.abs(scores), np.abs(expected), atol=1e-8)
    shares = found.groupby("component")["explained"].first().to_numpy()
    np.testing.assert_allclose(shares, variances[:-9:-1] / variances.sum(), rtol=1e-10)
    whole = x.astype(int) * len(x) - x.astype(int).sum(axis=0)
    first = found[found["component"] == 1].set_index("vec_id")["deviation"].loc[table["vec_id"]]
    assert first.tolist() == (whole**2).sum(axis=1).tolist()
    assert found["identity_error"].nunique() == 1 and found["identity_error"].iloc[0] < 1e-9


def test_whitening_of_odd_rows(spark):
    good = [(1, [1.0, 5.0, 0.0], "a"), (1, [1.0, 5.0, 0.0], "a"), (None, [4.0, 5.0, 2.0], None), (3, [-9.0, 5.0, 7.0], "b")]
    bad = [(4, None, "c"), (5, [], "c"), (6, [1.0, None, 2.0], "c"), (7, [1.0, float("nan"), 2.0], "c"), (8, [1.0, float("inf"), 2.0], "c")]
    found = whiten(vectors(spark, good + bad), "embedding", "vec_id").collect()
    # One of the three dimensions never varies, so there are two components.
    assert sorted((row["vec_id"] or 0, row["component"], row["n"]) for row in found) == [
        (0, 1, 4), (0, 2, 4), (1, 1, 4), (1, 1, 4), (1, 2, 4), (1, 2, 4), (3, 1, 4), (3, 2, 4),
    ]
    assert sum(row["explained"] for row in found) == pytest.approx(4)
    for rows in ([], bad, good[:1], good[:2]):
        assert whiten(vectors(spark, rows), "embedding", "vec_id").count() == 0
    with pytest.raises(Exception, match="differ in width"):
        whiten(vectors(spark, [*good, (9, [1.0], "d")]), "embedding", "vec_id").count()


def test_whitening_is_exact_far_from_zero(spark):
    """Large entries with small differences, whose squares pass 64 bits."""
    rng = np.random.default_rng(5)
    small = rng.integers(-20, 20, (50, 3))
    near = spark.createDataFrame([(n, row.tolist()) for n, row in enumerate(small / 1024)], "vec_id long, embedding array<double>")
    far = near.withColumn("embedding", F.transform("embedding", lambda c: c + 2.0**40))
    results = [whiten(df, "embedding", "vec_id").orderBy("vec_id", "component").toPandas() for df in (near, far)]
    assert results[0]["deviation"].tolist() == results[1]["deviation"].tolist()
    np.testing.assert_allclose(results[0]["whitened"], results[1]["whitened"], atol=1e-12)


def test_token_ids_equal_the_tokenizers_library(spark, sf):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    found = {row["doc_id"]: row for row in token_ids(spark, sf).collect()}
    table = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text").collect()
    assert len(found) == len(table)
    for doc_id, text in table:
        ids = library.encode(text or "", add_special_tokens=False).ids
        row = found[doc_id]
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_encoding_of_odd_texts(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = tokenizer_file("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rng = random.Random(1)
    parts = ["a", " ", "  ", "\n", "aa", "é", "'s", "the", "<|endoftext|>", "1", "23", "…", "\x1c", "\x00", "x" * 40, "漢字", "😀", "�"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(500)] + [None, "", "na " * 300_000, "y" * 100_000]
    rows = [*enumerate(texts), (None, "no id"), (0, texts[0])]
    encoded = encode_texts(docs(spark, rows).withColumn("ids", F.lit("clash")), path)
    found = decode_ids(encoded, path).collect()
    assert len(found) == len(rows)
    for row in found:
        text = "no id" if row["doc_id"] is None else texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode(text, add_special_tokens=False).ids
        assert row["text"] == text
    assert decode_ids(encode_texts(docs(spark, []), path), path).count() == 0
    assert decode_ids(spark.createDataFrame([(1, None), (2, [])], encoded.schema), path).where("text = ''").count() == 2


def test_vocabulary_of_another_kind_is_refused(scratch_dir):
    path = os.path.join(scratch_dir, "words.json")
    with open(path, "w") as file:
        json.dump({"model": {"type": "WordLevel"}, "pre_tokenizer": None, "normalizer": None, "added_tokens": []}, file)
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        Vocabulary(path)
