"""Language, quality, licence and benchmark operators, and the pipeline."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lensfold.llm import language_id, quality
from lensfold.llm.decontamination import find_benchmark_items
from lensfold.llm.jobs import document_languages, document_quality
from lensfold.llm.known_licenses import ISC, MIT, NAMES, full_text, known_texts
from lensfold.llm.licenses import match_licenses, scan_licenses


def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_licenses_in_other_clothes(spark):
    known = spark.createDataFrame(known_texts(), "license_id string, text string")
    dressed = "Copyright (c) 2020 Someone\n\n" + MIT.upper().replace("\n", "\r\n  ").replace("SUBLICENSE", "sub-license")
    rows = [(1, dressed), (2, ISC + " more"), (3, None), (4, ""), (5, "Some text.\n* Released under the MIT Licence!\nEnd"), (6, ISC), (6, ISC)]
    whole = match_licenses(docs(spark, rows).withColumn("license_id", F.lit("clash")), known).collect()
    assert sorted((r["doc_id"], r["license_id"]) for r in whole) == [(1, "MIT"), (6, "ISC"), (6, "ISC")]
    found = {(r["doc_id"], r["line"], r["license_id"]) for r in scan_licenses(docs(spark, rows), known).collect()}
    assert found >= {(5, 1, "MIT"), (1, None, "MIT"), (6, None, "ISC")} and not {2, 3, 4} & {i for i, _, _ in found}
    assert scan_licenses(docs(spark, []), known).count() == 0


def test_full_texts_of_all_licenses_at_any_width(spark):
    known = spark.createDataFrame(known_texts(), "license_id string, text string")
    texts = {license_id: full_text(license_id) for license_id in NAMES}
    rows = [(n, text) for n, text in enumerate(texts.values())]
    # Every word on a line of its own, except in lines with a copyright statement.
    rows += [(100 + n, re.sub(r"(?m)^(?!.*Copyright [\[(]).*$", lambda m: m[0].replace(" ", "\n"), text)) for n, text in rows]
    found = sorted((r["doc_id"], r["license_id"]) for r in match_licenses(docs(spark, rows), known).collect())
    assert found == [(at + n, license_id) for at in (0, 100) for n, license_id in enumerate(texts)]


def test_only_the_copyright_statement_is_ignored(spark):
    known = spark.createDataFrame(known_texts(), "license_id string, text string")
    # Holders made up for the test.
    texts = [
        "Copyright 2020 Foo. Licensed under the MIT License.",
        "© 2020 J. Smith and others. All rights reserved.\nReleased under the MIT License",
        "Copyright Foo Inc. and contributors\n" + MIT.replace("COPYRIGHT HOLDERS", "\nCOPYRIGHT HOLDERS"),
        "Copyright 2020 Foo. Some other terms apply.\n" + MIT,
    ]
    found = match_licenses(docs(spark, list(enumerate(texts))), known).collect()
    assert sorted((r["doc_id"], r["license_id"]) for r in found) == [(0, "MIT"), (1, "MIT"), (2, "MIT")]


def test_languages_held_out(spark, sf):
    truth = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, sf).where("held_out").join(truth, "doc_id")
    right, n = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right / n > 0.97


def test_languages_of_odd_texts(spark):
    rows = [("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "fr"), ("words", None)]
    train = spark.createDataFrame(rows, "text string, lang string")
    model = language_id.train(train)
    asked = docs(spark, [(1, None), (2, ""), (3, "12 + 3!"), (4, "The DOG"), (5, "die katze " * 200_000), (6, "漢字")])
    found = {r["doc_id"]: r["l"] for r in asked.select("doc_id", language_id.identify_language(asked, model).alias("l")).collect()}
    assert [found[i]["lang"] for i in range(1, 6)] == ["und", "und", "und", "en", "de"]
    assert found[6]["lang"] in ("en", "de") and all(0 <= r["score"] <= 1 for r in found.values())
    nothing = language_id.train(train.limit(0))
    assert asked.select(language_id.identify_language(asked, nothing)["lang"].alias("l")).distinct().collect()[0]["l"] == "und"


def test_codewords_are_far_apart():
    for n in (2, 4, 6, 20):
        code = language_id.codewords(n)
        apart = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
        assert min(apart) >= max(1, code.shape[1] // 5)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_quality_agrees_with_labels(spark, data_dir, size):
    sf = os.path.join(data_dir, size)
    labels = spark.read.parquet(f"{sf}/labels.parquet").select("doc_id", "quality")
    counts = document_quality(spark, sf).join(labels, "doc_id").groupBy("quality", "kept").count().collect()
    n = {(r["quality"], r["kept"]): r["count"] for r in counts}
    assert n[(0, False)] > 0.8 * (n[(0, False)] + n.get((0, True), 0))
    assert n[(1, True)] > 0.97 * (n[(1, True)] + n.get((1, False), 0))


def kneser_ney(texts, order):
    """Probability of a byte after others by a modified Kneser-Ney model of ``texts``, counted in plain dictionaries."""
    padded = [bytes(order - 1) + text.encode() for text in texts]
    counts = {order: Counter(t[i : i + order] for t in padded for i in range(len(t) - order + 1))}
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(run[1:] for run in counts[size + 1])
    steps = {}
    for size, own in counts.items():
        n = Counter(own.values())
        y = n[1] / (n[1] + 2 * n[2]) if n[1] else 0.5
        raw = [k - (k + 1) * y * n[k + 1] / n[k] if n[k] else k * 0.5 for k in (1, 2, 3)]
        steps[size] = [min(max(step, 0.05 * k), 0.95 * k) for k, step in enumerate(raw, 1)]

    def probability(run):
        if not run:
            return 1 / 256
        own = {r: n for r, n in counts[len(run)].items() if r[:-1] == run[:-1]}
        total = sum(own.values())
        if not total:
            return probability(run[1:])
        discount = {r: steps[len(run)][min(n, 3) - 1] for r, n in own.items()}
        share = own.get(run, 0) - discount.get(run, 0)
        return (share + sum(discount.values()) * probability(run[1:])) / total

    return probability


@pytest.mark.parametrize("common_runs", [0, 20, quality.COMMON_RUNS])
def test_perplexity_equals_plain_counting(spark, common_runs):
    learned = ["abab abc abba cab", "bac", "cab é cab", "aaaaaaa"]
    asked = ["abba", "x", "é!é", "cab " * 30]
    probability = kneser_ney(learned, quality.ORDER)
    assert sum(probability(b" cab" + bytes([last])) for last in range(256)) == pytest.approx(1)
    rows = [(n, text, text in learned) for n, text in enumerate([*learned, *asked, *asked[:1], None, ""])]
    texts = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    found = quality.perplexities(texts, quality.train(quality.count_runs(texts)), common_runs).collect()
    assert len(found) == len(rows)
    for row in found:
        text = rows[row["doc_id"]][1]
        if not text:
            assert row["perplexity"] is None
            continue
        octets = bytes(quality.ORDER - 1) + text.encode()
        logs = [np.log(probability(octets[i : i + quality.ORDER])) for i in range(len(text.encode()))]
        assert row["perplexity"] == pytest.approx(np.exp(-np.mean(logs)))


def test_long_texts_are_read_in_parts(monkeypatch):
    text = "some wörds " * 50
    whole = np.concatenate(list(quality.runs(text)))
    monkeypatch.setattr(quality, "BYTES_AT_ONCE", 7)
    assert len(whole) == len(text.encode()) and (np.concatenate(list(quality.runs(text))) == whole).all()


def test_quality_of_odd_rows(spark):
    rows = [(1, "plain words here", "en"), (2, "plain words there", None), (3, None, "en"), (4, "", "fr"), (5, "#%&", "en"), (5, "#%&", "en")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = docs(spark, [(1, None), (2, None), (2, None)])
    found = [(r["doc_id"], r["kept"]) for r in quality.rate_quality(table, trusted).collect()]
    assert sorted(found) == [(1, True), (2, True), (3, False), (4, False), (5, False), (5, False)]
    unjudged = {r["doc_id"]: r["kept"] for r in quality.rate_quality(table, trusted.limit(0)).collect()}
    assert unjudged == {1: True, 2: True, 3: False, 4: False, 5: True}


@pytest.fixture(scope="module")
def item_words():
    return [f"w{n}" for n in random.Random(5).sample(range(10_000), 60)]


def test_benchmark_items(spark, item_words):
    item, edited = " ".join(item_words), " ".join([*item_words[:-3], "x", "y", "z"])
    half = " ".join(item_words[:30])
    own = " ".join(f"own{n}" for n in range(500))
    rows = [(1, f"{own} {item.upper()}. {own}"), (2, f"{own} {edited}"), (3, f"{half} {own}"), (4, own), (5, None), (6, ""), (7, item), (7, item), (None, item)]
    benchmark = spark.createDataFrame([(10, item), (11, "too short"), (12, None), (10, item)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in find_benchmark_items(docs(spark, rows), benchmark).collect()}
    assert set(found) == {(1, 10), (2, 10), (7, 10)}
    assert found[1, 10]["similarity"] == 1 and found[1, 10]["first_word"] == 500 and found[1, 10]["n_words"] == 60
    assert found[2, 10]["similarity"] == pytest.approx(53 / 59)
    assert find_benchmark_items(docs(spark, []), benchmark).count() == 0
    assert find_benchmark_items(docs(spark, rows), benchmark.limit(0)).count() == 0


def test_edited_item_between_two_line_ups(spark, item_words):
    edited = ["x", *item_words[1:30], "new", "words", *item_words[30:-1], "y"]
    text = " ".join(["before"] * 20 + edited + ["after"] * 20)
    benchmark = spark.createDataFrame([(10, " ".join(item_words))], "item_id long, text string")
    words, size = text.split(), len(item_words)

    def shingles(words):
        return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    item = shingles(item_words)
    windows = [shingles(words[i : i + size]) for i in range(len(words) - size + 1)]
    best = max((w & item).total() / (w | item).total() for w in windows)
    at_line_ups = max((windows[i] & item).total() / (windows[i] | item).total() for i in (20, 22))
    threshold = (best + at_line_ups) / 2
    assert at_line_ups < threshold < best
    found = find_benchmark_items(docs(spark, [(1, text)]), benchmark, similarity=threshold).collect()
    assert [(r["first_word"], r["similarity"]) for r in found] == [(21, pytest.approx(best))]


def test_items_that_share_an_identifier_or_have_none(spark, item_words):
    one, two, three = (" ".join(f"{word}{n}" for word in item_words) for n in "abc")
    benchmark = spark.createDataFrame([(10, one), (10, two), (None, three), (11, one)], "item_id long, text string")
    found = find_benchmark_items(docs(spark, [(1, one), (2, two), (3, three)]), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["similarity"]) for r in found} == {(1, 10, 1), (1, 11, 1), (2, 10, 1), (3, None, 1)}


def test_documents_without_any_language_label_stay(spark, sf):
    rows = docs(spark, [(1, "Some words"), (2, "漢字"), (3, "12 + 3!"), (4, ""), (5, None)]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, rows, sf)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2]


def test_pipeline(spark, sf):
    documents = spark.read.parquet(f"{sf}/documents.parquet")
    at = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, at, sf)
        assert kept.columns == documents.columns, name
        at = kept
    packed = corpus_pipeline.run(spark, sf)
    assert packed.select("doc_id").distinct().count() == at.count() > 0.85 * documents.count()
    assert os.environ["TOKENIZER_DIR"]
