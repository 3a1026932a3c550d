"""Learned scores on held-out documents, rule statistics against plain Python, licences."""

from __future__ import annotations

import random
import re
from collections import Counter
from importlib import metadata

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from caremart.llm import isolation_rules, license_lookup, quality_model, toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: every fourth is full of symbols, every fifth holds an insult of the test's own."""
    random.seed(9)
    rows = []
    for k in range(600):
        words = [random.choice("stone river cloud tree road house window light".split()) for _ in range(40)]
        words = [w + str(random.randint(0, 99)) for w in words]
        if k % 4 == 0:
            words = [w + random.choice(["###", "$$$", "%%"]) for w in words]
        if k % 5 == 0:
            words[random.randrange(40)] = random.choice(["blorp", "snarkle"])
        rows.append((k, " ".join(words), int(k % 4 != 0), int(k % 5 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int").cache()


def test_scores_separate_held_out_documents(spark, labelled):
    docs, learn = labelled.select("doc_id", "text"), labelled.filter("doc_id < 400")
    model = quality_model.fit_quality(docs, learn.select("doc_id", "quality"))
    examples = toxicity.fit_examples(spark, docs, learn.select("doc_id", "toxic"))
    for label, scored in (("quality", quality_model.score_quality(docs, model)), ("toxic", toxicity.score_toxicity(docs, examples))):
        held_out = scored.join(labelled.drop("text"), "doc_id").filter("doc_id >= 400")
        right = held_out.agg(F.avg(((F.col("score") >= 0.5) == (F.col(label) == 1)).cast("int"))).first()[0]
        assert right > 0.95, label


def test_search_in_blocks_is_exact():
    random = np.random.default_rng(3)
    dense = random.random((700, 40)) * (random.random((700, 40)) < 0.1)
    dense = dense[dense.any(1)]
    dense[100:300] = dense[100]  # ties, over several blocks
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    vectors = [(np.flatnonzero(row), row[row > 0]) for row in dense]
    examples = toxicity.Examples(np.arange(40), np.ones(40), np.arange(len(dense)), np.zeros(len(dense)))
    examples.index(vectors)
    cosines = (dense @ dense.T).round(9)
    for own, (rows, scores) in zip(cosines, examples.nearest(vectors, 10), strict=True):
        expected = [k for k in np.lexsort((np.arange(len(own)), -own))[:10] if own[k] > 0]
        assert rows.tolist() == expected
        assert np.allclose(scores, own[expected])


def test_forest_finds_rows_that_are_odd_only_in_their_combination():
    random = np.random.default_rng(1)
    good = np.arange(3000) % 10 != 0
    one = random.random(3000)
    other = np.where(good, one, (one + 0.5) % 1) + random.normal(0, 0.02, 3000)  # each column alone looks alike
    rows, learn = np.stack([one, other], 1), np.arange(3000) < 2000
    forest = isolation_rules.grow(rows[learn & good], np.ptp(rows, axis=0))
    lengths = forest.path_lengths(rows)
    forest.threshold = isolation_rules.calibrate(lengths[learn], good[learn].astype(float))
    accepted = forest.accepts(lengths)[~learn]
    assert accepted[good[~learn]].mean() > 0.99 and accepted[~good[~learn]].mean() < 0.05


def test_path_lengths_count_splits():
    nodes = 2 ** (isolation_rules.DEPTH + 1)
    tree = isolation_rules.Tree(np.zeros(nodes, np.int64), np.full(nodes, np.nan), np.zeros(nodes))
    tree.value[[0, 2]], tree.column[2] = [1.0, 5.0], 1
    tree.length[[1, 5, 6]] = [1.0, 2.0, 3.5]
    assert tree.path_lengths(np.array([[0.0, 9.0], [1.0, 4.0], [2.0, 5.0]])).tolist() == [1.0, 2.0, 3.5]


def test_rules(spark, labelled, odd_docs, no_docs):
    forest = isolation_rules.fit_rules(labelled.select("doc_id", "text"), labelled.select("doc_id", "quality"))
    kept = isolation_rules.apply_rules(labelled, forest).groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    shares = {r[0]: r[1] for r in kept}
    assert shares[1] > 0.97 and shares[0] < 0.1
    for r in isolation_rules.apply_rules(odd_docs, forest, ["doc_id", "text", "kept"]).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        again = {i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        lines = [line for line in (r.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", r.text or "")), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words))
    assert isolation_rules.apply_rules(no_docs, forest).count() == 0


def test_rules_learn_from_every_labelled_document(spark):
    """Made-up documents: those full of symbols are the last of many by their hashed ids."""
    place = F.row_number().over(Window.orderBy(F.xxhash64("id"), "id"))
    rows = spark.range(24_000).filter("id % 997 != 0").select(F.col("id").alias("doc_id"), ((place <= 20_000) | (place % 2 == 0)).cast("int").alias("quality"))
    end = F.when(F.col("quality") == 1, "").otherwise("###")
    words = F.transform(F.sequence(F.lit(1), F.lit(12)), lambda k: F.concat(F.lit("word"), F.col("doc_id") * k % 997, end))
    docs = rows.withColumn("text", F.array_join(words, " ")).cache()
    forest = isolation_rules.fit_rules(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    kept = isolation_rules.apply_rules(docs, forest).groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    shares = {r[0]: r[1] for r in kept}
    assert shares[1] > 0.99 and shares[0] < 0.01


def test_thresholds_of_a_table_are_those_of_its_rows(spark):
    random = np.random.default_rng(5)
    labels = (random.random(2000) < 0.8).astype(int)
    lengths = np.round(random.normal(10 + 4 * labels[:, None], 1, (2000, 3)) * 4) / 4
    table = spark.createDataFrame([(int(g), own) for g, own in zip(labels, lengths.tolist(), strict=True)], "label long, lengths array<double>")
    expected = isolation_rules.calibrate(lengths, labels)
    assert (expected > 0).any() and isolation_rules.calibrate_apart(table, 3).tolist() == expected.tolist()


def test_setting_more_thresholds_does_not_count_all_rows_again(spark, monkeypatch):
    """Every tenth row is bad, and odd in one of six path lengths, so each of them needs a threshold."""
    rows = [(int(k % 10 != 0), [5.0 if k % 10 == 0 and k // 10 % 6 == g else 10.0 for g in range(6)]) for k in range(1200)]
    table = spark.createDataFrame(rows, "label long, lengths array<double>")
    counted, explode = spark.sparkContext.accumulator(0), F.posexplode

    def seen(lengths):
        counted.add(1)
        return lengths

    monkeypatch.setattr(F, "posexplode", lambda column: explode(F.udf(seen, "array<double>")(column)))
    assert isolation_rules.calibrate_apart(table, 6).tolist() == [7.5] * 6
    assert len(rows) <= counted.value <= 2 * len(rows)


def test_odd_documents_are_scored(spark, labelled, odd_docs, no_docs):
    model = quality_model.fit_quality(no_docs, labelled.select("doc_id", "quality"))
    assert {r.score for r in quality_model.score_quality(odd_docs, model).collect()} == {0.5}
    examples = toxicity.fit_examples(spark, no_docs, labelled.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(odd_docs, examples)
    assert scored.count() == odd_docs.count() and scored.filter("score BETWEEN 0 AND 1").count() == odd_docs.count()


def test_licenses(spark, odd_docs):
    known = license_lookup.known_licenses(spark)
    mit = known.filter("license_id = 'MIT' AND length(text) > 200").first().text
    rows = [
        (1, "Copyright (c) 2020 A. Person\n\n" + mit.upper().replace(",", " ;")), (2, "Some text.\nreleased under the mit licence"),
        (3, "The MIT License is mentioned here."), (4, None), (5, ""),
    ]
    found = license_lookup.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known)
    assert {r.doc_id: r.licenses for r in found.collect()} == {1: ["MIT"], 2: ["MIT"], 3: [], 4: [], 5: []}
    assert license_lookup.find_licenses(odd_docs, known).count() == odd_docs.count()


def test_licenses_of_installed_packages(spark):
    """Licence files as packages ship them, with their titles, and a notice over several lines."""
    files = {("pytest", "LICENSE"): "MIT", ("packaging", "LICENSE.APACHE"): "Apache-2.0", ("packaging", "LICENSE.BSD"): "BSD-2-Clause"}
    rows, expected = [], {}
    for k, ((package, name), license_id) in enumerate(files.items()):
        path = next(f for f in metadata.files(package) if f.name == name)
        rows.append((k, path.read_text(encoding="utf-8")))
        expected[k] = [license_id]
    header = (
        "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n#\nimport os\n"
    )
    rows += [(10, header), (11, 'x\n   Licensed under the Apache License, Version 2.0 (the "License");\n   you may not')]
    expected |= {10: ["GPL-3.0"], 11: ["Apache-2.0"]}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = license_lookup.find_licenses(docs, license_lookup.known_licenses(spark))
    assert {r.doc_id: r.licenses for r in found.collect()} == expected
