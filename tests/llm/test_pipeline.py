"""Each stage of the corpus pipeline on made-up documents with clashing column names and replacement characters."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline
import pytest

WORDS = "stone river cloud tree road house window light garden letter winter bread".split()
SCHEMA = "doc_id long, text string, n_chars long, score string, kept string, n_words string, _runs string"


def _text(k, size=60):
    choice = random.Random(k)
    return " ".join(f"{choice.choice(WORDS)}{choice.randint(0, 99)}" for _ in range(size)) + "."


@pytest.fixture(scope="module")
def folder(spark):
    """Every fourth document is full of symbols and labelled bad."""
    path = tempfile.mkdtemp(prefix="pipeline-")
    rows = [(k, _text(k) if k % 4 else _text(k).replace(" ", " ### $$$ ")) for k in range(400)]
    spark.createDataFrame([(k, t, len(t), "a", "b", "c", "d") for k, t in rows], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, int(k % 4 > 0), 0) for k, _ in rows], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def _docs(spark, texts):
    return spark.createDataFrame([(k, t, len(t or ""), "a", "b", "c", "d") for k, t in texts], SCHEMA)


@pytest.mark.parametrize("stage", [corpus_pipeline.keep_good_quality, corpus_pipeline.keep_regular])
def test_filters_keep_good_documents_unchanged(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    rows = {r.doc_id: r for r in kept.collect()}
    assert len([k for k in rows if k % 4]) >= 295 and len([k for k in rows if k % 4 == 0]) <= 5
    assert all((r.score, r.kept, r.n_words) == ("a", "b", "c") and r.text == _text(k) for k, r in rows.items() if k % 4)


def test_one_of_each_group_stays(spark):
    near = _text(1, 200).replace("0 ", "changed ", 1)
    docs = _docs(spark, [(1, _text(1, 200)), (2, _text(1, 200)), (3, near), (4, _text(4)), (5, None), (None, "no id")])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 4, 5, None}


def test_repeated_passages_go_and_other_characters_stay(spark):
    shared = "é" + _text(9, 60) + "è"
    docs = _docs(spark, [(1, f"own � start ê{shared}ë end �"), (2, f"other î{shared}ï"), (3, "� short"), (4, None), (5, _text(5) * 2)])
    rows = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    # ë and ï begin with the same byte, so the passage reaches into them, and they go whole.
    assert rows[1].text == "own � start ê end �"
    assert rows[1].n_chars == len(rows[1].text) and rows[1]["_runs"] == "d"
    assert rows[3].text == "� short" and rows[4].text is None
    assert 5 not in rows


def test_all_stages(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert packed.filter("offset + length > 2048").count() == 0
    assert packed.select("doc_id").distinct().count() >= 290
