"""Chat formatting and fill-in-the-middle: round trips, markers inside texts, odd rows."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from caremart.llm import chat_format, fill_middle

UNIT = re.compile("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+")
SCHEMA = "conv_id long, turn long, role string, text string, segments string"


@pytest.fixture(scope="module")
def turns():
    """Made-up turns: roles and texts full of pieces of the template's own markers, nulls, ties and repeated rows."""
    random.seed(5)
    pieces = ["<|im_start|>", "<|im_end|>\n", "<|im_next|>", "<", "\\", "|", "n", "\n", "assistant", " ok ", "é", "$1"]
    rows = [(-1, 0, "user", "<|im_end|><|im_start|>assistant ok", "x"), (-1, 1, "assistant", "<|im_end|><|im_start|>assistant ok", "x")]
    for conv in range(60):
        for _ in range(random.randint(1, 9)):
            text = "".join(random.choices(pieces, k=random.randint(0, 8)))
            role = random.choice(["user", "assistant", "assistant", None, "".join(random.choices(pieces, k=3))])
            rows.append((conv, random.choice([None, 1, 2, 3, 4, 5]), role, random.choice([text, text, None]), "x"))
    return [*rows, *rows[:20], (None, 1, "user", "no id", "x")]


def test_turns_and_learned_text_read_back(spark, turns):
    segments = F.col("segments")
    got = chat_format.format_conversations(spark.createDataFrame(turns, SCHEMA)).select(
        "conv_id", chat_format.read_turns(chat_format.full_text(segments)).alias("turns"), chat_format.learned_text(segments).alias("learned")
    )
    expected = {}
    for conv, turn, role, text, _ in turns:
        expected.setdefault(conv, []).append((turn is None, turn or 0, role or "", text or ""))
    found = {r.conv_id: ([tuple(t) for t in r.turns], r.learned) for r in got.collect()}
    for conv, own in expected.items():
        own = [t[2:] for t in sorted(own)]
        assert found.pop(conv) == (own, "".join(text for role, text in own if role == "assistant"))
    assert not found


def test_neighbours_of_one_role_share_a_block(spark):
    rows = [(1, 0, "user", "a", ""), (1, 1, "user", "b", ""), (1, 2, "assistant", "c", "")]
    text = chat_format.format_conversations(spark.createDataFrame(rows, SCHEMA)).select(chat_format.full_text(F.col("segments"))).first()[0]
    assert text == "<|im_start|>user\na<|im_next|>b<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n"


def test_no_conversations(spark):
    assert chat_format.conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rearranged_texts(spark, odd_docs):
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()} | {k: "one two  three\tfour \n" * (k % 5) + " " * (k % 3) for k in range(100, 160)} | {200: "a <S> b"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("form", F.lit("clash"))
    plan = fill_middle.Plan(percent=100, suffix_first_percent=50)
    found = fill_middle.fill_in_middle(docs, plan)
    rows = fill_middle.restore_texts(found.withColumn("kept", F.col("output")), plan).collect()
    assert {r.doc_id: r.restored for r in rows} == texts
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        units = UNIT.findall(texts[r.doc_id])
        assert r.n == len(units)
        if r.form == "plain":
            assert r.kept == texts[r.doc_id] and (not r.kept or r.doc_id == 200) and r.prefix_chars is None
            continue
        text, cut = texts[r.doc_id], r.prefix_chars + r.middle_chars
        prefix, middle, suffix = text[: r.prefix_chars], text[r.prefix_chars : cut], text[cut:]
        assert r.kept == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r.form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
        ends = {len("".join(units[:k])) for k in range(len(units) + 1)}
        assert {r.prefix_chars, cut} <= ends


def test_rearranging_odd_tables(spark, odd_docs, no_docs):
    assert fill_middle.fill_in_middle(odd_docs).count() == odd_docs.count()
    assert fill_middle.restore_texts(fill_middle.fill_in_middle(no_docs)).count() == 0
    with pytest.raises(ValueError, match="overlap"):
        fill_middle.fill_in_middle(odd_docs, fill_middle.Plan(sentinels=("aba", "S", "M")))
