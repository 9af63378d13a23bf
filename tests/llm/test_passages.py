"""Repeated passages against a plain search of every run of words."""

import random

import pytest

from shiftlens.llm.substring_dedup import drop_repeated_passages


def plain(texts, length):
    first = {}
    for i, text in sorted(texts.items()):
        words = (text or "").encode().split()
        for at in range(len(words) - length + 1):
            first.setdefault(tuple(words[at : at + length]), i)
    for i, text in texts.items():
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - length + 1):
            if first[tuple(words[at : at + length])] < i:
                gone |= set(range(at, at + length))
        yield i, (len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode())


@pytest.mark.parametrize("length", [13, 6])
def test_repeated_passages(spark, tiny, length):
    rng = random.Random(3)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    whole = [t.split() for t in texts.values() if len(t.split()) > 60]
    for i in range(60):  # pieces of other texts, put together at any place and length
        texts[5000 + i] = " ".join(" ".join(w[(a := rng.randrange(40)) : a + rng.randrange(5, 30)]) for w in rng.sample(whole, 3))
    texts |= {9001: None, 9002: "", 9003: " \n", 9004: "word " * 3000, 9005: "WORD word" + " word" * 40, 9006: "a\x1cb " * 20}
    rows = [(i, t, "x") for i, t in texts.items()] + [(9004, texts[9004], "x"), (None, texts[9004], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, partner string").repartition(3)
    got = drop_repeated_passages(docs, length)
    assert got.columns == ["doc_id", "text", "partner", "passages", "n_words", "n_removed"]
    got = got.collect()
    assert len(got) == len(rows)
    assert [r.n_removed for r in got if r.doc_id is None] == [0]
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got if r.doc_id is not None} == dict(plain(texts, length))
    assert drop_repeated_passages(docs.limit(0)).count() == 0
