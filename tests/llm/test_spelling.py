"""Spelling variants against plain edit distances of all pairs."""

import random
import re
from collections import Counter

import pytest

from shiftlens.llm.spelling import group_spellings, letter_runs, near_words


def variants(word):
    """Everything one edit away that a word list can hold, with a dot for any letter."""
    yield from (word[:i] + word[i + 1 :] for i in range(len(word)))
    yield from (f"{word[:i]}.{word[i + 1 :]}" for i in range(len(word)))
    yield from (f"{word[:i]}.{word[i:]}" for i in range(len(word) + 1))


def near(a, b):
    return a != b and any(re.fullmatch(v.replace("\U0001f600", "."), b) for v in variants(a))


@pytest.mark.parametrize("block", [20_000, 7])
def test_near_words(spark, block):
    rng = random.Random(11)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 9))) for _ in range(400)} | {"x", "aaaaaaaaaaaaaaaaaaaaab"}
    counts = {w: rng.randrange(1, 5) for w in words}
    got = near_words(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3), block).collect()
    want = {}
    for a in words:
        found = [(-counts[b], b) for b in words if abs(len(a) - len(b)) < 2 and near(a, b)]
        if found:
            want[a] = (len(found), *min(found))
    assert {r.word: (r.n_near, -r.nearest.n, r.nearest.word) for r in got} == want and len(got) == len(want)


def test_group_spellings(spark):
    # Made-up texts with misspelt words.
    text = "colour " * 40 + "Color colors " * 9 + "colrs " * 3 + "cölour cölour cölour other OTHER othér " + "zebras " * 3
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (None, "other-other 12", "x"), (4, "", "x")], "doc_id long, text string, n string")
    runs = letter_runs(docs)
    assert runs.count() == sum(len(re.findall("[A-Za-zÀ-ÿ]+", t or "")) for t in (text, "other other"))
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_spellings(runs.withColumn("n", runs.doc_id)).collect()}
    assert got == {
        "colour": (None, "colour", 40, 2, None),
        "color": ("colour", "colour", 9, 2, 40),
        "colors": (None, "colors", 9, 2, None),
        "colrs": ("colors", "colors", 3, 1, 9),
        "cölour": ("colour", "colour", 3, 1, 40),
        "other": (None, "other", 4, 0, None),
        "zebras": (None, "zebras", 3, 0, None),
    }
    assert group_spellings(runs.limit(0)).count() == 0
    chain = spark.createDataFrame([("a" * (5 + i),) for i in range(7) for _ in range(3 << i)], "word string")
    assert {r.root for r in group_spellings(chain).collect()} == {"a" * 11}
    assert Counter(r.n_near for r in group_spellings(chain).collect()) == {1: 2, 2: 5}
