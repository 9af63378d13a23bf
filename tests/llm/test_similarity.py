"""Joins and searches against brute force over small tables, with nulls, ties and repeated rows."""

import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftlens.llm.code_search import nearest_codes
from shiftlens.llm.decontamination import find_items
from shiftlens.llm.line_dedup import drop_repeated_lines, sharing_a_word, split_lines
from shiftlens.llm.near_duplicates import near_duplicates, sketches
from shiftlens.llm.texthash import hash_words

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def shingles(text, size):
    w = words(text)
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def similar(a, b, percent):
    return 100 * len(a & b) >= percent * len(a | b) > 0


@pytest.fixture(scope="module")
def texts(spark, tiny):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()]
    return rows + [(9001, None), (9002, ""), (9003, " \n\t"), (9004, "one two"), (9005, "One  two"), (9005, "One  two")]


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_duplicates(spark, texts, size, percent):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    sets = {i: shingles(t, size) for i, t in texts}
    group = {i: i for i in sets}
    links = [(a, b) for a, b in combinations(sorted(sets), 2) if similar(sets[a], sets[b], percent)]
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates(docs, size, percent).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: r.component_id for r in got} == group
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == group[r.doc_id]) for r in got)


def test_repeated_lines(spark, texts):
    docs = spark.createDataFrame([(*row, "x") for row in texts], "doc_id long, text string, line string")
    seen, want = [], {}
    for i, text in sorted(dict(texts).items()):
        kept = []
        for line in (text or "").split("\n"):
            found = set(words(line))
            if not any(similar(found, other, 80) for other in seen):
                kept.append(line)
            seen.append(found)
        want[i] = None if text is None else "\n".join(kept)
    got = drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "line", "removed_lines"]
    assert {r.doc_id: r.text for r in got.collect()} == want


def test_benchmark_items(spark, tiny, texts):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{tiny}/benchmark.parquet").collect()]
    items += [(-1, None), (-2, ""), (-3, "one two")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = find_items(docs, spark.createDataFrame(items, "item_id long, text string"), block=7).collect()
    want = []
    for i, text in texts:
        inside = shingles((text or "").lower(), 5)
        for j, item in items:
            asked = shingles((item or "").lower(), 5)
            if asked and len(asked & inside) >= 0.8 * len(asked):
                want.append((i, j))
    assert sorted((r.doc_id, r.item_id) for r in got) == sorted(want)


def test_nearest_codes(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 40))
    vectors[100:200] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(300, None), (301, []), (302, [1.0, None])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    bits = {i: np.pad([x is not None and x > 0 for x in v], (0, 40 - len(v))) for i, v in rows if v is not None}
    got = nearest_codes(table, table.filter("vec_id % 50 = 0"), k=7, dimensions=40, block=2).collect()
    for q in range(0, 300, 50):
        near = sorted((int((bits[q] != b).sum()), i) for i, b in bits.items() if i != q)[:7]
        assert sorted((r["rank"], r.distance, r.vec_id) for r in got if r.query_id == q) == [
            (n, *pair) for n, pair in enumerate(near, 1)
        ]
    assert nearest_codes(table.limit(0), table).count() == 0


@pytest.mark.parametrize("hashed", ["lines", "documents"])
def test_equal_texts_have_one_hash_wherever_they_stand(spark, texts, hashed):
    copy = "The very same seven words stand here"
    rows = [(i, t) for i, t in texts[:40] if t] + [(7000 + i, copy) for i in range(5)]
    rows = [row for pair in zip(rows, [(8000 + i, copy) for i in range(len(rows))]) for row in pair]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    if hashed == "lines":
        found = split_lines(docs, np.zeros(1 << 22, np.uint8), 80)
    else:
        found = sketches(docs, 3)
    assert found.filter("doc_id >= 8000").select("same").distinct().count() == 1


def test_long_texts_hash_like_short_ones():
    words = [f"w{i % 977}" for i in range(400_000)] + ["x" * 1_500_000, "end"]
    texts = [" ".join(words), "w1 end", "", "\t".join(words[::-1])]
    data = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    offsets = np.cumsum([0, *map(len, data)])
    whole = hash_words(np.concatenate(data), offsets)
    assert np.diff(whole.first).tolist() == [len(words), 2, 0, len(words)]
    assert (whole[0] == whole[3][::-1]).all() and whole[1].tolist() == [whole[0][1], whole[0][-1]]
    assert len(np.unique(whole.values)) == 979


def test_lines_are_shuffled_once_to_compare_them_with_each_other(spark, tmp_path):
    rows = [((1, 0), 3, 5, [7, 8], None), ((2, 0), 3, 5, [8, 9], None), ((3, 0), 3, 5, [8], True), ((4, 0), 50, 5, [8], None)]
    kinds = "at struct<doc_id: long, line: int>, n int, bits long, words array<int>, settled boolean"
    spark.createDataFrame(rows, kinds).write.parquet(str(tmp_path / "lines"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        pairs = sharing_a_word(spark.read.parquet(str(tmp_path / "lines")), 80)
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        found = {(r.earlier.doc_id, r.at.doc_id) for r in pairs.collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert found == {(1, 2)}
    assert "ReusedExchange" in plan


def test_long_lines_that_share_a_word_are_only_paired_if_alike(spark):
    random = np.random.default_rng(5)
    # Made up for this test: long lines of words picked at random, and a near copy of the first one.
    lines = [" ".join(f"w{i}" for i in random.choice(2000, 170, replace=False)) for _ in range(30)]
    docs = spark.createDataFrame([*enumerate(lines), (30, f"{lines[0]} more words")], "doc_id long, text string")
    found = split_lines(docs, np.full(1 << 22, 16, np.uint8), 80)
    found = found.withColumns({"at": F.struct("doc_id", "line"), "settled": F.lit(None).cast("boolean")})
    pairs = sharing_a_word(found, 80)
    assert {(r.earlier.doc_id, r.at.doc_id) for r in pairs.collect()} == {(0, 30)}


def test_unlike_lines_of_common_words_seldom_share_a_key(spark):
    random = np.random.default_rng(7)
    # Made up for this test: unlike lines that all take their words from the same few.
    lines = [" ".join(f"w{i}" for i in random.choice(120, 12, replace=False)) for _ in range(3000)]
    docs = spark.createDataFrame([*enumerate(lines)], "doc_id long, text string")
    keys = split_lines(docs, np.full(1 << 22, 16, np.uint8), 80).select(F.explode("keys").alias("key"))
    crowded = keys.groupBy("key").count().filter("count >= 8").agg(F.sum("count")).first()[0] or 0
    assert crowded < 900
