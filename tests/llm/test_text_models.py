"""Classifiers by held-out accuracy, mixing by its targets, token counts by the tokenizer itself."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftlens.llm.language import document_languages, identify, learn_languages
from shiftlens.llm.mixing import apply_rates, balanced, domain_examples, fit_rates, learn_domains
from shiftlens.llm.quality import document_quality, encode_passages, fit_quality, quality_score
from shiftlens.llm.subwords import BITS, SubwordModel, subwords
from shiftlens.llm.token_counts import count_tokens, document_token_counts

ODD = [(1, None), (2, ""), (3, "?! 12"), (4, "a\x1cb <|endoftext|> c"), (4, "É " * 3000), (None, "the end")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string")


def test_languages(spark, sf, odd):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    found = document_languages(spark, sf).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    languages = learn_languages(docs, sample_size=200)
    assert [r.f.lang for r in odd.select(identify(languages).alias("f")).collect()][:3] == ["und"] * 3
    nothing = learn_languages(docs.limit(0))
    assert {r.f.lang for r in odd.select(identify(nothing).alias("f")).collect()} == {"und"}


def test_quality(spark, sf, odd):
    labels = spark.read.parquet(f"{sf}/labels.parquet")
    scored = document_quality(spark, sf).filter("held_out").join(labels, "doc_id").toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.9
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    model = fit_quality(docs, labels, sample_size=150)
    assert all(0 <= r[0] <= 1 for r in odd.select(quality_score(model)).collect())
    assert fit_quality(docs, labels.limit(0)) == 0.5


@pytest.mark.parametrize("dimensions", [1, 4, 5])
def test_passages_hold_the_mean_of_their_subwords(dimensions):
    import pyarrow as pa

    table = np.random.default_rng(1).normal(size=(1 << BITS, dimensions)).astype(np.float32)
    texts = [None, "", "a", "É?! 12 " * 50, "one two two", "one two two", None]
    found = [(row, p) for row, p in encode_passages(pa.array(texts), SubwordModel([], table, None, None), 30)]
    assert [row for row, _ in found] == [0]
    for i, text in enumerate(texts):
        data = np.frombuffer((text or "").encode(), np.uint8)
        parts = [data[start : start + 30] for start in range(0, max(len(data), 1), 30)]
        buckets = [subwords(part, np.array([0, len(part)])).values for part in parts]
        want = [table[b].sum(0) / max(len(b), 1) for b in buckets]
        assert np.allclose(found[0][1][i][:, :dimensions], want, atol=1e-5)
        assert found[0][1][i].shape == (len(parts), dimensions + 2)


def test_token_counts_equal_the_tokenizer(spark, tiny, odd):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text")
    got = {r.doc_id: r for r in document_token_counts(spark, tiny).collect()}
    for row in docs.collect():
        tokens = len(tokenizer.encode(row.text, add_special_tokens=False))
        assert (got[row.doc_id].n_tokens, got[row.doc_id].over_limit) == (tokens, tokens > 2048)
    with open(path, "rb") as file:
        counted = count_tokens(odd, file.read()).collect()
    want = [len(tokenizer.encode(text or "", add_special_tokens=False)) for _, text in ODD]
    assert [r.n_tokens for r in counted] == want


def test_mixing_meets_its_targets_with_one_overfull_domain(spark, sf):
    import pyarrow as pa

    docs, examples = spark.read.parquet(f"{sf}/documents.parquet"), domain_examples(spark, sf)
    domains, seen = learn_domains(examples), []
    poor = examples.filter("domain = 'en:poor'").select("text").crossJoin(spark.range(30)).select("text")
    docs = docs.select("text").union(poor)

    def targets(now):
        seen.append((now, balanced(now)))
        return seen[0][1]

    rates = fit_rates(docs, domains, targets)
    rows = docs.toPandas()
    memberships = domains.posteriors(pa.array(rows.text))
    totals = (rows.text.str.split().str.len().to_numpy() * rates(memberships)) @ memberships
    now, wanted = seen[0]
    assert now["en:poor"] > sum(now.values()) / 3
    assert np.allclose(totals, [wanted[c] for c in domains.classes], rtol=0.005)


def test_mixing_meets_its_targets(spark, sf, odd):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    domains, seen = learn_domains(domain_examples(spark, sf)), []

    def targets(now):
        seen.append(balanced(now))
        return seen[0]

    rates = fit_rates(docs, domains, targets)
    rows = apply_rates(docs, domains, rates).select("text", "rate").toPandas()
    import pyarrow as pa

    tokens = rows.text.str.split().str.len().to_numpy()
    totals = (tokens * rows.rate.to_numpy()) @ domains.posteriors(pa.array(rows.text))
    assert np.allclose(totals, [seen[0][c] for c in domains.classes], rtol=0.1)
    assert (rows.rate >= 0).all()
    assert apply_rates(odd, domains, rates).filter("rate is null or copies is null").count() == 0
    assert fit_rates(docs.limit(0), domains, balanced).errors == []


def test_mixing_comes_as_close_as_it_can_to_targets_out_of_reach(spark, tiny):
    import pyarrow as pa

    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("text").filter("length(text) > 0")
    domains, seen = learn_domains(domain_examples(spark, tiny)), []

    def targets(now):
        seen.append((now, {c: tokens * (9 if i == 0 else 0.01) for i, (c, tokens) in enumerate(now.items())}))
        return seen[0][1]

    with pytest.warns(UserWarning, match="cannot all be met"):
        rates = fit_rates(docs, domains, targets, most=4.0)
    texts = docs.toPandas().text
    shares, tokens = domains.posteriors(pa.array(texts)), texts.str.split().str.len().to_numpy()
    now, wanted = (np.array(list(x.values())) for x in seen[0])

    def error(r):
        return (((tokens * r) @ shares - wanted) ** 2 / now).sum()

    best = np.ones(len(texts))
    for _ in range(20_000):  # plain steps, document by document
        best = np.clip(best - shares @ (((tokens * best) @ shares - wanted) / now), 0, 4)
    found = rates(shares)
    assert 0 <= found.min() and found.max() <= 4
    assert error(best) * 0.99 <= error(found) <= error(best) * 1.02
