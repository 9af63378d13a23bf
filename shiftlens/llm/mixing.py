"""Give documents sampling rates under which the corpus meets target token totals per domain.

A document belongs to each domain to the degree that a classifier says. Its rate is how often to use it.
Rates start at 1 and stay between 0 and a limit; projected-gradient steps bring the token totals that they
imply as close to the targets as they can come, in the sense of least squares. Documents whose memberships
round to the same sixteenths share a rate. There are only so many such cells, however large the
corpus, and each step is one distributed sum over them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from warnings import warn

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.subwords import SubwordModel, sample_rows, train
from shiftlens.llm.texthash import hash_words, mix, slices
from shiftlens.llm.texts import read_texts
from shiftlens.session import materialize

LEVELS = 16


def learn_domains(labelled: DataFrame, sample_size: int = 4000, max_chars: int = 20_000) -> SubwordModel:
    """Fit on about ``sample_size`` rows (``doc_id``, ``text``, ``domain``) of at most ``max_chars`` characters."""
    usable = labelled.filter(F.col("domain").isNotNull() & F.length("text").between(1, max_chars))
    table = sample_rows(usable.select("doc_id", "text", "domain"), sample_size).toPandas()
    return train(list(table.text), list(table.domain))


class DomainTokens(dict):
    """Tokens by domain. ``overlap`` holds those of each two domains' shares in the same documents."""

    overlap: np.ndarray


def cell(memberships: np.ndarray) -> np.ndarray:
    """A number for the memberships of each row, rounded."""
    rounded = np.rint(memberships * LEVELS).astype(np.uint64)
    return mix(rounded @ mix(np.arange(1, memberships.shape[1] + 1, dtype=np.uint64))).view(np.int64)


@dataclass
class Rates:
    """A fit: the ``rates`` of the sorted ``cells``, and the domains' relative errors before each step."""

    cells: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    rates: np.ndarray = field(default_factory=lambda: np.empty(0))
    errors: list[np.ndarray] = field(default_factory=list)

    def __call__(self, memberships: np.ndarray) -> np.ndarray:
        """The rate of each document; 1 for memberships that no document had when the rates were fitted."""
        if not len(self.cells):
            return np.ones(len(memberships))
        wanted = cell(memberships)
        at = np.minimum(np.searchsorted(self.cells, wanted), len(self.cells) - 1)
        return np.where(self.cells[at] == wanted, self.rates[at], 1.0)


def _walk(shares: np.ndarray, steps: list[tuple[np.ndarray, float]], most: float) -> np.ndarray:
    """Rates after some steps: each carries on part of the last move, goes down the slope, and stays in bounds."""
    rates = before = np.ones(len(shares))
    for slope, momentum in steps:
        ahead = rates + momentum * (rates - before)
        rates, before = np.clip(ahead - shares @ slope, 0, most), rates
    return rates


def _sum_up(cells: DataFrame, add: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum of ``add`` over blocks of cells, given their tokens and mean memberships."""

    def total(batches):
        out = np.zeros(size)
        for batch in batches:
            tokens = np.asarray(batch.column("tokens"), float)
            shares = np.array(batch.column("shares").flatten()).reshape(len(tokens), -1) / tokens[:, None]
            out += add(tokens, shares)
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(out)], ["k", "total"])

    out = np.zeros(size)
    for row in cells.mapInArrow(total, "k int, total double").groupBy("k").agg(F.sum("total").alias("total")).collect():
        out[row.k] = row.total
    return out


def fit_rates(
    docs: DataFrame,
    domains: SubwordModel,
    targets: Callable[[DomainTokens], dict[str, float]],
    tolerance: float = 0.005,
    most: float = 10.0,
    most_steps: int = 300,
) -> Rates:
    """Fit rates between 0 and ``most``; ``targets`` turns the present token totals into the wanted ones.

    Minimises the sum over domains of the squared error in tokens, each divided by the domain's present
    tokens. Ends when every total is within ``tolerance`` of its target or, if they cannot all be met, when
    the error comes to rest; then it warns. Domains without tokens or without a target do not count. An empty
    corpus, or fewer than two domains, leaves every rate at 1.
    """
    n = len(domains.classes)
    if n < 2:
        return Rates()

    @F.arrow_udf("tokens long, cell long, shares array<double>")
    def weigh(texts: pa.Array) -> pa.Array:
        tokens = [np.diff(hash_words(data, offsets).first) for _, data, offsets in slices(texts)]
        tokens = np.concatenate(tokens) if tokens else np.empty(0, np.int64)
        shares = domains.posteriors(texts)
        totals = (shares * tokens[:, None]).ravel()
        lists = pa.ListArray.from_arrays(np.arange(0, totals.size + 1, n, np.int32), totals)
        return pa.StructArray.from_arrays([pa.array(tokens), pa.array(cell(shares)), lists], ["tokens", "cell", "shares"])

    weighed = docs.select(weigh("text").alias("w")).select("w.*").groupBy("cell")
    sums = F.array(*(F.sum(F.col("shares")[i]) for i in range(n)))
    # Filtered only now: a filter on what Python returns would have it work twice.
    weighed = weighed.agg(F.sum("tokens").alias("tokens"), sums.alias("shares")).filter("tokens > 0")
    cells = materialize(weighed, "membership-cells").coalesce(8)
    overlap = _sum_up(cells, lambda tokens, shares: ((shares * tokens[:, None]).T @ shares).ravel(), n * n).reshape(n, n)
    start = overlap.sum(1)
    present = DomainTokens(zip(domains.classes, start))
    present.overlap = overlap
    wanted = targets(present)
    goal = np.array([wanted.get(c, 0.0) for c in domains.classes])
    counted = (start > 0) & (goal > 0)
    if not counted.any():
        return Rates()
    steps: list[tuple[np.ndarray, float]] = []
    errors: list[np.ndarray] = []
    squares: list[float] = []
    now = before = start
    age = 0
    while True:
        off = np.where(counted, now - goal, 0)
        errors.append(off[counted] / goal[counted])
        squares.append((off[counted] ** 2 / start[counted]).sum())
        worst = np.abs(errors[-1]).max()
        rested = len(squares) > 20 and squares[-1] > 0.999 * squares[-20]
        if worst <= tolerance or rested or len(steps) == most_steps:
            break
        # Momentum is lost when the error grows.
        age = age + 1 if squares[-1] <= squares[max(len(squares) - 2, 0)] else 0
        momentum = age / (age + 3)
        ahead = now + momentum * (now - before)
        slope = np.where(counted, (ahead - goal) / np.maximum(start, 1), 0)
        steps.append((slope, momentum))
        before, now = now, _sum_up(cells, lambda tokens, shares: (tokens * _walk(shares, steps, most)) @ shares, n)
    if worst > tolerance:
        warn(f"Token targets cannot all be met: a domain stays {worst:.1%} off")
    table = cells.orderBy("cell").toArrow()
    tokens = np.asarray(table.column("tokens"), float)
    shares = np.array(table.column("shares").combine_chunks().flatten()).reshape(-1, n) / tokens[:, None]
    return Rates(np.asarray(table.column("cell")), _walk(shares, steps, most), errors)


def apply_rates(docs: DataFrame, domains: SubwordModel, rates: Rates) -> DataFrame:
    """``docs`` with ``rate`` and ``copies``: how often to use each document; those with 0 copies stay in.

    ``copies`` is the rate rounded up or down by a hash of ``doc_id``, so that its mean is the rate.
    Columns of those names are replaced. A null text counts as empty.
    """
    if not rates.errors:
        return docs.withColumns({"rate": F.lit(1.0), "copies": F.lit(1)})

    @F.arrow_udf("double")
    def rate(texts: pa.Array) -> pa.Array:
        return pa.array(rates(domains.posteriors(texts)))

    chance = F.pmod(F.xxhash64(F.lit("copies"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    rated = docs.withColumn("rate", rate("text"))
    return rated.withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def balanced(now: DomainTokens, poor_rate: float = 0.1, flatten: float = 0.7, most: float = 5.0) -> dict[str, float]:
    """Targets that even out the languages' good text, none of it dropped, and leave little poor text.

    Domains are named ``language:good`` and ``language:poor``. Good text is used once in the largest language,
    and more often the smaller its language, so that totals go with their present size to the power of
    ``flatten``, but at most ``most`` times; poor text at ``poor_rate``. The targets are the totals that
    result if each document is used as often as its memberships say, so they can be met.
    """
    largest = max((tokens for name, tokens in now.items() if name.endswith(":good")), default=0)
    uses = [
        poor_rate if name.endswith(":poor") else min(most, (max(tokens, 1) / max(largest, 1)) ** (flatten - 1))
        for name, tokens in now.items()
    ]
    return dict(zip(now, now.overlap @ np.array(uses)))


def domain_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with a quality label, as examples of the domain ``language:good`` or ``language:poor``."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter("quality in (0, 1)")
    chosen = sample_rows(labels.select("doc_id", "quality").distinct(), 8000)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    kind = F.when(F.col("quality") == 1, "good").otherwise("poor")
    examples = docs.join(F.broadcast(chosen), "doc_id")
    return examples.select("doc_id", "text", F.concat("lang", F.lit(":"), kind).alias("domain"))


def balance(docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with sampling rates that balance languages and quality."""
    domains = learn_domains(domain_examples(docs.sparkSession, tables_dir))
    return apply_rates(docs, domains, fit_rates(docs, domains, balanced))


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling rate and number of copies of every document."""
    return balance(read_texts(spark, tables_dir, "source"), tables_dir).select("doc_id", "source", "rate", "copies")
