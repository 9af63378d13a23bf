"""Group near-duplicate documents with HyperMinHash sketches.

A document's shingles fall into buckets by hash. Each bucket keeps its smallest hash in 16 bits: the
number of leading zeros and the ten bits after the leading one. Documents that agree on a whole band of
registers are candidates. Registers also estimate the similarity, after correction for registers that
agree by chance, and pairs far below the threshold are given up. The rest is settled on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.lookup import Held
from shiftlens.llm.texthash import Groups, distinct, hash_shingles, hash_words, mix, running_sum, slices
from shiftlens.llm.texts import read_texts
from shiftlens.session import materialize

REGISTERS, ROWS = 96, 4
PARITY_WORDS = 16
_MANTISSA = 10
# Chance that the smallest hashes of two equally large, unrelated sets give the same register: the mean
# width of a cell relative to its hash, 1 / (ln 4 * 2**10), times a quarter.
CHANCE = 1 / (np.log(4) * 4 * (1 << _MANTISSA))
# An empty bucket takes over the register of the filled bucket that stands first in its own row here.
_RANK = mix(np.arange(1, REGISTERS * REGISTERS + 1, dtype=np.uint64)).argsort().argsort().reshape(REGISTERS, -1)


def sketch(shingles: Groups) -> np.ndarray:
    """Registers of each group's distinct values; zeros for an empty group."""
    groups = len(shingles.first) - 1
    owner = np.repeat(np.arange(groups), np.diff(shingles.first))
    hashes = mix(shingles.values + np.uint64(1))
    bucket = (hashes >> np.uint64(40)).astype(np.int64) * REGISTERS >> 24
    rest = (hashes & np.uint64((1 << 40) - 1)).astype(np.float64) + 1
    lowest = np.full(groups * REGISTERS, np.inf)
    np.minimum.at(lowest, owner * REGISTERS + bucket, rest)
    lowest = lowest.reshape(groups, REGISTERS)
    filled = np.isfinite(lowest)
    # A float holds the position of the leading one in its exponent, and the bits after it come next.
    bits = np.where(filled, lowest, 1).view(np.uint64) >> np.uint64(52 - _MANTISSA)
    zeros = np.uint64(1023 + 40) - (bits >> np.uint64(_MANTISSA))
    registers = (zeros << np.uint64(_MANTISSA) | bits & np.uint64((1 << _MANTISSA) - 1)).astype(np.uint16) + 1
    for i in np.flatnonzero(~filled.all(1) & filled.any(1)):
        full, empty = np.flatnonzero(filled[i]), np.flatnonzero(~filled[i])
        registers[i, empty] = registers[i, full[_RANK[np.ix_(empty, full)].argmin(1)]]
    registers[~filled.any(1)] = 0
    return registers


def parities(shingles: Groups) -> np.ndarray:
    """For each group, whether an odd number of its values falls in each of 1,024 slots, in 64-bit words."""
    groups, slots = len(shingles.first) - 1, 64 * PARITY_WORDS
    owner = np.repeat(np.arange(groups), np.diff(shingles.first))
    at = owner * slots + (shingles.values & np.uint64(slots - 1)).astype(np.int64)
    odd = np.bincount(at, minlength=groups * slots) & 1
    return np.packbits(odd.astype(bool).reshape(groups, slots), axis=1).view(np.int64)


def may_be_similar(percent: int) -> Column:
    """Whether sets of sizes ``n`` and ``m`` can reach a similarity, by their parities.

    Each slot in which two parities differ takes a value that only one of the sets has. So the slots are
    a lower bound of how many such values there are, and no similar pair is lost.
    """
    differ = F.lit(0)
    for i in range(PARITY_WORDS):
        differ = differ + F.bit_count(F.get("parity", F.lit(i)).bitwiseXOR(F.get("parities", F.lit(i))))
    return (100 + percent) * differ <= (100 - percent) * (F.col("n") + F.col("m"))


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, a hash ``same`` of the whole set, ``registers``, ``parity``."""

    @F.arrow_udf("n_shingles long, same long, registers binary, parity array<long>")
    def describe(texts: pa.Array) -> pa.Array:
        counts, sums, registers, parity = [], [], [], []
        for _, data, offsets in slices(texts):
            shingles = distinct(hash_shingles(hash_words(data, offsets), size), whole=True)
            total = running_sum(mix(shingles.values + np.uint64(7)))
            counts.append(np.diff(shingles.first))
            sums.append(mix(total[shingles.first[1:]] - total[shingles.first[:-1]]).view(np.int64))
            registers += [row.tobytes() for row in sketch(shingles)]
            parity.append(parities(shingles).ravel())
        columns = [np.concatenate(x) if x else np.empty(0, np.int64) for x in (counts, sums, parity)]
        starts = np.arange(0, len(columns[2]) + 1, PARITY_WORDS, np.int32)
        return pa.StructArray.from_arrays(
            [
                pa.array(columns[0], pa.int64()),
                pa.array(columns[1], pa.int64()),
                pa.array(registers, pa.binary()),
                pa.ListArray.from_arrays(starts, columns[2]),
            ],
            ["n_shingles", "same", "registers", "parity"],
        )

    return docs.select("doc_id", describe("text").alias("s")).select("doc_id", "s.*")


def bands(sets: DataFrame) -> DataFrame:
    """``doc_id`` and set size ``n`` with one row for each band of its registers."""
    width = 2 * ROWS
    band = F.posexplode(
        F.transform(
            F.sequence(F.lit(0), F.lit(REGISTERS // ROWS - 1)), lambda i: F.substring("registers", i * width + 1, F.lit(width))
        )
    )
    placed = sets.select("doc_id", "n", band.alias("band", "value"))
    return placed.select("doc_id", "n", F.xxhash64("band", "value").alias("band"))


def estimated_similarity(left: str, right: str) -> Column:
    """Share of equal registers, less the share expected by chance."""

    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in (a, b))
        return pa.array(((x == y).mean(1) - CHANCE) / (1 - CHANCE))

    return compare(left, right)


def is_similar(left: str, right: str, size: int, percent: int) -> Column:
    """Whether the full shingle sets of two texts meet a Jaccard similarity given in per cent."""

    def sets(texts: pa.Array) -> Iterator[np.ndarray]:
        for _, data, offsets in slices(texts):
            found = distinct(hash_shingles(hash_words(data, offsets), size), whole=True)
            yield from (found[i] for i in range(len(offsets) - 1))

    @F.arrow_udf("boolean")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(sets(a), sets(b)):
            both = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * both >= percent * (len(x) + len(y) - both) > 0)
        return pa.array(found, pa.bool_())

    return compare(left, right)


def connected(links: DataFrame) -> DataFrame:
    """``id`` and the smallest id reachable from it, ``component``, for all ids in ``links`` (``a``, ``b``).

    Each round an id takes the smallest component around it, and then that component's own one.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    both = materialize(both, "links")
    found = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    while True:
        found = materialize(found, "components")
        around = both.join(found.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id"))
        around = around.agg(F.min("component").alias("near")).join(found, "id")
        lower = around.select("id", "component", F.least("near", "component").alias("next"))
        jump = found.select(F.col("id").alias("next"), F.col("component").alias("further"))
        lower = lower.join(jump, "next").select("id", F.least("next", "further").alias("to"), "component")
        lower = materialize(lower, "components")
        if lower.filter("to < component").isEmpty():
            return found
        found = lower.select("id", F.col("to").alias("component"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, margin: float = 0.15) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if the Jaccard similarity of their sets of ``size``-word shingles is at least
    ``percent``. ``component_id`` is the smallest ``doc_id`` reachable over links, and the document of
    that id is ``kept``. A text of fewer words is one shingle; a null text, or one without words, is
    linked with nothing. Rows without a ``doc_id`` are only linked with exact copies. ``margin`` is how
    far below the threshold an estimate may lie for a pair to be verified: four standard errors of the estimate.

    Equal sets count once. Within a band, all documents are first compared with the smallest id, so a
    large group of copies takes as many comparisons as it has members. Documents that are then still in
    different components are compared with each other, unless their parities rule out a link.
    """
    described = materialize(sketches(docs, size), "sketches")
    full = described.filter("n_shingles > 0")
    sets = full.groupBy("same").agg(
        F.min("doc_id").alias("doc_id"),
        F.max("n_shingles").alias("n"),
        F.first("registers").alias("registers"),
        F.first("parity").alias("parity"),
    )
    sets = materialize(sets.filter("doc_id is not null"), "distinct-sets")
    crowds = bands(sets).groupBy("band").agg(F.min("doc_id").alias("first"), F.count("*").alias("members")).filter("members > 1")
    crowded = materialize(bands(sets).join(crowds, "band").select("band", "doc_id", "n", "first"), "bands")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    links = docs.sparkSession.createDataFrame([], f"a {id_type}, b {id_type}")
    texts = None

    def verified(pairs: DataFrame) -> DataFrame:
        left = sets.select(F.col("doc_id").alias("a"), F.col("registers").alias("left"))
        right = sets.select(F.col("doc_id").alias("b"), F.col("registers").alias("right"))
        estimated = pairs.distinct().join(left, "a").join(right, "b")
        likely = estimated.filter(estimated_similarity("left", "right") >= percent / 100 - margin).select("a", "b")
        likely = materialize(likely, "candidates")
        ids = likely.select(F.explode(F.array("a", "b")).alias("doc_id"))
        wanted, _ = Held.by(ids, F.xxhash64("doc_id")).split(docs.select("doc_id", "text"), F.xxhash64("doc_id"))
        left, right = (wanted.select(F.col("doc_id").alias(c), F.col("text").alias(t)) for c, t in (("a", "left"), ("b", "right")))
        near = likely.join(left, "a").join(right, "b").filter(is_similar("left", "right", size, percent))
        return materialize(near.select("a", "b").distinct(), "links")

    links = verified(crowded.filter("doc_id != first").select(F.col("first").alias("a"), F.col("doc_id").alias("b")))
    found = connected(links)
    placed = crowded.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    placed = placed.select("band", "doc_id", "n", F.coalesce("component", "doc_id").alias("component"))
    apart = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    placed = materialize(placed.join(apart.filter("low < high").select("band"), "band"), "apart")
    placed = placed.join(sets.select("doc_id", "parity"), "doc_id")
    other = placed.select(
        "band",
        F.col("doc_id").alias("b"),
        F.col("component").alias("other"),
        F.col("n").alias("m"),
        F.col("parity").alias("parities"),
    )
    rest = placed.withColumnRenamed("doc_id", "a").join(other, "band")
    rest = rest.filter((F.col("component") < F.col("other")) & may_be_similar(percent))
    rest = rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    rest = rest.join(crowded.select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct(), ["a", "b"], "left_anti")
    found = connected(links.union(verified(rest)))
    component = sets.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    component = component.select("same", F.coalesce("component", "doc_id").alias("component"))
    grouped = described.join(component, (described["same"] == component["same"]) & (F.col("n_shingles") > 0), "left")
    grouped = grouped.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents: three-word shingles, similarity of 85 % or more."""
    return near_duplicates(read_texts(spark, tables_dir), size=3, percent=85)
