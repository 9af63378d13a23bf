"""Remove lines that nearly repeat an earlier line of the corpus, by an exact set-similarity join.

A line is the set of its words, rarest first. Two sets of Jaccard similarity t or more share a word
among the first n - ceil(t n) + 1 of each, so only lines that do are compared, and only if their sizes
and the positions of the shared word still allow for enough common words. Rarity is counted over all
documents in a table of fixed size; words that share a slot only make the order less exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftlens.llm.lookup import SLOTS, Held, is_used, left_join, used_slots
from shiftlens.llm.texthash import Groups, distinct, hash_words, mix, running_sum, slices
from shiftlens.llm.texts import read_texts
from shiftlens.session import materialize

_COUNTERS, _BLOCK = 1 << 22, 1 << 16
_STRIDE = 0x9E3779B1
# Sets of more words than this flip most of 64 bits, so that unlike ones would look alike.
_LONG = 64
# Each of these odd factors puts hashed words in another order.
_ORDERS = mix(np.arange(1, 7, dtype=np.uint64)) | np.uint64(1)


def word_rarity(docs: DataFrame) -> np.ndarray:
    """How common the words of each counter are, in eighths of a power of two."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_COUNTERS, np.int64)
        for batch in batches:
            for _, data, offsets in slices(batch.column("text")):
                words = hash_words(data, offsets).values
                found, n = np.unique((words & np.uint64(_COUNTERS - 1)).astype(np.int64), return_counts=True)
                total[found] += n
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], ["slot", "n"])

    def pack(group: pa.Table) -> pa.Table:
        levels = np.zeros(_BLOCK, np.uint8)
        total = np.asarray(group.column("n")).astype(float)
        levels[np.asarray(group.column("slot")) % _BLOCK] = np.minimum(8 * np.log2(total + 1), 255)
        return pa.table({"block": group.column("block")[:1], "levels": pa.array([levels.tobytes()], pa.binary())})

    counts = docs.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    blocks = counts.withColumn("block", F.shiftright("slot", 16)).groupBy("block")
    out = np.zeros((_COUNTERS // _BLOCK, _BLOCK), np.uint8)
    for row in blocks.applyInArrow(pack, "block int, levels binary").collect():
        out[row.block] = np.frombuffer(row.levels, np.uint8)
    return out.ravel()


def line_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each line of a slice starts, with one more start at the end; its text; and its number in the text."""
    cuts = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
    text = np.searchsorted(offsets, cuts[:-1], "right") - 1
    return cuts, text, np.arange(len(text)) - np.searchsorted(cuts, offsets[text])


def split_lines(docs: DataFrame, rarity: np.ndarray, percent: int) -> DataFrame:
    """Lines that have words, with ``doc_id`` and ``line``.

    ``same`` is a hash of the set and ``n`` its size. Each word flips one of the 64 ``bits``. In a long line
    half of the words also flip that bit of ``more``, which is 0 in others. ``words`` are those a similar line
    must share one of, less those found nowhere else. Similar lines most likely agree on one of the ``keys``,
    each of which combines three words picked by hash. Two would often be common words of unlike lines.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column("text")):
                cuts, text, line = line_starts(data, offsets)
                words = hash_words(data, cuts)
                short = words.values >> np.uint64(32)
                rank = rarity[(words.values & np.uint64(_COUNTERS - 1)).astype(np.int64)].astype(np.uint64)
                sets = distinct(Groups((rank << np.uint64(32) | short) << np.uint64(20), words.first))
                n = np.diff(sets.first)
                at = np.flatnonzero(n)
                if not len(at):
                    continue
                sums = running_sum(mix(sets.values + np.uint64(1)))
                same = mix(sums[sets.first[1:]] - sums[sets.first[:-1]]).view(np.int64)
                # Words that occur once in the corpus come first and cannot be shared.
                once = np.concatenate([[0], np.cumsum(sets.values >> np.uint64(32) <= 8)])
                prefix = n - -(-percent * n // 100) + 1
                skip = np.minimum(once[sets.first[1:]] - once[sets.first[:-1]], prefix)
                size = (prefix - skip)[at]
                ends = np.concatenate([[0], np.cumsum(size)])
                flat = np.repeat((sets.first[:-1] + skip)[at] - ends[:-1], size) + np.arange(ends[-1])
                # The upper half of a word's hash; its rarity only served to sort.
                values = (sets.values[flat] & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
                full = sets.first[:-1][n > 0]
                filled = at - np.cumsum(n == 0)[at]
                picked = [np.minimum.reduceat(sets.values * factor, full)[filled] for factor in _ORDERS]
                threes = zip(picked[::2], picked[1::2], picked[2::2] + picked[:1])
                keys = np.stack([mix(a + b * np.uint64(3) + c * np.uint64(5)) for a, b, c in threes], 1).view(np.int64)
                keys = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, 3, np.int32), keys.ravel())
                columns = [batch.column("doc_id").take(pa.array(row + text[at])), pa.array(line[at], pa.int32())]
                flips = np.uint64(1) << (sets.values & np.uint64(63))
                bits = np.bitwise_xor.reduceat(flips, full)[filled].view(np.int64)
                more = np.bitwise_xor.reduceat(flips * (sets.values >> np.uint64(6) & np.uint64(1)), full)[filled]
                more = np.where(n[at] > _LONG, more.view(np.int64), 0)
                columns += [pa.array(same[at]), pa.array(n[at], pa.int32()), pa.array(bits), pa.array(more), lists, keys]
                names = ["doc_id", "line", "same", "n", "bits", "more", "words", "keys"]
                yield pa.RecordBatch.from_arrays(columns, names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        read, f"doc_id {id_type}, line int, same long, n int, bits long, more long, words array<int>, keys array<long>"
    )


def may_be_similar(one: tuple[Column, Column, Column], other: tuple[Column, Column, Column], percent: int) -> Column:
    """Whether the size, ``bits`` and ``more`` of two sets leave a similarity of ``percent`` possible.

    Words that only one set has flip at most as many bits as they are, and similar sets have few of them.
    """
    (n, bits, more), (m, other_bits, other_more) = one, other
    # Of two long sets, the bits that either half of the words flipped are told apart.
    half = F.when((more != 0) & (other_more != 0), more.bitwiseXOR(other_more)).otherwise(F.lit(0).cast("long"))
    differ = F.bit_count(half) + F.bit_count(bits.bitwiseXOR(other_bits).bitwiseXOR(half))
    return (percent * m <= 100 * n) & (100 * m >= percent * n) & ((100 + percent) * differ <= (100 - percent) * (n + m))


def whole_lines(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``at`` and all ``words`` of the lines ``wanted``, whose distinct ``at`` holds ``doc_id`` and ``line``."""
    place = F.xxhash64("at.doc_id").bitwiseXOR(F.col("at.line") * F.lit(_STRIDE))
    used = used_slots(wanted.select(place.alias("place")), "place")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.asarray(batch.column("place"))
            for row, data, offsets in slices(batch.column("text")):
                cuts, text, line = line_starts(data, offsets)
                at = np.flatnonzero(is_used(used, (places[row + text] ^ line * _STRIDE) % SLOTS))
                if not len(at):
                    continue
                size = np.diff(cuts)[at]
                ends = np.concatenate([[0], np.cumsum(size)])
                sets = distinct(hash_words(data[np.repeat(cuts[at] - ends[:-1], size) + np.arange(ends[-1])], ends))
                values = (sets.values >> np.uint64(12)).astype(np.uint32).view(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(sets.first, pa.int32()), pa.array(values))
                columns = [batch.column("doc_id").take(pa.array(row + text[at])), pa.array(line[at], pa.int32()), lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line", "words"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("place"))
    found = texts.mapInArrow(read, f"doc_id {id_type}, line int, words array<int>")
    found = found.select(F.struct("doc_id", "line").alias("at"), "words")
    return found.join(wanted, "at", "left_semi").dropDuplicates(["at"])


def sharing_a_word(lines: DataFrame, percent: int) -> DataFrame:
    """Pairs ``earlier``, ``at`` of ``lines`` that share one of their ``words`` and may be similar.

    Lines that are ``settled`` are only looked for as the earlier ones. Without ``more``, ``bits`` have to do.
    """
    more = F.col("more") if "more" in lines.columns else F.lit(0).cast("long")
    # A settled line has a negative size, under which no partner is small enough. Said so, and not as a
    # filter, this leaves both sides of the join the same table, which is then shuffled once. Spark only sees
    # that if every column is renamed on both sides, so the bits have a new name here.
    later = lines.select("at.*", "n", "bits", more.alias("half"), "settled", F.size("words").alias("size"), F.posexplode("words"))
    # How many words of the line, this one included, come no earlier in its order.
    reach = F.ceil(percent * F.col("n") / 100) - 1 + F.col("size") - F.col("pos")
    signed = F.when(F.col("settled"), -F.col("n")).otherwise(F.col("n"))
    later = later.select(
        "doc_id",
        "line",
        F.col("bits").alias("flips"),
        F.col("half").alias("more_flips"),
        signed.alias("n"),
        F.col("col").alias("word"),
        reach.cast("int").alias("reach"),
    )
    earlier = later.select(*(F.col(c).alias(f"{c}_") for c in later.columns))
    pairs = later.join(
        earlier,
        (F.col("word") == F.col("word_"))
        & may_be_similar(
            (F.col("n"), F.col("flips"), F.col("more_flips")), (F.abs("n_"), F.col("flips_"), F.col("more_flips_")), percent
        )
        & ((100 + percent) * F.least("reach", "reach_") >= percent * (F.col("n") + F.abs("n_")))
        & (F.struct(F.col("doc_id_"), F.col("line_")) < F.struct(F.col("doc_id"), F.col("line"))),
    )
    earlier = F.struct(F.col("doc_id_").alias("doc_id"), F.col("line_").alias("line")).alias("earlier")
    return pairs.select(earlier, F.struct("doc_id", "line").alias("at"))


def repeated_lines(docs: DataFrame, percent: int = 80, crowd: int = 8) -> DataFrame:
    """``doc_id`` and the numbers of its lines, from 0, that an earlier line makes superfluous.

    Lines are ordered by ``doc_id`` and number; null ids come first. A line goes if its word set equals
    that of an earlier line or has a Jaccard similarity of ``percent`` or more with it, whether that
    line stays or not. Lines without words stay.

    Where ``crowd`` or more lines share a key of three words, they are first compared with the
    earliest of them. Lines settled so seek no further partner, so variants of one line that fill much
    of the corpus are not compared pair by pair.
    """
    lines = materialize(split_lines(docs, word_rarity(docs), percent), "lines")
    at = F.struct("doc_id", "line").alias("at")
    # Of equal sets only the first goes on. Those that occur once, which are most, need not be moved to tell.
    counts = lines.groupBy("same").count().filter("count > 1")
    repeated, single = Held.by(counts, F.col("same")).split(lines, F.col("same"))
    firsts = repeated.groupBy("same")
    firsts = materialize(firsts.agg(F.min(F.struct(at, "n", "bits", "more", "words", "keys")).alias("first")), "first-lines")
    sets = single.select(at, "n", "bits", "more", "words", "keys").union(firsts.select("first.*"))
    # Smaller sets are similar to none but equal ones.
    sets = sets.filter((100 - percent) * F.col("n") >= percent)

    def similar(pairs: DataFrame) -> DataFrame:
        """Of pairs of lines ``earlier``, ``at``, those ``at`` whose full sets are similar."""
        pairs = materialize(pairs.distinct(), "line-pairs")
        ends = materialize(pairs.select(F.explode(F.array("earlier", "at")).alias("at")).distinct(), "line-ends")
        full = materialize(whole_lines(docs, ends), "line-words")
        left = full.select(F.col("at").alias("earlier"), F.col("words").alias("others"))
        both = F.size(F.array_intersect("words", "others"))
        union = F.size("words") + F.size("others") - both
        return pairs.join(full, "at").join(left, "earlier").filter(100 * both >= percent * union).select("at").distinct()

    keyed = sets.select("at", "n", "bits", "more", F.explode("keys").alias("key"))
    crowds = materialize(keyed.groupBy("key").count().filter(F.col("count") >= crowd).select("key"), "line-crowds")
    keyed = Held.by(crowds, F.col("key")).split(keyed, F.col("key"))[0].join(crowds, "key")
    traits = ("n", "bits", "more")
    # A window moves the lines once. To aggregate and join them would move them twice.
    head = F.min(F.struct("at", *traits)).over(Window.partitionBy("key"))
    by_head = keyed.withColumn("head", head).filter(F.col("at") != F.col("head.at"))
    sides = (tuple(F.col(prefix + trait) for trait in traits) for prefix in ("", "head."))
    by_head = by_head.filter(may_be_similar(*sides, percent))
    settled = materialize(similar(by_head.select(F.col("head.at").alias("earlier"), "at")), "settled-lines")

    flagged = left_join(sets, "at", settled.withColumn("settled", F.lit(True)))
    near = similar(sharing_a_word(flagged, percent))
    copies = repeated.join(firsts.select("same", "first.at"), "same")
    copies = copies.select(at.alias("copy"), "at").filter(~F.col("copy").eqNullSafe(F.col("at"))).select("copy.*")
    gone = copies.union(settled.union(near).select("at.*"))
    return gone.groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def drop_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds, whose numbers are in ``removed_lines``.

    A null text stays null. Rows that share a ``doc_id`` should have the same text. A column named
    ``removed_lines`` is replaced.
    """
    docs = docs.drop("removed_lines")
    removed = materialize(repeated_lines(docs, percent).withColumnRenamed("lines", "removed_lines"), "removed-lines")

    @F.arrow_udf("string")
    def without(texts: pa.Array, lines: pa.Array) -> pa.Array:
        out = []
        for text, gone in zip(texts.to_pylist(), lines.to_pylist()):
            gone = set(gone or ())
            out.append("\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone) if gone and text else text)
        return pa.array(out, pa.string())

    joined = left_join(docs, "doc_id", removed, lambda near: near.withColumn("text", without("text", "removed_lines")))
    return joined.withColumn("removed_lines", F.coalesce("removed_lines", F.array().cast("array<int>")))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its text as left by the removal of repeated lines."""
    return drop_repeated_lines(read_texts(spark, tables_dir))
