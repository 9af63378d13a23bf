"""Group words that differ by one letter, by edit distances worked out along a sorted word list.

Words that are one edit apart share the first or the second half of the shorter one. So each word is
searched for only among those that share a half with it; the second half is read backwards. There the
list is in order, and a word takes over the rows of the edit matrix that belong to the letters it shares with the
word before. Only the three middle cells of a row can hold a distance of one. When none does any more, all
words that begin with the same letters are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.session import materialize

_FAR = 9


def letter_runs(docs: DataFrame, letters: str = "A-Za-zÀ-ÿ") -> DataFrame:
    """``doc_id`` and ``word`` for each longest run of ``letters`` in a text, with A-Z as small letters."""
    runs = F.explode(F.regexp_extract_all("text", F.lit(f"([{letters}]+)"), F.lit(1))).alias("word")
    small = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", runs).select("doc_id", small.alias("word"))


@dataclass
class Words:
    """Words as rows of code points with one cell free on the left, their sizes and counts."""

    letters: np.ndarray
    sizes: np.ndarray
    n: np.ndarray
    texts: np.ndarray

    @classmethod
    def read(cls, table: pa.Table) -> Words:
        texts = np.array(table.column("word").to_pylist(), object)
        turned = table.column("half")[0].as_py() == 1
        sizes = np.array([len(t) for t in texts])
        letters = np.zeros((len(texts), sizes.max() + 4), np.uint32)
        for i, text in enumerate(texts):
            letters[i, 1 : sizes[i] + 1] = np.frombuffer((text[::-1] if turned else text).encode("utf-32-le"), np.uint32)
        return cls(letters, sizes, np.asarray(table.column("n")), texts)


def scan(listed: Words, asked: Words, size: int, turned: bool) -> Iterator[tuple[int, np.ndarray]]:
    """For each word of a sorted list that has any, the words ``asked`` at an edit distance of one.

    One of the two has ``size`` letters and the other as many or one more. Words read backwards are left
    out if they also share the first half.
    """
    width = listed.letters.shape[1]
    same = (listed.letters[1:, 1:] == listed.letters[:-1, 1:]).cumprod(1).sum(1) if len(listed.sizes) > 1 else []
    shared = np.concatenate([[0], same]).astype(int)
    letters = np.zeros((len(asked.sizes), width + 3), np.uint32)
    letters[:, : asked.letters.shape[1]] = asked.letters[:, : width + 3]
    # Row 0 of the matrix: distances of no letter to the first -1 (none), 0 and 1 letters.
    rows = [(np.arange(len(asked.sizes)), np.tile(np.array([_FAR, 0, 1], np.int8), (len(asked.sizes), 1)))]
    for i, length in enumerate(listed.sizes):
        if shared[i] >= len(rows) and not len(rows[-1][0]):
            continue
        del rows[shared[i] + 1 :]
        while len(rows) <= length and len(rows[-1][0]):
            alive, above = rows[-1]
            at = len(rows) - 1
            now = above + (letters[alive, at : at + 3] != listed.letters[i, at + 1])
            np.minimum(now[:, :2], above[:, 1:] + 1, out=now[:, :2])
            np.minimum(now[:, 1], now[:, 0] + 1, out=now[:, 1])
            np.minimum(now[:, 2], now[:, 1] + 1, out=now[:, 2])
            near = now.min(1) <= 1
            rows.append((alive[near], now[near]))
        if len(rows) <= length:
            continue
        found, last = rows[length]
        more = asked.sizes[found] - length
        fits = np.flatnonzero((np.abs(more) <= 1) & ((length == size) | (asked.sizes[found] == size)))
        fits = fits[last[fits, more[fits] + 1] == 1]
        if turned and len(fits):
            first = listed.texts[i][: size // 2]
            fits = fits[[not asked.texts[j].startswith(first) for j in found[fits]]]
        if len(fits):
            yield i, found[fits]


def near_words(words: DataFrame, block: int = 20_000) -> DataFrame:
    """Per word that has any: ``n_near``, how many words are one edit away, and ``nearest``, the commonest.

    ``words`` has distinct ``word`` and their count ``n``. ``nearest`` holds ``n`` and ``word``; of equally
    common words it is the smallest. Where more than ``block`` words share a half, they are
    searched for in blocks of about that many, each of which reads the list again.
    """
    size = F.explode(F.array(F.length("word"), F.length("word") - 1))
    sized = words.select("word", "n", size.alias("size")).filter("size > 0")
    half = F.when(F.col("half") == 0, F.expr("left(word, size div 2)")).otherwise(F.expr("right(word, size - size div 2)"))
    keyed = sized.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("half")).withColumn("key", half)
    keyed = materialize(keyed, "word-halves")
    keys = ["size", "half", "key"]
    crowds = keyed.groupBy(*keys).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("members"))
    keyed = keyed.join(crowds.filter("members > 1"), keys).drop("members")
    asked = keyed.withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")).withColumn("listed", F.lit(0))
    listed = keyed.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("listed", F.lit(1))
    order = F.when(F.col("half") == 0, F.col("word")).otherwise(F.reverse("word"))
    both = asked.unionByName(listed).select(*keys, "block", "listed", "word", "n", order.alias("order"))
    both = both.repartition(*keys, "block").sortWithinPartitions(*keys, "block", "listed", "order").drop("order")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, pending, asked = None, [], None
        for batch in batches:
            marks = [np.asarray(batch.column(c)) for c in ("size", "half", "block", "listed")]
            marks.append(np.asarray(batch.column("key").dictionary_encode().indices))
            changed = np.any([m[1:] != m[:-1] for m in marks], 0)
            cuts = np.concatenate([[0], np.flatnonzero(changed) + 1, [batch.num_rows]])
            found: list[tuple] = []
            for start, stop in zip(cuts[:-1], cuts[1:]):
                part = pa.Table.from_batches([batch.slice(start, stop - start)])
                now = tuple(part.column(c)[0].as_py() for c in (*keys, "block"))
                if now != group:
                    group, pending, asked = now, [], None
                if part.column("listed")[0].as_py() == 0:
                    pending.append(part)
                    continue
                asked = asked or Words.read(pa.concat_tables(pending))
                listed = Words.read(part)
                for i, near in scan(listed, asked, now[0], now[1] == 1):
                    top = near[asked.n[near] == asked.n[near].max()]
                    found.append((listed.texts[i], len(near), int(asked.n[top[0]]), min(asked.texts[top])))
            columns = list(zip(*found)) or [[]] * 4
            types = (pa.string(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["word", "n_near", "near_n", "near"]
            )

    found = both.mapInArrow(search, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), F.col("near").alias("word")))
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", F.struct((-F.col("best.minus")).alias("n"), "best.word").alias("nearest"))


def group_spellings(runs: DataFrame, least_letters: int = 5, least_count: int = 3, factor: int = 2) -> DataFrame:
    """Spelling variants among the words in the column ``word`` of ``runs``, one row per occurrence.

    Counts words of ``least_letters`` or more that occur ``least_count`` times or more. Two are near if
    one inserted, deleted or replaced letter makes them equal. The ``form`` of a word is the commonest near
    word, if it is ``factor`` times as common or more, else null; ``root`` is where following forms ends,
    the word itself without a form. Also returns the counts ``n`` and ``form_n`` and the number of near
    words, ``n_near``. Nulls are left out, other columns are ignored.
    """
    words = runs.groupBy("word").agg(F.count("*").alias("n"))
    words = materialize(words.filter((F.length("word") >= least_letters) & (F.col("n") >= least_count)), "words")
    near = words.join(near_words(words), "word", "left")
    better = F.col("nearest.n") >= factor * F.col("n")
    near = near.select(
        "word",
        F.when(better, F.col("nearest.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(better, F.col("nearest.n")).alias("form_n"),
    )
    near = materialize(near, "near-words")
    # Each round doubles how many forms are followed at once. A form is commoner than its word, so this ends.
    roots = near.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = materialize(roots, "roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    root = F.coalesce("root", "word").alias("root")
    return near.join(roots, "word", "left").select("word", "form", root, "n", "n_near", "form_n")
