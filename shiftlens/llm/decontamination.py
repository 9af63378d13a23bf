"""Find documents that contain benchmark items.

A short item and a long document are hardly similar as sets, so documents are searched in windows.
Items are partitioned by size into powers of two; those of a class are sought in overlapping windows
of twice its size, one of which holds any passage of that size whole. MinHash registers that an item
shares with a window make a candidate, and the exact share of the item's shingles settles it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shiftlens.llm.texthash import Groups, hash_shingles, hash_words, mix, slices

SMALLEST = 3  # items of up to 8 shingles make up the first size class


@dataclass
class ItemIndex:
    """Shingle sets of a block of items, and for each size class its registers and their items."""

    ids: list
    sets: list[np.ndarray]
    classes: dict[int, tuple[np.ndarray, np.ndarray]]


def _registers(shingles: np.ndarray, starts: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Smallest hash under each function between each two starts."""
    out = np.empty((len(starts), len(multipliers)), np.uint64)
    for k, multiplier in enumerate(multipliers):
        out[:, k] = np.minimum.reduceat(shingles * multiplier, starts)
    return out


def _every(first: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of runs of ``step`` values within each group, and where each group's runs start."""
    count = -(-np.diff(first) // step)
    runs = np.concatenate([[0], np.cumsum(count)])
    return np.repeat(first[:-1], count) + (np.arange(runs[-1]) - np.repeat(runs[:-1], count)) * step, runs


def index_items(ids: list, texts: list[str], size: int, multipliers: np.ndarray) -> ItemIndex:
    sets = [
        np.unique(shingles[i])
        for _, data, offsets in slices(pa.array(texts, pa.string()))
        for shingles in [hash_shingles(hash_words(data, offsets), size)]
        for i in range(len(offsets) - 1)
    ]
    count = np.array([len(s) for s in sets])
    level = np.maximum(np.ceil(np.log2(np.maximum(count, 1))).astype(int), SMALLEST)
    classes = {}
    for c in np.unique(level[count > 0]):
        items = np.flatnonzero((level == c) & (count > 0))
        values = np.stack([(sets[i][:, None] * multipliers).min(0) for i in items]).ravel()
        order = np.argsort(values)
        classes[int(c)] = values[order], np.repeat(items, len(multipliers))[order]
    return ItemIndex(ids, sets, classes)


def _candidates(shingles: Groups, index: ItemIndex, multipliers: np.ndarray) -> np.ndarray:
    """Distinct (text, item) pairs that share a register in some window."""
    starts, first = _every(shingles.first, 1 << SMALLEST)
    blocks, found = _registers(shingles.values, starts, multipliers), []
    for level in range(SMALLEST, max(index.classes) + 1):
        if level in index.classes:
            known, items = index.classes[level]
            windows = blocks.copy()
            inner = np.ones(len(blocks), bool)
            inner[first[1:][first[1:] > 0] - 1] = False
            inner = np.flatnonzero(inner)
            windows[inner] = np.minimum(blocks[inner], blocks[inner + 1])
            likely = np.zeros(1 << 20, bool)
            likely[known >> np.uint64(44)] = True
            at = np.flatnonzero(likely[windows.ravel() >> np.uint64(44)])
            value = windows.ravel()[at]
            left, right = np.searchsorted(known, value), np.searchsorted(known, value, "right")
            text = np.searchsorted(first, at // len(multipliers), "right") - 1
            times = right - left
            entry = np.repeat(left - np.cumsum(times) + times, times) + np.arange(times.sum())
            found.append(np.stack([np.repeat(text, times), items[entry]], 1))
        starts, first = _every(first, 2)
        blocks = np.minimum.reduceat(blocks, starts, axis=0)
    return np.unique(np.concatenate(found), axis=0)


def find_items(
    docs: DataFrame, items: DataFrame, containment: float = 0.8, size: int = 5, registers: int = 64, block: int = 20_000
) -> DataFrame:
    """Pairs ``doc_id``, ``item_id``, ``containment`` where a document holds that share of an item's shingles.

    Shingles are runs of ``size`` words in lower case; a text with fewer words is a single shingle, so an item that
    short is only found in a document equal to it. The items, a query set, are read in blocks of
    ``block`` rows, and every block meets all documents. A passage whose parts lie far apart, outside
    one window, can be missed; one in a single piece is missed with a chance of about
    ``(1 - containment / 4) ** registers``. Null and empty texts, on either side, match nothing.
    Repeated rows give repeated pairs.
    """
    multipliers = mix(np.arange(1, registers + 1, dtype=np.uint64)) | np.uint64(1)
    doc_type, item_type = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (items, "item_id")))
    schema = f"doc_id {doc_type}, item_id {item_type}, containment double"
    id_type = to_arrow_type(items.schema["item_id"].dataType)

    def search(index: ItemIndex) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, matched, shares = [], [], []
                for row, data, offsets in slices(batch.column("text")):
                    shingles = hash_shingles(hash_words(data, offsets), size)
                    if not len(shingles.values):
                        continue
                    for text, item in _candidates(shingles, index, multipliers):
                        share = np.isin(index.sets[item], shingles[text]).mean()
                        if share >= containment:
                            rows.append(row + text)
                            matched.append(index.ids[item])
                            shares.append(share)
                ids = batch.column("doc_id").take(pa.array(rows, pa.int64()))
                found = pa.array(matched, id_type), pa.array(shares, pa.float64())
                yield pa.RecordBatch.from_arrays([ids, *found], ["doc_id", "item_id", "containment"])

        return docs.select("doc_id", F.lower("text").alias("text")).mapInArrow(find, schema)

    result, held = docs.sparkSession.createDataFrame([], schema), []

    def add(result: DataFrame) -> DataFrame:
        index = index_items([r.item_id for r in held], [r.text for r in held], size, multipliers)
        return result.union(search(index)) if index.classes else result

    for row in items.select("item_id", F.lower("text").alias("text")).filter("length(text) > 0").toLocalIterator():
        held.append(row)
        if len(held) == block:
            result, held = add(result), []
    return add(result) if held else result


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_items(docs, items)
