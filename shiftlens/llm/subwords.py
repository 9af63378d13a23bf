"""Averaged embeddings of hashed subwords with a linear softmax on top, trained in numpy.

The subwords of a text are all runs of three and of four bytes. The model is small, so it is trained
on the driver from a bounded sample of labelled texts; Spark tasks then apply it to whole texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.llm.texthash import Groups, slices

BITS = 15
RUN = 1 << 17  # subwords looked up at once, so that the rows found stay few
_SPREAD = np.uint32(0x9E3779B1)
_GAP = 3  # white space between two texts, so that no subword spans both


def subwords(data: np.ndarray, offsets: np.ndarray) -> Groups:
    """Buckets of the subwords of each text; an empty text has none."""
    sizes = np.diff(offsets)
    padded = np.full(len(data) + _GAP * (len(sizes) + 1), 0x20, np.uint32)
    padded[np.arange(len(data)) + np.repeat(np.arange(1, len(sizes) + 1) * _GAP, sizes)] = data
    three = padded[:-3] | padded[1:-2] << np.uint32(8) | padded[2:-1] << np.uint32(16)
    four = three | padded[3:] << np.uint32(24)
    buckets = np.empty((len(three), 2), np.uint32)
    buckets[:, 0], buckets[:, 1] = three * _SPREAD, (four ^ np.uint32(0x5BD1E995)) * _SPREAD
    first = 2 * (offsets + np.arange(len(offsets)) * _GAP)
    return Groups(buckets.ravel() >> np.uint32(32 - BITS), first)


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the rows of each group; zeros for an empty one."""
    out = np.zeros((len(first) - 1, values.shape[1]), np.float32)
    full = np.diff(first) > 0
    if full.any():
        out[full] = np.add.reduceat(values[: first[-1]], first[:-1][full], axis=0)
    return out


def looked_up_sums(table: np.ndarray, found: Groups) -> np.ndarray:
    """Sum of the ``table`` rows that the values of each group point to."""
    out = np.zeros((len(found.first) - 1, table.shape[1]), np.float32)
    for start in range(0, len(found.values), RUN):
        values = found.values[start : start + RUN]
        low = np.searchsorted(found.first, start, "right") - 1
        high = np.searchsorted(found.first, start + len(values), "left")
        out[low:high] += sums(table[values], np.clip(found.first[low : high + 1] - start, 0, len(values)))
    return out


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


@dataclass
class SubwordModel:
    """``embeddings`` of subwords, and ``weights`` and ``bias`` of the ``classes``."""

    classes: list
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Class probabilities of whole texts, one row each."""
        table = (self.embeddings @ self.weights).astype(np.float32)
        out = np.zeros((len(texts), len(self.classes)))
        for row, data, offsets in slices(texts):
            found = subwords(data, offsets)
            total = looked_up_sums(table, found)
            count = np.maximum(np.diff(found.first), 1)[:, None]
            out[row : row + len(total)] = softmax((total / count + self.bias) / self.temperature)
        return out


def train(
    texts: Sequence[str], labels: Sequence, dimensions: int = 16, epochs: int = 6, rate: float = 0.5, seed: int = 7
) -> SubwordModel:
    """Fit by stochastic gradient descent; a fifth of the texts only sets the temperature.

    The temperature is the one under which the probabilities of those texts' true labels are likeliest.
    """
    classes = sorted(set(labels))
    rng = np.random.default_rng(seed)
    size = 1 << BITS
    model = SubwordModel(
        classes,
        rng.normal(0, 0.1, (size, dimensions)).astype(np.float32),
        np.zeros((dimensions, len(classes)), np.float32),
        np.zeros(len(classes), np.float32),
    )
    if len(classes) < 2:
        return model
    truth = np.array([classes.index(x) for x in labels])
    held = np.arange(len(texts)) % 5 == 4
    bags = []
    for text in texts:
        data = np.frombuffer(text.encode(), np.uint8)
        found, counts = np.unique(subwords(data, np.array([0, len(data)])).values, return_counts=True)
        bags.append((found, (counts / counts.sum()).astype(np.float32)))
    order = np.flatnonzero(~held)
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for i in rng.permutation(order):
            found, share = bags[i]
            rows = model.embeddings[found]
            mean = share @ rows
            error = softmax(mean @ model.weights + model.bias)
            error[truth[i]] -= 1
            back = model.weights @ error
            model.weights -= step * np.outer(mean, error)
            model.bias -= step * np.float32(0.1) * error
            # A mean passes each subword only a small share of the error: scale it up to a step of its own.
            model.embeddings[found] = rows - step * np.minimum(share * 100, 1)[:, None] * back
    if held.any():
        known = np.flatnonzero(held)
        raw = np.stack([bags[i][1] @ model.embeddings[bags[i][0]] for i in known]) @ model.weights + model.bias
        likelihood = {
            t: np.log(softmax(raw / t)[np.arange(len(known)), truth[known]] + 1e-12).sum()
            for t in np.geomspace(0.05, 20, 60)
        }
        model.temperature = float(max(likelihood, key=likelihood.get))
    return model


def sample_rows(rows: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """About ``size`` rows, and never over twice as many, chosen by a hash of their key."""
    total = rows.count()
    share = int(min(1.0, size / max(total, 1)) * 1_000_000)
    return rows.filter(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < share).limit(2 * size)


def crc_remainder(key: str, divisor: int) -> Column:
    """Remainder of the CRC-32 of a key written as text; null keys count as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % divisor
