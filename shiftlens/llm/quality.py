"""Score the quality of whole texts by attention over their passages.

A document's label does not say which of its passages earned it. The classifier therefore treats a
document as a bag of passages: it encodes every passage, learns from the document labels how much
attention each kind of passage deserves, and scores the attention-weighted mean of the passages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.subwords import SubwordModel, crc_remainder, sample_rows, subwords, sums, train
from shiftlens.llm.texthash import Groups, hash_words, slices


def encode_passages(texts: pa.Array, encoder: SubwordModel, passage_bytes: int):
    """Yield (first row, passage vectors grouped by text) for slices of the texts.

    A passage is a run of ``passage_bytes`` bytes; the last one may be shorter, and an empty text is
    one empty passage. Its vector holds the mean of its subwords' embeddings, the share of its words
    that repeat the word before, and its share of letters.
    """
    letters = np.zeros(256, np.float32)
    letters[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
    # Two dimensions at a time, so that the table being looked up stays in the processor's cache.
    tables = [encoder.embeddings[:, i : i + 2].copy() for i in range(0, encoder.embeddings.shape[1], 2)]
    for row, data, offsets in slices(texts):
        count = np.maximum(-(-np.diff(offsets) // passage_bytes), 1)
        first = np.concatenate([[0], np.cumsum(count)])
        within = np.arange(first[-1]) - np.repeat(first[:-1], count)
        cuts = np.append(np.repeat(offsets[:-1], count) + within * passage_bytes, offsets[-1])
        size = np.maximum(np.diff(cuts), 1)[:, None]
        found = subwords(data, cuts)
        buckets = found.values.astype(np.intp)
        totals = np.hstack([sums(table.take(buckets, axis=0), found.first) for table in tables])
        means = totals / np.maximum(np.diff(found.first), 1)[:, None]
        words = hash_words(data, cuts)
        again = np.zeros((len(words.values), 1), np.float32)
        again[1:, 0] = words.values[1:] == words.values[:-1]
        repeats = sums(again, words.first) / np.maximum(np.diff(words.first), 1)[:, None]
        yield row, Groups(np.hstack([means, repeats, sums(letters[data][:, None], cuts) / size]), first)


@dataclass
class AttentionModel:
    """Gated attention over passage vectors (``gate``, ``tanh``, ``attend``) and a logistic score."""

    encoder: SubwordModel
    passage_bytes: int
    centre: np.ndarray
    spread: np.ndarray
    parameters: dict[str, np.ndarray]

    def forward(self, passages: np.ndarray) -> tuple:
        p = self.parameters
        x = (passages - self.centre) / self.spread
        t, g = np.tanh(x @ p["tanh"]), 1 / (1 + np.exp(-x @ p["gate"]))
        return x, t, g, (t * g) @ p["attend"]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for whole texts."""
        out = np.zeros(len(texts))
        for row, passages in encode_passages(texts, self.encoder, self.passage_bytes):
            x, _, _, attention = self.forward(passages.values)
            weight = np.exp(np.clip(attention, -30, 30))[:, None].astype(np.float32)
            total = sums(np.hstack([x * weight, weight]), passages.first)
            value = total[:, :-1] / total[:, -1:] @ self.parameters["score"] + self.parameters["bias"]
            out[row : row + len(value)] = 1 / (1 + np.exp(-value))
        return out


def learn_attention(
    texts: list[str], labels: list[int], passage_bytes: int = 400, hidden: int = 12, epochs: int = 30, seed: int = 3
) -> AttentionModel:
    """Fit encoder, attention and score to document labels (0 or 1) in numpy."""
    encoder = train(texts, labels, epochs=4)
    bags = []
    for _, found in encode_passages(pa.array(texts, pa.string()), encoder, passage_bytes):
        bags += [found[i] for i in range(len(found.first) - 1)]
    everything = np.concatenate(bags)
    width = everything.shape[1]
    rng = np.random.default_rng(seed)
    p = {
        "tanh": rng.normal(0, 0.3, (width, hidden)),
        "gate": rng.normal(0, 0.3, (width, hidden)),
        "attend": np.zeros(hidden),
        "score": np.zeros(width),
        "bias": np.zeros(1),
    }
    model = AttentionModel(encoder, passage_bytes, everything.mean(0), everything.std(0) + 1e-3, p)
    momentum = {k: np.zeros_like(v) for k, v in p.items()}
    square = {k: np.zeros_like(v) for k, v in p.items()}
    step, batch = 0, 32
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for start in range(0, len(order), batch):
            grads = {k: 1e-4 * v for k, v in p.items()}
            for i in order[start : start + batch]:
                x, t, g, attention = model.forward(bags[i])
                weight = np.exp(attention - attention.max())
                weight /= weight.sum()
                mean = weight @ x
                error = (1 / (1 + np.exp(-(mean @ p["score"] + p["bias"][0]))) - labels[i]) / batch
                pull = error * weight * ((x - mean) @ p["score"])
                inner = pull[:, None] * p["attend"]
                grads["score"] += error * mean
                grads["bias"] += error
                grads["attend"] += pull @ (t * g)
                grads["tanh"] += x.T @ (inner * g * (1 - t * t))
                grads["gate"] += x.T @ (inner * t * g * (1 - g))
            step += 1
            for k, grad in grads.items():
                momentum[k] = 0.9 * momentum[k] + 0.1 * grad
                square[k] = 0.999 * square[k] + 0.001 * grad * grad
                p[k] -= 0.01 * momentum[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, sample_size: int = 4000, max_chars: int = 20_000) -> AttentionModel | float:
    """Fit on a sample of about ``sample_size`` labelled rows of at most ``max_chars`` characters.

    Rows with a null label or text are not used. If the sample lacks one of the labels there is
    nothing to learn, and the result is the share of label 1 (0.5 without any rows).
    """
    chosen = sample_rows(labels.filter("quality in (0, 1)").select("doc_id", "quality").distinct(), sample_size)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    table = rows.filter(F.length("text").between(1, max_chars)).select("text", "quality").limit(4 * sample_size).toPandas()
    if table.quality.nunique() < 2:
        return float(table.quality.mean()) if len(table) else 0.5
    return learn_attention(list(table.text), [int(x) for x in table.quality])


def quality_score(model: AttentionModel | float, text: str = "text") -> Column:
    """Probability of good quality for a text column; null counts as empty text."""
    if isinstance(model, float):
        return F.lit(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score(F.col(text))


def document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document; documents whose key's CRC-32 divides by 5 are held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit_quality(docs, labels.filter(crc_remainder("doc_id", 5) != 0))
    held_out = crc_remainder("doc_id", 5) == 0
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
