"""Identify the language of whole texts, with a calibrated rejection of doubtful ones."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.subwords import SubwordModel, crc_remainder, sample_rows, train

UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Predictions scored under ``threshold`` are rejected."""

    model: SubwordModel
    threshold: float


def learn_languages(
    labelled: DataFrame, sample_size: int = 4000, max_chars: int = 20_000, wrong: float = 0.5
) -> LanguageModel:
    """Fit on a sample of about ``sample_size`` rows with a ``lang`` and at most ``max_chars`` characters.

    A further sample of the same size sets the rejection threshold: the highest score under which a share of
    ``wrong`` of the predictions, or more, is false. Where none are false, nothing is rejected. Rows with a null text or language are not used;
    without usable rows the model knows no language and finds every text undetermined.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & F.length("text").between(1, max_chars))
    rows = sample_rows(usable.select("doc_id", "lang", "text"), 2 * sample_size)
    table = rows.select("lang", "text").toPandas()
    fit, check = table.iloc[::2], table.iloc[1::2]
    model = train(list(fit.text), list(fit.lang))
    threshold = 0.0
    if len(check) and len(model.classes) > 1:
        found = model.posteriors(pa.array(check.text, pa.string()))
        right = np.array(model.classes)[found.argmax(1)] == check.lang.to_numpy()
        order = found.max(1).argsort(kind="stable")
        false = np.flatnonzero(np.cumsum(~right[order]) >= wrong * np.arange(1, len(order) + 1))
        if len(false):
            threshold = float(np.nextafter(found.max(1)[order[false[-1]]], 2))
    return LanguageModel(model, threshold)


def identify(languages: LanguageModel, text: str = "text") -> Column:
    """Column of structs (``lang``, ``score``, ``rejected``) for a text column.

    A text that is null or has no letter is undetermined, with score 0, and rejected.
    """

    @F.arrow_udf("lang string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        known = languages
        if not known.model.classes:
            lang, score = np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        else:
            found = known.model.posteriors(texts)
            lang, score = np.array(known.model.classes)[found.argmax(1)], found.max(1)
        columns = [pa.array(lang.astype(object), pa.string()), pa.array(score), pa.array(score < known.threshold)]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "rejected"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return F.when(has_letter, predict(F.col(text))).otherwise(nothing)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the documents.

    The rest, documents whose key's CRC-32 leaves 2 when divided by 4, is held out to measure accuracy.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = crc_remainder("doc_id", 4) == 2
    languages = learn_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(languages).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected"
    )
