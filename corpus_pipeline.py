"""Prepare the document corpus for language-model training, stage by stage.

Each stage takes the documents that the one before it kept, written as Parquet and read again. All but
the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.decontamination import find_items
from shiftlens.llm.language import identify, learn_languages
from shiftlens.llm.line_dedup import drop_repeated_lines
from shiftlens.llm.lookup import without
from shiftlens.llm.mixing import balance
from shiftlens.llm.near_duplicates import near_duplicates
from shiftlens.session import in_small_batches, materialize


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    languages = learn_languages(in_small_batches(docs))
    return docs.filter(~identify(languages)["rejected"])


def fresh_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that repeat earlier ones, and documents of which nothing is left."""
    left = drop_repeated_lines(in_small_batches(docs))
    emptied = (F.size("removed_lines") > 0) & ~F.col("text").rlike(r"\S")
    left = left.filter(~F.coalesce(emptied, F.lit(False)))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and all without a ``doc_id``."""
    copies = near_duplicates(in_small_batches(docs)).filter(~F.col("kept")).select("doc_id").distinct()
    return without(docs, "doc_id", materialize(copies, "copies"))


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = find_items(in_small_batches(docs), spark.read.parquet(f"{tables_dir}/benchmark.parquet")).select("doc_id").distinct()
    return without(docs, "doc_id", materialize(leaks, "leaks"))


def balanced_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add how often to use each document in training, and drop those not to be used."""
    return balance(in_small_batches(docs), tables_dir).filter("copies > 0")


STAGES = [
    ("language", known_language),
    ("lines", fresh_lines),
    ("near_duplicates", one_of_each_group),
    ("benchmarks", unseen_benchmarks),
    ("mixture", balanced_mixture),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
