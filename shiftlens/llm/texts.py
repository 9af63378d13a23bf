"""Read the documents whose texts the corpus operators work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftlens.session import in_small_batches


def read_texts(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """``doc_id``, ``text`` and ``columns`` of the documents table, in small batches."""
    return in_small_batches(spark.read.parquet(f"{tables_dir}/documents.parquet")).select("doc_id", "text", *columns)
