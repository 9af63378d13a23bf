"""Exact nearest neighbours of binary codes by multi-index hashing.

A vector's code is the sign of each element. Codes are cut into segments of 16 bits, each with its own
index. If a code differs from the query in fewer than m * (r + 1) bits, one of its m segments differs
in at most r. So the search visits segment values at distance 0, 1, 2, ... and ends once the k-th
nearest code found so far lies within the distance that is covered for certain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftlens.session import materialize

_VALUES = 1 << 16


class SegmentIndex:
    """Codes (rows of 16-bit segments), findable by the value of any segment."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(column, kind="stable") for column in codes.T]
        self.count = [np.bincount(column, minlength=_VALUES) for column in codes.T]
        self.start = [np.cumsum(count) - count for count in self.count]
        weight = np.bitwise_count(np.arange(_VALUES, dtype=np.uint16))
        self.flips = [np.flatnonzero(weight == r).astype(np.uint16) for r in range(17)]

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of the k nearest codes and of all that tie with the k-th."""
        segments = len(query)
        distance = np.full(len(self.codes), 255, np.uint8)
        for radius, flips in enumerate(self.flips):
            for s in range(segments):
                values = flips ^ query[s]
                count = self.count[s][values]
                values, count = values[count > 0], count[count > 0]
                entry = np.repeat(self.start[s][values] - np.cumsum(count) + count, count) + np.arange(count.sum())
                rows = self.order[s][entry]
                distance[rows] = np.bitwise_count(self.codes[rows] ^ query).sum(1)
            covered = segments * (radius + 1) - 1
            if np.count_nonzero(distance <= covered) >= min(k, len(distance)):
                break
        limit = np.partition(distance, min(k, len(distance)) - 1)[min(k, len(distance)) - 1]
        found = np.flatnonzero(distance <= limit)
        return found, distance[found]


def sign_codes(vectors: DataFrame, dimensions: int) -> DataFrame:
    """``vec_id`` and ``code`` of each vector; bits for missing elements are 0, and a null vector is left out."""
    width = -(-dimensions // 16) * 16

    @F.arrow_udf("binary")
    def encode(arrays: pa.Array) -> pa.Array:
        bits = np.zeros((len(arrays), width), bool)
        lengths = np.asarray(arrays.value_lengths())
        flat = np.asarray(arrays.flatten().fill_null(0)) > 0
        within = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        row = np.repeat(np.arange(len(arrays)), lengths)
        bits[row[within < dimensions], within[within < dimensions]] = flat[within < dimensions]
        return pa.array([row.tobytes() for row in np.packbits(bits, axis=1)], pa.binary())

    return vectors.filter("embedding is not null").select("vec_id", encode("embedding").alias("code"))


def nearest_codes(
    vectors: DataFrame, queries: DataFrame, k: int = 10, dimensions: int = 64, block: int = 4096
) -> DataFrame:
    """For each query the ``k`` other vectors nearest by Hamming distance, ties by smaller ``vec_id``.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``, ``vec_id``,
    ``distance``; fewer than ``k`` rows if there are fewer other vectors. Equal codes are searched once,
    so a vector that makes up much of the table costs no more than another. Repeated rows with the same
    ``vec_id`` and code count once. The query set is read in blocks of ``block`` codes.
    """
    spark = vectors.sparkSession
    order = Window.partitionBy("code").orderBy("vec_id")
    # Of the vectors with one code, only the first k + 1 can be among the neighbours of anything.
    first = sign_codes(vectors, dimensions).distinct().withColumn("n", F.row_number().over(order)).filter(F.col("n") <= k + 1)
    codes = materialize(first.groupBy("code").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vector-codes")
    asked = materialize(sign_codes(queries, dimensions).distinct(), "query-codes")
    schema = "query binary, code binary, distance int"

    def search(wanted: list[bytes]) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                column = batch.column("code")
                known = np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), -1)
                if not len(known):
                    continue
                index, rows, asked_for, distances = SegmentIndex(known), [], [], []
                for code in wanted:
                    found, distance = index.nearest(np.frombuffer(code, np.uint16), k + 1)
                    rows.append(found)
                    distances.append(distance)
                    asked_for += [code] * len(found)
                near = pa.array(np.concatenate(distances), pa.int32())
                hits = [pa.array(asked_for, pa.binary()), column.take(pa.array(np.concatenate(rows))), near]
                yield pa.RecordBatch.from_arrays(hits, ["query", "code", "distance"])

        return codes.select("code").mapInArrow(find, schema)

    hits, held = spark.createDataFrame([], schema), []
    for row in asked.select("code").distinct().toLocalIterator():
        held.append(bytes(row.code))
        if len(held) == block:
            hits, held = hits.union(search(held)), []
    hits = hits.union(search(held)) if held else hits
    by_distance = Window.partitionBy("query").orderBy("distance", "vec_id")
    near = hits.join(codes, "code").select("query", "distance", F.explode("ids").alias("vec_id"))
    near = near.withColumn("n", F.row_number().over(by_distance)).filter(F.col("n") <= k + 1)
    pairs = asked.select(F.col("vec_id").alias("query_id"), F.col("code").alias("query")).join(near, "query")
    rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy("distance", "vec_id"))
    ranked = pairs.filter(~F.col("query_id").eqNullSafe(F.col("vec_id"))).withColumn("rank", rank)
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "distance")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every embedding whose id divides by 50."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_codes(vectors, vectors.filter("vec_id % 50 = 0"))
