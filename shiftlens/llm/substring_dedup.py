"""Remove word sequences that repeat an earlier document, by fixed-block anchors.

Cut a text into blocks of half of ``length`` words, rounded up: then any run of ``length`` words in it holds
a whole block. So only these blocks are indexed, and every run of as many words in any document is looked
up among them. Where one is found, the hit is extended: the
``length`` words at each place around it are compared with those around the same block elsewhere. Places
next to each other join up to the maximal repeat.

Blocks are looked up in buckets of hashes, each a bounded share of the corpus, to which a slice of texts
sends a hash once. What comes back is one bit for each of a fixed number of slots. Under very many repeats
that lets more places through to the comparison, which alone decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shiftlens.llm.lookup import fresh_name, left_join
from shiftlens.llm.texthash import hash_shingles, hash_words, slices
from shiftlens.llm.texts import read_texts
from shiftlens.session import materialize

SLOT_BITS = 27
BUCKET_BYTES = 1 << 23
_SLICE = 1 << 20
_WIDTH = 5  # bytes of a hash that are sent
_INDEXED, _REPEATED = np.uint64(1), np.uint64(2)


def _merge(hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes; their two lowest bits say if any copy is indexed and if there are several."""
    hashes = np.sort(hashes)
    new = np.flatnonzero(np.concatenate([[True], hashes[1:] >> np.uint64(2) != hashes[:-1] >> np.uint64(2)]))
    merged = np.bitwise_or.reduceat(hashes, new)
    return np.where(np.diff(new, append=len(hashes)) > 1, merged | _REPEATED, merged)


def _pack(hashes: np.ndarray) -> bytes:
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_WIDTH].tobytes()


def _unpack(parts: list[bytes]) -> np.ndarray:
    packed = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, _WIDTH)
    return np.pad(packed, ((0, 0), (0, 8 - _WIDTH))).view("<u8").ravel()


def shared_blocks(docs: DataFrame, block: int) -> np.ndarray:
    """A bit for each slot of a block hash: whether an indexed block of that hash also occurs elsewhere."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A power of two, so that each bucket has slots of its own.
    bits = min(max(int(size // BUCKET_BYTES).bit_length(), 3), SLOT_BITS - 3)
    rest = 8 * _WIDTH - 2  # bits of a hash that are sent beside the number of its bucket

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in slices(batch.column("text"), _SLICE):
                blocks = hash_shingles(hash_words(data, offsets, fold_case=False), block)
                if not len(blocks.values):
                    continue
                place = np.arange(len(blocks.values)) - np.repeat(blocks.first[:-1], np.diff(blocks.first))
                known = blocks.values >> np.uint64(64 - bits - rest) << np.uint64(2)
                hashes = _merge(known | (place % block == 0).astype(np.uint64))
                cuts = np.searchsorted(hashes >> np.uint64(rest + 2), np.arange((1 << bits) + 1, dtype=np.uint64))
                full = np.flatnonzero(np.diff(cuts))
                parts = [_pack(hashes[cuts[i] : cuts[i + 1]]) for i in full]
                yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(parts, pa.binary())], ["bucket", "hashes"])

    def compare(group: pa.Table) -> pa.Table:
        hashes = _merge(_unpack(group.column("hashes").to_pylist()))
        found = hashes[hashes & np.uint64(3) == _INDEXED | _REPEATED]
        flags = np.zeros(1 << (SLOT_BITS - bits), bool)
        flags[found >> np.uint64(rest + 2 - SLOT_BITS + bits)] = True
        return pa.table({"bucket": group.column("bucket")[:1], "flags": pa.array([np.packbits(flags).tobytes()], pa.binary())})

    sent = docs.select("text").mapInArrow(send, "bucket int, hashes binary")
    out = np.zeros((1 << bits, 1 << (SLOT_BITS - bits - 3)), np.uint8)
    for row in sent.groupBy("bucket").applyInArrow(compare, "bucket int, flags binary").toLocalIterator():
        out[row.bucket] = np.frombuffer(row.flags, np.uint8)
    return out.ravel()


def repeated_passages(docs: DataFrame, length: int = 13) -> DataFrame:
    """``doc_id`` and ``passages``: which words also stand, in the same order, in a document of smaller id.

    A passage gives its ``first`` word, from 0, and the word after its last one, ``stop``. It has ``length``
    words or more, and every run of ``length`` in it begins in some earlier document. Words are compared
    as they are, split at ASCII white space. Documents without such words, or without an id, have no row.
    """
    block = (length + 1) // 2
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    shared = shared_blocks(docs, block)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column("text")):
                words = hash_words(data, offsets, fold_case=False)
                if len(words.values) < length:
                    continue
                blocks = hash_shingles(words, block)
                count = np.diff(words.first)
                slot = (blocks.values >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
                hits = np.concatenate([[0], np.cumsum(shared[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1)])
                windows = np.maximum(count - length + 1, 0)
                text = np.repeat(np.arange(len(count)), windows)
                place = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
                head = blocks.first[text] + place
                near = np.flatnonzero(hits[head + length - block + 1] > hits[head])
                if not len(near):
                    continue
                head, text, place = head[near], text[near], place[near]
                columns = [batch.column("doc_id").take(pa.array(row + text)), pa.array(place, pa.int32())]
                # The runs at both ends of a window cover it, so together they stand for it. 96 bits will do.
                columns.append(pa.array(blocks.values[head].view(np.int64)))
                columns.append(pa.array(blocks.values[head + length - block].astype(np.uint32).view(np.int32)))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "place", "head", "tail"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    windows = docs.mapInArrow(read, f"doc_id {id_type}, place int, head long, tail int")
    source = F.min("doc_id").over(Window.partitionBy("head", "tail"))
    repeats = windows.withColumn("source", source).filter("source < doc_id")

    @F.arrow_udf("array<struct<first: int, stop: int>>")
    def join_up(places: pa.Array) -> pa.Array:
        out = []
        for found in places:
            at = np.sort(np.asarray(found.values))
            breaks = np.flatnonzero(np.diff(at) > length)
            firsts = at[np.concatenate([[0], breaks + 1])]
            stops = at[np.concatenate([breaks, [len(at) - 1]])] + length
            out.append([{"first": int(a), "stop": int(b)} for a, b in zip(firsts, stops)])
        return pa.array(out, pa.list_(pa.struct([("first", pa.int32()), ("stop", pa.int32())])))

    return repeats.groupBy("doc_id").agg(F.collect_list("place").alias("places")).select("doc_id", join_up("places").alias("passages"))


def drop_repeated_passages(docs: DataFrame, length: int = 13) -> DataFrame:
    """``docs`` with ``passages`` as found by ``repeated_passages``, and the text without them.

    ``text`` becomes the words that stay, joined by one space; ``n_words`` counts those before and
    ``n_removed`` those taken out. A null text counts as empty. Columns of these names are replaced.
    Rows that share a ``doc_id`` should have the same text.
    """
    found = materialize(repeated_passages(docs, length), "passages")
    result = fresh_name(docs, "result")

    @F.arrow_udf("text string, n_words long, n_removed long")
    def remove(texts: pa.Array, passages: pa.Array) -> pa.Array:
        out = []
        for text, gone in zip(texts, passages):
            words = (text.as_py() or "").encode().split()
            kept, after = [], 0
            for passage in gone.as_py() or ():
                kept += words[after : passage["first"]]
                after = passage["stop"]
            kept += words[after:]
            out.append({"text": b" ".join(kept).decode(), "n_words": len(words), "n_removed": len(words) - len(kept)})
        return pa.array(out, pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))

    joined = left_join(docs.drop("passages"), "doc_id", found).withColumn(result, remove("text", "passages"))
    parts = {name: F.col(result)[name] for name in ("text", "n_words", "n_removed")}
    return joined.withColumns(parts).drop(result)


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of words of each document, how many repeat earlier ones, and a digest of the rest."""
    kept = drop_repeated_passages(read_texts(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
