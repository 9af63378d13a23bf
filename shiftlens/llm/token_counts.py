"""Token counts of whole texts without producing token ids.

Texts are made of words that repeat, and no token of the tokenizer spans white space. So each task
splits its texts at white space, has the tokenizer count the pieces of every distinct word once, and
sums these counts over each text's word frequencies. Word counts are kept for the length of the task
up to ``max_words`` words and then started afresh, which bounds memory and changes no result.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters at which Python splits words although the tokenizer sees no white space there.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def count_tokens(
    docs: DataFrame, vocabulary: bytes, token_limit: int = 2048, batch_words: int = 100_000, max_words: int = 500_000
) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    ``vocabulary`` is the content of a tokenizer file (JSON) whose pieces end at white space. Begin and
    end tokens are not added; special strings inside a text count as the tokenizer takes them by
    default. A null text counts as empty: no bytes, no tokens. Rows are kept as they are, repeated
    ones included, and other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        whole = re.compile("|".join([_SEPARATORS.pattern, *map(re.escape, special)]))
        pieces: dict[str, int] = {}

        def learn(words: list[str]) -> None:
            for start in range(0, len(words), 10_000):
                part = words[start : start + 10_000]
                found = tokenizer.encode_batch_fast(part, add_special_tokens=False)
                pieces.update(zip(part, map(len, found)))

        def totals(texts: list[str]) -> Iterator[int]:
            split = [None if whole.search(t) else Counter(t.split()) for t in texts]
            learn(list({w for words in split if words for w in words if w not in pieces}))
            for text, words in zip(texts, split):
                if words is None:
                    yield len(tokenizer.encode(text, add_special_tokens=False))
                else:
                    yield sum(n * pieces[w] for w, n in words.items())

        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            sizes = [len(t.encode()) for t in texts]
            tokens: list[int] = []
            start, held = 0, 0
            for stop, size in enumerate(sizes, 1):
                held += size
                if held >= 8 * batch_words or stop == len(texts):
                    if len(pieces) > max_words:
                        pieces.clear()
                    tokens += totals(texts[start:stop])
                    start, held = stop, 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.select("doc_id", "text")
        .mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > token_limit)
    )


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document with the lower-casing word vocabulary."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, "rb") as file:
        vocabulary = file.read()
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary)
