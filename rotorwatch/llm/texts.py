"""Shared helpers for reading and processing text in Spark and in Python workers."""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.shipping import ship_library

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, such as `documents`, from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric words."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def map_shingles(words_col: str, width: int, func: Callable[..., Column]) -> Column:
    """Apply `func` to each shingle of `width` words in an array. Shorter arrays have no shingles."""
    first_words = F.slice(
        words_col, 1, F.greatest(F.size(words_col) - width + 1, F.lit(0))
    )
    offsets = range(1, width)
    return F.transform(
        first_words,
        lambda word, i: func(
            word, *(F.get(words_col, i + offset) for offset in offsets)
        ),
    )


def document_id() -> Column:
    """Return the `doc_id` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def map_texts(
    docs: DataFrame,
    process_chunk: Callable[[pa.RecordBatch, list[bytes]], Batches],
    schema: str,
    extra_cols: Sequence[Column] = (),
    chunk_bytes: int = 4 << 20,
) -> DataFrame:
    """Call `process_chunk` with each chunk of documents and the chunk's UTF-8 encoded texts.

    Each chunk includes `doc_id` and `extra_cols`. It holds whole documents totalling about
    `chunk_bytes`, excluding the first, which bounds task memory regardless of Arrow batch size.

    Arrow batches are buffered several times in transit to Python, so this sets the session's batch
    size limit to 8 MB unless one is already configured. The limit does not affect results.
    """

    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            chunk_ids = (
                np.cumsum(batch["bytes"].to_numpy(), dtype=np.int64) // chunk_bytes
            )
            for _, start, count in zip(
                *np.unique(chunk_ids, return_index=True, return_counts=True)
            ):
                chunk = batch.slice(start, count)
                yield from process_chunk(chunk, chunk["text"].to_pylist())

    spark = docs.sparkSession
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    text = text_or_empty().cast("binary")
    texts = docs.select(
        document_id(), *extra_cols, text.alias("text"), F.length(text).alias("bytes")
    )
    return texts.mapInArrow(process_partition, schema)


class WordCache(dict):
    """Bounded cache that memoizes `compute` for each word.

    Frequent words tend to appear first, so a full cache evicts the newest quarter of its entries.
    The default capacity uses about 110 MB and stays just below the next dict resize threshold.
    """

    LONGEST_WORD = 48

    def __init__(self, compute: Callable, capacity: int = 690_000) -> None:
        self._compute = compute
        self._capacity = capacity

    def __missing__(self, word: str | bytes):
        value = self._compute(word)
        if len(word) <= self.LONGEST_WORD:
            if len(self) >= self._capacity:
                for _ in range(self._capacity // 4 + 1):
                    self.popitem()
            self[word] = value
        return value


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name
