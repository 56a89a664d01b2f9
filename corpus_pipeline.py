"""Pipeline that turns raw documents into packed training sequences.

The stages are toxicity filtering, exact deduplication, near deduplication and packing. Each
stage's output is written to Parquet and read back, so a stage never recomputes an earlier one.
"""

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.llm import exact_dedup, packing, simhash
from rotorwatch.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    REJECTED_CATEGORIES,
    toxicity_chain,
)
from rotorwatch.llm.texts import read_table, get_tokenizer_path
from rotorwatch.session import stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled documents in `sf_dir`.

    Only the text is classified, with null treated as empty. Duplicate rows get the same outcome.
    """
    return toxicity_chain(spark, sf_dir).drop_rejected(docs, REJECTED_CATEGORIES)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the row with the smallest id.

    Null and empty texts are equal, null ids sort last, and identical rows are reduced to one.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each SimHash cluster (4-word shingles, Hamming distance up to 4).

    Texts without words form one cluster. Rows that share an id are kept or dropped together, and
    rows with a null id are always kept.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks packed into 4,096-token sequences that preserve the source mix.

    A null or empty text becomes one end-of-document token. Null counts as a separate source.
    """
    return packing.pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks.

    The filtering stages preserve all input columns. Empty input produces an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
