"""Named queries that run each corpus operator on a full table from a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.llm import (
    embedding_dedup,
    exact_dedup,
    licenses,
    packing,
    segmentation,
    simhash,
    token_counts,
    toxicity,
    warc,
)
from rotorwatch.llm.texts import read_table, get_tokenizer_path
from rotorwatch.session import new_work_dir

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
# Order matters: the chain predicts junk first and feeds the result to the toxicity classifier.
CATEGORIES = ("junk", "toxic")
REJECTED_CATEGORIES = ("toxic",)


def toxicity_chain(spark: SparkSession, data_dir: str) -> toxicity.ClassifierChain:
    """Train the classifier chain on the labelled documents in `data_dir`."""
    labels = read_table(spark, data_dir, "labels").withColumn(
        "junk", 1 - F.col("quality")
    )
    return toxicity.train_chain(
        read_table(spark, data_dir, "documents"), labels, CATEGORIES
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's junk and toxicity probabilities and whether it is rejected as toxic."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity_chain(spark, data_dir).classify(docs, REJECTED_CATEGORIES)


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors that share a label and are linked by a cosine similarity of at least 0.98."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return the records."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path, datetime.now(UTC))
    read_result = warc.read_archives(spark, path, with_payloads=False)
    if gap := read_result.gaps.first():
        raise OSError(
            f"{gap.file} was just written, but has damage at {gap.offset}: {gap.damage}"
        )
    return warc.resolve_revisits(read_result.records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the common licenses that each document mentions or quotes."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document, with a round-trip check."""
    docs = read_table(spark, data_dir, "documents")
    return segmentation.sample_segmentations(docs, get_tokenizer_path(PIECE_MODEL))


def simhash_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by SimHash of 4-word shingles, linking those within Hamming distance 4."""
    return simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents with identical text, ignoring whitespace, and flag the one to keep."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return each piece's position."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the WordPiece tokens in each document."""
    vocabulary = token_counts.read_vocabulary(get_tokenizer_path(PIECE_MODEL))
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary
    )
