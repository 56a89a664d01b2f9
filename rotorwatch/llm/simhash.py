"""Near-duplicate detection using SimHash fingerprints and exact vantage-point tree search.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, and each
shard emits a spanning forest of its close pairs, so large duplicate clusters never expand into all
pairwise edges.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwatch.llm.components import Forest, connected_components
from rotorwatch.llm.texts import Batches, map_texts
from rotorwatch.llm.vantage_trees import (
    ShardTree,
    build_bit_blocks,
    find_close_index_pairs,
)
from rotorwatch.operators.joins import broadcast_if_small, join_lookup
from rotorwatch.session import get_parallelism, stored
from rotorwatch.shipping import ship_library

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
POINTS_PER_SHARD = 500_000

_shingle_hash = partial(xxhash.xxh64_intdigest, seed=42)
_SHINGLE_BATCH_SIZE = 65_535
_MIN_SHARD_SIZE = 4_096
_SAMPLES_PER_SHARD = 64
_MAX_SAMPLE_SIZE = 1_000_000

IndexPairs = Iterator[tuple[np.ndarray, np.ndarray]]


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_points: int = POINTS_PER_SHARD,
) -> DataFrame:
    """Return `doc_id`, hex `fingerprint`, `component_id` and `kept` for every input row.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`. Each
    connected component is identified by its smallest id, and that document is kept. Texts with no
    words have fingerprint zero and are matched as usual. Rows that share an id count as one
    document with all their edges. A row with a null id is never matched: it has no component and
    is kept.
    """
    fingerprints = stored(compute_fingerprints(docs, shingle_words))
    rows_with_id = fingerprints.where(F.col("doc_id").isNotNull())
    points = stored(
        rows_with_id.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
    )
    duplicates = points.where("copies > 1").withColumnRenamed("doc_id", "right")
    exact_matches = join_lookup(
        rows_with_id, duplicates, ["fingerprint"], "doc_id", row_counts="copies"
    )
    # Materialize here: two Python operators in one stage would double each executor's Python
    # workers, which then stay alive.
    near_matches = stored(
        _search_shards(points, max_distance, shard_points, _emit_spanning_links)
    )
    edges = near_matches.unionByName(
        exact_matches.select(F.col("doc_id").alias("left"), "right")
    )

    components = connected_components(edges).withColumnRenamed("node", "doc_id")
    return fingerprints.join(broadcast_if_small(components), "doc_id", "left").select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("component_id").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one document per component. Rows that share an id are kept or dropped together."""
    clusters = find_near_duplicates(docs, shingle_words, max_distance)
    duplicate_ids = broadcast_if_small(
        stored(clusters.where(~F.col("kept")).select("doc_id"))
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `doc_id` and `fingerprint`, a signed 64-bit integer.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A fingerprint bit is set if it is
    set in the XXH64 hash of more than half of the shingles, counting duplicates. A text shorter
    than `shingle_words` forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def fingerprint_chunk(chunk: pa.RecordBatch, texts: list[bytes]) -> Batches:
        packed = b"".join(_compute_fingerprint(text, shingle_words) for text in texts)
        fingerprints = np.frombuffer(packed, np.int64)
        yield pa.record_batch({"doc_id": chunk["doc_id"], "fingerprint": fingerprints})

    return map_texts(docs, fingerprint_chunk, "doc_id long, fingerprint long")


def find_close_pairs(
    points: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_points: int = POINTS_PER_SHARD,
) -> DataFrame:
    """Return all id pairs (`left` < `right`) in `points` within Hamming distance `max_distance`.

    `points` must be materialized and have one `doc_id` per distinct `fingerprint`.
    """
    return _search_shards(
        points, max_distance, shard_points, _emit_all_links
    ).distinct()


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = zip(*(islice(words, offset, None) for offset in range(width)))
    hashes = np.fromiter(map(_shingle_hash, map(b" ".join, shingles)), np.uint64)
    bit_counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _search_shards(
    points: DataFrame,
    max_distance: int,
    shard_points: int,
    emit_edges: Callable[[np.ndarray, IndexPairs], Batches],
) -> DataFrame:
    """Route points to shards and convert each shard's close pairs to edges with `emit_edges`."""
    if not 0 <= max_distance < 64:
        raise ValueError("the bit distance must lie between 0 and 63")
    spark = points.sparkSession
    ship_library(spark)
    blocks = build_bit_blocks(max_distance)
    trees = spark.sparkContext.broadcast(
        _build_shard_trees(points, max_distance, shard_points)
    )
    shard_key = ["tree", "leaf", "slices"]

    def route_to_shards(batches: Batches) -> Batches:
        for batch in batches:
            for tree_id, tree in enumerate(trees.value):
                for rows, leaves, slices in tree.route(_fingerprints_as_uint64(batch)):
                    tree_ids = np.full(len(rows), tree_id)
                    columns = [*batch.take(rows).columns, tree_ids, leaves, slices]
                    yield pa.record_batch(columns, [*batch.column_names, *shard_key])

    def search_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = pa.concat_batches(list(batches))
        pairs = find_close_index_pairs(
            _fingerprints_as_uint64(shard), blocks[key[0].as_py()], max_distance
        )
        yield from emit_edges(shard["doc_id"].to_numpy(), pairs)

    return (
        points.select("doc_id", "fingerprint")
        .mapInArrow(
            route_to_shards,
            "doc_id long, fingerprint long, tree long, leaf long, slices long",
        )
        .repartition(get_parallelism(spark), *shard_key)
        .groupBy(*shard_key)
        .applyInArrow(search_shard, "left long, right long")
    )


def _build_shard_trees(
    points: DataFrame, max_distance: int, shard_points: int
) -> list[ShardTree]:
    """Plan enough shards to keep all tasks busy, each with at most about `shard_points` points."""
    num_points = max(points.count(), 1)
    shard_size = min(
        shard_points,
        max(_MIN_SHARD_SIZE, num_points // get_parallelism(points.sparkSession)),
    )
    fraction = min(1.0, _SAMPLES_PER_SHARD / shard_size, _MAX_SAMPLE_SIZE / num_points)
    is_sampled = F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 40)) < int(
        fraction * (1 << 40)
    )
    sample = np.sort(
        _fingerprints_as_uint64(
            points.where(is_sampled).select("fingerprint").toArrow()
        )
    )
    return [
        ShardTree(block, sample, max(1.0, fraction * shard_size))
        for block in build_bit_blocks(max_distance)
    ]


def _fingerprints_as_uint64(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _emit_spanning_links(ids: np.ndarray, pairs: IndexPairs) -> Batches:
    forest = Forest(len(ids))
    for left, right in pairs:
        forest.link(left, right)
    yield forest.stars(ids)


def _emit_all_links(ids: np.ndarray, pairs: IndexPairs) -> Batches:
    for left, right in pairs:
        endpoints = ids[left], ids[right]
        yield pa.record_batch(
            {"left": np.minimum(*endpoints), "right": np.maximum(*endpoints)}
        )
