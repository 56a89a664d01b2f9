import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rotorwatch.llm import queries, simhash
from rotorwatch.llm.components import connected_components
from rotorwatch.llm.vantage_trees import (
    ShardTree,
    build_bit_blocks,
    find_close_index_pairs,
)
from rotorwatch.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_first,
    reference_components,
    read_table_rows,
)
from tests.support import rows


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [
        int((np.array(hashes, np.uint64) >> np.uint64(bit) & 1).sum())
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def all_close_pairs(points: np.ndarray, max_distance: int) -> set[tuple[int, int]]:
    is_close = np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    return set(map(tuple, np.argwhere(is_close).tolist()))


def make_clustered_points(seed: int) -> np.ndarray:
    """Generate fingerprint pairs at Hamming distances 1-7, and one cluster too dense to split."""
    rng = random.Random(seed)

    def flip_random_bits(centre: int, num_bits: int) -> int:
        return centre ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [rng.getrandbits(64) for _ in range(1_200)]
    neighbours = [flip_random_bits(centre, rng.randint(1, 7)) for centre in centres]
    dense_cluster = [
        centres[0] ^ rng.getrandbits(64) & build_bit_blocks(4)[1].mask
        for _ in range(600)
    ]
    return np.unique(np.array(centres + neighbours + dense_cluster, np.uint64))


def test_query_matches_all_pairs_reference(spark, medium_fleet):
    ids, texts = zip(*read_table_rows(medium_fleet, "documents", "doc_id", "text"))
    fingerprints = [reference_simhash(text) for text in texts]
    pairs = all_close_pairs(np.array(fingerprints, np.uint64), 4)
    assert any(fingerprints[left] != fingerprints[right] for left, right in pairs)
    roots = reference_components(
        ids, ((ids[left], ids[right]) for left, right in pairs)
    )
    expected = [
        (i, f"{bits:016x}", roots[i], roots[i] == i)
        for i, bits in zip(ids, fingerprints)
    ]
    assert rows(queries.simhash_near_copies(spark, medium_fleet)) == sorted(expected)


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 6])
def test_vantage_point_trees_match_brute_force_search(max_distance):
    points = make_clustered_points(max_distance)
    actual = {
        pair
        for block in build_bit_blocks(max_distance)
        for left, right in find_close_index_pairs(points, block, max_distance)
        for pair in zip(left.tolist(), right.tolist())
    }
    assert actual == all_close_pairs(points, max_distance)


def test_finds_all_close_pairs_across_small_shards(spark):
    points = make_clustered_points(9)
    input_rows = list(enumerate(points.view(np.int64)))
    fingerprints_df = create_small_dataframe(
        spark, input_rows, "doc_id long, fingerprint long"
    )
    assert rows(simhash.find_close_pairs(fingerprints_df, shard_points=150)) == sorted(
        all_close_pairs(points, 4)
    )


def test_sharding_bounds_shard_size_and_prunes_most_comparisons():
    points = np.random.default_rng(0).integers(0, 2**64, 400_000, dtype=np.uint64)
    tree = ShardTree(build_bit_blocks(4)[0], points[::50], samples_per_shard=80)
    shard_sizes = np.bincount(
        np.concatenate([leaves for _, leaves, _ in tree.route(points)])
    )
    assert shard_sizes.max() < 2 * 50 * 80
    assert (shard_sizes**2).sum() < len(points) ** 2 / 20


def test_handles_edge_case_rows(odd_docs):
    expected = [
        (doc_id, f"{reference_simhash(text):016x}", 1 if doc_id in (2, 3) else doc_id)
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    result_df = simhash.find_near_duplicates(odd_docs)
    assert rows(result_df, "doc_id", "fingerprint", "component_id") == sort_nulls_first(
        expected
    )


def test_handles_empty_input(no_docs):
    assert simhash.find_near_duplicates(no_docs).isEmpty()


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    (actual,) = rows(
        simhash.compute_fingerprints(documents(spark, [(1, " Ärger\tAND  more ")]))
    )
    assert actual == (
        1,
        spark.range(1).select(F.xxhash64(F.lit("Ärger and more"))).first()[0],
    )


def test_handles_components_too_large_for_one_task(cluster):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(400)] + [
        (999, node) for node in range(500, 900)
    ]
    edges += [
        (rng.randrange(1_000, 1_400), rng.randrange(1_000, 1_400)) for _ in range(300)
    ]
    rng.shuffle(edges)
    result_df = connected_components(
        create_small_dataframe(cluster, edges, "left long, right long"), 380
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert rows(result_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
