from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rotorwatch.llm import queries
from rotorwatch.llm.embedding_dedup import find_near_duplicate_vectors
from rotorwatch.llm.neighbour_graph import NNDescentSettings, find_links
from rotorwatch.llm.sql import expected_sql
from rotorwatch.session import create_small_dataframe, stored
from tests.llm.support import run_sql_on_tables, with_colliding_columns
from tests.support import assert_same_rows, rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
# A single tree with tiny leaves, so NN-Descent has to find most of the edges.
LOW_RECALL_DESCENT = NNDescentSettings(
    neighbours=4, leaf_points=6, seed_recall=0.01, tile_points=50, max_attempts=1
)


def random_cluster(rng: np.random.Generator, count: int, stddev: float) -> np.ndarray:
    return rng.normal(size=32) + stddev * rng.normal(size=(count, 32))


@pytest.fixture(scope="module")
def crowded(spark):
    """Return two dense clusters that saturate the neighbour lists, and their ground-truth edges."""
    rng = np.random.default_rng(1)
    vectors = np.concatenate(
        [random_cluster(rng, 130, 0.13), random_cluster(rng, 60, 0.1)]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = np.argwhere(
        unit_vectors @ unit_vectors.T - np.eye(len(unit_vectors)) >= 0.98
    )
    points = [(node, vector.tolist(), 0) for node, vector in enumerate(vectors)]
    points_df = create_small_dataframe(
        spark, points, "node long, vector array<double>, label int"
    ).coalesce(2)
    return stored(points_df), set(map(tuple, edges.tolist()))


def test_query_matches_all_pairs_sql(spark, tmp_path):
    rng = np.random.default_rng(0)
    clusters = [
        random_cluster(rng, size, 0.12)
        for size in [1] * 900 + [2] * 100 + [5] * 10 + [90]
    ]
    vectors = np.concatenate([*clusters, clusters[-1][:3].repeat(20, axis=0)]).astype(
        np.float32
    )
    table = pa.table(
        {
            "vec_id": rng.permutation(len(vectors)),
            "embedding": list(vectors),
            "label": rng.choice([1, 1, 1, 2], len(vectors)),
        }
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    actual = queries.embedding_near_copies(spark, str(tmp_path)).toArrow()
    assert set(actual["audited_recall"].to_pylist()) == {1.0}
    expected = run_sql_on_tables(
        expected_sql("embedding_near_copies"), embeddings=table
    )
    assert max(expected["n_links"].to_pylist()) > 4 * NNDescentSettings().neighbours
    assert_same_rows(actual.drop_columns("audited_recall"), expected)


def test_nn_descent_recovers_from_poor_initialization(crowded):
    points_df, expected = crowded
    graph = find_links(points_df, LOW_RECALL_DESCENT)
    actual = set(rows(graph.edges, "node", "neighbour"))
    assert actual <= expected and len(actual) >= 0.95 * len(expected)
    assert graph.recall >= 0.9


def test_audit_reports_low_recall_without_nn_descent(crowded):
    points_df, expected = crowded
    graph = find_links(points_df, replace(LOW_RECALL_DESCENT, max_rounds=0))
    degrees, true_degrees = (
        np.bincount([node for node, _ in edges], minlength=190)
        for edges in (rows(graph.edges, "node", "neighbour"), expected)
    )
    assert graph.recall == pytest.approx(
        (degrees[true_degrees > 0] / true_degrees[true_degrees > 0]).mean()
    )
    assert graph.recall < 0.3
    retried_graph = find_links(
        points_df, replace(LOW_RECALL_DESCENT, max_rounds=0, max_attempts=2)
    )
    assert retried_graph.recall > graph.recall


def test_handles_edge_case_rows(cluster):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    input_rows = [
        *[(1, [1.0, 0.0], 0)] * 2,
        (1, [5.0, 5.0], 3),
        (2, [1e300, 1e290], 0),
        (3, [1.0, -0.0], 0),
        (4, [1.0, 0.0, 0.0], 0),
        (5, [1.0, 0.0], 1),
        *[(vec_id, [1.0, 0.0], None) for vec_id in (6, 7)],
        *[(8 + i, vector, 0) for i, vector in enumerate(invalid_vectors)],
        (None, [1.0, 0.0], 0),
    ]
    result_df = find_near_duplicate_vectors(
        with_colliding_columns(
            create_small_dataframe(cluster, input_rows, EMBEDDINGS_SCHEMA)
        )
    )
    assert rows(result_df.drop("audited_recall")) == [
        (None, 0, None, True),
        *[(vec_id, 2, 1, vec_id == 1) for vec_id in (1, 2, 3)],
        *[(vec_id, 0, vec_id, True) for vec_id in range(4, 20)],
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(
        create_small_dataframe(spark, [], EMBEDDINGS_SCHEMA)
    ).isEmpty()
