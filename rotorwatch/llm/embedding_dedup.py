"""Near-duplicate detection for embeddings, using a similarity graph built by NN-descent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwatch.llm.components import connected_components
from rotorwatch.llm.neighbour_graph import NNDescentSettings, find_links
from rotorwatch.operators.joins import broadcast_if_small, join_lookup
from rotorwatch.session import stored


def find_near_duplicate_vectors(
    embeddings: DataFrame, settings: NNDescentSettings = NNDescentSettings()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id`, `kept` and `audited_recall` for every vector.

    Vectors with the same label and dimension share an edge if their double-precision cosine
    similarity meets the threshold. Each connected component is identified by its smallest id, and
    that vector is kept. Identical vectors are deduplicated before the search, and their edges are
    counted without being materialized.

    A vector has no edges if it or its label is null, if it is empty or all zeros, or if any element
    is null or non-finite. Rows that share an id produce one result, using the label and vector that
    sort first. Rows with a null id also produce one result, which has no edges and is kept.
    """
    vectors_df = stored(_prepare_vectors(embeddings))
    key_cols = ["label", "vector"]
    nodes_df = stored(
        vectors_df.where(F.col("vector").isNotNull())
        .groupBy(*key_cols)
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    graph = find_links(nodes_df, settings)

    duplicates_df = nodes_df.where("copies > 1")
    copy_count = F.coalesce("copies", F.lit(1))
    weights_df = broadcast_if_small(
        duplicates_df.select(F.col("node").alias("neighbour"), "copies")
    )
    degrees_df = (
        graph.edges.join(weights_df, "neighbour", "left")
        .groupBy("node")
        .agg(F.sum(copy_count).alias("degree"))
    )
    edges_df = graph.edges.where("node < neighbour").select("node", "neighbour")
    components_df = connected_components(edges_df.toDF("left", "right"))
    connected_nodes_df = stored(degrees_df.join(components_df, "node", "left"))

    members_df = join_lookup(
        vectors_df, duplicates_df, key_cols, "vec_id", "left", row_counts="copies"
    )
    members_df = members_df.select(
        "vec_id", F.coalesce("node", "vec_id").alias("node"), "copies"
    )
    component_id = F.coalesce("component_id", "node")
    return join_lookup(
        members_df, connected_nodes_df, ["node"], "vec_id", "left"
    ).select(
        "vec_id",
        (F.coalesce("degree", F.lit(0)) + copy_count - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(graph.recall).alias("audited_recall"),
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one row per id, with null `label` and `vector` if the id has no valid embedding."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    content = F.when(is_valid, F.struct("label", F.col("embedding").alias("vector")))
    return (
        embeddings.select(F.col("vec_id").cast("long"), content.alias("content"))
        .groupBy("vec_id")
        .agg(F.min("content").alias("content"))
        .select("vec_id", "content.*")
    )
