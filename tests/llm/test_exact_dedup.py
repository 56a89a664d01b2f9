import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rotorwatch.llm import queries
from rotorwatch.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from rotorwatch.llm.sql import expected_sql
from tests.llm.support import documents, get_executed_plan, run_sql_on_tables
from tests.support import assert_same_rows, rows


def test_query_matches_reference_sql(spark, medium_fleet):
    table = pq.read_table(f"{medium_fleet}/documents.parquet")
    expected = run_sql_on_tables(expected_sql("exact_copies"), documents=table)
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(queries.exact_copies(spark, medium_fleet), expected)


@pytest.mark.parametrize("content_hash", [F.md5, F.length], ids=["md5", "colliding"])
def test_deduplicates_by_normalized_bytes_despite_hash_collisions(spark, content_hash):
    texts = [
        "a b",
        "a \t\r\n b",
        "a\x0b\x0cb",
        "A b",
        "a c",
        " a b",
        "\n\na b",
        "a b",
        "alone",
    ]
    docs_df = documents(spark, enumerate(texts))
    actual = rows(
        find_exact_duplicates(docs_df, content_hash), "doc_id", "keep_id", "group_size"
    )
    assert [keep_id for _, keep_id, _ in actual] == [0, 0, 0, 3, 4, 5, 5, 7, 8]
    assert [size for _, _, size in actual] == [3, 3, 3, 1, 1, 2, 2, 1, 1]
    deduped_rows = rows(drop_exact_duplicates(docs_df, content_hash), "doc_id", "text")
    assert deduped_rows == [(doc_id, texts[doc_id]) for doc_id in (0, 3, 4, 5, 7, 8)]


def test_handles_edge_case_rows(odd_docs):
    assert rows(
        find_exact_duplicates(odd_docs), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (None, None, 1, True),
        (None, 5, 3, False),
        (-(2**63), -(2**63), 1, True),
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
        *[(5, 5, 3, True)] * 2,
        *[(6, 6, 1, True)] * 2,
    ]
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert [doc_id for (doc_id,) in rows(deduped_df, "doc_id")] == [
        None,
        -(2**63),
        1,
        3,
        4,
        5,
        6,
        6,
    ]


def test_handles_empty_input(no_docs):
    assert find_exact_duplicates(no_docs).isEmpty()
    assert drop_exact_duplicates(no_docs).isEmpty()


def test_salts_skewed_group_and_avoids_python_udfs(cluster):
    text = F.when(F.col("id") % 3 == 1, "the same").otherwise(
        F.col("id").cast("string")
    )
    docs_df = cluster.range(9_000).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    result_df = find_exact_duplicates(docs_df)
    assert "_salt" in get_executed_plan(result_df)
    assert not re.search(
        "Python|Arrow|Pandas",
        get_executed_plan(result_df)
        + get_executed_plan(drop_exact_duplicates(docs_df)),
    )
    assert rows(result_df.groupBy("group_size", "kept").count()) == [
        (1, True, 6_000),
        (3_000, False, 2_999),
        (3_000, True, 1),
    ]
