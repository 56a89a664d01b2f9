"""Corpus pipeline tests. The corpus and its toxic keyword are synthetic."""

import random

import pytest

import corpus_pipeline
from rotorwatch.session import create_small_dataframe, stored
from tests.llm.support import documents, random_text
from tests.support import rows

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def write_data_dir(spark, data_dir, docs, labels) -> str:
    documents(spark, docs).write.parquet(f"{data_dir}/documents.parquet")
    create_small_dataframe(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture
def labelled_folder(spark, tmp_path) -> str:
    rng = random.Random(0)
    docs = [(i, random_text(rng, 40) + " grobnik" * (i % 5 == 0)) for i in range(300)]
    return write_data_dir(
        spark, tmp_path, docs, [(i, 1, int(i % 5 == 0)) for i in range(300)]
    )


def test_each_stage_filters_expected_rows_and_preserves_columns(
    spark, labelled_folder, odd_docs
):
    rng = random.Random(1)
    original = random_text(rng, 3_000)
    other = random_text(rng, 3_000)
    injected_rows = [
        (10, f"{original} grobnik"),
        (11, original),
        (12, original.replace(" ", "\n ")),
        (13, f"{original} kalo"),
        (14, other),
    ]
    docs_df = odd_docs.drop("a.b")
    columns = docs_df.columns
    docs_df = docs_df.unionByName(
        documents(spark, injected_rows), allowMissingColumns=True
    )
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = stored(stage(spark, docs_df, labelled_folder))
        ids_by_stage.append(
            [doc_id for (doc_id,) in rows(docs_df.where("doc_id > 0"), "doc_id")]
        )
    assert ids_by_stage[:3] == [
        [1, 2, 3, 4, 5, 5, 6, 6, 11, 12, 13, 14],
        [1, 3, 4, 5, 6, 6, 11, 13, 14],
        [1, 4, 5, 6, 6, 11, 14],
    ]
    assert set(ids_by_stage[3]) == set(ids_by_stage[2])


def test_empty_unlabelled_corpus_returns_no_pieces(spark, tmp_path):
    pieces_df = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [], []))
    assert pieces_df.isEmpty() and {"doc_id", "sequence_id", "ids"} <= set(
        pieces_df.columns
    )
