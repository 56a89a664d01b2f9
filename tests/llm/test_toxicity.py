"""Tests for the toxicity classifier chain, using nonsense words in place of offensive terms."""

import os
import random

import pytest
from pyspark.sql import functions as F

from rotorwatch.llm import queries, toxicity
from rotorwatch.llm.texts import read_table
from rotorwatch.llm.toxicity import ChainSettings, ClassifierChain, train_chain
from rotorwatch.session import create_small_dataframe
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    random_text,
)
from tests.support import rows

LABELS_SCHEMA = "doc_id long, insult int, toxic int"
INSULTS = ["grobnik", "snarfle", "dunderwump"]
THREATS = ["zapyou", "smiteyou"]


@pytest.fixture(scope="module")
def training(spark):
    """Return a chain trained with toxic = insult or threat, and each link's recorded fit call."""
    rng = random.Random(0)
    docs = []
    labels = []
    fit_calls = []
    for doc_id in range(900):
        has_insult = rng.random() < 0.15
        has_threat = rng.random() < 0.1
        words = [
            random_text(rng, 30),
            *rng.sample(INSULTS, has_insult),
            *rng.sample(THREATS, has_threat),
        ]
        docs.append((doc_id, " ".join(words)))
        # Texts with the last insult have no toxic label, so it must be inferred via the insult link.
        toxic = None if INSULTS[-1] in words else int(has_insult or has_threat)
        labels.append((doc_id, int(has_insult), toxic))
    labels += [labels[0], (None, 1, 1), (5_000, 1, 1)]
    original_fit_link = toxicity._fit_link

    def spy_fit_link(examples, category, earlier, settings, held_out, vocabulary):
        link = original_fit_link(
            examples, category, earlier, settings, held_out, vocabulary
        )
        fit_calls.append((category, held_out, examples, link))
        return link

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(toxicity, "_fit_link", spy_fit_link)
        labels_df = create_small_dataframe(spark, labels, LABELS_SCHEMA)
        return (
            train_chain(documents(spark, docs), labels_df, ["insult", "toxic"]),
            fit_calls,
        )


def test_classifies_held_out_documents_accurately(spark, tmp_path):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels_df = read_table(spark, data_dir, "labels")
    is_held_out = F.col("doc_id") % 4 == 0
    labels_df.where(~is_held_out).write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    scored_df = queries.toxicity_scores(spark, str(tmp_path)).join(
        labels_df.where(is_held_out), "doc_id"
    )
    rejection_rates = dict(
        rows(scored_df.groupBy("toxic").agg(F.avg(F.col("rejected").cast("int"))))
    )
    assert rejection_rates[1] >= 0.9 and rejection_rates[0] <= 0.01


def test_downstream_links_use_upstream_probabilities(spark, training):
    chain, _ = training
    texts = ["kalo mine", "kalo ZapYou!", "kalo dunderwump", f"{LONG_TEXT} grobnik"]
    scored_df = chain.classify(documents(spark, enumerate(texts)), reject=["toxic"])
    assert [
        (p_insult > 0.5, rejected) for _, p_insult, _, rejected in rows(scored_df)
    ] == [
        (False, False),
        (False, True),
        (True, True),
        (True, True),
    ]
    assert "dunderwump" not in chain.links[1].stages[0].vocabulary
    assert "Exchange" not in get_executed_plan(
        scored_df
    ) and "Python" not in get_executed_plan(scored_df)


def test_downstream_links_train_on_out_of_fold_probabilities(training):
    _, fit_calls = training
    (examples_df,) = [df for category, _, df, _ in fit_calls if category == "toxic"]
    for _, fold, _, fold_model in [call for call in fit_calls if call[1] is not None]:
        held_out_df = examples_df.where(F.col("_fold") == fold).withColumnRenamed(
            "p_insult", "given"
        )
        assert (
            toxicity._predict(held_out_df, fold_model)
            .where("given != p_insult")
            .isEmpty()
        )
        train_df = fold_model.stages[-1].summary.predictions
        assert (
            train_df.count()
            == examples_df.count() - held_out_df.count()
            < examples_df.count()
        )


def test_saved_chain_handles_edge_cases_and_empty_input(
    spark, training, odd_docs, no_docs, tmp_path
):
    training[0].save(spark, str(tmp_path))
    chain = ClassifierChain.load(spark, str(tmp_path))
    scored_rows = rows(chain.classify(odd_docs))
    assert scored_rows == rows(training[0].classify(odd_docs)) and len(
        scored_rows
    ) == len(EDGE_CASE_ROWS)
    assert chain.drop_rejected(odd_docs).collect() == odd_docs.collect()
    assert chain.drop_rejected(odd_docs).columns == odd_docs.columns
    assert chain.classify(no_docs).isEmpty()


def test_sampling_removes_near_duplicates(spark):
    original = random_text(random.Random(0), 400)
    docs_df = documents(
        spark, [(doc_id, f"{original} copy{doc_id}") for doc_id in range(100)]
    )
    labels_df = create_small_dataframe(
        spark, [(doc_id, 0, 1) for doc_id in range(100)], LABELS_SCHEMA
    )
    assert (
        toxicity._sample_labelled_docs(
            docs_df, labels_df, ["toxic"], ChainSettings()
        ).count()
        <= 3
    )


def test_sampling_respects_max_examples(spark):
    docs_df = documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(50)])
    labels_df = create_small_dataframe(
        spark, [(doc_id, 0, 0) for doc_id in range(50)], LABELS_SCHEMA
    )
    sample_df = toxicity._sample_labelled_docs(
        docs_df, labels_df, ["toxic"], ChainSettings(max_examples=20)
    )
    assert sample_df.count() == 20
