import math
import struct
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from rotorwatch.llm import queries
from rotorwatch.llm.lattice import PieceVocabulary
from rotorwatch.llm.segmentation import (
    decode_pieces,
    draw_samples,
    sample_segmentations,
)
from rotorwatch.llm.texts import get_tokenizer_path
from rotorwatch.session import create_small_dataframe
from tests.llm.support import EDGE_CASE_ROWS, read_table_rows
from tests.support import rows


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def processor(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=str(model_path))


@pytest.fixture(scope="module")
def vocabulary(model_path):
    """Return a vocabulary smoothed enough that a word has several likely segmentations."""
    return PieceVocabulary(model_path.read_bytes(), alpha=0.15)


def all_segmentations(text, processor, vocabulary) -> dict[tuple, float]:
    """Map every segmentation of a short text to its probability."""

    def enumerate_paths(suffix: str) -> Iterator[tuple]:
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            if piece_id := processor.piece_to_id(suffix[:end]):
                yield from ((piece_id, *tail) for tail in enumerate_paths(suffix[end:]))

    paths = list(enumerate_paths(processor.normalize(text)))
    weights = np.exp([vocabulary.log_weights[list(path)].sum() for path in paths])
    return dict(zip(paths, weights / weights.sum()))


def draw(vocabulary, text: str, samples: int, keys: int = 1) -> list[dict]:
    texts = [text.encode()] * keys
    return draw_samples(
        vocabulary, pa.array(range(keys)), texts, samples, seed=0
    ).to_pylist()


def test_exhaustive_search_returns_every_segmentation_once(processor, vocabulary):
    expected = all_segmentations("there  it", processor, vocabulary)
    samples = draw(vocabulary, "there  it", samples=10_000)
    assert len(samples) == len(expected) > 100
    actual = {tuple(row["ids"]): math.exp(row["log_prob"]) for row in samples}
    assert actual == pytest.approx(expected)
    assert all(row["log_inclusion"] == 0 for row in samples)
    assert np.all(np.diff([row["perturbed"] for row in samples]) <= 0)


def make_unigram_model(scores: dict[str, float]) -> bytes:
    """Build a synthetic model protobuf (text, score and type per piece) without byte pieces."""

    def encode_field(payload: bytes) -> bytes:
        return bytes([0x0A, len(payload)]) + payload

    entries = [
        ("<unk>", 0.0, 2),
        *((piece, score, 1) for piece, score in scores.items()),
    ]
    return b"".join(
        encode_field(
            encode_field(piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        for piece, score, piece_type in entries
    )


def test_unigram_segmentations_and_best_path_match_sentencepiece():
    model = make_unigram_model(
        {"▁": -1.1, "a": -2.3, "b": -2.9, "▁a": -2.2, "ab": -3.15, "▁ab": -6.7}
    )
    samples = draw(PieceVocabulary(model), "ab é a", samples=99)
    ranked_paths = [
        row["ids"] for row in sorted(samples, key=lambda row: -row["log_prob"])
    ]
    reference_processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    expected = reference_processor.nbest_encode("ab é a", nbest_size=99)
    assert sorted(ranked_paths) == sorted(expected) and ranked_paths[0] == expected[0]
    assert sum(math.exp(row["log_prob"]) for row in samples) == pytest.approx(1)


def test_distribution_matches_sampling_without_replacement(processor, vocabulary):
    exact_probs = all_segmentations("the in", processor, vocabulary)
    num_trials = 6_000
    samples = draw(vocabulary, "the in", samples=3, keys=num_trials)
    counts = Counter((row["rank"], tuple(row["ids"])) for row in samples)
    estimated_probs = Counter()
    for row in samples:
        estimated_probs[tuple(row["ids"])] += (
            math.exp(row["log_prob"] - row["log_inclusion"]) / num_trials
        )
    for path, prob in exact_probs.items():
        second_draw_prob = sum(
            p * prob / (1 - p) for first, p in exact_probs.items() if first != path
        )
        assert counts[0, path] / num_trials == pytest.approx(prob, abs=0.02)
        assert counts[1, path] / num_trials == pytest.approx(second_draw_prob, abs=0.02)
        assert estimated_probs[path] == pytest.approx(prob, abs=0.02)
    assert estimated_probs.total() == pytest.approx(1, abs=0.03)


def test_query_returns_distinct_samples_that_round_trip(spark, small_fleet, processor):
    texts = dict(read_table_rows(small_fleet, "documents", "doc_id", "text"))
    samples = queries.sampled_segmentations(spark, small_fleet).toArrow().to_pylist()
    distinct_samples = {(row["doc_id"], tuple(row["ids"])) for row in samples}
    assert len(distinct_samples) == len(samples) == 3 * len(texts)
    for row in samples:
        assert (
            row["round_trips"] and processor.decode(row["ids"]) == texts[row["doc_id"]]
        )
        assert -math.inf < row["log_inclusion"] <= 0


def test_edge_case_samples_are_independent_of_partitioning(
    odd_docs, no_docs, model_path, processor
):
    samples = rows(
        sample_segmentations(odd_docs, model_path, 2), "doc_id", "rank", "ids"
    )
    assert Counter(
        (doc_id, processor.decode(ids)) for doc_id, _, ids in samples
    ) == Counter(
        (doc_id, text or "")
        for doc_id, text, _ in EDGE_CASE_ROWS
        for _ in range(2 if text else 1)
    )
    repartitioned_df = sample_segmentations(odd_docs.repartition(4), model_path, 2)
    assert rows(repartitioned_df, "doc_id", "rank", "ids") == samples
    reseeded_df = sample_segmentations(odd_docs, model_path, 2, seed=1)
    assert rows(reseeded_df, "doc_id", "rank", "ids") != samples
    assert sample_segmentations(no_docs, model_path).isEmpty()


def test_handles_long_words_lossy_round_trips_and_empty_text(vocabulary):
    long_word_samples = draw(vocabulary, "ab" * 3_000 + "\0\U0010ffff", 2)
    assert [row["round_trips"] for row in long_word_samples] == [True, True]
    assert not draw(vocabulary, "its own ▁ mark", 1)[0]["round_trips"]
    assert [(row["ids"], row["log_prob"]) for row in draw(vocabulary, "", 3)] == [
        ([], 0.0)
    ]


def test_decoding_matches_sentencepiece(spark, model_path, processor):
    valid_ids = [
        processor.encode(text, add_bos=True) for text in ("  Grüße,\n数字 🙂 ", "", "a")
    ]
    invalid_ids = [None, [0xC3 + 3], [processor.piece_to_id("▁a"), None, 10**6]]
    ids_df = create_small_dataframe(
        spark, list(enumerate(valid_ids + invalid_ids)), "number long, ids array<int>"
    )
    decoded = rows(
        ids_df.select("number", decode_pieces(spark, "ids", model_path).alias("text"))
    )
    assert [text for _, text in decoded] == [
        *processor.decode(valid_ids),
        "",
        "�",
        "a ⁇  ⁇ ",
    ]
