import random
import string
import zlib
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rotorwatch.llm import queries
from rotorwatch.llm.packing import DeficitRoundRobin, assemble_sequences, pack_documents
from rotorwatch.llm.pair_merges import PairMerges
from rotorwatch.llm.texts import get_tokenizer_path
from rotorwatch.llm.token_ids import text_encoder
from rotorwatch.session import create_small_dataframe
from tests.llm.support import EDGE_CASE_ROWS, documents, random_text, read_table_rows
from tests.support import rows


@pytest.fixture(scope="module")
def tokenizer_path():
    return get_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(tokenizer_path):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def unpack(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def assert_gapless_and_full(pieces: list, sequence_length: int) -> None:
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length


def tokens_by_window(pieces: list) -> list[Counter]:
    windows = defaultdict(Counter)
    for piece in pieces:
        windows[piece.sequence_id][piece.source] += piece.length
    return [windows[sequence_id] for sequence_id in range(len(windows))]


def test_query_packs_every_token_once_and_preserves_source_mix(
    spark, small_fleet, ids_of
):
    pieces = (
        queries.packed_pieces(spark, small_fleet).orderBy("doc_id", "start").collect()
    )
    texts = read_table_rows(small_fleet, "documents", "doc_id", "text")
    expected = {doc_id: ids_of(text) for doc_id, text in texts}
    packed_counts = Counter()
    for piece in pieces:
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids),
        )
        token_slice = np.array(ids[piece.start : piece.start + piece.length], "<u4")
        assert piece.ids_crc32 == zlib.crc32(token_slice)
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert_gapless_and_full(pieces, 4096)

    windows = tokens_by_window(pieces)
    totals = sum(windows, Counter())
    for window in windows[:-1]:
        assert all(
            abs(window[s] - 4096 * totals[s] / totals.total()) < 3 for s in totals
        )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 60), st.integers(1, 40)), min_size=1, max_size=5),
    st.lists(st.integers(0, 50), max_size=8),
)
def test_deficit_round_robin_matches_stepwise_simulation(queues, capacities):
    backlog, quanta = map(list, zip(*queues))
    scheduler = DeficitRoundRobin(backlog, quanta)
    deficits = [0] * len(queues)
    schedule = []
    queue_cycle = cycle(range(len(queues)))
    while any(backlog):
        queue = next(queue_cycle)
        deficits[queue] += quanta[queue]
        if backlog[queue] and deficits[queue] >= max(quanta):
            deficits[queue] -= max(quanta)
            backlog[queue] -= 1
            schedule.append(queue)
    for capacity in capacities:
        window, schedule = schedule[:capacity], schedule[capacity:]
        assert scheduler.serve(capacity) == [
            window.count(queue) for queue in range(len(queues))
        ]


def test_deficits_carry_across_windows_and_partitions(cluster, tokenizer_path):
    rng = random.Random(0)
    sources = ["hot"] * 160 + ["warm"] * 100 + ["rare"] * 20
    docs_df = documents(
        cluster, [(i, random_text(rng, 40), source) for i, source in enumerate(sources)]
    )
    shares = {"hot": 0.7, "warm": 0.28, "rare": 0.02}
    pieces = pack_documents(docs_df, tokenizer_path, 2, 8, shares).collect()
    assert_gapless_and_full(pieces, 8)

    windows, totals = tokens_by_window(pieces), Counter()
    hot_tokens = sum(window["hot"] for window in windows)
    for window in windows:
        totals += window
        if totals["hot"] == hot_tokens:
            break
        assert all(
            abs(totals[name] - share * totals.total()) < 2
            for name, share in shares.items()
        )
    assert totals.total() > 8 * 1_500


def test_packs_edge_case_rows_regardless_of_partitioning(
    odd_docs, tokenizer_path, ids_of
):
    pieces = pack_documents(odd_docs, tokenizer_path, 2, 1_000, most_queues=2).collect()
    assert_gapless_and_full(pieces, 1_000)
    token_counts = Counter(
        (p.doc_id, p.source, token) for p in pieces for token in unpack(p.ids)
    )
    assert token_counts == Counter(
        (i, s, token) for i, text, s in EDGE_CASE_ROWS for token in ids_of(text)
    )
    repartitioned_df = pack_documents(
        odd_docs.repartition(5), tokenizer_path, 2, 1_000, most_queues=2
    )
    assert Counter(repartitioned_df.collect()) == Counter(pieces)


def test_handles_empty_input_and_rejects_invalid_shares(no_docs, tokenizer_path):
    assert pack_documents(no_docs, tokenizer_path, 2).isEmpty()
    with pytest.raises(ValueError, match="more than 1"):
        pack_documents(no_docs, tokenizer_path, 2, shares={"web": 0.8, "books": 0.8})


def test_pads_sequences_unless_length_is_power_of_two(spark):
    slices = [
        (0, 5, [6, 7, 8]),
        (0, 0, [1, 2, 3, 4, 5]),
        (1, 0, [1, 2, 3]),
        (2, 0, [1, 2, 3, 4]),
    ]
    pieces = [
        (sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for sequence_id, offset, ids in slices
    ]
    pieces = create_small_dataframe(
        spark, pieces, "sequence_id long, offset long, length long, ids binary"
    )
    sequences = rows(assemble_sequences(pieces, pad_id=300, sequence_tokens=8))
    assert [
        (num_tokens, offsets, unpack(ids)) for _, num_tokens, offsets, ids in sequences
    ] == [
        (8, [0, 5], [1, 2, 3, 4, 5, 6, 7, 8]),
        (3, [0], [1, 2, 3, 300, 300, 300, 300, 300]),
        (4, [0], [1, 2, 3, 4]),
    ]


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_batch_word_encoding_matches_full_text_encoding(name):
    tokenizer_json = get_tokenizer_path(name).read_text("utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encode = text_encoder(tokenizer_json)
    rng = random.Random(0)
    special_chars = " \t\n\x0b\x1c\x85\xa0́ .,'!-"
    parts = [*special_chars, *"aBeSsİΣéÄßЖǰª7数", "'ll", "the", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3_000)]
    texts += [
        "".join(rng.choices([*parts, *string.punctuation], k=6)) for _ in range(3_000)
    ]
    texts += [
        pattern * repeats for pattern in ("a", "ab", "é", "!") for repeats in range(60)
    ]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        list(map(unpack, encode([text.encode() for text in texts]).to_pylist()))
        == expected
    )
    for text, ids in zip(texts[:200], expected):
        assert unpack(encode([text.encode()])[0].as_py()) == ids


@pytest.mark.parametrize(
    "texts", [[], [b""], [b" \n"], [b"42"], [b"cut \xc3", b"\xff"]]
)
def test_encodes_batches_without_plain_words_or_valid_utf8(
    tokenizer_path, ids_of, texts
):
    """The invalid UTF-8 is synthetic test data."""
    encoded = text_encoder(tokenizer_path.read_text("utf-8"))(texts).to_pylist()
    assert list(map(unpack, encoded)) == [
        ids_of(t.decode(errors="replace"))[:-1] for t in texts
    ]


def test_applies_merges_by_rank_then_leftmost_pair():
    merges = PairMerges([(1, 2, 5), (0, 1, 6), (0, 0, 7), (0, 5, 8)])
    words = [[0, 1, 2], [], [0, 0, 0], [2], [0, 1, 0, 1], [2, 1]]
    symbols = np.array(sum(words, []))
    offsets = np.cumsum([0, *map(len, words)])
    assert merges.apply(symbols, offsets).to_pylist() == [
        [8],
        [],
        [7, 0],
        [2],
        [6, 6],
        [2, 1],
    ]
