from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from rotorwatch.llm import queries
from rotorwatch.llm.texts import WordCache, get_tokenizer_path
from rotorwatch.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    read_vocabulary,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_first,
    read_table_rows,
)
from tests.support import rows


def greedy_token_count(word: str, vocabulary: set[str]) -> int | None:
    token_count = 0
    while word:
        prefix = "##" if token_count else ""
        match_ends = [
            end for end in range(1, len(word) + 1) if prefix + word[:end] in vocabulary
        ]
        if not match_ends:
            return None
        word, token_count = word[max(match_ends) :], token_count + 1
    return token_count


def library_token_counts(docs: list[tuple], vocabulary: list[str]) -> list[tuple]:
    token_to_id = {
        token: token_id for token_id, token in enumerate(["[UNK]", *vocabulary])
    }
    tokenizer = Tokenizer(models.WordPiece(token_to_id, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    encoded = ((doc_id, tokenizer.encode(text or "").ids) for doc_id, text, *_ in docs)
    return sort_nulls_first((doc_id, len(ids), ids.count(0)) for doc_id, ids in encoded)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.sets(st.text("ab", min_size=1, max_size=5)),
    st.sets(st.text("ab", min_size=1, max_size=4)),
    st.text("ab", min_size=1, max_size=14),
)
def test_automaton_matches_greedy_reference(initial_tokens, continuation_tokens, word):
    vocabulary = initial_tokens | {"##" + token for token in continuation_tokens}
    assert LongestMatchAutomaton(vocabulary).count(word) == greedy_token_count(
        word, vocabulary
    )


def test_failure_transition_can_emit_multiple_tokens():
    automaton = LongestMatchAutomaton(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    expected = {"abcdz": 4, "abcdx": 1, "abcz": None, "abcd": None}
    assert {word: automaton.count(word) for word in expected} == expected


def test_query_matches_wordpiece_tokenizer(spark, small_fleet):
    docs = read_table_rows(small_fleet, "documents", "doc_id", "text")
    expected = library_token_counts(
        docs, read_vocabulary(get_tokenizer_path(queries.PIECE_MODEL))
    )
    assert rows(queries.word_piece_counts(spark, small_fleet)) == expected


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    vocabulary = read_vocabulary(get_tokenizer_path(queries.PIECE_MODEL))
    assert rows(count_tokens(odd_docs, vocabulary)) == library_token_counts(
        EDGE_CASE_ROWS, vocabulary
    )
    assert count_tokens(no_docs, vocabulary).isEmpty()


def test_handles_quadratic_worst_case_for_naive_matching(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\n##a\n##" + "a" * 20_000 + "b\n")
    vocabulary = read_vocabulary(tmp_path / "vocab.txt")
    counts_df = count_tokens(documents(spark, [(1, "a" * 300_000)]), vocabulary)
    assert rows(counts_df) == [(1, 300_000, 0)]


def test_word_cache_stays_within_capacity():
    cache = WordCache(len, capacity=8)
    assert [cache["x" * length] for length in range(100)] == list(range(100))
    assert len(cache) <= 8
