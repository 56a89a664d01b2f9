"""Count WordPiece tokens in linear time without materializing them.

Greedy WordPiece tokenization repeatedly takes the longest matching piece. A naive implementation
rescans characters after every piece. Here the vocabulary is a trie in which each node also stores
how to handle a mismatch: the number of pieces to emit (*failure pops*) and the node at which the
remaining suffix resumes matching (*failure link*). Each character is read once.
See Song et al., "Fast WordPiece Tokenization" (2021).
"""

from collections import deque
from collections.abc import Iterable, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from rotorwatch.llm.texts import Batches, WordCache, map_texts

CONTINUATION_PREFIX = "##"

# As in BERT: Unicode punctuation plus all printable non-alphanumeric ASCII symbols.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = regex.compile(rf"[{_PUNCTUATION}]|[^{_PUNCTUATION}\p{{White_Space}}]+")
_WORD_START, _INSIDE_WORD = 0, 1
# The unknown-word count is packed into the upper 32 bits so that one sum yields both counts.
_UNKNOWN_COUNT_INCREMENT = 1 << 32


def count_tokens(docs: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `n_unknown` per row, including duplicates and null ids.

    `vocabulary` lists the pieces, with continuation pieces prefixed by `##`. Text is split on
    whitespace, and each punctuation mark is a separate word. A word that greedy matching cannot
    tokenize counts as one token and also increments `n_unknown`. There is no word length limit.
    An empty text has no tokens.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def count_chunk(chunk: pa.RecordBatch, texts: list[bytes]) -> Batches:
        get_counts = _get_token_count_cache(broadcast_vocab.value).__getitem__
        totals = np.array(
            [sum(map(get_counts, text.split())) for text in texts], dtype=np.int64
        )
        unknown, tokens = np.divmod(totals, _UNKNOWN_COUNT_INCREMENT)
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "n_tokens": tokens, "n_unknown": unknown}
        )

    return map_texts(docs, count_chunk, "doc_id long, n_tokens long, n_unknown long")


def read_vocabulary(path: str | Path) -> list[str]:
    """Read WordPiece tokens from a text file (one per line) or a SentencePiece `.model` file."""
    if Path(path).suffix != ".model":
        return Path(path).read_text("utf-8").split("\n")
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    regular_ids = (
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    )
    return [
        piece[1:] if piece.startswith("▁") else CONTINUATION_PREFIX + piece
        for piece in map(model.id_to_piece, regular_ids)
        if piece.strip("▁") and not piece.startswith("▁" + CONTINUATION_PREFIX)
    ]


class LongestMatchAutomaton:
    """Trie with failure links and separate roots for word-initial and continuation pieces."""

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self._failure: list[int | None] = [None] * len(self._children)
        self._popped = [0] * len(self._children)

        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _INSIDE_WORD, 1
                else:
                    self._failure[node], self._popped[node] = self._recover(
                        parent, character
                    )
                queue.append(node)

    def _insert(self, piece: str) -> int:
        node = _INSIDE_WORD if piece.startswith(CONTINUATION_PREFIX) else _WORD_START
        for character in piece.removeprefix(CONTINUATION_PREFIX):
            node = self._children[node].setdefault(character, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _recover(self, node: int, character: str) -> tuple[int | None, int]:
        """Follow failure links until `character` matches. Return the next node and pop count."""
        num_pops = 0
        while (failure_node := self._failure[node]) is not None:
            num_pops += self._popped[node]
            node = failure_node
            if character in self._children[node]:
                return self._children[node][character], num_pops
        return None, 0

    def count(self, word: str) -> int | None:
        """Return the number of pieces in a non-empty word, or None if greedy matching fails."""
        node, num_pieces = _WORD_START, 0
        for character in word:
            child = self._children[node].get(character)
            if child is None:
                child, num_pops = self._recover(node, character)
                if child is None:
                    return None
                num_pieces += num_pops
            node = child
        while node != _INSIDE_WORD:
            num_pieces += self._popped[node]
            node = self._failure[node]
            if node is None:
                return None
        return num_pieces


@lru_cache(maxsize=1)
def _get_token_count_cache(vocabulary: tuple[str, ...]) -> WordCache:
    """Return the token count cache. It and its automaton are shared by a Python worker's tasks."""
    automaton = LongestMatchAutomaton(vocabulary)

    def compute_packed_counts(span: bytes) -> int:
        words = _WORD_PATTERN.findall(span.decode(errors="replace"))
        return sum(
            automaton.count(word) or 1 + _UNKNOWN_COUNT_INCREMENT for word in words
        )

    return WordCache(compute_packed_counts)
