"""Sample distinct SentencePiece segmentations and decode them back to text.

The Gumbel-top-k trick samples k segmentations without replacement by adding Gumbel noise to each
log probability and taking the k highest. There are too many segmentations to enumerate, so an A*
search finds the top k. Each frontier node represents all paths with a given prefix and is scored by
their maximum perturbed value, which can be sampled directly from the node's total probability. The
best node is extended to its best path, and the alternative at each step is added to the frontier.
See Maddison et al., "A* Sampling" (2014), and Kool et al., "Stochastic Beams" (2019).
"""

import heapq
import math
from collections.abc import Iterator
from functools import lru_cache
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.llm.lattice import END, Lattice, PieceVocabulary
from rotorwatch.llm.texts import Batches, map_texts
from rotorwatch.shipping import ship_library

SAMPLES = 3

_SEGMENTATION_SCHEMA = (
    "doc_id long, rank int, ids array<int>, log_prob double, perturbed double, "
    "log_inclusion double, round_trips boolean"
)
_LATTICE_BYTES = 2 << 20


def sample_segmentations(
    docs: DataFrame,
    model_path: str | Path,
    num_samples: int = SAMPLES,
    alpha: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Sample `num_samples` distinct segmentations of each full text, or all if it has fewer.

    Each row has `doc_id`, the zero-based `rank` in sampling order, the piece `ids`, their `log_prob`
    among all segmentations of the text, and the `perturbed` score used for ranking. `log_inclusion`
    is the log inclusion probability given the highest unsampled score; importance weights of
    `exp(log_prob - log_inclusion)` give unbiased estimates. `round_trips` is true if the ids decode
    to the original text, which fails only when the model's normalization changes it.

    Sampling is deterministic given `seed`, `doc_id` and the text, so duplicate rows and retried
    tasks get the same samples. A null id is a separate key. An empty text has a single, empty
    segmentation.
    """
    if num_samples < 1:
        raise ValueError("at least one sample must be drawn")
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def encode(chunk: pa.RecordBatch, texts: list[bytes]) -> Batches:
        yield draw_samples(
            _get_cached_vocabulary(model.value, alpha),
            chunk["doc_id"],
            texts,
            num_samples,
            seed,
        )

    return map_texts(docs, encode, _SEGMENTATION_SCHEMA, chunk_bytes=_LATTICE_BYTES)


def decode_pieces(
    spark: SparkSession, ids: Column | str, model_path: str | Path
) -> Column:
    """Decode an array of piece ids to text. A null array decodes to an empty string.

    Control pieces are skipped, null or out-of-vocabulary ids decode as the unknown piece, and
    byte pieces that are not valid UTF-8 become U+FFFD.
    """
    ship_library(spark)
    model = spark.sparkContext.broadcast(Path(model_path).read_bytes())

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        texts = _get_cached_vocabulary(model.value).decode(rows)
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    return decode(ids)


def draw_samples(
    vocabulary: PieceVocabulary,
    doc_ids: pa.Array,
    texts: list[bytes],
    num_samples: int,
    seed: int,
) -> pa.RecordBatch:
    """Run the searches for a batch of texts in lockstep to vectorize the lattice traversal."""
    lattice = Lattice(vocabulary, [vocabulary.normalize(text) for text in texts])
    searches = [
        _AStarSearch(
            lattice,
            entry_states,
            num_samples,
            [seed, 1 << 64 if key is None else key % (1 << 64)],
        )
        for entry_states, key in zip(lattice.entries, doc_ids.to_pylist())
    ]
    while active := [search for search in searches if not search.is_done]:
        states, seeds = zip(*(search.open_best() for search in active))
        transitions, bounds = lattice.walk(
            np.concatenate(states), np.concatenate(seeds)
        )
        end_offsets = bounds[
            np.cumsum([len(search_states) for search_states in states])
        ]
        for search, suffix in zip(active, np.split(transitions, end_offsets)):
            search.close_best(suffix)

    samples = [sample for search in searches for sample in search.results()]
    rank, pieces, log_prob, perturbed, log_inclusion = zip(*samples)
    ids = pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, pieces)]), np.concatenate(pieces)
    )
    rank = np.array(rank, np.int32)
    doc_idx = np.cumsum(rank == 0) - 1
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "rank": rank,
            "ids": ids,
            "log_prob": np.array(log_prob),
            "perturbed": np.array(perturbed),
            "log_inclusion": np.array(log_inclusion),
            "round_trips": [
                text == texts[i] for i, text in zip(doc_idx, vocabulary.decode(ids))
            ],
        }
    )


@lru_cache(maxsize=2)
def _get_cached_vocabulary(model: bytes, alpha: float = 1.0) -> PieceVocabulary:
    """Return the vocabulary trie, cached across all tasks of a Python worker."""
    return PieceVocabulary(model, alpha)


class _SearchNode(NamedTuple):
    """All paths with the prefix `moves`, scored by their maximum perturbed log probability."""

    score: float
    moves: np.ndarray


class _AStarSearch:
    """A* search for one text. The frontier is sorted and pruned to nodes that affect the result."""

    def __init__(
        self,
        lattice: Lattice,
        entry_states: np.ndarray,
        num_samples: int,
        key: list[int],
    ) -> None:
        self._lattice = lattice
        self._entries = entry_states
        self._wanted = num_samples
        self._random = np.random.default_rng(key)
        self._agenda = [_SearchNode(self._random.gumbel(), np.empty(0, np.int32))]
        self._found: list[tuple[np.ndarray, float, float]] = []

    @property
    def is_done(self) -> bool:
        return len(self._found) == self._wanted or not self._agenda

    def open_best(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start states and seeds for the random walks that complete the best node.

        The path with a node's maximum perturbed value is an ordinary random sample of its paths.
        """
        visited = self._lattice.next_state[self._agenda[0].moves]
        states = self._entries[np.count_nonzero(visited == END) :].copy()
        if len(visited) and visited[-1] != END:
            states[0] = visited[-1]
        return states, self._random.bit_generator.random_raw(len(states))

    def close_best(self, suffix: np.ndarray) -> None:
        """Record the best node plus `suffix` as a sample and add its alternatives to the frontier."""
        score, prefix = self._agenda.pop(0)
        path = np.concatenate([prefix, suffix])
        cum_log_prob = np.cumsum(np.append(0.0, self._lattice.log_prob.take(path)))
        pieces = self._lattice.piece.take(path)
        self._found.append((pieces[pieces >= 0], cum_log_prob[-1], score))

        alternatives = suffix ^ 1
        log_mass = cum_log_prob[len(prefix) : -1] + self._lattice.log_prob.take(
            alternatives
        )
        perturbed = log_mass - np.log(self._random.standard_exponential(len(suffix)))
        max_nodes = self._wanted - len(self._found) + 1
        for _ in range(min(max_nodes, np.count_nonzero(log_mass > -np.inf))):
            step = perturbed.argmax()
            # Truncate the Gumbel noise so that every alternative scores below its parent node.
            truncated = -np.logaddexp(-score, -perturbed[step])
            transitions = np.append(path[: len(prefix) + step], alternatives[step])
            self._agenda.append(_SearchNode(truncated, transitions))
            perturbed[step] = -np.inf
        self._agenda = heapq.nlargest(max_nodes, self._agenda, key=attrgetter("score"))

    def results(self) -> Iterator[tuple[int, np.ndarray, float, float, float]]:
        """Yield each sample's rank, pieces, log probability, perturbed score and log inclusion."""
        threshold = self._agenda[0].score if self._agenda else -math.inf
        for rank, (pieces, log_prob, score) in enumerate(self._found):
            yield rank, pieces, log_prob, score, _log_gumbel_survival(
                log_prob - threshold
            )


def _log_gumbel_survival(margin: float) -> float:
    """Compute log(1 - exp(-exp(margin))), approximated by `margin` when it is very negative."""
    return margin if margin < -40 else math.log(-math.expm1(-math.exp(min(margin, 40))))
