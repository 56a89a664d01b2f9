"""SentencePiece vocabulary and segmentation lattice for sampling tokenisations.

A segmentation's probability is proportional to the product of its piece weights. Texts are split
into *segments* (mostly words) wherever no piece can span two adjacent bytes. Each distinct segment
has one lattice, and all lattices are built and traversed together with vectorised NumPy operations.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

END = -1

_SPACE_MARK = "▁"
_UNKNOWN_SURFACE = " ⁇ ".encode()
# Penalty for fallback pieces relative to the rarest piece, in natural log units.
_FALLBACK_PENALTY = 10.0
# Byte length of a UTF-8 character, indexed by its leading byte.
_UTF8_CHAR_LENGTHS = np.repeat([1, 2, 3, 4], [0xC0, 0x20, 0x10, 0x10]).astype(np.int32)
# Knuth's 64-bit linear congruential generator.
_MULTIPLIER = np.uint64(6364136223846793005)
_INCREMENT = np.uint64(1442695040888963407)


class PieceVocabulary:
    """A byte-level trie of a SentencePiece model's pieces, with their log weights.

    Unigram scores are used directly. BPE models only rank their pieces, so their weights are
    derived from Zipf's law. Log weights are scaled by `alpha`; lower values give more diverse
    samples.
    """

    def __init__(self, model: bytes, alpha: float = 1.0) -> None:
        self._processor = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        self._prefix = b" " if processor.normalize("a").startswith(_SPACE_MARK) else b""
        self.fallback_ids = np.full(256, processor.unk_id(), np.int32)
        surfaces, regular_ids = [b""] * len(processor), []
        for piece_id, piece in enumerate(
            map(processor.id_to_piece, range(len(processor)))
        ):
            if processor.is_byte(piece_id):
                surfaces[piece_id] = bytes.fromhex(piece[3:5])
                self.fallback_ids[ord(surfaces[piece_id])] = piece_id
            elif processor.is_unknown(piece_id):
                surfaces[piece_id] = _UNKNOWN_SURFACE
            elif not (processor.is_control(piece_id) or processor.is_unused(piece_id)):
                surfaces[piece_id] = piece.replace(_SPACE_MARK, " ").encode()
                regular_ids.append(piece_id)
        self.has_byte_pieces = processor.unk_id() not in self.fallback_ids
        self._surfaces = pa.array(surfaces, pa.large_binary())

        scores = np.array([processor.get_score(piece_id) for piece_id in regular_ids])
        if np.array_equal(scores, scores.round()):
            zipf = 1 / np.arange(1, len(regular_ids) + 1)
            scores = np.log(zipf / zipf.sum())
        self.log_weights = np.full(
            len(surfaces), alpha * (scores.min() - _FALLBACK_PENALTY)
        )
        self.log_weights[regular_ids] = alpha * scores
        self._build_trie({surfaces[piece_id]: piece_id for piece_id in regular_ids})

    def _build_trie(self, pieces: dict[bytes, int]) -> None:
        edges, terminals = {}, {}
        self.joinable = np.zeros((256, 256), bool)
        self.joinable[:, 0x80:0xC0] = True
        for surface, piece_id in pieces.items():
            node = 0
            for byte in surface:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            terminals[node] = piece_id
        for pair in {pair for surface in pieces for pair in zip(surface, surface[1:])}:
            self.joinable[pair] = True
        self._edges = pd.Index(np.fromiter(edges, np.int64))
        self.piece_at = np.full(len(edges) + 1, -1, np.int32)
        self.piece_at[list(terminals)] = list(terminals.values())

    def follow(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each trie node's child for the next byte, or 0 if there is no such child."""
        return self._edges.get_indexer(nodes << 8 | next_bytes) + 1

    def normalize(self, text: bytes) -> bytes:
        """Apply the model's normalisation and replace its whitespace markers with spaces."""
        normalized = self._processor.normalize(text.decode(errors="replace"))
        return normalized.replace(_SPACE_MARK, " ").encode()

    def decode(self, id_lists: pa.ListArray) -> list[bytes]:
        """Decode each list of ids to UTF-8 text. Null and out-of-range ids decode as unknown."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._processor.unk_id()
        )
        end_offsets = pc.list_value_length(id_lists).fill_null(0).to_numpy().cumsum()
        surfaces = pa.LargeListArray.from_arrays(
            np.append(0, end_offsets), self._surfaces.take(valid_ids)
        )
        texts = pc.binary_join(surfaces, pa.scalar(b"", pa.large_binary()))
        return [text.removeprefix(self._prefix) for text in texts.to_pylist()]


class Lattice:
    """Segmentation lattices of normalised texts, encoded as a state machine of binary decisions.

    Each *state* is a candidate arc at a byte position. Transition `2 * state` accepts the arc, and
    transition `2 * state + 1` rejects it and advances to the next shorter one. `log_prob` is exact
    because it marginalises over all continuations, so summing it along a path gives that path's log
    probability. `entries[i]` holds the initial state of each segment of text i.
    """

    def __init__(self, vocabulary: PieceVocabulary, texts: list[bytes]) -> None:
        segments, text_starts = _split_segments(vocabulary, texts)
        data, offsets = _get_bytes_and_offsets(segments.dictionary)

        # Nodes are byte positions in reverse topological order (fewest remaining bytes first).
        remaining = (
            np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        ).astype(np.int32)
        positions = np.argsort(
            remaining.astype(np.min_scalar_type(remaining.max(initial=0))),
            kind="stable",
        )
        node_at = np.full(len(data) + 1, END, np.int32)
        node_at[positions] = np.arange(len(data))
        remaining = remaining[positions]

        arc_offsets, pieces, lengths = _build_arcs(
            vocabulary, data, positions, remaining
        )
        sources = np.repeat(np.arange(len(data), dtype=np.int32), np.diff(arc_offsets))
        targets = np.where(
            lengths < remaining[sources], node_at[positions[sources] + lengths], END
        )
        p_accept, p_reject = _compute_arc_probabilities(
            vocabulary.log_weights[pieces], targets, arc_offsets, remaining
        )

        target_states = np.where(targets == END, END, arc_offsets[targets])
        self.next_state = _interleave(
            target_states, np.arange(1, len(pieces) + 1, dtype=np.int32)
        )
        self.piece = _interleave(pieces, np.full_like(pieces, -1))
        self._take_below = (p_accept * 2.0**53).astype(np.uint64)
        with np.errstate(divide="ignore"):
            self.log_prob = _interleave(np.log(p_accept), np.log(p_reject))
        initial_states = arc_offsets[node_at[offsets[:-1]]][segments.indices.to_numpy()]
        self.entries = np.split(initial_states, text_starts)

    def walk(
        self, states: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a random walk from each state to the end of its segment, using one seed per walk.

        Returns the concatenated transitions of all walks and the offsets that delimit each walk.
        """
        walk_ids = np.arange(len(states), dtype=np.int32)
        steps = []
        offsets = np.zeros(len(states) + 1, np.int64)
        while len(walk_ids):
            transitions = 2 * states + (
                seeds >> np.uint64(11) >= self._take_below.take(states)
            )
            steps.append((walk_ids, transitions))
            offsets[1:][walk_ids] = len(steps)
            states = self.next_state.take(transitions)
            active = np.flatnonzero(states != END)
            walk_ids = walk_ids.take(active)
            states = states.take(active)
            seeds = seeds.take(active) * _MULTIPLIER + _INCREMENT
        offsets = offsets.cumsum()
        paths = np.empty(offsets[-1], np.int32)
        for step, (walk_ids, transitions) in enumerate(steps):
            paths[offsets.take(walk_ids) + step] = transitions
        return paths, offsets


def _split_segments(
    vocabulary: PieceVocabulary, texts: list[bytes]
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all segments in order, and the starting segment index of each text after the first."""
    data, text_offsets = _get_bytes_and_offsets(pa.array(texts, pa.large_binary()))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joinable.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return segments.dictionary_encode(), np.searchsorted(boundaries, text_offsets[1:-1])


def _get_bytes_and_offsets(
    values: pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.append(0, pc.binary_length(values).to_numpy().cumsum())
    return np.frombuffer(values.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def _build_arcs(
    vocabulary: PieceVocabulary,
    data: np.ndarray,
    positions: np.ndarray,
    remaining: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's arc offset, and the piece id and byte length of every arc.

    Each node's arcs are ordered longest first. A character with no piece of its own falls back to
    byte pieces, or to the unknown piece if the model has no byte pieces.
    """
    char_lengths = _UTF8_CHAR_LENGTHS[data[positions]]
    needs_fallback = np.ones(len(data), bool)
    nodes = np.arange(len(data))
    trie_nodes = np.zeros(len(data), np.int64)
    length = 0
    arc_batches = []
    while len(nodes):
        trie_nodes = vocabulary.follow(
            trie_nodes, data.take(positions.take(nodes) + length)
        )
        length += 1
        pieces = vocabulary.piece_at.take(trie_nodes)
        matched = np.flatnonzero(pieces >= 0)
        sources = nodes.take(matched)
        arc_batches.append((sources, pieces.take(matched), length))
        needs_fallback[sources[char_lengths.take(sources) == length]] = False
        active = np.flatnonzero((trie_nodes > 0) & (remaining.take(nodes) > length))
        nodes = nodes.take(active)
        trie_nodes = trie_nodes.take(active)
    fallback_nodes = np.flatnonzero(needs_fallback)
    fallback_lengths = 1 if vocabulary.has_byte_pieces else char_lengths[fallback_nodes]
    arc_batches.insert(
        0,
        (
            fallback_nodes,
            vocabulary.fallback_ids[data[positions[fallback_nodes]]],
            fallback_lengths,
        ),
    )

    arc_counts = np.zeros(len(data) + 1, np.int32)
    for sources, _, _ in arc_batches:
        arc_counts[sources] += 1
    arc_offsets = arc_counts.cumsum(dtype=np.int32)
    arc_pieces, arc_lengths = np.empty((2, arc_offsets[-1]), np.int32)
    for sources, pieces, lengths in arc_batches:
        arc_offsets[sources] = arcs = arc_offsets.take(sources) - 1
        arc_pieces[arcs], arc_lengths[arcs] = pieces, lengths
    return arc_offsets, arc_pieces, arc_lengths


def _compute_arc_probabilities(
    log_weights: np.ndarray,
    targets: np.ndarray,
    arc_offsets: np.ndarray,
    remaining: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each arc's accept and reject probabilities, given that longer arcs were rejected."""
    out_degree = np.diff(arc_offsets)
    # Backward scores: the log of the total weight of all paths from each node.
    # The extra last entry is for END.
    log_backward = np.zeros(len(remaining) + 1)
    mass = np.empty(len(log_weights))
    level_offsets = np.flatnonzero(np.diff(remaining, prepend=0, append=0))
    for start, stop in zip(level_offsets, level_offsets[1:]):
        arcs = slice(arc_offsets[start], arc_offsets[stop])
        group_starts = arc_offsets[start:stop] - arc_offsets[start]
        arc_scores = log_weights[arcs] + log_backward[targets[arcs]]
        max_scores = np.maximum.reduceat(arc_scores, group_starts)
        mass[arcs] = np.exp(arc_scores - max_scores.repeat(out_degree[start:stop]))
        log_backward[start:stop] = max_scores + np.log(
            np.add.reduceat(mass[arcs], group_starts)
        )

    shorter_mass = np.zeros(len(mass))
    arcs = arc_offsets[1:] - 1
    num_longer = out_degree - 1
    while len(active := np.flatnonzero(num_longer)):
        arcs = arcs.take(active) - 1
        num_longer = num_longer.take(active) - 1
        shorter_mass[arcs] = shorter_mass.take(arcs + 1) + mass.take(arcs + 1)
    total_mass = np.maximum(mass + shorter_mass, np.finfo(float).tiny)
    return np.where(shorter_mass > 0, mass / total_mass, 1.0), shorter_mass / total_mass


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.column_stack([even, odd]).ravel()
