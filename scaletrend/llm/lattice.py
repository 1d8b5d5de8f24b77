"""Forward-backward over all segmentations of words into vocabulary pieces (Kudo, "Subword Regularization", 2018).

A word is encoded as a space followed by its UTF-8 bytes. Pieces contain a space only as their first byte, so every path
through a text crosses every word boundary, and a text's likelihood is the product of its words' likelihoods.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scaletrend.llm.texts import TaskLocalCacheMixin, blocks
from scaletrend.llm.words import END

# End of text is encoded as a sentinel word that cannot occur in any text and has its own piece.
END_PIECE = b" \n"

# Maximum lattice size: its byte count times the number of weight columns scored at once.
WINDOW = 1 << 18

# A lattice needs one step per byte of its longest word, so words are split into runs of about this many bytes.
_RUN_BYTES = 64


class Vocabulary(TaskLocalCacheMixin):
    """A trie of distinct ``pieces``, which must include every single byte that can occur in a word."""

    def __init__(self, pieces: list[bytes]) -> None:
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        self.size = len(pieces)
        self.longest = max(map(len, pieces))
        self._arcs = np.array(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
        )
        self._piece_at = np.full(len(node_ids), -1, np.int32)
        self._piece_at[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))
        self._never_adjacent = np.ones((256, 256), bool)
        for first, second in {prefix[-2:] for prefix in prefixes if len(prefix) > 1}:
            self._never_adjacent[first, second] = False

    def seams(self, data: np.ndarray) -> np.ndarray:
        """Return the split points shared by all paths: both ends, and between byte pairs that occur in no piece."""
        return np.flatnonzero(
            np.r_[True, self._never_adjacent[data[:-1], data[1:]], True]
        )

    def matches(self, data: np.ndarray, max_lengths: np.ndarray) -> list[np.ndarray]:
        """Return the start, inclusive end and piece id of every match no longer than ``max_lengths`` at its start."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        matches_by_depth = []
        for depth in count():
            nodes = self._children[nodes * 256 + data[starts + depth]].astype(np.int64)
            piece_ids = self._piece_at[nodes]
            is_match = piece_ids >= 0
            matches_by_depth.append(
                (starts[is_match], starts[is_match] + depth, piece_ids[is_match])
            )
            is_active = (nodes > 0) & (max_lengths[starts] > depth + 1)
            starts = starts[is_active]
            nodes = nodes[is_active]
            if not len(starts):
                return [
                    np.concatenate(column)
                    for column in zip(*matches_by_depth, strict=True)
                ]

    @cached_property
    def _children(self) -> np.ndarray:
        children = np.zeros(
            len(self._piece_at) * 256, np.min_scalar_type(len(self._piece_at))
        )
        children[self._arcs] = np.arange(1, len(self._piece_at))
        return children


class _Lattice:
    """Segmentation lattice for a batch of words, laid out so one vectorised operation advances every word by a byte.

    Node 0 is the shared start node. The other nodes, one after each byte, are ordered by depth within their word.
    """

    def __init__(
        self, vocabulary: Vocabulary, data: np.ndarray, sizes: np.ndarray
    ) -> None:
        word_ends = np.cumsum(sizes)
        remaining_bytes = np.repeat(word_ends, sizes) - np.arange(len(data))
        depth = np.repeat(sizes, sizes) - remaining_bytes
        node_after = np.empty(len(data), np.int32)
        node_after[
            np.argsort(depth.astype(np.min_scalar_type(sizes.max())), kind="stable")
        ] = np.arange(1, len(data) + 1)

        starts, ends, piece_ids = vocabulary.matches(data, remaining_bytes)
        order = np.argsort(node_after[ends], kind="stable")
        self._sources = np.where(depth[starts] == 0, 0, node_after[starts - 1])[order]
        self._targets = node_after[ends][order]
        self._pieces = piece_ids[order]
        self._first_edges = np.append(0, np.cumsum(np.bincount(self._targets)))
        self._levels = (1 + np.append(0, np.cumsum(np.bincount(depth)))).tolist()
        self.word_ends = node_after[word_ends - 1]

    def forward(
        self, log_probs: np.ndarray, initial_alpha: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each node's forward log-probability, summed over all paths to it, per column of ``log_probs``.

        For a chunk of a long word, ``initial_alpha`` holds the first nodes' values from the previous chunk.
        """
        initial_alpha = (
            np.zeros((1, *log_probs.shape[1:]))
            if initial_alpha is None
            else initial_alpha
        )
        alpha = np.empty((self._levels[-1], *log_probs.shape[1:]))
        alpha[: len(initial_alpha)] = initial_alpha
        for level in range(len(initial_alpha), len(self._levels)):
            nodes, edges = self._level(level)
            path_scores = alpha.take(self._sources[edges], axis=0) + log_probs.take(
                self._pieces[edges], axis=0
            )
            alpha[nodes] = np.logaddexp.reduceat(
                path_scores, self._first_edges[nodes] - edges.start
            )
        return alpha

    def expected_uses(
        self,
        log_probs: np.ndarray,
        end_nodes: np.ndarray | slice,
        counts: np.ndarray,
        initial_alpha: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return expected piece counts and node visits by propagating the ``counts`` at ``end_nodes`` backwards.

        Counts are split among paths by weight. Visits to the ``initial_alpha`` nodes are left for the previous chunk.
        """
        alpha = self.forward(log_probs, initial_alpha)
        first_level = 1 if initial_alpha is None else len(initial_alpha)
        edge_flows = np.exp(
            alpha[self._sources] + log_probs[self._pieces] - alpha[self._targets]
        )
        visits = np.zeros(len(alpha))
        visits[end_nodes] = counts
        for level in reversed(range(first_level, len(self._levels))):
            _, edges = self._level(level)
            edge_flows[edges] *= visits[self._targets[edges]]
            visits[self._sources[edges]] += edge_flows[edges]
        chunk_edges = slice(self._level(first_level)[1].start, None)
        return (
            np.bincount(
                self._pieces[chunk_edges], edge_flows[chunk_edges], len(log_probs)
            ),
            visits,
        )

    def _level(self, level: int) -> tuple[slice, slice]:
        """Return slices for the nodes ``level`` bytes into their word and for their incoming edges."""
        start = self._levels[level - 1]
        end = self._levels[level]
        return slice(start, end), slice(
            self._first_edges[start], self._first_edges[end]
        )


def log_likelihoods(
    vocabulary: Vocabulary, words: pa.Array, log_probs: np.ndarray, window: int = WINDOW
) -> np.ndarray:
    """Return each word's natural log-likelihood, marginalised over its segmentations, per column of ``log_probs``."""
    window = max(window // log_probs.shape[1], 2 * vocabulary.longest)
    data, sizes, word_indices = _split_into_runs(vocabulary, words)
    ends, is_short = np.cumsum(sizes), sizes <= window
    run_scores = np.empty((len(sizes), log_probs.shape[1]))
    short_rows = np.flatnonzero(is_short)
    for block, lattice in _iter_lattices(
        vocabulary, data[np.repeat(is_short, sizes)], sizes[is_short], window
    ):
        run_scores[short_rows[block]] = lattice.forward(log_probs)[lattice.word_ends]
    for row in np.flatnonzero(~is_short):
        run_scores[row] = _long_word_log_likelihood(
            vocabulary, data[ends[row] - sizes[row] : ends[row]], log_probs, window
        )
    return np.add.reduceat(
        run_scores, np.flatnonzero(np.diff(word_indices, prepend=-1))
    )


def expected_uses(
    vocabulary: Vocabulary,
    words: pa.Array,
    counts: np.ndarray,
    log_probs: np.ndarray,
    window: int = WINDOW,
) -> np.ndarray:
    """Return the expected count of each piece over all segmentations of ``words``, weighted by ``counts``."""
    window = max(window, 2 * vocabulary.longest)
    data, sizes, word_indices = _split_into_runs(vocabulary, words)
    ends = np.cumsum(sizes)
    is_short = sizes <= window
    piece_counts = np.zeros(len(log_probs))
    short_counts = counts[word_indices[is_short]]
    for block, lattice in _iter_lattices(
        vocabulary, data[np.repeat(is_short, sizes)], sizes[is_short], window
    ):
        piece_counts += lattice.expected_uses(
            log_probs, lattice.word_ends, short_counts[block]
        )[0]
    for row in np.flatnonzero(~is_short):
        run = data[ends[row] - sizes[row] : ends[row]]
        piece_counts += counts[word_indices[row]] * _long_word_expected_counts(
            vocabulary, run, log_probs, window
        )
    return piece_counts


def _split_into_runs(
    vocabulary: Vocabulary, words: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split words into runs where no piece can cross; return the concatenated bytes and each run's size and word index.

    A word's likelihood is the product of its runs' likelihoods. Encoded data and scripts without spaces, which form
    one long word, therefore cost no more than prose.
    """
    data, sizes = _flatten_word_bytes(words)
    split_points = vocabulary.seams(data)
    ends = split_points[
        np.searchsorted(split_points, np.cumsum(_chunk_sizes(_RUN_BYTES, sizes)[0]))
    ]
    ends = ends[np.diff(ends, prepend=0) > 0]
    return data, np.diff(ends, prepend=0), np.searchsorted(np.cumsum(sizes), ends)


def _chunk_sizes(limit: int, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split each item into chunks of at most ``limit``; return all chunk sizes and the chunk count per item."""
    n_chunks = -(-sizes // limit)
    chunk_sizes = np.full(n_chunks.sum(), limit)
    chunk_sizes[np.cumsum(n_chunks) - 1] = sizes - (n_chunks - 1) * limit
    return chunk_sizes, n_chunks


def _iter_lattices(
    vocabulary: Vocabulary, data: np.ndarray, sizes: np.ndarray, window: int
) -> Iterator[tuple[slice, _Lattice]]:
    offsets = np.append(0, np.cumsum(sizes))
    for block in blocks(sizes, window):
        yield block, _Lattice(
            vocabulary, data[offsets[block.start] : offsets[block.stop]], sizes[block]
        )


def _iter_forward_chunks(
    vocabulary: Vocabulary, data: np.ndarray, log_probs: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray | None, np.ndarray]]:
    """Yield chunks of a long word, overlapping by the longest piece, with their initial and final forward values."""
    overlap, initial_alpha = vocabulary.longest, None
    for start in range(0, len(data) - overlap, window - overlap):
        chunk = data[start : start + window]
        final_alpha = _Lattice(vocabulary, chunk, np.array([len(chunk)])).forward(
            log_probs, initial_alpha
        )[-overlap - 1 :]
        yield chunk, initial_alpha, (initial_alpha := final_alpha.copy())


def _long_word_log_likelihood(
    vocabulary: Vocabulary, data: np.ndarray, log_probs: np.ndarray, window: int
) -> np.ndarray:
    *_, (_, _, final_alpha) = _iter_forward_chunks(vocabulary, data, log_probs, window)
    return final_alpha[-1]


def _long_word_expected_counts(
    vocabulary: Vocabulary, data: np.ndarray, log_probs: np.ndarray, window: int
) -> np.ndarray:
    """Run the backward pass chunk by chunk, carrying the visits of each chunk's first nodes to the previous chunk."""
    piece_counts = np.zeros(len(log_probs))
    overlap_visits = np.ones(1)
    for chunk, initial_alpha, _ in reversed(
        list(_iter_forward_chunks(vocabulary, data, log_probs, window))
    ):
        lattice = _Lattice(vocabulary, chunk, np.array([len(chunk)]))
        chunk_counts, visits = lattice.expected_uses(
            log_probs, slice(-len(overlap_visits), None), overlap_visits, initial_alpha
        )
        piece_counts = piece_counts + chunk_counts
        overlap_visits = visits[: vocabulary.longest + 1]
    return piece_counts


def _flatten_word_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all encoded words and the byte length of each."""
    encoded = pc.if_else(
        pc.equal(words, END),
        END_PIECE.decode(),
        pc.binary_join_element_wise(" ", words, ""),
    )
    sizes = pc.binary_length(encoded).to_numpy().astype(np.int64)
    return np.frombuffer(encoded.buffers()[2], np.uint8, sizes.sum()), sizes
