"""Batched forward algorithm that sums over all subword segmentations of each word under a fixed vocabulary."""

import base64
import re
from collections.abc import Iterable, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np

from tillroll.llm.batches import positions_within_runs

# Matches pieces that can occur within a word, including its leading space.
_WORD_PIECE = re.compile(rb" \S*|\S+")


class Vocabulary:
    """A byte trie of subword pieces. Single bytes are included as a fallback, so any word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = sorted(
            filter(
                _WORD_PIECE.fullmatch,
                {*pieces, *(bytes([byte]) for byte in range(256))},
            )
        )
        nodes = {b"": 0}
        for piece in self.pieces:
            for stop in range(1, len(piece) + 1):
                nodes.setdefault(piece[:stop], len(nodes))
        transitions = sorted(
            (nodes[prefix[:-1]] * 256 + prefix[-1], node)
            for prefix, node in nodes.items()
            if prefix
        )
        self._steps, self._targets = np.array(transitions, np.int64).T.copy()
        self._piece_at = np.full(len(nodes), -1, np.int32)
        self._piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def from_ranks(cls, path: str) -> "Vocabulary":
        """Load the pieces from a `.tiktoken` file, ignoring their ranks."""
        return cls(
            base64.b64decode(line.split()[0])
            for line in Path(path).read_bytes().splitlines()
        )

    def occurrences(self, data: np.ndarray) -> list[np.ndarray]:
        """Return the start, end and id of every piece found in `data`, which must end with a newline."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        matches = []
        while not matches or len(starts):
            length = len(matches) + 1
            transition_keys = nodes * 256 + data[starts + (length - 1)]
            indices = np.searchsorted(self._steps, transition_keys)
            has_transition = self._steps.take(indices, mode="clip") == transition_keys
            starts = starts[has_transition]
            nodes = self._targets[indices[has_transition]]
            is_terminal = self._piece_at[nodes] >= 0
            matches.append(
                (
                    starts[is_terminal],
                    starts[is_terminal] + length,
                    self._piece_at[nodes[is_terminal]],
                )
            )
        return [np.concatenate(column) for column in zip(*matches)]


def _log_sum_paths(
    sources: np.ndarray, targets: np.ndarray, weights: np.ndarray, depths: np.ndarray
) -> np.ndarray:
    """Compute each node's log-sum-exp over all paths from a node of depth 0. Edges must point to deeper nodes."""
    order = np.argsort(depths[targets] * len(depths) + targets)
    sources = sources[order]
    targets = targets[order]
    weights = weights[order]
    edge_offsets = np.flatnonzero(np.diff(targets, prepend=-1, append=-1))
    nodes = targets[edge_offsets[:-1]]
    log_totals = np.zeros((len(depths), *weights.shape[1:]))
    for start, stop in pairwise(
        np.flatnonzero(np.diff(depths[nodes], prepend=-1, append=-1))
    ):
        edges = slice(edge_offsets[start], edge_offsets[stop])
        incoming = log_totals[sources[edges]] + weights[edges]
        log_totals[nodes[start:stop]] = np.logaddexp.reduceat(
            incoming, edge_offsets[start:stop] - edges.start
        )
    return log_totals


class Lattice:
    """A segmentation lattice for a batch of space-prefixed words. Nodes are byte positions; edges are pieces."""

    def __init__(self, vocabulary: Vocabulary, words: Sequence[bytes]):
        data = np.frombuffer(b"".join(b" %b\n" % word for word in words), np.uint8)
        self._starts, self._ends, self.pieces = vocabulary.occurrences(data)
        self._nodes = np.fromiter(map(len, words), np.int64) + 2
        self._last_nodes = np.cumsum(self._nodes) - 1
        self._depths = positions_within_runs(self._nodes)
        self.words = np.repeat(np.arange(len(words)), self._nodes)[self._starts]

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Compute each word's log likelihood, marginalized over all segmentations, from edge log probabilities.

        `weights` may have one column per model to score several models at once.
        """
        return _log_sum_paths(self._starts, self._ends, weights, self._depths)[
            self._last_nodes
        ]

    def posteriors(self, weights: np.ndarray) -> np.ndarray:
        """Compute the posterior probability that each edge is used in its word's segmentation."""
        forward = _log_sum_paths(self._starts, self._ends, weights, self._depths)
        backward = _log_sum_paths(
            self._ends,
            self._starts,
            weights,
            np.repeat(self._nodes - 1, self._nodes) - self._depths,
        )
        return np.exp(
            forward[self._starts]
            + weights
            + backward[self._ends]
            - forward[self._last_nodes][self.words]
        )
