"""Unigram lattices that sum over all subword segmentations of a word in log space (Kudo, 2018)."""

from __future__ import annotations

import copy
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

# SentencePiece's marker for the space before a word.
WORD_START_MARKER = "▁"
WORD_TERMINATOR = b"\n"


class Vocabulary:
    """UTF-8 subword pieces and their natural log probabilities. Word-initial pieces start with a space.

    The last piece is empty and serves as the end-of-text token.
    """

    def __init__(self, scores: dict[bytes, float]) -> None:
        """Add any missing single-byte and end-of-text pieces with the minimum score, then normalise all scores."""
        min_score = min(scores.values(), default=0.0)
        all_scores = (
            {bytes([byte]): min_score for byte in range(256)}
            | {b"": min_score}
            | scores
        )
        self.pieces = [*(piece for piece in all_scores if _fits_in_word(piece)), b""]
        raw_scores = np.array([all_scores[piece] for piece in self.pieces])
        self.scores = raw_scores - np.logaddexp.reduce(raw_scores)

        # Build a trie in which transition n leads to node n + 1. Transitions are keyed by node * 256 + next byte.
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces[:-1]:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = range(len(terminal_nodes))

    @classmethod
    def from_sentencepiece(cls, path: str) -> Vocabulary:
        """Load a SentencePiece model. Unigram scores are used as is; BPE scores are ranks, converted by Zipf's law."""
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        if (scores == scores.round()).all():
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        pieces = (
            piece.replace(WORD_START_MARKER, " ").encode()
            for piece in model.id_to_piece(ids)
        )
        return cls(dict(zip(pieces, scores, strict=True)))

    def adapted(self, piece_counts: np.ndarray, prior_weight: float) -> Vocabulary:
        """Return a copy refitted to `piece_counts`, with the current scores worth `prior_weight` pseudo-counts."""
        adapted = copy.copy(self)
        adapted.scores = np.log(
            (piece_counts + prior_weight * np.exp(self.scores))
            / (piece_counts.sum() + prior_weight)
        )
        return adapted

    def occurrences(self, word_bytes: np.ndarray) -> np.ndarray:
        """Return the starts, ends and ids of all pieces in `word_bytes`. Each word must end with `WORD_TERMINATOR`."""
        starts = np.flatnonzero(word_bytes != ord(WORD_TERMINATOR)).astype(np.int32)
        ends = starts
        nodes = np.zeros(len(starts), np.int64)
        matches = [np.empty((3, 0), np.int32)]
        while len(starts):
            nodes = self._steps.get_indexer(nodes * 256 + word_bytes[ends]) + 1
            starts = starts[nodes > 0]
            ends = ends[nodes > 0] + 1
            nodes = nodes[nodes > 0]
            matches.append(
                np.stack([starts, ends, self._piece_at[nodes]])[
                    :, self._piece_at[nodes] >= 0
                ]
            )
        return np.concatenate(matches, axis=1)


class Lattice:
    """Segmentation lattices for a batch of words, vectorised over edges that start at the same offset in their word."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary) -> None:
        buffer = b"".join(
            b" " + word + WORD_TERMINATOR
            for word in words.cast(pa.large_binary()).to_pylist()
        )
        word_bytes = np.frombuffer(buffer, np.uint8)
        word_starts = np.flatnonzero(word_bytes == ord(" "))
        self._lasts = np.flatnonzero(word_bytes == ord(WORD_TERMINATOR))
        offsets = np.arange(len(word_bytes)) - np.repeat(
            word_starts, self._lasts - word_starts + 1
        )
        edges = vocabulary.occurrences(word_bytes)
        offsets = offsets.astype(np.min_scalar_type(offsets.max(initial=0)))[edges[0]]
        self._edges = edges[:, np.argsort(offsets, kind="stable")]
        self._bounds = np.cumsum(np.append(0, np.bincount(offsets)))
        self._scores = vocabulary.scores

        self._forward = np.full(len(word_bytes), -np.inf)
        self._forward[word_starts] = 0
        for low, high in pairwise(self._bounds):
            starts, ends, pieces = self._edges[:, low:high]
            self._forward[ends] = np.logaddexp(
                self._forward[ends], self._forward[starts] + self._scores[pieces]
            )

    def log_probabilities(self) -> np.ndarray:
        """Return each word's natural log probability, marginalised over all its segmentations."""
        return self._forward[self._lasts]

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece given `word_counts`, weighting segmentations by their probability."""
        piece_counts = np.zeros(len(self._scores))
        node_counts = np.zeros(len(self._forward))
        node_counts[self._lasts] = word_counts
        for high, low in pairwise(self._bounds[::-1]):
            starts, ends, pieces = self._edges[:, low:high]
            edge_counts = node_counts[ends] * np.exp(
                self._forward[starts] + self._scores[pieces] - self._forward[ends]
            )
            np.add.at(node_counts, starts, edge_counts)
            np.add.at(piece_counts, pieces, edge_counts)
        return piece_counts


def _fits_in_word(piece: bytes) -> bool:
    return piece == b" " or [piece.removeprefix(b" ")] == piece.split()
