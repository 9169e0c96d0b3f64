"""The probability of words under a subword vocabulary, summed over all ways to spell them.

Pieces are drawn independently (Kudo, 2018). A word's lattice has an edge wherever a piece fits
its bytes, and a forward recursion in log space adds up all paths. These are the in-task kernels;
words of one length go through the recursion together.
"""

import os
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece

# How SentencePiece writes the space that starts a word.
_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
_GROUP_BYTES = 100_000
_NO_PIECE = -1


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as UTF-8 bytes, with probabilities that sum to 1. Every single byte is a piece."""

    pieces: Sequence[bytes]
    probabilities: np.ndarray

    @classmethod
    def from_scores(cls, scores: Mapping[str, float]) -> "Vocabulary":
        """Take pieces with natural-log scores. Missing single bytes get the lowest score.

        A leading space marks a piece that starts a word. Pieces that cross words are left out.
        """
        table = dict.fromkeys(
            (bytes([byte]) for byte in range(256)), min(scores.values())
        )
        table |= {
            piece.encode(): score
            for piece, score in scores.items()
            if " " not in piece[1:]
        }
        weights = np.exp(np.array(list(table.values())))
        return cls(list(table), weights / weights.sum())

    @classmethod
    def from_sentencepiece(cls, path: str | os.PathLike) -> "Vocabulary":
        """Read the pieces and scores of a SentencePiece model.

        A unigram model's scores are log probabilities. A byte-pair model has whole-numbered merge
        ranks in their place, which are turned into probabilities by Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=os.fspath(path))
        special = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
        ids = [
            id_ for id_ in range(len(model)) if not any(test(id_) for test in special)
        ]
        ids.sort(key=model.get_score, reverse=True)
        scores = np.array(model.get_score(ids))
        if (scores == np.round(scores)).all():
            scores = -np.log(np.arange(1, len(ids) + 1))
        pieces = (piece.replace(_WORD_START, " ") for piece in model.id_to_piece(ids))
        return cls.from_scores(dict(zip(pieces, scores, strict=True)))

    def updated(self, counts: np.ndarray, prior_count: float = 1_000.0) -> "Vocabulary":
        """Return the same pieces, weighted by ``counts`` and ``prior_count`` draws from these."""
        weights = counts + prior_count * self.probabilities
        return Vocabulary(self.pieces, weights / weights.sum())


class Lattice:
    """A vocabulary as a trie, ready to be matched against many words at once."""

    def __init__(self, vocabulary: Vocabulary):
        steps: dict[int, int] = {}
        ends = []
        for piece in vocabulary.pieces:
            node = 0
            for byte in piece:
                node = steps.setdefault(256 * node + byte, len(steps) + 1)
            ends.append(node)
        self._steps = pd.Index(list(steps))
        self._piece_at = np.full(len(steps) + 1, _NO_PIECE, np.int32)
        self._piece_at[ends] = np.arange(len(ends))
        self._scores = np.append(np.log(vocabulary.probabilities), -np.inf)

    def log_likelihoods(self, words: Sequence[bytes]) -> np.ndarray:
        """Return the natural log of each word's probability."""
        result = np.empty(len(words))
        for members, edges in self._groups(words):
            result[members] = self._forward(edges)[-1]
        return result

    def expected_counts(self, words: Sequence[bytes], counts: np.ndarray) -> np.ndarray:
        """Return how often each piece is expected in ``counts`` occurrences of each word.

        The occurrences flow back from a word's end, along each edge by its share of the paths.
        """
        expected = np.zeros(len(self._scores))
        for members, edges in self._groups(words):
            forward = self._forward(edges)
            reach = edges.shape[1]
            flow = np.zeros_like(forward)
            flow[-1] = counts[members]
            for last in reversed(range(len(edges))):
                paths = forward[last : last + reach] + self._scores[edges[last]]
                along = np.exp(paths - forward[last + reach]) * flow[last + reach]
                flow[last : last + reach] += along
                np.add.at(expected, edges[last].ravel(), along.ravel())
        return expected[:-1]

    def _forward(self, edges: np.ndarray) -> np.ndarray:
        """Return the log probability of every prefix, after padding for the longest edge."""
        length, reach, count = edges.shape
        forward = np.full((reach + length, count), -np.inf)
        forward[reach - 1] = 0
        for last in range(length):
            paths = forward[last : last + reach] + self._scores[edges[last]]
            best = paths.max(axis=0)
            forward[last + reach] = best + np.log(np.exp(paths - best).sum(axis=0))
        return forward

    def _groups(
        self, words: Sequence[bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions of a bounded number of words of one length, and their edges."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(lengths):
            alike = np.flatnonzero(lengths == length)
            size = max(1, _GROUP_BYTES // length)
            for members in np.split(alike, range(size, len(alike), size)):
                letters = np.frombuffer(
                    b"".join(words[index] for index in members), np.uint8
                )
                yield members, self._edges(letters.reshape(-1, length).T)

    def _edges(self, letters: np.ndarray) -> np.ndarray:
        """Return the piece that fits, by its last byte, its length (longest first) and the word."""
        count = letters.shape[1]
        flat = letters.ravel()
        at = np.arange(flat.size)
        node = np.zeros(flat.size, np.int64)
        by_length = []
        while at.size:
            node = self._steps.get_indexer(256 * node + flat[at]) + 1
            fitting = np.full(flat.size, _NO_PIECE, np.int32)
            fitting[at] = self._piece_at[node]
            by_length.append(fitting.reshape(letters.shape))
            going_on = (node > 0) & (at + count < flat.size)
            at, node = at[going_on] + count, node[going_on]
        return np.stack(by_length[::-1], axis=1)
